"""Operators on small hand-made frames: ties, nulls, boundaries, order invariance, brute force."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstone.operators import  lakehouse, quality, windows
from quillstone.operators.cleaning import deduplicate, latest_by, quarantine
from quillstone.streaming.jobs import throttle

T0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_latest_by_keeps_newest_and_requires_order(spark):
    df = spark.createDataFrame([(1, ts(0), "a"), (1, ts(5), "b"), (2, ts(1), "c")], "k int, t timestamp, v string")
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["t"]).collect()}
    assert got == {1: "b", 2: "c"}
    first = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["t"], earliest=True).collect()}
    assert first == {1: "a", 2: "c"}
    with pytest.raises(ValueError):
        deduplicate(df, ["k"])


def test_chunked_running_equals_plain_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 3), ts(rnd.randint(0, 60 * 24 * 90)), i, float(rnd.randint(1, 100))) for i in range(400)]
    df = spark.createDataFrame(rows, "c int, t timestamp, id int, amount double")
    out = windows.chunked_running(df, ["c"], F.trunc(F.to_date("t"), "month"), [F.col("t"), F.col("id")],
                                  {"run": "amount"}, count_name="n").toPandas()
    pdf = df.toPandas().sort_values(["c", "t", "id"])
    pdf["run"] = pdf.groupby("c")["amount"].cumsum()
    pdf["n"] = pdf.groupby("c").cumcount() + 1
    merged = out.merge(pdf, on="id", suffixes=("", "_e"))
    assert (merged["n"] == merged["n_e"]).all()
    assert np.allclose(merged["run"], merged["run_e"])


def test_prefix_sums_and_positions_match_pandas(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b"]), float(i), rnd.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, x int")
    out = windows.prefix_sums(df, ["g"], "v", ["x"], partitions=7).toPandas().sort_values(["g", "v"])
    expected = df.toPandas().sort_values(["g", "v"])
    expected["cum_x"] = expected.groupby("g")["x"].cumsum()
    assert list(out["cum_x"]) == list(expected["cum_x"])
    pos = windows.position_within(df, ["g"], ["v"], "p", partitions=5).toPandas().sort_values(["g", "v"])
    assert list(pos["p"]) == list(expected.groupby("g").cumcount())
    idx = windows.with_row_index(df, ["v"], "i", partitions=6).toPandas().sort_values("v")
    assert list(idx["i"]) == list(range(300))


def test_quarantine_lists_every_broken_rule_in_order(spark):
    df = spark.createDataFrame([(1, 5), (None, 200), (2, 50)], "id int, age int")
    rules = [("missing_id", F.col("id").isNull()), ("bad_age", ~F.col("age").between(18, 100))]
    got = {(r["id"], tuple(r["reasons"]), r["is_valid"]) for r in quarantine(df, rules).collect()}
    assert got == {(1, ("bad_age",), False), (None, ("missing_id", "bad_age"), False), (2, (), True)}


def test_cdc_result_does_not_depend_on_arrival_order(spark):
    # Made-up customer change images for the test.
    img = "struct<customer_id: bigint, email: string, country: string, age: int, tier: string>"
    rows = [(1, "c", 1000, None, (7, "a@x.io", "MX", 30, "gold")),
            (2, "u", 2000, (7, "a@x.io", "MX", 30, "gold"), (7, "b@x.io", "CO", 31, "gold")),
            (3, "d", 3000, (7, "b@x.io", "CO", 31, "gold"), None),
            (4, "d", 4000, (9, "z@x.io", "US", 40, "basic"), None),
            (2, "u", 2000, (7, "a@x.io", "MX", 30, "gold"), (7, "b@x.io", "CO", 31, "gold"))]
    schema = f"change_seq long, op string, ts_ms long, before {img}, after {img}"
    a = {tuple(r) for r in lakehouse.apply_cdc(spark.createDataFrame(rows, schema)).collect()}
    b = {tuple(r) for r in lakehouse.apply_cdc(spark.createDataFrame(list(reversed(rows)), schema)).collect()}
    assert a == b
    got = {r[0]: r for r in a}
    assert got[7][1] == "b@x.io" and got[7][5] is not None and got[7][6] == 3
    assert got[9][1] == "z@x.io" and got[9][5] is not None


def test_incremental_aggregate_equals_full_and_is_stable(spark, tmp_path):
    from decimal import Decimal as D
    rows1 = [(1, 10, dt.date(2025, 3, 1), D("5.00"), ts(1)), (2, 10, dt.date(2025, 3, 1), D("7.00"), ts(2))]
    rows2 = [(2, 10, dt.date(2025, 3, 1), D("1.00"), ts(3)), (3, 11, dt.date(2025, 3, 2), D("4.00"), ts(4))]
    schema = "order_id int, customer_id int, order_date date, amount decimal(18,2), order_time timestamp"
    keys = ["customer_id", "order_date"]
    a = spark.createDataFrame(rows1, schema)
    b = spark.createDataFrame(rows2, schema)
    s1, l1 = lakehouse.incremental_aggregate(spark, a, a.select("order_id"), None, None, str(tmp_path / "r1"),
                                             keys, "order_id", "amount", "order_time")
    s2, l2 = lakehouse.incremental_aggregate(spark, b, b.select("order_id"), s1, l1, str(tmp_path / "r2"),
                                             keys, "order_id", "amount", "order_time")
    got = {(r["customer_id"], r["order_count"], float(r["total_spend"])) for r in spark.read.parquet(s2).collect()}
    assert got == {(10, 2, 6.0), (11, 1, 4.0)}
    empty = b.limit(0)
    s3, _ = lakehouse.incremental_aggregate(spark, empty, empty.select("order_id"), s2, l2, str(tmp_path / "r3"),
                                            keys, "order_id", "amount", "order_time")
    again = {(r["customer_id"], r["order_count"], float(r["total_spend"])) for r in spark.read.parquet(s3).collect()}
    assert again == got


def test_throttle_uses_admitted_events_only(spark):
    # Events at 0, 10, 20, 65, 66 seconds with at most 2 admissions per 60 s: the one at 20 s
    # is refused; at 65 s only the admitted event at 10 s lies in (5, 65], so it is admitted
    # (a raw count would also see 20 s and refuse); at 66 s, 10 s and 65 s fill the span.
    rows = [(f"e{i}", 1, T0 + dt.timedelta(seconds=s)) for i, s in enumerate([0, 10, 20, 65, 66])]
    df = spark.createDataFrame(rows, "event_id string, user_id int, event_ts timestamp")
    got = {r["event_id"]: r["admitted"] for r in throttle(df, "user_id", "event_ts", "event_id", 2, 60).collect()}
    assert got == {"e0": True, "e1": True, "e2": False, "e3": True, "e4": False}


def test_quality_score_formula(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, None), (3, 100.0)], "k int, x double")
    row = quality.quality_score(df, ["x"]).first()
    assert row["total_rows"] == 4 and row["duplicate_rows"] == 1
    assert math.isclose(row["mean_null_pct"], (0 + 25) / 2)
    expected = max(0.0, 100 - 30 * 0.25 - 40 * 12.5 - 30 * 0.0)
    assert math.isclose(row["quality_score"], expected)


def test_medallion_rerun_replaces_the_load(spark, tmp_path):
    from compare import data_root
    raw = spark.read.parquet(f"{data_root('sf0.01')}/shop_orders.parquet")
    root = str(tmp_path / "lake")
    load_ts = F.lit("2025-06-01 02:00:00").cast("timestamp")
    first = {tuple(r) for r in lakehouse.medallion_pipeline(spark, raw, root, load_ts).collect()}
    second = {tuple(r) for r in lakehouse.medallion_pipeline(spark, raw, root, load_ts).collect()}
    assert first == second
    assert spark.read.parquet(f"{root}/bronze").count() == raw.count()


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", "MX", 30), (2, "b", "CO", 40)], "id int, email string, country string, age int")
    source = spark.createDataFrame([(2, "b2", "US", 41), (3, "c", "AR", 22)], "id int, email string, country string, age int")
    once = lakehouse.upsert(target, source, ["id"], ["email", "country", "age"])
    twice = lakehouse.upsert(once.drop("origin"), source, ["id"], ["email", "country", "age"])
    def values(df):
        return {tuple(r) for r in df.select("id", "email", "country", "age").collect()}

    assert values(once) == values(twice)
    assert {r["id"]: r["origin"] for r in once.collect()} == {1: "unchanged", 2: "updated", 3: "inserted"}


def test_loads_of_one_day_are_kept_apart(spark, tmp_path):
    path = str(tmp_path / "bronze")
    at = lambda hour: F.lit(f"2025-06-01 {hour}:00:00").cast("timestamp")
    for ids, hour in ((range(3), "02"), (range(3, 5), "14"), (range(4), "02")):
        lakehouse.ingest_bronze(spark.createDataFrame([(i,) for i in ids], "id int"), path, at(hour))
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 3, 4]


def test_vanished_partitions_leave_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "day date, id int"
    one, two, three = (dt.date(2025, 6, d) for d in (1, 2, 3))
    first = lakehouse.write_changed_partitions(
        spark, spark.createDataFrame([(one, 1), (two, 2)], schema), path, "day", None)
    old = first.select("day", F.col("new_hash").alias("content_hash"))
    report = lakehouse.write_changed_partitions(
        spark, spark.createDataFrame([(one, 1), (three, 3)], schema), path, "day", old)
    assert {r["day"]: (r["rows"], r["rewritten"]) for r in report.collect()} == {
        one: (1, False), two: (0, True), three: (1, True)}
    assert {(r["day"], r["id"]) for r in spark.read.parquet(path).collect()} == {(one, 1), (three, 3)}


def test_high_water_mark_survives_empty_loads(spark, tmp_path):
    rows = spark.createDataFrame([(1, ts(1)), (2, ts(2))], "id int, at timestamp")
    none = lakehouse.store_mark(rows.limit(0), "at", str(tmp_path / "m0"))
    assert lakehouse.above_mark(rows, "at", none).count() == 2
    first = lakehouse.store_mark(rows.filter("id = 1"), "at", str(tmp_path / "m1"), previous=none)
    again = lakehouse.store_mark(rows.limit(0), "at", str(tmp_path / "m2"), previous=first)
    assert [r["id"] for r in lakehouse.above_mark(rows, "at", again).collect()] == [2]


def test_pruned_store_holds_live_rows_only(spark, tmp_path):
    from quillstone.operators import features
    store = spark.createDataFrame([("user", 1, ts(1)), ("user", 2, ts(20)), ("old", 3, ts(20))],
                                  "namespace string, user_id int, expires_at timestamp")
    report = features.prune_features(store, str(ts(5)), str(tmp_path / "pruned"), ["old"])
    assert {tuple(r) for r in report.collect()} == {("user", 1, 1), ("old", 0, 1)}
    assert [r["user_id"] for r in spark.read.parquet(str(tmp_path / "pruned")).collect()] == [2]


def test_row_index_follows_the_order(spark):
    from quillstone.operators import windows
    rows = spark.range(1000).selectExpr("pmod(id * 7919, 1000) AS v")
    got = windows.with_row_index(rows, ["v"], "at", partitions=7).collect()
    assert len(got) == 1000 and all(r["v"] == r["at"] for r in got)


def test_small_loads_leave_most_of_the_ledger_alone(spark, tmp_path):
    schema = "order_id long, customer_id long, order_date date, amount decimal(18,2), order_time timestamp"
    day = dt.date(2025, 3, 1)
    rows = [(i, i % 9, day, Decimal(i), dt.datetime(2025, 3, 1, 0, i % 60)) for i in range(2000)]
    first = spark.createDataFrame(rows, schema)
    args = (["customer_id", "order_date"], "order_id", "amount", "order_time")
    s1, l1 = lakehouse.incremental_aggregate(spark, first, first.select("order_id"), None, None, str(tmp_path / "a"), *args)
    # One order moves to another customer, one loses its last row, one is new.
    second = spark.createDataFrame([(5, 1, day, Decimal(7), rows[5][4]), (9999, 77, day, Decimal(1), rows[0][4])], schema)
    touched = spark.createDataFrame([(5,), (6,), (9999,)], "order_id long")
    s2, l2 = lakehouse.incremental_aggregate(spark, second, touched, s1, l1, str(tmp_path / "b"), *args)
    before, after = ({r["_bucket"]: r["path"] for r in spark.read.parquet(path).collect()} for path in (l1, l2))
    assert sum(before[b] != after.get(b) for b in before) <= 3
    kept = [r for r in rows if r[0] not in (5, 6)] + [tuple(r) for r in second.collect()]
    want = {c: (len(own := [r for r in kept if r[1] == c]), sum(r[3] for r in own), max(r[4] for r in own)) for c in {r[1] for r in kept}}
    assert {r["customer_id"]: (r["order_count"], r["total_spend"], r["last_order_time"]) for r in spark.read.parquet(s2).collect()} == want
