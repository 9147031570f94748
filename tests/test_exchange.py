"""Exact exchange formats, tables published together, and messages from a stream."""

import datetime as dt
import json

import pytest

from compare import data_root
from quillstone.plans import events
from quillstone.sources.exchange import read_exact, write_exact
from quillstone.sources.tables import convert_format
from quillstone.streaming import jobs

# Made up to break text formats.
TEXTS = [None, "", " ", "NA", "null", "007", "\\N", "\\", "\\\\n", "a\nb\r\nc\r", "\\\n\\", 'say "hi", he; said', '"', '""', " padded\t", "# x", "ünï 日本 🎉",
         " \x85\x00", "{\"a\": 1}", "a,b", "'"]


def test_no_value_changes_in_any_format(spark, tmp_path):
    time = dt.datetime(2025, 3, 1, 4, 5, 6, 123456)
    rows = [(t, i * 10 ** 15, 0.1 * i, i % 2 == 0, time + dt.timedelta(microseconds=i), dt.date(2025, 1, 1 + i)) for i, t in enumerate(TEXTS)]
    rows += [(None,) * 6, ("", None, float("nan"), None, None, None), ("x", -1, float("-inf"), None, None, None), ("x", -1, 5e-324, None, None, None), rows[3]]
    df = spark.createDataFrame(rows, "text string, n long, x double, yes boolean, ts timestamp, `a day` date")
    paths = {fmt: str(tmp_path / fmt) for fmt in ("csv", "json", "parquet")}
    write_exact(df, paths["csv"], "csv")
    convert_format(spark, paths["csv"], paths["json"], "csv", "json", schema=df.schema)
    convert_format(spark, paths["json"], paths["parquet"], "json", "parquet", schema=df.schema)
    for fmt, path in paths.items():
        assert sorted(map(str, read_exact(spark, path, df.schema, fmt).collect())) == sorted(map(str, df.collect())), fmt
    single = spark.createDataFrame([(None,), ("",), (" ",)], "only string")
    write_exact(single, str(tmp_path / "single"), "csv")
    assert sorted(map(str, read_exact(spark, str(tmp_path / "single"), single.schema, "csv").collect())) == sorted(map(str, single.collect()))


def test_event_export_keeps_every_row(spark):
    root = data_root("sf0.001")
    given = spark.read.parquet(f"{root}/user_events.parquet")
    found = events.event_format_conversion(spark, root)
    assert found.dtypes == given.dtypes
    assert found.exceptAll(given).count() == 0 and given.exceptAll(found).count() == 0


def _shop(spark):
    shop = spark.createDataFrame([(1, 10, 3, " Pending "), (2, 10, -1, "pending"), (3, 99, 5, "pending"), (4, 11, 7, "completed"), (5, 11, 2, None)],
                                 "order_id long, product_id long, quantity int, status string")
    return shop, spark.createDataFrame([(10, 2), (11, 5), (12, 0)], "product_id long, units long")


@pytest.mark.parametrize("max_files", [1, 10])
def test_messages_are_the_same_for_any_trigger_and_after_a_restart(spark, tmp_path, max_files):
    src, out, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    features = spark.createDataFrame([(1, 2.0, 0), (2, 9.0, 4)], "user_id long, avg_time_spent double, total_purchases long")
    time = dt.datetime(2025, 3, 1, 10, 0, 0, 5)
    rows = [(f"e{i}", i % 3 or None, time, None if i % 4 else "click", i % 7, 40_000.0) for i in range(40)] + [("e1", 1, time, None, 1, 40_000.0)]
    df = spark.createDataFrame(rows, "event_id string, user_id long, event_ts timestamp, event_type string, web_visits int, salary double")
    df.limit(20).repartition(3).write.mode("append").parquet(src)
    jobs.high_risk_messages_stream(spark, src, df.schema, features, out, ckpt, max_files=max_files)
    df.exceptAll(df.limit(20)).repartition(2).write.mode("append").parquet(src)
    for _ in range(2):
        jobs.high_risk_messages_stream(spark, src, df.schema, features, out, ckpt, max_files=max_files)
    scored = jobs.churn_scored(df, features).filter("churn_risk > 0.7")
    got = jobs.decode_messages(spark.read.parquet(out), "user_id long, event_ts timestamp, churn_risk double, will_churn int").collect()
    assert sorted((r["key"], r["user_id"], r["event_ts"], r["churn_risk"], r["will_churn"]) for r in got if r["user_id"]) == sorted(
        (r["event_id"], r["user_id"], r["event_ts"], r["churn_risk"], r["will_churn"]) for r in scored.collect() if r["user_id"])
    assert len(got) == scored.count() > 10
    assert json.loads(got[0]["value"])["event_ts"] == "2025-03-01T10:00:00.000005Z"
