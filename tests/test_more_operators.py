"""Column jobs, joins, profiles, splits and hooks on hand-made frames."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from compare import data_root
from quillstone.functions import columns as C
from quillstone.operators.cleaning import apply_policy, apply_steps, downcast_types, fill_nulls, interpolate
from quillstone.plans import retrieval as retrieval_plans


def test_interpolate_leading_interior_trailing(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 1.0, None, None, 4.0, None])] + [("b", 0, None)]
    df = spark.createDataFrame(rows, "k string, t int, x double")
    got = {(r["k"], r["t"]): r["x_filled"] for r in interpolate(df, ["k"], ["t"], "x").collect()}
    assert [got[("a", i)] for i in range(6)] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert got[("b", 0)] is None


def test_downcast_types(spark):
    df = spark.createDataFrame([(1, 100000, 2.5, "x", "u1"), (120, 5, 3.5, "x", "u2"), (3, 6, 1.0, "x", "u3")],
                               "a bigint, b bigint, c double, d string, e string")
    got = {r["column_name"]: (r["suggested_type"], r["is_category"]) for r in downcast_types(df).collect()}
    assert got["a"] == ("tinyint", False) and got["b"] == ("int", False) and got["c"] == ("float", False)
    assert got["d"] == ("category", True) and got["e"] == ("string", False)


def test_policy_and_steps(spark):
    df = spark.createDataFrame([(30, 60000.0, "web_view"), (30, None, "nothing"), (70, 90000.0, "web_view")],
                               "age int, salary double, action string")
    rule = ("and", ("age", "between", (25, 60)), ("or", ("salary", ">=", 50000)), ("not", ("action", "=", "nothing")))
    assert [r[0] for r in df.select(apply_policy(df, rule)).collect()] == [True, False, False]
    out = apply_steps(df, [{"filter": "age < 50"}, {"add_column": ("double_age", "age * 2")},
                           {"aggregate": (["action"], {"n": "count(*)"})}])
    assert {r["action"]: r["n"] for r in out.collect()} == {"web_view": 1, "nothing": 1}
    filled = fill_nulls(df, {"salary": "mean"}).collect()
    assert filled[1]["salary"] == 75000.0


def test_column_jobs(spark):
    # Made-up contact text for the pattern checks.
    df = spark.createDataFrame([("Mail ana@x.io or visit https://a.b/c?d=1 \"hi\"", "10.0.0.1")], "t string, ip string")
    out = C.extract_patterns(df, "t").first()
    assert (out["email_user"], out["email_domain"]) == ("ana", "x.io")
    assert out["urls"] == ["https://a.b/c?d=1"] and out["quoted"] == ["hi"]
    flags = C.match_patterns(df, "ip", ["ipv4", "email"]).first()
    assert flags["is_ipv4"] and not flags["is_email"]
    arr = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0, 6.0],)], "a array<double>")
    r = arr.select(C.array_reshape("a", 2, 3).alias("c"), C.array_reshape("a", 2, 3, "F").alias("f"),
                   C.transpose(C.array_reshape("a", 2, 3), 2, 3).alias("t"),
                   C.array_mask("a", lambda x: x > 3).alias("m"),
                   C.array_mask("a", lambda x: x > 3, replace=0.0).alias("z"),
                   C.array_build(4, "linspace", 0.0, 1.0).alias("l"),
                   C.matmul_small("a", [[1, 0]] * 6).alias("mm")).first()
    assert r["c"] == [[1, 2, 3], [4, 5, 6]] and r["f"] == [[1, 3, 5], [2, 4, 6]]
    assert r["t"] == [[1, 4], [2, 5], [3, 6]] and r["m"] == [4, 5, 6] and r["z"] == [1, 2, 3, 0, 0, 0]
    assert [round(x, 6) for x in r["l"]] == [0.0, round(1 / 3, 6), round(2 / 3, 6), 1.0] and r["mm"] == [21.0, 0.0]
    vm = spark.createDataFrame([([1.0, 2.0], [4.0, 6.0])], "a array<double>, b array<double>")
    m = C.vector_math("a", "b")
    got = vm.select(m["dot"].alias("d"), m["distance"].alias("e")).first()
    assert got["d"] == 16.0 and got["e"] == 5.0
    js = spark.createDataFrame([('{"a": 1, "tags": ["x", "y"]}',)], "j string")
    q = C.nested_query(js, "j", {"a": ("$.a", "int")}, {"has_xy": ("$.tags", ["x", "y"])}).first()
    assert q["a"] == 1 and q["has_xy"]
    p = C.parse_json(js, "j", "a int, tags array<string>", "p_").first()
    assert p["p_a"] == 1 and p["p_tags"] == ["x", "y"]


def test_structured_chunk_plan_runs(spark):
    out = retrieval_plans.document_structured_chunks(spark, data_root("sf0.01"))
    assert out.count() > 0 and math.isfinite(out.agg(F.max("n_chars")).first()[0])
