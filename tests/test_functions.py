"""Column functions: rule presets at their boundaries, parsing, and distribution tails."""

import math

import pytest
from pyspark.sql import functions as F

from quillstone.functions import parsing, rules


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_salary_range_boundaries_and_null(spark):
    got = _one(spark, rules.bucketize("s", rules.SALARY_RANGE, null_label="Unknown"),
               [(29999.99,), (30000.0,), (69999.0,), (70000.0,), (None,)], "s double")
    assert got == ["Low", "Medium", "Medium", "High", "Unknown"]


def test_age_group_null_falls_to_oldest_group(spark):
    got = _one(spark, rules.bucketize("a", rules.AGE_GROUP), [(29,), (30,), (49,), (50,), (None,)], "a int")
    assert got == ["young", "middle", "middle", "senior", "senior"]


@pytest.mark.parametrize("salary,visits,action,expected", [
    (80000.0, 25, "form_submit", 75),      # both thresholds are strict: 0.20 + 0.20 + 0.35
    (80000.01, 26, "form_submit", 95),
    (None, None, None, 15),                # lowest terms only
    (float("nan"), 3, "  Email_Click ", 35),
    (50000.5, 11, "web_view", 50),
])
def test_stream_lead_score_in_hundredths(spark, salary, visits, action, expected):
    got = _one(spark, rules.lead_score_hundredths("s", "v", "a"), [(salary, visits, action)],
               "s double, v int, a string")
    assert got == [expected]


def test_score_bands_meet_thresholds_exactly(spark):
    df = spark.createDataFrame([(80001.0, 26, "web_view"), (60000.0, 11, "nothing")],
                               "salary double, web_visits int, last_action string")
    rows = rules.score_leads(df).select("score", "predicted_conversion", "band").collect()
    assert (rows[0]["score"], rows[0]["band"], rows[0]["predicted_conversion"]) == (0.7, "hot", 1)
    assert (rows[1]["score"], rows[1]["band"], rows[1]["predicted_conversion"]) == (0.4, "warm", 0)


def test_churn_risk_terms_add_and_null_salary_adds_nothing(spark):
    got = _one(spark, rules.churn_risk_hundredths("t", "v", "p", "s"),
               [(1.0, 1, 0, 10.0), (10.0, 5, 2, None), (4.9, 3, 0, 50000.0)],
               "t double, v int, p bigint, s double")
    assert got == [100, 0, 60]


def test_order_time_accepts_only_three_shapes(spark):
    rows = [("2025-03-01 10:11:12",), ("2025-03-01T10:11:12.5Z",), ("2025-03-01",), ("00/00/0000",),
            ("2025-02-30",), ("2025",), (None,), ("2025-03-01T10:11:12",)]
    got = _one(spark, parsing.parse_order_time("x").cast("string"), rows, "x string")
    assert got == ["2025-03-01 10:11:12", "2025-03-01 10:11:12.5", "2025-03-01 00:00:00", None, None, None,
                   None, None]


def test_day_first_or_iso_dates(spark):
    got = _one(spark, parsing.parse_day_first_or_iso_date("x").cast("string"),
               [("2024-09-15",), ("15/09/2024",), ("N/A",), (None,), (" 2024-01-02 ",)], "x string")
    assert got == ["2024-09-15", "2024-09-15", None, None, "2024-01-02"]


def test_md5_bucket_matches_python(spark):
    import hashlib
    got = _one(spark, parsing.hex_prefix_int(F.col("k")), [("42:7",)], "k string")
    assert got == [int(hashlib.md5(b"42:7").hexdigest()[:8], 16)]
