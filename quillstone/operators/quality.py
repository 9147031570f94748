"""Data-quality profiles: nulls, duplicates, outliers, rule checks.

Every profile is a single aggregate over the table (plus one broadcast one-row
statistics join for outliers), turned into rows with ``unpivot``/``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .aggregates import with_percentiles


def _missing(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    m = F.col(c).isNull()
    if dtype in ("double", "float"):
        m = m | F.isnan(c)
    return m


def null_profile(df: DataFrame) -> DataFrame:
    """Type, null count and null percentage of every column (NaN counts as null)."""
    wide = df.agg(F.count("*").alias("_rows"),
                  *[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    items = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                      F.col(f"n{i}").alias("null_count"))
             for i, (c, t) in enumerate(df.dtypes)]
    return (wide.select("_rows", F.explode(F.array(*items)).alias("x"))
            .select("x.*", (F.lit(100.0) * F.col("x.null_count") / F.col("_rows")).alias("null_pct")))


def duplicate_profile(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Duplicate rows (whole-row or by key) and their rate."""
    keyed = df.select(*keys) if keys else df
    counts = keyed.groupBy(*keyed.columns).agg(F.count("*").alias("_n"))
    return counts.agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("duplicate_rows")) \
        .withColumn("duplicate_rate", F.col("duplicate_rows") / F.col("rows"))


def outlier_profile(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> DataFrame:
    """Per column, values strictly outside mean +/- k sample deviations (constant columns
    are skipped: ``skipped`` is true and the count is NULL)."""
    clean = df.select(*[F.when(_missing(df, c), None).otherwise(F.col(c)).cast("double").alias(c)
                        for c in cols])
    stats = clean.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.stddev_samp(c).alias(f"s_{c}") for c in cols])
    flagged = clean.crossJoin(F.broadcast(stats)).agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.abs(F.col(c) - F.col(f"m_{c}")) > k * F.col(f"s_{c}")).alias(f"o_{c}")
          for c in cols],
        *[F.first(f"s_{c}").alias(f"s_{c}") for c in cols])
    items = [F.struct(F.lit(c).alias("column_name"),
                      F.when(F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) == 0, None)
                      .otherwise(F.col(f"o_{c}")).alias("outliers"),
                      (F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) == 0).alias("skipped"))
             for c in cols]
    return (flagged.select("_rows", F.explode(F.array(*items)).alias("x"))
            .select("x.*", (F.lit(100.0) * F.col("x.outliers") / F.col("_rows")).alias("outlier_pct")))


def quality_score(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """One-row quality summary: duplicates, mean null percentage, mean outlier percentage,
    the weighted ``quality_score`` and a ``normalized_score`` that uses fractions throughout."""
    total = df.agg(F.count("*").alias("total_rows"))
    distinct = df.dropDuplicates().agg(F.count("*").alias("_distinct"))
    nulls = null_profile(df).agg(F.avg("null_pct").alias("mean_null_pct"))
    outliers = (outlier_profile(df, numeric_cols).filter(~F.col("skipped"))
                .agg(F.coalesce(F.avg("outlier_pct"), F.lit(0.0)).alias("mean_outlier_pct")))
    row = total.crossJoin(distinct).crossJoin(nulls).crossJoin(outliers)
    dup = F.col("total_rows") - F.col("_distinct")
    frac = dup / F.col("total_rows")
    return row.select(
        "total_rows", dup.alias("duplicate_rows"), frac.alias("dup_fraction"),
        "mean_null_pct", "mean_outlier_pct",
        F.greatest(F.lit(0.0), 100 - 30 * frac - 40 * F.col("mean_null_pct")
                   - 30 * F.col("mean_outlier_pct")).alias("quality_score"),
        F.greatest(F.lit(0.0), 100 - 30 * frac - 40 * F.col("mean_null_pct") / 100
                   - 30 * F.col("mean_outlier_pct") / 100).alias("normalized_score"))


def check_expectations(df: DataFrame, rules: Sequence[tuple[str, Column]],
                       distinct_rules: Sequence[tuple[str, str]] = (),
                       duplicate_rule: str | None = None, max_duplicate_rate: float = 0.01) -> DataFrame:
    """Evaluate rules in one aggregate and report failures, percentage and verdict per rule.

    ``rules`` are (name, failing-row predicate); ``distinct_rules`` are (name, column)
    uniqueness checks counting non-null rows minus distinct non-null values; the
    duplicate rule counts repeated whole rows and passes below ``max_duplicate_rate``.
    """
    wide = df.agg(F.count("*").alias("_rows"),
                  *[F.count_if(pred).alias(f"r{i}") for i, (_, pred) in enumerate(rules)],
                  *[(F.count(c) - F.countDistinct(c)).alias(f"u{i}")
                    for i, (_, c) in enumerate(distinct_rules)])
    items = [F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("failures"), F.lit(False).alias("_dup"))
             for i, (n, _) in enumerate(rules)]
    items += [F.struct(F.lit(n).alias("rule"), F.col(f"u{i}").alias("failures"), F.lit(False).alias("_dup"))
              for i, (n, _) in enumerate(distinct_rules)]
    if duplicate_rule:
        distinct = df.dropDuplicates().agg(F.count("*").alias("_distinct"))
        wide = wide.crossJoin(distinct)
        items.append(F.struct(F.lit(duplicate_rule).alias("rule"),
                              (F.col("_rows") - F.col("_distinct")).alias("failures"),
                              F.lit(True).alias("_dup")))
    out = wide.select("_rows", F.explode(F.array(*items)).alias("x")).select("_rows", "x.*")
    return out.select(
        "rule", F.col("failures").cast("bigint").alias("failures"),
        (F.lit(100.0) * F.col("failures") / F.col("_rows")).alias("failure_pct"),
        F.when(F.col("_dup"), F.col("failures") / F.col("_rows") < max_duplicate_rate)
        .otherwise(F.col("failures") == 0).alias("passed"))


def sla_report(df: DataFrame, date: Column, delay_s: Column, ingest_ts: str,
               p95_limit_s: float = 300.0, late_after_s: float = 3600.0,
               max_late_share: float = 0.05) -> DataFrame:
    """Per day: events, p95 arrival delay, share later than ``late_after_s``, freshness
    (end of day minus the latest arrival) and whether the service limits are met."""
    staged = df.select(date.alias("event_date"), delay_s.alias("_delay"), F.col(ingest_ts).alias("_in"))
    daily = with_percentiles(staged, ["event_date"], "_delay", {"p95_delay_s": 0.95}, [
        F.count("*").alias("events"),
        (F.count_if(F.col("_delay") > late_after_s) / F.count("*")).alias("late_share"),
        F.max("_in").alias("_last_in")])
    end_of_day = F.unix_micros(F.date_add("event_date", 1).cast("timestamp"))
    return daily.select(
        "event_date", "events", "p95_delay_s", "late_share",
        ((end_of_day - F.unix_micros("_last_in")) / 1e6).alias("freshness_s"),
        ((F.col("p95_delay_s") <= p95_limit_s) & (F.col("late_share") <= max_late_share))
        .alias("meets_sla"))
