"""Feature-store jobs over tables: offline features, materialisation with expiry, serving, pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_features(events: DataFrame, as_of: str, user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """Per user, from events before ``as_of``: counts, page views, mean time spent, revenue,
    purchases, mean purchase, first and last activity, and activity within 30 days.

    One aggregate with map-side combining, so a very active user costs no more than a
    partial sum per task.
    """
    cut = F.lit(as_of).cast("timestamp")
    rows = events.filter(F.col(user).isNotNull() & (F.col(ts) < cut))
    return rows.groupBy(user).agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.avg("time_spent").alias("avg_time_spent"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_revenue"),
        F.count("amount").alias("total_purchases"),
        F.avg("amount").alias("avg_purchase"),
        F.min(ts).alias("first_activity"), F.max(ts).alias("last_activity"),
    ).withColumn("active_30d", F.col("last_activity") >= cut - F.expr("INTERVAL 30 DAYS"))


def materialize_features(rows: DataFrame, key: str, ts: str, cols: Sequence[str], start: str,
                         end: str, ttl_hours: int, namespace: str, path: str,
                         tie: str | None = None) -> str:
    """Latest feature row per entity in [start, end), stamped with an expiry, written
    partitioned by namespace (dynamic overwrite, so other namespaces stay)."""
    period = rows.filter((F.col(ts) >= F.lit(start).cast("timestamp")) & (F.col(ts) < F.lit(end).cast("timestamp")))
    order = F.struct(F.col(ts), F.col(tie or ts))
    latest = period.groupBy(key).agg(F.max_by(F.struct(F.col(ts).alias("feature_ts"), *cols), order).alias("_r"))
    store = latest.select(
        F.lit(namespace).alias("namespace"), key, "_r.*").withColumn(
        "expires_at", F.col("feature_ts") + F.expr(f"INTERVAL {int(ttl_hours)} HOURS"))
    (store.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("namespace").parquet(path))
    return path


def get_features(store: DataFrame, ids: DataFrame, key: str, as_of: str) -> DataFrame:
    """Fetch many entities at once; missing and expired ones are left out."""
    live = store.filter(F.col("expires_at") > F.lit(as_of).cast("timestamp"))
    return live.join(ids.select(key).distinct(), key, "left_semi")


def prune_features(store: DataFrame, as_of: str, path: str, drop_namespaces: Sequence[str] = ()) -> DataFrame:
    """Write the store without expired rows and dropped namespaces to the new folder ``path``.

    Returns the kept and removed row counts per namespace.
    """
    expired = (F.col("expires_at") <= F.lit(as_of).cast("timestamp")) | F.col("namespace").isin(list(drop_namespaces))
    store.filter(~expired).write.partitionBy("namespace").parquet(path)
    return store.groupBy("namespace").agg(F.count_if(~expired).alias("kept"),
                                          F.count_if(expired).alias("removed"))
