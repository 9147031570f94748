"""Product-event jobs over ``user_events``: features, funnels, activity, freshness, anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import clean_text
from ..operators import analytics, features, quality, windows
from ..operators.cleaning import latest_by
from ..operators.joins import join_asof
from ..session import work_dir
from ..sources.exchange import read_exact, write_exact
from ..sources.tables import convert_format, file_inventory, read_table, scan_partition, write_parquet

FEATURES_AS_OF = "2025-06-01 00:00:00"
FUNNEL_STEPS = ["page_view", "click", "form_submit", "purchase"]

UNIQUE_EVENTS_SQL = """ue AS (SELECT * FROM user_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1)"""


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_events")


def unique_events(spark: SparkSession, root: str, columns=None, where: Column | None = None) -> DataFrame:
    """One row per event_id (redeliveries collapse to their first-ingested copy).

    Redelivered copies differ only in ``ingest_ts``, so the condition ``where`` and the
    requested ``columns`` apply before the deduplicating shuffle, in the scan itself.
    """
    events = _events(spark, root)
    if where is not None:
        events = events.filter(where)
    if columns is not None:
        keep = list(dict.fromkeys(["event_id", "ingest_ts", *columns]))
        events = events.select(*keep)
    return latest_by(events, ["event_id"], ["ingest_ts"], earliest=True)


# ---------------------------------------------------------------- features

USER_FEATURES_SQL = f"""WITH {UNIQUE_EVENTS_SQL}
SELECT user_id, count(*) AS total_events, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
  avg(time_spent) AS avg_time_spent, coalesce(sum(amount), 0) AS total_revenue,
  count(amount) AS total_purchases, avg(amount) AS avg_purchase,
  min(event_ts) AS first_activity, max(event_ts) AS last_activity,
  max(event_ts) >= TIMESTAMPTZ '{FEATURES_AS_OF}+00' - INTERVAL 30 DAY AS active_30d
FROM ue WHERE user_id IS NOT NULL AND event_ts < TIMESTAMPTZ '{FEATURES_AS_OF}+00'
GROUP BY user_id"""


def user_features(spark: SparkSession, root: str, as_of: str = FEATURES_AS_OF) -> DataFrame:
    """Per-user behaviour features as of a time: the feature-store source table."""
    cols = ["user_id", "event_ts", "event_type", "time_spent", "amount"]
    known = F.col("user_id").isNotNull() & (F.col("event_ts") < F.lit(as_of).cast("timestamp"))
    return features.user_features(unique_events(spark, root, cols, known), as_of)


FEATURE_STORE_REFRESH_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
f AS (SELECT user_id, event_ts, event_id, web_visits, email_opens, salary FROM ue
      WHERE user_id IS NOT NULL AND event_ts >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
        AND event_ts < TIMESTAMPTZ '2025-06-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT 'user' AS namespace, user_id, event_ts AS feature_ts, web_visits, email_opens, salary,
       event_ts + INTERVAL 24 HOUR AS expires_at
FROM f WHERE event_ts + INTERVAL 24 HOUR > TIMESTAMPTZ '2025-05-31 12:00:00+00'"""


def feature_store_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Materialise the latest feature row per user for May with a 24-hour expiry, serve every
    user at once at the serve time, and prune expired rows (report kept under the store)."""
    start, end = "2025-05-01 00:00:00", "2025-06-01 00:00:00"
    in_period = (F.col("user_id").isNotNull() & (F.col("event_ts") >= F.lit(start).cast("timestamp"))
                 & (F.col("event_ts") < F.lit(end).cast("timestamp")))
    rows = unique_events(spark, root, ["user_id", "event_ts", "web_visits", "email_opens", "salary"], in_period)
    store_root = work_dir(spark, "feature_store")
    store = features.materialize_features(
        rows, "user_id", "event_ts", ["web_visits", "email_opens", "salary"],
        start, end, ttl_hours=24, namespace="user",
        path=f"{store_root}/store", tie="event_id")
    table = spark.read.parquet(store)
    ids = _events(spark, root).select("user_id").distinct()
    served = features.get_features(table, ids, "user_id", "2025-05-31 12:00:00")
    report = features.prune_features(table, "2025-05-31 12:00:00", f"{store_root}/pruned")
    write_parquet(report, f"{store_root}/prune_report")
    return served.select("namespace", "user_id", "feature_ts", "web_visits", "email_opens",
                         "salary", "expires_at")


POINT_IN_TIME_FEATURES_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
f AS (SELECT user_id, event_ts, event_id, web_visits, email_opens, salary FROM ue WHERE user_id IS NOT NULL),
m AS (SELECT x.exposure_id, f.event_ts, f.web_visits, f.email_opens, f.salary
      FROM ab_exposures x JOIN f ON f.user_id = x.user_id AND f.event_ts <= x.exposed_at
        AND f.event_ts >= x.exposed_at - INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY x.exposure_id ORDER BY f.event_ts DESC, f.event_id DESC) = 1)
SELECT x.exposure_id, x.user_id, x.exposed_at, m.event_ts AS feature_ts, m.web_visits, m.email_opens, m.salary
FROM ab_exposures x LEFT JOIN m USING (exposure_id)"""


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Each exposure with the user's latest event features at or before it, within one day."""
    exposures = read_table(spark, root, "ab_exposures", ["exposure_id", "user_id", "exposed_at"])
    feats = unique_events(spark, root, ["user_id", "event_ts", "web_visits", "email_opens", "salary"]).filter(
        F.col("user_id").isNotNull()).select("user_id", "event_ts", "event_id", "web_visits", "email_opens", "salary")
    return join_asof(exposures, feats, "user_id", "exposed_at", "event_ts",
                     ["web_visits", "email_opens", "salary"], tolerance_s=86400, tie="event_id")


# ---------------------------------------------------------------- funnels and activity

EVENT_FUNNEL_SQL = """WITH steps AS (SELECT * FROM (VALUES (1, 'page_view'), (2, 'click'), (3, 'form_submit'),
    (4, 'purchase')) t(step_order, step)),
c AS (SELECT event_type, count(DISTINCT user_id) AS users FROM user_events WHERE user_id IS NOT NULL GROUP BY 1),
j AS (SELECT CAST(step_order AS INTEGER) AS step_order, step, coalesce(users, 0) AS users
      FROM steps LEFT JOIN c ON c.event_type = steps.step)
SELECT step_order, step, users,
  CASE WHEN lag(users) OVER (ORDER BY step_order) = 0 THEN NULL
       ELSE users / lag(users) OVER (ORDER BY step_order) END AS conversion_from_prev,
  lag(users) OVER (ORDER BY step_order) - users AS drop_off,
  CASE WHEN first_value(users) OVER (ORDER BY step_order) = 0 THEN NULL
       ELSE users / first_value(users) OVER (ORDER BY step_order) END AS overall_rate
FROM j"""


def event_funnel(spark: SparkSession, root: str, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Distinct users per funnel step in a period, with conversion, drop-off and overall rate."""
    ev = _events(spark, root).select("user_id", "event_type", "event_ts")
    if start:
        ev = ev.filter(F.col("event_ts") >= F.lit(start).cast("timestamp"))
    if end:
        ev = ev.filter(F.col("event_ts") < F.lit(end).cast("timestamp"))
    return analytics.funnel(spark, ev, FUNNEL_STEPS)


DAILY_ACTIVITY_METRICS_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
d AS (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM ue)
SELECT event_date, count(*) AS actions, count(DISTINCT user_id) AS unique_users,
  avg(time_spent) AS avg_time_spent, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(DISTINCT event_date) AS active_days
FROM d GROUP BY ROLLUP (event_date)"""


def daily_activity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily actions, unique users, mean time spent and purchases, plus an all-days row
    (``event_date`` NULL) whose ``active_days`` counts the distinct active dates."""
    ev = unique_events(spark, root, ["user_id", "event_ts", "time_spent", "event_type"]).withColumn(
        "event_date", F.to_date("event_ts"))
    return ev.rollup("event_date").agg(
        F.count("*").alias("actions"), F.countDistinct("user_id").alias("unique_users"),
        F.avg("time_spent").alias("avg_time_spent"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.countDistinct("event_date").alias("active_days"))


TRENDING_TAGS_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
t AS (SELECT event_id, unnest(list_distinct(CAST(json_extract(props, '$.tags') AS VARCHAR[]))) AS tag FROM ue
      WHERE event_ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY
        AND event_ts < TIMESTAMPTZ '2025-06-01 00:00:00+00'
        AND json_valid(props) AND json_type(props, '$.tags') = 'ARRAY'),
c AS (SELECT tag, count(*) AS mentions FROM t WHERE tag IS NOT NULL GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, tag) AS INTEGER) AS rank, tag, mentions
FROM c ORDER BY mentions DESC, tag LIMIT 5"""


def trending_tags(spark: SparkSession, root: str, as_of: str = FEATURES_AS_OF, days: int = 7,
                  k: int = 5) -> DataFrame:
    """The k most frequent property tags in the days before ``as_of`` (a top-k report)."""
    end = F.lit(as_of).cast("timestamp")
    recent = unique_events(spark, root, ["event_ts", "props"], (
        F.col("event_ts") >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col("event_ts") < end))
    tags = F.from_json("props", "struct<tags: array<string>>")
    counts = (recent.select("event_id", F.explode(F.array_distinct(tags["tags"])).alias("tag"))
              .filter(F.col("tag").isNotNull())
              .groupBy("tag").agg(F.count("*").alias("mentions")))
    top = counts.orderBy(F.desc("mentions"), "tag").limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.desc("mentions"), "tag")).alias("rank"),
                      "tag", "mentions")


HOURLY_EVENT_RESAMPLE_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
h AS (SELECT date_trunc('hour', timezone('UTC', event_ts)) AS hour, count(*) AS events,
             avg(time_spent) AS avg_time_spent, quantile_cont(time_spent, 0.95) AS p95_time_spent
      FROM ue GROUP BY 1),
cal AS (SELECT unnest(range((SELECT min(hour) FROM h), (SELECT max(hour) FROM h) + INTERVAL 1 HOUR,
                             INTERVAL 1 HOUR)) AS hour)
SELECT timezone('UTC', cal.hour) AS hour, coalesce(h.events, 0) AS events, h.avg_time_spent, h.p95_time_spent
FROM cal LEFT JOIN h USING (hour)"""


def hourly_event_resample(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of the activity span: events, mean and p95 time spent, empty hours included."""
    return windows.resample_hourly(unique_events(spark, root, ["event_ts", "time_spent"]), "event_ts",
                                   "time_spent", 0.95).select(
        "hour", "events", "avg_time_spent", "p95_time_spent")


def behavior_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Events from an unusual country or hour, or inside a five-minute burst."""
    ev = unique_events(spark, root, ["user_id", "event_ts", "country"]).filter(F.col("user_id").isNotNull())
    return analytics.behavior_anomalies(ev, "user_id", "event_ts", "country", "event_id")


BEHAVIOR_ANOMALIES_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
e AS (SELECT event_id, user_id, event_ts, country, hour(timezone('UTC', event_ts)) AS hr,
             floor(epoch(event_ts) / 300) AS b FROM ue WHERE user_id IS NOT NULL),
t AS (SELECT user_id, count(*) AS total, count(DISTINCT b) AS buckets FROM e GROUP BY 1),
c AS (SELECT user_id, country, count(*) AS nc FROM e GROUP BY 1, 2),
h AS (SELECT user_id, hr, count(*) AS nh FROM e GROUP BY 1, 2),
r AS (SELECT event_id, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
        RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS rate_5m FROM e),
s AS (SELECT e.event_id, e.user_id, e.event_ts, c.nc < 0.1 * t.total AS new_country,
             h.nh < 0.02 * t.total AS odd_hour, r.rate_5m > 3 * t.total / t.buckets AS burst, r.rate_5m
      FROM e JOIN t USING (user_id) JOIN c USING (user_id, country) JOIN h USING (user_id, hr)
      JOIN r USING (event_id))
SELECT * FROM s WHERE new_country OR odd_hour OR burst"""


APPROX_SKETCH_LG_K = 12


def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per UTC day and event type for dashboards over very large
    event tables: a DataSketches HLL sketch per group (about 1.6% relative standard error at
    lgK 12, exact for small groups); sketches of days can be merged for longer periods."""
    ev = _events(spark, root).filter(F.col("user_id").isNotNull())
    sketches = ev.groupBy(F.to_date("event_ts").alias("event_date"), "event_type").agg(
        F.hll_sketch_agg("user_id", APPROX_SKETCH_LG_K).alias("users_sketch"))
    return sketches.select("event_date", "event_type",
                           F.hll_sketch_estimate("users_sketch").alias("approx_users"))


EVENT_FRESHNESS_REPORT_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
d AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
             (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay, ingest_ts FROM ue),
a AS (SELECT event_date, count(*) AS events, quantile_cont(delay, 0.95) AS p95_delay_s,
             count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share, max(ingest_ts) AS last_in
      FROM d GROUP BY 1)
SELECT event_date, events, p95_delay_s, late_share,
  (epoch_us(timezone('UTC', CAST(event_date + INTERVAL 1 DAY AS TIMESTAMP))) - epoch_us(last_in)) / 1e6 AS freshness_s,
  p95_delay_s <= 300 AND late_share <= 0.05 AS meets_sla
FROM a"""


def event_freshness_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrival latency and freshness of user events against the service limits."""
    ev = unique_events(spark, root, ["event_ts"])
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / 1e6
    return quality.sla_report(ev, F.to_date("event_ts"), delay, "ingest_ts")


USER_EVENT_DEDUP_SQL = f"""WITH {UNIQUE_EVENTS_SQL}
SELECT event_id, user_id, event_ts, ingest_ts, lower(trim(event_type)) AS event_type, amount,
  epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000 AS is_late
FROM ue"""


def user_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate redelivered events (first-ingested copy wins) and write the clean table
    partitioned by event date; returns the written table."""
    ev = unique_events(spark, root, ["user_id", "event_ts", "event_type", "amount"]).select(
        "event_id", "user_id", "event_ts", "ingest_ts", clean_text("event_type").alias("event_type"),
        "amount",
        ((F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) > 3_600_000_000).alias("is_late"))
    out = work_dir(spark, "user_event_dedup")
    path = write_parquet(ev.withColumn("event_date", F.to_date("event_ts")), f"{out}/events",
                         partition_by=["event_date"])
    return spark.read.parquet(path).drop("event_date")


TIME_SPENT_INTERPOLATION_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
e AS (SELECT event_id, user_id, event_ts, time_spent,
        row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS pos FROM ue WHERE user_id IS NOT NULL),
n AS (SELECT *, last_value(CASE WHEN time_spent IS NOT NULL THEN pos END IGNORE NULLS) OVER w1 AS pp,
        last_value(time_spent IGNORE NULLS) OVER w1 AS pv,
        first_value(CASE WHEN time_spent IS NOT NULL THEN pos END IGNORE NULLS) OVER w2 AS np,
        first_value(time_spent IGNORE NULLS) OVER w2 AS nv FROM e
      WINDOW w1 AS (PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY user_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT event_id, user_id, event_ts, time_spent,
  CASE WHEN time_spent IS NOT NULL THEN time_spent WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
       ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS time_spent_filled
FROM n"""


def time_spent_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Missing time spent filled per user by linear interpolation in event order (leading
    gaps stay empty, trailing gaps carry the last value), for session-length features."""
    from ..operators.cleaning import interpolate
    ev = unique_events(spark, root, ["user_id", "event_ts", "time_spent"]).filter(
        F.col("user_id").isNotNull()).select("event_id", "user_id", "event_ts", "time_spent")
    return interpolate(ev, ["user_id"], ["event_ts", "event_id"], "time_spent", "time_spent_filled")


def event_format_conversion(spark: SparkSession, root: str) -> DataFrame:
    """The event export as CSV, converted to JSON lines and those to Parquet, without losing a value.

    Returns the rows read back from Parquet. ``sizes`` beside the files has each format's number of files, bytes,
    and reduction in percent of the CSV.
    """
    events, out = _events(spark, root), work_dir(spark, "event_format_conversion")
    paths = {fmt: f"{out}/{fmt}" for fmt in ("csv", "json", "parquet")}
    write_exact(events, paths["csv"], "csv")
    convert_format(spark, paths["csv"], paths["json"], "csv", "json", schema=events.schema)
    convert_format(spark, paths["json"], paths["parquet"], "json", "parquet", schema=events.schema)
    sizes = file_inventory(spark, paths.values()).withColumn("format", F.element_at(F.split("dataset", "/"), -1))
    whole = sizes.filter("format = 'csv'").select(F.col("bytes").alias("_csv"))
    write_parquet(sizes.crossJoin(F.broadcast(whole)).select(
        "format", "files", "bytes", (100 * (F.col("_csv") - F.col("bytes")) / F.col("_csv")).alias("reduction")), f"{out}/sizes")
    return read_exact(spark, paths["parquet"], events.schema, "parquet")


EVENT_FORMAT_CONVERSION_SQL = "SELECT * FROM user_events"


DAILY_PAGE_TRAFFIC_SQL = f"""WITH {UNIQUE_EVENTS_SQL}
SELECT split_part(page, '?', 1) AS path, count(*) AS views, count(DISTINCT user_id) AS users, avg(time_spent) AS avg_time_spent
FROM ue WHERE lower(trim(event_type)) = 'page_view' AND CAST(timezone('UTC', event_ts) AS DATE) = DATE '2025-04-15'
GROUP BY 1"""


def daily_page_traffic(spark: SparkSession, root: str, day: str = "2025-04-15", store: str | None = None) -> DataFrame:
    """Views, users and mean time per page on one day (UTC), from that day's partition of the stored events.

    ``store`` is a table of unique events partitioned by ``event_date``; without one, it is written first.
    """
    if store is None:
        unique = unique_events(spark, root, ["user_id", "event_ts", "event_type", "page", "time_spent"])
        store = write_parquet(unique.withColumn("event_date", F.to_date("event_ts")), f"{work_dir(spark, 'daily_page_traffic')}/events",
                              partition_by=["event_date"])
    views = scan_partition(spark, store, {"event_date": day}).filter(clean_text("event_type") == "page_view")
    return views.groupBy(F.substring_index("page", "?", 1).alias("path")).agg(
        F.count("*").alias("views"), F.countDistinct("user_id").alias("users"), F.avg("time_spent").alias("avg_time_spent"))
