"""Order analytics jobs over the web-shop export (``shop_orders``) and its catalogue.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the raw tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import clean_text, parse_order_time, to_cents
from ..functions.rules import value_tier
from ..operators import aggregates, lakehouse, publishing, windows
from ..operators.cleaning import latest_by, update_where
from ..session import materialize, work_dir
from ..sources.tables import read_table, write_parquet

ACTIVITY_START = "2025-03-01"
ACTIVITY_END = "2025-05-31"

# ---------------------------------------------------------------- shared SQL

ORDER_TIME_SQL = (
    r"CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}"
    r"|T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z)?') "
    r"THEN TRY_CAST(replace(replace(order_ts, 'T', ' '), 'Z', '') AS TIMESTAMP) END")

LATEST_ORDERS_SQL = """latest_orders AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
)"""

SILVER_CTE_SQL = LATEST_ORDERS_SQL + f""",
silver AS (
  SELECT order_id, CAST(ot AS DATE) AS order_date, customer_id, product_id,
         lower(trim(category)) AS category, quantity,
         CAST(round(CASE WHEN amount IS NULL OR isnan(amount) OR amount <= 0 THEN 0
                         ELSE amount END, 2) AS DECIMAL(18,2)) AS amount,
         lower(trim(status)) AS status, ot AS order_time, lower(trim(channel)) AS channel,
         exported_at
  FROM (SELECT *, {ORDER_TIME_SQL} AS ot FROM latest_orders)
  WHERE customer_id IS NOT NULL AND ot IS NOT NULL AND lower(trim(status)) = 'completed'
)"""

ORDER_SILVER_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT order_id, order_date, customer_id, product_id, category, quantity, amount, status
FROM silver"""


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def _silver(spark: SparkSession, root: str, extra=()) -> DataFrame:
    return lakehouse.silver_orders(_orders(spark, root), extra)


def order_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders: one row per completed order with valid customer and time."""
    return _silver(spark, root)


# ---------------------------------------------------------------- medallion and gold

ORDER_MEDALLION_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT category, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM silver GROUP BY category"""


def order_medallion(spark: SparkSession, root: str, lake: str | None = None,
                    load_time: str | None = None) -> DataFrame:
    """Land raw orders as bronze, clean to silver, aggregate gold revenue by category.

    The layers are written under ``lake``, or a new folder of the shared root. ``load_time``
    names the load: running it again replaces its rows.
    """
    load_ts = F.lit(load_time).cast("timestamp") if load_time else None
    return lakehouse.medallion_pipeline(spark, _orders(spark, root), lake or work_dir(spark, "order_medallion"), load_ts)


REVENUE_BY_CUSTOMER_MONTH_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT 'day' AS grain, order_date AS period_start, CAST(NULL AS BIGINT) AS customer_id,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM silver GROUP BY order_date
UNION ALL
SELECT 'customer_month', CAST(date_trunc('month', order_date) AS DATE), customer_id,
       CAST(sum(amount) AS DECIMAL(18,2)), count(*), CAST(sum(amount) AS DOUBLE) / count(*),
       count(DISTINCT customer_id)
FROM silver GROUP BY 2, 3"""


def revenue_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    """Gold revenue by day and by customer-month, in one table told apart by ``grain``."""
    silver = _silver(spark, root)
    cols = ["grain", "period_start", "customer_id", "revenue", "order_count",
            "avg_order_value", "unique_customers"]
    by_day = (lakehouse.gold_revenue(silver, [F.col("order_date").alias("period_start")])
              .withColumn("grain", F.lit("day"))
              .withColumn("customer_id", F.lit(None).cast("bigint")))
    by_month = (lakehouse.gold_revenue(
        silver, [F.trunc("order_date", "month").alias("period_start"), "customer_id"])
        .withColumn("grain", F.lit("customer_month")))
    return by_day.select(*cols).unionByName(by_month.select(*cols))


# ---------------------------------------------------------------- calendars and trends

CATEGORY_DAILY_CTE_SQL = SILVER_CTE_SQL + f""",
cats AS (SELECT DISTINCT category FROM silver WHERE category IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{ACTIVITY_START}',
         DATE '{ACTIVITY_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
daily AS (SELECT category, order_date AS day, sum(amount) AS revenue, count(*) AS orders
          FROM silver WHERE category IS NOT NULL GROUP BY 1, 2),
cdr AS (
  SELECT c.category, d.day, CAST(coalesce(x.revenue, 0) AS DECIMAL(18,2)) AS revenue,
         coalesce(x.orders, 0) AS orders,
         max(CASE WHEN x.orders IS NOT NULL THEN d.day END) OVER (
           PARTITION BY c.category ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS last_order_date
  FROM cats c CROSS JOIN days d LEFT JOIN daily x ON x.category = c.category AND x.day = d.day
)"""

CATEGORY_DAILY_REVENUE_SQL = f"WITH {CATEGORY_DAILY_CTE_SQL}\nSELECT * FROM cdr"


def _category_daily(silver: DataFrame) -> DataFrame:
    daily = (silver.filter(F.col("category").isNotNull())
             .groupBy("category", F.col("order_date").alias("day"))
             .agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"),
                  F.count("*").alias("orders")))
    return windows.fill_date_gaps(daily, ["category"], "day", ACTIVITY_START, ACTIVITY_END,
                                  sums=["revenue", "orders"], last_date_name="last_order_date")


def category_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily revenue per category over the activity period, zero-filled."""
    return _category_daily(_silver(spark, root)).select(
        "category", "day", "revenue", "orders", "last_order_date")


CATEGORY_REVENUE_TREND_SQL = f"""WITH {CATEGORY_DAILY_CTE_SQL}
SELECT category, day, revenue,
  CAST(sum(revenue) OVER w_run AS DECIMAL(18,2)) AS running_total,
  avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY category ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7,
  lag(revenue) OVER (PARTITION BY category ORDER BY day) AS prev_revenue,
  CASE WHEN lag(revenue) OVER (PARTITION BY category ORDER BY day) = 0 THEN NULL
       ELSE round(CAST(100 * (revenue - lag(revenue) OVER (PARTITION BY category ORDER BY day))
                  / lag(revenue) OVER (PARTITION BY category ORDER BY day) AS DOUBLE), 2) END AS pct_change,
  first_value(revenue) OVER w_all AS first_revenue,
  last_value(revenue) OVER w_all AS last_revenue
FROM cdr
WINDOW w_run AS (PARTITION BY category ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w_all AS (PARTITION BY category ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def category_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Running total, 7-row moving average and day-over-day change of category revenue."""
    daily = _category_daily(_silver(spark, root))
    w = Window.partitionBy("category").orderBy("day")
    w_run = w.rowsBetween(Window.unboundedPreceding, 0)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("revenue").over(w)
    return daily.select(
        "category", "day", "revenue",
        F.sum("revenue").over(w_run).cast("decimal(18,2)").alias("running_total"),
        F.avg(F.col("revenue").cast("double")).over(w.rowsBetween(-6, 0)).alias("moving_avg_7"),
        prev.alias("prev_revenue"),
        F.round(F.try_divide((F.col("revenue") - prev) * 100, prev).cast("double"), 2)
        .alias("pct_change"),
        F.first("revenue").over(w_all).alias("first_revenue"),
        F.last("revenue").over(w_all).alias("last_revenue"))


# ---------------------------------------------------------------- product ranking

PRODUCT_REVENUE_CTE_SQL = SILVER_CTE_SQL + """,
prod_rev AS (
  SELECT s.product_id, p.category, CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue
  FROM silver s JOIN products p ON p.product_id = s.product_id
  GROUP BY s.product_id, p.category
)"""

PRODUCT_REVENUE_RANK_SQL = f"""WITH {PRODUCT_REVENUE_CTE_SQL}
SELECT product_id, category, revenue,
  CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS row_num,
  CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS dense_rank,
  CAST(ntile(4) OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS quartile,
  CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) AS share_of_category
FROM prod_rev"""


def _product_revenue(spark: SparkSession, root: str) -> DataFrame:
    silver = _silver(spark, root).select("product_id", "amount")
    products = read_table(spark, root, "products", ["product_id", "category"])
    per_product = silver.groupBy("product_id").agg(F.sum("amount").alias("revenue"))
    return (per_product.join(products, "product_id")
            .select("product_id", "category", F.col("revenue").cast("decimal(18,2)").alias("revenue")))


def product_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank products by revenue within category and place them in overall quartiles.

    Revenue is pre-aggregated to one row per product before any window, so the global
    quartile window sorts catalogue-sized input, never order-sized input.
    """
    rev = _product_revenue(spark, root)
    ranked = windows.rank_rows(rev, ["category"], [F.desc("revenue")], [F.asc("product_id")])
    total = F.sum("revenue").over(Window.partitionBy("category"))
    return ranked.select(
        "product_id", "category", "revenue", F.col("row_num").cast("int"),
        F.col("rank").cast("int"), F.col("dense_rank").cast("int"),
        F.ntile(4).over(Window.orderBy(F.desc("revenue"), "product_id")).alias("quartile"),
        (F.col("revenue").cast("double") / total.cast("double")).alias("share_of_category"))


TOP_PRODUCTS_SQL = f"""WITH {PRODUCT_REVENUE_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, r.product_id) AS INTEGER) AS rank,
       r.product_id, p.product_name, revenue
FROM prod_rev r JOIN products p ON p.product_id = r.product_id
ORDER BY revenue DESC, r.product_id LIMIT 10"""


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products with the highest silver revenue (a top-k report)."""
    rev = _product_revenue(spark, root)
    top = rev.orderBy(F.desc("revenue"), "product_id").limit(k)
    names = read_table(spark, root, "products", ["product_id", "product_name"])
    return (top.join(names, "product_id")
            .select(F.row_number().over(Window.orderBy(F.desc("revenue"), "product_id")).alias("rank"),
                    "product_id", "product_name", "revenue"))


# ---------------------------------------------------------------- amount profiles

ORDER_AMOUNT_PROFILE_SQL = f"""WITH {LATEST_ORDERS_SQL},
o AS (SELECT lower(trim(category)) AS category, amount FROM latest_orders WHERE amount IS NOT NULL),
s AS (
  SELECT category, count(amount) AS count, avg(amount) AS mean, stddev_samp(amount) AS stddev,
    min(amount) AS min, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS median,
    quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.95) AS p95,
    quantile_cont(amount, 0.99) AS p99, max(amount) AS max
  FROM o GROUP BY category)
SELECT s.*, p75 + 1.5 * (p75 - p25) AS fence,
  (SELECT count(*) FROM o WHERE o.category IS NOT DISTINCT FROM s.category
     AND o.amount > s.p75 + 1.5 * (s.p75 - s.p25)) AS outliers
FROM s"""


def order_amount_profile(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics and the upper outlier fence of order amounts per category."""
    latest = latest_by(_orders(spark, root), ["order_id"], ["exported_at"])
    rows = materialize(latest.filter(F.col("amount").isNotNull())
                       .select(clean_text("category").alias("category"), "amount"))
    return aggregates.amount_profile(rows, "category", "amount")


ORDER_AMOUNT_HISTOGRAM_SQL = f"""WITH {LATEST_ORDERS_SQL},
o AS (SELECT amount FROM latest_orders WHERE amount > 0),
st AS (SELECT min(amount) AS lo, max(amount) AS hi, count(*) AS n, (max(amount) - min(amount)) / 20 AS w FROM o),
b AS (SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((amount - lo) / w) + 1, 20) END AS INTEGER) AS bin,
             count(*) AS c FROM o, st GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT bins.bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper,
       coalesce(b.c, 0) AS count,
       CASE WHEN n * w = 0 THEN NULL ELSE coalesce(b.c, 0) / (n * w) END AS density
FROM bins CROSS JOIN st LEFT JOIN b ON b.bin = bins.bin"""


def order_amount_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of positive order amounts with counts and density."""
    latest = latest_by(_orders(spark, root), ["order_id"], ["exported_at"])
    return aggregates.histogram(latest.filter(F.col("amount") > 0), "amount", bins)


# ---------------------------------------------------------------- pivot, per-customer metrics

CHANNELS = ["web", "app", "store", "phone"]

CHANNEL_REVENUE_PIVOT_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
  CAST(coalesce(sum(amount) FILTER (WHERE channel = 'web'), 0) AS DECIMAL(18,2)) AS web,
  CAST(coalesce(sum(amount) FILTER (WHERE channel = 'app'), 0) AS DECIMAL(18,2)) AS app,
  CAST(coalesce(sum(amount) FILTER (WHERE channel = 'store'), 0) AS DECIMAL(18,2)) AS store,
  CAST(coalesce(sum(amount) FILTER (WHERE channel = 'phone'), 0) AS DECIMAL(18,2)) AS phone,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
FROM silver GROUP BY 1"""


def channel_revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly silver revenue with one column per sales channel and a total."""
    silver = _silver(spark, root, extra=["channel"])
    out = aggregates.pivot_sum(silver.withColumn("month", F.trunc("order_date", "month")),
                               ["month"], "channel", CHANNELS, "amount")
    return out.select("month", *[F.col(c).cast("decimal(18,2)").alias(c) for c in CHANNELS + ["total"]])


DAILY_CUSTOMER_METRICS_SQL = f"""WITH {LATEST_ORDERS_SQL},
o AS (SELECT customer_id, {ORDER_TIME_SQL} AS ot, amount, lower(trim(status)) AS status
      FROM latest_orders),
k AS (SELECT * FROM o WHERE ot IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
        AND customer_id IN (SELECT customer_id FROM crm_customers))
SELECT customer_id, CAST(ot AS DATE) AS order_date, count(*) AS orders, sum(amount) AS total_spend,
       avg(amount) AS avg_order, count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       timezone('UTC', max(ot)) AS last_order_time
FROM k GROUP BY 1, 2"""


def daily_customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per known customer and UTC day: orders, spend, mean order, completed orders, last time."""
    latest = latest_by(_orders(spark, root), ["order_id"], ["exported_at"])
    known = read_table(spark, root, "crm_customers", ["customer_id"])
    rows = (latest.select("customer_id", parse_order_time("order_ts").alias("order_time"),
                          "amount", clean_text("status").alias("status"))
            .filter(F.col("order_time").isNotNull() & F.col("customer_id").isNotNull()
                    & F.col("amount").isNotNull())
            .join(known, "customer_id", "left_semi"))
    return rows.groupBy("customer_id", F.to_date("order_time").alias("order_date")).agg(
        F.count("*").alias("orders"), F.sum("amount").alias("total_spend"),
        F.avg("amount").alias("avg_order"),
        F.count_if(F.col("status") == "completed").alias("completed_orders"),
        F.max("order_time").alias("last_order_time"))


COHORT_RETENTION_SQL = f"""WITH {SILVER_CTE_SQL},
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
           FROM silver GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM silver),
j AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.m) AS INTEGER) AS month_offset,
             a.customer_id FROM act a JOIN firsts f USING (customer_id))
SELECT j.cohort_month, month_offset, s.cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / s.cohort_size AS retention
FROM j JOIN sizes s USING (cohort_month) WHERE month_offset BETWEEN 0 AND 2
GROUP BY 1, 2, 3"""


def cohort_retention(spark: SparkSession, root: str, offsets: int = 2) -> DataFrame:
    """Active customers per first-order-month cohort in the months after, with retention."""
    silver = materialize(_silver(spark, root).select("customer_id", "order_date"))
    firsts = silver.groupBy("customer_id").agg(
        F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = silver.select("customer_id", F.trunc("order_date", "month").alias("m")).distinct()
    joined = (active.join(firsts, "customer_id")
              .withColumn("month_offset",
                          F.months_between("m", "cohort_month").cast("int"))
              .filter(F.col("month_offset").between(0, offsets)))
    counts = joined.groupBy("cohort_month", "month_offset").agg(
        F.count("*").alias("active_customers"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


CUSTOMER_LTV_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT order_id, customer_id,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_time, order_id) AS INTEGER) AS order_number,
  CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY order_time, order_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_value,
  CAST(sum(amount) OVER (PARTITION BY customer_id) AS DECIMAL(18,2)) AS lifetime_value,
  CASE WHEN sum(amount) OVER (PARTITION BY customer_id) > 10000 THEN 'VIP'
       WHEN sum(amount) OVER (PARTITION BY customer_id) > 5000 THEN 'Premium'
       WHEN sum(amount) OVER (PARTITION BY customer_id) > 1000 THEN 'Regular' ELSE 'New' END AS tier,
  date_diff('day', max(order_date) OVER (PARTITION BY customer_id), DATE '2025-06-01') > 90 AS at_risk
FROM silver"""


def customer_ltv(spark: SparkSession, root: str, as_of: str = "2025-06-01") -> DataFrame:
    """Per order: the customer's order number, running lifetime value, tier and at-risk flag.

    Running values are computed inside (customer, month) slices with per-month offsets,
    so a customer holding a large share of all orders never lands in a single task.
    """
    silver = materialize(_silver(spark, root, extra=["order_time"]))
    running = windows.chunked_running(
        silver, ["customer_id"], F.trunc("order_date", "month"),
        [F.col("order_time"), F.col("order_id")], {"running_value": "amount"},
        count_name="order_number")
    totals = silver.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("lifetime_value"),
        F.max("order_date").alias("_last"))
    return (running.join(totals, "customer_id")
            .select("order_id", "customer_id", "order_number",
                    F.col("running_value").cast("decimal(18,2)").alias("running_value"),
                    "lifetime_value", value_tier("lifetime_value").alias("tier"),
                    (F.datediff(F.to_date(F.lit(as_of)), F.col("_last")) > 90).alias("at_risk")))


# ---------------------------------------------------------------- pricing

ORDER_TIERED_PRICING_SQL = """WITH o AS (
  SELECT s.order_id, s.quantity, CAST(round(p.unit_price, 2) AS DECIMAL(18,2)) AS unit_price
  FROM shop_orders s JOIN products p ON p.product_id = s.product_id WHERE s.quantity > 0)
SELECT order_id, quantity, unit_price,
  CAST(round(quantity * unit_price * CASE WHEN quantity >= 100 THEN 0.85 WHEN quantity >= 50 THEN 0.90
        WHEN quantity >= 10 THEN 0.95 ELSE 1 END, 2) AS DECIMAL(18,2)) AS volume_price,
  CAST(round(least(quantity, 10) * unit_price + least(greatest(quantity - 10, 0), 40) * unit_price * 0.9
        + greatest(quantity - 50, 0) * unit_price * 0.8, 2) AS DECIMAL(18,2)) AS tiered_price
FROM o"""


def tiered_price(df: DataFrame, qty: str = "quantity", price: str = "unit_price") -> DataFrame:
    """Volume discount (5/10/15% from 10/50/100 units) and tiered price (10 full, next 40 at
    90%, the rest at 80%), exact decimals rounded half up to cents."""
    q = F.col(qty)
    p = F.col(price)
    rate = (F.when(q >= 100, F.lit(0.85).cast("decimal(3,2)"))
            .when(q >= 50, F.lit(0.90).cast("decimal(3,2)"))
            .when(q >= 10, F.lit(0.95).cast("decimal(3,2)"))
            .otherwise(F.lit(1).cast("decimal(3,2)")))
    tiered = (F.least(q, F.lit(10)) * p
              + F.least(F.greatest(q - 10, F.lit(0)), F.lit(40)) * p * F.lit(0.9).cast("decimal(2,1)")
              + F.greatest(q - 50, F.lit(0)) * p * F.lit(0.8).cast("decimal(2,1)"))
    return df.withColumns({
        "volume_price": F.round(q * p * rate, 2).cast("decimal(18,2)"),
        "tiered_price": F.round(tiered, 2).cast("decimal(18,2)")})


def order_tiered_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Volume-discount and tiered prices of every order line with a catalogue price."""
    orders = _orders(spark, root).filter(F.col("quantity") > 0).select("order_id", "quantity", "product_id")
    products = read_table(spark, root, "products", ["product_id", "unit_price"])
    lines = orders.join(products, "product_id").select(
        "order_id", "quantity", to_cents("unit_price").alias("unit_price"))
    return tiered_price(lines)


# ---------------------------------------------------------------- incremental and layout jobs

INCREMENTAL_DAILY_SPEND_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT customer_id, order_date, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_spend, timezone('UTC', max(order_time)) AS last_order_time
FROM silver GROUP BY 1, 2"""

RUN_SPLIT = "2025-04-15 00:00:00"


def incremental_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Fold orders newer than the stored high-water mark of ``exported_at`` into a
    per-customer, per-day spend aggregate; two runs, the second reading only new rows."""
    raw = _orders(spark, root)
    out = work_dir(spark, "incremental_daily_spend")
    keys = ["customer_id", "order_date"]

    def fold(batch: DataFrame, state, ledger, run: str):
        # The batch's own latest export per order, reduced to the silver rows it yields.
        latest = latest_by(batch, ["order_id"], ["exported_at"])
        kept = lakehouse.silver_orders(latest, extra=["order_time"]).select(
            "order_id", *keys, "amount", "order_time")
        return lakehouse.incremental_aggregate(
            spark, kept, latest.select("order_id"), state, ledger, f"{out}/{run}", keys,
            "order_id", "amount", "order_time")

    first = raw.filter(F.col("exported_at") < F.lit(RUN_SPLIT).cast("timestamp"))
    state, ledger = fold(first, None, None, "run1")
    mark = lakehouse.store_mark(first, "exported_at", f"{out}/run1/mark")
    newer = lakehouse.above_mark(raw, "exported_at", mark)
    state, ledger = fold(newer, state, ledger, "run2")
    lakehouse.store_mark(newer, "exported_at", f"{out}/run2/mark", previous=mark)
    return spark.read.parquet(state).select(*keys, "order_count", "total_spend", "last_order_time")


def changed_partition_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite only the order-date partitions whose content changed between two loads.

    Load 1 holds the export before the run split, load 2 the whole export; the report
    lists every partition with its old and new content hash and whether it was rewritten.
    """
    raw = _orders(spark, root)
    silver_all = lakehouse.silver_orders(raw)
    silver_first = lakehouse.silver_orders(
        raw.filter(F.col("exported_at") < F.lit(RUN_SPLIT).cast("timestamp")))
    out = work_dir(spark, "changed_partition_rewrite")
    table = f"{out}/orders_by_date"
    first_report = lakehouse.write_changed_partitions(spark, silver_first, table, "order_date", None)
    fingerprints = write_parquet(
        first_report.select("order_date", F.col("new_hash").alias("content_hash")), f"{out}/hashes_1")
    report = lakehouse.write_changed_partitions(
        spark, silver_all, table, "order_date", spark.read.parquet(fingerprints))
    return report


def order_event_upcast(spark: SparkSession, root: str) -> DataFrame:
    """Every order event upcast to schema version 3."""
    return lakehouse.upcast_order_events(read_table(spark, root, "order_events"))


ORDER_EVENT_UPCAST_SQL = """SELECT event_id, aggregate_id, aggregate_version, event_type,
  3 AS schema_version, occurred_at,
  CAST(coalesce(json_extract_string(payload, '$.amount'), json_extract_string(payload, '$.total_amount')) AS DOUBLE) AS amount,
  coalesce(json_extract_string(payload, '$.currency'), 'USD') AS currency,
  coalesce(json_extract_string(payload, '$.payment_method'), 'credit_card') AS payment_method,
  CAST(json_extract_string(payload, '$.customer_id') AS BIGINT) AS customer_id
FROM order_events"""


def order_state_replay(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each order's state rebuilt from its domain events (optionally as of a time)."""
    return lakehouse.replay_state(read_table(spark, root, "order_events"), as_of)


ORDER_STATE_REPLAY_SQL = """WITH e AS (
  SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY occurred_at) = 1),
a AS (SELECT *, CAST(coalesce(json_extract_string(payload, '$.total_amount'),
                              json_extract_string(payload, '$.amount')) AS DECIMAL(18,2)) AS amt FROM e)
SELECT aggregate_id,
  arg_max(event_type, (aggregate_version, occurred_at, event_type)) AS last_event_type,
  max(aggregate_version) AS version,
  CAST(coalesce(sum(CASE WHEN event_type = 'PaymentReceived' THEN amt
                         WHEN event_type = 'RefundIssued' THEN -amt END), 0) AS DECIMAL(18,2)) AS balance,
  count(*) AS event_count, max(occurred_at) AS last_occurred_at
FROM a GROUP BY aggregate_id"""


def ship_pending_orders(orders: DataFrame, stock: DataFrame, lake: str) -> DataFrame:
    """Ship the pending orders and take their quantities out of stock, changing both tables together.

    The first run takes ``orders`` (with an order_id, product_id, quantity and status) and ``stock`` (product_id
    and units) as they are; later ones go on from what is published under ``lake``. Returns each
    product's stock before and after, and what was shipped. Orders of unknown products are shipped
    too. Quantities below 1 take nothing.
    """
    spark = orders.sparkSession
    version = publishing.published_version(spark, lake)
    if version:
        orders, stock = (publishing.read_published(spark, lake, name, version) for name in ("orders", "stock"))
    pending = F.coalesce(clean_text("status") == "pending", F.lit(False))
    shipped = orders.filter(pending).groupBy("product_id").agg(
        F.count("*").alias("shipped_orders"),
        F.sum(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("bigint")).alias("shipped_quantity"))
    report = materialize(stock.join(shipped, "product_id", "left").select(
        "product_id", F.col("units").alias("stock_before"), F.coalesce("shipped_orders", F.lit(0)).alias("shipped_orders"),
        F.coalesce("shipped_quantity", F.lit(0)).alias("shipped_quantity"),
        (F.col("units") - F.coalesce("shipped_quantity", F.lit(0))).alias("stock_after")))
    publishing.publish_together(spark, {
        "orders": update_where(orders, pending, {"status": "shipped"}),
        "stock": report.select("product_id", F.col("stock_after").alias("units"))}, lake, after=version)
    return report
