"""Customer master jobs: silver table, type-1 upsert, change-feed apply and time travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import clean_text
from ..operators import lakehouse
from ..operators.aggregates import group_having
from ..operators.cleaning import latest_by
from ..session import work_dir
from ..sources.tables import read_table, write_parquet

SNAPSHOT_AS_OF = "2025-04-15 00:00:00"


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_customers")


LATEST_CUSTOMERS_SQL = """lc AS (SELECT * FROM crm_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)"""

CUSTOMER_SILVER_SQL = f"""WITH {LATEST_CUSTOMERS_SQL},
p AS (SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(signup_date), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(try_strptime(trim(signup_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(signup_date), '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN TRY_CAST(try_strptime(trim(signup_date), '%d/%m/%Y') AS DATE) END) AS sd
  FROM lc)
SELECT customer_id, trim(full_name) AS full_name, lower(trim(email)) AS email, upper(trim(country)) AS country,
  age, sd AS signup_date, CAST(year(sd) AS INTEGER) AS signup_year, updated_at
FROM p WHERE age BETWEEN 18 AND 100 AND email IS NOT NULL AND trim(email) <> ''"""


def customer_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers (latest record, plausible age, required email), written as Parquet
    and returned as read back."""
    silver = lakehouse.silver_customers(_customers(spark, root))
    path = write_parquet(silver, f"{work_dir(spark, 'customer_silver')}/customers")
    return spark.read.parquet(path).select(*silver.columns)


CUSTOMER_UPSERT_SQL = f"""WITH {LATEST_CUSTOMERS_SQL},
t AS (SELECT customer_id, lower(trim(email)) AS email, upper(trim(country)) AS country, age FROM lc),
s AS (SELECT after.customer_id AS customer_id, after.email AS email, after.country AS country, after.age AS age
      FROM (SELECT DISTINCT ON (change_seq) * FROM customer_cdc WHERE op IN ('c', 'u'))
      QUALIFY row_number() OVER (PARTITION BY after.customer_id ORDER BY change_seq DESC) = 1)
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
  CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE t.email END AS email,
  CASE WHEN s.customer_id IS NOT NULL THEN s.country ELSE t.country END AS country,
  CASE WHEN s.customer_id IS NOT NULL THEN s.age ELSE t.age END AS age,
  CASE WHEN s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL THEN 'updated'
       WHEN s.customer_id IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS origin
FROM t FULL JOIN s ON s.customer_id = t.customer_id"""


def latest_change_images(changes: DataFrame, key_field: str = "customer_id") -> DataFrame:
    """Per key, the after image of its newest create or update (by commit sequence)."""
    upserts = changes.filter(F.col("op").isin("c", "u")).dropDuplicates(["change_seq"])
    latest = upserts.groupBy(F.col(f"after.{key_field}").alias(key_field)).agg(
        F.max_by("after", "change_seq").alias("_a"))
    return latest.select(key_field, F.col("_a.email").alias("email"),
                         F.col("_a.country").alias("country"), F.col("_a.age").alias("age"))


def customer_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 upsert of the latest change images into the customer table, written to a new
    folder (never over its input) and returned as read back."""
    target = latest_by(_customers(spark, root), ["customer_id"], ["updated_at"]).select(
        "customer_id", clean_text("email").alias("email"),
        clean_text("country", "upper").alias("country"), "age")
    source = latest_change_images(read_table(spark, root, "customer_cdc"))
    merged = lakehouse.upsert(target, source, ["customer_id"], ["email", "country", "age"])
    path = write_parquet(merged, f"{work_dir(spark, 'customer_upsert')}/customers")
    return spark.read.parquet(path)


CUSTOMER_CDC_APPLY_SQL = """WITH d AS (SELECT DISTINCT ON (change_seq) * FROM customer_cdc),
k AS (SELECT *, CASE WHEN op = 'd' THEN before.customer_id ELSE after.customer_id END AS key FROM d),
g AS (SELECT key, max(change_seq) AS last_seq, arg_max(op, change_seq) AS last_op, arg_max(ts_ms, change_seq) AS last_ts,
        arg_max(after, change_seq) FILTER (WHERE op <> 'd') AS up,
        arg_max(before, change_seq) FILTER (WHERE op = 'd') AS bf
      FROM k GROUP BY key)
SELECT key AS customer_id, coalesce(up, bf).email AS email, coalesce(up, bf).country AS country,
  coalesce(up, bf).age AS age, coalesce(up, bf).tier AS tier,
  CASE WHEN last_op = 'd' THEN make_timestamptz(last_ts * 1000) END AS deleted_at, last_seq
FROM g"""


def customer_cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    """Current customer state from the change feed in commit order, with soft deletes."""
    return lakehouse.apply_cdc(read_table(spark, root, "customer_cdc"))


CUSTOMER_SNAPSHOT_AS_OF_SQL = f"""WITH v AS (SELECT * FROM crm_customers WHERE updated_at <= TIMESTAMPTZ '{SNAPSHOT_AS_OF}+00'),
l AS (SELECT customer_id, email, country, age, updated_at FROM v
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
n AS (SELECT customer_id, count(DISTINCT updated_at) AS versions FROM v GROUP BY 1)
SELECT l.*, n.versions FROM l JOIN n USING (customer_id)"""


def customer_snapshot_as_of(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Each customer's latest record at or before ``as_of``, with its number of versions."""
    loads = _customers(spark, root).select("customer_id", "email", "country", "age", "updated_at")
    return lakehouse.snapshot_as_of(loads, "customer_id", "updated_at", as_of).select(
        "customer_id", "email", "country", "age", "updated_at", "versions")


FREQUENT_CUSTOMERS_SQL = """SELECT c_custkey AS customer_id, c_name AS customer_name, count(o_orderkey) AS total_orders,
  coalesce(sum(o_totalprice), 0) AS total_spent, CAST(max(o_orderdate) AS DATE) AS last_order_date
FROM customer JOIN orders ON o_custkey = c_custkey GROUP BY 1, 2 HAVING count(*) > 5"""


def frequent_customers(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Customers with more than ``min_orders`` orders: order count, total spend and last order date.

    The totals of every customer are stored first, also of those without orders.
    """
    known = read_table(spark, root, "customer", ["c_custkey", "c_name"]).filter(F.col("c_custkey").isNotNull()).groupBy(
        F.col("c_custkey").alias("customer_id")).agg(F.min("c_name").alias("customer_name"))
    orders = read_table(spark, root, "orders", ["o_custkey", "o_totalprice", "o_orderdate"])
    totals = group_having(known, orders, "customer_id", "o_custkey", "o_totalprice", "o_orderdate").select(
        "customer_id", "customer_name", F.col("children").alias("total_orders"), F.col("total").alias("total_spent"),
        F.to_date("last_time").alias("last_order_date"))
    stored = write_parquet(totals, f"{work_dir(spark, 'frequent_customers')}/totals")
    return spark.read.parquet(stored).filter(F.col("total_orders") > min_orders)
