"""Lakehouse and change-data jobs on plain Parquet.

Table-format features (merge, time travel, schema evolution, optimize) are
expressed as DataFrame jobs over folders; every job writes to a new folder or
load partition and never overwrites its own input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import clean_text, parse_order_time, to_cents
from ..session import materialize
from ..sources.tables import write_parquet
from .cleaning import latest_by


# ---------------------------------------------------------------- orders

def silver_orders(orders: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Silver order table: latest export per order, valid keys and time, completed only.

    ``extra`` may request ``order_time``, ``channel`` or ``exported_at`` on top of the
    silver columns.
    """
    latest = latest_by(orders, ["order_id"], ["exported_at"])
    amount = F.col("amount")
    amount = F.when(amount.isNull() | F.isnan(amount) | (amount <= 0), F.lit(0.0)).otherwise(amount)
    staged = (latest
              .withColumn("order_time", parse_order_time("order_ts"))
              .withColumn("status", clean_text("status"))
              .filter(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()
                      & (F.col("status") == "completed")))
    extras = {"order_time": F.col("order_time"), "channel": clean_text("channel"),
              "exported_at": F.col("exported_at")}
    return staged.select(
        "order_id", F.to_date("order_time").alias("order_date"), "customer_id", "product_id",
        clean_text("category").alias("category"), "quantity", to_cents(amount).alias("amount"),
        "status", *[extras[e].alias(e) for e in extra])


def gold_revenue(silver: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Revenue, order count, mean order value and distinct customers per key."""
    return (silver.groupBy(*keys)
            .agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"),
                 F.count("*").alias("order_count"),
                 F.countDistinct("customer_id").alias("unique_customers"))
            .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("order_count")))


def ingest_bronze(df: DataFrame, path: str, load_ts: Column | None = None) -> str:
    """Raw load stamped with ``load_ts``, partitioned by ingestion date and load.

    The time names the load. A rerun with the same time replaces what it wrote before, on
    whatever day it runs, and other loads of that date stay. Without a time it is a new load.
    """
    ts = load_ts if load_ts is not None else F.current_timestamp()
    stamped = df.withColumn("load_ts", ts).withColumns(
        {"ingest_date": F.to_date("load_ts"), "load_id": F.unix_micros("load_ts")})
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date", "load_id").parquet(path))
    return path


def medallion_pipeline(spark: SparkSession, raw: DataFrame, root: str,
                       load_ts: Column | None = None) -> DataFrame:
    """Bronze, silver and gold order layers, each persisted; returns gold read back."""
    bronze_path = ingest_bronze(raw, f"{root}/bronze", load_ts)
    bronze = spark.read.parquet(bronze_path).drop("load_ts", "ingest_date", "load_id")
    silver_path = write_parquet(silver_orders(bronze), f"{root}/silver")
    silver = spark.read.parquet(silver_path)
    gold = gold_revenue(silver, ["category"]).select(
        "category", "revenue", "order_count", "avg_order_value", "unique_customers")
    gold_path = write_parquet(gold, f"{root}/gold")
    return spark.read.parquet(gold_path)


# ---------------------------------------------------------------- customers

def silver_customers(customers: DataFrame, key: str = "customer_id",
                     updated: str = "updated_at") -> DataFrame:
    """Latest record per customer, plausible age, required lower-cased email, signup year."""
    from ..functions.parsing import parse_day_first_or_iso_date
    latest = latest_by(customers, [key], [updated])
    email = clean_text("email")
    signup = parse_day_first_or_iso_date("signup_date")
    return (latest
            .filter(F.col("age").between(18, 100) & email.isNotNull() & (email != ""))
            .select(key, F.trim("full_name").alias("full_name"), email.alias("email"),
                    clean_text("country", "upper").alias("country"), "age",
                    signup.alias("signup_date"), F.year(signup).alias("signup_year"), updated))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           columns: Sequence[str]) -> DataFrame:
    """Type-1 upsert: matched keys take the source values, new keys are inserted.

    Adds ``origin`` (updated, inserted, unchanged). One full outer join on the key.
    """
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in columns],
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns],
                      F.lit(True).alias("_in_s"))
    j = t.join(s, list(keys), "full")
    return j.select(
        *keys,
        *[F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
          for c in columns],
        F.when(F.col("_in_s") & F.col("_in_t"), "updated")
        .when(F.col("_in_s"), "inserted").otherwise("unchanged").alias("origin"))


def apply_cdc(changes: DataFrame, seq: str = "change_seq", op: str = "op",
              ts_ms: str = "ts_ms", key_field: str = "customer_id",
              fields: Sequence[str] = ("email", "country", "age", "tier")) -> DataFrame:
    """Current state from a create/update/delete feed, with soft deletes.

    Changes are deduplicated by sequence and the outcome depends only on sequence
    order, never on arrival order: per key the last change decides; a delete keeps
    the values of the last earlier create or update (or its own before image).
    """
    dedup = changes.dropDuplicates([seq])
    keyed = dedup.withColumn(
        "_key", F.when(F.col(op) == "d", F.col(f"before.{key_field}"))
        .otherwise(F.col(f"after.{key_field}")))
    image_struct = F.struct(*[F.col(f"after.{f}").alias(f) for f in fields])
    before_struct = F.struct(*[F.col(f"before.{f}").alias(f) for f in fields])
    per_key = keyed.groupBy("_key").agg(
        F.max(seq).alias("last_seq"),
        F.max_by(F.struct(F.col(op).alias("op"), F.col(ts_ms).alias("ts_ms")), F.col(seq)).alias("_last"),
        F.max_by(F.when(F.col(op) != "d", image_struct), F.when(F.col(op) != "d", F.col(seq)))
        .alias("_upsert"),
        F.max_by(F.when(F.col(op) == "d", before_struct), F.when(F.col(op) == "d", F.col(seq)))
        .alias("_before"))
    # The delete's own before image only fills in when no create or update preceded it.
    values = F.coalesce(F.col("_upsert"), F.col("_before"))
    return per_key.select(
        F.col("_key").alias(key_field),
        *[values[f].alias(f) for f in fields],
        F.when(F.col("_last.op") == "d", F.timestamp_millis(F.col("_last.ts_ms")))
        .cast("timestamp").alias("deleted_at"),
        "last_seq")


def snapshot_as_of(loads: DataFrame, key: str, load_ts: str, as_of) -> DataFrame:
    """Time travel over stamped loads: latest record per key at or before ``as_of``,
    with ``versions``, the number of distinct load times seen for the key."""
    visible = loads.filter(F.col(load_ts) <= F.lit(as_of).cast("timestamp"))
    latest = latest_by(visible, [key], [load_ts])
    versions = visible.groupBy(key).agg(F.countDistinct(load_ts).alias("versions"))
    return latest.join(versions, key)


def load_history(loads: DataFrame, load_ts: str) -> DataFrame:
    """One row per load time with its row count."""
    return loads.groupBy(load_ts).agg(F.count("*").alias("rows")).orderBy(load_ts)


def merge_schemas(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read loads written with different column sets as one table (Parquet schema merging)."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


# ---------------------------------------------------------------- incremental and layout

LEDGER_BUCKETS = 64


def read_ledger(spark: SparkSession, ledger: str, buckets: Sequence[int] | None = None) -> DataFrame | None:
    """The rows of a ledger, or of some of its buckets; none if these hold no files yet."""
    files = spark.read.parquet(ledger)
    files = files if buckets is None else files.filter(F.col("_bucket").isin(list(buckets)))
    paths = [row["path"] for row in files.collect()]
    return spark.read.parquet(*paths) if paths else None


def incremental_aggregate(spark: SparkSession, new_rows: DataFrame, touched: DataFrame,
                          state_path: str | None, ledger_path: str | None, out_root: str,
                          keys: Sequence[str], row_key: str, value: str, ts: str) -> tuple[str, str]:
    """Fold new rows into a stored per-key aggregate (count, decimal sum, max time).

    The state is kept beside a row-grain ledger of folded rows. ``touched`` lists every
    row key seen in the new batch: their old ledger entries are withdrawn and only the
    key groups they touch are recomputed, so the state always equals one full aggregate
    of the latest rows, and refolding an empty batch changes nothing.

    The ledger lies in hash buckets of the row key. A run writes the touched buckets into its own folder,
    and a list of each bucket's folder, which may be one of an earlier run. Returns the new state
    folder and the new list.
    """
    keys = list(keys)
    bucket = F.pmod(F.xxhash64(row_key), F.lit(LEDGER_BUCKETS)).cast("int")
    new = new_rows.select(row_key, *keys, value, ts)

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count("*").alias("order_count"),
            F.sum(value).cast("decimal(18,2)").alias("total_spend"),
            F.max(ts).alias("last_order_time"))

    changed = sorted(row[0] for row in touched.select(bucket).distinct().collect())
    old = read_ledger(spark, ledger_path, changed) if ledger_path else None
    rows = new if old is None else old.join(touched, row_key, "left_anti").unionByName(new)
    write_parquet(rows.withColumn("_bucket", bucket).repartition("_bucket"), f"{out_root}/ledger", partition_by=["_bucket"])
    # A bucket that lost all its rows has no folder.
    written = {row[0] for row in spark.read.schema(rows.withColumn("_bucket", bucket).schema).parquet(f"{out_root}/ledger")
               .select("_bucket").distinct().collect()}
    files = spark.createDataFrame([(b, f"{out_root}/ledger/_bucket={b}") for b in sorted(written)], "_bucket int, path string")
    if ledger_path:
        files = files.unionByName(spark.read.parquet(ledger_path).filter(~F.col("_bucket").isin(changed)))
    ledger_out = write_parquet(files.coalesce(1), f"{out_root}/ledger_files")

    if state_path is None:
        state = aggregate(new)
    else:
        old_state = spark.read.parquet(state_path)
        affected = new.select(*keys)
        if old is not None:
            affected = affected.unionByName(old.join(touched, row_key, "left_semi").select(*keys))
        affected = affected.distinct()
        ledger = read_ledger(spark, ledger_out)
        state = old_state.join(affected, keys, "left_anti")
        if ledger is not None:
            state = state.unionByName(aggregate(ledger.join(affected, keys, "left_semi")))
    return write_parquet(state, f"{out_root}/state"), ledger_out


def store_mark(rows: DataFrame, ts: str, path: str, previous: str | None = None) -> str:
    """Store the high-water mark of ``ts`` over ``rows``; a load without rows keeps the previous mark."""
    mark = rows.agg(F.max(ts).alias("mark"))
    if previous is not None:
        mark = mark.unionByName(rows.sparkSession.read.parquet(previous)).agg(F.max("mark").alias("mark"))
    return write_parquet(mark, path)


def above_mark(rows: DataFrame, ts: str, path: str) -> DataFrame:
    """The rows newer than the stored mark, or all of them while nothing has been loaded."""
    mark = rows.sparkSession.read.parquet(path).first()["mark"]
    return rows if mark is None else rows.filter(F.col(ts) > F.lit(mark))


def partition_fingerprints(df: DataFrame, partition_col: str) -> DataFrame:
    """Row count and order-independent content hash per partition value."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns if c != partition_col])
    return df.groupBy(partition_col).agg(
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(38,0)")).cast("string").alias("content_hash"))


def write_changed_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str,
                             previous_fingerprints: DataFrame | None) -> DataFrame:
    """Rewrite only the partitions whose content changed, by dynamic partition overwrite.

    A partition that has no rows any more is rewritten as an empty one. Returns one row per
    old or new partition value with its old and new hash, row count and whether it was written.
    Partition values are dates, numbers or plain words, and never null.
    """
    current = partition_fingerprints(df, partition_col)
    if previous_fingerprints is None:
        report = current.select(partition_col, F.lit(None).cast("string").alias("old_hash"),
                                F.col("content_hash").alias("new_hash"), "rows")
    else:
        prev = previous_fingerprints.select(partition_col, F.col("content_hash").alias("old_hash"))
        report = current.join(prev, partition_col, "full").select(
            partition_col, "old_hash", F.col("content_hash").alias("new_hash"),
            F.coalesce("rows", F.lit(0)).alias("rows"))
    report = materialize(report.withColumn("rewritten", ~F.col("old_hash").eqNullSafe(F.col("new_hash"))))
    changed = report.filter("rewritten AND rows > 0").select(partition_col)
    (df.join(changed, partition_col, "left_semi")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    # Dynamic overwrite leaves partitions without new rows alone, so the emptied ones are named.
    emptied = report.filter("old_hash IS NOT NULL AND rows = 0").select(F.col(partition_col).cast("string"))
    for (value,) in emptied.toLocalIterator():
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    return report


def compact(spark: SparkSession, src: str, dst: str, rows_per_file: int,
            cluster_by: Sequence[str] | None = None, files: int | None = None) -> str:
    """Rewrite a folder of small files into fewer large ones.

    With ``cluster_by`` the rows are range-partitioned on an interleaved (Z-order) key
    of the columns and sorted within each file, so Parquet min/max statistics can skip
    files on any of those columns.
    """
    df = spark.read.parquet(src)
    n_files = files or max(1, spark.sparkContext.defaultParallelism)
    if cluster_by:
        keyed = with_zorder_key(df, cluster_by, "_z")
        out = (keyed.repartitionByRange(n_files, "_z").sortWithinPartitions("_z").drop("_z"))
    else:
        out = df.repartition(n_files)
    out.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(dst)
    return dst


def with_zorder_key(df: DataFrame, cols: Sequence[str], name: str, bits: int = 16) -> DataFrame:
    """Add a Z-order key: each column scaled to ``bits`` unsigned bits between its minimum
    and maximum (strings through a 64-bit hash), the bits interleaved into one long.

    The scaling bounds come from one aggregate joined as a broadcast single row.
    """
    numeric = [c for c in cols if dict(df.dtypes)[c] != "string"]

    def as_double(c: str) -> Column:
        if dict(df.dtypes)[c] in ("timestamp", "timestamp_ntz", "date"):
            return F.unix_micros(F.col(c).cast("timestamp")).cast("double")
        return F.col(c).cast("double")

    top = float((1 << bits) - 1)
    staged = df
    if numeric:
        bounds = df.agg(*[F.min(as_double(c)).alias(f"_lo_{i}") for i, c in enumerate(numeric)],
                        *[F.max(as_double(c)).alias(f"_hi_{i}") for i, c in enumerate(numeric)])
        staged = df.crossJoin(F.broadcast(bounds))
    parts = []
    for c in cols:
        if c in numeric:
            i = numeric.index(c)
            span = F.col(f"_hi_{i}") - F.col(f"_lo_{i}")
            scaled = F.when(span > 0, (as_double(c) - F.col(f"_lo_{i}")) / span * top).otherwise(0.0)
            parts.append(F.coalesce(F.floor(scaled), F.lit(0)).cast("long"))
        else:
            parts.append(F.pmod(F.xxhash64(c), F.lit(1 << bits)).cast("long"))
    key = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for p in parts:
            key = F.shiftleft(key, 1).bitwiseOR(F.shiftright(p, bit).bitwiseAND(F.lit(1)))
    out = staged.withColumn(name, key)
    return out.select(*df.columns, name)


# ---------------------------------------------------------------- domain events

def upcast_order_events(events: DataFrame) -> DataFrame:
    """Upcast order events of schema versions 1-3 to version 3.

    v1 gains currency USD and payment method credit_card; v3 renamed ``total_amount``
    to ``amount``; a payload that already carries a field keeps its value.
    """
    p = F.col("payload")
    amount = F.coalesce(F.get_json_object(p, "$.amount"), F.get_json_object(p, "$.total_amount"))
    return events.select(
        "event_id", "aggregate_id", "aggregate_version", "event_type",
        F.lit(3).alias("schema_version"), "occurred_at",
        amount.cast("double").alias("amount"),
        F.coalesce(F.get_json_object(p, "$.currency"), F.lit("USD")).alias("currency"),
        F.coalesce(F.get_json_object(p, "$.payment_method"), F.lit("credit_card"))
        .alias("payment_method"),
        F.get_json_object(p, "$.customer_id").cast("bigint").alias("customer_id"))


def replay_state(events: DataFrame, as_of=None) -> DataFrame:
    """Order state from its domain events, now or as of a past time.

    One aggregate per order: the event type at the highest version (ties to the later
    time), the paid balance and the event count.
    """
    dedup = events.dropDuplicates(["event_id"])
    if as_of is not None:
        dedup = dedup.filter(F.col("occurred_at") <= F.lit(as_of).cast("timestamp"))
    amount = F.coalesce(F.get_json_object("payload", "$.total_amount"),
                        F.get_json_object("payload", "$.amount")).cast("decimal(18,2)")
    signed = (F.when(F.col("event_type") == "PaymentReceived", amount)
              .when(F.col("event_type") == "RefundIssued", -amount))
    return dedup.groupBy("aggregate_id").agg(
        F.max_by(F.struct("event_type", "aggregate_version"),
                 F.struct("aggregate_version", "occurred_at", "event_type")).alias("_last"),
        F.coalesce(F.sum(signed), F.lit(0)).cast("decimal(18,2)").alias("balance"),
        F.count("*").alias("event_count"),
        F.max("occurred_at").alias("last_occurred_at"),
    ).select("aggregate_id", F.col("_last.event_type").alias("last_event_type"),
             F.col("_last.aggregate_version").alias("version"), "balance", "event_count",
             "last_occurred_at")

