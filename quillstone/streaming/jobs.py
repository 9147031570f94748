"""Structured Streaming jobs.

Every job reads a file (or Kafka) source with a declared schema, keeps its progress in a
checkpoint folder, and writes through sinks that are idempotent per micro-batch: a
batch's output lands in a folder named by its batch id, so a retried batch overwrites
itself and a restart resumes without loss or repeats. ``trigger(availableNow=True)``
processes everything present and stops, which is how scheduled incremental loads run.

Windowed totals are stored once, when the watermark closes their window; windows still open
are read from the query's state. Other running aggregates go to an upsert log (one folder
per batch, read back as the newest row per key).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import clean_text, parse_message_time, parse_order_time
from ..functions.rules import LEAD_SCORE_STREAM, churn_risk_hundredths, lead_score_hundredths
from ..sources.exchange import TIMES


#: Files that one micro-batch takes at most, so that a long backlog is worked off in steps.
MAX_FILES = 1000
PARTITIONS = "spark.sql.shuffle.partitions"


# ---------------------------------------------------------------- sources and running

def read_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = MAX_FILES, options: dict | None = None) -> DataFrame:
    """A streaming DataFrame over files arriving in ``path`` (oldest first)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.options(**(options or {})).load(path)


def kafka_options(servers: str, topic: str, max_offsets_per_trigger: int = 1000,
                  starting_offsets: str = "earliest") -> dict:
    """Options for a Kafka source (the connector must be on the classpath)."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "maxOffsetsPerTrigger": str(max_offsets_per_trigger), "startingOffsets": starting_offsets}


def encode_messages(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Rows as Kafka-style messages: a string key and a JSON value.

    Times are ISO-8601 in UTC with microseconds. Null fields are left out.
    """
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*cols), TIMES).alias("value"))


def run_until_idle(writer, checkpoint: str) -> None:
    """Start a query that processes all available input and stops; re-raise its failure.

    Every micro-batch writes state files for each shuffle partition, however few rows that has.
    So a new query gets no more partitions than there are cores, also where the session has
    many for large batch jobs. A restarted query keeps the number that it began with.
    """
    spark = SparkSession.active()
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(PARTITIONS, before)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_folder_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink writing each micro-batch to ``path/batch_id=N`` (overwrite), so a
    replayed batch replaces its own output."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return sink


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across all batch folders of an upsert log."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, "_r.*")


def previous_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch before stored under ``path``; nothing before the first. A read error stops the job."""
    return spark.read.parquet(f"{path}/batch_id={batch_id - 1}") if batch_id else None


def window_totals(rows: DataFrame, window: Column, key: str, sums: dict[str, Column], output: str,
                  checkpoint: str) -> DataFrame:
    """Row count and sums per event-time window and text ``key`` of a stream with a watermark.

    Each closed window is appended to ``output`` once. The result holds those rows and the
    windows still open after this run, as the query's state has them: window_start,
    window_end, the key, the sums as doubles, and row_count.
    """
    spark = rows.sparkSession
    totals = rows.groupBy(window.alias("w"), key).agg(
        *[F.sum(value.cast("double")).alias(name) for name, value in sums.items()], F.count("*").alias("row_count"))
    closed = totals.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key,
                           *sums, "row_count")
    run_until_idle(closed.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    fields = ", ".join(f"{name}: double" for name in sums)
    still_open = spark.read.format("statestore").load(checkpoint).select(
        F.col("key").cast("struct<w: struct<start: timestamp, end: timestamp>, k: string>").alias("key"),
        F.col("value").cast(f"struct<{fields}, row_count: bigint>").alias("value"))
    return spark.read.schema(closed.schema).parquet(output).unionByName(still_open.select(
        F.col("key.w.start").alias("window_start"), F.col("key.w.end").alias("window_end"),
        F.col("key.k").alias(key), "value.*"))


# ---------------------------------------------------------------- order streams

def valid_orders(orders: DataFrame) -> DataFrame:
    """Order rows with id, customer and a positive amount; status and category normalised
    and the order time parsed (NULL when the text is not one of the accepted shapes)."""
    return (orders.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                          & F.col("amount").isNotNull() & (F.col("amount") > 0))
            .select("order_id", parse_order_time("order_ts").alias("order_time"), "customer_id",
                    "product_id", clean_text("category").alias("category"), "quantity", "amount",
                    clean_text("status").alias("status"), "exported_at"))


def incremental_order_load(spark: SparkSession, source: str, schema: T.StructType, output: str,
                           checkpoint: str,
                           max_files: int | None = MAX_FILES) -> str:
    """Append valid orders from newly arrived files to a Parquet table; the file sink and
    checkpoint make every file count exactly once across restarts."""
    stream = valid_orders(read_stream(spark, source, schema, max_files_per_trigger=max_files))
    run_until_idle(stream.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return output


def sales_rows(orders: DataFrame) -> DataFrame:
    """Orders with an amount and a parsable order time, category normalised (NULL kept)."""
    return (orders.select(parse_order_time("order_ts").alias("order_time"),
                          clean_text("category").alias("category"), "amount")
            .filter(F.col("amount").isNotNull() & F.col("order_time").isNotNull()))


def windowed_sales(spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str,
                   size: str, slide: str | None, delay: str,
                   max_files: int | None = MAX_FILES) -> DataFrame:
    """Revenue, order count and mean order per category in event-time windows with a watermark."""
    rows = sales_rows(read_stream(spark, source, schema, max_files_per_trigger=max_files)).withWatermark("order_time", delay)
    window = F.window("order_time", size, slide) if slide else F.window("order_time", size)
    totals = window_totals(rows, window, "category", {"total_amount": F.col("amount")}, output, checkpoint)
    return totals.withColumnRenamed("row_count", "order_count").withColumn(
        "avg_amount", F.col("total_amount") / F.col("order_count"))


# ---------------------------------------------------------------- lead message streams

MESSAGE_SCHEMA = T.StructType([
    T.StructField("lead_id", T.DoubleType()), T.StructField("timestamp", T.StringType()),
    T.StructField("age", T.DoubleType()), T.StructField("salary", T.DoubleType()),
    T.StructField("web_visits", T.DoubleType()), T.StructField("last_action", T.StringType()),
    T.StructField("source", T.StringType())])


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse message values against the declared schema and name the reason a message is
    rejected (NULL for valid messages)."""
    raw = F.col("msg_value")
    parsed = messages.withColumn("_j", F.from_json(raw, MESSAGE_SCHEMA)).withColumn(
        "_keys", F.json_object_keys(raw))
    event_time = parse_message_time(F.col("_j.timestamp"))
    reason = (F.when(F.col("_keys").isNull(), "invalid_json")
              .when(F.col("_j.lead_id").isNull(), "bad_lead_id")
              .when(F.col("_j.age").isNull(), "bad_age")
              .when(F.col("_j.salary").isNull(), "bad_salary")
              .when(F.col("_j.web_visits").isNull(), "bad_web_visits")
              .when(event_time.isNull(), "bad_timestamp"))
    return parsed.select(
        "msg_offset", "msg_value", reason.alias("reason"),
        F.col("_j.lead_id").cast("bigint").alias("lead_id"), event_time.alias("event_time"),
        F.col("_j.age").alias("age"), F.col("_j.salary").alias("salary"),
        F.col("_j.web_visits").alias("web_visits"), F.col("_j.last_action").alias("last_action"),
        F.col("_j.source").alias("source"))


def score_messages(valid: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Conversion probability from a saved model, or from the stream rule preset."""
    if model is not None:
        from pyspark.ml.functions import vector_to_array
        # Messages carry no email opens; categories are normalised as in training.
        features = (valid.withColumns({"_raw_action": F.col("last_action"), "_raw_source": F.col("source")})
                    .withColumns({"email_opens": F.lit(0.0), "last_action": clean_text("last_action"),
                                  "source": clean_text("source")}))
        scored = (model.transform(features)
                  .withColumns({"last_action": F.col("_raw_action"), "source": F.col("_raw_source")}))
        p = vector_to_array("probability")[1]
        out = scored.withColumn("conversion_probability", p)
    else:
        h = lead_score_hundredths("salary", "web_visits", "last_action", LEAD_SCORE_STREAM)
        out = valid.withColumn("conversion_probability", h / F.lit(100.0))
    p = F.col("conversion_probability")
    return (out.withColumn("predicted_conversion", (p >= 0.5).cast("int"))
            .withColumn("band", F.when(p >= 0.7, "hot").when(p >= 0.4, "warm").otherwise("cold")))


SCORED_COLUMNS = ["msg_offset", "lead_id", "event_time", "source", "conversion_probability",
                  "predicted_conversion", "band"]


def lead_scoring_stream(spark: SparkSession, source: str, schema: T.StructType, output: str,
                        quarantine: str, checkpoint: str, model_path: str | None = None,
                        max_files: int | None = MAX_FILES) -> str:
    """Parse, validate and score lead messages: valid ones are appended to a Parquet table
    partitioned by band, rejected ones (raw value and reason) to a quarantine table."""
    model = PipelineModel.load(model_path) if model_path else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        good = score_messages(parsed.filter(F.col("reason").isNull()), model).select(*SCORED_COLUMNS)
        good.write.mode("overwrite").partitionBy("band").parquet(f"{output}/batch_id={batch_id}")
        (parsed.filter(F.col("reason").isNotNull()).select("msg_offset", "msg_value", "reason")
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        parsed.unpersist()

    run_until_idle(read_stream(spark, source, schema, max_files_per_trigger=max_files).writeStream.foreachBatch(sink), checkpoint)
    return output


def lead_band_metrics_stream(spark: SparkSession, source: str, schema: T.StructType, output: str,
                             checkpoint: str, size: str = "30 seconds", delay: str = "1 minute",
                             max_files: int | None = MAX_FILES) -> DataFrame:
    """Count and mean probability per band in tumbling event-time windows, watermarked."""
    parsed = parse_messages(read_stream(spark, source, schema, max_files_per_trigger=max_files))
    scored = score_messages(parsed.filter(F.col("reason").isNull())).withWatermark("event_time", delay)
    totals = window_totals(scored, F.window("event_time", size), "band",
                           {"probability": F.col("conversion_probability")}, output, checkpoint)
    return totals.select("window_start", "window_end", "band", F.col("row_count").alias("lead_count"),
                         (F.col("probability") / F.col("row_count")).alias("avg_probability"))


def window_join_stream(spark: SparkSession, messages_src: str, messages_schema: T.StructType,
                       events_src: str, events_schema: T.StructType, output: str, checkpoint: str,
                       size: str = "10 seconds", delay: str = "72 hours",
                       max_files: int | None = MAX_FILES) -> str:
    """Stream-stream inner join of valid lead messages and user events on person and
    tumbling event-time window; watermarks on both sides bound the join state."""
    left = (parse_messages(read_stream(spark, messages_src, messages_schema, max_files_per_trigger=max_files))
            .filter(F.col("reason").isNull())
            .select("msg_offset", "lead_id", "event_time")
            .withWatermark("event_time", delay)
            .withColumn("lw", F.window("event_time", size)))
    right = (read_stream(spark, events_src, events_schema, max_files_per_trigger=max_files)
             .filter(F.col("user_id").isNotNull())
             .select("event_id", "user_id", "event_ts", "event_type")
             .withWatermark("event_ts", delay)
             .withColumn("rw", F.window("event_ts", size)))
    joined = left.join(right, (left["lead_id"] == right["user_id"]) & (left["lw"] == right["rw"]), "inner")
    out = joined.select("msg_offset", "event_id", "lead_id", F.col("lw.start").alias("window_start"), "event_type")
    run_until_idle(out.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return output


# ---------------------------------------------------------------- user event streams

CHURN_COLUMNS = ["event_id", "user_id", "event_ts", "event_type", "avg_time_spent", "total_purchases",
                 "churn_risk", "will_churn"]


def churn_scored(events: DataFrame, features: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Events enriched with the user's stored features (stream-static left join; a user
    without features gets 0) and scored with the additive churn rules.

    A saved model replaces the rules. It sees all event columns and all stored features.
    """
    more = [c for c in features.columns if c not in (*events.columns, "avg_time_spent", "total_purchases")]
    f = features.select("user_id", F.col("avg_time_spent").alias("_ats"),
                        F.col("total_purchases").alias("_tp"), *(more if model is not None else []))
    missing = F.col("_tp").isNull()
    joined = events.join(f, "user_id", "left").withColumns({
        "avg_time_spent": F.when(missing, F.lit(0.0)).otherwise(F.col("_ats")),
        "total_purchases": F.when(missing, F.lit(0)).otherwise(F.col("_tp")).cast("bigint")})
    if model is not None:
        from pyspark.ml.functions import vector_to_array
        scored = model.transform(joined).withColumn("churn_risk", vector_to_array("probability")[1])
        scored = scored.withColumn("will_churn", (F.col("churn_risk") > 0.5).cast("int"))
    else:
        risk = churn_risk_hundredths(F.col("avg_time_spent"), F.col("web_visits"), F.col("total_purchases"), F.col("salary"))
        scored = joined.withColumns({"churn_risk": risk / F.lit(100.0), "will_churn": (risk > 50).cast("int")})
    return scored.select(*CHURN_COLUMNS)


def churn_scoring_stream(spark: SparkSession, source: str, schema: T.StructType, features: DataFrame,
                         output: str, checkpoint: str, thresholds: Sequence[float] = (0.5, 0.6, 0.7),
                         model_path: str | None = None,
                         max_files: int | None = MAX_FILES) -> str:
    """Score every event; route all rows to one sink, rows above each risk threshold to
    their own sinks, and record row counts per micro-batch. A saved model, when given,
    replaces the rules."""
    model = PipelineModel.load(model_path) if model_path else None
    stream = read_stream(spark, source, schema, max_files_per_trigger=max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = churn_scored(batch, features, model).persist()
        scored.write.mode("overwrite").parquet(f"{output}/all/batch_id={batch_id}")
        for t in thresholds:
            hot = scored.filter(F.col("churn_risk") > t)
            hot.write.mode("overwrite").parquet(f"{output}/risk_above_{int(t * 100)}/batch_id={batch_id}")
        counts = scored.agg(F.count("*").alias("rows"),
                            *[F.count_if(F.col("churn_risk") > t).alias(f"above_{int(t * 100)}") for t in thresholds])
        counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output}/batch_counts/batch_id={batch_id}")
        scored.unpersist()

    run_until_idle(stream.writeStream.foreachBatch(sink), checkpoint)
    return f"{output}/all"


def high_risk_messages_stream(spark: SparkSession, source: str, schema: T.StructType, features: DataFrame, output: str,
                              checkpoint: str, threshold: float = 0.7, model_path: str | None = None,
                              max_files: int | None = MAX_FILES) -> str:
    """Publish events scored above ``threshold`` as messages for other systems, in files under ``output``.

    The file sink logs which files belong to which micro-batch, and readers go by that log. So a
    restart neither loses nor repeats a message. Redelivered events give repeated messages.
    """
    model = PipelineModel.load(model_path) if model_path else None
    scored = churn_scored(read_stream(spark, source, schema, max_files_per_trigger=max_files), features, model)
    messages = encode_messages(scored.filter(F.col("churn_risk") > threshold), "event_id", CHURN_COLUMNS)
    run_until_idle(messages.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return output


def decode_messages(messages: DataFrame, fields: str) -> DataFrame:
    """Key and value of published messages, and ``fields`` (a schema) read back from the value."""
    return messages.select("key", "value", F.from_json("value", fields, TIMES).alias("_v")).select("key", "value", "_v.*")


def churn_window_metrics_stream(spark: SparkSession, source: str, schema: T.StructType, features: DataFrame,
                                output: str, checkpoint: str, size: str = "1 minute",
                                delay: str = "1 minute",
                                max_files: int | None = MAX_FILES) -> DataFrame:
    """Events, mean churn risk and predicted churners per event type in tumbling windows."""
    scored = churn_scored(read_stream(spark, source, schema, max_files_per_trigger=max_files), features).withWatermark("event_ts", delay)
    totals = window_totals(scored, F.window("event_ts", size), "event_type",
                           {"risk": F.col("churn_risk"), "churners": F.col("will_churn")}, output, checkpoint)
    return totals.select("window_start", "window_end", "event_type", F.col("row_count").alias("event_count"),
                         (F.col("risk") / F.col("row_count")).alias("avg_churn_risk"),
                         F.col("churners").cast("bigint").alias("churners"))


def latest_user_risk_stream(spark: SparkSession, source: str, schema: T.StructType, features: DataFrame,
                            output: str, checkpoint: str, ttl_seconds: int = 3600,
                            max_files: int | None = MAX_FILES) -> str:
    """Current churn prediction per user, kept as a table rewritten per micro-batch: the
    newest event per user wins (ties to the larger event id) and users whose newest event
    is more than ``ttl_seconds`` older than the newest event seen are expired.

    Events without a user count for the newest time, so the stored state has a row for them.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger=max_files)
    cols = ["user_id", "event_ts", "event_id", "churn_risk", "will_churn"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        merged = churn_scored(batch, features).select(*cols)
        before = previous_batch(batch.sparkSession, f"{output}/state", batch_id)
        if before is not None:
            merged = merged.unionByName(before)
        latest = (merged.groupBy("user_id")
                  .agg(F.max_by(F.struct(*cols[1:]), F.struct("event_ts", "event_id")).alias("_r"))
                  .select("user_id", "_r.*")).persist()
        now = latest.agg(F.max("event_ts")).first()[0]
        kept = latest.filter(F.col("event_ts") > F.lit(now) - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))
        kept.write.mode("overwrite").parquet(f"{output}/state/batch_id={batch_id}")
        latest.unpersist()

    run_until_idle(stream.writeStream.foreachBatch(sink), checkpoint)
    return f"{output}/state"


def read_latest_state(spark: SparkSession, state: str) -> DataFrame:
    """The users in the newest stored state."""
    log = spark.read.parquet(state)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.filter((F.col("batch_id") == last) & F.col("user_id").isNotNull()).drop("batch_id")


def burst_alerts_stream(spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str,
                        limit: int = 100, size: str = "5 minutes", delay: str = "72 hours",
                        max_files: int | None = MAX_FILES) -> str:
    """Users whose valid clicks in a tumbling window exceed ``limit`` (redeliveries counted once)."""
    clicks = (read_stream(spark, source, schema, max_files_per_trigger=max_files)
              .filter((F.col("event_type") == "click") & F.col("user_id").isNotNull())
              .withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["event_id"]))
    agg = (clicks.groupBy("user_id", F.window("event_ts", size).alias("w"))
           .agg(F.count("*").alias("click_count"))
           .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "click_count"))
    run_until_idle(agg.writeStream.outputMode("update").foreachBatch(batch_folder_sink(output)), checkpoint)
    return output


def fraud_pattern_stream(spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str,
                         small: float = 10, large: float = 1000, n: int = 5, size: str = "5 minutes",
                         delay: str = "72 hours",
                         max_files: int | None = MAX_FILES) -> str:
    """Per user and tumbling window: counts of small and large purchases and the earliest large one."""
    buys = (read_stream(spark, source, schema, max_files_per_trigger=max_files)
            .filter((F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("amount").isNotNull())
            .withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["event_id"]))
    agg = (buys.groupBy("user_id", F.window("event_ts", size).alias("w"))
           .agg(F.count_if(F.col("amount") < small).alias("small_count"),
                F.count_if(F.col("amount") > large).alias("large_count"),
                F.min(F.when(F.col("amount") > large, F.col("event_ts"))).alias("first_large_ts"))
           .select("user_id", F.col("w.start").alias("window_start"), "small_count", "large_count",
                   "first_large_ts"))
    run_until_idle(agg.writeStream.outputMode("update").foreachBatch(batch_folder_sink(output)), checkpoint)
    return output


def running_stats_stream(spark: SparkSession, source: str, schema: T.StructType, output: str,
                         checkpoint: str,
                         max_files: int | None = MAX_FILES) -> str:
    """Unwindowed running count, sum and mean of amounts per event type (NULL type a group)."""
    agg = (read_stream(spark, source, schema, max_files_per_trigger=max_files).groupBy("event_type")
           .agg(F.count("*").alias("event_count"), F.sum("amount").alias("amount_sum"),
                F.avg("amount").alias("amount_mean")))
    run_until_idle(agg.writeStream.outputMode("update").foreachBatch(batch_folder_sink(output)), checkpoint)
    return output


def word_count_stream(spark: SparkSession, source: str, schema: T.StructType, output: str,
                      checkpoint: str, text: str = "text",
                      max_files: int | None = MAX_FILES) -> str:
    """Running word counts: split on the single space character, drop empty pieces, lower-case."""
    words = (read_stream(spark, source, schema, max_files_per_trigger=max_files)
             .select(F.explode(F.split(F.col(text), " ")).alias("w"))
             .filter(F.col("w") != "").select(F.lower("w").alias("word")))
    agg = words.groupBy("word").agg(F.count("*").alias("word_count"))
    run_until_idle(agg.writeStream.outputMode("update").foreachBatch(batch_folder_sink(output)), checkpoint)
    return output


def online_learning_stream(spark: SparkSession, source: str, schema: T.StructType, labels: DataFrame,
                           output: str, checkpoint: str, rate: float = 0.5,
                           features: Sequence[str] = ("age", "salary", "web_visits"),
                           max_files: int | None = MAX_FILES) -> str:
    """A logistic lead model updated once per micro-batch by one gradient step.

    Valid messages are joined to their lead's label; features are scaled by fixed
    constants; the batch gradient is one aggregate; the weights after each batch are
    written under that batch's id, and the next batch starts from the newest weights.
    """
    scales = {"age": 100.0, "salary": 100000.0, "web_visits": 50.0}
    names = ["bias", *features]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        before = previous_batch(spark_, output, batch_id)
        w = [0.0] * len(names) if before is None else [float(x) for x in before.select(*names).first()]
        rows = (parse_messages(batch).filter(F.col("reason").isNull()).join(labels, "lead_id")
                .select(*[(F.col(f) / scales.get(f, 1.0)).alias(f) for f in features], F.col("label").cast("double")))
        z = F.lit(w[0])
        for i, f in enumerate(features):
            z = z + F.lit(w[i + 1]) * F.col(f)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        err = p - F.col("label")
        loss = -(F.col("label") * F.log(F.greatest(p, F.lit(1e-12)))
                 + (1 - F.col("label")) * F.log(F.greatest(1 - p, F.lit(1e-12))))
        g = rows.agg(F.count("*").alias("n"), F.avg(err).alias("g0"),
                     *[F.avg(err * F.col(f)).alias(f"g{i + 1}") for i, f in enumerate(features)],
                     F.avg(loss).alias("loss")).first()
        if g["n"]:
            w = [w[i] - rate * g[f"g{i}"] for i in range(len(names))]
        out = spark_.createDataFrame([(batch_id, int(g["n"]), g["loss"], *w)],
                                     "batch_id long, rows long, loss double, " + ", ".join(f"{n} double" for n in names))
        out.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_until_idle(read_stream(spark, source, schema, max_files_per_trigger=max_files).writeStream.foreachBatch(sink), checkpoint)
    return output


# ---------------------------------------------------------------- throttling (exact, batch)

def throttle(events: DataFrame, key: str, ts: str, tie: str, max_events: int = 100,
             seconds: int = 60) -> DataFrame:
    """Rate limiter: in ``ts`` order (ties by ``tie``) per key, an event is admitted when
    fewer than ``max_events`` already admitted events of the key lie in (t - seconds, t].

    The decision depends on earlier admissions, so it is simulated in order, but only
    within independent segments: after a gap of at least ``seconds`` no admitted event
    can fall in the span, so each (key, segment) is its own group. Segment starts come
    from a per-(key, hour) window with the previous active hour's last time carried over,
    which keeps hot keys spread over their hours.
    """
    micros = F.unix_micros(F.col(ts))
    staged = events.select(key, ts, tie, micros.alias("_t"), F.date_trunc("hour", ts).alias("_day"))
    w_day = Window.partitionBy(key, "_day").orderBy("_t", tie)
    last_of_day = staged.groupBy(key, "_day").agg(F.max("_t").alias("_last"))
    carried = last_of_day.withColumn("_prev_day_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")))
    prev = F.coalesce(F.lag("_t").over(w_day), F.col("_prev_day_last"))
    flagged = (staged.join(carried.select(key, "_day", "_prev_day_last"), [key, "_day"])
               .withColumn("_start", F.when(prev.isNull() | (F.col("_t") - prev >= seconds * 1_000_000),
                                            F.col("_t"))))
    # The segment of a row is the latest start at or before it; a day without a start in
    # front of a row continues the previous day's last segment.
    w_run = w_day.rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_seg", F.last("_start", ignorenulls=True).over(w_run))
    day_last_seg = flagged.groupBy(key, "_day").agg(F.max("_start").alias("_dseg"))
    carry = day_last_seg.withColumn(
        "_carry", F.last("_dseg", ignorenulls=True).over(
            Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)))
    seg = (flagged.join(carry.select(key, "_day", "_carry"), [key, "_day"])
           .withColumn("_seg", F.coalesce("_seg", "_carry")))

    span = seconds * 1_000_000
    schema = T.StructType([events.schema[tie], events.schema[key], events.schema[ts], T.StructField("admitted", T.BooleanType())])

    def admit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the last admitted times are carried from row to row, so a segment may be of any length.
        recent, current = deque(maxlen=max_events), None
        for batch in batches:
            admitted = []
            for segment, t in zip(zip(batch[key].to_pylist(), batch["_seg"].to_pylist()), batch["_t"].to_pylist()):
                if segment != current:
                    recent.clear()
                    current = segment
                admitted.append(max_events > 0 and (len(recent) < max_events or recent[0] <= t - span))
                if admitted[-1]:
                    recent.append(t)
            yield pa.record_batch([batch[tie], batch[key], batch[ts], pa.array(admitted, pa.bool_())], schema.names)

    return (seg.select(tie, key, ts, "_seg", "_t").repartition(key, "_seg").sortWithinPartitions(key, "_seg", "_t", tie)
            .mapInArrow(admit, schema))
