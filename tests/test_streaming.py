"""Streaming jobs on files written by the test: restart resumes, results equal batch."""

from pyspark.sql import functions as F

from quillstone.streaming import jobs


def _land(spark, folder, rows):
    # Made-up text lines for the test.
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(folder)


def test_word_count_resumes_after_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, src, [(1, "Spark streams  words"), (2, "words\tand WORDS")])
    schema = spark.read.parquet(src).schema
    jobs.word_count_stream(spark, src, schema, out, ckpt)
    _land(spark, src, [(3, "spark again")])
    jobs.word_count_stream(spark, src, schema, out, ckpt)
    jobs.word_count_stream(spark, src, schema, out, ckpt)   # nothing new: no change
    got = {r["word"]: r["word_count"] for r in jobs.read_upsert_log(spark, out, ["word"]).collect()}
    assert got == {"spark": 2, "streams": 1, "words\tand": 1, "words": 2, "again": 1}


def test_state_has_no_more_partitions_than_cores(spark, tmp_path):
    src, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    _land(spark, src, [(1, "a b a")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.word_count_stream(spark, src, spark.read.parquet(src).schema, str(tmp_path / "out"), ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = spark.read.format("state-metadata").load(ckpt).first()["numPartitions"]
    assert kept == spark.sparkContext.defaultParallelism < 40


def test_incremental_load_appends_each_file_once(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = ("order_id long, order_ts string, customer_id long, product_id long, category string, quantity int, "
              "amount double, currency string, status string, channel string, exported_at timestamp")
    rows = [(1, "2025-03-01 10:00:00", 7, 9, " Books", 1, 10.0, "USD", "Completed ", "web", None),
            (2, "00/00/0000", 7, 9, "books", 1, -5.0, "USD", "completed", "web", None),
            (3, "2025-03-02", None, 9, "home", 1, 3.0, "USD", "pending", "app", None)]
    spark.createDataFrame(rows[:2], schema).write.mode("append").parquet(src)
    sch = spark.read.parquet(src).schema
    jobs.incremental_order_load(spark, src, sch, out, ckpt)
    spark.createDataFrame(rows[2:], schema).write.mode("append").parquet(src)
    jobs.incremental_order_load(spark, src, sch, out, ckpt)
    got = spark.read.parquet(out).collect()
    assert [(r["order_id"], r["category"], r["status"]) for r in got] == [(1, "books", "completed")]
    assert got[0]["order_time"] is not None


def test_running_stats_equal_batch(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "event_type string, amount double"
    for part in ([("a", 1.0), ("b", None)], [("a", 3.0), (None, 2.0)]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
    jobs.running_stats_stream(spark, src, spark.read.parquet(src).schema, out, ckpt)
    got = {r["event_type"]: (r["event_count"], r["amount_sum"], r["amount_mean"])
           for r in jobs.read_upsert_log(spark, out, ["event_type"]).collect()}
    assert got == {"a": (2, 4.0, 2.0), "b": (1, None, None), None: (1, 2.0, 2.0)}
    assert spark.read.parquet(out).filter(F.col("event_type") == "a").count() >= 1


def test_closed_windows_are_stored_once_and_open_ones_reported(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "order_ts string, category string, amount double"
    for rows in ([("2025-03-01 10:00:05", "a", 1.0)], [("2025-03-01 10:00:30", "a", 2.0), ("2025-03-01 10:00:40", None, 5.0)],
                 [("2025-03-01 10:05:00", "a", 4.0)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        result = jobs.windowed_sales(spark, src, spark.read.parquet(src).schema, out, ckpt, "1 minute", None, "10 seconds")
    got = {(r["window_start"].minute, r["category"]): (r["total_amount"], r["order_count"], r["avg_amount"]) for r in result.collect()}
    assert got == {(0, "a"): (3.0, 2, 1.5), (0, None): (5.0, 1, 5.0), (5, "a"): (4.0, 1, 4.0)}
    assert spark.read.parquet(out).count() == 2


def test_saved_churn_model_sets_risk_and_decision(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    events = spark.createDataFrame([(f"e{i}", i, None, "click", i, 1000.0 * i) for i in range(20)],
                                   "event_id string, user_id long, event_ts timestamp, event_type string, web_visits int, salary double")
    features = spark.createDataFrame([(1, 2.0, 3)], "user_id long, avg_time_spent double, total_purchases long")
    model = Pipeline(stages=[VectorAssembler(inputCols=["web_visits", "salary", "total_purchases"], outputCol="features"),
                             LogisticRegression(labelCol="label")]).fit(
        events.selectExpr("web_visits", "salary", "0 AS total_purchases", "int(web_visits < 10) AS label"))
    got = {r["user_id"]: (r["churn_risk"] > 0.5, r["will_churn"]) for r in jobs.churn_scored(events, features, model).collect()}
    assert got[0] == (True, 1) and got[19] == (False, 0)


def test_learning_passes_batches_without_labels(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    labels = spark.createDataFrame([(1, 1)], "lead_id long, label int")
    for lead in (2, 1, 2):  # made-up messages
        value = f'{{"lead_id": {lead}, "timestamp": "2025-03-01T10:00:00", "age": 30, "salary": 50000, "web_visits": 4}}'
        spark.createDataFrame([(lead, value)], "msg_offset long, msg_value string").write.mode("append").parquet(src)
        jobs.online_learning_stream(spark, src, spark.read.parquet(src).schema, labels, out, ckpt)
    first, second, third = spark.read.parquet(out).orderBy("batch_id").collect()
    assert (first["rows"], first["bias"], first["loss"]) == (0, 0.0, None)
    assert second["bias"] > 0 and third["bias"] == second["bias"]
