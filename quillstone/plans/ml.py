"""Model jobs: lead conversion models, segmentation, forecasting, recommendations, regression."""

from __future__ import annotations

import hashlib
import math
from datetime import date, timedelta
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import cluster_label
from ..operators import ml, windows
from ..operators.cleaning import latest_by
from ..operators.retrieval import vector_search
from ..session import materialize, shared_root, work_dir
from ..sources.tables import read_table, write_parquet
from .events import unique_events, user_features
from .orders import ACTIVITY_END, _category_daily, _silver

NUMERIC = ["age", "salary", "web_visits", "email_opens"]
CATEGORICAL = ["last_action", "source"]
SEGMENT_FEATURES = ["age", "salary", "web_visits"]


def _lead_rows(spark: SparkSession, root: str) -> DataFrame:
    return ml.prepare_lead_rows(read_table(spark, root, "leads"), NUMERIC, CATEGORICAL)


def _split(spark: SparkSession, root: str):
    parts = ml.training_partitions(read_table(spark, root, "leads").count(), spark.sparkContext.defaultParallelism)
    train, test = ml.split_by_hash(_lead_rows(spark, root), "lead_id", 20, 42)
    return train.coalesce(parts).cache(), test.coalesce(parts).cache()


def model_path(spark: SparkSession, root: str, name: str) -> str:
    """Registry folder of a model trained on the tables under ``root``."""
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/models/{name}-{tag}"


def _train_and_select(spark: SparkSession, root: str):
    train, test = _split(spark, root)
    models = ml.fit_candidates(train, NUMERIC, CATEGORICAL)
    scored = {}
    for name, model in models.items():
        pred = ml.with_probability(model.transform(test)).cache()
        metrics = ml.binary_metrics(pred).first().asDict()
        metrics["auc"] = ml.auc(pred)
        metrics["pr_auc"] = ml.auc(pred, "areaUnderPR")
        scored[name] = (model, pred, metrics)
    return train, test, scored


SELECTION_COLUMNS = ["model", "auc", "pr_auc", "accuracy", "precision", "recall", "f1", "rank", "is_best", "promote"]


def _selection_table(spark: SparkSession, scored: dict) -> DataFrame:
    rows = [(name, float(m["auc"]), float(m["pr_auc"]), float(m["accuracy"]),
             None if m["precision"] is None else float(m["precision"]),
             None if m["recall"] is None else float(m["recall"]), float(m["f1"]))
            for name, (_, _, m) in scored.items()]
    table = spark.createDataFrame(rows, "model string, auc double, pr_auc double, accuracy double, "
                                        "precision double, recall double, f1 double")
    ranked = table.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("auc"), "model")))
    return ranked.withColumn("is_best", F.col("rank") == 1).withColumn(
        "promote", F.col("is_best") & (F.col("accuracy") >= 0.80)).select(*SELECTION_COLUMNS)


def lead_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train logistic, forest and boosted-tree conversion models on one hash split, keep the
    best by holdout AUC, save it, record every candidate's metrics and parameters, and
    publish its holdout predictions as Parquet (returned as read back).

    Publishing to a database uses ``write_jdbc`` when ``quillstone.predictions.jdbc.url``
    is set in the session.
    """
    train, test, scored = _train_and_select(spark, root)
    best = max(scored, key=lambda n: (scored[n][2]["auc"], -sorted(scored).index(n)))
    model, pred, _ = scored[best]
    model.write().overwrite().save(model_path(spark, root, "lead_conversion"))
    out = work_dir(spark, "lead_model_training")
    selection = _selection_table(spark, scored)
    params = spark.createDataFrame(
        [(n, str({p.name: v for p, v in m[0].stages[-1].extractParamMap().items()})) for n, m in scored.items()],
        "model string, params string")
    write_parquet(selection.join(params, "model"), f"{out}/candidates")
    published = pred.select(F.col("lead_id"), "predicted_conversion", "conversion_probability")
    path = write_parquet(published, f"{out}/predictions")
    url = spark.conf.get("quillstone.predictions.jdbc.url", None)
    if url:
        from ..sources.tables import write_jdbc
        write_jdbc(spark.read.parquet(path), url, "lead_predictions", "overwrite")
    for _, p, _ in scored.values():
        p.unpersist()
    train.unpersist()
    test.unpersist()
    return spark.read.parquet(path)


def lead_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Candidate lead models compared on one split: metrics, rank, winner and promotion flag."""
    train, test, scored = _train_and_select(spark, root)
    table = _selection_table(spark, scored)
    path = write_parquet(table, f"{work_dir(spark, 'lead_model_selection')}/selection")
    for _, p, _ in scored.values():
        p.unpersist()
    train.unpersist()
    test.unpersist()
    return spark.read.parquet(path)


def lead_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest importances summed back onto the source columns, ranked."""
    train, test = _split(spark, root)
    model = ml.fit_candidates(train, NUMERIC, CATEGORICAL, ["random_forest"], 1)["random_forest"]
    assembled = model.transform(train.limit(1))
    pairs = ml.source_importances(model, assembled, NUMERIC, CATEGORICAL)
    train.unpersist()
    test.unpersist()
    table = spark.createDataFrame(pairs, "feature string, importance double")
    return table.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


def lead_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """3-fold cross-validated AUC of boosted trees over a small depth x iterations grid."""
    train, test = _split(spark, root)
    folded = train.withColumn("fold", ml.hash_bucket(F.col("lead_id"), 42, 3).cast("int"))
    results = ml.cross_validate_gbt(folded, NUMERIC, CATEGORICAL, "fold", 3,
                                    {"max_depth": [3, 5], "max_iter": [10, 20]})
    train.unpersist()
    test.unpersist()
    table = spark.createDataFrame([(r["max_depth"], r["max_iter"], r["mean_auc"], r["std_auc"]) for r in results],
                                  "max_depth int, max_iter int, mean_auc double, std_auc double")
    order = Window.orderBy(F.desc("mean_auc"), "max_depth", "max_iter")
    return table.withColumn("is_best", F.row_number().over(order) == 1)


def lead_hyperparameter_search(spark: SparkSession, root: str, trials: int = 8) -> DataFrame:
    """Seeded random search over forest and boosted-tree settings, trials fitted in parallel,
    maximising holdout AUC; the best setting is refitted on all rows and saved."""
    from concurrent.futures import ThreadPoolExecutor
    train, test = _split(spark, root)
    features = Pipeline(stages=ml.lead_feature_stages(NUMERIC, CATEGORICAL)).fit(train)
    tr = features.transform(train).select("features", "label").cache()
    te = features.transform(test).select("features", "label").cache()
    settings = ml.sample_settings(trials)

    def run(setting):
        model = ml.build_estimator(setting).fit(tr)
        return {**setting, "auc": ml.auc(ml.with_probability(model.transform(te)))}

    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(run, settings))
    best = max(results, key=lambda r: (r["auc"], -r["trial"]))
    everything = train.unionByName(test)
    refit = Pipeline(stages=[*ml.lead_feature_stages(NUMERIC, CATEGORICAL), ml.build_estimator(best)]).fit(everything)
    refit.write().overwrite().save(model_path(spark, root, "lead_search_best"))
    for d in (tr, te, train, test):
        d.unpersist()
    table = spark.createDataFrame(
        [(r["trial"], r["model"], r["max_depth"], r["step"], r["min_instances"], r["auc"]) for r in results],
        "trial int, model string, max_depth int, trees_or_iterations int, min_instances int, auc double")
    return table.withColumn("is_best", F.col("trial") == best["trial"])


def lead_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Reload the saved lead model (training it first if the registry has none) and score
    every lead with usable features; the count above probability 0.7 is reported."""
    path = model_path(spark, root, "lead_conversion")
    try:
        model = PipelineModel.load(path)
    except Exception:
        lead_model_training(spark, root)
        model = PipelineModel.load(path)
    rows = ml.prepare_lead_rows(read_table(spark, root, "leads"), NUMERIC, CATEGORICAL, label=None, dedupe=False)
    scored = ml.with_probability(model.transform(rows)).select(
        "lead_id", "predicted_conversion", "conversion_probability",
        F.greatest(F.col("conversion_probability"), 1 - F.col("conversion_probability")).alias("confidence"))
    out = work_dir(spark, "lead_batch_scoring")
    path_scores = write_parquet(scored, f"{out}/scores")
    result = spark.read.parquet(path_scores)
    write_parquet(result.agg(F.count_if(F.col("conversion_probability") > 0.7).alias("high_probability_leads")),
                  f"{out}/report")
    return result


LEAD_STRATIFIED_SPLIT_SQL = """WITH r AS (SELECT * FROM leads WHERE lead_id IS NOT NULL AND converted IS NOT NULL),
o AS (SELECT lead_id, converted, row_number() OVER (PARTITION BY converted ORDER BY md5('42:' || CAST(lead_id AS VARCHAR)),
        lead_id NULLS FIRST, full_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, country NULLS FIRST,
        age NULLS FIRST, salary NULLS FIRST, web_visits NULLS FIRST, email_opens NULLS FIRST, last_action NULLS FIRST,
        source NULLS FIRST, signup_date NULLS FIRST, created_at NULLS FIRST) - 1 AS pos,
        floor(0.2 * count(*) OVER (PARTITION BY converted)) AS cut FROM r)
SELECT lead_id, converted, CASE WHEN pos < cut THEN 'test' ELSE 'train' END AS split FROM o"""


def lead_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible train/test split of labelled leads that keeps the class shares."""
    leads = read_table(spark, root, "leads").filter(F.col("lead_id").isNotNull() & F.col("converted").isNotNull())
    return ml.split_stratified(leads, "lead_id", "converted", 0.2, 42).select("lead_id", "converted", "split")


# ---------------------------------------------------------------- segmentation

def _segment_rows(spark: SparkSession, root: str) -> DataFrame:
    leads = read_table(spark, root, "leads")
    return (leads.filter(F.col("lead_id").isNotNull() & F.col("age").isNotNull() & F.col("salary").isNotNull()
                         & F.col("web_visits").isNotNull() & ~F.isnan("salary")
                         & F.col("age").between(18, 100) & (F.col("salary") <= 10_000_000))
            .dropDuplicates()
            .select("lead_id", *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES]))


def customer_segmentation(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """k-means segments of leads on standardised age, salary and visits, labelled by rules
    on each cluster's unscaled means; the model and cluster profiles are saved."""
    rows = _segment_rows(spark, root).cache()
    model = ml.kmeans_fit(rows, SEGMENT_FEATURES, k)
    model.write().overwrite().save(model_path(spark, root, "lead_segments"))
    assigned = model.transform(rows).select("lead_id", *SEGMENT_FEATURES, "cluster")
    profiles = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"), F.avg("age").alias("mean_age"), F.avg("salary").alias("mean_salary"),
        F.avg("web_visits").alias("mean_visits"))
    profiles = profiles.withColumn("cluster_label", cluster_label("mean_salary", "mean_visits", "mean_age"))
    path = write_parquet(profiles, f"{work_dir(spark, 'customer_segmentation')}/profiles")
    out = assigned.join(F.broadcast(spark.read.parquet(path).select("cluster", "cluster_label")), "cluster").select(
        "lead_id", F.col("cluster").cast("int").alias("cluster"), "cluster_label")
    return out


def segment_k_selection(spark: SparkSession, root: str, ks=(2, 3, 4, 5, 6)) -> DataFrame:
    """Silhouette and within-cluster cost per candidate k; the highest silhouette is chosen."""
    rows = _segment_rows(spark, root).cache()
    results = []
    for k in ks:
        model = ml.kmeans_fit(rows, SEGMENT_FEATURES, k)
        pred = model.transform(rows)
        results.append((k, float(ml.silhouette(pred)), float(model.stages[-1].summary.trainingCost)))
    rows.unpersist()
    table = spark.createDataFrame(results, "k int, silhouette double, cost double")
    return table.withColumn("chosen", F.row_number().over(Window.orderBy(F.desc("silhouette"), "k")) == 1)


# ---------------------------------------------------------------- time series

REVENUE_SEQUENCE_WINDOWS_SQL_TEMPLATE = """WITH {cte},
s AS (SELECT category, day, CAST(revenue AS DOUBLE) AS v,
        list(CAST(revenue AS DOUBLE)) OVER (PARTITION BY category ORDER BY day ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS inputs
      FROM cdr)
SELECT category, day AS target_day, inputs, [v] AS targets FROM s WHERE len(inputs) = 50"""


def revenue_sequence_windows(spark: SparkSession, root: str, size: int = 50, horizon: int = 1) -> DataFrame:
    """Supervised (past window, next value) pairs from daily category revenue."""
    daily = _category_daily(_silver(spark, root)).withColumn("revenue", F.col("revenue").cast("double"))
    return windows.sequence_windows(daily, ["category"], "day", "revenue", size, horizon)


LAGS = 7


def _lag_frame(daily: DataFrame, lags: int) -> DataFrame:
    w = Window.partitionBy("category").orderBy("day")
    out = daily
    for i in range(1, lags + 1):
        out = out.withColumn(f"lag_{i}", F.lag("y", i).over(w))
    return out.dropna(subset=[f"lag_{i}" for i in range(1, lags + 1)])


def _forecast(spark: SparkSession, series: DataFrame, last_day: str, steps: int, lags: int):
    """Fit one pooled linear model on per-category normalised lag windows and roll it forward."""
    scale = series.groupBy("category").agg(F.avg("value").alias("_mu"))
    norm = series.join(scale, "category").withColumn("y", F.col("value") / F.col("_mu"))
    frame = _lag_frame(norm, lags)
    feats = [f"lag_{i}" for i in range(1, lags + 1)]
    asm = VectorAssembler(inputCols=feats, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=1.0, elasticNetParam=0.0).fit(
        asm.transform(frame))
    coef = [float(c) for c in model.coefficients]
    intercept = float(model.intercept)
    # Roll forward on one small row per category: the last ``lags`` values as an array.
    w = Window.partitionBy("category").orderBy(F.desc("day"))
    recent = (norm.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= lags)
              .groupBy("category").agg(F.sort_array(F.collect_list(F.struct("day", "y"))).alias("_h"),
                                       F.first("_mu").alias("_mu")))
    state = recent.select("category", "_mu", F.transform("_h", lambda s: s["y"]).alias("hist"))
    outputs = []
    for step in range(1, steps + 1):
        pred = F.lit(intercept)
        for i in range(1, lags + 1):
            pred = pred + F.lit(coef[i - 1]) * F.element_at("hist", -i)
        state = state.withColumn("_p", F.greatest(pred, F.lit(0.0)))
        outputs.append(state.select("category", F.lit(step).alias("step"),
                                    (F.col("_p") * F.col("_mu")).alias("forecast")))
        state = state.withColumn("hist", F.concat("hist", F.array("_p"))).drop("_p")
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result.withColumn("day", F.date_add(F.to_date(F.lit(last_day)), F.col("step")))


def daily_revenue_forecast(spark: SparkSession, root: str, lags: int = LAGS, steps: int = 7, backtest: str | None = None) -> DataFrame:
    """Next seven days of revenue per category from lagged daily values; multi-step
    forecasts feed earlier forecasts back as lags.

    The last four weeks are also forecast, each from the days before it. The mean absolute error, and that
    of repeating the last seven known values, go to ``backtest`` or beside the result.
    """
    daily = materialize(_category_daily(_silver(spark, root)).select("category", "day", F.col("revenue").cast("double").alias("value")))
    out = work_dir(spark, "daily_revenue_forecast")
    weeks = []
    for week in range(4, 0, -1):
        cut = str(date.fromisoformat(ACTIVITY_END) - timedelta(days=week * steps))
        weeks.append(_forecast(spark, daily.filter(F.col("day") <= cut), cut, steps, lags))
    before = daily.select("category", F.date_add("day", steps).alias("day"), F.col("value").alias("repeated"))
    errors = reduce(DataFrame.unionByName, weeks).join(daily, ["category", "day"]).join(before, ["category", "day"]).agg(
        F.avg(F.abs(F.col("forecast") - F.col("value"))).alias("model_mae"), F.avg(F.abs(F.col("repeated") - F.col("value"))).alias("repeated_mae"))
    write_parquet(errors, backtest or f"{out}/backtest")
    result = _forecast(spark, daily, ACTIVITY_END, steps, lags)
    path = write_parquet(result.select("category", "day", F.col("step").cast("int"), "forecast"), f"{out}/forecast")
    return spark.read.parquet(path)


def revenue_forecast_anomalies(spark: SparkSession, root: str, z: float = 1.96) -> DataFrame:
    """Days whose revenue falls outside a trend-plus-weekday band.

    Per category: a least-squares trend over the day index, weekday means of the
    detrended values, and a band of ``z`` residual deviations around trend + season.
    """
    daily = materialize(_category_daily(_silver(spark, root)).select(
        "category", "day", F.col("revenue").cast("double").alias("revenue")))
    t = F.datediff("day", F.to_date(F.lit("2025-03-01"))).cast("double")
    staged = daily.withColumn("t", t).withColumn("dow", F.dayofweek("day"))
    trend = staged.groupBy("category").agg(F.regr_slope("revenue", "t").alias("_b"),
                                           F.regr_intercept("revenue", "t").alias("_a"))
    detr = staged.join(trend, "category").withColumn("_d", F.col("revenue") - (F.col("_a") + F.col("_b") * F.col("t")))
    season = detr.groupBy("category", "dow").agg(F.avg("_d").alias("_s"))
    fitted = detr.join(season, ["category", "dow"]).withColumn(
        "expected", F.col("_a") + F.col("_b") * F.col("t") + F.col("_s"))
    sd = fitted.groupBy("category").agg(F.stddev_samp(F.col("revenue") - F.col("expected")).alias("_sd"))
    out = fitted.join(sd, "category")
    return out.select("category", "day", "revenue", "expected",
                      (F.col("expected") - z * F.col("_sd")).alias("lower"),
                      (F.col("expected") + z * F.col("_sd")).alias("upper"),
                      ((F.col("revenue") < F.col("expected") - z * F.col("_sd"))
                       | (F.col("revenue") > F.col("expected") + z * F.col("_sd"))).alias("is_anomaly"))


# ---------------------------------------------------------------- recommendations

def _interactions(silver: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    counts = materialize(silver.groupBy("customer_id", "product_id").agg(F.count("*").cast("float").alias("n")))
    users = windows.with_row_index(counts.select("customer_id").distinct(), ["customer_id"], "uid")
    items = windows.with_row_index(counts.select("product_id").distinct(), ["product_id"], "iid")
    coded = (counts.join(users, "customer_id").join(F.broadcast(items), "product_id")
             .select(F.col("uid").cast("int"), F.col("iid").cast("int"), "n", "customer_id", "product_id"))
    return coded, users, items


def _recommend(silver: DataFrame, k: int, rank: int = 10) -> DataFrame:
    coded, users, items = _interactions(silver)
    coded = coded.cache()
    als = ALS(userCol="uid", itemCol="iid", ratingCol="n", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.1, alpha=1.0, nonnegative=True, seed=42, coldStartStrategy="drop")
    model = als.fit(coded)
    # A list must outlast the products already bought. Customers are asked for by size class, so
    # that a heavy buyer's long list isn't made for everyone.
    n_items = items.count()
    sizes = materialize(coded.groupBy("uid").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size_class")))
    classes = [r["size_class"] for r in sizes.select("size_class").distinct().collect()]
    recs = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(sizes.filter(F.col("size_class") == c), min(n_items, k + 2 ** c))
        for c in classes] or [model.recommendForAllUsers(k)])
    flat = recs.select("uid", F.explode("recommendations").alias("r")).select(
        "uid", F.col("r.iid").alias("iid"), F.col("r.rating").cast("double").alias("score"))
    unseen = flat.join(coded.select("uid", "iid"), ["uid", "iid"], "left_anti")
    ranked = ml.top_n_per_group(unseen.join(F.broadcast(items.withColumn("iid", F.col("iid").cast("int"))), "iid"),
                                "uid", [F.desc("score"), F.asc("product_id")], k)
    return ranked.join(users.withColumn("uid", F.col("uid").cast("int")), "uid").select(
        "customer_id", F.col("rank").cast("int"), "product_id", "score")


def product_recommendations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Implicit-feedback ALS on purchase counts; each customer's top products not yet bought."""
    return _recommend(_silver(spark, root), k)


#: Purchases that one task learns product embeddings from; the tasks' vectors are averaged after each pass.
PURCHASES_PER_TASK = 250_000


def _embedded_recommendations(silver: DataFrame, k: int, neighbours: int = 20, run: int = 500) -> DataFrame:
    """Products near those a customer bought, by embeddings that a shallow network learns from purchase sequences.

    A sequence is up to ``run`` purchases of a customer in a row, so that a very busy one has many.
    """
    placed = windows.position_within(silver.select("customer_id", "product_id", "order_date", "order_id"), ["customer_id"],
                                     ["order_date", "order_id"], "_place")
    bought = materialize(placed.select("customer_id", "_place", F.col("product_id").cast("string").alias("product")))
    sequences = bought.groupBy("customer_id", F.floor(F.col("_place") / run)).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_place", "product"))), lambda x: x["product"]).alias("products"))
    tasks = max(1, math.ceil(bought.count() / PURCHASES_PER_TASK))
    learned = Word2Vec(vectorSize=32, minCount=1, maxIter=5, numPartitions=tasks, seed=42, inputCol="products",
                       outputCol="_v").fit(sequences).getVectors()
    items = materialize(learned.select(F.col("word").cast("bigint").alias("product_id"), vector_to_array("vector").alias("v")))
    near = vector_search(items, items.withColumnsRenamed({"product_id": "bought_id", "v": "w"}), neighbours, corpus_id="product_id",
                         query_id="bought_id", vec="v", query_vec="w")
    owned = silver.select("customer_id", "product_id").distinct()
    # The purchases stay spread over all tasks, as each of them gives a row for every neighbour.
    scores = owned.withColumnRenamed("product_id", "bought_id").join(F.broadcast(near), "bought_id").groupBy("customer_id", "product_id").agg(
        F.sum("score").alias("_near"))
    return ml.top_n_per_group(scores.join(owned, ["customer_id", "product_id"], "left_anti"), "customer_id",
                              [F.desc("_near"), F.asc("product_id")], k)


BLEND_WEIGHTS = {"collaborative": 0.4, "deep": 0.3, "content": 0.2, "trending": 0.1}


def blended_recommendations(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Blend collaborative (ALS), deep (learned product embeddings), content (the customer's favourite
    category) and trending (last 30 days) lists by fixed weights; each product's score sums the weights of the
    lists that hold it."""
    silver = materialize(_silver(spark, root))
    collab = _recommend(silver, k).select("customer_id", "product_id", F.lit("collaborative").alias("list"))
    products = read_table(spark, root, "products", ["product_id", "category"])
    bought = silver.select("customer_id", "product_id").distinct()
    favourite = (silver.groupBy("customer_id", "category").agg(F.count("*").alias("_n"))
                 .groupBy("customer_id").agg(F.max_by("category", F.struct("_n", F.col("category"))).alias("category")))
    popularity = silver.groupBy("product_id").agg(F.count("*").alias("_pop"))
    by_cat = ml.top_n_per_group(products.join(popularity, "product_id", "left").fillna(0, ["_pop"]),
                                "category", [F.desc("_pop"), F.asc("product_id")], k)
    content = (favourite.join(by_cat.select("category", "product_id"), "category")
               .join(bought, ["customer_id", "product_id"], "left_anti")
               .select("customer_id", "product_id", F.lit("content").alias("list")))
    recent = silver.filter(F.col("order_date") > F.date_sub(F.to_date(F.lit(ACTIVITY_END)), 30))
    trend_top = (recent.groupBy("product_id").agg(F.count("*").alias("_n"))
                 .orderBy(F.desc("_n"), "product_id").limit(k))
    trending = (bought.select("customer_id").distinct().crossJoin(F.broadcast(trend_top.select("product_id")))
                .join(bought, ["customer_id", "product_id"], "left_anti")
                .select("customer_id", "product_id", F.lit("trending").alias("list")))
    weight = F.coalesce(*[F.when(F.col("list") == n, F.lit(w)) for n, w in BLEND_WEIGHTS.items()])
    deep = _embedded_recommendations(silver, k).select("customer_id", "product_id", F.lit("deep").alias("list"))
    blended = (collab.unionByName(deep).unionByName(content).unionByName(trending)
               .groupBy("customer_id", "product_id")
               .agg(F.round(F.sum(weight), 6).alias("score"), F.sort_array(F.collect_set("list")).alias("lists")))
    return ml.top_n_per_group(blended, "customer_id", [F.desc("score"), F.asc("product_id")], k).select(
        "customer_id", F.col("rank").cast("int"), "product_id", "score", "lists")


# ---------------------------------------------------------------- regression

REGRESSION_MODELS = {"ols": (0.0, 0.0), "ridge": (0.1, 0.0), "lasso": (0.1, 1.0), "elastic_net": (0.1, 0.5)}


def order_amount_regression(spark: SparkSession, root: str) -> DataFrame:
    """Linear, ridge, lasso and elastic-net models of order amount on quantity, unit price,
    their product (the list value, since an amount is close to quantity times price),
    category and channel: non-zero coefficients and test error metrics."""
    silver = _silver(spark, root, extra=["channel"])
    prices = read_table(spark, root, "products", ["product_id", "unit_price"])
    rows = (silver.join(prices, "product_id")
            .select("order_id", F.col("quantity").cast("double").alias("quantity"), "unit_price",
                    (F.col("quantity") * F.col("unit_price")).alias("list_value"),
                    F.coalesce("category", F.lit("unknown")).alias("category"),
                    F.coalesce("channel", F.lit("unknown")).alias("channel"),
                    F.col("amount").cast("double").alias("label")))
    train, test = ml.split_by_hash(rows, "order_id", 20, 42)
    train, test = train.cache(), test.cache()
    stages = [StringIndexer(inputCols=["category", "channel"], outputCols=["cat_idx", "ch_idx"], handleInvalid="keep"),
              OneHotEncoder(inputCols=["cat_idx", "ch_idx"], outputCols=["cat_vec", "ch_vec"], handleInvalid="keep"),
              VectorAssembler(inputCols=["quantity", "unit_price", "list_value", "cat_vec", "ch_vec"],
                              outputCol="features")]
    results = []
    for name, (reg, l1) in REGRESSION_MODELS.items():
        model = Pipeline(stages=[*stages, LinearRegression(regParam=reg, elasticNetParam=l1, standardization=True,
                                                           maxIter=100)]).fit(train)
        coef = model.stages[-1].coefficients.toArray()
        pred = model.transform(test)
        err = F.col("prediction") - F.col("label")
        m = pred.agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                     F.avg(F.when(F.col("label") != 0, F.abs(err) / F.abs(F.col("label")))).alias("mape"),
                     F.var_pop("label").alias("v")).first()
        r2 = 1 - m["mse"] / m["v"] if m["v"] else None
        results.append((name, int(sum(1 for c in coef if abs(c) > 1e-12)), float(m["mae"]), float(m["mse"]),
                        float(m["mse"]) ** 0.5, r2, None if m["mape"] is None else float(m["mape"])))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(results, "model string, nonzero_coefficients int, mae double, mse double, "
                                          "rmse double, r2 double, mape double")



VARIANTS = ["tree", "svm", "naive_bayes", "mlp"]


def lead_model_variants(spark: SparkSession, root: str) -> DataFrame:
    """Holdout comparison of further lead classifiers on the training split: decision tree,
    linear SVM (scored by its margin), Gaussian naive Bayes and a small perceptron."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    train, test = _split(spark, root)
    rows = []
    for kind in VARIANTS:
        model = ml.train_classifier(train, NUMERIC, CATEGORICAL, kind)
        pred = model.transform(test).cache()
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", numBins=0).evaluate(pred)
        m = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                     F.count("*").alias("rows")).first()
        rows.append((kind, float(auc), float(m["accuracy"]), int(m["rows"])))
        pred.unpersist()
    train.unpersist()
    test.unpersist()
    table = spark.createDataFrame(rows, "model string, auc double, accuracy double, test_rows bigint")
    return table.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("auc"), "model")))


ESTIMATE_NUMERIC, ESTIMATE_CATEGORICAL = ["quantity", "unit_price"], ["category", "channel"]


def order_amount_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Missing order amounts, estimated by the better of two tree regressors.

    Both learn from the earliest 80 % of the orders that have an amount and are judged on the latest.
    Returns the estimates for those latest orders (role ``holdout``) and for orders without an amount
    (``missing``). The winning model is saved, and both models' errors are stored.
    """
    prices = read_table(spark, root, "products", ["product_id", "unit_price"]).dropDuplicates(["product_id"])
    known = lambda c: F.coalesce(c, F.lit("(none)")).alias(c)
    rows = materialize(_silver(spark, root, extra=["channel"]).join(prices, "product_id").select(
        "order_id", "order_date", "amount", F.col("amount").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ESTIMATE_NUMERIC], *map(known, ESTIMATE_CATEGORICAL)))
    split = materialize(ml.split_temporal(rows.filter("amount > 0"), ["order_date", "order_id"], 0.8))
    train, holdout = split.filter("split = 'train'").cache(), split.filter("split = 'test'").drop("split")
    out, scored = work_dir(spark, "order_amount_estimate"), {}
    for kind in ("forest", "boosted"):
        model = ml.train_tree_regressor(train, ESTIMATE_NUMERIC, ESTIMATE_CATEGORICAL, kind)
        errors = ml.regression_metrics(model.transform(holdout)).select(F.lit(kind).alias("model"), "mae", "rmse", "r2").first()
        scored[kind] = (model, errors)
    train.unpersist()
    write_parquet(spark.createDataFrame([errors for _, errors in scored.values()], "model string, mae double, rmse double, r2 double"), f"{out}/errors")
    best = min(scored, key=lambda kind: (scored[kind][1]["mae"], kind))
    scored[best][0].write().overwrite().save(model_path(spark, root, "order_amount"))
    asked = holdout.withColumn("role", F.lit("holdout")).unionByName(
        rows.filter("amount = 0").withColumns({"role": F.lit("missing"), "amount": F.lit(None).cast("decimal(18,2)")}))
    return scored[best][0].transform(asked).select("order_id", "role", "amount", F.col("prediction").alias("predicted_amount"))


CHURN_FEATURES = ["total_events", "page_views", "avg_time_spent", "total_revenue", "age", "salary", "web_visits", "email_opens"]


def churn_model_training(spark: SparkSession, root: str, cut_off: str = "2025-05-01 00:00:00", days: int = 30) -> DataFrame:
    """Learn which users stay away for ``days`` from the cut-off on, from what they did before it.

    The model is saved under the name ``user_churn``, with steps that fill its inputs, so the event stream can
    load it. Its test metrics are stored. Returns its predictions for the held-out users.
    """
    known, cut = F.col("user_id").isNotNull(), F.lit(cut_off).cast("timestamp")
    last = latest_by(unique_events(spark, root, ["user_id", "event_ts", "age", "salary", "web_visits", "email_opens"],
                                   known & (F.col("event_ts") < cut)).drop("ingest_ts"), ["user_id"], ["event_ts", "event_id"])
    later = read_table(spark, root, "user_events", ["user_id", "event_ts"]).filter(
        known & (F.col("event_ts") >= cut) & (F.col("event_ts") < cut + F.expr(f"INTERVAL {days} DAYS")))
    back = later.select("user_id").distinct().withColumn("back", F.lit(1))
    rows = materialize(user_features(spark, root, cut_off).join(last.drop("event_ts", "event_id"), "user_id").join(back, "user_id", "left")
                       .select("user_id", *CHURN_FEATURES, (1 - F.coalesce("back", F.lit(0))).alias("churned")))
    filled = ", ".join(f"coalesce(nanvl(double({c}), 0), 0) AS _{c}" for c in CHURN_FEATURES)
    train, test = ml.split_by_hash(rows.withColumn("label", F.col("churned").cast("double")), "user_id", 20, 42)
    fitted = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_{c}" for c in CHURN_FEATURES], outputCol="features"),
        RandomForestClassifier(numTrees=100, maxDepth=5, seed=42)]).fit(train)
    path = model_path(spark, root, "user_churn")
    fitted.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(test).withColumn("conversion_probability", vector_to_array("probability")[1])
    scored = materialize(scored.withColumn("predicted_conversion", (F.col("conversion_probability") > 0.5).cast("int"))
                         .select("user_id", "churned", "label", "conversion_probability", "predicted_conversion"))
    write_parquet(ml.binary_metrics(scored).withColumn("auc", F.lit(ml.auc(scored))), f"{work_dir(spark, 'churn_model_training')}/metrics")
    return scored.select("user_id", "churned", F.col("conversion_probability").alias("churn_probability"),
                         F.col("predicted_conversion").alias("churn_prediction"))
