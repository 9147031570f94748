"""Stated properties of jobs that have no single exact answer, on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from compare import data_root, duck
from quillstone.plans import events, ml, orders, retrieval

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_root(ROOT)


def test_approximate_unique_users_within_bounds(spark, root):
    got = {(r["event_date"], r["event_type"]): r["approx_users"]
           for r in events.approx_daily_unique_users(spark, root).collect()}
    exact = duck(root).execute("""SELECT CAST(timezone('UTC', event_ts) AS DATE), event_type, count(DISTINCT user_id)
        FROM user_events WHERE user_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert set(got) == {(d, t) for d, t, _ in exact}
    for d, t, n in exact:
        assert abs(got[(d, t)] - n) <= 0.15 * n


def test_model_selection_laws(spark, root):
    rows = ml.lead_model_selection(spark, root).collect()
    assert {r["model"] for r in rows} == {"logistic", "random_forest", "gbt"}
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["rank"] == 1 and best[0]["auc"] >= 0.68
    assert all(not r["promote"] or (r["is_best"] and r["accuracy"] >= 0.8) for r in rows)


def test_feature_importance_laws(spark, root):
    rows = ml.lead_feature_importance(spark, root).collect()
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-6)
    assert all(r["importance"] >= 0 for r in rows)
    top2 = {r["feature"] for r in rows if r["rank"] <= 2}
    assert top2 & {"web_visits", "last_action"}


def test_cross_validation_laws(spark, root):
    rows = ml.lead_cross_validation(spark, root).collect()
    assert len(rows) == 4 and sum(r["is_best"] for r in rows) == 1
    assert all(0.5 <= r["mean_auc"] <= 1 for r in rows)


def test_training_publishes_test_rows_and_batch_scoring_is_stable(spark, root):
    preds = ml.lead_model_training(spark, root)
    assert preds.filter((F.col("conversion_probability") >= 0.5) != (F.col("predicted_conversion") == 1)).count() == 0
    a = ml.lead_batch_scoring(spark, root)
    b = ml.lead_batch_scoring(spark, root)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0
    assert a.filter(F.abs(F.col("confidence") - F.greatest("conversion_probability",
                                                           1 - F.col("conversion_probability"))) > 1e-12).count() == 0


def test_segmentation_laws(spark, root):
    seg = ml.customer_segmentation(spark, root)
    assert seg.select("cluster").distinct().count() == 3
    k = ml.segment_k_selection(spark, root).collect()
    assert len(k) == 5 and sum(r["chosen"] for r in k) == 1
    assert all(-1 <= r["silhouette"] <= 1 and r["cost"] > 0 for r in k)


def test_recommendations_exclude_bought_and_fall_with_rank(spark, root):
    recs = ml.product_recommendations(spark, root)
    from quillstone.plans.orders import _silver
    bought = _silver(spark, root).select("customer_id", "product_id").distinct()
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    pdf = recs.toPandas().sort_values(["customer_id", "rank"])
    assert (pdf.groupby("customer_id")["score"].diff().dropna() <= 1e-9).all()
    assert pdf.groupby("customer_id")["rank"].max().max() <= 20


def test_heavy_buyers_get_full_lists_too(spark, root):
    silver = orders.order_silver(spark, root)
    items = silver.select("product_id").distinct().count()
    bought = {r["customer_id"]: r["n"] for r in silver.groupBy("customer_id").agg(
        F.countDistinct("product_id").alias("n")).collect()}
    lengths = {r["customer_id"]: r["count"] for r in ml.product_recommendations(spark, root, 20).groupBy("customer_id").count().collect()}
    assert lengths == {c: min(20, items - n) for c, n in bought.items() if n < items}


def test_regression_fits_amount(spark, root):
    rows = {r["model"]: r for r in ml.order_amount_regression(spark, root).collect()}
    assert set(rows) == {"ols", "ridge", "lasso", "elastic_net"}
    assert rows["ols"]["r2"] > 0.9
    assert rows["lasso"]["nonzero_coefficients"] <= rows["ols"]["nonzero_coefficients"]


def test_forecast_shape(spark, root):
    out = ml.daily_revenue_forecast(spark, root).toPandas()
    assert (out["forecast"] >= 0).all()
    assert sorted(out["step"].unique()) == list(range(1, 8))
    assert (out.groupby("category").size() == 7).all()


def test_sequence_windows_count(spark, root):
    out = ml.revenue_sequence_windows(spark, root).toPandas()
    per = out.groupby("category").size()
    assert (per == 92 - 50 - 1 + 1).all()
    assert out["inputs"].map(len).eq(50).all() and out["targets"].map(len).eq(1).all()


def test_document_classifier_beats_majority(spark, root):
    pred = retrieval.document_classifier(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = pred.join(labels, "doc_id").filter(F.pmod("doc_id", F.lit(5)) == 0)
    r = held.agg(F.avg((F.col("predicted_quality") == F.col("quality")).cast("double")).alias("acc"),
                 F.avg("quality").alias("share")).first()
    assert r["acc"] > max(r["share"], 1 - r["share"])


def test_model_variants_rank_all_four(spark, root):
    rows = ml.lead_model_variants(spark, root).collect()
    assert {r["model"] for r in rows} == set(ml.VARIANTS)
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]
    assert all(0 <= r["auc"] <= 1 and r["test_rows"] > 0 for r in rows)


def test_changed_partition_rewrite_touches_only_changed_dates(spark, root):
    from quillstone.plans import orders
    report = orders.changed_partition_rewrite(spark, root).toPandas()
    assert len(report) > 0
    unchanged = report[~report["rewritten"]]
    assert (unchanged["old_hash"] == unchanged["new_hash"]).all()
    changed = report[report["rewritten"]]
    assert (changed["old_hash"].isna() | (changed["old_hash"] != changed["new_hash"])).all()
    assert len(unchanged) > 0


def test_amount_estimates(spark, root):
    from pyspark.ml import PipelineModel
    rows = ml.order_amount_estimate(spark, root)
    silver = orders.order_silver(spark, root).filter("product_id IS NOT NULL")
    held = rows.filter("role = 'holdout'").toPandas()
    known = silver.filter("amount > 0").join(spark.read.parquet(f"{root}/products.parquet").select("product_id"), "product_id", "left_semi").orderBy("order_date", "order_id").toPandas()
    assert sorted(held["order_id"]) == sorted(known["order_id"][int(0.8 * len(known)):])
    amount = held["amount"].astype(float)
    assert 1 - ((held["predicted_amount"] - amount) ** 2).sum() / ((amount - amount.mean()) ** 2).sum() > 0.5
    missing = rows.filter("role = 'missing'")
    assert missing.filter("amount IS NOT NULL OR predicted_amount IS NULL").count() == 0 and missing.count() > 0
    assert PipelineModel.load(ml.model_path(spark, root, "order_amount")).stages


def test_churn_model_predicts_and_serves_the_stream(spark, root):
    from pyspark.ml import PipelineModel
    from quillstone.streaming import jobs
    pred = ml.churn_model_training(spark, root).toPandas()
    assert len(pred) >= 50 and pred["churn_probability"].between(0, 1).all()
    assert ((pred["churn_probability"] > 0.5) == (pred["churn_prediction"] == 1)).all()
    gone, stayed = (pred[pred["churned"] == label]["churn_probability"] for label in (1, 0))
    assert sum((g > stayed).sum() + 0.5 * (g == stayed).sum() for g in gone) / (len(gone) * len(stayed)) > 0.6
    model = PipelineModel.load(ml.model_path(spark, root, "user_churn"))
    given = spark.read.parquet(f"{root}/user_events.parquet").limit(200)
    scored = jobs.churn_scored(given, events.user_features(spark, root), model)
    assert scored.columns == jobs.CHURN_COLUMNS and scored.filter("churn_risk BETWEEN 0 AND 1").count() == 200


def test_projection_by_a_given_matrix(spark, tmp_path):
    rows = [(1, 0, [1.0, 2.0]), (2, None, [2.0, None, 7.0]), (3, 0, None), (4, 1, [])]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r["vec_id"]: r["projection"] for r in retrieval.embedding_projection(spark, str(tmp_path), [[1.0, 10.0, 100.0], [0.5]]).collect()}
    assert got == {1: [21.0, 0.5], 2: [702.0, 1.0], 3: None, 4: [0.0, 0.0]}


def test_forecasts_beat_repeated_weeks(spark, root, tmp_path):
    ml.daily_revenue_forecast(spark, root, backtest=str(tmp_path / "backtest"))
    errors = spark.read.parquet(str(tmp_path / "backtest")).first()
    assert 0 < errors["model_mae"] < errors["repeated_mae"]


def test_blend_sums_the_weights_of_its_lists(spark, root):
    rows = ml.blended_recommendations(spark, root, 20).toPandas()
    assert {name for lists in rows["lists"] for name in lists} == set(ml.BLEND_WEIGHTS)
    assert all(math.isclose(score, sum(ml.BLEND_WEIGHTS[name] for name in lists)) for score, lists in zip(rows["score"], rows["lists"]))
    bought = orders.order_silver(spark, root).select("customer_id", "product_id").distinct().toPandas()
    assert not set(zip(rows["customer_id"], rows["product_id"])) & set(zip(bought["customer_id"], bought["product_id"]))
    assert (rows.sort_values(["customer_id", "rank"]).groupby("customer_id")["score"].diff().dropna() <= 0).all()
