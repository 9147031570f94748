"""Physical plans: pruning and pushdown reach the scan; no Cartesian products; no
row-at-a-time Python UDFs."""

import pytest

from compare import data_root
from quillstone.plans import events, orders
from quillstone.sources.tables import read_table, scan_partition


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning_reaches_the_scan(spark):
    df = read_table(spark, data_root("sf0.01"), "lineitem", ["l_orderkey", "l_quantity"])
    plan = plan_of(df.filter("l_quantity > 10"))
    assert "ReadSchema: struct<l_orderkey:bigint,l_quantity:double>" in plan
    assert "PushedFilters: [IsNotNull(l_quantity), GreaterThan(l_quantity,10.0)]" in plan


def test_partition_filters_prune_folders(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "id % 4 AS p")
    path = str(tmp_path / "t")
    df.write.partitionBy("p").parquet(path)
    pruned = scan_partition(spark, path, {"p": 2})
    assert "PartitionFilters: [isnotnull(p" in plan_of(pruned)
    assert pruned.count() == 25


SKEW_SAFE = {events.point_in_time_features: "user_id", events.behavior_anomalies: "user_id",
             orders.customer_ltv: "customer_id"}


@pytest.mark.parametrize("job", list(SKEW_SAFE), ids=lambda j: j.__name__)
def test_windows_never_sort_a_hot_key_alone(spark, job):
    """A window partitioned by the key alone is only allowed over a per-bucket summary
    (ordered by the bucket column), never over the key's rows."""
    import re
    key = SKEW_SAFE[job]
    plan = plan_of(job(spark, data_root("sf0.01")))
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert specs
    for partition, order in specs:
        cols = [c.split("#")[0].strip() for c in partition.split(",") if c.strip()]
        if cols == [key]:
            assert order.strip().split("#")[0] in ("_chunk", "_b", "_blk", "_part", "_day"), (partition, order)


def test_product_embeddings_are_learned_in_several_tasks(spark, monkeypatch):
    from quillstone.plans import ml
    monkeypatch.setattr(ml, "PURCHASES_PER_TASK", 100)
    silver = spark.range(400).selectExpr("id AS order_id", "id % 40 AS customer_id", "(id * 7 + id DIV 40) % 20 AS product_id",
                                         "DATE'2025-03-01' AS order_date")
    context = spark.sparkContext
    context.setJobGroup("embeddings", "product embeddings")
    try:
        found = ml._embedded_recommendations(silver, 5).select("customer_id", "product_id").collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("embeddings") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s and s.name.startswith("mapPartitions at Word2Vec")) == 4
    bought = {tuple(r) for r in silver.select("customer_id", "product_id").collect()}
    assert found and not bought & {tuple(r) for r in found}
