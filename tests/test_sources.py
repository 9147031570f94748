"""Readers and writers on files written by the test."""

from pyspark.sql import functions as F

from quillstone.sources import tables


def test_csv_with_declared_schema_and_missing_values(spark, tmp_path):
    path = tmp_path / "leads.csv"
    # Made-up lead rows for the test.
    path.write_text("id,age,salary,last_action\n1,30,NA,web_view\n2,NA,NaN,form_submit\n")
    df = tables.read_csv(spark, str(path), "id int, age int, salary double, last_action string")
    rows = {r["id"]: r for r in df.collect()}
    assert rows[1]["salary"] is None and rows[2]["age"] is None
    assert rows[2]["salary"] != rows[2]["salary"]   # NaN stays not-a-number
    clean = tables.nan_to_null(df).collect()
    assert all(r["salary"] is None for r in clean)


def test_convert_scan_many_and_inventory(spark, tmp_path):
    src = str(tmp_path / "src.csv")
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").coalesce(1).write.option("header", True).csv(src)
    out_a = tables.convert_format(spark, src, str(tmp_path / "a"), "csv", "parquet",
                                  {"header": "true", "inferSchema": "true"})
    spark.createDataFrame([(3, "c", 1.5)], "k int, v string, x double").write.parquet(str(tmp_path / "b"))
    both = tables.scan_many(spark, [out_a, str(tmp_path / "b")])
    assert both.count() == 3 and "x" in both.columns
    inv = {r["dataset"]: (r["files"], r["bytes"]) for r in tables.file_inventory(spark, [out_a]).collect()}
    assert inv[out_a][0] >= 1 and inv[out_a][1] > 0
    json_out = tables.convert_format(spark, out_a, str(tmp_path / "j"), "parquet", "json")
    assert tables.read_json(spark, json_out).count() == 2


def test_partition_scan_and_catalog_registration(spark, tmp_path):
    path = str(tmp_path / "orders")
    df = spark.range(40).select(F.col("id"), (F.col("id") % 4).alias("day"))
    tables.write_parquet(df, path, partition_by=["day"])
    assert tables.scan_partition(spark, path, {"day": 1}).count() == 10
    registered = tables.register_external(spark, "orders_by_day_test", path, partitioned=True)
    assert registered.count() == 40
    got = tables.run_sql(spark, "SELECT count(*) AS n FROM orders_by_day_test WHERE day = :d", {"d": 2}).first()
    assert got["n"] == 10
