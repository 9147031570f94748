"""Readers and writers for tables at rest.

Reads are plain DataFrame scans so that Catalyst prunes columns and pushes filters
into the Parquet reader; writers are thin, explicit wrappers over ``DataFrameWriter``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from ..session import use_utc
from .exchange import read_exact, write_exact


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as one Parquet dataset under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan one Parquet table, optionally keeping only ``columns``."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes NULL on ingest, so every later step sees one kind of gap."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            exprs.append(F.when(F.isnan(field.name), None).otherwise(F.col(field.name))
                         .cast(field.dataType).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             sep: str = ",", columns: Iterable[str] | None = None) -> DataFrame:
    """Header CSV with ``NA`` as null and ``NaN`` as not-a-number; the schema may be declared."""
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("nullValue", "NA").option("nanValue", "NaN"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*columns) if columns is not None else df


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON lines (or one document per file with ``multiline``)."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def load_table(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict | None = None, view: str | None = None) -> DataFrame:
    """Any source format from any URI; optionally registered as a temporary view."""
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] | None = None,
                  codec: str = "snappy", mode: str = "overwrite") -> str:
    """Write Parquet (Snappy or Zstd), optionally partitioned; returns the path."""
    writer = df.write.mode(mode).option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def convert_format(spark: SparkSession, src: str, dst: str, src_format: str = "csv",
                   dst_format: str = "parquet", options: dict | None = None, schema: StructType | None = None) -> str:
    """Rewrite a dataset in another format (CSV, JSON or Parquet).

    With a ``schema``, the source is one that ``exchange.write_exact`` wrote, and no value changes.
    """
    if schema is not None:
        return write_exact(read_exact(spark, src, schema, src_format), dst, dst_format)
    df = load_table(spark, src, src_format, options)
    df.write.mode("overwrite").format(dst_format).save(dst)
    return dst


def scan_partition(spark: SparkSession, path: str, filters: dict) -> DataFrame:
    """Read a partitioned dataset keeping only folders whose partition values match ``filters``.

    The equality filters land on partition columns, so the plan shows ``PartitionFilters``
    and untouched folders are never listed into tasks.
    """
    df = spark.read.parquet(path)
    for column, value in filters.items():
        df = df.filter(F.col(column) == F.lit(value))
    return df


def scan_many(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Several Parquet datasets with compatible schemas read as one table."""
    return spark.read.option("mergeSchema", True).parquet(*list(paths))


def run_sql(spark: SparkSession, query: str, params: dict | None = None,
            output: str | None = None) -> DataFrame:
    """Run parameterised SQL over registered views; optionally save the result as Parquet."""
    df = spark.sql(query, args=params or {})
    if output:
        write_parquet(df, output)
    return df


def file_inventory(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Files and bytes per dataset, reading only file metadata (no file contents)."""
    frames = []
    for p in paths:
        meta = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(p)
                .select("length").withColumn("dataset", F.lit(p)))
        frames.append(meta)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("dataset").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Publish a table to a database over JDBC (overwrite or append)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def register_external(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """A catalog table over an existing Parquet folder (partitions discovered when asked)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
