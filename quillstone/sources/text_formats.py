"""Readers for line-oriented text sources: web-server access logs and regional report files.

Both work on a table of lines (one row per line) so the same code serves
``spark.read.text`` over raw files and line tables already landed in Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Combined access-log line: client, two ident fields, [dd/Mon/yyyy:HH:mm:ss +0000],
# "METHOD /api/<service>/... HTTP/x", status, bytes, referrer, agent, latency in ms.
ACCESS_LOG_PATTERN = (
    r'^(\S+) \S+ \S+ \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\] '
    r'"([A-Z]+) /api/([^/\s"]+)/\S* HTTP/[0-9.]+" (\d{3}) (\d+) "[^"]*" "[^"]*" (\d+(?:\.\d+)?)$')

REPORT_FIELDS = ["sale_date", "seller", "region", "article", "category", "units", "profit"]
BYTE_ORDER_MARK = "\ufeff"


def parse_access_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parsed access-log lines; lines that do not match the layout are skipped."""
    c = F.col(line)

    def g(i: int) -> Column:
        return F.regexp_extract(c, ACCESS_LOG_PATTERN, i)

    return lines.filter(c.rlike(ACCESS_LOG_PATTERN)).select(
        g(1).alias("client_ip"),
        F.to_timestamp(g(2), "dd/MMM/yyyy:HH:mm:ss").alias("ts"),
        g(3).alias("method"), g(4).alias("service"),
        g(5).cast("int").alias("status"), g(6).cast("long").alias("bytes"),
        g(7).cast("double").alias("latency_ms"))


def read_access_log(spark, path: str) -> DataFrame:
    """Raw access-log files as parsed rows."""
    return parse_access_log(spark.read.text(path).withColumnRenamed("value", "line"))


def parse_report_lines(lines: DataFrame, file_col: str = "file_name", no_col: str = "line_no",
                       line_col: str = "line") -> DataFrame:
    """Typed rows of regional sales report files.

    A leading byte-order mark is dropped; the header is the first line starting with
    ``Fecha`` and its next character is the file's separator. Data rows come after the
    header and start with a d/M/yyyy date; blank and Total lines fall out. Fields are
    split as CSV (quotes removed), units become integers and profit a decimal with a
    comma decimal mark.
    """
    text = F.regexp_replace(F.col(line_col), f"^{BYTE_ORDER_MARK}", "")
    staged = lines.select(file_col, no_col, text.alias("_text"))
    headers = (staged.filter(F.col("_text").startswith("Fecha"))
               .groupBy(file_col).agg(F.min_by(F.struct(F.col(no_col).alias("_hno"),
                                                         F.substring("_text", 6, 1).alias("_sep")),
                                                F.col(no_col)).alias("_h"))
               .select(file_col, "_h._hno", "_h._sep"))
    body = staged.join(headers, file_col).filter(F.col(no_col) > F.col("_hno"))
    schema = ", ".join(f"f{i} string" for i in range(len(REPORT_FIELDS)))
    semi = F.from_csv("_text", schema, {"sep": ";", "quote": '"'})
    comma = F.from_csv("_text", schema, {"sep": ",", "quote": '"'})
    parsed = body.withColumn("_f", F.when(F.col("_sep") == ";", semi).otherwise(comma))
    first = F.trim(F.col("_f.f0"))
    day = F.when(first.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(first, "d/M/yyyy"))
    rows = parsed.withColumn("_day", day).filter(F.col("_day").isNotNull())
    profit = F.regexp_replace(F.trim(F.col("_f.f6")), ",", ".")
    return rows.select(
        file_col, no_col, F.col("_day").alias("sale_date"),
        F.trim("_f.f1").alias("seller"), F.trim("_f.f2").alias("region"),
        F.trim("_f.f3").alias("article"), F.trim("_f.f4").alias("category"),
        F.trim("_f.f5").try_cast("int").alias("units"),
        profit.try_cast("decimal(12,2)").alias("profit"))
