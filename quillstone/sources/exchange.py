"""Files for exchange with other systems that give back every value as it was.

CSV has no types, no null beside empty text, and no line breaks inside a record that is read in parts. So all
values are written as quoted text, null as ``\\N``, empty text as ``\\E``, and backslashes and line breaks inside
text with a backslash. JSON lines and Parquet keep nulls and text by themselves; JSON only needs
times with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import use_utc

NULL, EMPTY = "\\N", "\\E"
CSV = {"header": "true", "quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: ISO-8601 with microseconds and offset.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _written(name: str) -> Column:
    text = _replaced(F.col(f"`{name}`").cast("string"), [("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")])
    return F.coalesce(F.when(text == "", EMPTY).otherwise(text), F.lit(NULL)).alias(name)


def _read(field: T.StructField) -> Column:
    # Between two doubled backslashes, a single one always belongs to a line break.
    parts = F.transform(F.split(F.col(f"`{field.name}`"), r"\\\\"), lambda part: _replaced(part, [("\\n", "\n"), ("\\r", "\r")]))
    text = F.when(F.col(f"`{field.name}`") == EMPTY, "").when(F.col(f"`{field.name}`") != NULL, F.array_join(parts, "\\"))
    return text.cast(field.dataType).alias(field.name)


def write_exact(df: DataFrame, path: str, fmt: str) -> str:
    """Write a table of plain columns as CSV with a header, JSON lines or Parquet, so that
    ``read_exact`` gives back equal rows. Repeated rows stay."""
    use_utc(df.sparkSession)
    if fmt == "csv":
        df.select(*map(_written, df.columns)).write.options(**CSV).csv(path)
    else:
        df.write.options(**TIMES if fmt == "json" else {}).format(fmt).save(path)
    return path


def read_exact(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    """Read what ``write_exact`` wrote from a table with this schema."""
    use_utc(spark)
    if fmt == "csv":
        text = T.StructType([T.StructField(name, T.StringType()) for name in schema.names])
        return spark.read.options(**CSV).schema(text).csv(path).select(*map(_read, schema))
    return spark.read.options(**TIMES if fmt == "json" else {}).schema(schema).format(fmt).load(path)
