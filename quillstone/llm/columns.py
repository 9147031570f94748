"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: White space between words: the ASCII blank and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name (names ignore case)."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_of(name: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def fold_of(name: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id written as text; the same in every run."""
    return F.pmod(F.crc32(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).cast("binary")),
                  F.lit(folds))


def draw(rows: DataFrame, label: str, key: list[str], per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, or all where there are fewer, and each label's row count.

    The hash of the key columns decides, so every run and every partitioning draws the same rows.
    """
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    drawn = F.lit(False)
    for value, size in sizes.items():
        chance = F.pmod(F.xxhash64(*key), F.lit(1_000_003)) < 1_000_003 * min(1.0, per_label / size)
        drawn = drawn | ((F.col(label) == F.lit(value)) & chance)
    return rows.filter(drawn), sizes


def keep_one(docs: DataFrame, groups: Callable[..., DataFrame]) -> DataFrame:
    """The rows that ``groups(docs, row=...)`` marks as kept, with their columns unchanged.

    Rows get a stored number, so that of rows equal in every column still only one stays.
    """
    name = free_name(docs, "row_number")
    numbered = materialize(docs.withColumn(name, F.monotonically_increasing_id()))
    gone = groups(numbered, row=name).filter("NOT kept").select(F.col("row").alias(name))
    return numbered.join(gone, name, "left_anti").drop(name)
