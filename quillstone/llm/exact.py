"""Exact deduplication that no single popular text can slow down.

Rows are compared by the digest of their text with runs of white space as one blank. A
frequent-items summary (Misra-Gries counters, merged in a tree) names the few digests that
may be common. Their groups are counted exactly with map-side aggregation and sent to every
task as a small table, so copies of popular texts are resolved where they lie. Every other
digest is too rare to overload a task and goes through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .columns import text_of

#: Counters of the frequent-items summary. The table of popular digests has at most this many
#: rows of about 50 bytes, whatever the size of the corpus.
COUNTERS = 4096
#: Summaries are merged in groups of this many input partitions before the last merge.
FAN_IN = 64
#: A run of white space that isn't a single blank already.
RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with each run of white space as one blank."""
    return F.sha2(F.regexp_replace(text, RUN, " ").cast("binary"), 256)


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that may belong to many rows: every one above 4 / COUNTERS of the rows is there."""
    parts = digests.groupBy((F.spark_partition_id() / FAN_IN).cast("int").alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(hex(digest), {COUNTERS})").alias("summary"))
    # Grouped by a constant, as tasks without rows would otherwise hand over empty summaries.
    merged = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {COUNTERS})").alias("summary"))
    return merged.select(F.explode(F.expr(
        f"approx_top_k_estimate(summary, {COUNTERS // 4})")).alias("top")).select(F.unhex("top.item").alias("item"))


def _groups(rows: DataFrame) -> DataFrame:
    """The row that stays, its id and the size of each digest's group."""
    return rows.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("keep_row"),
        F.count("*").alias("group_size"))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """One row per document: row, doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts one row stays, that with the smallest id. Null text counts as empty, and
    empty texts equal each other. A null id only stays where the group has no other. ``row``
    names a column that tells rows apart, for callers that want to find them again.
    """
    rows = materialize(docs.select(
        (F.col(f"`{row}`") if row else F.monotonically_increasing_id()).alias("row"),
        F.col(f"`{doc_id}`").alias("doc_id"), F.unhex(digest(text_of(text))).alias("digest")))
    winners = materialize(_groups(
        rows.join(F.broadcast(frequent_digests(rows)), F.col("digest") == F.col("item"), "left_semi")))
    marked = rows.join(F.broadcast(winners), "digest", "left")
    rest = marked.filter(F.col("group_size").isNull()).select("digest", "row", "doc_id")
    found = marked.filter(F.col("group_size").isNotNull()).unionByName(rest.join(_groups(rest), "digest"))
    return found.select("row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
