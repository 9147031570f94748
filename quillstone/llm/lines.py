"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join: lines are sets of words, and two match when their Jaccard index
is 0.8 or more. The words of each line are ordered by rarity. Two matching lines then share
a word among their first few (the prefix), so only those are joined on. The places at which
the shared word stands in both lines bound how much they can have in common, and the lengths
have to agree as well; what passes is verified on the whole sets.

Equal lines count as one from the start. Lines that share a prefix word are first compared
with the earliest of them, which settles large groups of near copies; only lines that are
still there go on to the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.windows import with_row_index
from ..session import materialize, settle
from .columns import SPACE, text_of

#: A word counts as being as rare as words of its length are on average, up to this length. A
#: table of all words' frequencies would grow with the corpus; this one goes into the plan.
LENGTHS = 48
#: The most frequent words come last in the order, whatever their length.
FREQUENT = 200
#: Least Jaccard index, in percent.
PERCENT = 80


def _words(line: Column) -> Column:
    """The words of a line; case doesn't count."""
    # Splitting at one plain character is several times faster than at a pattern, and nearly all lines allow it.
    parts = F.when(line.rlike(r"[\x09-\x0D]"), F.split(F.lower(line), SPACE)).otherwise(F.split(F.lower(line), " "))
    return F.filter(parts, lambda word: word != "")


def _length(word: Column) -> Column:
    return F.least(F.length(word), F.lit(LENGTHS))


def _rarity(lines: DataFrame) -> tuple[list[int], list[int]]:
    """Sixteen times the binary logarithm of a word's mean count, by length; the most frequent words."""
    words = lines.select(F.explode(_words(F.col("line"))).alias("word"))
    counts = materialize(words.groupBy(F.xxhash64("word").alias("hash"), _length(F.col("word")).alias("length")).count())
    means = {r["length"]: r["mean"] for r in counts.groupBy("length").agg(
        (16 * F.log2(F.avg("count") + 1)).cast("int").alias("mean")).collect()}
    most = counts.orderBy(F.desc("count"), "hash").limit(FREQUENT).collect()
    return [min(means.get(n, 0), 2000) for n in range(LENGTHS + 1)], [r["hash"] for r in most]


def _by_rarity(line: Column, rarity: tuple[list[int], list[int]]) -> Column:
    """A line's distinct words as numbers that sort by rarity: its level in the high bits, the hash below."""
    levels, most = F.array(*map(F.lit, rarity[0])), rarity[1]

    def number(word: Column) -> Column:
        level = F.when(F.xxhash64(word).isin(most), 2047).otherwise(F.get(levels, _length(word)))
        return F.shiftleft(level.cast("long"), 52).bitwiseOR(F.xxhash64(word).bitwiseAND(F.lit((1 << 52) - 1)))

    return F.sort_array(F.array_distinct(F.transform(_words(line), number)))


def _least_shared(sizes: Column) -> Column:
    """What two matching sets have in common at least, times 100 + PERCENT."""
    return PERCENT * sizes


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    both = pairs.join(sets.withColumnsRenamed({"node": "later", "words": "p"}), "later").join(
        sets.withColumnsRenamed({"node": "earlier", "words": "q"}), "earlier")
    shared = F.size(F.array_intersect("p", "q"))
    return both.filter((100 + PERCENT) * shared >= _least_shared(F.size("p") + F.size("q"))).select("later", "earlier")


def _possible(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Pairs that share a prefix word at places, and have lengths, that allow a match."""
    # Sizes that may match differ by one class at most, as a class spans more than 100 / PERCENT.
    kind = F.floor(F.log(F.col("size")) / math.log(101 / PERCENT))
    later = later.withColumn("kind", F.explode(F.sequence(kind - 1, kind + 1)))
    left = later.select("word", "kind", F.col("node").alias("later"), F.col("size").alias("n"), F.col("pos").alias("i"))
    right = earlier.select("word", kind.alias("kind"), F.col("node").alias("earlier"), F.col("size").alias("m"), F.col("pos").alias("j"))
    most = F.least("i", "j") + 1 + F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) - 1
    return left.join(right, ["word", "kind"]).filter(
        (F.col("earlier") < F.col("later")) & (100 * F.least("n", "m") >= PERCENT * F.greatest("n", "m"))
        & ((100 + PERCENT) * most >= _least_shared(F.col("n") + F.col("m")))).select("later", "earlier").distinct()


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove: doc_id, line_no (from 0), match_doc_id and match_line_no.

    A line goes if any earlier one (by document id, then line number) matches it; the match
    named is the earliest found. Lines without a word never match. Null texts have no lines,
    and null ids come first.
    """
    lines = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.posexplode(F.split(text_of(text), "\n")).alias("line_no", "line"))
    lines = lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))

    def prepared() -> list[DataFrame]:
        worded = materialize(lines.select("doc_id", "line_no", F.xxhash64("line").alias("line_id"),
                                          _by_rarity(F.col("line"), _rarity(lines)).alias("words")))
        firsts = materialize(with_row_index(worded.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first")),
                                            ["first", "line_id"], "node"))
        sets = worded.join(firsts, (worded["line_id"] == firsts["line_id"]) & worded["doc_id"].eqNullSafe(
            firsts["first.doc_id"]) & (worded["line_no"] == firsts["first.line_no"])).select("node", "words")
        return [worded.drop("words"), firsts, sets.dropDuplicates(["node"])]

    placed, firsts, sets = settle(prepared)
    size = F.size("words")
    prefix = sets.select("node", size.alias("size"), F.posexplode(F.slice(
        "words", 1, size - F.ceil(PERCENT * size / 100).cast("int") + 1)).alias("pos", "word"))
    shared = materialize(prefix.groupBy("word").agg(F.min("node").alias("first_node"), F.count("*").alias("lines")).filter("lines > 1"))
    postings = materialize(prefix.join(shared, "word"))
    pivots = postings.filter("node = first_node")
    found = materialize(_verified(_possible(postings.filter("node > first_node"), pivots), sets))
    rest = postings.filter("node > first_node").join(found.select(F.col("later").alias("node")).distinct(), "node", "left_anti")
    more = _verified(_possible(rest, postings.filter("node > first_node")), sets)
    matches = found.unionByName(more).groupBy("later").agg(F.min("earlier").alias("earlier"))

    named = firsts.select("node", "line_id", "first")
    near = matches.join(named.select(F.col("node").alias("later"), "line_id"), "later").join(
        named.select(F.col("node").alias("earlier"), F.col("first").alias("near")), "earlier").select("line_id", "near")
    targets = materialize(named.join(near, "line_id", "left").select("line_id", "first", "near"))
    place = F.struct("doc_id", "line_no")
    return placed.select("doc_id", "line_no", "line_id").join(targets, "line_id").withColumn(
        "match", F.coalesce("near", F.when(place != F.col("first"), F.col("first")))).filter(
        F.col("match").isNotNull()).select("doc_id", "line_no", F.col("match.doc_id").alias("match_doc_id"),
                                           F.col("match.line_no").alias("match_line_no"))


def drop_lines(docs: DataFrame, repeated: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text without the lines in ``repeated``, and n_removed."""
    gone = repeated.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("gone"))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    gone = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("gone", at)), "\n")
    return gone.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text"),
                       F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
