"""Ranked full-text search for a given set of queries, straight from the texts.

There is no index of the documents. The terms of all queries make one Aho-Corasick automaton,
which every task gets. Each term stands in it between two separators, and every separator in a
text becomes the same blank, so a match is always a whole term. One scan counts how many
documents hold each term. A second one scores every text as soon as it is scanned, and a task
passes on only its best documents for each query.

All arithmetic but the logarithm in a term's weight is on whole numbers, so scores don't
depend on how the documents are spread over tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of query text searched for in one scan; more queries are searched in several scans.
BLOCK = 8_000_000
#: Letters and digits, and all that isn't ASCII, belong to terms; A to Z count as a to z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def spaced(text: bytes) -> bytes:
    """The terms of a UTF-8 text with one or more blanks around each."""
    return b" " + text.translate(TERM_BYTES) + b" "


class Queries:
    """Terms of a block of queries, and for each term the queries that hold it, and how often."""

    def __init__(self, texts: list[bytes | None]):
        counts = [Counter(spaced(text or b"").split()) for text in texts]
        self.terms = sorted(set().union(*counts))
        number = {term: i for i, term in enumerate(self.terms)}
        held = sorted((number[term], query, times) for query, terms in enumerate(counts) for term, times in terms.items())
        self.size = len(texts)
        self.term, self.query, self.times = np.array(held, np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(self.term, np.arange(len(self.terms) + 1))

    def counter(self):
        """A function from a text's bytes to its number of terms and a count of each query term."""
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            automaton.add_word(spaced(term).decode("latin-1"), i)  # a character for each byte
        automaton.make_automaton()

        def count(text: bytes) -> tuple[int, Counter]:
            text = spaced(text)
            return len(text.split()), Counter(map(itemgetter(1), automaton.iter(text.decode("latin-1"))))

        return count

    def scores(self, found: Counter, weights: np.ndarray, length: int) -> np.ndarray:
        """The score of a text for every query. ``length`` is 100 for a text of mean length."""
        terms = np.fromiter(found.keys(), np.int64, len(found))
        times = np.fromiter(found.values(), np.int64, len(found))
        impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length))
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
        total = np.zeros(self.size, np.int64)
        np.add.at(total, self.query[at], self.times[at] * np.repeat(impact, sizes))
        return total


class Best:
    """The best k documents of each query so far: by falling score, then rising id, null ids last."""

    def __init__(self, queries: int, k: int):
        self.k, self.least, self.room = k, np.ones(queries, np.int64), 50_000 + 2 * k * queries
        self.rows, self.held = [], 0

    def add(self, scores: np.ndarray, doc_id: int | None) -> None:
        query = np.flatnonzero(scores >= self.least)
        known = doc_id is not None
        self.rows.append(np.stack([query, -scores[query], np.full(len(query), not known), np.full(len(query), doc_id if known else 0)]))
        self.held += len(query)
        if self.held > self.room:
            self.cut()

    def cut(self) -> np.ndarray:
        """Drop all but the best; rows of query, negative score, whether the id is null, and id."""
        rows = np.concatenate([np.empty((4, 0), np.int64), *self.rows], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = -last[1]
        rows = rows[:, place < self.k]
        self.rows, self.held = [rows], rows.shape[1]
        return rows


def _statistics(texts: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, documents, length, having = queries.counter(), 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                n, found = counted(text.as_py() or b"")
                documents, length = documents + (n > 0), length + n
                having.update(found.keys())
        yield pa.record_batch([pa.array([-2, -1, *having.keys()], pa.int64()),
                               pa.array([documents, length, *having.values()], pa.int64())], ["term", "n"])

    sums = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = dict(zip(sums["term"].to_pylist(), sums["n"].to_pylist()))
    return total.get(-2, 0), total.get(-1, 0), np.array([total.get(i, 0) for i in range(len(queries.terms))], np.int64)


def _ranked(texts: DataFrame, queries: Queries, ids: pa.Array, k: int) -> DataFrame:
    """The best documents of a block of queries in each task."""
    documents, length, having = _statistics(texts, queries)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, best = queries.counter(), Best(queries.size, k)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n, found = counted(text.as_py() or b"")
                if found:
                    best.add(queries.scores(found, weights, 75 + 25 * n * documents // length), doc_id)
        query, score, unknown, doc_id = best.cut()
        yield pa.record_batch([pa.array(query), ids.take(pa.array(query)), pa.array(doc_id, mask=unknown.astype(bool)), pa.array(-score)],
                              ["query", "item_id", "doc_id", "score"])

    return texts.mapInArrow(rank, "query long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank, doc_id and score.

    Equal scores rank by rising id, rows without an id last. Null texts have no terms; an item
    without terms, or whose terms no document has, gets no rows. Repeated documents rank one
    after the other, and repeated items get a list each. Ids are whole numbers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    asked = items.select(F.col(f"`{item_id}`").cast("long").alias("item_id"), F.col(f"`{item_text}`").cast("binary").alias("text"))
    blocks = max(1, -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK))
    placed = asked.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    found = spark.createDataFrame([], "query long, item_id long, doc_id long, score long, block int")
    for block in range(blocks):
        rows = placed.filter(F.col("block") == block).toArrow()
        queries = Queries(rows["text"].to_pylist())
        if queries.terms:
            ranked = _ranked(texts, queries, rows["item_id"].combine_chunks(), k)
            found = found.unionByName(ranked.withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
