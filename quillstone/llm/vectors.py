"""Exact search for the vectors with the largest inner products, by an index ordered by impact.

Vectors hold whole numbers. They are searched in blocks of bounded size, every block of queries
against every block of vectors. In a block, each position has its vectors listed by the level of
their value there. A posting's impact is what it adds to the product beyond the least that its
position can add. A query takes postings in falling order of impact and adds them up. It stops
once what is still to come can't bring any but a few vectors among the best k, so few that
comparing them in full costs less than going on. Those get their exact products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Vectors and queries of one task.
VECTORS, QUERIES = 16_384, 4_096
LEVELS = 128
#: Shares of the postings after which a query looks whether it can stop.
CHECKS = (0.5, 0.6, 0.7, 0.8, 0.9)


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null for a vector that is null or has a null, NaN or infinite component."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class ImpactIndex:
    """Vectors (rows of whole numbers), with a list for each position ordered by level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.low = vectors, vectors.min(axis=0)
        self.step = 1 + int((vectors.max(axis=0) - self.low).max(initial=0)) // LEVELS
        levels = (vectors - self.low) // self.step
        self.high = levels.max(axis=0)
        order = np.argsort(levels, axis=0, kind="stable")
        self.order = np.ascontiguousarray(order.T)
        self.levels = np.ascontiguousarray(np.take_along_axis(levels, order, axis=0).T)
        #: For each position and level, how many vectors lie below the level.
        self.below = np.array([np.searchsorted(row, np.arange(LEVELS + 2)) for row in self.levels]).reshape(-1, LEVELS + 2)

    def _ranges(self, query: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each limit, start and end of each position's postings with an impact above it.

        Positive factors take the high levels, negative ones the low levels.
        """
        least = np.minimum(limits[:, None] // np.maximum(np.abs(query), 1) + 1, self.high + 1)
        each = np.arange(len(query))
        start = np.where(query > 0, self.below[each, least], 0)
        end = np.where(query > 0, len(self.vectors), self.below[each, self.high - least + 1])
        return start, np.where(query == 0, start, end)

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and products of the best k vectors but ``skip``; equal products by ``ids``."""
        factor, size, bits = np.abs(query), len(self.vectors), len(query).bit_length()
        top = factor * self.high
        highest = int(np.where(query > 0, query * self.low, query * (self.low + (self.high + 1) * self.step - 1)).sum() + (factor * (self.step - 1)).sum())
        limits = np.linspace(int(top.max(initial=0)), 0, 65).astype(np.int64)
        starts, ends = self._ranges(query, limits)
        postings = size * np.count_nonzero(top)
        taken = (ends - starts).sum(axis=1)
        # Impact in the high bits, and the number of postings seen in the low ones.
        total, last = np.zeros(size, np.int64), 0
        for stop in sorted({int(np.argmax(taken >= min(check * postings, taken[-1]))) for check in CHECKS} | {64}):
            for at in np.flatnonzero(ends[stop] - starts[stop] > ends[last] - starts[last]).tolist():
                if query[at] > 0:
                    new = slice(starts[stop, at], starts[last, at])
                    gain = self.levels[at, new]
                else:
                    new = slice(ends[last, at], ends[stop, at])
                    gain = self.high[at] - self.levels[at, new]
                np.add.at(total, self.order[at, new], gain * (factor[at] << bits) + 1)
            last = stop
            seen = total & ((1 << bits) - 1)
            bound = highest + self.step * ((total >> bits) + np.minimum(top, limits[stop]).sum() - limits[stop] * seen)
            may = np.flatnonzero(np.arange(size) != skip)
            if len(may) > 4 * k:
                likely = may[np.argpartition(bound[may], -4 * k)[-4 * k:]]
                may = may[bound[may] >= np.partition(self.vectors[likely] @ query, -k)[-k]]
            if len(may) * len(query) <= postings - taken[stop]:
                break
        products = self.vectors[may] @ query
        first = np.lexsort((ids[may], -products))[:k]
        return may[first], products[first]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with 0."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


FOUND = "query bigint, query_id bigint, vec_id bigint, score bigint"


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that fulfils ``is_query``, the k other rows with the largest inner product.

    Columns: query_id, rank (from 1), vec_id and score, the product of the components as
    ``whole_numbers`` gives them. Equal scores rank by rising id, null ids last. Vectors that are null or
    hold null or non-finite components take no part. Where lengths differ, missing components
    count as 0. Repeated rows are found like any others. Ids are whole numbers.
    """
    rows = materialize(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{vec_id}`").cast("long").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), whole_numbers(F.col(f"`{vector}`")).alias("x")).filter("x IS NOT NULL"))
    size = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = max(1, -(-size[0] // VECTORS)), max(1, -(-size[1] // QUERIES))
    block, part = F.pmod(F.xxhash64("row"), F.lit(blocks)), F.pmod(F.xxhash64("row", F.lit(1)), F.lit(parts))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = rows.select("row", "id", "x", block.alias("block"), every(parts).alias("part"))
    # Columns of its own: of columns that both sides share, Spark may drop the second side's.
    asked = rows.filter("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("x").alias("query_x"),
                                       every(blocks).alias("block"), part.alias("part"))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if len(held) and len(asked):
            width = max(int(pc.max(pc.list_value_length(x)).as_py()) for x in (held["x"], asked["query_x"]))
            index = ImpactIndex(_matrix(held["x"], width))
            order = held["id"].fill_null(2 ** 63 - 1).to_numpy()
            place = {row: i for i, row in enumerate(held["row"].to_pylist())}
            for i, (row, query) in enumerate(zip(asked["query"].to_pylist(), _matrix(asked["query_x"], width))):
                at, products = index.best(query, k, order, place.get(row, -1))
                found.append(np.stack([np.full(len(at), i), at, products]))
        i, at, products = np.concatenate(found, axis=1)
        return pa.table([asked["query"].take(pa.array(i)), asked["query_id"].take(pa.array(i)), held["id"].take(pa.array(at)), pa.array(products)],
                        ["query", "query_id", "vec_id", "score"])

    found = held.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
