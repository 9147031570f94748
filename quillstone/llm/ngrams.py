"""Exact similarity join of documents on the Jaccard index of their word n-grams.

Each document is a set of hashed n-grams. Hashing them further into groups gives a vector of
group counts, a point. The sum over groups of the smaller count bounds how many n-grams two
documents can share, for two points as for a point and a whole node of an R-tree.

The points are searched within cells. The hash range is cut into one more band than the
n-grams by which two linked documents can differ, so linked documents agree on at least one
whole band, and the content of a band names a cell. Copies of a set count once. In each cell
all members are first compared with one of them; what that links becomes one component. Only
cells that still hold several components are searched for more pairs, with an R-tree; large
ones block against block, so that no task holds more than two blocks of a cell. So a
large group of near copies costs about one comparison per copy, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.windows import with_row_index
from ..session import materialize, settle
from .graph import components

GROUPS = 256
#: Documents are compared within classes of size; each class reaches up to this many times its start.
CLASS = 1.5
FANOUT = 16
#: Members of a cell that are searched together at most; larger cells are cut into blocks.
BLOCK = 2048
#: Bytes of a cell's name that are kept. Should two names agree in them, their members are compared in vain.
NAME = 6
ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class Join(NamedTuple):
    """Words per n-gram, and the least Jaccard index in percent."""

    n: int = 3
    percent: int = 90

    def differing(self, sizes: int) -> int:
        """The most n-grams in only one of two linked documents whose set sizes sum to ``sizes``."""
        return sizes * (100 - self.percent) // (100 + self.percent)


def _mix(values: np.ndarray, by: np.uint64) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * by
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams; one for the whole of a shorter text."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mix(total + hashes[i:len(words) - n + 1 + i], ODD[i % len(ODD)])
    return np.unique(total)


def cells(found: np.ndarray, join: Join) -> np.ndarray:
    """Names of the cells of a set of hashes."""
    names, level = [], 0
    while CLASS ** (level + 1) <= len(found):
        level += 1
    for kind in (level, level + 1):
        start, end = CLASS ** kind, int(CLASS ** (kind + 1))
        if kind > level and 100 * len(found) < join.percent * start - 100:
            continue
        if not (most := join.differing(2 * end)):
            continue
        # With some bands to spare, empty ones needn't be named unless a set has more of them.
        spare = 2 + most // 64
        bands = most + 1 + spare
        band = ((found >> np.uint64(32)) * np.uint64(bands)) >> np.uint64(32)
        full, first = np.unique(band, return_index=True)
        content = np.add.reduceat(_mix(found, ODD[0]), first)
        if bands - len(full) > spare:
            empty = np.setdiff1d(np.arange(bands, dtype=np.uint64), full)
            full, content = np.append(full, empty), np.append(content, np.zeros(len(empty), np.uint64))
        names.append(_mix(content + _mix(full + np.uint64(1 + (kind << 40)), ODD[1]), ODD[2]))
    return np.concatenate(names).astype(np.int64) if names else np.empty(0, np.int64)


SIGNATURE = T.StructType([
    T.StructField("size", T.LongType()), T.StructField("set_id", T.BinaryType()),
    T.StructField("point", T.BinaryType()), T.StructField("cells", T.BinaryType())])


def written_point(counts: np.ndarray) -> bytes:
    """A point with four bits per count, followed by the next four bits of all counts if any has more, and so on.

    Points travel with every pair and every member of a cell; most take 128 bytes this way.
    """
    parts = []
    while not parts or counts.any():
        low = counts & 15
        parts.append((low[:GROUPS // 2] | low[GROUPS // 2:] << 4).astype(np.uint8).tobytes())
        counts = counts >> 4
    return b"".join(parts)


def read_points(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of counts for each written point."""
    written = column.to_pylist()
    sizes = np.fromiter(map(len, written), np.int64, len(written))
    points = np.zeros((len(written), GROUPS), np.int32)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        parts = np.frombuffer(b"".join(written[i] for i in at), np.uint8).reshape(len(at), -1, GROUPS // 2).astype(np.int32)
        for k in range(parts.shape[1]):
            points[at] += np.hstack([parts[:, k] & 15, parts[:, k] >> 4]) << 4 * k
    return points


def most_shared(a: Column, b: Column) -> Column:
    """How many n-grams the sets of two written points share at most."""
    @F.arrow_udf(T.LongType())
    def bound(p: pa.Array, q: pa.Array) -> pa.Array:
        return pa.array(np.minimum(read_points(p), read_points(q)).sum(axis=1), pa.int64())

    return bound(a, b)


def signature(text: Column, join: Join) -> Column:
    """Set size, identity of the set, point of group counts, and cells of a text column."""
    @F.arrow_udf(SIGNATURE)
    def signed(texts: pa.Array) -> pa.Array:
        sizes, ids, points, names = [], [], [], []
        for text in texts.cast(pa.binary()):
            found = shingles(text.as_py() or b"", join.n)
            sizes.append(len(found))
            ids.append(xxhash.xxh3_128_digest(found.tobytes()))
            points.append(written_point(np.bincount((found & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)))
            names.append(cells(found, join).view(np.uint8).reshape(-1, 8)[:, :NAME].tobytes())
        return pa.StructArray.from_arrays([
            pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
            pa.array(points, pa.binary()),
            pa.array(names, pa.binary()),
        ], ["size", "set_id", "point", "cells"])

    return signed(text)


def hashed_set(text: Column, join: Join) -> Column:
    """The hashes of a text's n-grams, as an array."""
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py() or b"", join.n).view(np.int64) for t in texts.cast(pa.binary())],
                        pa.list_(pa.int64()))

    return found(text)


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 64-bit numbers: first the lowest of all, then the next, and so on."""
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return values.view(np.uint64).ravel()


def shared_cells(nodes: DataFrame) -> DataFrame:
    """Members of the cells that several nodes share: cell, node, and the cell's smallest node (first).

    Nearly all cells have one member. So cells travel in packs, one for each of 4096 ranges of names and
    batch of nodes, which take less than half the room of rows. Nodes are written as differences, whose
    upper bytes are zeros and compress away.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch["node"].to_numpy()
            texts = batch["cells"].to_pylist()
            order = np.argsort(node, kind="stable")
            data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8).reshape(-1, NAME)
            name = np.zeros((len(data), 8), np.uint8)
            name[:, :NAME] = data
            name = name.view(np.uint64).ravel()
            owner = np.repeat(node[order], [len(texts[i]) // NAME for i in order])
            part = (name >> np.uint64(36)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            part, name, owner = part[order], name[order], owner[order]
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, int)
            ends = np.r_[starts[1:], len(part)] if len(part) else starts
            yield pa.record_batch([
                pa.array(part[starts].astype(np.int32)),
                pa.array([_planes(name[a:b], NAME - 1) for a, b in zip(starts, ends)], pa.binary()),
                pa.array([_planes(np.diff(owner[a:b], prepend=0), 8) for a, b in zip(starts, ends)], pa.binary()),
            ], ["part", "names", "nodes"])

    def members(table: pa.Table) -> pa.Table:
        name = np.concatenate([_from_planes(names, NAME - 1) for names in table["names"].to_pylist()])
        node = np.concatenate([np.cumsum(_from_planes(nodes, 8).view(np.int64)) for nodes in table["nodes"].to_pylist()])
        order = np.lexsort((node, name))
        name, node = name[order], node[order]
        starts = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
        sizes = np.diff(np.r_[starts, len(name)])
        first = np.repeat(node[starts], sizes)
        # A node can name a cell twice.
        keep = np.repeat(first[starts] < node[starts + sizes - 1], sizes) & np.r_[True, (name[1:] != name[:-1]) | (node[1:] != node[:-1])]
        cell = name[keep].view(np.int64) | (table["part"][0].as_py() << 36)
        return pa.table({"cell": cell, "node": node[keep], "first": first[keep]})

    packs = nodes.select("node", "cells").mapInArrow(pack, "part int, names binary, nodes binary")
    return packs.groupBy("part").applyInArrow(members, "cell long, node long, first long")


def tree_pairs(points: np.ndarray, labels: np.ndarray, join: Join) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with different labels whose points allow a link, by an R-tree.

    Points are packed by size, so that a node's members are alike. A node is described by the
    largest count of each group and by its smallest size.
    """
    order = np.argsort(points.sum(axis=1), kind="stable")
    most, least = [points[order]], [points[order].sum(axis=1)]
    while len(most[-1]) > 1:
        starts = np.arange(0, len(most[-1]), FANOUT)
        most.append(np.maximum.reduceat(most[-1], starts, axis=0))
        least.append(np.minimum.reduceat(least[-1], starts))
    lefts, rights = [], []
    for begin in range(0, len(order), 256):
        asked = np.arange(begin, min(begin + 256, len(order)))
        query, node = asked, np.zeros(len(asked), int)
        for level in range(len(most) - 1, -1, -1):
            keep = np.zeros(len(query), bool)
            for low in range(0, len(query), 8192):
                q, m = query[low:low + 8192], node[low:low + 8192]
                shared = np.minimum(most[0][q], most[level][m]).sum(axis=1)
                keep[low:low + 8192] = (100 + join.percent) * shared >= join.percent * (least[0][q] + least[level][m])
            query, node = query[keep], node[keep]
            if level:
                width = np.minimum(FANOUT, len(most[level - 1]) - node * FANOUT)
                query = np.repeat(query, width)
                node = np.repeat(node * FANOUT, width) + np.arange(len(query)) - np.repeat(np.cumsum(width) - width, width)
                ahead = (node + 1) * FANOUT ** (level - 1) > query  # each pair once: the partner comes later
                query, node = query[ahead], node[ahead]
        apart = (node > query) & (labels[order[query]] != labels[order[node]])
        lefts.append(order[query[apart]])
        rights.append(order[node[apart]])
    return np.concatenate(lefts), np.concatenate(rights)


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members (cell, node, label) of large cells as groups of one or two blocks that together hold all pairs of labels.

    Blocks follow the labels, so most blocks of a large component have one label and needn't meet.
    In a group of two blocks, ``side`` tells them apart.
    """
    placed = with_row_index(members, ["cell", "label", "node"], "place").withColumn("block", F.floor(F.col("place") / BLOCK))
    placed = materialize(placed.select("cell", "node", "label", "block"))
    blocks = materialize(placed.groupBy("cell", "block").agg(F.min("label").alias("low"), F.max("label").alias("high")))
    other = blocks.select("cell", F.col("block").alias("with"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    met = blocks.join(other, "cell").filter((F.col("block") <= F.col("with")) & (
        F.least("low", "other_low") < F.greatest("high", "other_high")))
    alone = F.col("block") == F.col("with")
    sides = F.when(alone, F.array(F.struct(F.col("block"), F.lit(0).alias("side")))).otherwise(F.array(
        F.struct(F.col("block"), F.lit(1).alias("side")), F.struct(F.col("with").alias("block"), F.lit(2).alias("side"))))
    groups = met.select("cell", F.xxhash64("cell", "block", "with").alias("group"), F.inline(sides))
    return placed.join(groups, ["cell", "block"]).select(F.col("group").alias("cell"), "node", "label", "side")


def _search(members: DataFrame, join: Join) -> DataFrame:
    """Pairs (a, b) of nodes that share a cell, have different labels and may be linked.

    Members with a ``side`` other than 0 pair with the other side only.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def pairs(table: pa.Table) -> pa.RecordBatch:
            cell, node, label, side = (table[name].to_numpy() for name in ("cell", "node", "label", "side"))
            points = read_points(table["point"])
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
            found = []
            for low, high in zip(starts, starts[1:]):
                a, b = tree_pairs(points[low:high], label[low:high], join)
                meet = (side[low + a] == 0) | (side[low + a] != side[low + b])
                found.append((node[low + a[meet]], node[low + b[meet]]))
            a, b = (np.concatenate(side) for side in zip(*found))
            return pa.record_batch([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            cell = rest["cell"].to_numpy()
            cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            if cut:
                yield pairs(rest.slice(0, cut))
                rest = rest.slice(cut)
        if rest is not None and len(rest):
            yield pairs(rest)

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, join: Join) -> DataFrame:
    """The pairs that are linked."""
    other = sets.select(F.col("node").alias("b"), F.col("found").alias("other"))
    both = pairs.join(sets.select(F.col("node").alias("a"), "found"), "a").join(other, "b")
    shared = F.size(F.array_intersect("found", "other"))
    union = F.size("found") + F.size("other") - shared
    return both.filter(100 * shared >= join.percent * union).select("a", "b")


def _sets(docs: DataFrame, owners: DataFrame, pairs: DataFrame, join: Join) -> DataFrame:
    """The hashed sets of all nodes in ``pairs``, from one document each."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = owners.filter(F.col("row") == F.col("node")).join(needed, "node").select("node", "id", "check")
    texts = docs.join(wanted, docs["id"].eqNullSafe(wanted["id"]) & (docs["check"] == wanted["check"]))
    texts = texts.select("node", "text").dropDuplicates(["node"])  # before hashing, as texts are shorter than their hashes
    return materialize(texts.select("node", hashed_set(F.col("text"), join).alias("found")))


def link_documents(docs: DataFrame, join: Join = Join(), doc_id: str = "doc_id", text: str = "text",
                   row: str | None = None) -> DataFrame:
    """One row per document: row, doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id reachable over links; ``kept`` is true for one row of
    each component. Case (A to Z) and kinds of white space don't count. Null texts and texts
    without a word have an empty set, link with nothing and are kept. Rows with equal texts
    are linked, also under one id. ``row`` names a column that tells rows apart, for callers
    that want to find them again.
    """
    number = F.col(f"`{row}`") if row else F.monotonically_increasing_id()
    text = F.col(f"`{text}`").cast("string")
    docs = docs.select(number.alias("row"), F.col(f"`{doc_id}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("check"))

    def prepared() -> list[DataFrame]:
        signed = materialize(docs.select("row", "id", "check", signature(F.col("text"), join).alias("s")).select(
            "row", "id", "check", "s.*"))
        firsts = signed.groupBy("set_id").agg(F.min("row").alias("node"))
        owners = materialize(signed.select("row", "id", "check", "size", "set_id").join(firsts, "set_id").drop("set_id"))
        own = signed.join(owners.filter((F.col("row") == F.col("node")) & (F.col("size") > 0)).select("row"), "row", "left_semi")
        own = own.withColumnRenamed("row", "node")
        return [owners, own.select("node", "size", "point"), shared_cells(own)]

    owners, nodes, members = settle(prepared)
    docs = docs.drop("row")
    pairs = (members.filter("node > first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
             .join(nodes.select(F.col("node").alias("a"), F.col("size").alias("n"), F.col("point").alias("p")), "a")
             .join(nodes.select(F.col("node").alias("b"), F.col("size").alias("m"), F.col("point").alias("q")), "b"))
    allowed = (100 + join.percent) * most_shared(F.col("p"), F.col("q")) >= join.percent * (F.col("n") + F.col("m"))
    pairs = materialize(pairs.filter(allowed).select("a", "b"))
    links, = settle(lambda: [_verified(pairs, _sets(docs, owners, pairs, join), join)])
    labels = components(links)

    labelled = members.select("cell", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("cell").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                            F.count("*").alias("members")).filter("low < high")
    open_cells = materialize(labelled.join(mixed.select("cell", "members"), "cell"))
    large = open_cells.filter(F.col("members") > BLOCK).select("cell", "node", "label")
    groups = open_cells.filter(F.col("members") <= BLOCK).select("cell", "node", "label", F.lit(0).alias("side"))
    if not large.isEmpty():
        groups = groups.unionByName(_in_blocks(large))
    points = groups.join(nodes.select("node", "point"), "node").select("cell", "node", "label", "side", "point")
    more = materialize(_search(points, join).join(pairs, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        found, = settle(lambda: [_verified(more, _sets(docs, owners, more, join), join)])
        if not found.isEmpty():
            labels = components(links.unionByName(found))

    whole = owners.join(labels, "node", "left").select(
        "row", "id", "size", F.when(F.col("size") > 0, F.coalesce("label", "node")).otherwise(F.col("row")).alias("label"))
    least = materialize(whole.groupBy("label").agg(
        F.min("id").alias("component_id"), F.coalesce(
            F.min_by("row", F.when(F.col("id").isNotNull(), F.struct("id", "row"))), F.min("row")).alias("keep_row")))
    return whole.join(least, "label").select(
        "row", F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id",
        (F.col("row") == F.col("keep_row")).alias("kept"))
