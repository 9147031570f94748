"""Alignment of the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes. A place where a token of both ends is a cut. It is
looked for near the middle of a stretch of tokens, by bisection in the other list, then in
both halves, and so on. Stretches without a cut are the groups. All texts of a batch are
divided at the same time.

Tokens of both lists that share bytes are linked. How often each pair of ids is linked in all
texts is counted by Spark. Frequent pairs, up to a fixed number, are then looked up in a table
that every task has, and the rest are joined.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ..session import materialize
from .memory import Memory

#: How a byte-level tokenizer splits texts before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Both tokenizers end a token before a blank between two other characters.
STRETCH = re.compile(r"\s*+\S++(?:(?! \S)\s++\S*+)*+|\s+")
BLANK = "▁"
#: Marks ids of the byte-level tokenizer, where both are kept in one list.
FIRST = 1 << 31
#: Stands for the ids of a stretch that the pieces don't spell.
UNSPELT = b"\xff" * 4
#: Stretches a task remembers per generation; bounds its memory, not what it encodes.
REMEMBERED = 200_000
#: Characters of text aligned together; a longer text is aligned alone.
BATCH = 500_000
#: Pairs of ids that every task has a table of.
FREQUENT = 1_000_000


def byte_ranks(definition: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary by the bytes they stand for, from a tokenizer's .json file.

    Such a vocabulary writes printable bytes as themselves and the others as the characters from
    256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    byte = {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}
    content = json.loads(definition)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}


class Encoder:
    """Ids that a byte-level and a merge-model tokenizer give to a blank and a text.

    Strings of special tokens inside texts are plain text.
    """

    PROBE = " It's  naïve?! 123 <|endoftext|>\n\n x\t日本語"

    def __init__(self, definition: str, proto: bytes):
        ranks = byte_ranks(definition)
        self.bytes = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        library = Tokenizer.from_str(definition)
        library.encode_special_tokens = True
        if library.encode(self.PROBE, add_special_tokens=False).ids != self.bytes.encode_ordinary(self.PROBE):
            raise ValueError("this tokenizer doesn't split and merge as expected")
        self.pieces = sp = sentencepiece.SentencePieceProcessor(model_proto=proto)
        names = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.text = [bytes([int(name[1:-1], 16)]) if sp.is_byte(i) else name.replace(BLANK, " ").encode()
                     for i, name in enumerate(names)]
        self.apart = not any(BLANK in name.lstrip(BLANK) for name in names)
        #: The length in bytes of every token, by id.
        self.sizes = np.zeros(1 + max(ranks.values()), np.int64), np.array([len(text) for text in self.text])
        for text, i in ranks.items():
            self.sizes[0][i] = len(text)
        self.known = Memory(REMEMBERED)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as 32-bit integers, those of the byte-level tokenizer marked with ``FIRST``.

        Both kinds keep their order, but alternate. Empty texts and those that the pieces don't spell have none.
        """
        self.known.age()
        parts = [STRETCH.findall(" " + text) if self.apart else [" " + text] for text in texts]
        new = [part for part in set().union(*parts) if part not in self.known and part not in self.known.older]
        for part, ids in zip(new, self.pieces.encode([part[1:] for part in new], num_threads=1)):
            spelt = b"".join(map(self.text.__getitem__, ids)) == part.encode()
            ids += [FIRST + i for i in self.bytes.encode_ordinary(part)]
            self.known[part] = array("I", ids).tobytes() if spelt else UNSPELT
        coded = [b"".join(map(self.known.__getitem__, found)) if text else b"" for text, found in zip(texts, parts)]
        return [b"" if UNSPELT in ids else ids for ids in coded]


def vocabulary_size(proto: bytes) -> int:
    """The number of ids of a merge model."""
    return sentencepiece.SentencePieceProcessor(model_proto=proto).get_piece_size()


def shared_cuts(ends: np.ndarray, others: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``ends`` of all values that ``others`` has too.

    Both rise. Stretches run from the place ``first`` to the place ``last``, which is a cut already.
    """
    cuts, tried = [last], np.zeros(len(first), np.int64)
    while (open_ := tried < last - first).any():
        first, last, tried = first[open_], last[open_], tried[open_]
        # The middle, then the places around it, until one is shared.
        at = (first + last - 1) // 2 + np.where(tried % 2, (tried + 1) // 2, -(tried // 2))
        shared = others[np.searchsorted(others, ends[at])] == ends[at]
        cuts.append(at[shared])
        tried = np.concatenate([tried[~shared] + 1, np.zeros(2 * shared.sum(), np.int64)])
        first, last = (np.concatenate([side[~shared], *halves]) for side, halves in (
            (first, (first[shared], at[shared] + 1)), (last, (at[shared], last[shared]))))
    return np.sort(np.concatenate(cuts))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    return values[first], np.diff(first, append=len(values))


def written(ids: int) -> np.ndarray:
    """Numbers below ``ids`` as rows of ASCII digits, filled up with 0, and room for one more character."""
    width = len(str(ids))
    return np.pad(np.arange(ids).astype(f"S{width}").view(np.uint8).reshape(ids, width), ((0, 0), (0, 1)))


class Aligned(NamedTuple):
    """What is known of a batch of texts: counts and written groups of each, and their links."""

    counts: np.ndarray
    groups: list[bytes]
    text: np.ndarray
    pair: np.ndarray
    links: np.ndarray


class Aligner:
    """Groups and links of texts."""

    def __init__(self, definition: str, proto: bytes):
        self.encoder = Encoder(definition, proto)
        self.sizes = self.encoder.sizes
        self.written = written(max(map(len, self.sizes)))

    def align(self, texts: list[str]) -> Aligned:
        """Divide texts into groups. ``pair`` is the first id times the second vocabulary's size plus the second id."""
        coded = self.encoder.encode(texts)
        ids = np.frombuffer(b"".join(coded), np.uint32)
        marked = ids >= FIRST
        a, b = (ids[marked] - FIRST).astype(np.int64), ids[~marked].astype(np.int64)
        stops = np.cumsum([len(ids) // 4 for ids in coded])
        stop = np.concatenate([[0], marked.cumsum()])[stops]
        n_a = np.diff(stop, prepend=0)
        n_b = np.diff(stops, prepend=0) - n_a
        ends_a, ends_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        filled = np.flatnonzero(n_a)
        cuts = shared_cuts(ends_a, ends_b, (stop - n_a)[filled], stop[filled] - 1)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts])
        of = np.repeat(np.arange(len(texts)), n_a)[cuts]
        n_groups = np.bincount(of, minlength=len(texts))

        # In the order of all ends, those of the second list odd: where either ends, a link ends.
        ends = np.sort(np.concatenate([2 * ends_a, 2 * ends_b + 1]))
        first = np.flatnonzero(np.diff(ends >> 1, prepend=-1))
        right = np.concatenate([[0], (ends & 1).cumsum()])[first]
        left = first - right
        owner = np.repeat(np.arange(len(texts)), n_a)[left]
        n_links = np.bincount(owner, minlength=len(texts))
        pairs = len(self.sizes[0]) * len(self.sizes[1])
        linked, times = distinct(owner * pairs + a[left] * len(self.sizes[1]) + b[right])
        return Aligned(np.stack([n_a, n_b, n_groups, n_links]), self._groups(a, b, cuts, cuts_b, of, len(texts)),
                       linked // pairs, linked % pairs, times)

    def _groups(self, a: np.ndarray, b: np.ndarray, cuts: np.ndarray, cuts_b: np.ndarray, of: np.ndarray, texts: int) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        per_a, per_b = np.diff(cuts, prepend=-1), np.diff(cuts_b, prepend=-1)
        rows = np.empty((len(a) + len(b), self.written.shape[1]), np.uint8)
        at_a = np.arange(len(a)) + np.repeat(cuts_b + 1 - per_b, per_a)
        at_b = np.arange(len(b)) + np.repeat(cuts + 1, per_b)
        for at, ids, cut, sign in ((at_a, a, cuts, "|"), (at_b, b, cuts_b, ";")):
            signs = np.full(len(ids), ord(","), np.uint8)
            signs[cut] = ord(sign)
            rows[at] = self.written[ids]
            rows[at, -1] = signs
        used = rows != 0
        ends = np.concatenate([[0], used.sum(axis=1).cumsum()])
        whole = rows[used].tobytes()
        last = np.searchsorted(of, np.arange(texts), side="right")  # groups up to and with each text
        stops = ends[np.concatenate([[0], cuts + cuts_b + 2])[last]].tolist()
        return [whole[low:high - 1] if high > low else b"" for low, high in zip([0, *stops], stops)]


LINKS = T.ArrayType(T.StructType([T.StructField("pair", T.LongType()), T.StructField("links", T.LongType())]))
ALIGNED = T.StructType([T.StructField("row", T.LongType()), T.StructField("doc_id", T.LongType())] + [
    T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")] + [
    T.StructField("groups", T.StringType()), T.StructField("linked", LINKS)])


def align_documents(docs: DataFrame, definition: str, proto: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens, groups and links of every text.

    ``definition`` is the content of a byte-level tokenizer's .json file, ``proto`` that of a merge
    model's. Columns: row (a number that tells rows apart), doc_id, the counts n_a, n_b, n_groups and
    n_links, groups (the ids of both in each group, as ``a1,a2|b1;a3|b2,b3``) and linked (pairs of
    linked ids and how often each occurs). Null and empty texts, and texts that the merge model
    changes, have no tokens. Ids are whole numbers.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, proto)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            starts = np.cumsum([0, *map(len, texts)])[:-1]
            edges = [0, *(np.flatnonzero(np.diff(starts // BATCH)) + 1).tolist(), len(texts)]
            for low, high in zip(edges, edges[1:]):
                if low < high:
                    found = aligner.align(texts[low:high])
                    at = pa.array(np.searchsorted(found.text, np.arange(high - low + 1)), pa.int32())
                    linked = pa.StructArray.from_arrays([pa.array(found.pair), pa.array(found.links)], ["pair", "links"])
                    yield pa.record_batch([
                        batch["row"][low:high], batch["doc_id"][low:high], *map(pa.array, found.counts),
                        pa.array(found.groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(at, linked)], ALIGNED.names)
        aligner.encoder.known.forget()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                       F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(aligned, ALIGNED)


SUMS = T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), T.StructField("rest", LINKS)])


def _looked_up(known: pa.Table):
    """A column function: linked pairs to sums over the pairs in ``known``, and the other pairs."""
    order = np.argsort(known["pair"].to_numpy())
    pair, total, best = (known[name].to_numpy()[order] for name in ("pair", "total", "best"))

    @F.arrow_udf(SUMS)
    def sums(linked: pa.Array) -> pa.Array:
        flat, ends = linked.flatten(), np.concatenate([[0], np.cumsum(linked.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
        asked, links = flat.field("pair").to_numpy(), flat.field("links").to_numpy()
        at = np.minimum(np.searchsorted(pair, asked), max(0, len(pair) - 1))
        here = pair[at] == asked if len(pair) else np.zeros(len(asked), bool)
        per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
        counted, highest = np.zeros((2, len(asked)), np.int64)
        counted[here], highest[here] = links[here] * total[at[here]], links[here] * best[at[here]]
        rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~here)])[ends], pa.int32()), flat.filter(pa.array(~here)))
        return pa.StructArray.from_arrays([pa.array(per_text(highest)), pa.array(per_text(counted)), rest], SUMS.names)

    return sums


def count_links(aligned: DataFrame, pieces: int, frequent: int = FREQUENT) -> DataFrame:
    """Add to stored rows of ``align_documents`` how common their links are; ``linked`` goes.

    A link's count is how many links of all texts have its pair of ids. ``count_sum`` adds the counts
    of a text's links. ``n_best`` is the number of links that have the highest count of all with the
    same second id. ``pieces`` is the size of the second vocabulary. Texts without tokens get 0.
    """
    totals = aligned.select(F.inline("linked")).groupBy("pair").agg(F.sum("links").alias("total"))
    same = Window.partitionBy(F.col("pair") % pieces)  # at most as many rows as the first vocabulary
    totals = materialize(totals.withColumn("best", F.col("total") == F.max("total").over(same)))
    level = F.floor(F.log2("total"))
    least, held = 64, 0
    for row in sorted(totals.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > frequent:
            break
        least = row["level"]
    look_up = _looked_up(totals.filter(level >= least).toArrow())
    found = materialize(aligned.withColumn("sums", look_up(F.col("linked"))).drop("linked").select("*", "sums.*").drop("sums"))
    rare = found.select("row", F.inline("rest")).join(totals, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("total")).alias("more"))
    return found.drop("rest").join(rare, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)),
    }).drop("more_best", "more")
