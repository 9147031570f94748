"""Packing of tokenised documents into training sequences of a fixed length.

Pieces are packed by best fit where they lie, without a shuffle. Sequences that come out
nearly full are done. The others, usually few, travel on as items of their own total length,
are dealt to fewer tasks and packed again, until they fit one task or stop merging. Each
round takes a lower share for "nearly full", so what travels on keeps shrinking.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ..session import materialize
from .columns import text_of
from .memory import Memory

#: Words a task remembers per generation; bounds its memory, not what it encodes.
REMEMBERED = 250_000
#: Items packed together at most. Only their lengths are held.
ITEMS = 250_000
#: Tasks of one round whose open sequences meet in one task of the next.
FAN_IN = 16
CLOSING = ".,;:!?"


class WordTokenizer:
    """Ids of whole texts from a byte-level tokenizer that splits at white space.

    Such a tokenizer lower-cases texts and separates letters from other signs. So each distinct
    word is encoded once, and words of letters go straight to the merge model. Strings of special
    tokens inside texts are plain text, or those tokens if ``special`` is set.
    """

    PROBE = "Übung ΑΒΓ, été. it's naïve?! x1"

    def __init__(self, definition: str, end_id: int, special: bool = False):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = not special
        self.model = self.library.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.end = np.array([end_id], "<u4").tobytes()
        self.known = Memory(REMEMBERED, self._word)
        if self.encode(self.PROBE.encode()) != self._ids(self.PROBE) + self.end:
            raise ValueError("this tokenizer doesn't encode words on their own")

    def _ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(CLOSING)
        lower = core.lower()
        # Final sigma is the one letter that Python lower-cases by its place in the word.
        if not lower.isalpha() or "σ" in lower or "ς" in lower:
            return self._ids(text)
        if not lower.isascii():
            lower = self.byte_level.pre_tokenize_str(normalize("NFC", lower))[0][0]
        ids = np.array([token.id for token in self.model.tokenize(lower)], "<u4").tobytes()
        return ids + self.known[text[len(core):].encode()] if len(core) < len(text) else ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text and the end id, as little-endian unsigned 32-bit integers."""
        self.known.age()
        return b"".join([*map(self.known.__getitem__, text.split()), self.end])


def token_ids(definition: str, text: Column, end_id: int = 1, special: bool = False) -> Column:
    """Packed ids of a text column. ``definition`` is the content of a tokenizer's .json file."""
    @F.arrow_udf(T.BinaryType())
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(definition, end_id, special)
        try:
            for texts in batches:
                yield pa.array((tokenizer.encode(t.as_py() or b"") for t in texts.cast(pa.binary())), pa.binary())
        finally:
            tokenizer.known.forget()

    return encoded(text)


def cut(docs: DataFrame, definition: str, capacity: int, doc_id: str = "doc_id", text: str = "text",
        end_id: int = 1, special: bool = False) -> DataFrame:
    """Tokenise documents; those longer than ``capacity`` become pieces of that length and a rest.

    Null text counts as empty and gives one piece, the end id. Columns: doc_id, piece, start,
    length and ids (little-endian unsigned 32-bit integers). ``special`` is as for WordTokenizer.
    """
    ids = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), token_ids(definition, text_of(text), end_id, special).alias("ids"))
    size = (F.length("ids") / 4).cast("long")
    pieces = ids.withColumn("piece", F.explode(F.sequence(F.lit(0), ((size - 1) / capacity).cast("int"))))
    start = F.col("piece").cast("long") * capacity
    length = F.least(size - start, F.lit(capacity))
    content = F.substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int"))
    return pieces.select("doc_id", "piece", start.alias("start"), length.alias("length"), content.alias("ids"))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, longest first: each item's bin and offset, and each bin's total.

    Bins are kept by their free space, and one bit per free space says where there are any.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, used = 0, []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces &= ~(1 << space)
        else:
            space, at = capacity, len(used)
            used.append(0)
        bins[item], offsets[item] = at, capacity - space
        used[at] += length
        by_space[space - length].append(at)
        spaces |= 1 << (space - length)
    return bins, offsets, np.array(used, np.int64)


PLACED = "item long, bin long, shift long, used long"


def _packed(items: DataFrame, capacity: int, turn: int) -> DataFrame:
    """One round: every task packs its own items. Bin numbers are unique over all rounds."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)

        def placed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal first
            table = pa.Table.from_batches(held)
            bins, offsets, used = best_fit(table["length"].to_numpy(), capacity)
            out = pa.record_batch([table["item"].combine_chunks(), pa.array(first + bins), pa.array(offsets),
                                   pa.array(used[bins])], ["item", "bin", "shift", "used"])
            first += len(used)
            return out

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ITEMS:
                yield placed(held)
                held = []
        if held:
            yield placed(held)

    return materialize(items.select("item", "length").mapInArrow(pack, PLACED))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Other columns stay, so the ``ids`` of a sequence's pieces, joined in the order of their
    offsets, are the sequence. Offsets leave no gap. Sequence numbers are unique but not consecutive. Repeated rows are
    packed like any others; an empty table gives an empty one.
    """
    pieces = materialize(pieces.withColumn("item", F.monotonically_increasing_id()))
    rounds = [_packed(pieces, capacity, 0)]
    slack, before = capacity // 100, None
    tasks = max(pieces.rdd.getNumPartitions(), -(-pieces.count() // ITEMS))
    while tasks > 1:
        bins = rounds[-1].filter((F.col("shift") == 0) & (F.col("used") < capacity - slack))
        count = bins.count()
        if count < 2 or count == before:
            break
        tasks = max(-(-tasks // FAN_IN), -(-count // ITEMS))
        rounds.append(_packed(bins.select(F.col("bin").alias("item"), F.col("used").alias("length"))
                              .repartition(tasks), capacity, len(rounds)))
        slack, before = 2 * slack, count
    placed = rounds[0].select("item", "bin", "shift")
    for later in rounds[1:]:
        moved = later.select(F.col("item").alias("bin"), F.col("bin").alias("into"), F.col("shift").alias("by"))
        placed = placed.join(moved, "bin", "left").select(
            "item", F.coalesce("into", "bin").alias("bin"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"))
    return pieces.join(placed.withColumnsRenamed({"bin": "sequence_id", "shift": "offset"}), "item").drop("item")
