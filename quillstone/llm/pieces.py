"""Encoding and decoding with a SentencePiece merge model, in time linear in the text.

Merging from the bottom up is replaced by a prefix table. For every prefix of a text, the
last token of its encoding is unique: of the vocabulary entries that end there (found by an
automaton in one pass), it is the one compatible with the last token of the prefix before
it. Two tokens are compatible when merging their joined text gives back those two tokens.
Reading the table backwards gives the ids.

White space only ever starts a token in such vocabularies, so texts fall apart into short
stretches that are encoded once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .memory import Memory

SPACE = "▁"
#: Stretches a task remembers per generation; bounds its memory, not what it encodes.
REMEMBERED = 300_000


class Encoder:
    """Encodes and decodes with the merge model in ``proto`` (the bytes of a .model file)."""

    def __init__(self, proto: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(sp.get_piece_size())
        self.text = {i: sp.id_to_piece(i) for i in ids
                     if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.ids = {text: i for i, text in self.text.items()}
        self.score = {text: sp.get_score(i) for text, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ends = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.ends.add_word(text, (i, len(text)))
        self.ends.make_automaton()
        apart = not any(SPACE in text.lstrip(SPACE) or "\n" in text for text in self.ids)
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}*\n|{SPACE}+" if apart else "(?s:.+)")
        self.pairs = Memory(2 * REMEMBERED, self._compatible)
        self.known = Memory(REMEMBERED, self._stretch)

    def merge(self, text: str) -> list[str]:
        """Merge characters by best score, leftmost first; used on the text of one or two tokens."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _compatible(self, pair: tuple[int | None, int]) -> bool:
        """Whether the second may follow the first (None: the start, or a character without a token)."""
        apart = [self.text[token] for token in pair if token is not None]
        return self.merge("".join(apart)) == apart

    def _stretch(self, text: str) -> bytes:
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for end, match in self.ends.iter(text):
            if last[end + 1] is None:
                before = last[end + 1 - match[1]]
                if self.pairs[before and before[0], match[0]]:
                    last[end + 1] = match
        found: list[int] = []
        at = len(text)
        while at:
            if token := last[at]:
                found.append(token[0])
                at -= token[1]
            else:
                found += [self.bytes[b] for b in reversed(text[at - 1].encode())]
                at -= 1
        return np.array(found[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text between begin and end id, as little-endian unsigned 32-bit integers."""
        self.known.age()
        self.pairs.age()
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        stretches = self.stretches.findall(self.library.normalize(text))
        return b"".join([begin, *map(self.known.__getitem__, stretches), end])

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for."""
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


CODED = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


def round_trip(proto: bytes, text: Column) -> Column:
    """A struct of a text's packed ids and of the text decoded from them. Null counts as empty.

    Whole texts are encoded, however long. Every executor gets the model with the query, so
    no file has to exist there.
    """
    @F.arrow_udf(CODED)
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(proto)
        try:
            for texts in batches:
                ids = [encoder.encode(t.as_py() or "") for t in texts]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], ["ids", "decoded"])
        finally:
            encoder.known.forget()
            encoder.pairs.forget()

    return coded(text)
