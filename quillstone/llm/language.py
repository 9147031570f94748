"""Language identification with averaged subword embeddings.

A text is the mean embedding of its hashed byte trigrams and four-grams, and a linear softmax
turns that mean into one probability per language. The model is trained by stochastic gradient
descent in numpy on a bounded, evenly drawn sample of labelled texts. One part of the sample
stays out of training; it sets the softmax temperature, so that scores are honest
probabilities, and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import draw, free_name

UNKNOWN = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
GRAMS = (3, 4)
#: Bytes looked at together; bounds the memory of a task whatever the length of a text.
WINDOW = 1 << 19
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


class Model(NamedTuple):
    """Languages, their logits per bucket (the embedding times the output layer), and calibration."""

    languages: list[str]
    logits: np.ndarray
    least_score: float


def _buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the ``size``-gram that starts at each byte of lower-cased ``data``."""
    count = max(0, len(data) - size + 1)
    h = np.full(count, size * 0x9E3779B1 & 0xFFFFFFFF, np.uint32)
    for i in range(size):
        h ^= data[i:i + count]
        h *= np.uint32(0x01000193)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    return (h >> np.uint32(17)).astype(np.int32)


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each between blanks, and the start of each (and the end)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    blank = pa.scalar(b" ", pa.large_binary())
    texts = pc.binary_join_element_wise(blank, texts, blank, pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mean_logits(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The mean row of ``table`` over each text's subwords."""
    data, starts = _flat(texts)
    total = np.zeros((len(texts), table.shape[1]))
    table = np.vstack([table, np.zeros(table.shape[1], table.dtype)])
    for low in range(0, len(data), WINDOW):
        high = min(low + WINDOW, len(data))
        part = LOWER[data[low:high + max(GRAMS) - 1]]
        first, last = np.searchsorted(starts, (low, high - 1), "right") - 1
        cuts = np.maximum(starts[first:last + 1], low) - low
        for size in GRAMS:
            buckets = np.full(high - low, len(table) - 1, np.int32)
            found = _buckets(part, size)[:high - low]
            buckets[:len(found)] = found
            for back in range(1, size):  # those that would run into the next text
                edge = starts[1:] - back - low
                buckets[edge[(edge >= 0) & (edge < high - low)]] = len(table) - 1
            total[first:last + 1] += np.add.reduceat(table[buckets], cuts, axis=0)
    lengths = np.diff(starts)
    return total / np.maximum(sum(np.maximum(lengths - size + 1, 0) for size in GRAMS), 1)[:, None]


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter, in any script."""
    return any(map(str.isalpha, text or ""))


def _softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], passes: int = 4, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit on labelled texts; every fifth one is kept back for calibration."""
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels], int)
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output = random.normal(0, 0.1, (DIMENSIONS, len(languages)))
    bags = []
    for text in texts:
        data = LOWER[np.frombuffer(b" " + text.encode() + b" ", np.uint8)]
        ids, counts = np.unique(np.concatenate([_buckets(data, n) for n in GRAMS]), return_counts=True)
        bags.append((ids, counts / max(1, counts.sum())))
    order = random.permutation(len(texts))
    back, fit = order[::5], np.setdiff1d(order, order[::5])
    for turn in range(passes):
        for i in random.permutation(fit):
            ids, shares = bags[i]
            mean = shares @ embedding[ids]
            error = _softmax((mean @ output)[None])[0]
            error[target[i]] -= 1
            step = rate * (1 - turn / passes)
            # Scaled so that the mean itself moves by one step, however many subwords share it.
            embedding[ids] -= np.outer(step * shares / (shares @ shares), output @ error)
            output -= step * np.outer(mean, error)
    table = embedding @ output
    raw = np.array([bags[i][1] @ table[bags[i][0]] for i in back]).reshape(len(back), len(languages))
    scales = np.geomspace(0.1, 20, 40)
    # Half a wrong text is added to each language, so that a perfect separation isn't taken as certainty.
    losses = [-np.log(_softmax(raw * s)[np.arange(len(back)), target[back]] * (1 - 1e-3) + 1e-6).sum()
              for s in scales]
    scale = scales[int(np.argmin(losses))]
    chance = _softmax(raw * scale)
    right = chance.argmax(axis=1) == target[back]
    best = np.sort(chance.max(axis=1)[right])
    # At most one right prediction in two hundred is turned away, and none above even odds.
    least = min(0.5, float(best[len(best) // 200])) if len(best) else 0.0
    return Model(languages, (table * scale).astype(np.float32), least)


def predictor(model: Model) -> Callable[[Column], Column]:
    """A column function: text to a struct of lang_pred, score and rejected."""
    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                         T.StructField("rejected", T.BooleanType())])

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        letters = np.array(pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False))
        for i in np.flatnonzero(~letters):
            letters[i] = has_letter(texts[i].as_py())
        if not model.languages:
            letters[:] = False
            chance = np.zeros((len(texts), 1))
        else:
            chance = _softmax(mean_logits(texts, model.logits))
        names = np.array([*model.languages, UNKNOWN], object)
        score = np.where(letters, chance.max(axis=1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(letters, chance.argmax(axis=1), len(model.languages))], pa.string()),
             pa.array(score, pa.float64()), pa.array(~letters | (score < model.least_score))],
            ["lang_pred", "score", "rejected"])

    return predict


def fit(docs: DataFrame, text: str = "text", label: str = "lang", doc_id: str = "doc_id",
        per_label: int = 1500) -> Model:
    """Train on about ``per_label`` documents of each language; rows without text or label are left out.

    Without a single labelled row the model knows no language and predicts ``und`` throughout.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"),
                       F.col(f"`{label}`").cast("string").alias("label")).dropna(subset=["text", "label"])
    found = draw(rows, "label", ["id", "text"], per_label)[0].toArrow()
    if not len(found):
        return Model([], np.zeros((BUCKETS, 1), np.float32), 0.0)
    return train(found["text"].to_pylist(), found["label"].to_pylist())


def keep_identified(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The documents whose language is recognised, with their columns unchanged.

    Null texts and texts without a letter are rejected.
    """
    name = free_name(docs, "language")
    return docs.withColumn(name, predictor(model)(F.col(f"`{text}`"))).filter(~F.col(name).rejected).drop(name)
