"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all terms of the labelled
examples: words, and the first letters of words, so that inflected forms count too. A term
weighs more the better it tells the labels apart, so a few insults count in long prose. The
search is exact, by an inverted index whose blocks of examples are skipped when their largest
weights rule them out. The neighbours' votes, weighted by closeness, are turned into
probabilities with examples kept out of the index.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import draw

PREFIX = 4
NEIGHBOURS = 15
#: Texts compared at a time.
BATCH = 64
#: A term that at least one in so many examples has is common.
COMMON = 32
#: Examples per block of the index, and blocks that are scored for each text in any case.
BLOCK, FIRST = 64, 2
#: White space, digits, and ASCII, Latin-1 and general punctuation separate words.
WORD = re.compile(r"[^\s\d\x00-@\[-`{-\xbf\u2000-\u206f\u3000-\u303f]+")


def terms_of(text: bytes) -> Counter:
    """How often a UTF-8 text has each word and each start of a word, without case."""
    words = Counter(WORD.findall(text.decode("utf-8", "replace").lower()))
    counts = Counter(words)
    for word, n in words.items():
        counts[word[:PREFIX] + "*"] += n
    return counts


class Index:
    """Weighted vectors of examples, searchable for the nearest by cosine.

    Rare terms have short lists of the examples that hold them, which are added up for all examples. Common
    terms are compared block by block. The largest weight of each term in a block bounds what they can add
    there, and only blocks that can still hold one of the nearest are scored.
    """

    def __init__(self, terms: dict, examples: Iterable[Counter], labels: np.ndarray, ids: list):
        self.terms = {term: i for i, term in enumerate(terms)}
        self.weights = np.array(list(terms.values()), float)
        self.size, self.scored = len(labels), 0
        vectors = [(found.astype(np.int32), weights.astype(np.float32)) for found, weights in map(self.vector, examples)]
        # Examples with the same heaviest term lie together, so that blocks differ.
        heaviest = [int(found[np.argmax(weights)]) if len(found) else -1 for found, weights in vectors]
        order = np.argsort(heaviest, kind="stable")
        self.labels, self.ids = labels[order], [ids[i] for i in order]
        found = np.concatenate([np.empty(0, np.int32), *(vectors[i][0] for i in order)])
        values = np.concatenate([np.empty(0, np.float32), *(vectors[i][1] for i in order)])
        places = np.repeat(np.arange(self.size, dtype=np.int32), [len(vectors[i][0]) for i in order])
        common = np.flatnonzero(np.bincount(found, minlength=len(terms)) * COMMON >= max(1, self.size))
        self.column = np.full(len(terms), -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.size), np.float32)
        dense = self.column[found] >= 0
        self.common[self.column[found[dense]], places[dense]] = values[dense]
        self.blocks = np.arange(0, self.size, BLOCK)
        self.most = np.maximum.reduceat(self.common, self.blocks, axis=1) if self.size else self.common
        found, values, places = found[~dense], values[~dense], places[~dense]
        by_term = np.argsort(found, kind="stable")
        self.places, self.values = places[by_term], values[by_term]
        self.starts = np.searchsorted(found[by_term], np.arange(len(terms) + 1))

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights, of length one."""
        known = [(self.terms[term], n) for term, n in counts.items() if term in self.terms]
        found = np.array([term for term, _ in known], int)
        weights = (1 + np.log(np.array([n for _, n in known], float))) * self.weights[found]
        return found, weights / max(np.linalg.norm(weights), 1e-12)

    def nearest(self, texts: Sequence[Counter], k: int = NEIGHBOURS) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the k examples with the largest positive cosine, ties by position, and the cosines."""
        asked = np.zeros((len(texts), len(self.common)), np.float32)
        cosines = np.zeros((len(texts), self.size), np.float32)
        for row, rare, counts in zip(asked, cosines, texts):
            found, weights = self.vector(counts)
            column = self.column[found]
            row[column[column >= 0]] = weights[column >= 0]
            starts, sizes = self.starts[found], self.starts[found + 1] - self.starts[found]
            at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            rare += np.bincount(self.places[at], np.repeat(weights, sizes) * self.values[at], self.size)
        if not self.size:
            return [(np.empty(0, int), np.empty(0))] * len(texts)
        bounds = asked @ self.most + np.maximum.reduceat(cosines, self.blocks, axis=1)
        first = np.argsort(-bounds, axis=1, kind="stable")[:, :FIRST]
        known = np.zeros(bounds.shape, bool)
        np.put_along_axis(known, first, True, axis=1)
        exact = np.zeros_like(cosines)
        self._score(known, asked, cosines, exact)
        least = np.partition(exact, -k, axis=1)[:, -k] if self.size > k else np.zeros(len(texts))
        self._score(~known & (bounds > 0) & (bounds >= least[:, None] - 1e-5), asked, cosines, exact)
        return [self._best(row, k) for row in exact]

    def _score(self, wanted: np.ndarray, asked: np.ndarray, rare: np.ndarray, exact: np.ndarray) -> None:
        """Fill in the cosines of the wanted texts and blocks."""
        self.scored += int(wanted.sum())
        for at, rows in zip(self.blocks, wanted.T):
            if len(rows := np.flatnonzero(rows)):
                exact[rows, at:at + BLOCK] = asked[rows] @ self.common[:, at:at + BLOCK] + rare[rows, at:at + BLOCK]

    def _best(self, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        rounded = cosines.round(5)
        least = np.partition(rounded, -k)[-k] if len(rounded) > k else 0
        best = np.flatnonzero((rounded >= least) & (rounded > 0))
        best = best[np.lexsort((best, -rounded[best]))[:k]]
        return best, cosines[best].astype(float)

    def votes(self, texts: Iterable[Counter]) -> list[tuple[float, list]]:
        """For each text, the share of label 1 among its neighbours, the closer the heavier, and the three closest ids."""
        found = []
        for some in batched(texts, BATCH):
            for best, scores in self.nearest(some):
                weights = 1 / (1.05 - scores)
                share = float(weights @ self.labels[best] / weights.sum()) if len(best) else 0.0
                found.append((share, [self.ids[i] for i in best[:3]]))
        return found


class Model(NamedTuple):
    """An index, and the probability of label 1 at some vote shares and without a neighbour."""

    index: Index
    shares: np.ndarray
    chances: np.ndarray
    alone: float


def weigh_terms(examples: Iterable[Counter], labels: np.ndarray) -> dict[str, float]:
    """All terms of the examples: inverse document frequency times how well they tell the labels apart."""
    seen = (Counter(), Counter())
    for counts, label in zip(examples, labels):
        seen[label].update(counts.keys())
    clean, toxic = (int((labels == label).sum()) for label in (0, 1))
    terms = sorted(seen[0].keys() | seen[1].keys())
    a, b = (np.array([seen[label][term] for term in terms], float) for label in (0, 1))
    apart = np.abs(np.log((b + 0.5) / (toxic + 1)) - np.log((a + 0.5) / (clean + 1)))
    return dict(zip(terms, np.log(1 + len(labels) / (a + b)) * np.maximum(apart, 0.01)))


def train(texts: list[bytes], labels: np.ndarray, ids: list, sizes: dict[int, int]) -> Model:
    """Index four of five examples and calibrate on the rest.

    ``sizes`` are the labels' row counts in the whole labelled table; they undo the even draw.
    """
    back = np.arange(len(texts)) % 5 == 4
    fit = np.flatnonzero(~back)
    # Terms are counted again for each use, as the counts of all examples take far more memory than the texts.
    weights = weigh_terms((terms_of(texts[i]) for i in fit), labels[fit])
    index = Index(weights, (terms_of(texts[i]) for i in fit), labels[fit], [ids[i] for i in fit])
    found = index.votes(terms_of(texts[i]) for i in np.flatnonzero(back))
    votes = np.array([share for share, _ in found])
    near = np.array([bool(ids) for _, ids in found], bool)
    weight = np.array([sizes[int(label)] / max(1, (labels == label).sum()) for label in labels[back]])
    base = sizes.get(1, 0) / max(1, sum(sizes.values()))

    def chance(rows: np.ndarray, prior: float) -> float:
        return float((weight[rows] @ labels[back][rows] + prior) / (weight[rows].sum() + 1))

    edges = np.linspace(0, 1, 6)
    shares = (edges[:-1] + edges[1:]) / 2
    chances = [chance(near & (votes >= low) & (votes <= high), middle)
               for low, high, middle in zip(edges, edges[1:], shares)]
    return Model(index, np.concatenate([[0], shares, [1]]),
                 np.maximum.accumulate(np.concatenate([[0], chances, [max(*chances, 0.99)]])), chance(~near, base))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        per_label: int = 4000, longest: int = 50_000) -> Model:
    """Learn from about ``per_label`` labelled documents of each label (0 and 1), of up to ``longest`` bytes each.

    Rows without a label and labels without a document are left out; of repeated labels the
    larger counts.
    """
    known = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label")).filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)).groupBy("id").agg(F.max("label").alias("label"))
    drawn, sizes = draw(known, "label", ["id"], per_label)
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
    found = texts.join(F.broadcast(drawn), "id").filter(F.length("text") <= longest).orderBy(F.xxhash64("id")).toArrow()
    return train(found["text"].to_pylist(), np.array(found["label"].to_pylist(), int), found["id"].to_pylist(), sizes)


SCORED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.StringType()))])


def scorer(model: Model):
    """A column function: text to a struct of score and evidence (ids of the closest examples, as text).

    Null and empty texts, and texts without any term of an example, get the share of label 1 among
    labelled texts of that kind.
    """
    @F.arrow_udf(SCORED)
    def score(texts: pa.Array) -> pa.Array:
        found = model.index.votes(terms_of(text.as_py() or b"") for text in texts.cast(pa.binary()))
        scores = [float(np.interp(share, model.shares, model.chances)) if ids else model.alone for share, ids in found]
        evidence = [[str(i) for i in ids] for _, ids in found]
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))],
                                          ["score", "evidence"])

    return score
