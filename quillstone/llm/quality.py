"""Quality filtering by weak supervision.

Simple rules look at the shape of a text and vote good, bad or abstain. No rule is trusted
outright: expectation-maximisation over the vote patterns of all documents estimates how
often each rule votes each way on good and on bad texts, and the posterior probability of
"good" decides. Patterns are counted by Spark, so the estimate covers every document while
the driver only sees at most ``3 ** len(RULES)`` counts.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import free_name

WINDOW = 5
SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Measures(NamedTuple):
    """Counts over one whole text; ``word_chars`` are code points inside words, and
    ``n_echoes`` are words equal to the word before."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_shouts: int
    n_stops: int
    n_echoes: int


#: Each rule's condition for voting "bad" and for voting "good"; it abstains when neither holds.
#: The conditions for "bad" are meant to be ones that a sound text hardly ever meets.
RULES = {
    "symbols": (lambda m: m.n_symbols > 0.25 * m.n_words, lambda m: m.n_symbols <= 0.02 * m.n_words),
    "capitals": (lambda m: m.n_capitals > 0.4 * m.word_chars,
                 lambda m: m.n_capitals <= 0.15 * m.word_chars),
    "shouting": (lambda m: m.n_shouts > 0.25 * m.n_words, lambda m: m.n_shouts <= 0.02 * m.n_words),
    "lines": (lambda m: m.n_dup_lines > 3 and m.n_dup_lines > 0.5 * m.n_lines,
              lambda m: m.n_dup_lines == 0),
    "word length": (lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
                    lambda m: 3 * m.n_words <= m.word_chars <= 10 * m.n_words),
    "echoes": (lambda m: m.n_echoes > 0.3 * m.n_words, lambda m: m.n_echoes <= 0.05 * m.n_words),
    "sentences": (lambda m: m.n_words >= 100 and m.n_stops == 0,
                  lambda m: 0.01 * m.n_words <= m.n_stops <= 0.4 * m.n_words),
}
#: Most of a rule's votes on good texts that may say "bad".
FALSE_ALARMS = 0.01


def _repeated(words: list[bytes]) -> int:
    """Words inside windows of five words that occur at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    # Windows get equal numbers exactly when their words are equal: two words, then four, then five.
    for step in (1, 2):
        ids = np.unique(ids[:-step] * (len(words) + 1) + ids[step:], return_inverse=True)[1]
    first = np.fromiter(map(seen.__getitem__, words), np.int64, len(words))
    ids = ids[:-1] * (len(words) + 1) + first[WINDOW - 1:]
    _, number, count = np.unique(ids, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[number] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int(np.count_nonzero(covered.cumsum()))


def measure(text: bytes) -> Measures:
    """Measure one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda characters: len(text) - len(text.translate(None, characters))
    return Measures(
        n_words=len(words), word_chars=len(text) - count(SPACES + CONTINUATION),
        n_symbols=count(SYMBOLS), n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_repeated(words), n_lines=len(lines), n_capitals=count(CAPITALS),
        n_shouts=text.count(b"!"), n_stops=text.count(b"."),
        n_echoes=sum(map(eq, words, words[1:])))


def base_failed(m: Measures) -> bool:
    """Texts no vote can save: under ten words, or over a fifth of the words repeated."""
    return m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words


def votes(m: Measures) -> str:
    """One letter per rule: b (bad), g (good) or - (abstains)."""
    return "".join("b" if bad(m) else "g" if good(m) else "-" for bad, good in RULES.values())


MEASURED = T.StructType([*(T.StructField(m, T.LongType()) for m in Measures._fields),
                         T.StructField("base_failed", T.BooleanType()), T.StructField("votes", T.StringType())])


@F.arrow_udf(MEASURED)
def text_measures(texts: pa.Array) -> pa.Array:
    """Measures, base verdict and votes of a text column (null counts as empty)."""
    rows = [measure(text.as_py() or b"") for text in texts.cast(pa.binary())]
    counts = [pa.array((row[i] for row in rows), pa.int64()) for i in range(len(Measures._fields))]
    return pa.StructArray.from_arrays(
        [*counts, pa.array(map(base_failed, rows), pa.bool_()), pa.array(map(votes, rows), pa.string())],
        [*Measures._fields, "base_failed", "votes"])


def estimate(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Posterior probability of "good" for each vote pattern, by expectation-maximisation.

    Each rule has one rate of "bad" votes on good texts and one on bad texts; abstaining says
    nothing. The start is "bad if any rule says so", and a rule's rate on good texts stays
    at or below FALSE_ALARMS, so the classes can't turn into something other than quality.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    bad_votes, good_votes = (np.array([[v == kind for v in p] for p in patterns], float) for kind in "bg")
    weight = np.array([counts[p] for p in patterns], float)
    good = np.where(bad_votes.any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for share, least, most in ((good, 1e-4, FALSE_ALARMS), (1 - good, 0.02, 0.98)):
            bad, fine = weight * share @ bad_votes, weight * share @ good_votes
            rate = np.clip((bad + 0.01) / (bad + fine + 1), least, most)
            logs.append(np.log(weight @ share + 1) + bad_votes @ np.log(rate) + good_votes @ np.log(1 - rate))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(patterns, good.tolist()))


def posteriors(measured: DataFrame, column: str) -> dict[str, float]:
    """Estimate on the vote patterns of all rows whose measures pass the base checks."""
    rows = (measured.filter(~F.col(column).base_failed)
            .groupBy(F.col(column).votes.alias("votes")).count().collect())
    return estimate({r["votes"]: r["count"] for r in rows})


def quality_of(column: str, posterior: dict[str, float]) -> Column:
    """Posterior of "good" for a column of measures; 0 where the base checks fail."""
    known = F.create_map(*(F.lit(x) for pair in {"": 0.0, **posterior}.items() for x in pair))
    return F.when(F.col(column).base_failed, 0.0).otherwise(
        F.coalesce(F.element_at(known, F.col(column).votes), F.lit(0.0)))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Null and empty texts fail the base checks; repeated rows get the same verdict each. The
    texts are measured twice, once for the estimate and once for the verdict, which is
    cheaper than moving them to join with stored verdicts.
    """
    name = free_name(docs, "measures")
    marked = docs.withColumn(name, text_measures(F.col(f"`{text}`")))
    posterior = posteriors(marked.select(name), name)
    return marked.filter(quality_of(name, posterior) >= threshold).drop(name)
