"""Quality rules, language identification and toxicity scores."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quillstone.llm import jobs, language, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_definitions(spark, root):
    texts = [r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("text").collect()]
    texts += ["a b c d e a b c d e", "x " * 9, "é\x1cö # |", "a\n\na\n b\n b", "a a a a a a"]
    for text in texts:
        assert tuple(quality.measure(text.encode()))[:5] == plain_measures(text)


def test_votes_separate_junk_from_prose():
    good, junk = "-g-g", "-bg-"
    posterior = quality.estimate({good: 900, junk: 100, "----": 5})
    assert posterior[good] > 0.9 and posterior[junk] < 0.5
    assert quality.estimate({}) == {}


def test_quality_verdicts_agree_with_labels(spark, root):
    labels = spark.read.parquet(f"{root}/../sf0.01/labels.parquet")
    found = jobs.document_quality(spark, f"{root}/../sf0.01").join(labels, "doc_id")
    rows = found.select(labels["quality"].alias("label"),
                        "kept", "base_failed").collect()
    sound = [r for r in rows if not r.base_failed and r.label == 1]
    assert sum(r.kept for r in sound) >= 0.98 * len(sound)
    assert sum(r.kept for r in rows if r.label == 0) <= 0.1 * sum(r.label == 0 for r in rows)


def test_filters_keep_columns_and_take_odd_rows(odd_docs, no_docs):
    model = language.fit(odd_docs)
    for keep in (quality.keep_good, lambda docs: language.keep_identified(docs, model)):
        kept = keep(odd_docs)
        assert kept.schema.names == odd_docs.schema.names
        assert not kept.filter("text IS NULL OR trim(text) = ''").count()
        assert keep(no_docs).count() == 0
    assert language.fit(no_docs).languages == []


def test_language_of_held_out_documents(spark, root):
    docs = spark.read.parquet(f"{root}/../sf0.01/documents.parquet").select("doc_id", "text", F.col("lang").alias("truth"))
    rows = jobs.document_languages(spark, f"{root}/../sf0.01").filter("held_out").join(docs, "doc_id").collect()
    known = [r for r in rows if r.truth and r.text]
    assert sum(r.lang_pred == r.truth for r in known) > 0.95 * len(known)
    assert all(0 <= r.score <= 1 and (r.lang_pred == "und") == (not language.has_letter(r.text)) for r in rows)


def test_search_finds_the_nearest_examples():
    random = np.random.default_rng(3)
    names = [b"%c%c" % (a, b) for a in b"abcdef" for b in b"abcdef"]
    examples = [Counter(random.choice(names, 6).tolist()) for _ in range(400)]
    index = toxicity.Index({n: float(random.uniform(0.1, 9)) for n in names}, examples, np.zeros(400, int), list(range(400)))
    table = np.zeros((400, len(names)))
    for row, counts in zip(table, examples):
        found, weights = index.vector(counts)
        row[found] = weights
    near = index.nearest(examples[:50], 7)
    assert 0 < index.scored < 50 * len(index.blocks)  # some blocks were skipped
    for asked, (_, scores) in zip(examples, near):
        found, weights = index.vector(asked)
        exact = table[:, found] @ weights
        assert np.allclose(scores, np.sort(exact)[::-1][:7], atol=1e-5)


def test_toxicity_of_held_out_documents(spark, root):
    labels = spark.read.parquet(f"{root}/../sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, f"{root}/../sf0.1").filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = (np.array([r.score for r in rows if r.toxic == kind]) for kind in (1, 0))
    assert np.mean((toxic[:, None] > clean) + 0.5 * (toxic[:, None] == clean)) > 0.9
    assert np.mean(clean >= 0.5) < 0.03
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_toxicity_takes_odd_rows(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.coalesce("doc_id", F.lit(0)) % 2).alias("toxic"))
    for model in (toxicity.fit(odd_docs, labels), toxicity.fit(no_docs, labels.limit(0))):
        scores = odd_docs.select(toxicity.scorer(model)(F.col("text")).score.alias("s")).collect()
        assert all(0 <= r.s <= 1 for r in scores)


def test_rare_terms_and_capitals_find_toxic_examples():
    # Made-up words stand for insults; few examples have the last one.
    clean, toxic = ["good day to all"] * 400, ["nasty brute"] * 390 + ["zût ébahi"] * 10
    texts = [t.encode() for pair in zip(clean, toxic) for t in pair]
    model = toxicity.train(texts, np.arange(800) % 2, list(range(800)), {0: 400, 1: 400})
    (share, evidence), (other, _) = model.index.votes([toxicity.terms_of("ZÛT ÉBAHI!".encode()), toxicity.terms_of(b"a good day")])
    assert share == 1 and len(evidence) == 3 and other == 0
