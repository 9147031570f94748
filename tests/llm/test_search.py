"""Searches and token alignment, against plain loops over small tables."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quillstone.llm import alignment, jobs, search, vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Made up to meet the corners of the tokenizers.
TEXTS = ["", None, " ", "  two  blanks ", "a▁▁ b", "it's I'LL 'tis", "<|endoftext|> <s> </s> <0x0A>", "a\xa0b\x85c\x1cd \x1f e",
         "日本語テスト 🎉🎉", "é ́x ﬁ", "\x00\x01\n\n\t x", " \n", "\n word\n\n  more", "a" * 3000, "=====/////.....", "x²½ ٣"]


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_by_hand(docs, items, k):
    held = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in held)
    length = sum(sum(c.values()) for _, c in held)
    having = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            if size := sum(counts.values()):
                m = 75 + 25 * size * n // length
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
                            for t in terms_of(text))
                if score > 0:
                    scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if unknown else i, -score) for rank, (score, unknown, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_documents_are_ranked_as_by_hand(spark, root, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(1000 + i, text) for i, text in enumerate(TEXTS)] + [(None, docs[3][1]), docs[3]]
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    items += [(900, "Word word MORE é"), (901, None), (902, "..."), (903, "zzzqqq")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("query", F.lit(1)),
              spark.createDataFrame(items, "item_id long, text string"))
    expected = sorted(ranked_by_hand(docs, items, 7), key=str)
    assert rows_of(search.rank_documents(*frames, k=7)) == expected
    monkeypatch.setattr(search, "BLOCK", 2000)
    assert rows_of(search.rank_documents(*frames, k=7)) == expected


def test_best_documents_survive_cuts():
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 6, (400, 5))
    best = search.Best(5, 10)
    best.room = 60
    for i in rng.permutation(400).tolist():
        best.add(scores[i], i)
    query, score, _, doc_id = best.cut()
    for q in range(5):
        expected = sorted((-s, i) for i, s in enumerate(scores[:, q].tolist()) if s > 0)[:10]
        assert list(zip(score[query == q].tolist(), doc_id[query == q].tolist())) == expected


def test_ranking_of_odd_tables(odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id AS item_id", "text")
    assert search.rank_documents(no_docs, items).count() == 0 and search.rank_documents(odd_docs, items.limit(0)).count() == 0
    assert search.rank_documents(odd_docs, items).count() > 0


def groups_by_hand(a, b):
    """Groups and links of two lists of (id, length)."""
    groups, links, i, j = [], [], 0, 0
    ends = [np.cumsum([n for _, n in side]).tolist() for side in (a, b)]
    start = [0, 0]
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        if ends[0][i] == ends[1][j]:
            groups.append(",".join(str(t) for t, _ in a[start[0]:i + 1]) + "|" + ",".join(str(t) for t, _ in b[start[1]:j + 1]))
            i, j = i + 1, j + 1
            start = [i, j]
        elif ends[0][i] < ends[1][j]:
            i += 1
        else:
            j += 1
    return ";".join(groups), links


@pytest.fixture(scope="module")
def tokenizer_files():
    return jobs.tokenizer_file("byte_bpe_50k.json").decode(), jobs.tokenizer_file("piece_bpe_32k.model")


def aligned_by_hand(texts, files):
    library, pieces = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    library.encode_special_tokens = True
    byte = {v: k for k, v in alignment.byte_ranks(files[0]).items()}
    out, counts = [], Counter()
    for text in texts:
        a = [(i, byte[i]) for i in library.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            a = b = []
        groups, links = groups_by_hand(*([(i, len(t)) for i, t in side] for side in (a, b)))
        counts.update(links)
        out.append((len(a), len(b), groups, links))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(n_a, n_b, groups.count(";") + bool(groups), len(links), groups, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
            for n_a, n_b, groups, links in out]


def test_alignment_equals_a_merge_of_all_ends(spark, root, tokenizer_files, monkeypatch):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{root}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).withColumn("linked", F.lit("x"))
    expected = [(i, *found) for i, found in enumerate(aligned_by_hand(texts, tokenizer_files))]
    monkeypatch.setattr(alignment, "BATCH", 20_000)
    stored = alignment.materialize(alignment.align_documents(docs, *tokenizer_files))
    for frequent in (alignment.FREQUENT, 500, 0):
        found = alignment.count_links(stored, 32_000, frequent).drop("row").orderBy("doc_id").collect()
        assert [tuple(r) for r in found] == expected


def test_alignment_of_odd_tables(spark, odd_docs, no_docs, tokenizer_files):
    for docs in (odd_docs, no_docs):
        stored = alignment.materialize(alignment.align_documents(docs, *tokenizer_files))
        found = alignment.count_links(stored, 32_000)
        assert found.count() == docs.count() and found.filter("n_links != n_a + n_b - n_groups").count() == 0


def nearest_by_hand(rows, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (query_id, query) in enumerate(usable):
        if query_id is not None and query_id % 100 == 0:
            found = sorted((-sum(x * y for x, y in zip(query, v)), i is None, i or 0) for j, (i, v) in enumerate(usable) if j != at)[:k]
            out += [(query_id, rank, None if unknown else i, -score) for rank, (score, unknown, i) in enumerate(found, 1)]
    return sorted(out, key=str)


def test_nearest_vectors_equal_all_products(spark, root, monkeypatch):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    rows += [(600, None), (700, [1.0, None]), (800, [float("nan")] * 64), (900, [float("inf")]), (1000, []), (1100, [0.5, -0.25]),
             (1200, [0.0] * 64), rows[0], rows[0], rows[5], (None, rows[7][1]), (1300, [3e5, -2e5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("row", F.lit(0)).repartition(4)
    expected = nearest_by_hand(rows, 10)
    assert rows_of(vectors.nearest(df, F.col("vec_id") % 100 == 0)) == expected
    monkeypatch.setattr(vectors, "VECTORS", 100)
    monkeypatch.setattr(vectors, "QUERIES", 3)
    assert rows_of(vectors.nearest(df, F.col("vec_id") % 100 == 0)) == expected
    assert vectors.nearest(df, F.col("vec_id") % 100 == 0).count() == len(expected)
    assert vectors.nearest(df.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_search_stops_early_with_the_best_vectors():
    rng = np.random.default_rng(11)
    points = (rng.normal(size=(5000, 16)) * rng.choice([5, 40, 900], 16)).astype(int)
    points[100:200] = points[0]
    index, ids = vectors.ImpactIndex(points), rng.permutation(5000)
    for query in (*points[:60:7], np.zeros(16, int), -points[3], 100_000 * points[4]):
        at, products = index.best(query, 10, ids, skip=3)
        order = [i for i in np.lexsort((ids, -(points @ query))) if i != 3][:10]
        assert at.tolist() == order and products.tolist() == (points @ query)[order].tolist()


def test_registered_columns(spark, root):
    assert jobs.item_search(spark, root).dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert jobs.nearest_vectors(spark, root).dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    aligned = jobs.token_alignment(spark, root)
    assert aligned.dtypes == [("doc_id", "bigint"), *((n, "bigint") for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups_sha256", "string")]
    assert aligned.filter("(n_a = 0) != (groups_sha256 = '')").count() == 0
