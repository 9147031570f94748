"""Exact copies, near copies and repeated lines, against plain Python."""

import hashlib
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quillstone.llm import exact, graph, lines, ngrams
from quillstone.llm.columns import keep_one
from quillstone.session import materialize, settle, shared_root


def documents(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def test_exact_copies(spark, root):
    docs = documents(spark, root).unionByName(spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, "a  b"), (-4, "a\tb"), (-5, "a\x0bb "), (-6, "a b ")], "doc_id long, text string"))
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    found = exact.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_popular_text_is_resolved_like_any_other(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text").repartition(40)
    found = exact.duplicate_groups(docs)
    assert found.filter("kept").count() == 20_000 - 20_000 // 3
    assert {r.keep_id for r in found.filter("group_size > 1").collect()} == {0}


def components(sets, percent):
    """Smallest id reachable over links, by comparing all pairs."""
    label = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def grams(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_copies(spark, root):
    docs = documents(spark, root)
    base = " ".join(f"w{i}" for i in range(150))
    # Made up: a chain in which each text is close to the next, but not to the one after.
    chain = [(10_000 + k, base.replace(" w", f" {'x' * k}w", 3 * k) if k else base) for k in range(8)]
    chain += [(11_000 + k, " ".join(f"v{i + k}" for i in range(60))) for k in range(12)]
    docs = docs.unionByName(spark.createDataFrame([*chain, (-1, None), (-2, ""), (-3, "A b"), (-4, "a B")], docs.schema))
    sets = {r.doc_id: grams(r.text) for r in docs.collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngrams.link_documents(docs).collect()}
    assert found == {i: (len(sets[i]), label) for i, label in components(sets, 90).items()}


def test_large_cells_are_searched_in_bounded_groups(spark, monkeypatch):
    random = np.random.default_rng(4)
    labels = [0] * 60 + random.integers(1, 6, 30).tolist()
    members = spark.createDataFrame([(cell, i, label) for cell in (7, 8) for i, label in enumerate(labels)],
                                    "cell long, node long, label long")
    monkeypatch.setattr(ngrams, "BLOCK", 8)
    groups = {}
    for r in ngrams._in_blocks(members).collect():
        groups.setdefault(r.cell, []).append(r)
    assert max(map(len, groups.values())) <= 16
    met = [(a.node, b.node) for group in groups.values() for a, b in combinations(sorted(group), 2)
           if a.label != b.label and (a.side == 0 or a.side != b.side)]
    expected = {(a, b) for a, b in combinations(range(90), 2) if labels[a] != labels[b]}
    assert {tuple(sorted(pair)) for pair in met} == expected and len(met) == 2 * len(expected)


def test_near_copies_don_t_depend_on_blocks(spark, root, monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK", 3)
    test_near_copies(spark, root)


def test_linked_sets_share_a_cell():
    random, join = np.random.default_rng(1), ngrams.Join()
    for size in [*range(10, 60), 150, 151, 700, 4000]:
        for _ in range(20):
            a = np.unique(random.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
            gone = int(random.integers(0, join.differing(2 * len(a)) + 1))
            b = np.unique(np.r_[a[gone // 2:], random.integers(0, 1 << 63, gone - gone // 2).astype(np.uint64)])
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 90 * (len(a) + len(b) - shared) and len(a) + len(b) > 2 * shared:
                assert set(ngrams.cells(a, join)) & set(ngrams.cells(b, join))


def test_tree_finds_every_possible_pair():
    random, join = np.random.default_rng(2), ngrams.Join()
    points = np.repeat(random.integers(0, 9, (60, ngrams.GROUPS)), 6, axis=0)
    points += random.integers(0, 2, points.shape) * (random.random(points.shape) < 0.1)
    labels = random.integers(0, 30, len(points))
    found = {frozenset(p) for p in zip(*(side.tolist() for side in ngrams.tree_pairs(points, labels, join)))}
    expected = {frozenset((a, b)) for a, b in combinations(range(len(points)), 2) if labels[a] != labels[b]
                and 190 * np.minimum(points[a], points[b]).sum() >= 90 * (points[a].sum() + points[b].sum())}
    assert found == expected and expected


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 70)] + [(200, i) for i in range(201, 260)] + [(300, 301), (301, 300)]
    found = {r.node: r.label for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 if i < 200 else 200 if i < 300 else 300 for pair in links for i in pair}


def test_repeated_lines(spark, root):
    docs = documents(spark, root).unionByName(spark.createDataFrame(
        [(-1, None), (-2, "\n\n \n"), (-3, "a b c d e\nA  b c d e\na b c d f\nb a e d c x"), (90_000, "a b c d e")],
        "doc_id long, text string"))
    seen, expected = [], set()
    for r in sorted(docs.collect()):
        for number, line in enumerate((r.text or "").split("\n")):
            if words := {w.decode() for w in line.lower().encode().split()}:
                if any(100 * len(words & old) >= 80 * len(words | old) for old in seen):
                    expected.add((r.doc_id, number))
                seen.append(words)
    repeated = lines.repeated_lines(docs)
    assert {(r.doc_id, r.line_no) for r in repeated.collect()} == expected
    cleaned = {r.doc_id: (r.text, r.n_removed) for r in lines.drop_lines(docs, repeated).collect()}
    assert cleaned[-3] == ("a b c d e\na b c d f", 2) and cleaned[90_000] == ("", 1) and cleaned[-1] == (None, 0)


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    for groups in (exact.duplicate_groups, ngrams.link_documents):
        kept = keep_one(odd_docs, groups)
        assert kept.schema.names == odd_docs.schema.names
        texts = [r.text for r in kept.collect()]
        assert sum(bool(t) and t.split() == "one two three four five".split() for t in texts) == 1
        assert "other words under a repeated id" in texts
        assert keep_one(no_docs, groups).count() == 0
    assert lines.repeated_lines(odd_docs).count() and not lines.repeated_lines(no_docs).count()


def test_shared_cells_name_each_member_once(spark):
    # Cells made up for the test: 7 is shared by three nodes, one of which names it twice; 9 has one member.
    names = {0: [7], 5: [7, 7, 9], 2**40: [7, 2**47], 3: [2**47], 4: []}
    rows = [(node, b"".join(n.to_bytes(ngrams.NAME, "little") for n in found)) for node, found in names.items()]
    nodes = spark.createDataFrame(rows, "node long, cells binary").repartition(3)
    assert sorted(map(tuple, ngrams.shared_cells(nodes).collect())) == [
        (7, 0, 0), (7, 5, 0), (7, 2**40, 0), (2**47, 3, 3), (2**47, 2**40, 3)]


def test_finished_steps_leave_only_their_result(spark):
    def files():
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {p for d in manager.localDirs() for p in Path(d.getPath()).rglob("shuffle_*")}

    folder = Path(shared_root(spark).removeprefix("file:"))
    shuffles, steps = files(), set(folder.glob("step-*"))

    def build():
        step = materialize(spark.range(1000).repartition(5).groupBy((F.col("id") % 7).alias("k")).count())
        return [step.filter("k < 3")]

    result, = settle(build)
    assert not files() - shuffles
    assert len(set(folder.glob("step-*")) - steps) == 1
    assert result.count() == 3


def test_points_are_read_as_written():
    counts = np.zeros((4, ngrams.GROUPS), np.int64)
    counts[1] = np.arange(ngrams.GROUPS) % 16
    counts[2, 7], counts[3, 200] = 300, 70_000
    written = [ngrams.written_point(c) for c in counts]
    assert [len(w) for w in written] == [128, 128, 384, 640]
    assert (ngrams.read_points(pa.array(written)) == counts).all()
