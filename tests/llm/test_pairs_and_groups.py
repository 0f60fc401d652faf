"""Exact and near duplicates and nearest vectors against brute force."""

import itertools
import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landledger.llm import exact_dedup, knn, near_dups
from landledger.session import checkpoint_dir

WORDS = [f"w{i}" for i in range(400)]


def texts_with_copies():
    """Made-up texts: a base, near copies with more and more changed words, and odd rows."""
    rng = np.random.default_rng(4)
    base = list(rng.choice(WORDS, 120))
    rows = []
    for copy in range(60):
        words = list(base)
        for at in rng.choice(120, copy % 4, replace=False):
            words[at] = f"x{copy}-{at}"
        rows.append(" ".join(words))
    rows += [" ".join(rng.choice(WORDS, n)) for n in (1, 2, 5, 30, 200)]
    return rows + [None, "", "  \n", "one", "ONE", "a b", "a b c d", "a  b\tc d", rows[0]]


@pytest.mark.parametrize(("words", "similarity"), [(3, 0.9), (5, 0.9), (3, 0.8)])
def test_near_duplicates_match_all_pairs(spark, words, similarity):
    texts = texts_with_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r for r in near_dups.near_duplicates(docs, words, similarity).collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets, group = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 1000 * both >= round(1000 * similarity) * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))


def test_links_within_a_cluster_of_many_small_sets(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_SETS", 5)
    sets = [(i, 7, list(range(i // 10, i // 10 + 9 + i % 2))) for i in range(80)]
    links = near_dups._links_within(
        spark.createDataFrame(sets, "node long, component long, elements array<long>"), 0.8).collect()
    group = list(range(80))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    # Neighbouring windows share 8 of 10 elements, so all of them are one chain.
    assert set(group) == {0}


def test_corpus_keeps_one_of_two_texts_that_differ_in_two_words(spark):
    words = WORDS[:100]  # 86 of 106 shingles are shared
    changed = [{30: "other", 60: "another"}.get(i, w) for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(WORDS[200:300]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(9)
    for size in (8, 12, 25, 60, 150, 700):
        for _ in range(20):
            a = rng.integers(0, 2**63, size, dtype=np.int64).astype(np.uint64)
            most = int(size * 0.1 / 1.9 * 2 + 1e-9) // 2
            b = np.r_[a[most:], rng.integers(0, 2**63, most, dtype=np.int64).astype(np.uint64)]
            if most:
                shared = np.intersect1d(
                    near_dups.signatures(np.unique(a), 0.9), near_dups.signatures(np.unique(b), 0.9)
                )
                assert len(shared)


def test_large_sets_get_signatures_at_lower_similarity():
    rng = np.random.default_rng(3)
    for size in (482, 1133, 1660, 9000):
        a = rng.integers(0, 2**63, size).astype(np.uint64)
        b = np.r_[a[size // 10 :], rng.integers(0, 2**63, size // 10).astype(np.uint64)]
        assert len(np.intersect1d(near_dups.signatures(np.unique(a), 0.8), near_dups.signatures(np.unique(b), 0.8)))


@pytest.mark.parametrize("table_bytes", [1, 500, 1 << 20])
def test_exact_dedup_with_small_tables(spark, table_bytes):
    texts = ["a b", "a \n b", " a b", None, "", "é", "é", "A b"] * 5
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = exact_dedup.deduplicate(docs.repartition(3), table_bytes).collect()
    keep = [0, 0, 2, 3, 3, 5, 5, 7]
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == [
        (i, keep[i % 8], 5 * keep.count(keep[i % 8])) for i in range(40)
    ]
    assert {r["doc_id"] for r in rows if r["kept"]} == set(keep)


def test_exact_dedup_of_nothing(spark):
    assert exact_dedup.deduplicate(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float)
    vectors[200:] = vectors[7]  # a third of the rows are ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None, 1.0]), (902, [float("nan")] * 6), (None, [9.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = knn.top_k(df, F.col("vec_id") % 10 == 0, k=5, pivots=4, block_rows=50).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    want = {}
    for q in range(0, 300, 10):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:5]
        want |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == want


def test_top_k_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<double>")
    assert [r["vec_id"] for r in knn.top_k(df, F.col("vec_id") == 0).collect()] == [1]
    assert knn.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_texts_that_only_share_a_passage_are_not_gathered(spark):
    draw = random.Random(5)
    words = lambda n: " ".join(f"{draw.randrange(10**6):06d}" for _ in range(n))
    passage = words(80)
    texts = [f"{words(160)} {passage} {words(160)}" for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (200, texts[7] + " more")], "doc_id long, text string")
    checkpoint_dir(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    written = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = written()
    found = {r["doc_id"]: r["component_id"] for r in near_dups.near_duplicates(docs, 5, 0.8).collect()}
    assert found == {i: i for i in range(200)} | {200: 7}
    assert written() - before < sum(map(len, texts))


def test_sketches_tell_large_sets_apart():
    draw = np.random.default_rng(6)
    for size in (300, 8_000, 60_000):
        a, b = (np.frombuffer(near_dups._sketch(draw.integers(0, 1 << 63, size, np.uint64)), np.uint8) for _ in range(2))
        assert not near_dups._can_link(np.array([2 * size]), near_dups._apart(a, b)[None], 0.8)[0]


def test_sketches_never_hide_a_similar_pair():
    draw = np.random.default_rng(3)
    for size in (3, 40, 700, 90_000):
        whole = draw.integers(0, 1 << 63, size, np.uint64)
        for kept in (0.5, 0.79, 0.8, 0.81, 1.0):
            part = whole[: int(np.ceil(size * kept))]
            a, b = (np.frombuffer(near_dups._sketch(s), np.uint8) for s in (whole, part))
            similar = 1000 * len(part) >= 800 * size
            assert near_dups._can_link(np.array([size + len(part)]), near_dups._apart(a, b)[None], 0.8)[0] or not similar
