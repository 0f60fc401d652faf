"""Mixing, sharding, language model and quality classifier."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from landledger.llm import mixing, neural_lm, quality, sharding


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, ["b", "a", None][min(i % 6, 2)], int(rng.integers(0, 50))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    found = mixing.mix(docs, weights=(5, 2, 1), block_rows=100).collect()
    again = mixing.mix(docs.repartition(5), weights=(5, 2, 1), block_rows=100).collect()
    assert sorted(found) == sorted(again)
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        source = rows[r["doc_id"]][1]
        size[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    # "a" takes 5 parts but stops at 3 times its size; "b" and the null source share the rest 2 : 1.
    total = sum(size.values())
    want = {"a": min(5 / 8 * total, 3 * size["a"])}
    rest = total - want["a"]
    want["b"] = min(2 / 3 * rest, 3 * size["b"])
    want[None] = rest - want["b"]
    for source in want:
        assert math.isclose(target[source], want[source])
        assert abs(taken[source] - target[source]) <= 50


def test_a_few_large_documents_do_not_miss_the_target(spark):
    sizes = [5_000, 3_000, 2_000, 900, 500, *[20] * 100, *[3] * 50]
    docs = spark.createDataFrame([(i, i % 2, s) for i, s in enumerate(s for s in sizes for _ in "ab")], "doc_id long, source int, size int")
    for seed in range(4):
        found = mixing.mix(docs, weights=(3, 2), seed=seed).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"))
        for r in found.collect():
            assert abs(r["taken"] - r["target"]) <= 10, (seed, r)


def test_settling_large_documents_keeps_expectations():
    rng = np.random.default_rng(2)
    size = np.array([900, 400, 50])
    runs = [mixing.settle_large(size, 0.3, 20_000, rng.random(3)) for _ in range(20_000)]
    assert np.allclose(np.mean([chosen for chosen, _ in runs], axis=0), 0.3, atol=0.015)
    assert np.allclose([size @ chosen + 20_000 * left for chosen, left in runs], 0.3 * 21_350)


def test_mix_of_nothing(spark):
    schema = "doc_id long, source string, size int"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    assert mixing.mix(spark.createDataFrame([(1, None, None)], schema)).first()["taken"] == 0


def test_shards_are_even_and_gapless(spark):
    texts = ["copy " * 20] * 400 + [f"text {i} " * (i % 17) for i in range(800)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, shards=6).collect()
    assert len(rows) == len(texts)
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    mean = sum(sizes.values()) / 6
    assert sorted(sizes) == list(range(6))
    assert all(abs(s - mean) < 0.05 * mean + 200 for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(docs.limit(0)).count() == 0


def test_language_model_is_normalised_and_beats_word_counts(spark):
    rng = np.random.default_rng(5)
    # Made-up text in which each word decides what follows.
    texts = [" ".join(f"w{(start + 7 * k) % 50}" for k in range(60)) for start in rng.integers(0, 50, 200)]
    rows = [*enumerate(texts), (900, None), (901, "unseen Words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in neural_lm.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    held_out = [found[i] for i in range(0, 200, 5)]
    assert sum(r["score"] for r in held_out) > 0.7 * sum(r["base_score"] for r in held_out)
    counts = Counter(w for i, t in rows if i % 5 for w in [*(t or "").lower().split(), "\n"])
    n, v = sum(counts.values()), len(counts)
    base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*texts[0].split(), "\n"])
    assert math.isclose(found[0]["base_score"], base)
    assert (found[900]["n_tokens"], found[901]["n_tokens"], found[901]["train_tokens"]) == (1, 3, n)
    assert neural_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    untrained = neural_lm.score_texts(docs.filter("doc_id >= 900"), F.lit(False)).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["base_score"]) for r in untrained} == {900: (1, 0, 0), 901: (3, 0, 0)}
    assert all(math.isclose(r["score"], -r["n_tokens"] * math.log10(neural_lm.ENDINGS), rel_tol=1e-6) for r in untrained)


def test_scores_of_all_words_sum_to_one(spark):
    rng = np.random.default_rng(7)
    before, after = rng.normal(0, 1, (2, 150, neural_lm.WIDTH)).astype(np.float32)
    share = rng.dirichlet(np.ones(150))
    total = neural_lm.totals(spark, before, after, share)
    assert np.allclose((np.exp(before @ after.T) * share).sum(1) / np.exp(total), 1, atol=1e-4)


def test_words_with_vectors_grow_with_the_text(spark):
    rng = np.random.default_rng(9)
    # Made-up text: words as frequent as in natural text, each followed by one of its own parity.
    tops = []
    for n_texts in (20, 400):
        parity = rng.integers(0, 2, n_texts)
        texts = [" ".join(f"w{2 * int(r) + p}" for r in rng.zipf(1.3, 200).clip(0, 10**6)) for p in parity]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        counts = Counter(w for t in texts for w in [*t.split(), "\n"])
        limit = neural_lm.own_vectors_from(sum(counts.values()))
        tops.append(sum(n >= limit for n in counts.values()))
        sums = neural_lm.score_texts(docs, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert tops[1] > 4 * tops[0]
    assert sums[0] > 0.95 * sums[1]


def test_regression_tells_seen_from_drawn_vectors():
    rng = np.random.default_rng(11)
    seen, drawn = rng.normal(0, 0.5, (2, 40, neural_lm.WIDTH)).astype(np.float32)
    n = rng.integers(1, 9, 40)
    vector = np.zeros(neural_lm.WIDTH)
    for _ in range(10):
        vector = neural_lm.fit(vector, seen, n, drawn)

    def loss(v):
        noise = neural_lm.NOISE
        told = n @ np.log1p(noise * np.exp(-seen @ v))
        return told + noise * n.sum() / 40 * np.log1p(np.exp(drawn @ v) / noise).sum() + neural_lm.RIDGE / 2 * v @ v

    assert all(loss(vector) <= loss(vector + step) for step in rng.normal(0, 0.05, (200, neural_lm.WIDTH)))


def test_quality_keeps_prose_and_rejects_junk(spark):
    rng = np.random.default_rng(6)
    common = [f"{a}{b}{c}" for a in "abcdefgh" for b in "aeiou" for c in "rst"]
    # Made-up prose, which seldom repeats a word at once.
    prose = [" ".join(rng.permutation(common)[:80]) + "." for _ in range(300)]
    junk = [" ".join(f"{w}***" for w in rng.choice(common, 80)), "same " * 80]
    rows = [(i, t, ["en", None][i % 2]) for i, t in enumerate([*prose, *junk, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.classify(docs, labels, sample=200).collect()}
    assert len(kept) == len(rows)
    assert not kept[300] and not kept[301]
    assert sum(kept[i] for i in range(300)) >= 297
    assert quality.classify(docs.limit(0), labels).count() == 0
    assert all(r["kept"] for r in quality.classify(docs, labels.limit(0)).collect())


def test_quality_rejects_texts_whose_rare_words_are_garbled(spark):
    rng = np.random.default_rng(8)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    # Made-up prose of 4,000 words in 400 topics, none of them frequent; and made-up garbled text.
    topics = [["".join(rng.choice(letters, 7)) for _ in range(10)] for _ in range(400)]
    prose = [" ".join(w for t in rng.integers(0, 400, 8) for w in topics[t]) for _ in range(600)]
    garbled = [" ".join("".join(rng.choice(letters, 7)) for _ in range(80)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + garbled)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(500)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.classify(docs, labels, sample=400).collect()}
    assert sum(kept[i] for i in range(600)) >= 590
    assert not any(kept[i] for i in range(600, 620))
