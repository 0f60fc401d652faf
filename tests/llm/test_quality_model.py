"""The quality model against plain interpolated Kneser-Ney smoothing over words of made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landledger.llm import quality


def pairs_of(text):
    words = ["", *text.split(), ""]
    return list(zip(words, words[1:]))


def discounts(counts):
    n1, n2, n3, n4 = (max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cuts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return lambda n: min(max(cuts[min(n, 3) - 1], 0.1), min(n, 3) - 0.05)


def plain_cost(trusted):
    """A function that gives a text's negative log10 probability."""
    counts = Counter(p for text in trusted for p in set(pairs_of(text)))
    cut = discounts(counts.values())
    total, freed = Counter(), defaultdict(float)
    for (before, _), n in counts.items():
        total[before] += n
        freed[before] += cut(n)
    after = Counter(word for _, word in counts)
    lower_cut = discounts(after.values())
    spread = sum(map(lower_cut, after.values())) / sum(after.values()) / (len(after) + 1)

    def probability(before, word):
        single = spread + ((after[word] - lower_cut(after[word])) / sum(after.values()) if after[word] else 0)
        if not total[before]:
            return single
        n = counts[before, word]
        return ((n - cut(n) if n else 0) + freed[before] * single) / total[before]

    return lambda text: -sum(math.log10(probability(*p)) for p in pairs_of(text))


@pytest.mark.parametrize("shard", [1 << 21, 50])
def test_costs_equal_plain_smoothing(spark, monkeypatch, shard):
    monkeypatch.setattr(quality, "SHARD", shard)
    rng = random.Random(8)

    def text(words):
        said = [rng.choice(words)]
        for _ in range(rng.randrange(60)):
            said.append(rng.choice([w for w in words if w != said[-1]]))
        return " ".join(said)

    known = [f"w{int(i ** 1.5)}" for i in range(40)]
    trusted = [text(known) for _ in range(80)]
    others = [text([*known, "new", "é"]) for _ in range(30)] + ["", "new"]
    weights, unseen = quality.fit(spark.createDataFrame([(t,) for t in trusted], "text string"))
    docs = spark.createDataFrame(list(enumerate(others)), "doc_id long, text string").withColumn(
        "lang", F.lit("en")).withColumn("fitted", F.lit(False))
    found = {r["doc_id"]: r["cost"] for r in quality.perplexity(docs, weights, unseen).collect()}
    cost = plain_cost(trusted)
    assert found == pytest.approx({i: cost(t) for i, t in enumerate(others)}, rel=1e-4)


def test_sample_is_bounded_by_documents_and_characters(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRUSTED_CHARACTERS", 1_600)
    docs = spark.createDataFrame([(i, "x" * (101 if i % 10 == 0 else 90)) for i in range(100)], "doc_id long, text string")
    good = docs.select("doc_id")
    chosen = {r["_id"] for r in quality.trusted_sample(docs, good, 50).collect()}
    assert len(chosen) == 18 and not any(i % 10 == 0 for i in chosen)  # the last one reaches the bound
    assert len(quality.trusted_sample(docs, good, 5).collect()) <= 5
