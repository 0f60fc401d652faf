"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

An interpolated modified Kneser-Ney bigram model of the words of trusted documents gives each
document a perplexity.  Every word of theirs is in the model.  A word that repeats the one before
it counts as a repetition, and from the third time in a row as a word never seen.  The model is a
table of n-gram weights, cut into shards by key.  Each task joins the n-grams of its documents to
the shards as soon as they are made, so that only one sum for each document leaves it.  Documents
outside their language's limits, set from quantiles of trusted documents, are rejected: noise and
runs of one word are hard to predict, formulaic text too easy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

#: Trusted documents that the model is fitted on, chosen by a hash of their id.
TRUSTED_SAMPLE = 4_000
#: They end with the one that reaches so many characters; longer ones than a sixteenth of it are not chosen.
#: This bounds the model: fewer n-grams than characters, and 16 bytes for each.
TRUSTED_CHARACTERS = 1 << 24
#: N-grams in one shard of the model.
SHARD = 1 << 21
#: Forms that are no words: the start and end of a text, a repetition, and one after another.
EDGE, REPEATED, RUN = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0], np.uint64)
#: Average tokens added to each text, so that a short one is not judged by a few words.
STEADY = 20
#: A language's limits lie this many times as far from its median as its 5 % and 95 % quantiles.
MARGIN = 3.0
#: Texts whose n-grams are gathered together: at most so many, and so many characters.
GATHERED_TEXTS, GATHERED_CHARACTERS = 1 << 14, 1 << 21
Batches = Iterator[pa.RecordBatch]


def forms(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text`` behind one for its start."""
    found = (text or "").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    again = hashes[1:] == hashes[:-1]
    hashes[1:][again] = REPEATED
    hashes[2:][again[1:] & again[:-1]] = RUN
    return np.r_[EDGE, hashes]


def _ngrams(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``key, text, times, before, form`` of each text's distinct words and pairs, by key.

    A single word has 0 for the one before it.  The start stands for the end as well.
    """
    form = np.concatenate(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    after = np.roll(form, -1)
    after[np.cumsum(sizes) - 1] = EDGE
    keys = np.r_[form, form * np.uint64(0x9E3779B97F4A7C15) + after]
    owner = np.tile(np.repeat(np.arange(len(texts)), sizes), 2)
    order = np.argsort(keys, kind="stable")  # the texts of a key stay in their order
    keys, owner = keys[order], owner[order]
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])
    at = order[starts]
    single = at < len(form)
    at = at % len(form)
    return (
        keys[starts], owner[starts], np.diff(np.r_[starts, len(keys)]),
        np.where(single, np.uint64(0), form[at]), np.where(single, form[at], after[at]),
    )


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int64))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded number of texts and, but for a single long text, of characters."""
    start = size = 0
    for i, text in enumerate(batch.column("text")):
        length = len(text.as_py() or "")
        if i > start and (i - start == GATHERED_TEXTS or size + length > GATHERED_CHARACTERS):
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


def _count(batches: Batches) -> Batches:
    """In how many texts each n-gram occurs; a few odd ones must not teach their runs of a word."""
    for batch in batches:
        for part in _slices(batch):
            keys, _, _, before, form = _ngrams([forms(t) for t in part.column("text").to_pylist()])
            learned = (before != RUN) & (form != RUN)
            keys, before, form = keys[learned], before[learned], form[learned]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            columns = keys[starts], before[starts], form[starts], np.diff(np.r_[starts, len(keys)])
            yield pa.RecordBatch.from_arrays(list(map(_longs, columns)), ["key", "before", "form", "n"])


def _cost(shards: list[Broadcast], unseen: float) -> Callable[[Batches], Batches]:
    """``doc_id, lang, n_tokens, cost`` of each text, from the shards of a model in the order of their keys."""

    def gains(keys: np.ndarray, fitted: np.ndarray) -> np.ndarray:
        """Weights of sorted keys; texts that the model was fitted on take their own."""
        found = np.zeros(len(keys))
        for shard in shards:
            known, weights, own = shard.value
            low, high = np.searchsorted(keys, known[[0, -1]], "left")
            high += np.searchsorted(keys[high:], known[-1], "right")
            at = np.minimum(np.searchsorted(known, keys[low:high]), len(known) - 1)
            hit = known[at] == keys[low:high]
            found[low:high] = np.where(hit, np.where(fitted[low:high], own[at], weights[at]), 0)
        return found

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in _slices(batch):
                texts = [forms(t) for t in part.column("text").to_pylist()]
                keys, owner, times, _, _ = _ngrams(texts)
                fitted = part.column("fitted").to_numpy(zero_copy_only=False)[owner]
                gain = np.bincount(owner, times * gains(keys, fitted), len(texts))
                tokens = np.fromiter(map(len, texts), np.int64, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), pa.array(tokens), pa.array(-(tokens * unseen + gain))],
                    ["doc_id", "lang", "n_tokens", "cost"],
                )

    return run


def _discount(counts: DataFrame) -> tuple[Column, Column]:
    """What is taken from a count ``n``, and from one less, by how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(x, 1) for x in counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2)
    d1, d2, d3 = (min(max(d, 0.1), k - 0.05) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))
    return tuple(F.when(n == 1, d1).when(n == 2, d2).otherwise(d3) for n in (F.col("n"), F.col("n") - 1))


def fit(trusted: DataFrame) -> tuple[DataFrame, float]:
    """``key, weight, own`` for each n-gram of ``trusted``, and the log10 probability of an unseen word.

    A text's log10 probability is that of so many unseen words and the weights of all its
    n-grams: a word weighs what its own probability and the share it leaves to unseen pairs
    change, a pair what it adds to its words.  ``own`` is for the texts of ``trusted``
    themselves: n-grams that no other text holds are unseen there.
    """
    counts = trusted.select("text").mapInArrow(_count, "key long, before long, form long, n long").groupBy(
        "key", "before", "form").agg(F.sum("n").alias("n")).checkpoint()
    pairs = counts.filter("before != 0")
    taken, taken_own = _discount(pairs)
    histories = pairs.groupBy("before").agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("left"))
    # The lower order counts after how many words a word occurs, with the same discounting.
    continued = pairs.groupBy("form").agg(F.count("*").alias("n"))
    cut, _ = _discount(continued)
    total, freed, size = continued.agg(F.sum("n"), F.sum(cut), F.count("*")).first()
    spread = freed / total / (size + 1) if total else 1.0  # one share for all unseen words
    single = continued.select("form", ((F.col("n") - cut) / (total or 1) + spread).alias("single"))

    unseen = float(np.log10(spread))
    known = counts.filter("before = 0").join(single, "form", "left").join(
        histories.withColumnRenamed("before", "form"), "form", "left")
    weight = F.log10(F.coalesce("single", F.lit(spread))) + F.log10(F.coalesce("left", F.lit(1.0))) - unseen
    words = known.select("key", weight.alias("weight"), F.when(F.col("n") > 1, weight).otherwise(0.0).alias("own"))
    lower = F.col("left") * F.col("single")
    seen, seen_own = (F.log10(1 + n / F.col("total") / lower) for n in (F.col("n") - taken, F.col("n") - 1 - taken_own))
    both = pairs.join(histories, "before").join(single, "form").select(
        "key", seen.alias("weight"), F.when(F.col("n") > 1, seen_own).otherwise(0.0).alias("own"))
    return words.unionByName(both), unseen


def _shards(weights: DataFrame) -> list[Broadcast]:
    """The table of ``fit`` as broadcast shards of bounded size, each a range of unsigned keys."""
    order = F.shiftrightunsigned("key", 48)  # the keys are even hashes
    weights = weights.withColumn("shard", order).checkpoint()
    count = max(1, -(-weights.count() // SHARD))
    shards = []
    for i in range(count):
        part = weights.filter((F.col("shard") * count / (1 << 16)).cast("int") == i).select("key", "weight", "own").toArrow()
        if part.num_rows:
            keys = part.column("key").to_numpy().astype(np.uint64)
            by_key = np.argsort(keys)
            columns = (part.column(c).to_numpy().astype(np.float32)[by_key] for c in ("weight", "own"))
            shards.append(weights.sparkSession.sparkContext.broadcast((keys[by_key], *columns)))
    return shards


def perplexity(docs: DataFrame, weights: DataFrame, unseen: float) -> DataFrame:
    """``doc_id, lang, n_tokens, cost`` for each row of ``docs``; the cost is the summed negative log10.

    ``fitted`` tells the texts that ``weights`` come from.
    """
    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", "lang")}
    return docs.select("doc_id", "text", "lang", "fitted").mapInArrow(
        _cost(_shards(weights), unseen),
        f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, n_tokens long, cost double",
    )


def trusted_sample(docs: DataFrame, good: DataFrame, sample: int) -> DataFrame:
    """``_id`` of the trusted documents that fit the model, by a hash of their id within both bounds."""
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("_id"))
    sizes = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).groupBy("_id").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size")).filter(F.col("size") <= TRUSTED_CHARACTERS // 16)
    before = Window.orderBy(F.xxhash64("_id"), "_id").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``sample`` rows are left for this window.
    return sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).filter(
        F.col("before") < TRUSTED_CHARACTERS).select("_id")


def classify(docs: DataFrame, labels: DataFrame, sample: int = TRUSTED_SAMPLE) -> DataFrame:
    """``doc_id, lang, n_tokens, perplexity, lowest, highest, kept`` for each row of ``docs``.

    ``docs`` has ``doc_id, text, lang``; ``labels`` has ``doc_id`` and ``quality``, 1 for trusted
    documents, of which ``sample`` fit the model; each of these is read without what it alone has
    taught.  Limits come from all trusted documents of a
    language, a null language included; a language without any takes the limits of all.
    Without trusted documents everything is kept.  Null texts count as empty.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang")
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    in_sample = trusted_sample(docs, good, sample).withColumn("fitted", F.lit(True)).checkpoint()
    docs = docs.join(F.broadcast(in_sample), F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "text", "lang", F.coalesce("fitted", F.lit(False)).alias("fitted")
    )
    rows = perplexity(docs, *fit(docs.filter("fitted"))).checkpoint()
    trusted = rows.join(good, "doc_id", "left_semi")
    usual = trusted.groupBy("lang").agg((F.sum("cost") / F.sum("n_tokens")).alias("usual"))
    overall = trusted.agg((F.sum("cost") / F.sum("n_tokens"))).first()[0] or 0.0

    def steady(frame: DataFrame) -> DataFrame:
        known = usual.select(F.col("lang").alias("_lang"), "usual")
        level = F.coalesce("usual", F.lit(overall))
        return frame.join(F.broadcast(known), F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
            "level", (F.col("cost") + STEADY * level) / (F.col("n_tokens") + STEADY)
        ).drop("_lang", "usual")

    quantiles = F.percentile_approx("level", [0.05, 0.5, 0.95], 10_000)
    low, middle, high = (F.col("q")[i] for i in range(3))
    limits = [
        F.pow(10.0, middle + MARGIN * (low - middle)).alias("lowest"),
        F.pow(10.0, middle + MARGIN * (high - middle)).alias("highest"),
    ]
    judged = steady(trusted)
    own = judged.groupBy("lang").agg(quantiles.alias("q")).select(F.col("lang").alias("_lang"), *limits)
    whole = judged.agg(quantiles.alias("q")).select(*limits).first()
    value = F.pow(10.0, F.col("level"))
    lowest = F.coalesce("lowest", F.lit(whole["lowest"]).cast("double"))
    highest = F.coalesce("highest", F.lit(whole["highest"]).cast("double"))
    return steady(rows).join(F.broadcast(own), F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "lang", "n_tokens", value.alias("perplexity"), lowest.alias("lowest"), highest.alias("highest"),
        F.coalesce(value.between(lowest, highest), F.lit(True)).alias("kept"),
    )
