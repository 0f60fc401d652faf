"""Scoring texts with a log-bilinear language model.

Each frequent word has a vector as the word before and one as the word to come; the more
text, the more words are frequent.  All others share such vectors with the words of like
ending.  The score of a pair is the product of its vectors, above the frequency of the word
to come, and one matrix product over all words gives the sum that a word's scores are
divided by.  Behind an ending a word has its smoothed share of the ending's tokens, so the
probabilities of all words sum to one.

The vectors are trained by noise-contrastive estimation on the counts of neighbouring words:
the pairs of the text are told from pairs with words drawn by frequency.  With one side
fixed, this is a logistic regression of its own for each word of the other side.  So the
sides take turns, and each turn is one pass over the counts, which Spark keeps in partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

#: At most ``VECTOR_WORDS * tokens ** 0.4`` words have their own vectors, and far fewer in natural
#: text; none has them with fewer than ``FEWEST`` occurrences.
VECTOR_WORDS, FEWEST = 160, 5
#: Groups of the other words by their ending.
ENDINGS = 127
#: Every task holds the counts of words with this share of all tokens or more, so at most
#: 1 / share words; the counts of rarer ones are joined.
HEAD_SHARE = 1e-6
#: No word holds white space, so this stands for the end of a text.
END = b"\n"
#: Length of a vector, noise pairs for each pair of the text, words drawn for these in a turn,
#: turns of both sides, steps of a regression and the weight that draws vectors to zero.
WIDTH, NOISE, DRAWN, TURNS, STEPS, RIDGE = 16, 10, 256, 4, 2, 3.0
#: Neighbouring words that a task counts at once.
COUNTED = 1 << 22
Batches = Iterator[pa.RecordBatch]


def words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or b"").lower().split()


def own_vectors_from(tokens: int) -> float:
    """How often a word occurs among so many tokens if it has its own vectors."""
    return max(FEWEST, tokens**0.6 / VECTOR_WORDS)


def _counts(batches: Batches) -> Batches:
    table: Counter[bytes] = Counter()

    def put_out() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array(list(table), pa.binary()), pa.array(list(table.values()), pa.int64())], ["word", "n"]
        )
        table.clear()
        return batch

    for batch in batches:
        for text in batch.column("text").to_pylist():
            table.update(words(text))
            table[END] += 1
        if len(table) > 500_000:
            yield put_out()
    yield put_out()


class Classes:
    """The number of each word's vectors, with the counts of the most frequent words.

    The first ``top`` words of ``head`` have their own, followed by those of the endings.
    """

    def __init__(self, head: list[bytes], counts: np.ndarray, top: int) -> None:
        self.index = {word: i for i, word in enumerate(head)}
        self.counts = np.r_[counts, 0].astype(float)  # the last entry is for words not in the head
        self.top, self.size = top, top + ENDINGS
        self.of = np.array([i if i < top else self.ending(w) for i, w in enumerate(head)] + [0], np.int64)

    def ending(self, word: bytes) -> int:
        return self.top + crc32(word[-3:]) % ENDINGS

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Head index and vector number of each token, the end included, and the words not in the head."""
        found = [*words(text), END]
        at = np.fromiter((self.index.get(w, -1) for w in found), np.int64, len(found))
        kind, rare = self.of[at], np.flatnonzero(at < 0)
        outside = [found[i] for i in rare]
        kind[rare] = [self.ending(w) for w in outside]
        return at, kind, outside


def _pairs(classes: Classes) -> Callable[[Batches], Batches]:
    """Counts of neighbours, each pair as one number; the end of a text stands before its first word."""

    def run(batches: Batches) -> Batches:
        waiting, held = [], 0

        def put_out() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate([*waiting, np.empty(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                kind = classes.read(text)[1]
                waiting.append(np.r_[kind[-1], kind[:-1]] * classes.size + kind)
                held += len(kind)
                if held > COUNTED:
                    yield put_out()
                    waiting, held = [], 0
        yield put_out()

    return run


def fit(start: np.ndarray, seen: np.ndarray, n: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """The vector that tells the ``seen`` vectors, ``n`` times each, from ``NOISE`` times as many ``drawn`` ones."""
    x = np.concatenate([seen, drawn])
    weight = np.concatenate([n, np.full(len(drawn), NOISE * n.sum() / len(drawn))]).astype(np.float32)
    is_seen = np.arange(len(x)) < len(seen)
    vector = start.astype(np.float32)
    for _ in range(STEPS):
        chance = 1 / (1 + NOISE * np.exp(-np.clip(x @ vector, -30, 30)))
        slope = (weight * (is_seen - chance)) @ x - RIDGE * vector
        bend = (x.T * (weight * chance * (1 - chance))) @ x + RIDGE * np.eye(len(vector), dtype=np.float32)
        move = np.linalg.solve(bend, slope)
        vector = vector + move / max(1.0, float(np.linalg.norm(move)) / 2)
    return vector


def _turn(own: np.ndarray, other: np.ndarray, drawn: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            found, number = [], batch.column("own").to_numpy()
            for i, beside in zip(number, batch.column("beside")):
                at, n = (beside.values.field(name).to_numpy() for name in ("other", "n"))
                found.append(fit(own[i], other[at], n, other[drawn]))
            vectors = pa.array(np.concatenate([*found, np.empty(0)]).astype(np.float32))
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), pa.ListArray.from_arrays(offsets, vectors)], ["own", "vector"]
            )

    return run


def train(pairs: DataFrame, share: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as the word before and as the word to come, from ``pairs`` (``before, next, n``).

    ``share`` is the frequency of each word.  A word without pairs has zeros.  The driver
    holds the vectors, not the pairs.
    """
    rng = np.random.default_rng(seed)

    def beside(own: str, other: str) -> DataFrame:  # no list is longer than there are vectors
        entry = F.struct(F.col(other).alias("other"), "n")
        return pairs.groupBy(F.col(own).alias("own")).agg(F.sort_array(F.collect_list(entry)).alias("beside")).checkpoint()

    sides = [beside("before", "next"), beside("next", "before")]
    vectors = [np.zeros((len(share), WIDTH), np.float32), rng.normal(0, 0.5, (len(share), WIDTH)).astype(np.float32)]
    for turn in range(2 * TURNS):
        side = turn % 2
        drawn = rng.choice(len(share), DRAWN, p=share)
        fitted = sides[side].mapInArrow(
            _turn(vectors[side], vectors[1 - side], drawn), "own long, vector array<float>"
        ).toArrow()
        vectors[side] = np.zeros_like(vectors[side])
        if fitted.num_rows:
            rows = fitted.column("vector").combine_chunks().flatten().to_numpy()
            vectors[side][fitted.column("own").to_numpy()] = rows.reshape(-1, WIDTH)
    return vectors[0], vectors[1]


def totals(spark: SparkSession, before: np.ndarray, after: np.ndarray, share: np.ndarray) -> np.ndarray:
    """For each word before, the logarithm of the summed scores of all words to come."""
    base = np.log(share).astype(np.float32)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            number = batch.column("id").to_numpy()
            sums = [np.empty(0)]
            for low in range(0, len(number), 64):
                score = before[number[low : low + 64]] @ after.T + base
                highest = score.max(1)
                sums.append(highest + np.log(np.exp(score - highest[:, None]).sum(1, dtype=float)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(sums))], ["id", "total"])

    found = spark.range(len(share)).mapInArrow(run, "id long, total double").toArrow()
    total = np.zeros(len(share))
    total[found.column("id").to_numpy()] = found.column("total").to_numpy()
    return total


def _scored(
    classes: Classes, before: np.ndarray, after: np.ndarray, total: np.ndarray, share: np.ndarray,
    mass: np.ndarray, all_words: float, schema: pa.Schema,
) -> Callable[[Batches], Batches]:
    """Sums for each text, apart from the counts of words outside the head."""
    seen = np.log10(classes.counts + 1)
    # The logarithm of a word's share of its ending, but for the count of a word outside the head.
    inside = np.where(np.arange(len(seen)) < classes.top, 0.0, seen)
    base = np.log(share) - np.log(10) * np.r_[np.zeros(classes.top), np.log10(mass)]

    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                at, kind, outside = classes.read(text)
                last = np.r_[kind[-1], kind[:-1]]
                steps = base[kind].sum() - total[last].sum()
                for low in range(0, len(at), 1 << 16):
                    part = slice(low, low + (1 << 16))
                    steps += np.einsum("ij,ij->", before[last[part]], after[kind[part]], dtype=float)
                rows.append((
                    len(at), int((classes.counts[at] > 0).sum()), seen[at].sum() - len(at) * all_words,
                    steps / np.log(10) + inside[at].sum(), outside,
                ))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, schema.field(i).type) for i, c in enumerate(columns))],
                ["doc_id", *schema.names],
            )

    return run


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Log10 probability of each text of ``docs`` (``doc_id, text``).

    The model learns from the rows that meet ``is_training``.  Returns ``doc_id, n_tokens,
    n_known, train_tokens, base_score, score``: tokens are words and one end; known ones occur
    in the training texts; ``base_score`` is that of single words with add-one smoothing.
    Null texts count as empty; rows that repeat an id are scored as one document.  Without
    training texts all endings are equally likely.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), is_training.alias("learn"))
    learn = rows.filter("learn").select("text")
    counts = learn.mapInArrow(_counts, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")
    ).checkpoint()
    tokens, vocabulary = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    own_vectors = own_vectors_from(tokens)
    head = counts.filter(F.col("n") >= min(tokens * HEAD_SHARE, own_vectors)).toPandas()
    head = head.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    top = int((head["n"] >= own_vectors).sum())
    classes = Classes([bytes(w) for w in head["word"]], head["n"].to_numpy(), top)

    ending = F.crc32(F.expr("substring(word, -3, 3)")) % ENDINGS
    held = counts.groupBy(ending.alias("ending")).agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    mass = np.ones(ENDINGS)  # one share for words not seen in training
    mass[held["ending"].to_numpy(np.int64)] += held["n"]
    for word, n in zip(head["word"][:top], head["n"]):
        mass[classes.ending(bytes(word)) - top] -= n + 1
    share = np.r_[classes.counts[:top], mass]
    share /= share.sum()

    pairs = learn.mapInArrow(_pairs(classes), "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")
    ).checkpoint()  # both sides are made from it
    before, after = train(
        pairs.select(F.expr(f"pair div {classes.size}").alias("before"), (F.col("pair") % classes.size).alias("next"), "n"),
        share,
    )
    total = totals(docs.sparkSession, before, after, share)

    schema = pa.schema([
        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
        ("score", pa.float64()), ("outside", pa.list_(pa.binary())),
    ])
    kind = docs.schema["doc_id"].dataType.simpleString()
    summed = rows.select("doc_id", "text").mapInArrow(
        _scored(classes, before, after, total, share, mass, float(np.log10(tokens + vocabulary + 1)), schema),
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, outside array<binary>",
    )
    # A text's own sums stand on the first row of its words outside the head.  Without such words
    # the row gets a key of its own that matches no word, as words hold no white space.
    own = F.struct("n_tokens", "n_known", "base_score", "score")
    each = summed.select("doc_id", own.alias("own"), F.posexplode_outer("outside").alias("at", "word")).select(
        "doc_id", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("own")).alias("own"),
        F.coalesce("word", F.concat_ws(" ", F.lit(""), "doc_id").cast("binary")).alias("word"),
    )
    seen = F.log10(F.coalesce("n", F.lit(0)) + 1)
    return each.join(counts, "word", "left").groupBy("doc_id").agg(
        F.sum("own.n_tokens").alias("n_tokens"),
        (F.sum("own.n_known") + F.count("n")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.sum("own.base_score") + F.sum(seen)).alias("base_score"),
        (F.sum("own.score") + F.sum(seen)).alias("score"),
    )
