"""Vector codes against plain k-means over exact integers."""

import numpy as np
from pyspark.sql import functions as F

from landledger.llm import vector_codes

SCHEMA = "vec_id long, vector array<float>, label int"


def plain_codes(vectors, parts, entries, rounds, scale):
    """Codes, errors and codebooks by measuring every part against every entry in each round."""
    ids = sorted(vectors)
    x = {i: [int(np.floor(float(np.float32(v)) * scale)) for v in vectors[i]] for i in ids}
    width = len(x[ids[0]]) // parts
    cut = lambda i, p: x[i][p * width : (p + 1) * width]
    books = [[cut(i, p) for i in ids[:entries]] for p in range(parts)]

    def nearest(i, p):
        apart = [sum((a - b) ** 2 for a, b in zip(cut(i, p), entry)) for entry in books[p]]
        return apart.index(min(apart)), min(apart)

    for _ in range(rounds):
        chosen = {(i, p): nearest(i, p)[0] for i in ids for p in range(parts)}
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut(i, p) for i in ids if chosen[i, p] == e]
                if own:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [nearest(i, p) for p in range(parts)] for i in ids}
    return {i: ([c for c, _ in f], sum(d for _, d in f)) for i, f in found.items()}, books


def compared(spark, vectors, **settings):
    rows = [(i, v, i % 3) for i, v in vectors.items()]
    data = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("clashes")).repartition(5)
    codes, books = vector_codes.compress(data, **settings)
    expected, expected_books = plain_codes(vectors, **settings)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert books.tolist() == expected_books


def test_codes_equal_plain_means(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 12))
    vectors = {i: (centres[i % 20] + rng.normal(size=12) * 0.3).tolist() for i in range(600)}
    compared(spark, vectors, parts=4, entries=8, rounds=6, scale=4096)


def test_ties_and_repeated_vectors(spark):
    vectors = {i: [float(i % 3), 0.0, -float(i % 2), 1.0] for i in range(40)}
    compared(spark, vectors, parts=2, entries=6, rounds=4, scale=1)


def test_fewer_vectors_than_entries(spark):
    compared(spark, {3: [0.5, -0.25], 9: [0.1, 7.0]}, parts=2, entries=4, rounds=3, scale=64)


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0], None), (2, None, 1), (3, [1.0, None], 1), (4, [float("nan"), 1.0], 1), (5, [], 1),
            (6, [float("inf"), 0.0], 1), (7, [1.0, 2.0, 3.0], 1), (None, [1.0, 2.0], None), (1, [1.0, 2.0], None)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2, entries=2)
    assert sorted((r["vec_id"] is None, r["error"]) for r in codes.collect()) == [(False, 0), (False, 0), (True, 0)]
    assert books.shape == (2, 2, 1)
    nothing, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and books.size == 0


def test_few_parts_are_measured_again_once_entries_rest():
    """The bounds keep settled parts from being compared with all entries."""
    import pyarrow as pa

    x = np.array([[0, 0], [0, 1], [900, 900], [901, 900]], np.int32)
    books = np.array([[[0, 0], [900, 900]]], np.int64)
    lists = lambda values, kind: pa.array(np.asarray(values).tolist(), pa.list_(kind))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(4)), pa.array(range(4)), lists(x, pa.int32()), lists([[0]] * 4, pa.int16()),
         lists([[0]] * 4, pa.int16()), lists([[0.0]] * 4, pa.float32())],
        ["vec_id", "label", "vector", "code", "seen", "others"])
    first = next(vector_codes._assign(books[None])(iter([batch])))
    moved = np.stack([books, books + 5, books + 1])
    again = next(vector_codes._assign(moved)(iter([first.select(batch.schema.names)])))
    assert again.column("seen").to_pylist() == [[0]] * 4
    assert again.column("code").to_pylist() == [[0], [0], [1], [1]]
