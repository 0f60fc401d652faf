"""Exact deduplication by recursive hash partitioning.

Texts are equal when they match after every run of ASCII white space becomes one
space.  Records are partitioned by a hash of the text; each bucket goes through a
hash table that compares complete texts.  When a table reaches its memory limit,
the texts that it does not hold yet are partitioned again with another hash, until
every text has been in a table.  Copies are merged before the shuffle, so a text
that makes up much of the corpus arrives as a few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

TABLE_BYTES = 64 << 20


def normalised(text: Column) -> Column:
    """The text that decides equality; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _pass(limit: int, final: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass of records ``text, keep_id, n`` through a table of at most ``limit`` bytes.

    Before the shuffle a full table is put out and started anew.  After it
    (``final``) a full table stays, and texts not in it come out as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        held = 0

        def rows(texts: list, ids: list, counts: list, digests: list, like: pa.Schema) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(texts, pa.binary()), pa.array(ids, like.field("keep_id").type),
                    pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                ],
                ["text", "keep_id", "n", "text_sha256"],
            )

        def put_out(like: pa.Schema) -> Iterator[pa.RecordBatch]:
            entries = list(table.items())
            for at in range(0, len(entries), 2_000):
                part = entries[at : at + 2_000]
                ids, counts = [e[0] for _, e in part], [e[1] for _, e in part]
                if final:
                    digests = [hashlib.sha256(t).hexdigest() for t, _ in part]
                    yield rows([None] * len(part), ids, counts, digests, like)
                else:
                    yield rows([t for t, _ in part], ids, counts, [None] * len(part), like)
            table.clear()

        schema = None
        for batch in batches:
            schema, late = batch.schema, []
            for text, key, n in zip(*(batch.column(c).to_pylist() for c in ("text", "keep_id", "n"))):
                entry = table.get(text)
                if entry is not None:
                    entry[0] = _smaller(entry[0], key)
                    entry[1] += n
                elif final and held >= limit:
                    late.append((text, key, n))
                else:
                    table[text] = [key, n]
                    held += len(text) + 200
            if late:
                yield rows(*map(list, zip(*late)), [None] * len(late), schema)
            if not final and held >= limit:
                yield from put_out(schema)
                held = 0
        if schema is not None:
            yield from put_out(schema)

    return run


def text_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``text_sha256, keep_id, n`` for each different text of ``docs`` (``doc_id, text``)."""
    checkpoint_dir(docs.sparkSession)
    records = docs.select(
        normalised(F.col("text")).cast("binary").alias("text"),
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n"),
    )
    kind = records.schema["keep_id"].dataType.simpleString()
    schema = f"text binary, keep_id {kind}, n long, text_sha256 string"
    pending = records.mapInArrow(_pass(table_bytes, final=False), schema)
    done, level = None, 0
    while True:
        dealt = pending.repartition(F.xxhash64("text", F.lit(level)))
        out = dealt.mapInArrow(_pass(table_bytes, final=True), schema).checkpoint()
        complete = out.filter(F.col("text").isNull()).drop("text")
        done = complete if done is None else done.unionByName(complete)
        pending = out.filter(F.col("text").isNotNull())
        if pending.isEmpty():
            return done
        level += 1


def deduplicate(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs`` with ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among equal texts, a null id counting as larger
    than any other.  Rows that repeat an id are one document: they stay or go
    together.  Null texts equal empty ones.
    """
    groups = text_groups(docs, table_bytes).filter("n > 1")
    rows = docs.select(
        "doc_id", F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("text_sha256")
    )
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
