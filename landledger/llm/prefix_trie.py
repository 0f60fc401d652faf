"""The trie of conversation prefixes, found by truncation peeling.

A conversation is a path of marks, one for each turn.  Sorted by path, the conversations that
share a prefix stand together, so ranges of them are peeled apart from each other.  A range
descends each path to its greatest depth and strips it turn by turn as far as the next path
differs: a stripped node is complete, goes out with the sums of its subtree, and merges into
the shorter path that survives, where conversations that end there join it.  So each node is
found and summed up in one pass, whatever the depth, and a text is read only for its mark.

Only the nodes along the first and the last path of a range can have members in other ranges.
They are handed on as two rows for each range and peeled in the same way at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.hot_joins import attach
from landledger.session import checkpoint_dir

#: Bytes of a mark: a digest of role and text, then the number of bytes in the text.
DIGEST, LENGTH = 16, 6
MARK = DIGEST + LENGTH
#: Ids that are written into one piece of a list.
PIECE_IDS = 1 << 16
#: Nodes that are put out together.
ROWS = 10_000
Batches = Iterator[pa.RecordBatch]


def _mark(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    return F.concat(
        F.substring(digest, 1, DIGEST), F.unhex(F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH, "0"))
    )


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, path`` for each id of ``conversations``; without turns the path is empty."""
    marks = turns.select("conv_id", F.struct("turn", _mark(F.col("role"), F.col("text")).alias("mark")).alias("at"))
    paths = marks.groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("all")).select(
        "conv_id", F.unhex(F.array_join(F.transform("all", lambda a: F.hex(a["mark"])), "")).alias("path")
    )
    ids = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
    return ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _write_ids(batches: Batches) -> Batches:
    """Sorted rows ``path, conv_id`` as pieces of lists: ``key, first, ids``."""
    path, ids = None, []

    def piece() -> pa.RecordBatch:
        columns = [pa.array([hashlib.md5(path).digest()]), pa.array(ids[:1]), pa.array([",".join(map(str, ids)).encode()])]
        return pa.RecordBatch.from_arrays(columns, ["key", "first", "ids"])

    for batch in batches:
        for now, conv in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (now != path or len(ids) == PIECE_IDS):
                yield piece()
                ids = []
            path = now
            ids.append(conv)
    if ids:
        yield piece()


def _digest_ids(batches: Batches) -> Batches:
    """The digest of each key's list from its pieces, which come in order."""
    key, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        for now, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if now == key:
                digest.update(b",")
            else:
                if digest is not None:
                    yield row()
                key, digest = now, hashlib.sha256()
            digest.update(ids)
    if digest is not None:
        yield row()


def _end_digests(ordered: DataFrame) -> DataFrame:
    """``key, ends_sha256``: SHA-256 of the ids that end at each path, ascending and comma-joined.

    The ids of one path are written by as many tasks as they need; only the digest, which
    cannot be split, runs over their pieces in one.
    """
    pieces = ordered.mapInArrow(_write_ids, "key binary, first long, ids binary")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(
        _digest_ids, "key binary, ends_sha256 string")


#: Sums of a node: smallest member, members, children, leaves below it, bytes saved below it.
SUMS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NOBODY = (1 << 63) - 1


def _add(sums: list[int], more: Sequence[int]) -> None:
    sums[:] = min(sums[0], more[0]), *(a + b for a, b in zip(sums[1:], more[1:]))


class _Peeler:
    """Nodes of paths that come in order; ``whole`` tells that there are no other ranges.

    ``stack`` has the open nodes from the root to the end of the current path, each with its
    running digest, its mark and what has merged into it.
    """

    def __init__(self, whole: bool):
        self.whole, self.stack, self.nodes = whole, [], []
        self.first, self.on_first, self.held = None, -1, []

    def _strip(self) -> None:
        """Take the last node off the current path."""
        digest, mark, sums = self.stack.pop()
        depth = len(self.stack)
        if depth <= self.on_first:  # an earlier range may share it
            self.held.append(sums)
            self.on_first = depth - 1
            return
        conv, members, children, leaves, saved = sums
        leaves, saved = max(leaves, 1), saved + (members - 1) * int.from_bytes(mark[DIGEST:], "big")
        parent = None
        if depth:
            parent = self.stack[-1][0].digest()
            _add(self.stack[-1][2], (conv, members, 1, leaves, saved))
        self.nodes.append((digest.digest(), parent, depth, conv, members, children, leaves, saved, None, None))

    def add(self, path: bytes, sums: list[int]) -> None:
        """Go on to ``path``; ``sums`` has those of its nodes from the root, or of its last one alone."""
        marks = [path[i : i + MARK] for i in range(0, len(path), MARK)]
        if self.first is None:
            self.first, self.on_first = path, -1 if self.whole else len(marks)
            self.stack.append((hashlib.md5(), b"", [NOBODY, 0, 0, 0, 0]))
        same = 0
        for (_, mark, _), other in zip(self.stack[1:], marks):
            if mark != other:
                break
            same += 1
        while len(self.stack) > same + 1:
            self._strip()
        for mark in marks[same:]:
            digest = self.stack[-1][0].copy()
            digest.update(mark)
            self.stack.append((digest, mark, [NOBODY, 0, 0, 0, 0]))
        given = len(sums) // len(SUMS)
        for i, (_, _, own) in enumerate(self.stack[-given:]):
            _add(own, sums[i * len(SUMS) : (i + 1) * len(SUMS)])

    def end(self) -> None:
        """Strip all that is left, or hand on the nodes that other ranges may share."""
        if self.whole:
            while self.stack:
                self._strip()
        elif self.stack:
            borders = [(self.first, self.held[::-1])] if self.held else []
            last = b"".join(mark for _, mark, _ in self.stack)
            for path, nodes in [*borders, (last, [sums for _, _, sums in self.stack])]:
                self.nodes.append((*[None] * 8, path, [value for sums in nodes for value in sums]))


NODES = "key binary, parent binary, depth long, " + ", ".join(f"{name} long" for name in SUMS) + ", path binary, sums array<long>"


def _peel(whole: bool) -> Callable[[Batches], Batches]:
    """Nodes of sorted rows ``path, conv_id, sums``, and behind them the rows for those still open."""
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.binary(), pa.list_(pa.int64())]
    names = ["key", "parent", "depth", *SUMS, "path", "sums"]

    def run(batches: Batches) -> Batches:
        peeler = _Peeler(whole)

        def found() -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*peeler.nodes), kinds)]
            peeler.nodes = []
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for path, conv, sums in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "sums"))):
                peeler.add(path, sums or [conv, 1, 0, 0, 0])
                if len(peeler.nodes) >= ROWS:
                    yield found()
        peeler.end()
        if peeler.nodes:
            yield found()

    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns go by ``turn``, null
    first, equal ones in the order of a digest, and repeated rows count each time.  Null roles
    and texts are empty.  ``conversations`` names ids besides those of ``turns``, for
    conversations without turns; rows with a null id are left out.  Without conversations
    there is no node.  Returned are, for a node's members, the conversations that start with it:

    * ``conv_id, depth``: the smallest member and the number of turns, and ``parent_conv_id``;
    * ``n_convs, n_children, n_leaves``: members, nodes one turn longer, and nodes in its
      subtree that none continues;
    * ``saved_tokens``: bytes of text that its subtree repeats, once for each member but one;
    * ``ends_sha256``: digest of the members that end here, as an ascending list.
    """
    checkpoint_dir(turns.sparkSession)
    ids = turns.select("conv_id")
    paths = conversation_paths(turns, ids if conversations is None else ids.union(conversations.select("conv_id")))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    ranges = ordered.withColumn("sums", F.lit(None).cast("array<long>")).mapInArrow(_peel(whole=False), NODES).checkpoint()
    borders = ranges.filter("path is not null").select("path", "conv_id", "sums")
    rest = borders.repartition(1).sortWithinPartitions("path").mapInArrow(_peel(whole=True), NODES)
    nodes = ranges.filter("path is null").unionByName(rest).drop("path", "sums").checkpoint()

    parents = nodes.filter("n_children > 0").select(
        F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("uses"))
    root = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    linked = attach(nodes.filter("depth > 0"), parents, "parent", "uses").unionByName(root)
    return linked.join(_end_digests(ordered), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
