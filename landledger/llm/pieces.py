"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them.

A byte-pair encoding is the one sequence of pieces in which every two neighbours, merged
on their own, stay as they are.  That makes it a best path through a lattice: an edge is a
piece, a path that joins two incompatible neighbours weighs minus infinity, any other 0.
Texts are read word by word, since no piece reaches over the start of a word.

A giant text is cut into chunks of fixed length.  The piece that covers a cut is the state
there, and each chunk yields the matrix of states that a path can join.  Matrices combine by
max-plus products, which are associative; this gives the state at every cut, and each chunk
is then traced back on its own.  ``sentencepiece`` only reads the vocabulary file.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 15
CACHED_WORDS = 400_000
SPACE = "▁"
State = tuple[int, int]


class Vocabulary:
    """Pieces of a model file, given by its content, with the encoding rules."""

    def __init__(self, model: bytes) -> None:
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [b""] * reader.get_piece_size()
        self.byte_ids = [reader.unk_id()] * 256
        for i in range(reader.get_piece_size()):
            piece = reader.id_to_piece(i)
            if reader.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif not reader.is_control(i) and not reader.is_unknown(i):
                self.ids[piece], self.rank[piece] = i, reader.get_score(i)
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece of this vocabulary reaches over the start of a word")
        self.longest = max(map(len, self.ids), default=1)
        marks = re.escape("".join(sorted(self._marks())))
        #: What is encoded on its own: spaces with the symbols or the letters after them.
        self.parts = re.compile(f"{SPACE}*[{marks}]+|{SPACE}*[^{SPACE}{marks}]+|{SPACE}+")
        #: Length of the longest piece that starts with these two characters.
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        self._pairs: dict[tuple[str, str], bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def _marks(self) -> set[str]:
        """Symbols that no piece joins with a letter, so that none reaches from one to the other."""
        joined = {(a, b) for p in self.ids for a, b in zip(p, p[1:]) if a != SPACE}
        marks = {c for pair in joined for c in pair if not (c.isalpha() or c.isdecimal())} | set(string.whitespace)
        while mixed := {c for a, b in joined if (a in marks) != (b in marks) for c in (a, b) if c in marks}:
            marks -= mixed
        return marks

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from its characters ends in these two pieces."""
        known = self._pairs.get((left, right))
        if known is None:
            parts = list(left + right)
            while True:
                joined = [self.rank.get(a + b) for a, b in zip(parts, parts[1:])]
                best = max((r for r in joined if r is not None), default=None)
                if best is None:
                    break
                at = joined.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(self._pairs) > CACHED_WORDS:
                self._pairs.clear()
            known = self._pairs[left, right] = parts == [left, right]
        return known

    def ends(self, text: str, at: int) -> Iterator[int]:
        """Starts of the pieces that end at ``at``; a single character always is one."""
        yield at - 1
        for start in range(at - 2, max(at - self.longest, 0) - 1, -1):
            if text[start:at] in self.ids:
                yield start

    def forward(self, text: str, start: int, entry: State | None, stop: int) -> dict[int, int]:
        """Start of the last piece for each position after ``start`` that a path reaches.

        ``entry`` is the piece before ``start``, or None at the start of a word.
        """
        last = {start: entry[0] if entry else -1}
        for at in range(start + 1, stop + 1):
            for begin in range(max(start, at - self.longest), at):
                if begin not in last or (begin < at - 1 and text[begin:at] not in self.ids):
                    continue
                before = last[begin]
                if before < 0 or self.compatible(text[before:begin], text[begin:at]):
                    last[at] = begin
                    break
        return last

    def trace(self, text: str, last: dict[int, int], start: int, at: int) -> list[str]:
        """Pieces of the path from ``start`` to ``at``."""
        pieces = []
        while at > start:
            pieces.append(text[last[at] : at])
            at = last[at]
        return pieces[::-1]

    def path(self, word: str) -> list[str]:
        """Pieces of a whole word: the same path, found from the left by the longest pieces.

        Only one path leads to a position, so a position without a way on is left for good.
        """
        size, ids, pairs, reach = len(word), self.ids, self._pairs, self.reach
        starts, untried, closed = [0], [min(reach.get(word[:2], 1), size)], set()
        while (at := starts[-1]) < size:
            left = word[starts[-2] : at] if at else ""
            length = untried[-1]
            while length:
                piece = word[at : at + length]
                if (length == 1 or piece in ids) and at + length not in closed:
                    if not left:
                        break
                    fits = pairs.get((left, piece))
                    if fits or (fits is None and self.compatible(left, piece)):
                        break
                length -= 1
            if length:
                untried[-1] = length - 1
                at += length
                starts.append(at)
                untried.append(min(reach.get(word[at : at + 2], 1), size - at))
            else:
                closed.add(at)
                starts.pop()
                untried.pop()
        return [word[a:b] for a, b in zip(starts, starts[1:])]

    def piece_ids(self, pieces: list[str]) -> tuple[int, ...]:
        """Their ids; a character outside the vocabulary becomes its UTF-8 bytes."""
        return tuple(chain.from_iterable(
            (self.ids[p],) if p in self.ids else map(self.byte_ids.__getitem__, p.encode()) for p in pieces
        ))

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of a part of the text that is new to the cache."""
        if len(self._words) > CACHED_WORDS:
            self._words, self._older = {}, self._words
        ids = self._words[word] = self._older.get(word) or self.piece_ids(self.path(word))
        return ids

    def encode(self, marked: str) -> np.ndarray:
        """Ids of a text in which spaces are marked."""
        known = self._words.get
        ids: list[int] = []
        for part in self.parts.findall(marked):
            ids += known(part) or self.word(part)
        return np.array(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


_loaded: dict[bytes, Vocabulary] = {}


def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary for a Python worker, whose word cache serves all its tasks."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = Vocabulary(model)
    return _loaded[model]


def marked(text: str | None) -> str:
    """The text as the model reads it: one space in front, spaces marked."""
    return (" " + text).replace(" ", SPACE) if text else ""


def _word_start(text: str, low: int, high: int) -> int | None:
    """The first position in ``low..high`` where a word starts."""
    while (at := text.find(SPACE, low, high)) >= 0:
        if at == 0 or text[at - 1] != SPACE:
            return at
        low = at + 1
    return None


def _last_word_start(text: str, low: int, high: int) -> int | None:
    while (at := text.rfind(SPACE, low, high)) >= 0:
        if at == 0 or text[at - 1] != SPACE:
            return at
        high = at
    return None


def states(vocabulary: Vocabulary, text: str, cut: int) -> list[State]:
    """The pieces that can cover the character before ``cut``."""
    if cut <= 0:
        return [(-1, 0)]
    found = []
    for stop in range(cut, min(cut + vocabulary.longest, len(text) + 1)):
        found += [(start, stop) for start in vocabulary.ends(text, stop) if start < cut]
    return found


def transfer(vocabulary: Vocabulary, text: str, low: int, high: int) -> list[tuple[State, State]]:
    """Pairs of a state at ``low`` and a state at ``high`` that a path joins.

    ``text`` holds the chunk ``low..high`` with a piece's length of text on either side.
    """
    first, last_start = _word_start(text, low, high), _last_word_start(text, low, high)
    joined = []
    for entry in states(vocabulary, text, low):
        start = entry[1]
        before = None if entry[0] < 0 else entry
        if first is not None and start <= first:
            if first not in vocabulary.forward(text, start, before, first):
                continue
            start, before = last_start, None
        last = vocabulary.forward(text, start, before, high)
        for begin, stop in states(vocabulary, text, high):
            if (begin, stop) == entry:
                joined.append((entry, entry))
            elif begin >= start and begin in last and (
                last[begin] < 0 or vocabulary.compatible(text[last[begin] : begin], text[begin:stop])
            ):
                joined.append((entry, (begin, stop)))
    return joined


def combine(matrices: list[set[tuple[State, State]]]) -> list[State]:
    """The state at each cut on the one path through all chunks, the first cut included.

    Products from the right leave the states from which the end is reached; a walk from
    the start then picks the one that the path takes.
    """
    useful = [set() for _ in matrices]
    goal = None
    for k in reversed(range(len(matrices))):
        useful[k] = {(a, b) for a, b in matrices[k] if goal is None or b in goal}
        goal = {a for a, _ in useful[k]}
    path = [(-1, 0)]
    for pairs in useful:
        path.append(next(b for a, b in sorted(pairs) if a == path[-1]))
    return path


def encode_documents(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, ids, round_trip`` for each row of ``docs`` (``doc_id, text``).

    ``round_trip`` tells whether decoding ``ids`` gives the text back; this fails only for
    texts that hold the space mark itself.  Null and empty texts have no ids.  Texts of more
    than ``chunk`` characters are encoded in chunks.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>, round_trip boolean"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist()
                ids = [vocabulary.encode(marked(t)) for t in texts]
                same = [vocabulary.decode(i) == (t or "") for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                    ["doc_id", "ids", "round_trip"],
                )

    docs = docs.select("doc_id", "text")
    is_giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.filter(~is_giant).mapInArrow(whole, schema)

    margin = _vocabulary(model).longest
    giants = docs.filter(is_giant).withColumn("key", F.xxhash64("doc_id", "text"))
    text = F.translate(F.concat(F.lit(" "), F.col("text")), " ", SPACE)
    chunks = (
        giants.dropDuplicates(["key"]).select("key", text.alias("text"))
        .select("key", "text", F.length("text").alias("size"), F.explode(
            F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))
        ).alias("chunk"))
        .withColumn("offset", F.greatest(F.lit(0), F.col("chunk") * chunk - margin))
        .withColumn("text", F.substring("text", F.col("offset") + 1, F.lit(chunk + 2 * margin)))
    )

    def matrices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(model)
        for frame in frames:
            rows = []
            for r in frame.itertuples():
                low, high = r.chunk * chunk - r.offset, min((r.chunk + 1) * chunk, r.size) - r.offset
                shift = lambda s, by=r.offset: s if s[0] < 0 else (s[0] + by, s[1] + by)
                pairs = transfer(vocabulary, r.text, low, high)
                rows.append([x for a, b in pairs for x in (*shift(a), *shift(b))])
            yield pd.DataFrame({"key": frame["key"], "chunk": frame["chunk"], "pairs": rows})

    def cuts(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        path = combine([
            {((a, b), (c, d)) for a, b, c, d in np.reshape(p, (-1, 4)).tolist()} for p in frame["pairs"]
        ])
        return pd.DataFrame({
            "key": frame["key"], "chunk": frame["chunk"],
            "begin": [stop for _, stop in path[:-1]], "end": [stop for _, stop in path[1:]],
            "before": [start for start, _ in path[:-1]],
        })

    at_cuts = chunks.mapInPandas(matrices, "key long, chunk int, pairs array<int>").groupBy(
        "key").applyInPandas(cuts, "key long, chunk int, begin int, end int, before int")

    def traced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(model)
        for frame in frames:
            ids = []
            for r in frame.itertuples():
                text, begin, end = r.text, r.begin - r.offset, r.end - r.offset
                first = _word_start(text, begin, end)
                head = end if first is None else first
                entry = (r.before - r.offset, begin) if r.before >= 0 else None
                path = vocabulary.trace(text, vocabulary.forward(text, begin, entry, head), begin, head)
                ids.append(np.concatenate([
                    np.array(vocabulary.piece_ids(path), np.int32), _rest(vocabulary, text, head, end)
                ]))
            yield pd.DataFrame({"key": frame["key"], "chunk": frame["chunk"], "ids": ids})

    parts = chunks.join(at_cuts, ["key", "chunk"]).mapInPandas(traced, "key long, chunk int, ids array<int>")
    joined = parts.groupBy("key").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda part: part["ids"]
    )).alias("ids"))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            ids, texts = batch.column("ids"), batch.column("text").to_pylist()
            same = [vocabulary.decode(i.values.to_numpy()) == t for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(same, pa.bool_())], ["doc_id", "ids", "round_trip"]
            )

    giant = giants.join(joined, "key").select("doc_id", "ids", "text").mapInArrow(checked, schema)
    return short.unionByName(giant)


def _rest(vocabulary: Vocabulary, text: str, start: int, end: int) -> np.ndarray:
    """Ids from a word start to ``end``, which may lie inside the last word."""
    last = _last_word_start(text, start, end)
    if last is None:
        return np.empty(0, np.int32)
    # The state at the end says where the last piece stops, so the word's own prefix is traced.
    return np.concatenate([
        vocabulary.encode(text[start:last]), np.array(vocabulary.piece_ids(vocabulary.path(text[last:end])), np.int32)
    ])
