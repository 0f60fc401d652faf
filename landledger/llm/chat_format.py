"""Training text from event logs of conversations, with a mask of what to learn.

A log holds how messages came about: deltas as they were streamed, edits that replace what a
message said, and regenerations that discard it so that later deltas write it anew.  Each
message is folded from its events in the order of their sequence numbers; then the messages
of a conversation are rendered with marks around each turn.

The marks are ``<turn>role<turn-text>text</turn>``.  Where a role or text holds the start of
a mark, possibly with backslashes in it, one more backslash is put behind its ``<``; taking
one away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, TEXT, CLOSE = "<turn>", "<turn-text>", "</turn>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any mark in it."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` for each message of ``events``.

    ``events`` has ``conv_id, message, seq, kind, role, text``.  A ``delta`` adds its text to
    the message, an ``edit`` replaces all before it, a ``regenerate`` clears the message; any
    other kind, a null one included, is read as a delta.  ``place`` orders the messages of a
    conversation: by their first events, then by ``message``.  An event that was delivered
    more than once counts once.  Null texts are empty, the role is the first one that is not
    null, and a null sequence number comes before all others.
    """
    step = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    messages = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(step)).alias("steps"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
    )
    said = F.filter("steps", lambda s: F.col("restart").isNull() | (s >= F.col("restart")))
    words = F.transform(said, lambda s: F.when(s["kind"].eqNullSafe("regenerate"), "").otherwise(s["text"]))
    restarts = F.filter("steps", lambda s: s["kind"].isin("edit", "regenerate"))
    return messages.withColumn("restart", F.try_element_at(restarts, F.lit(-1))).select(
        "conv_id", F.struct(F.col("steps")[0]["seq"].alias("seq"), "message").alias("place"),
        "role", F.array_join(words, "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, segments`` for each conversation of ``messages`` (``conv_id, place, role, text``).

    The texts of ``segments`` follow each other in the formatted conversation; ``learned`` is
    true for those that a model is trained to write, the escaped texts of the assistant.
    Null roles and texts are empty.  A conversation becomes one row, however long it is.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = F.array_sort(F.collect_list(F.struct("place", role, text)))

    def segments(turn: Column) -> Column:
        piece = lambda words, learned: F.struct(words.alias("text"), learned.alias("learned"))
        return F.array(
            piece(F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(TEXT)), F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == LEARNED_ROLE),
            piece(F.lit(CLOSE), F.lit(False)),
        )

    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments")
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, segments`` for each conversation of an event log; see ``fold_events`` and ``render``.

    An empty log gives no rows; columns other than those named there are left out.
    """
    return render(fold_events(events))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """``role, text`` of each turn of a formatted conversation."""
    turns = F.split(text, CLOSE, -1)

    def turn(piece: Column) -> Column:
        sides = F.split(piece, TEXT, 2)
        role = F.substring(sides[0], F.lit(len(OPEN) + 1), F.length(sides[0]))
        return F.struct(unescape(role).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)
