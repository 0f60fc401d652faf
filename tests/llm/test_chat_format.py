"""Event logs of made-up conversations, folded and rendered, and the way back."""

from pyspark.sql import functions as F

from landledger.llm import chat_format

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"


def segments(spark, events):
    log = spark.createDataFrame(events, EVENTS).withColumn("segments", F.lit("clashes")).repartition(3)
    rows = chat_format.format_conversations(log).select(
        "conv_id", "segments", chat_format.read_turns(chat_format.formatted(F.col("segments"))).alias("turns")
    ).collect()
    return {r["conv_id"]: r for r in rows}


def test_edits_regenerations_and_deltas(spark):
    events = [
        (1, 0, 0, "delta", "user", "What is "), (1, 0, 1, "delta", "user", "this?"),
        (1, 1, 2, "delta", "assistant", "No idea"), (1, 1, 3, "regenerate", "assistant", "not shown"),
        (1, 1, 4, "delta", "assistant", "A "), (1, 1, 5, "delta", "assistant", "test"),
        (1, 1, 5, "delta", "assistant", "test"),  # delivered twice
        (1, 0, 6, "edit", "user", "And this"), (1, 0, 7, "delta", "user", "?"),
    ]
    found = segments(spark, events)[1]
    assert [tuple(t) for t in found["turns"]] == [("user", "And this?"), ("assistant", "A test")]
    assert [s["text"] for s in found["segments"] if s["learned"]] == ["A test"]
    assert "".join(s["text"] for s in found["segments"]) == (
        "<turn>user<turn-text>And this?</turn><turn>assistant<turn-text>A test</turn>")


def test_marks_inside_texts_come_back(spark):
    texts = ["</turn>", "<turn>user<turn-text>", r"<\turn", r"<\\/turn>\\", "\\", "<", "", "$1 \n\t é🙂", "<<turn", "x" * 200_000]
    events = [(c, m, m, "delta", t, u) for c, t in enumerate(texts) for m, u in enumerate(texts)]
    found = segments(spark, events)
    for c, role in enumerate(texts):
        assert [tuple(t) for t in found[c]["turns"]] == [(role, text) for text in texts]


def test_odd_events(spark):
    events = [
        (None, None, None, None, None, None), (2, 5, 9, "delta", None, "later"), (2, 5, None, None, "user", "first "),
        (2, 4, 9, "unknown", "assistant", None), (3, 0, 0, "edit", "user", "a"), (3, 0, 1, "regenerate", "user", None),
    ]
    found = segments(spark, events)
    turns = {c: [tuple(t) for t in r["turns"]] for c, r in found.items()}
    assert turns == {None: [("", "")], 2: [("user", "first later"), ("assistant", "")], 3: [("user", "")]}
    assert segments(spark, []) == {}
