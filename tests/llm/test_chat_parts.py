"""Text that is split into parts in the middle of what looks like a control string. The turns are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from epitrace.llm import chat_format


def test_neighbouring_texts_form_no_control_string(spark):
    splits = [["a <", "|end|> b"], ["a <", "", "|end|> b"], ["<", "\\|end|>"], ["\\<", "|turn|>x"], ["<|", "end|>"], []]
    rows = [(i, 0, "assistant", [("text", text, None, 0) for text in parts]) for i, parts in enumerate(splits)]
    frame = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat_format.PARTS_TYPE}")
    out = chat_format.format_conversations(frame).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("said"), chat_format.learned_texts(F.col("formatted"), F.col("turns")).alias("learned"))
    got = {r.conv_id: ([t.text for t in r.said], r.learned) for r in out.collect()}
    assert got == {i: (["".join(parts)], ["".join(parts)]) for i, parts in enumerate(splits)}
