"""Conversations as one training text each, with a loss mask and attachments.

A message is a list of typed parts. Text goes into the output escaped, every other kind of
part becomes a placeholder, whose reference and length in tokens are recorded.

    <|turn|>user<|text|>What is this? <|image|><|end|>

All control strings begin with "<|". A "<|" inside a text becomes "<\\|", a backslash two,
so no text can imitate a control string and `unescaped` gives every text back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,tokens:int>>"


def escaped(text: Column) -> Column:
    """Text that holds no control string; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


#: What each kind of part puts into the text. Unknown kinds are treated as documents.
VISITORS: dict[str, Callable[[Column], Column]] = {
    "text": lambda part: escaped(part["text"]),
    "image": lambda part: F.lit("<|image|>"),
    "audio": lambda part: F.lit("<|audio|>"),
    "document": lambda part: F.lit("<|document|>"),
}


def flattened(parts: Column) -> Column:
    """All parts of a message in order, as one string."""

    def visit(part: Column) -> Column:
        out = VISITORS["document"](part)
        for kind, visitor in VISITORS.items():
            out = F.when(part["kind"] == kind, visitor(part)).otherwise(out)
        return out

    def append(so_far: Column, new: Column) -> Column:
        """Texts side by side can't form a control string that neither of them holds."""
        formed = so_far.endswith("<") & new.startswith("|")
        return F.concat(so_far, F.when(formed, "\\").otherwise(""), new)

    return F.aggregate(F.transform(F.coalesce(parts, F.lit([]).cast(PARTS_TYPE)), visit), F.lit(""), append)


def text_part(text: Column) -> Column:
    """A message that is only text."""
    part = F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")
    )
    return F.array(part).cast(PARTS_TYPE)


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of `messages` (conv_id, turn, role, parts).

    Returns conv_id, `formatted`, `turns` (where each turn and its text start in `formatted`,
    the text's length, and whether it counts for the loss), `attachments` (turn number, kind,
    reference, tokens) and `attachment_tokens`, their sum: each placeholder stands for that
    many tokens. Turns are ordered by `turn`, nulls last, ties by role and text. A null role
    is written as an empty one; a message without parts has an empty text.
    """
    written = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), flattened(F.col("parts")).alias("body"),
        F.filter(F.coalesce("parts", F.lit([]).cast(PARTS_TYPE)), lambda p: ~p["kind"].eqNullSafe("text")).alias("others"),
    ).withColumn("head", F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY)))
    written = written.withColumn("chars", F.length("head") + F.length("body") + F.lit(len(END) + 1))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "body")
    placed = written.withColumn("number", F.row_number().over(order)).withColumn(
        "start", F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars")
    )
    turn = F.struct(
        "number", F.concat("head", "body", F.lit(END + "\n")).alias("written"), "start",
        (F.col("start") + F.length("head")).alias("text_start"), F.length("body").alias("text_chars"),
        (F.col("role") == learned_role).alias("learned"), "others",
    )
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    attachments = F.flatten(F.transform("all", lambda t: F.transform(
        t["others"], lambda p: F.struct(t["number"].alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))
    )))
    return gathered.select(
        "conv_id",
        F.array_join(F.col("all.written"), "").alias("formatted"),
        F.transform("all", lambda t: F.struct(t["start"].alias("start"), t["text_start"].alias("text_start"), t["text_chars"].alias("text_chars"), t["learned"].alias("learned"))).alias("turns"),
        attachments.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))))


def _written(formatted: Column) -> Column:
    """What follows each turn's first control string."""
    return F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)


def read_turns(formatted: Column) -> Column:
    """The roles and texts that a formatted conversation holds, unescaped, in order."""
    return F.transform(_written(formatted), lambda t: F.struct(
        unescaped(F.substring_index(t, BODY, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(t, BODY, -1), END, 1)).alias("text"),
    ))


def learned_texts(formatted: Column, turns: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    text = F.zip_with(_written(formatted), turns, lambda w, t: F.when(
        t["learned"], unescaped(F.substring(w, (t["text_start"] - t["start"] - len(TURN) + 1).cast("int"), t["text_chars"]))
    ))
    return F.filter(text, lambda t: t.isNotNull())


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says and of what is learned from it."""
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(learned_texts(F.col("formatted"), F.col("turns")), "")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens",
    )
