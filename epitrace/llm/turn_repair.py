"""Repair conversations whose turns don't alternate, at the least cost.

A sound conversation is an optional system turn, then pairs of user and assistant turns, or
nothing at all. Turns can be kept, given to another role, deleted or inserted. The cheapest
edits are a shortest path (Viterbi) through the turns, with four states: nothing yet, after
system, after user, after assistant.

A conversation may hold a large share of all turns, so it is cut into chunks that are
computed at the same time, each from a guessed vector of costs at its end. Chunks are run
again with the vector of the chunk that follows, until that vector differs from the one
used by a constant only: the best edits are then the same (rank convergence).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from .storage import stored

BLANKS = " \t\n\x0b\f\r"
INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The only role that can be put in after each state, and the state that it leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Where keeping a turn of some role leads; other roles can't be kept.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
Vector = tuple[int, ...]
_INTS = ArrayType(IntegerType())


def _with_insertions(costs: list[int]) -> Vector:
    """The least costs when turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


#: Costs after the last turn: only nothing, or an assistant turn, may come last.
AT_END = _with_insertions([0, 10**6, 10**6, 0])


def _choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn by letter: Delete, Keep, Rerole, with cost and next state.

    A symbol is the role's initial, in upper case for a truncated turn, or d for a turn that must go.
    """
    found = [("D", DELETE, state)]
    if symbol != "d":
        extra = TRUNCATED if symbol.isupper() else 0
        if (kept := KEPT.get(symbol.lower(), {}).get(state)) is not None:
            found.append(("K", extra, kept))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@lru_cache(maxsize=None)
def _before(after: Vector, symbol: str) -> tuple[int, Vector, tuple[tuple[str, int], ...]]:
    """Costs before a turn, given those after it: the least one, the rest relative to it, and
    for each state the first edits in ASCII order among the cheapest, with the state they lead to.

    Relative costs take few values, so nearly every call is answered from memory.
    """
    costs = _with_insertions([min(cost + after[to] for _, cost, to in _choices(symbol, state)) for state in range(4)])
    moves = []
    for state in range(4):
        edits, at = "", state
        while True:
            options = [*_choices(symbol, at), ("I", INSERT, NEXT[at])]
            letter, to = min((x, to) for x, cost, to in options if cost + (costs if x == "I" else after)[to] == costs[at])
            edits += letter + {"R": "ua"[to == ASSISTANT], "I": "ua"[to == ASSISTANT]}.get(letter, "-")
            at = to
            if letter != "I":
                break
        moves.append((edits, at))
    least = min(costs)
    return least, tuple(c - least for c in costs), tuple(moves)


def _moves(symbols: str, end: Vector) -> tuple[Vector, list[tuple[tuple[str, int], ...]]]:
    """Relative costs before a chunk and the best edits of each of its turns."""
    moves, vector = [], tuple(end)
    for symbol in reversed(symbols):
        _, vector, best = _before(vector, symbol)
        moves.append(best)
    return vector, moves[::-1]


@F.pandas_udf(StructType().add("start", _INTS).add("leads_to", _INTS))
def run_chunk(symbols: pd.Series, end: pd.Series) -> pd.DataFrame:
    """Relative costs before each chunk, and the state that each state at its start leads to."""
    rows = []
    for text, vector in zip(symbols, end, strict=True):
        start, moves = _moves(text, vector)
        states = list(range(4))
        for best in moves:
            states = [best[state][1] for state in states]
        rows.append((list(start), states))
    return pd.DataFrame(rows, columns=["start", "leads_to"])


@F.pandas_udf(ArrayType(StringType()))
def chunk_edits(symbols: pd.Series, end: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    """Edits of every turn of a chunk that is entered in `state`."""
    rows = []
    for text, vector, at, closes in zip(symbols, end, state, last, strict=True):
        edits = []
        for best in _moves(text, vector)[1]:
            letters, at = best[at]
            edits.append(letters)
        while closes and at not in (START, ASSISTANT):
            at = NEXT[at]
            edits[-1] += "I" + "ua"[at == ASSISTANT]
        rows.append(edits)
    return pd.Series(rows, dtype=object)


@F.pandas_udf(_INTS)
def entry_states(leads_to: pd.Series) -> pd.Series:
    """The state in which each chunk of a conversation is entered."""
    rows = []
    for chunks in leads_to:
        states = [START]
        for chunk in chunks[:-1]:
            states.append(int(chunk[states[-1]]))
        rows.append(states)
    return pd.Series(rows, dtype=object)


def in_order(rows: DataFrame) -> DataFrame:
    """The turns of all conversations with `position`, which numbers them in order.

    Sorted by turn (null first), role and text. The range of each task can begin and end
    within a conversation, even among equal rows.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    order = ["conv_id", "turn", "role", "text", "tie"]
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"), F.rand(0).alias("tie"))
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.drop("tie").withColumn("position", F.monotonically_increasing_id()), "turns")


def with_faults(turns: DataFrame) -> DataFrame:
    """Add `fault`: blank, duplicate (role and text came before), truncated, or null."""
    key = [F.col("conv_id"), F.col("role"), F.sha2(F.col("text").cast("binary"), 256)]
    first = turns.groupBy(*key).agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    said = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (
        F.when(said == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return turns.join(first, "position", "left").withColumn("fault", fault).drop("first")


def _relative(vector: Column) -> Column:
    return F.transform(vector, lambda cost: cost - F.array_min(vector))


def _converged(chunks: DataFrame) -> DataFrame:
    """Chunks with the true relative costs at their end, and where they lead from each state."""
    order = Window.partitionBy("conv_id").orderBy("chunk")
    at_end = F.lit(list(AT_END)).cast("array<int>")
    chunks = chunks.withColumn("last", F.lead("chunk").over(order).isNull())
    chunks = chunks.withColumn("end", F.when(F.col("last"), at_end).otherwise(F.lit([0] * 4).cast("array<int>")))
    while True:
        done = stored(chunks.withColumn("run", run_chunk("symbols", "end")), "chunks")
        known = done.withColumn("true_end", F.when(F.col("last"), F.col("end")).otherwise(F.lead("run.start").over(order)))
        if known.where(_relative(F.col("true_end")) != _relative(F.col("end"))).isEmpty():
            return done
        chunks = known.drop("end", "run").withColumnRenamed("true_end", "end")


def plan_edits(rows: DataFrame, chunk_bits: int = 12) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row for each given turn.

    Takes conv_id, turn, role and text. Keeping a turn costs 0, giving it to the user or the
    assistant 1, deleting it 2, inserting an empty one 5; a truncated turn that stays adds 5,
    and blank and duplicate turns must go. Returns conv_id, position, turn, role, text, fault
    and edits: pairs of a letter (Keep, Rerole, Delete, Insert) and the new role's initial or
    "-". Among equally cheap edits the letters come first in ASCII order. Null role or text
    counts as one space. Repeated rows are turns of their own. Other columns are left out.
    An empty table gives an empty result. A chunk holds up to 2**chunk_bits turns.
    """
    turns = stored(with_faults(in_order(rows)), "faults")
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    turn = F.sort_array(F.collect_list(F.struct("position", symbol.alias("symbol"))))
    chunks = turns.groupBy("conv_id", F.shiftright("position", chunk_bits).alias("chunk")).agg(turn.alias("turns"))
    chunks = _converged(chunks.select("conv_id", "chunk", "turns.position", F.array_join("turns.symbol", "").alias("symbols")))

    by_chunk = F.sort_array(F.collect_list(F.struct("chunk", "run.leads_to")))
    paths = chunks.groupBy("conv_id").agg(by_chunk.alias("path"))
    entered = paths.select(F.explode(F.arrays_zip(F.col("path.chunk").alias("chunk"), entry_states("path.leads_to").alias("state"))).alias("at"), "conv_id")
    entered = entered.select(F.col("conv_id").alias("of"), "at.*").withColumnRenamed("chunk", "number")
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("number"))
    edits = chunks.join(entered, same).select("position", chunk_edits("symbols", "end", "state", "last").alias("edits"))
    edits = edits.select(F.explode(F.arrays_zip("position", "edits")).alias("turn")).select("turn.*")
    return turns.join(edits, "position")


def repaired_turns(edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, turn (numbered from 0), role, text."""
    each = edits.select("conv_id", "position", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"))).alias("at", "edit"))
    new = {"u": "user", "a": "assistant"}
    given = F.substring("edit", 2, 1)
    role = F.when(given == "u", new["u"]).when(given == "a", new["a"]).otherwise(F.col("role"))
    text = F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("position", "at")) - 1
    return each.where(~F.col("edit").startswith("D")).select("conv_id", number.alias("turn"), role.alias("role"), text.alias("text"))


class _Report:
    """What is said of one conversation, gathered turn by turn."""

    FIELDS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = None
        self.turns = self.illegal = self.cost = 0
        self.initial, self.audit, self.digest, self.empty = None, [], hashlib.sha256(), True

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        for letter, given in zip(edits[::2], edits[1::2], strict=True):
            self.audit.append(letter)
            self.cost += {"I": INSERT, "D": DELETE, "R": REROLE, "K": 0}[letter]
            if letter == "D":
                continue
            if letter != "I" and fault == "truncated":
                self.cost += TRUNCATED
            said = f"{ {'u': 'user', 'a': 'assistant'}.get(given, role) }:{'' if letter == 'I' else text}"
            self.digest.update(("" if self.empty else "\n").encode() + said.encode())
            self.empty = False

    def row(self) -> list:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.turns
        return [gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()]


def report(edits: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers, faults, illegal neighbours, the
    cost and letters of its edits, and the SHA-256 of the repaired "role:text" lines.

    Turns pass one by one, so a long conversation needs no more memory than its letters.
    """
    names = [f.split()[0] for f in _Report.FIELDS.split(", ")]
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, conversation = None, [], None
        for batch in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conversation is None or conv_id != current:
                    if conversation is not None:
                        rows.append([current, *conversation.row()])
                    current, conversation = conv_id, _Report()
                conversation.add(*turn)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
            rows = []
        if conversation is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [current, *conversation.row()], strict=True))], schema)

    turns = edits.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return turns.select("conv_id", "turn", "role", "text", "fault", "edits").mapInArrow(read, f"conv_id long, {_Report.FIELDS}")
