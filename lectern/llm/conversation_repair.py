"""Repair the order of turns in conversations with the cheapest edits.

A sound conversation alternates between user and assistant, begins with the user
and ends with the assistant; a system turn may come first. Blank and repeated
turns have to go, and turns that break off in mid-sentence cost something to keep.

The edits are found by interval parsing with a weighted grammar. Its symbols name
the ways to get from one point of the pattern to another, so each rule joins two
neighbouring spans: from p to q, by way of r. The cell of a span holds for each
symbol the cheapest edits, and cells are joined bottom-up by length of span. As
every way can be cut anywhere, one cut of a span gives the same cells as all of
them do: a conversation of n turns needs n joins. Insertions are a grammar of
their own, whose closure is part of every cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Points of the pattern: before all turns, and after a system, user or assistant turn.
NEXT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant",
        ("assistant", "u"): "user"}
POINTS = ["start", "system", "user", "assistant"]
COMPLETE = ["start", "assistant"]
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5

WORDS = r"[^\x20\x09-\x0D]"
WHOLE = r"[.!?][\x20\x09-\x0D]*\z"

# A cell's entry: cost, edits, and the role that each edit gives (a space for none).
Entry = tuple[int, str, str]
Cell = dict[tuple[str, str], Entry]


class Repair(NamedTuple):
    """``summary`` has a row for each conversation, ``turns`` its turns after the repair."""

    summary: DataFrame
    turns: DataFrame


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans; of equally cheap edits, the first by letters."""
    out: Cell = {}
    for (p, r), a in left.items():
        for q in POINTS:
            b = right.get((r, q))
            if b:
                entry = (a[0] + b[0], a[1] + b[1], a[2] + b[2])
                out[p, q] = min(entry, out.get((p, q), entry))
    return out


@lru_cache(maxsize=1)
def insertions() -> Cell:
    """All that can be inserted between two turns, nothing included."""
    one = {(p, NEXT[p, role]): (COST[INSERT], INSERT, role) for p, role in NEXT if role in "ua"}
    cell: Cell = {(p, p): (0, "", "") for p in POINTS}
    while True:
        more = joined(cell, one)
        wider = {way: min(x for x in (cell.get(way), more.get(way)) if x) for way in cell | more}
        if wider == cell:
            return cell
        cell = wider


@lru_cache(maxsize=64)
def turn_cell(symbol: str) -> Cell:
    """The ways to treat one turn, and what may be inserted after it.

    ``symbol`` is "-" for a turn that must go, otherwise its role's initial if that
    is s, u or a, else "o"; a capital stands for a truncated turn.
    """
    cell: Cell = {(p, p): (COST[DELETE], DELETE, " ") for p in POINTS}
    if symbol != "-":
        broken = TRUNCATED * symbol.isupper()
        for (p, role), q in NEXT.items():
            ways = [(COST[KEEP] + broken, KEEP, " ")] if role == symbol.lower() else []
            ways += [(COST[REROLE] + broken, REROLE, role)] if role in "ua" else []
            for way in ways:
                cell[p, q] = min(way, cell.get((p, q), way))
    return joined(cell, insertions())


@lru_cache(maxsize=1 << 14)
def cheapest_edits(symbols: str) -> Entry:
    """Cost, edits and given roles for a conversation whose turns have these symbols."""
    cells = [insertions(), *map(turn_cell, symbols)]
    while len(cells) > 1:
        pairs = [joined(*cells[k:k + 2]) for k in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(cells) & ~1:]
    return min(cells[0]["start", end] for end in COMPLETE)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, edits and the edits of each turn; those of an insertion are its neighbour's."""
    for batch in batches:
        costs, edits, moves = [], [], []
        for symbols in batch.column(1).to_pylist():
            cost, letters, roles = cheapest_edits(symbols)
            by_turn, before = [], ""
            for letter, role in zip(letters, roles):
                if letter == INSERT:
                    before += letter + role
                else:
                    by_turn.append(before + letter + role)
                    before = ""
            if by_turn:
                by_turn[-1] += before
            costs.append(cost)
            edits.append(letters)
            moves.append(by_turn)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(costs, pa.int64()), pa.array(edits, pa.string()),
             pa.array(moves, pa.list_(pa.string()))], ["conv_id", "cost", "audit", "moves"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """Find faults in conversations and repair them.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``, null
    first, then by role and text. Null role or text counts as empty, and rows
    without conv_id are left out. ``conversations`` may list further conv_id,
    whose summary is that of a conversation without turns.

    Each turn has one fault at most: blank, duplicate (role and text seen earlier)
    or truncated (does not end in a full stop, question or exclamation mark).
    Summary: conv_id, gaps (missing numbers between the first and last turn),
    blank, duplicate, truncated, illegal (neighbours whose roles cannot follow
    each other), cost, and audit, the edits in order: (D)elete, (I)nsert, (K)eep
    and (R)erole. Turns: conv_id, place, step, role, text and edit, in the order of
    place and step; inserted turns are empty.

    Of a conversation, only one letter for each turn is brought together.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    seen = Window.partitionBy("conv_id", "role", "text_code").orderBy("place")
    initial = F.substring("role", 1, 1)
    placed = (rows.withColumn("place", F.row_number().over(order))
              .withColumn("pair", F.concat(F.lag(initial).over(order), initial))
              .withColumn("text_code", F.sha2(F.col("text").cast("binary"), 256)))
    fault = F.when(~F.col("text").rlike(WORDS), "blank") \
        .when(F.row_number().over(seen) > 1, "duplicate") \
        .when(~F.col("text").rlike(WHOLE), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    checked = placed.withColumn("fault", fault).withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), "-")
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))

    def faults(name: str):
        return F.count_if(F.col("fault") == name).alias(name)

    ordered = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = checked.groupBy("conv_id").agg(
        faults("blank"), faults("duplicate"), faults("truncated"),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(ordered, lambda s: s["symbol"]), "").alias("symbols"))
    gaps = rows.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"))
    types = dict(turns.select("conv_id").dtypes)
    edits = found.select("conv_id", "symbols").mapInArrow(
        _edits, f"conv_id {types['conv_id']}, cost long, audit string, moves array<string>")

    summary = gaps.join(found.drop("symbols"), "conv_id").join(edits.drop("moves"), "conv_id")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        summary = ids.join(summary, "conv_id", "full").fillna(0).fillna("")
    summary = summary.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    moved = checked.join(edits.select("conv_id", "moves"), "conv_id").select(
        "conv_id", "place", "role", "text", F.posexplode(F.expr("regexp_extract_all(moves[place - 1], '..', 0)"))
        .alias("step", "move"))
    edit, given = F.substring("move", 1, 1), F.substring("move", 2, 1)
    repaired = moved.where(edit != DELETE).select(
        "conv_id", "place", "step",
        F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text"), edit.alias("edit"))
    return Repair(summary, repaired)
