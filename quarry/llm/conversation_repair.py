"""Cheapest repairs of damaged conversations, so that user and assistant take turns again.

A repaired conversation is an optional system turn and then pairs of a user and an assistant turn, or
nothing. Blank and repeated turns are deleted; every other turn is kept, given another role or
deleted, and empty turns are inserted where one is missing. The cheapest edits follow from the costs
still to come after each turn, computed backwards. Long conversations are cut into chunks that work at
the same time: a chunk starts from assumed costs behind it and is computed again with those its
successor found until they differ by a constant only, which doesn't change what is cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from quarry.llm.tables import stored

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: What came last: nothing, a system, a user or an assistant turn. A chat may end after 0 and 3.
STATES = range(4)
#: The state after the only role that may be inserted or given: a user turn, or an assistant's after one.
NEXT = (2, 2, 3, 2)
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
#: Costs still to come at the end of a conversation.
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLES = {2: "user", 3: "assistant"}
#: Turns of a chunk at most, as a power of two.
CHUNK_BITS = 16
SPACE = r"\x20\x09-\x0D"
ORDER = ("turn", "role", "head", "row")


@lru_cache(maxsize=1 << 16)
def costs_before(after: tuple[int, ...], kind: str) -> tuple[int, ...]:
    """The costs still to come in every state before a turn, from those after it.

    ``kind`` is the first letter of the role, ``-`` for one that can't be kept; upper case if the
    turn is truncated.
    """
    role, broken = kind.lower(), TRUNCATED * kind.isupper()
    costs = []
    for state in STATES:
        ways = [DELETE + after[state], REROLE + broken + after[NEXT[state]]]
        if (role, state) in KEPT:
            ways.append(broken + after[KEPT[role, state]])
        costs.append(min(ways))
    for _ in STATES:
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in STATES]
    return tuple(costs)


def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs without the constant that all states share."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(after: tuple[int, ...], kind: str, state: int) -> tuple[str, int]:
    """The edits at a turn, least in byte order among the cheapest, and the state after it.

    Inserted turns are ``I`` and come first; then the turn is deleted, kept or given another role.
    """
    before, role, broken = costs_before(after, kind), kind.lower(), TRUNCATED * kind.isupper()
    edits = ""
    while True:
        if DELETE + after[state] == before[state]:
            return edits + "D", state
        if INSERT + before[NEXT[state]] == before[state]:
            edits, state = edits + "I", NEXT[state]
            continue
        kept = KEPT.get((role, state))
        if kept is not None and broken + after[kept] == before[state]:
            return edits + "K", kept
        return edits + "R", NEXT[state]


def costs_behind(kinds: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The relative costs before every turn of a chunk and, last, those behind it."""
    found = [tuple(end)]
    for kind in reversed(kinds):
        found.append(relative(costs_before(found[-1], kind)))
    return found[::-1]


def edits_from(kinds: str, end: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits at every turn of a chunk entered in ``state``, and the state behind it."""
    edits = []
    for kind, after in zip(kinds, costs_behind(kinds, end)[1:]):
        letters, state = cheapest_edits(after, kind, state)
        edits.append(letters)
    return edits, state


@F.arrow_udf(ArrayType(IntegerType()))
def _costs_at_start(kinds: pa.Array, end: pa.Array) -> pa.Array:
    rows = zip(kinds.to_pylist(), end.to_pylist())
    return pa.array([costs_behind(k, tuple(e))[0] for k, e in rows], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(IntegerType()))
def _exits(kinds: pa.Array, end: pa.Array) -> pa.Array:
    """The state behind a chunk for every state before it."""
    rows = zip(kinds.to_pylist(), end.to_pylist())
    return pa.array([[edits_from(k, tuple(e), s)[1] for s in STATES] for k, e in rows], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(StringType()))
def _edits(kinds: pa.Array, end: pa.Array, state: pa.Array) -> pa.Array:
    rows = zip(kinds.to_pylist(), end.to_pylist(), state.to_pylist())
    return pa.array([edits_from(k, tuple(e), s)[0] for k, e, s in rows], pa.list_(pa.string()))


def with_faults(turns: DataFrame) -> DataFrame:
    """Stored turns with ``row``, ``head`` (both order equal turns), ``role`` and ``text`` filled and ``fault``.

    A turn's first fault counts: ``blank``, ``duplicate`` (an earlier turn of the conversation has the
    same role and text) or ``truncated`` (it doesn't end like a sentence); null if it has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    filled = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        text.alias("text"), F.left(text, F.lit(64)).alias("head"), F.monotonically_increasing_id().alias("row"),
    )
    filled = stored(filled, "turns")
    content = F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))
    narrow = filled.select(
        "conv_id", *ORDER, content.alias("content"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(f"[.!?][{SPACE}]*\\z")).alias("broken"),
    )
    place = F.struct(*ORDER)  # nulls come first
    first = narrow.groupBy("conv_id", "content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = F.coalesce(place > F.col("first"), F.lit(False))
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("broken"), "truncated")
    faults = narrow.join(first.drop("n"), ["conv_id", "content"], "left").select("row", fault.alias("fault"))
    return stored(filled.join(faults, "row"), "turn-faults")


def chunked(turns: DataFrame, bits: int = CHUNK_BITS) -> DataFrame:
    """``conv_id, chunk, kinds, rows``: the turns that need not be deleted, in order, in bounded chunks.

    Turns are sorted by range, so those of a very long conversation are dealt over many tasks.
    """
    role = F.lower(F.left("role", F.lit(1)))
    kind = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), role).otherwise("-")
    # An upper-case letter marks a truncated turn; ``X`` is one whose role can't be kept.
    kind = F.when(F.col("fault") == "truncated", F.when(kind == "-", "X").otherwise(F.upper(kind))).otherwise(kind)
    live = turns.where("fault is null or fault = 'truncated'").select("conv_id", *ORDER, kind.alias("kind"))
    ordered = live.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    ordered = stored(ordered.select("conv_id", "row", "kind", F.monotonically_increasing_id().alias("place")), "turn-order")
    chunk = F.shiftright("place", bits).alias("chunk")
    gathered = F.sort_array(F.collect_list(F.struct("place", "kind", "row"))).alias("turns")
    return ordered.groupBy("conv_id", chunk).agg(gathered).select(
        "conv_id", "chunk", F.array_join("turns.kind", "").alias("kinds"), F.col("turns.row").alias("rows")
    )


def cheapest_by_turn(chunks: DataFrame) -> DataFrame:
    """``row, edits`` of every turn in the chunks."""
    at_end = F.array(*map(F.lit, AT_END))
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = chunks.withColumn("end", at_end).withColumn("start", _costs_at_start("kinds", "end"))
    while True:
        chunks = stored(chunks, "turn-costs")
        behind = F.coalesce(F.lead("start").over(in_order), at_end)
        checked = chunks.withColumn("behind", behind)
        wrong = checked.where("behind <> end").withColumn("end", F.col("behind")).drop("behind", "start")
        if wrong.isEmpty():
            break
        again = wrong.withColumn("start", _costs_at_start("kinds", "end"))
        chunks = checked.where("behind = end").drop("behind").unionByName(again)
    exits = chunks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("chunk", _exits("kinds", "end").alias("exits")))).alias("exits")
    )
    begin = F.struct(F.lit(0).alias("state"), F.array().cast("array<struct<chunk:bigint,state:int>>").alias("entered"))
    states = F.aggregate(
        "exits",
        begin,
        lambda at, one: F.struct(
            F.get(one["exits"], at["state"]).alias("state"),
            F.concat(at["entered"], F.array(F.struct(one["chunk"].alias("chunk"), at["state"].alias("state")))).alias("entered"),
        ),
    )
    entered = exits.select("conv_id", F.explode(states["entered"]).alias("e")).select("conv_id", "e.*")
    traced = chunks.join(entered, ["conv_id", "chunk"]).select("rows", _edits("kinds", "end", "state").alias("edits"))
    return traced.select(F.explode(F.arrays_zip("rows", "edits")).alias("t")).select(F.col("t.rows").alias("row"), "t.edits")


def edited_turns(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Every turn with its ``fault`` and the cheapest ``edits`` at it: ``K``, ``R`` or ``D`` after any ``I``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in order of ``turn``, nulls first,
    equal ones in order of role and text. Null roles and texts count as one space. Costs are those at the
    top of this module; ties go to the least edits in byte order. What has to be inserted at the end
    follows from the last turn's role. Repeated rows are duplicates of the first; an empty table gives
    no rows; other columns are ignored.
    """
    faults = with_faults(turns)
    edits = cheapest_by_turn(chunked(faults, chunk_bits))
    return faults.join(edits, "row", "left").withColumn("edits", F.coalesce("edits", F.lit("D")))


class _Report:
    """Counts, edits and repaired text of one conversation, read turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.n_turns, self.last_turn = conv_id, [], 0, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.state = 0
        self.role, self.audit, self.text, self.empty = None, [], hashlib.sha256(), True

    def write(self, role: str, text: str) -> None:
        self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def insert(self) -> None:
        self.state = NEXT[self.state]
        self.cost += INSERT
        self.audit.append("I")
        self.write(ROLES[self.state], "")

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns = [self.turns[0] if self.turns else turn, turn]
            self.n_turns, self.last_turn = self.n_turns + 1, turn
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if fault:
            self.faults[fault] += 1
        for edit in edits[:-1]:
            self.insert()
        self.audit.append(edits[-1])
        if edits[-1] == "D":
            self.cost += DELETE
            return
        self.cost += TRUNCATED * (fault == "truncated")
        if edits[-1] == "R":
            self.cost += REROLE
            self.state = NEXT[self.state]
            role = ROLES[self.state]
        else:
            self.state = KEPT[role[:1], self.state]
        self.write(role, text)

    def row(self) -> tuple:
        while self.state in (1, 2):
            self.insert()
        gaps = self.turns[-1] - self.turns[0] + 1 - self.n_turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired_sha256 string"
)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(field.split() for field in REPORT.split(",")))
    types = [pa.string() if kind == "string" else pa.int64() for kind in kinds]

    def batch(reports: list[_Report]) -> pa.RecordBatch:
        columns = zip(*(report.row() for report in reports))
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))

    current = None
    for rows in batches:
        done = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in rows.columns)):
            if current is None or current.conv_id != conv_id:
                done += [current] if current else []
                current = _Report(conv_id)
            current.add(*turn)
        if done:
            yield batch(done)
    if current:
        yield batch([current])


def repair_reports(edited: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text of each conversation of ``edited_turns``.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose
    roles can't follow each other. A conversation streams through its task turn by turn.
    """
    ordered = edited.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return ordered.select("conv_id", "turn", "role", "text", "fault", "edits").mapInArrow(_reports, REPORT)
