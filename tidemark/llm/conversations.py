"""Repair of conversations whose turns don't alternate.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn. The cheapest edits that make a conversation sound are found by divide and conquer:
the costs of reaching each of four states by the middle, and of going on from there to the
end, show where the best way crosses the middle; both halves are then solved alike.
Only vectors of four costs are kept, never a table over all turns.

The same steps work on turns and on whole stretches of turns. So a conversation that is
too long for one task is cut into stretches, whose costs between states are all that
has to meet in one place.

A letter stands for each edit: K keeps a turn, R gives it the other role, D deletes it,
and I inserts an empty one. Of equally cheap edits, those whose letters come first in
the alphabet are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored, texts_of

SPACES = " \t\n\v\f\r"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn, by its role's first letter.
_AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Cost of the turns to insert at the end, by the last state.
ENDINGS = {START: 0, ASSISTANT: 0, USER: INSERT, SYSTEM: 2 * INSERT}

#: What a step costs: from each state, the states it can lead to, each with its cost and
#: the place of its letters among those that start in the same state.
Step = Mapping[int, Mapping[int, tuple[int, int]]]

_PIECE = "conv_id {id}, piece long, whole boolean, turns array<struct<turn:{turn},role:string,text:string>>"
_FIXED = (
    "first {turn}, last {turn}, start string, end string, turns long, blank long, duplicate long, truncated long, "
    "illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
)
_RESULT = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _inserted(state: int) -> tuple[int, str]:
    """The state after an inserted turn, and its role's first letter: the only one that fits."""
    letter = "a" if state == USER else "u"
    return _AFTER[state][letter], letter


@cache
def edits(code: str) -> dict[int, dict[int, tuple[int, str]]]:
    """The cheapest edits of one turn between two states, turns inserted before it included.

    ``code`` is the role's first letter, then ``.`` for a sound turn and ``~`` for a
    truncated one; ``-`` is a turn that must go.
    """
    found: dict[int, dict[int, tuple[int, str]]] = {}
    for start in _AFTER:
        ways: list[tuple[int, int, str]] = []
        state = start
        for n in range(3):  # a third inserted turn leads back to where the first did
            letters, cost = "I" * n, INSERT * n
            ways.append((state, cost + DELETE, letters + "D"))
            if code != "-":
                cost += TRUNCATED * (code[-1] == "~")
                if code[0] in _AFTER[state]:
                    ways.append((_AFTER[state][code[0]], cost, letters + "K"))
                ways.append((_inserted(state)[0], cost + REROLE, letters + "R"))
            state = _inserted(state)[0]
        found[start] = {end: min(w[1:] for w in ways if w[0] == end) for end in {w[0] for w in ways}}
    return found


@cache
def turn_step(code: str) -> Step:
    """One turn as a step."""
    ranked = {s: sorted(letters for _, letters in ways.values()) for s, ways in edits(code).items()}
    return {s: {t: (cost, ranked[s].index(letters)) for t, (cost, letters) in ways.items()} for s, ways in edits(code).items()}


def forward(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state after the steps, the least cost and the place of its letters among the states'."""
    reached = {start: (0, 0)}
    for step in steps:
        ways: dict[int, tuple[int, int, int]] = {}
        for state, (cost, rank) in reached.items():
            for end, (more, order) in step[state].items():
                way = (cost + more, rank, order)
                if end not in ways or way < ways[end]:
                    ways[end] = way
        ranks = sorted(way[1:] for way in ways.values())
        reached = {end: (way[0], ranks.index(way[1:])) for end, way in ways.items()}
    return reached


def backward(steps: Sequence[Step], ends: Mapping[int, int]) -> dict[int, int]:
    """For each state before the steps, the least cost from there on; ``ends`` has what follows them."""
    left = dict(ends)
    for step in reversed(steps):
        costs = {s: [more + left[t] for t, (more, _) in ways.items() if t in left] for s, ways in step.items()}
        left = {s: min(found) for s, found in costs.items() if found}
    return left


def crossings(steps: Sequence[Step], start: int, ends: Mapping[int, int]) -> list[int]:
    """The state after each step on the cheapest way, the one whose letters come first."""
    if not steps:
        return []
    middle = (len(steps) + 1) // 2
    reached, left = forward(steps[:middle], start), backward(steps[middle:], ends)
    at = min((reached[s][0] + left[s], reached[s][1], s) for s in reached if s in left)[2]
    if len(steps) == 1:
        return [at]
    return crossings(steps[:middle], start, {at: 0}) + crossings(steps[middle:], at, ends)


def _ways(codes: Sequence[str], start: int, ends: Mapping[int, int]) -> tuple[int, list[str]]:
    """Cost and letters for each turn; the last entry has the turns inserted at the end."""
    states = crossings([turn_step(c) for c in codes], start, ends)
    cost, letters = 0, []
    for code, before, after in zip(codes, [start, *states], states):
        more, edit = edits(code)[before][after]
        cost += more
        letters.append(edit)
    last = states[-1] if states else start
    return cost + ends[last], [*letters, "I" * (ends[last] // INSERT)]


@lru_cache(1 << 16)
def _short_ways(codes: tuple[str, ...], start: int, ends: tuple[tuple[int, int], ...]) -> tuple[int, list[str]]:
    return _ways(codes, start, dict(ends))


def _faults(turns: list[dict], seen: set[bytes]) -> list[str]:
    """Each turn's first fault: ``blank``, ``duplicate``, ``truncated`` or none."""
    found = []
    for turn in turns:
        text = turn["text"].rstrip(SPACES)
        same = _digest(turn["role"], turn["text"])
        found.append("blank" if not text else "duplicate" if same in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(same)
    return found


def _digest(role: str, text: str) -> bytes:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode(), usedforsecurity=False).digest()


def _codes(turns: list[dict], faults: list[str]) -> tuple[str, ...]:
    letter = lambda role: role[0] if role[:1] in ("s", "u", "a") else " "
    return tuple("-" if f in ("blank", "duplicate") else letter(t["role"]) + ("~" if f else ".") for t, f in zip(turns, faults))


def _repair(turns: list[dict], seen: set[bytes], start: int, ends: Mapping[int, int]) -> dict:
    """One stretch of a conversation repaired between two states."""
    faults = _faults(turns, seen)
    codes = _codes(turns, faults)
    cost, letters = (_short_ways(codes, start, tuple(ends.items())) if len(codes) <= 16 else _ways(codes, start, ends))
    repaired, state = [], start
    for turn, edit in zip([*turns, None], letters):
        for letter in edit:
            if letter == "D":
                continue
            if letter == "K":
                state = _AFTER[state][turn["role"][0]]
                repaired.append({"role": turn["role"], "text": turn["text"]})
            else:
                state, role = _inserted(state)
                repaired.append({"role": "assistant" if role == "a" else "user", "text": turn["text"] if letter == "R" else ""})
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    roles = [t["role"][:1] for t in turns]
    return {
        "first": numbers[0] if numbers else None,
        "last": numbers[-1] if numbers else None,
        "start": roles[0],
        "end": roles[-1],
        "turns": len(set(numbers)),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": "".join(letters),
        "repaired": repaired,
    }


class _Merged:
    """One conversation put together from its repaired stretches in order."""

    def __init__(self, conv_id: object) -> None:
        self.counts = {"conv_id": conv_id, "gaps": 0, **dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)}
        self.digest, self.audit, self.first, self.last, self.end, self.begun = hashlib.sha256(), [], None, None, None, False

    def add(self, part: dict) -> None:
        for name in ("blank", "duplicate", "truncated", "illegal", "cost"):
            self.counts[name] += part[name]
        self.counts["illegal"] += self.end is not None and self.end + part["start"] not in ("su", "ua", "au")
        self.end = part["end"]
        if part["first"] is not None:
            self.counts["gaps"] -= part["turns"] - (part["first"] == self.last)
            self.first = part["first"] if self.first is None else self.first
            self.last = part["last"]
        self.audit.append(part["audit"])
        for turn in part["repaired"]:
            self.digest.update(("\n" * self.begun + f"{turn['role']}:{turn['text']}").encode())
            self.begun = True

    def row(self) -> dict:
        gaps = self.counts["gaps"] + (0 if self.first is None else self.last - self.first + 1)
        return self.counts | {"gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group sorted turns into one row a conversation; those at the edge of a batch may go on beyond it."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        here, before = ids[1:], ids[:-1]
        same = pc.or_(pc.fill_null(pc.equal(here, before), False), pc.and_(pc.is_null(here), pc.is_null(before)))
        starts = np.concatenate([[0], np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1]).astype(np.int32)
        whole = np.ones(len(starts), bool)
        whole[[0, -1]] = False
        turns = pa.StructArray.from_arrays([batch.column(n) for n in ("turn", "role", "text")], ["turn", "role", "text"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows).astype(np.int32)), turns)
        numbers = pa.array(np.arange(number, number + len(starts)))
        number += len(starts)
        columns = [ids.take(pa.array(starts)), numbers, pa.array(whole), lists]
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema.names)


def _rows(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield from batch.slice(at, size).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, nulls first, then by role and text (by a
    hash beyond the text's first 64 characters). A null role or text is one space. A turn's
    first fault counts: ``blank`` (only white space), ``duplicate`` (role and text occur
    earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end).

    Returns a row for every ``conv_id``, a null one included: ``gaps`` (missing turn numbers),
    the number of each fault, ``illegal`` (neighbours whose roles may not follow each other),
    the ``cost`` and letters (``audit``) of the edits, and the SHA-256 of the repaired
    ``role:text`` lines. Blank and duplicate turns are always deleted, at a cost of 3;
    a new role or an inserted turn costs 2, and keeping a truncated turn 1. Repeated rows are
    duplicates; an empty table gives no rows.
    """
    kinds = {"id": turns.schema["conv_id"].dataType.simpleString(), "turn": turns.schema["turn"].dataType.simpleString()}
    piece, fixed, result = (_arrow(s.format(**kinds)) for s in (_PIECE, "conv_id {id}, piece long, " + _FIXED, _RESULT))
    text_or_space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    order = ["conv_id", "turn", "role", "beginning", "hash", "copy"]
    keyed = texts_of(turns, "conv_id", "turn", "role").select("conv_id", "turn", text_or_space("role"), text_or_space("text"))
    keyed = keyed.withColumns({"beginning": F.substring("text", 1, 64), "hash": F.xxhash64("text"), "copy": F.monotonically_increasing_id()})
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text")
    pieces = stored(ordered.mapInArrow(lambda b: _cut(b, piece), _PIECE.format(**kinds)), "conversations")

    def at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for row in _rows(batches):
                merged = _Merged(row["conv_id"])
                merged.add(_repair(row["turns"], set(), START, ENDINGS))
                yield merged.row()

        return _batches(rows(), result)

    whole = pieces.filter("whole").mapInArrow(at_once, _RESULT.format(**kinds))

    # Stretches of conversations that may go on elsewhere: which turns were seen in earlier ones?
    edge = pieces.filter("NOT whole").select("conv_id", "piece", "turns")
    same = F.md5(F.concat(F.char_length("turn.role").cast("string"), F.lit(":"), "turn.role", "turn.text"))
    met = edge.select("conv_id", "piece", F.explode("turns").alias("turn")).select("conv_id", "piece", same.alias("same")).distinct()
    earlier = met.withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("piece"))).filter("nth > 1")
    known = earlier.groupBy("piece").agg(F.collect_list("same").alias("known"))
    edge = stored(edge.join(known, "piece", "left").select("conv_id", "piece", "turns", "known"), "conversation_stretches")

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches, 1):
            codes = _codes(row["turns"], _faults(row["turns"], set(map(bytes.fromhex, row["known"] or []))))
            steps = [turn_step(c) for c in codes]
            ways = [(s, t, *way) for s in _AFTER for t, way in forward(steps, s).items()]
            columns = [pa.array([row["conv_id"]], result.field("conv_id").type), pa.array([row["piece"]]), pa.array([[n for way in ways for n in way]])]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "ways"])

    def states(stretches: pd.DataFrame) -> pd.DataFrame:
        stretches = stretches.sort_values("piece")
        steps = []
        for ways in stretches["ways"]:
            step: dict[int, dict[int, tuple[int, int]]] = {s: {} for s in _AFTER}
            for s, t, cost, rank in np.reshape(ways, (-1, 4)).tolist():
                step[s][t] = (cost, rank)
            steps.append(step)
        after = crossings(steps, START, ENDINGS)
        return pd.DataFrame({"piece": stretches["piece"], "start": [START, *after[:-1]], "end": after, "final": [False] * (len(after) - 1) + [True]})

    steps = edge.mapInArrow(costs, f"conv_id {kinds['id']}, piece long, ways array<long>")
    plan = steps.groupBy("conv_id").applyInPandas(states, "piece long, start int, end int, final boolean")

    def in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches, 1):
            ends = {row["end"]: ENDINGS[row["end"]] if row["final"] else 0}
            part = _repair(row["turns"], set(map(bytes.fromhex, row["known"] or [])), row["start"], ends)
            yield pa.RecordBatch.from_pylist([{"conv_id": row["conv_id"], "piece": row["piece"], **part}], fixed)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            merged = None
            for part in _rows(batches, 1):
                if merged is None or merged.counts["conv_id"] != part["conv_id"]:
                    if merged:
                        yield merged.row()
                    merged = _Merged(part["conv_id"])
                merged.add(part)
            if merged:
                yield merged.row()

        return _batches(rows(), result)

    parts = edge.join(plan, "piece").mapInArrow(in_part, ("conv_id {id}, piece long, " + _FIXED).format(**kinds))
    long = parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(together, _RESULT.format(**kinds))
    return whole.unionByName(long)
