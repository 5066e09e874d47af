"""Repaired conversations against a plain search for the cheapest edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from tidemark.llm import conversations

TURNS = "conv_id LONG, turn LONG, role STRING, text STRING, piece INT, audit STRING"


def repaired(turns):
    """Cost, letters and lines of the cheapest edits, by the best way to each state after each turn."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    fits = lambda state: "a" if state == "u" else "u"
    names = {"u": "user", "a": "assistant"}

    def inserted(best):
        """Every best way, alone and with one or two turns inserted after it."""
        for state, way in best.items():
            yield state, way
            for _ in range(2):
                state = fits(state)
                way = (way[0] + 2, way[1] + "I", [*way[2], f"{names[state]}:"])
                yield state, way

    best, seen = {"": (0, "", [])}, set()
    for role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        gone = not end or (role, text) in seen
        seen.add((role, text))
        ways = []
        for state, (cost, letters, lines) in inserted(best):
            ways.append((state, (cost + 3, letters + "D", lines)))
            if not gone:
                more = end[-1] not in ".!?"
                if (state, role[:1]) in after:
                    ways.append((after[state, role[:1]], (cost + more, letters + "K", [*lines, f"{role}:{text}"])))
                ways.append((fits(state), (cost + 2 + more, letters + "R", [*lines, f"{names[fits(state)]}:{text}"])))
        best = {}
        for state, way in ways:
            best[state] = min(best.get(state, way), way)
    return min(way for state, way in inserted(best) if state in ("", "a"))


def expected(rows):
    out = {}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or " ", r[3] or " "))
    for conv, turns in groupby(ordered, lambda r: r[0]):
        turns = [(t, role if role is not None else " ", text if text is not None else " ") for _, t, role, text in turns]
        counts, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set()
        for _, role, text in turns:
            end = re.sub(r"[\x20\x09-\x0D]+$", "", text)
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
            if fault:
                counts[fault] += 1
            seen.add((role, text))
        numbers = {t for t, _, _ in turns if t is not None}
        roles = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, letters, lines = repaired([t[1:] for t in turns])
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv] = (gaps, *counts.values(), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up turns with missing, repeated, blank and cut-off ones, odd roles, nulls, and one long conversation."""
    draw = random.Random(8)
    out = []
    for conv in [*range(150), *[150] * 8, None]:
        for turn in range(draw.randint(1, 9)):
            turn = turn + 10 * len(out) if conv == 150 else draw.choice([turn, turn, turn + 2, None])
            text = draw.choice(["Yes.", "No!", "Why? ", "cut off", "", " \n", None, f"Long {'x' * 70} {turn}.", f"Number {draw.random()}."])
            out.append((conv, turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), text))
    return out + out[:5]


def found(frame):
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return {r["conv_id"]: tuple(r[n] for n in names) for r in frame.collect()}


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)


@pytest.mark.parametrize("batch", [10_000, 100, 3, 1])
def test_repairs_equal_the_cheapest_edits(spark, rows, batch):
    """Small Arrow batches cut conversations into stretches that are solved apart."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert found(conversations.repair_conversations(frame(spark, rows))) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_turns(spark):
    assert conversations.repair_conversations(frame(spark, [])).count() == 0


def test_a_sound_conversation_is_kept(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hello!")]
    text = "system:Be brief.\nuser:Hello there.\nassistant:Hello!"
    assert found(conversations.repair_conversations(frame(spark, rows))) == {1: (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(text.encode()).hexdigest())}
