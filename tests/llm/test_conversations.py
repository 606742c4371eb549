"""Repair of conversations against every possible repair, on small dialogues made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from orchard.llm import conversations

GOOD = re.compile(r"(s?(ua)+)?")


def faults(rows: list[tuple]) -> list[int]:
    found = []
    for i, (role, text) in enumerate(rows):
        end = text.rstrip(conversations.SPACE)[-1:]
        found.append(1 if not end else 2 if (role, text) in rows[:i] else 3 if end not in ".!?" else 0)
    return found


def every_repair(rows: list[tuple], most_inserts: int) -> tuple[int, str, str]:
    """The best of all sequences of edits with at most ``most_inserts`` new turns."""
    marks, best = faults(rows), None

    def extend(i: int, cost: int, audit: str, turns: tuple, inserts: int) -> None:
        nonlocal best
        if i == len(rows) and GOOD.fullmatch("".join(r[:1] or "?" for r, _ in turns)):
            found = (cost, audit, "\n".join(f"{r}:{t}" for r, t in turns))
            best = min(best or found, found)
        if inserts:
            for role in ("user", "assistant"):
                extend(i, cost + 2, audit + "I", (*turns, (role, "")), inserts - 1)
        if i < len(rows):
            extend(i + 1, cost + 3, audit + "D", turns, inserts)
            if marks[i] not in (1, 2):
                more = marks[i] == 3
                extend(i + 1, cost + more, audit + "K", (*turns, rows[i]), inserts)
                for role in ("user", "assistant"):
                    extend(i + 1, cost + 2 + more, audit + "R", (*turns, (role, rows[i][1])), inserts)

    extend(0, 0, "", (), most_inserts)
    return best


@pytest.mark.parametrize("window", [128, 2])
def test_repairs_are_the_best_of_all(monkeypatch, window):
    rng = random.Random(7)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", ""], ["yes.", "no?", "well", " \t", "", "ok! \n", "so."]
    talks = [[(rng.choice(roles), rng.choice(texts) + rng.choice(["", "", "b."])) for _ in range(rng.randint(1, 4))] for _ in range(120)]
    monkeypatch.setattr(conversations, "WINDOW", window)
    for rows in talks:
        audit, lines = [], []
        fix = conversations.Repair(lambda edit, role, text: (audit.append(edit), edit == "D" or lines.append(f"{role}:{text}")))
        for (role, text), fault in zip(rows, faults(rows)):
            fix.add(role, text, fault in (1, 2), fault == 3)
        assert (fix.decide(last=True), "".join(audit), "\n".join(lines)) == every_repair(rows, 3), rows


def test_windows_do_not_change_long_repairs(monkeypatch):
    rng = random.Random(3)
    turns = [(rng.choice("uuaas"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(3_000)]
    found = []
    for window in (4_000, 128, 7):
        monkeypatch.setattr(conversations, "WINDOW", window)
        audit = []
        fix = conversations.Repair(lambda edit, role, text: audit.append(edit + role))
        for initial, delete, broken in turns:
            fix.add({"u": "user", "a": "assistant", "s": "system"}[initial], "", delete, broken and not delete)
            assert window > 3_000 or len(fix.waiting) < 4 * window + 50
        found.append((fix.decide(last=True), audit))
    assert found[0] == found[1] == found[2]


def test_tables_of_turns(spark):
    rows = [
        (1, 0, "user", "Hi?", 9), (1, 2, "assistant", "Yes.", 9), (1, 2, "assistant", "Yes.", 9),
        (2, None, "assistant", "No.", 9), (2, None, None, None, 9),
        (3, 5, "system", "Be kind.", 9), (3, 9, "user", "cut", 9),
        (None, 1, "user", " ", 9),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(3)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in conversations.summarize_repairs(table).collect()}
    assert got == {
        1: (1, 0, 1, 0, 1, 3, "KKD", sha("user:Hi?\nassistant:Yes.")),
        2: (0, 1, 0, 0, 1, 5, "DIK", sha("user:\nassistant:No.")),
        3: (3, 0, 0, 1, 0, 3, "KKI", sha("system:Be kind.\nuser:cut\nassistant:")),
        None: (0, 1, 0, 0, 0, 3, "D", sha("")),
    }
    turns = sorted(tuple(r) for r in conversations.repair(table).where("conv_id = 3").collect())
    assert turns == [(3, 0, "K", "system", "Be kind."), (3, 1, "K", "user", "cut"), (3, 2, "I", "assistant", "")]
    none = table.limit(0)
    assert conversations.summarize_repairs(none).count() == conversations.repair(none).count() == 0
