"""Cheapest repair of conversations whose turns are out of order, missing, repeated or broken.

A good conversation is empty, or has user and assistant turns in alternation
that begin with the user and end with the assistant, after at most one system
turn. The edits, with their costs: keep a turn (K, 0), give it the role that
is due (R, 2), delete it (D, 3), insert an empty turn (I, 2). Blank turns and
copies of earlier ones must be deleted; each broken-off turn that stays adds 1.

The repair is a shortest path over (turn, role that is due). Each path's
weight is one integer: its high digits hold the cost, its low digits spell the
edits from left to right, with zeros at the end. The smallest integer is
therefore the cheapest repair and, of equally cheap ones, the one whose
letters come first in the alphabet. Integers stay short in long conversations:
after every ``WINDOW`` turns the letters so far shrink to one digit, the rank of
the path among those that are still open (four at most).

Spark brings the turns of a conversation together, ordered by turn, then role,
then text, nulls first. A task reads them as a stream and lets go of turns
once all open paths agree on them, so memory does not grow with a
conversation. Its turns do pass one task, as a digest of the repaired text can
only be taken in order. Null roles and texts count as empty, repeated rows as
copies, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 128
LETTERS = " DIKR"
SPACE = " \t\n\x0b\f\r"
USER, ASSISTANT = "user", "assistant"
#: What a conversation may go on with after: nothing yet, a system turn, a user turn, an assistant turn.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DUE = {NOTHING: USER, AFTER_SYSTEM: USER, AFTER_USER: ASSISTANT, AFTER_ASSISTANT: USER}
AFTER = {USER: AFTER_USER, ASSISTANT: AFTER_ASSISTANT}
#: Empty turns that a conversation needs before it may end.
TO_END = {NOTHING: "", AFTER_SYSTEM: "II", AFTER_USER: "I", AFTER_ASSISTANT: ""}
#: A path dearer than the cheapest by more than this cannot win: any state can take over another's further edits for 5.
SLACK = 5

SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
TURNS = "conv_id long, position long, edit string, role string, text string"


@lru_cache(maxsize=None)
def edits(state: int, initial: str, delete: bool, broken: bool) -> list[tuple[str, int, int]]:
    """Letters, cost and next state of everything that may happen to a turn, empty turns put before it included."""
    found = [("D", 3, state)]
    for inserted in ("",) if delete else ("", "I"):
        now = AFTER[DUE[state]] if inserted else state
        due, cost = DUE[now], 2 * len(inserted) + broken
        if initial == due[0]:
            found.append((inserted + "K", cost, AFTER[due]))
        elif initial == "s" and now == NOTHING:
            found.append((inserted + "K", cost, AFTER_SYSTEM))
        if not delete:
            found.append((inserted + "R", cost + 2, AFTER[due]))
    return found[:1] if delete else found


@lru_cache(maxsize=1 << 14)
def best_paths(turns: tuple, starts: tuple, last: bool) -> list[tuple[int, int, str, int]]:
    """Cost, rank of the start, letters and state of the best path to each state that can still win; one path at the end.

    ``starts`` are costs and states, ordered by the letters that led to them.
    """
    bits = 3 * (3 * len(turns) + 3)
    digits = lambda letters, at: sum(LETTERS.index(x) << (bits - 3 * (at + i + 1)) for i, x in enumerate(letters))
    open_paths = {state: ((cost << bits) + (rank + 1 << bits - 3), 1) for rank, (cost, state) in enumerate(starts)}
    for turn in turns:
        reached: dict[int, tuple[int, int]] = {}
        for state, (weight, used) in open_paths.items():
            for letters, cost, to in edits(state, *turn):
                path = (weight + (cost << bits) + digits(letters, used), used + len(letters))
                if to not in reached or path < reached[to]:
                    reached[to] = path
        most = (min(reached.values())[0] >> bits) + SLACK
        open_paths = {state: path for state, path in reached.items() if path[0] >> bits <= most}
    if last:
        ends = [(w + (2 * len(TO_END[s]) << bits) + digits(TO_END[s], used), used + len(TO_END[s]), s) for s, (w, used) in open_paths.items()]
        weight, used, state = min(ends)
        open_paths = {state: (weight, used)}
    digit = lambda weight, i: weight >> (bits - 3 * (i + 1)) & 7
    return [(w >> bits, digit(w, 0) - 1, "".join(LETTERS[digit(w, i)] for i in range(1, used)), s) for s, (w, used) in open_paths.items()]


class Repair:
    """Repairs one conversation as its turns arrive, and hands each repaired turn to ``write(edit, role, text)``."""

    def __init__(self, write: Callable[[str, str, str], None]):
        self.write = write
        self.waiting: list[tuple[str, str]] = []
        self.turns: list[tuple[str, bool, bool]] = []
        self.open = [(0, NOTHING, "")]
        self.state = NOTHING

    def add(self, role: str, text: str, delete: bool, broken: bool) -> None:
        self.waiting.append((role, "" if delete else text))
        self.turns.append((role[:1], delete, broken))
        if len(self.turns) == WINDOW:
            self.decide()

    def decide(self, last: bool = False) -> int:
        """Extend the open paths over the turns read since; returns the lowest cost."""
        found = best_paths(tuple(self.turns), tuple(x[:2] for x in self.open), last)
        self.turns = []
        if last or len({rank for _, rank, _, _ in found}) == 1:
            self.settle(self.open[found[0][1]][2])
            self.open = [(cost, state, letters) for cost, _, letters, state in found]
        else:
            self.open = [(cost, state, self.open[rank][2] + letters) for cost, rank, letters, state in found]
        self.open.sort(key=lambda x: x[2])
        if last:
            self.settle(self.open[0][2])
        return min(x[0] for x in self.open)

    def settle(self, letters: str) -> None:
        """Carry out edits that no open path contradicts."""
        read = 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else self.waiting[read]
            read += letter != "I"
            if letter in "IR":
                role = DUE[self.state]
            if letter != "D":
                self.state = AFTER_SYSTEM if role[:1] == "s" else AFTER[DUE[self.state]]
            self.write(letter, role, text)
        del self.waiting[:read]


def _marked(turns: DataFrame) -> DataFrame:
    """Turns of a conversation side by side in order, each with its first fault: 1 blank, 2 copy, 3 broken off."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", 1).when(copy, 2).when(~end.isin(".", "!", "?"), 3).otherwise(0)
    return rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: str, at_once: int = 2_000) -> Iterator[pa.RecordBatch]:
    fields = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in map(str.split, schema.split(", "))])
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == at_once:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*some), fields)], schema=fields)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*some), fields)], schema=fields)


def repair(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations with their place and the edit that each comes from.

    ``turns`` has ``conv_id, turn, role, text``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in _conversations(batches):
            done: list[tuple] = []
            fix, position = Repair(lambda *turn: done.append(turn)), 0
            for row in chain(own, [None]):
                if row is None:
                    fix.decide(last=True)
                else:
                    fix.add(row[2], row[3], row[4] in (1, 2), row[4] == 3)
                for edit, role, text in done:
                    if edit != "D":
                        yield conv_id, position, edit, role, text
                        position += 1
                done.clear()

    return _marked(turns).mapInArrow(lambda batches: _batches(rows(batches), TURNS), TURNS)


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, what the repair costs, the letters of its edits and a SHA-256 of the repaired text.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring turns
    whose roles may not follow each other. The text has a line ``role:text``
    for each repaired turn.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in _conversations(batches):
            audit, digest, lines = [], hashlib.sha256(), 0

            def write(edit: str, role: str, text: str) -> None:
                nonlocal lines
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1

            fix, faults, illegal, before = Repair(write), [0, 0, 0, 0], 0, None
            first = latest = None
            distinct = 0
            for _, turn, role, text, fault in own:
                faults[fault] += 1
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                if turn is not None and turn != latest:
                    first, latest, distinct = turn if first is None else first, turn, distinct + 1
                fix.add(role, text, fault in (1, 2), fault == 3)
            gaps = latest - first + 1 - distinct if distinct else 0
            cost = fix.decide(last=True)
            yield conv_id, gaps, *faults[1:], illegal, cost, "".join(audit), digest.hexdigest()

    return _marked(turns).mapInArrow(lambda batches: _batches(rows(batches), SUMMARY), SUMMARY)
