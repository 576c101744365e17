"""Repair of conversations whose turns are damaged.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  Blank, repeated and cut-off turns are faults.  Each conversation
is repaired by its cheapest edits: keep a turn, give it another role, delete it,
or insert an empty one.

The edits are a path through a graph: one layer for each turn, with a node for
each role that may have come last.  A path's weight is one whole number.  Its
high digits are the cost; its low digits, of a fixed number, spell the edits from
the first on and end in zeros.  So the smallest number is the cheapest path and,
of equally cheap ones, the first in the alphabet.

Turns are sorted by conversation and read in order.  A task holds a letter for
each turn of a conversation, not its texts, so one conversation may be very long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# Last role so far, and the one that a changed or inserted turn then gets.
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
STARTED_PAIRS = ("su", "ua", "au")

# Turns of a part of the graph whose edits are spelled in one number: each turn has
# one edit and at most two insertions before it, and two may follow the last.
PART_TURNS = 50
DIGIT_BITS = 3
FIRST_DIGIT = DIGIT_BITS * (3 * PART_TURNS + 1)
COST_UNIT = 1 << (FIRST_DIGIT + DIGIT_BITS)
DIGITS = {DELETE: 1, INSERT: 2, KEEP: 3, REROLE: 4}
LETTERS = {digit: letter for letter, digit in DIGITS.items()}

# A turn as one letter: its role's initial, in upper case if it is truncated.
MUST_GO, OTHER_ROLE = "x", "o"


def _before(edit: str, cost: int, weight: int) -> int:
    """The weight of a path that makes ``edit`` and goes on as ``weight``."""
    costs, letters = divmod(weight, COST_UNIT)
    return (costs + cost) * COST_UNIT + (DIGITS[edit] << FIRST_DIGIT) + (letters >> DIGIT_BITS)


def _insertions(weights: dict[str, int]) -> dict[str, int]:
    """Weights when empty turns may come first.  After two of them the last role
    is the same again, so more are never cheapest."""
    for _ in range(2):
        inserted = {
            last: _before(INSERT, COSTS[INSERT], weights[role]) for last, role in FOLLOWING.items() if role in weights
        }
        weights = {last: min(w[last] for w in (weights, inserted) if last in w) for last in {**weights, **inserted}}
    return weights


def _after_last_turn() -> dict[str, int]:
    return _insertions({"": 0, "a": 0})


def _turn(turn: str, later: dict[str, int]) -> dict[str, int]:
    """Smallest weight from each last role on, given those after the turn."""
    weights = {}
    for last, role in FOLLOWING.items():
        options = [_before(DELETE, COSTS[DELETE], later[last])]
        if turn != MUST_GO:
            own, extra = turn.lower(), TRUNCATED_COST if turn.isupper() else 0
            options.append(_before(REROLE, COSTS[REROLE] + extra, later[role]))
            if own == role or (own == "s" and last == ""):
                options.append(_before(KEEP, COSTS[KEEP] + extra, later[own]))
        weights[last] = min(options)
    return _insertions(weights)


def _spelled(weight: int) -> str:
    digits = (weight >> shift & 7 for shift in range(FIRST_DIGIT, -1, -DIGIT_BITS))
    return "".join(LETTERS[d] for d in digits if d)


def role_after(edit: str, turn: str, last: str) -> str:
    """The last role once ``edit`` is made to ``turn``."""
    return {DELETE: last, KEEP: turn.lower()}.get(edit, FOLLOWING[last])


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the edits that repair ``turns``, a letter each.

    Parts are solved from the last to the first.  Two paths from the same node
    differ in the first edit that is not the same, so the edits of later parts
    never decide and only their cost is carried on.
    """
    weights, parts = _after_last_turn(), []
    ends = range(len(turns), 0, -PART_TURNS)
    for end in ends:
        if end < len(turns):
            weights = {last: w // COST_UNIT * COST_UNIT for last, w in weights.items()}
        for turn in reversed(turns[max(0, end - PART_TURNS) : end]):
            weights = _turn(turn, weights)
        parts.append({last: _spelled(w) for last, w in weights.items()})
    edits, last, at = [], "", 0
    for part in reversed(parts):
        edits.append(part[last])
        for edit in part[last]:
            last = role_after(edit, turns[at] if at < len(turns) else "", last)
            at += edit != INSERT
    return weights[""] // COST_UNIT, "".join(edits)


_short_repairs = lru_cache(maxsize=100_000)(cheapest_edits)


def _text(column: str) -> Column:
    """Null counts as one space."""
    return F.coalesce(F.col(column), F.lit(" "))


def _turns(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", _text("role").alias("role"), _text("text").alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )


IN_ORDER = ["conv_id", "turn", "role", "digest"]  # nulls first


def turn_faults(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``digest`` of the text, and ``fault``, the
    first that a turn has: ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (its last character that is no white space ends no sentence)."""
    white = r"\x20\x09-\x0D"
    narrow = _turns(rows).select(
        "conv_id", "turn", "role", "digest",
        F.col("text").rlike(f"[^{white}]").alias("filled"),
        F.col("text").rlike(rf"[.!?][{white}]*\z").alias("ended"),
    )
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("filled"), "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.col("ended"), "truncated")
    )
    return narrow.repartition("conv_id").withColumn("fault", fault).drop("filled", "ended")


class Summary:
    """What is known of a conversation while its turns are read."""

    def __init__(self) -> None:
        self.letters: list[str] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.first = self.latest = self.initial = None

    def add(self, turn: int | None, role: str, fault: str | None) -> None:
        initial = role[:1]
        if self.letters and self.initial + initial not in STARTED_PAIRS:
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.distinct = turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        letter = initial if initial in ROLES else OTHER_ROLE
        self.letters.append({None: letter, "truncated": letter.upper()}.get(fault, MUST_GO))

    def result(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        turns = "".join(self.letters)
        cost, edits = (_short_repairs if len(turns) <= PART_TURNS else cheapest_edits)(turns)
        return gaps, *self.faults.values(), self.illegal, cost, edits


def find_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``; ``gaps`` in its turn numbers;
    turns that are ``blank``, ``duplicate`` or ``truncated``; ``illegal`` pairs of
    neighbouring roles; and ``cost`` and ``audit``, the initials of its cheapest
    edits.

    ``rows`` hold ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken in
    order of number (null first), role and text digest.  Null roles and texts
    count as one space.  A null ``conv_id`` is a conversation of its own.  Repeated
    rows are duplicates.  An empty table gives no rows; other columns are ignored.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) if found else [()] * 8
            types = [conv_type, *[pa.int64()] * 6, pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", *names, "audit"]
            )

        conversation, summary, conv_type = None, None, None
        for batch in batches:
            found, conv_type = [], batch.column(0).type
            for conv, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if summary is None or conv != conversation:
                    if summary:
                        found.append((conversation, *summary.result()))
                    conversation, summary = conv, Summary()
                summary.add(turn, role, fault)
            yield table(found)
        if summary:
            yield table([(conversation, *summary.result())])

    return (
        turn_faults(rows)
        .sortWithinPartitions(*IN_ORDER)
        .select("conv_id", "turn", "role", "fault")
        .mapInArrow(summarised, f"conv_id {id_type}, {', '.join(f'{n} long' for n in names)}, audit string")
    )


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn: ``conv_id``, ``position`` from 1,
    ``role`` and ``text``.  Each task's rows lie in that order.

    ``repairs`` are those that :func:`find_repairs` gives for ``rows``.  They are
    sorted before the turns of their conversation, so that each edit meets its turn
    while both are read.  A conversation that loses all turns gives no rows.
    """
    id_type = rows.schema["conv_id"].dataType.simpleString()
    turns = _turns(rows).withColumn("is_turn", F.lit(True))
    edits = repairs.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    together = turns.unionByName(edits, allowMissingColumns=True)
    ordered = together.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *IN_ORDER[1:])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, last, position = "", 0, "", 0
        for batch in batches:
            out = []
            for conv, role, text, is_turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if is_turn:
                    edit, initial, at = edits[at], role[:1], at + 1
                else:
                    edits, at, last, position, edit = text, 0, "", 0, DELETE
                if edit != DELETE:
                    last = role_after(edit, initial, last)
                    position += 1
                    out.append((conv, position, role if edit == KEEP else ROLES[last], text))
                while at < len(edits) and edits[at] == INSERT:
                    last, at, position = FOLLOWING[last], at + 1, position + 1
                    out.append((conv, position, ROLES[last], ""))
            columns = list(zip(*out, strict=True)) if out else [()] * 4
            types = (batch.column(0).type, pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "position", "role", "text"]
            )

    return ordered.select("conv_id", "role", "text", "is_turn").mapInArrow(
        repaired, f"conv_id {id_type}, position long, role string, text string"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its turns, each as ``role:text`` on a line, for
    turns that lie in order as :func:`repaired_turns` gives them."""
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, done = None, None, []
        for batch in batches:
            id_kind = batch.column(0).type
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or conv != conversation:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digest_rows(done, id_kind)
            done = []
        if digest:
            yield _digest_rows([(conversation, digest.hexdigest())], id_kind)

    return turns.select("conv_id", "role", "text").mapInArrow(digests, f"conv_id {id_type}, sha256 string")


def _digest_rows(rows: list[tuple], id_kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, id_kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])
