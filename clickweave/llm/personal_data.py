"""Personal data in texts: patterns, and a skip-chain random field over mentions.

Patterns find the base spans: e-mail and IP addresses, payment cards and phone
numbers.  Other mentions look alike but miss a mark, such as a phone number
repeated without its plus sign, or a card that runs into another number.  In
each document all mentions form a conditional random field.  Neighbours are
linked in a chain, and a mention is also linked, at any distance, to the last
one that is the same or similar (skip links).  Loopy message passing then makes labels agree, and mentions that are
almost certainly personal data become spans too.

The field's potentials are counted over all documents, with the base spans as
labels.
"""

from __future__ import annotations

import hashlib
import re
import sys
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
UNKNOWN = -1
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the start of a run of digits fails inside it too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
MENTION = re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}|[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){7,}")
LONG_NUMBER = re.compile(r"(?<![0-9().-])[0-9](?:[().-]{0,2}[0-9]){7,}(?![0-9().-])")
# Mentions are similar if their last digits agree.
SHARED_DIGITS = 7
CERTAIN = 0.9
MOST_PASSES = 40
SETTLED = 1e-4

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(d - 9 if d > 9 else d for d in (2 * int(c) for c in digits[-2::-2]))) % 10 == 0


def _is_octet(digits: str) -> bool:
    """Whether the number, with any count of zeros before it, is 255 at most."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield 0, start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """(kind, start, end) of all pattern matches, by kind, then start."""
    spans = list(_emails(text))
    if not DIGIT.search(text):
        return spans
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


@dataclass
class Mentions:
    """Base spans and all that looks like them, in order, as columns."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray  # of a base span; UNKNOWN for others
    shape: list[str]
    key: np.ndarray

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of mentions with the same key, each with the next such one."""
        order = np.argsort(self.key, kind="stable")
        same = self.key[order[1:]] == self.key[order[:-1]]
        return order[:-1][same], order[1:][same]


def _unmarked(text: str, taken: list[Span]) -> Iterator[Span]:
    """(start, end, UNKNOWN) of what looks like personal data outside the base spans
    ``taken``.  Long numbers with only a space between them are told apart."""
    nth = 0
    for m in MENTION.finditer(text):
        while nth < len(taken) and taken[nth][1] <= m.start():
            nth += 1
        if nth < len(taken) and taken[nth][0] < m.end():
            continue
        numbers = [n.span() for n in LONG_NUMBER.finditer(text, *m.span())] if " " in m[0] else []
        for start, end in numbers if len(numbers) > 1 else [m.span()]:
            yield start, end, UNKNOWN


def mentions(text: str, base: list[Span]) -> Mentions:
    places, labels, keys, shapes = array("q"), array("b"), array("q"), []
    if "@" in text or DIGIT.search(text):
        taken = sorted((start, end, kind) for kind, start, end in base)
        for start, end, kind in merge(taken, _unmarked(text, taken)):
            part = text[start:end]
            if "@" in part:
                name, _, domain = part.partition("@")
                shape = f"@{'.' in domain}"
                digest = hashlib.blake2b(name.lower().encode("utf-8", "surrogatepass"), digest_size=8).digest()
                key = int.from_bytes(digest, "big", signed=True)
            else:
                digits = NOT_DIGIT.sub("", part)
                shape = f"{min(len(digits), 20)}{'.' * min(part.count('.'), 3)}{'(' * ('(' in part)}"
                key = int(digits[-SHARED_DIGITS:])
            places.extend((start, end))
            labels.append(kind)
            keys.append(key)
            shapes.append(sys.intern(shape))
    starts, ends = np.array(places, np.int64).reshape(-1, 2).T
    return Mentions(starts, ends, np.array(labels, np.int8), shapes, np.array(keys, np.int64))


def _evidence(text: str) -> Iterator[tuple[str, int, int]]:
    """What a document teaches: (shape, label, 0) of each mention, and (link,
    label, label) of links, for skip links only between base spans.  Whether an
    unmarked repeat of a base span is personal data is open, so it teaches nothing."""
    found = mentions(text, base_spans(text))
    if not found.shape:
        return
    marked = found.label != UNKNOWN
    clear = (marked | ~np.isin(found.key, found.key[marked])).tolist()
    labels = np.where(marked, found.label, NONE).tolist()
    for i in range(len(labels)):
        if clear[i]:
            yield found.shape[i], labels[i], 0
            if i and clear[i - 1]:
                yield "chain", labels[i - 1], labels[i]
    for a, b in zip(*found.repeats(), strict=True):
        if marked[a] and marked[b]:
            yield "skip", labels[a], labels[b]


def _scaled(chances: np.ndarray) -> np.ndarray:
    chances /= chances.sum(1, keepdims=True)
    return chances


class MentionField:
    """The potentials of the random field: the chance of each label for a shape, and
    for each kind of link how much likelier two labels meet than by chance."""

    def __init__(self, counts: dict[tuple[str, int, int], int]):
        size = NONE + 1
        self.shapes: dict[str, np.ndarray] = {}
        pairs = {"chain": np.ones((size, size)), "skip": np.eye(size) + 0.01}
        for (what, a, b), n in counts.items():
            if what in pairs:
                pairs[what][a, b] += n
            else:
                self.shapes.setdefault(what, np.full(size, 0.1))[a] += n
        self.shapes = {k: v / v.sum() for k, v in self.shapes.items()}
        self.pairs = {k: (v * v.sum() / np.outer(v.sum(1), v.sum(0))).astype(np.float32) for k, v in pairs.items()}
        # Documents of one form always have the same neighbours, which rules nothing out.
        self.pairs["chain"] = (self.pairs["chain"] + 1) / 2

    def beliefs(self, found: Mentions) -> np.ndarray:
        """The chance of each label for each mention, by loopy message passing.

        A mention hears from four others at most: its neighbours, and the last and
        next one with its key.  So memory is a fixed number of bytes a mention.
        """
        size, count = NONE + 1, len(found.start)
        unseen = np.full(size, 1 / size)
        own = np.empty((count, size), np.float32)
        for i, shape in enumerate(found.shape):
            own[i] = self.shapes.get(shape, unseen)
        known = np.flatnonzero(found.label != UNKNOWN)
        own[known] = 1e-12
        own[known, found.label[known]] = 1
        earlier, later = found.repeats()
        links = (
            (self.pairs["chain"], slice(0, count - 1), slice(1, count)),
            (self.pairs["skip"], earlier, later),
        )
        # For each kind of link, what mentions hear from before and from behind.
        heard = np.full((len(links), 2, count, size), 1 / size, np.float32)

        def total() -> np.ndarray:
            product = own.copy()
            for kind in heard:
                for side in kind:
                    product *= side
                    _scaled(product)
            return product

        for _ in range(MOST_PASSES):
            all_heard, moved = total(), 0.0
            for (pair, first, second), (before, behind) in zip(links, heard, strict=True):
                # What one sends leaves out what it heard from the receiver.
                onward = _scaled((all_heard[first] / behind[first]) @ pair)
                back = _scaled((all_heard[second] / before[second]) @ pair.T)
                for heard_here, at, sent in ((before, second, onward), (behind, first, back)):
                    sent -= heard_here[at]
                    moved = max(moved, float(np.abs(sent).max(initial=0)))
                    sent *= 0.5
                    heard_here[at] += sent
            if moved < SETTLED:
                break
        return total()

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Base spans, and all spans."""
        base = base_spans(text)
        found = mentions(text, base)
        if not (found.label == UNKNOWN).any():
            return base, base
        chances = self.beliefs(found)[:, :NONE]
        sure = np.flatnonzero((found.label == UNKNOWN) & (chances.max(1) >= CERTAIN))
        more = zip(chances[sure].argmax(1).tolist(), found.start[sure].tolist(), found.end[sure].tolist(), strict=True)
        return base, sorted([*base, *more])


def learn_field(docs: DataFrame) -> MentionField:
    """Count the potentials over all texts.  The driver gets one row for each
    kind of evidence, of which there are a few hundred at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_evidence(text.as_py() or ""))
        columns = [list(c) for c in zip(*((*k, n) for k, n in counts.items()), strict=True)] or [[], [], [], []]
        types = (pa.string(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["what", "a", "b", "n"])

    counts = docs.select("text").mapInArrow(count, "what string, a int, b int, n long")
    rows = counts.groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect()
    return MentionField({(r["what"], r["a"], r["b"]): r["n"] for r in rows})


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, field: MentionField) -> DataFrame:
    """One row per document: ``doc_id``, the counts ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone`` of base spans, ``base_sha256`` of their
    spelling, ``spans`` (base spans and those the field adds, as kind:start:end
    in characters) and ``n_added``.

    Null texts count as empty and, like texts without personal data, give zeros
    and an empty string.  Repeated rows each give a row; an empty table gives
    none.  Other columns are ignored.
    """
    names = [f"n_{k}" for k in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [field.spans(t.as_py() or "") for t in batch.column(1)]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(NONE)]
            digests = pa.array([hashlib.sha256(spelled(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([spelled(every) for _, every in found], pa.string())
            added = pa.array([len(every) - len(base) for base, every in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, digests, spans, added], ["doc_id", *names, "base_sha256", "spans", "n_added"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{n} long" for n in names)
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, {columns}, base_sha256 string, spans string, n_added long"
    )
