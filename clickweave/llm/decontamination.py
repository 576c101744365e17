"""Benchmark items in training documents, found by edit distance.

Each item is cut into blocks of ``BLOCK_WORDS`` words, and every window of as
many words in a document is compared with them:

1. The CGK embedding walks through a block and repeats or passes each word by a
   random bit that depends on step and word.  Few edits change few places of
   the embedded block, so edit distance becomes Hamming distance.
2. Each repetition samples a few places of the embedding (bit sampling).  A
   window that agrees with a block there makes its document's item-sized window
   around it a candidate.  ``repetitions_for`` gives the repetitions that reach
   the target recall.
3. Candidates are verified by exact edit distance over words.

Windows that can't be near a block are passed over before the walk: those with
too many words that occur in no item, and those with none of any block's rarest
words, of which each block has one more than may differ.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BLOCK_WORDS = 15
SAMPLED_PLACES = 4
# Share of a block's words that may differ from the item's, and share of an
# item's words by which a passage may differ from it.
MOST_BLOCK_EDITS = 0.27
LEAST_SIMILARITY = 0.8
TARGET_RECALL = 0.95
# The chance that one repetition finds a block with as many edits as a passage of
# its length may have, in the worst case: 3 of 15 words are missing.  Some such
# blocks are harder to find than others, so this is the chance that explains the
# share found after 40 to 60 repetitions (94 to 98%).
HIT_CHANCE = 0.06
ITEMS_AT_ONCE = 5000
WORDS_AT_ONCE = 1 << 18
SEED = 5


def words_of(text: str | None) -> list[str]:
    return WORD.findall(lowered(text or ""))


def lowered(text: str) -> str:
    """``text`` in lower case, each letter in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)


def repetitions_for(recall: float, hit_chance: float, blocks: int = 1) -> int:
    """Repetitions until one of ``blocks`` is found; each has its own chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - hit_chance) / blocks)


def best_match(item: list[int], words: list[int]) -> tuple[int, int]:
    """(edits, end): the least edit distance of ``item`` from any run of
    ``words``, and where the first such run ends.  The columns of the distance
    table are held as bits that mark steps up and down."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    up, down, edits = full, 0, size
    best = (size, 0)
    for end, word in enumerate(words, 1):
        same = where.get(word, 0)
        across = ((((same & up) + up) ^ up) | same | down) & full
        plus, minus = (down | ~(across | up)) & full, up & across
        edits += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        same |= down
        up, down = (minus | ~(same | plus)) & full, plus & same
        if edits < best[0]:
            best = (edits, end)
    return best


class Items:
    """Benchmark items, ready to be found in documents."""

    def __init__(self, items: list[tuple[int, str]], recall: float = TARGET_RECALL):
        spelled = [(key, words_of(text)) for key, text in items]
        self.keys = [key for key, words in spelled if words]
        self.symbols = {w: i for i, w in enumerate(sorted({w for _, words in spelled for w in words}), 1)}
        self.words = [[self.symbols[w] for w in words] for _, words in spelled if words]
        random = np.random.default_rng(SEED)
        # Long items have several blocks that don't overlap, and need fewer repetitions.
        kinds = [
            (min(len(w), BLOCK_WORDS), repetitions_for(recall, HIT_CHANCE, max(1, len(w) // BLOCK_WORDS))) for w in self.words
        ]
        seen = Counter(w for words in self.words for w in words)
        length = {i: len(w) for w, i in self.symbols.items()}
        # Bits for each word and repetition, one for each step; the last row is padding.
        self.steps = random.integers(0, 1 << 62, (max((r for _, r in kinds), default=0), len(self.symbols) + 2), np.int64)
        self.tables = {}
        for size, repetitions in sorted(set(kinds)):
            own = [i for i, kind in enumerate(kinds) if kind == (size, repetitions)]
            blocks = [(i, at) for i in own for at in self._starts(len(self.words[i]), size)]
            rare = np.zeros(len(self.symbols) + 1, np.int64)
            rows = np.array([self.words[i][at : at + size] for i, at in blocks])
            for block in rows.tolist():
                rarest = sorted(block, key=lambda w: (seen[w], -length[w]))
                rare[rarest[: math.floor(MOST_BLOCK_EDITS * size) + 1]] = 1
            # Half the steps pass a word, so 2 x size steps use up most blocks.
            # Places come from equal parts of them, else many show the same word.
            part = max(1, 2 * size // SAMPLED_PLACES)
            places = [np.arange(0, 2 * size, part)[:SAMPLED_PLACES] + random.integers(0, part) for _ in range(repetitions)]
            keys = [self.embedded(rows.ravel(), np.arange(len(rows)) * size, size, r, p)[0] for r, p in enumerate(places)]
            orders = [np.argsort(k, kind="stable") for k in keys]
            self.tables[size, repetitions] = (places, [k[o] for k, o in zip(keys, orders, strict=True)], orders, np.array(blocks), rare)

    @staticmethod
    def _starts(length: int, size: int) -> list[int]:
        return sorted({*range(0, length - size + 1, size), length - size})

    def embedded(
        self, words: np.ndarray, starts: np.ndarray, size: int, repetition: int, places: np.ndarray, among: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """What the windows of ``size`` words from ``starts`` hold at the sampled
        places of their embedding, as one number, and the windows it is for.  Past
        the end of its text a window holds padding, like a block that is used up.

        With ``among``, sorted numbers of blocks, only windows whose number is one
        of them are walked to the end: the others are left at the first place
        where no block is like them.
        """
        padding, bits = len(self.symbols) + 1, self.steps[repetition]
        kept, walked, key = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        places_left = len(places)
        for step in range(int(places[-1]) + 1):
            symbol = np.where(walked < size, words[starts + np.minimum(walked, size - 1)], padding)
            symbol[symbol < 0] = padding
            if step in places:
                key = key * (padding + 1) + symbol
                places_left -= 1
                if among is not None:
                    begun = among // (padding + 1) ** places_left
                    like = begun[np.minimum(np.searchsorted(begun, key), len(begun) - 1)] == key
                    kept, starts, walked, key, symbol = (x[like] for x in (kept, starts, walked, key, symbol))
            walked += bits[symbol] >> (step % 62) & 1
        return key, kept

    def find(self, texts: list[str | None]) -> Iterator[list[tuple[int, int, int, int, int]]]:
        """For each text its passages near items, as (item, edits, item words,
        start, end); start and end are characters, end exclusive."""
        at, get = 0, self.symbols.get
        while at < len(texts):
            some, starts = [], [BLOCK_WORDS]
            while at < len(texts) and starts[-1] < WORDS_AT_ONCE:
                some.append([get(w, 0) for w in words_of(texts[at])])
                starts.append(starts[-1] + len(some[-1]) + BLOCK_WORDS)
                at += 1
            symbols = np.full(starts[-1], -1, np.int64)  # -1 between texts
            for start, words in zip(starts, some, strict=False):
                symbols[start : start + len(words)] = words
            candidates = self._candidates(symbols, np.array(starts))
            for i, words in enumerate(some):
                text = texts[at - len(some) + i]
                yield self._verified(text or "", words, candidates.get(i, ()))

    def _candidates(self, symbols: np.ndarray, starts: np.ndarray) -> dict[int, set[tuple[int, int]]]:
        """For each text the items that may be in it, and where: in units of
        half an item, so that windows next to each other are verified as one."""
        found: dict[int, set[tuple[int, int]]] = {}
        lengths = np.array([len(w) for w in self.words])
        known = np.cumsum(symbols > 0)
        for (size, repetitions), (places, keys, orders, blocks, rare_words) in self.tables.items():
            rare = np.cumsum(np.where(symbols > 0, rare_words[symbols], 0))
            least = size - math.floor(MOST_BLOCK_EDITS * size)
            # Texts begin after BLOCK_WORDS places, so a window has one before it.
            # It begins in a text and may reach past its end, but not into the next:
            # words may be missing from an item that ends a text or is all of it.
            near = (known[size:] - known[:-size] >= least) & (rare[size:] > rare[:-size]) & (symbols[1 : 1 - size or None] >= 0)
            windows = np.flatnonzero(near) + 1
            for repetition in range(repetitions if len(windows) else 0):
                own, kept = self.embedded(symbols, windows, size, repetition, places[repetition], keys[repetition])
                first = np.searchsorted(keys[repetition], own, "left")
                count = np.searchsorted(keys[repetition], own, "right") - first
                hit = np.flatnonzero(count)
                count = count[hit]
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                block = blocks[orders[repetition][np.repeat(first[hit], count) + nth]]
                window = np.repeat(windows[kept[hit]], count)
                text = np.searchsorted(starts, window, "right") - 1
                half = (window - starts[text] - block[:, 1]) // np.maximum(1, lengths[block[:, 0]] // 2)
                for i, item, place in np.unique(np.stack([text, block[:, 0], half], 1), axis=0).tolist():
                    found.setdefault(i, set()).add((item, place))
        return found

    def _verified(self, text: str, words: list[int], candidates: Iterable[tuple[int, int]]) -> list[tuple[int, int, int, int, int]]:
        found = {}
        for item, half in candidates:
            size = len(self.words[item])
            low = max(0, half * max(1, size // 2) - size // 4 - 1)
            window, most = words[low : low + 2 * size + 2], math.floor((1 - LEAST_SIMILARITY) * size + 1e-9)
            there = set(window)
            if sum(w not in there for w in self.words[item]) > most:  # each is an edit at least
                continue
            edits, end = best_match(self.words[item], window)
            if edits <= most:
                found[item, low + end] = edits
        spans = [m.span() for m in WORD.finditer(lowered(text))] if found else []
        return [
            (self.keys[i], edits, len(self.words[i]), spans[max(0, end - len(self.words[i]))][0], spans[end - 1][1])
            for (i, end), edits in sorted(found.items())
        ]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of ``ITEMS_AT_ONCE`` items, small enough for every task."""
    block: list[tuple[int, str]] = []
    for row in benchmark.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEMS_AT_ONCE:
            yield Items(block)
            block = []
    if block:
        yield Items(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per passage near a benchmark item: ``doc_id``, ``item_id``,
    ``edits`` (words), ``similarity`` and the passage's ``start`` and ``end`` in
    characters, to within the edits.

    Case and punctuation do not count.  A passage is near with a similarity,
    1 - edits / words of the item, of ``LEAST_SIMILARITY`` or more.  Documents
    without one, null and empty texts give no rows; items without words are
    never found.  Repeated rows each give theirs.  Other columns are ignored.
    """
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, edits int, similarity double, start int, end int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in benchmark_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "item_id", "edits", "similarity", "start", "end"]
            for batch in batches:
                rows = [
                    (doc.as_py(), item, edits, 1 - edits / size, start, end)
                    for doc, found in zip(batch.column(0), items.find(batch.column(1).to_pylist()), strict=True)
                    for item, edits, size, start, end in found
                ]
                if rows:
                    types = (batch.column(0).type, None, pa.int32(), pa.float64(), pa.int32(), pa.int32())
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that hold a passage near a
    benchmark item."""
    for items in benchmark_blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text"))
                yield batch.filter(pa.array([not found for found in items.find(texts.to_pylist())], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
