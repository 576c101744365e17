"""Languages by rank-order profiles of character n-grams.

A profile is the list of a text's most frequent n-grams (one to three letters,
words padded by a space), most frequent first.  The profile of each language
comes from labelled documents.  The distance of a document from a language adds
up how far each of its n-grams is out of place in the language's list; an n-gram
that is not there counts as the list's length.  The nearest language wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
UNKNOWN = "und"
CODE_BITS = 21
CHARS_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter, or a space for all else."""
    table = np.full(0x110000, ord(" "), np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of ``text``, as packed code points, and their
    counts.  A text without letters has none."""
    found, counts = [], []
    for at in range(0, len(text), CHARS_AT_ONCE):
        codes = _letters()[np.frombuffer(text[at : at + CHARS_AT_ONCE].encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate([[32], codes, [32]])
        one = codes[np.flatnonzero((codes[1:] != 32) | (codes[:-1] != 32)) + 1]  # one space between words
        one = np.concatenate([[32], one])
        two = one[:-1] << CODE_BITS | one[1:]
        three = two[:-1] << CODE_BITS | one[2:]
        part = np.unique(np.concatenate([one[one != 32], two, three]), return_counts=True)
        if len(one) > 1:
            found.append(part[0])
            counts.append(part[1])
    if len(found) < 2:
        return (found[0], counts[0]) if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    distinct, place = np.unique(np.concatenate(found), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts)).astype(np.int64)


class Profiles:
    """Ranks of n-grams in the lists of all languages."""

    def __init__(self, ranked: list[tuple[str, int, int]], length: int):
        """``ranked``: (language, n-gram, rank from 0)."""
        self.length = length
        self.languages = sorted({x[0] for x in ranked})
        self.known = np.unique(np.array([x[1] for x in ranked], np.int64))
        self.ranks = np.full((len(self.languages), len(self.known) + 1), -1, np.int64)
        place = {language: i for i, language in enumerate(self.languages)}
        for language, gram, rank in ranked:
            self.ranks[place[language], np.searchsorted(self.known, gram)] = rank

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, of equal ones the first by name, and a score:
        1 for its very profile, 0 if no n-gram is in its list.  Without letters
        or profiles: ``und`` and 0."""
        found, counts = grams(text or "")
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        top = found[np.lexsort((found, -counts))[: self.length]]
        at = np.minimum(np.searchsorted(self.known, top), len(self.known) - 1)
        ranks = self.ranks[:, np.where(self.known[at] == top, at, len(self.known))]
        off = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(top)))).sum(1)
        best = int(off.argmin())
        return self.languages[best], 1.0 - float(off[best]) / (self.length * len(top))


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles from all documents of ``labelled`` (text, lang); null labels
    are left out.  The driver gets ``length`` n-grams of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(language: str, texts: list[str]) -> pa.RecordBatch:
            found, counts = grams(" ".join(texts))
            return pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(counts)], ["lang", "gram", "n"])

        for batch in batches:
            waiting: dict[str, list[str]] = {}
            size: Counter[str] = Counter()
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                waiting.setdefault(language, []).append(text or "")
                size[language] += len(text or "")
                if size[language] > CHARS_AT_ONCE:
                    yield counted(language, waiting.pop(language))
                    del size[language]
            for language, texts in waiting.items():
                yield counted(language, texts)

    counts = labelled.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", rank).where(F.col("rank") < length).select("lang", "gram", "rank")
    return Profiles([tuple(r) for r in ranked.collect()], length)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``.

    Null texts and texts without letters are ``und`` with score 0.  Repeated
    rows each give a row; an empty table gives none.  Other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = [profiles.nearest(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def with_known_language(docs: DataFrame, profiles: Profiles, languages: Collection[str] | None = None) -> DataFrame:
    """``docs``, all columns, without those in no known language: texts that share
    no n-gram with any profile, null texts and texts without letters.  With
    ``languages``, only documents in one of them stay."""

    def wanted(text: str | None) -> bool:
        language, score = profiles.nearest(text)
        return score > 0 and (languages is None or language in languages)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([wanted(t.as_py()) for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
