"""Small tables made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, row int"


def documents(spark, texts, sources=None):
    """A table of ``texts`` with ids from 0, and with extra columns whose names
    the operators use for their own results."""
    rows = [(i, t, None, sources[i] if sources else None, None, "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def words(count, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randrange(2, 9))) for _ in range(count)]


ODD_TEXTS = [None, "", " \n ", "One", "one two", "x " * 30_000, "Ünïcödé \U0001f600 text\x1cwith\tmarks", "same text", "same text", "same text"]
