"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random index vector.  A word's vector
is the sum of the index vectors of its neighbours over the whole corpus.  The most
frequent words have vectors of their own; the others share a fixed number of them
by hash, so that the table has the same size for any corpus.  A document is the mean and spread of its words' vectors; a two-layer
network, trained on labelled documents, turns it into the chance that the label
is 1.  The chances are calibrated by a temperature fitted on documents kept out
of the training.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import stage

OWN_VECTORS = 1 << 15
SHARED_VECTORS = 1 << 14
DIMENSIONS = 32
NEIGHBOURS = 2
INDEX_MARKS = 2
WORDS_AT_ONCE = 1 << 16
HIDDEN = 32
# A bounded sample of labelled documents trains the network.
MOST_LABELLED = 20_000
ROUNDS = 60
WORDS_REMEMBERED = 500_000
SEED = 11


class WordRows(dict):
    """The row of each word in the table of vectors: its place in ``own``, the
    frequent words, or a shared row by hash; the last words seen are remembered."""

    def __init__(self, own: list[str]):
        self.own = {word: row for row, word in enumerate(own)}
        super().__init__(self.own)

    def __missing__(self, word: str) -> int:
        if len(self) > len(self.own) + WORDS_REMEMBERED:
            self.clear()
            self.update(self.own)
            if word in self.own:
                return self.own[word]
        row = self[word] = len(self.own) + zlib.crc32(word.encode("utf-8", "surrogatepass")) % SHARED_VECTORS
        return row

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def frequent_words(docs: DataFrame, most: int = OWN_VECTORS) -> list[str]:
    """The most frequent words of all texts, ``most`` at most, and none seen only once.
    Words of about the same frequency are taken together or not at all, so the
    driver gets the sizes of a few thousand such classes and the words taken."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").split())
                if len(counts) > WORDS_REMEMBERED:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    repeated = counts.where("n > 1").withColumn("class", F.floor(100 * F.log("n")))
    repeated = stage(repeated, "word-counts")
    taken, least = 0, None
    for row in sorted(repeated.groupBy("class").count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row["class"]
    if least is None:
        return []
    rows = repeated.where(F.col("class") >= least).collect()
    return [r["word"] for r in sorted(rows, key=lambda r: (-r["n"], r["word"]))]


def word_vectors(docs: DataFrame, own: list[str]) -> np.ndarray:
    """Vectors of unit length for all rows of words, from every text of ``docs``."""
    size = len(own) + SHARED_VECTORS
    random = np.random.default_rng(SEED)
    # One more row stands between documents: it has no index vector.
    places = random.integers(0, DIMENSIONS, (INDEX_MARKS, size + 1))
    signs = random.choice([-1.0, 1.0], (INDEX_MARKS, size + 1))
    signs[:, size] = 0

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows, ready = np.zeros((size + 1) * DIMENSIONS), WordRows(own), 0
        waiting: list[np.ndarray] = []
        between = np.full(NEIGHBOURS, size, np.int32)

        def add(words: np.ndarray) -> None:
            for away in range(1, NEIGHBOURS + 1):
                for word, other in ((words[:-away], words[away:]), (words[away:], words[:-away])):
                    for place, sign in zip(places, signs, strict=True):
                        sums[:] += np.bincount(word * DIMENSIONS + place[other], sign[other], len(sums))

        for batch in batches:
            for text in batch.column(0):
                waiting += [rows.of(text.as_py()), between]
                ready += len(waiting[-2])
                if ready > 16 * WORDS_AT_ONCE:
                    add(np.concatenate(waiting))
                    waiting, ready = [], 0
        if waiting:
            add(np.concatenate(waiting))
        table = sums.reshape(-1, DIMENSIONS)[:size].astype(np.int64)
        used = np.flatnonzero(table.any(1))
        columns = [pa.array(used), *(pa.array(table[used, d]) for d in range(DIMENSIONS))]
        yield pa.RecordBatch.from_arrays(columns, ["row", *(f"v{d}" for d in range(DIMENSIONS))])

    names = [f"v{d}" for d in range(DIMENSIONS)]
    partial = docs.select("text").mapInArrow(gather, "row long, " + ", ".join(f"{n} long" for n in names))
    summed = partial.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    vectors = np.zeros((size, DIMENSIONS), np.float32)
    if summed.num_rows:
        vectors[summed["row"].to_numpy()] = np.stack([summed[n].to_numpy() for n in names], 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of a document's words, and its length on
    a logarithmic scale.  ``table`` has the vectors and their squares."""
    sums = np.zeros(table.shape[1])
    for at in range(0, len(words), WORDS_AT_ONCE):
        sums += table[words[at : at + WORDS_AT_ONCE]].sum(0)
    mean, square = np.split(sums / max(1, len(words)), 2)
    return np.concatenate([mean, np.sqrt(np.maximum(0, square - mean**2)), [np.log1p(len(words)) / 10]])


@dataclass
class QualityModel:
    words: list[str]
    table: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = _margins(self.layers, (features - self.centre) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _margins(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, bias, second, last = layers
    hidden = np.tanh(x @ first + bias)
    return hidden, hidden @ second + last


def train_network(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Two layers fitted to labels 0 and 1 by Adam on small batches."""
    random = np.random.default_rng(SEED)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    moments, squares, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(ROUNDS):
        order = random.permutation(len(x))
        for at in range(0, len(x), 256):
            some = order[at : at + 256]
            hidden, margin = _margins(tuple(layers), x[some])
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[some]) / len(some)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            step += 1
            for i, slope in enumerate((x[some].T @ back, back.sum(0), hidden.T @ error, error.sum())):
                slope = slope + 1e-4 * layers[i]
                moments[i] = 0.9 * moments[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.003 * (moments[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(margins: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    choices = np.geomspace(0.25, 8, 101)
    losses = [np.logaddexp(0, np.where(y > 0, -1, 1) * margins / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def learn_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> QualityModel:
    """A model from the texts of ``docs`` and ``labels`` (doc_id, quality).

    All texts shape the word vectors.  At most ``most_labelled`` labelled
    documents, chosen by a hash of their id, train the network.  Null ids and
    labels are left out.  Without labels, every score is one half.
    """
    words = frequent_words(docs)
    vectors = word_vectors(docs, words)
    table = np.concatenate([vectors, vectors**2], 1)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = WordRows(words)
        for batch in batches:
            found = pa.array([pooled(rows.of(t.as_py()), table) for t in batch.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1), batch.column(2)], ["features", "label", "turn"])

    turn = F.xxhash64("doc_id", F.lit(SEED))
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("label"))
        .withColumn("turn", turn)
        .orderBy("turn", "doc_id")
        .limit(most_labelled)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "turn")
    sample = rows.mapInArrow(features, "features array<double>, label double, turn long").toArrow().sort_by("turn")
    width = table.shape[1] + 1
    x = np.array(sample["features"].to_pylist()).reshape(-1, width)
    y, apart = sample["label"].to_numpy(), sample["turn"].to_numpy() % 5 == 0
    if len(x) < 10 or len(np.unique(y[~apart])) < 2:
        none = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(()))
        return QualityModel(words, table, np.zeros(width), np.ones(width), none, 1.0)
    centre, scale = x[~apart].mean(0), x[~apart].std(0) + 1e-6
    layers = train_network((x[~apart] - centre) / scale, y[~apart])
    margins = _margins(layers, (x[apart] - centre) / scale)[1]
    return QualityModel(words, table, centre, scale, layers, fit_temperature(margins, y[apart]) if apart.any() else 1.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1, the chance
    that its quality label is 1.  Null texts count as empty.  Repeated rows each
    give a row; an empty table gives none.  Other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = WordRows(model.words)
        for batch in batches:
            if batch.num_rows:
                features = np.stack([pooled(rows.of(t.as_py()), model.table) for t in batch.column(1)])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(features))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
