"""A factorisation machine that scores the quality of texts.

Its inputs are hashed words, weighted by their share of the text, and the ranges that structure
figures of the text fall into. Besides a weight, every input has a small vector; the product of two
vectors weighs the pair. All pairs together cost linear time: half the square of the sum less the
sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import words
from ledgerspark.llm.tables import map_batches

WORD_BUCKETS = 1 << 14
FACTORS = 4
#: Word shares are multiplied by this, so that they weigh about as much as the structure figures.
WORD_SCALE = 3.0
#: The model is fitted on at most this many labelled texts.
TRAINING_ROWS = 10_000
STEPS, BATCH, RATE, DECAY = 600, 256, 0.03, 1e-4
RANGES = 8
#: Limits between the ranges of each structure figure.
LIMITS = {
    "words": [10, 30, 50, 100, 300, 1000, 5000],
    "letters a word": [2, 3, 4, 5, 6, 8, 12],
    "upper-case share": [0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7],
    "digit share": [0.001, 0.005, 0.01, 0.03, 0.1, 0.2, 0.4],
    "symbol share": [0.001, 0.005, 0.01, 0.03, 0.06, 0.1, 0.2],
    "punctuation share": [0.005, 0.01, 0.02, 0.04, 0.06, 0.1, 0.2],
    "distinct word share": [0.1, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9],
    "words a line": [3, 6, 10, 20, 40, 80, 200],
}
INPUTS = WORD_BUCKETS + RANGES * len(LIMITS)


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


CLASSES = [_bytes_in(bytes(range(65, 91))), _bytes_in(b"0123456789"), _bytes_in(b"#*$%&|<>{}[]\\^~=+_@"), _bytes_in(b".,;:!?'\"()-")]


@dataclass
class Inputs:
    """Sparse inputs of some texts: row ``i`` has the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


def inputs_of(texts: words.Texts) -> Inputs:
    found = words.find_words(texts.lower(), words.PUNCTUATION)
    count, n = len(texts), np.diff(found.bounds)
    keys, times = np.unique(found.rows * WORD_BUCKETS + (found.hashes >> np.uint64(50)).astype(np.int64), return_counts=True)
    rows, buckets = keys // WORD_BUCKETS, keys % WORD_BUCKETS

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[texts.offsets])

    size, some = np.maximum(np.diff(texts.offsets), 1), np.maximum(n, 1)
    distinct = np.bincount(rows, minlength=count)
    figures = [n, total((texts.data & 0xC0) != 0x80) / some, *(total(table[texts.data]) / size for table in CLASSES),
               distinct / some, n / (total(texts.data == 10) + 1)]
    ranges = [WORD_BUCKETS + k * RANGES + np.searchsorted(limits, figure, "right")
              for k, (figure, limits) in enumerate(zip(figures, LIMITS.values(), strict=True))]
    every = np.concatenate([rows, *[np.arange(count)] * len(ranges)])
    order = np.argsort(every, kind="stable")
    values = np.concatenate([WORD_SCALE * times / some[rows], np.full(count * len(ranges), 0.5)])
    return Inputs(np.concatenate([buckets, *ranges])[order], values[order].astype(np.float32),
                  np.concatenate([[0], np.cumsum(np.bincount(every, minlength=count))]))


@dataclass
class FactorisationMachine:
    """``table`` has a row for each input: its weight, then its vector."""

    bias: float
    table: np.ndarray

    def sums(self, x: Inputs) -> tuple[np.ndarray, np.ndarray]:
        """Each row's raw score and the sum of its weighted vectors."""
        parts = self.table[x.index] * x.value[:, None]
        total = np.add.reduceat(parts, x.bounds[:-1], axis=0)
        squares = np.add.reduceat(parts[:, 1:] ** 2, x.bounds[:-1], axis=0)
        return self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1), total[:, 1:]

    def score(self, x: Inputs) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0], -30, 30).astype(float)))


def _take(x: Inputs, rows: np.ndarray) -> Inputs:
    sizes = np.diff(x.bounds)[rows]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(x.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
    return Inputs(x.index[at], x.value[at], bounds)


def fit(x: Inputs, labels: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """Logistic loss, minimised by AdaGrad over shuffled batches."""
    random = np.random.default_rng(seed)
    table = np.zeros((INPUTS, 1 + FACTORS), np.float32)
    table[:, 1:] = random.normal(0, 0.05, (INPUTS, FACTORS))
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), table)
    seen = np.full_like(table, 1e-6)
    for _ in range(-(-STEPS * BATCH // len(labels)) if len(labels) else 0):
        order = random.permutation(len(labels))
        for k in range(0, len(order), BATCH):
            rows = order[k:k + BATCH]
            part = _take(x, rows)
            _, sums = model.sums(part)
            error = np.repeat(model.score(part) - labels[rows], np.diff(part.bounds)).astype(np.float32)
            own = part.value[:, None]
            vectors = np.repeat(sums, np.diff(part.bounds), axis=0) - table[part.index, 1:] * own
            step = np.concatenate([own, own * vectors], axis=1) * error[:, None]
            by_input = np.argsort(part.index, kind="stable")
            used, first = np.unique(part.index[by_input], return_index=True)
            slope = np.add.reduceat(step[by_input], first, axis=0) / len(rows) + DECAY * table[used]
            seen[used] += slope ** 2
            table[used] -= RATE * slope / np.sqrt(seen[used])
    return model


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words.slices(batch["text"]):
            x = inputs_of(texts)
            cuts = pa.array(x.bounds.astype(np.int32))
            yield pa.record_batch([batch["label"].slice(texts.first, len(texts)), pa.ListArray.from_arrays(cuts, pa.array(x.index.astype(np.int32))),
                                   pa.ListArray.from_arrays(cuts, pa.array(x.value))], ["label", "index", "value"])


def train(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on the texts of ``docs (doc_id, text)`` with a 0 or 1 in ``labels (doc_id, label)``.

    Of more than ``TRAINING_ROWS`` labels, those with the smallest hash of their id are taken. Null
    labels are ignored; without any label every text scores 0.5.
    """
    chosen = (labels.where("label is not null").select("doc_id", F.col("label").cast("double"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").orderBy("doc_id").select("label", "text")
    found = map_batches(rows, _extract, "label double, index array<int>, value array<float>").toArrow().combine_chunks()
    index, value = (found[c].combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.float32())) for c in ("index", "value"))
    sizes = index.value_lengths().to_numpy() if found.num_rows else np.empty(0, np.int64)
    x = Inputs(index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
    return fit(x, found["label"].to_numpy())


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each row of ``docs``; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch["text"]):
                yield pa.record_batch([batch["doc_id"].slice(texts.first, len(texts)), pa.array(shared.value.score(inputs_of(texts)))],
                                      ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), score, "doc_id long, score double")
