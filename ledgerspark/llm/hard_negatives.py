"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The search is a threshold join. Anchors are taken in blocks of bounded size, and every block is held against
all rows. A task indexes its rows by dimension, without the leading dimensions in which a row is too short to
reach any threshold. Partial scores add up over the index; a pair goes on only if the norms of the parts left
out could still lift it to the threshold. Thresholds start high and are lowered only for windows that have not filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import map_batches, stored
from ledgerspark.llm.vectors import matrix, whole_vectors

#: Anchors of one pass over the rows, on average.
ANCHOR_BLOCK = 2048
#: Pairs whose partial scores a task holds at once.
PAIRS = 1 << 22
#: Dimensions are indexed in steps of this many.
STEP = 16
NO_LIMIT = np.iinfo(np.int64).max
FOUND = "anchor_id long, top long, vec_id long, score long"


@dataclass
class Windows:
    """Score windows to fill: for each, an anchor and the lowest and highest score that counts."""

    anchor_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    top: np.ndarray
    #: Whether rows of the anchor's own label count, or those of all others.
    own_label: bool

    def take(self, rows: np.ndarray) -> Windows:
        return replace(self, **{k: getattr(self, k)[rows] for k in ("anchor_id", "label", "vector", "low", "top")})


def _leading_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of the first 0, ``STEP``, 2 * ``STEP``, ... components of each vector."""
    squares = np.cumsum(vectors.astype(np.float64) ** 2, axis=1)[:, STEP - 1::STEP]
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), squares], axis=1))


def pairs_above(anchors: np.ndarray, low: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and exact inner product of all pairs that reach the anchor's ``low``."""
    a_norms, r_norms = _leading_norms(anchors), _leading_norms(rows)
    # In its first ``left_out`` steps a row is too short to reach the threshold of any anchor by them alone.
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.nanmin(np.where(low[:, None] > 0, low[:, None] / a_norms, 0), axis=0)
    left_out = (r_norms[:, 1:-1] < reach[1:-1]).cumprod(axis=1).sum(axis=1).astype(int)
    order = np.argsort(left_out, kind="stable")
    rows, r_norms, left_out = rows[order], r_norms[order], left_out[order]
    # Sums of whole numbers below 2 ** 53 are exact in doubles, which multiply much faster.
    kind = np.float64 if a_norms[:, -1].max() * r_norms[:, -1].max() < 2 ** 53 else np.int64
    a, r = anchors.astype(kind), rows.astype(kind)
    score = np.zeros((len(a), len(r)), kind)
    for step in range(-(-a.shape[1] // STEP)):
        n, dims = np.searchsorted(left_out, step, "right"), slice(step * STEP, (step + 1) * STEP)
        score[:, :n] += a[:, dims] @ r[:n, dims].T
    rest = a_norms[:, left_out] * r_norms[np.arange(len(r)), left_out]
    at, row = np.nonzero(score + rest * (1 + 1e-9) >= low[:, None])
    exact = score[at, row].astype(np.int64)
    for step in range(left_out.max(initial=0)):
        open_ = np.flatnonzero(left_out[row] > step)
        dims = slice(step * STEP, (step + 1) * STEP)
        exact[open_] += (anchors[at[open_], dims] * rows[row[open_], dims]).sum(axis=1)
    enough = exact >= low[at]
    return at[enough], order[row[enough]], exact[enough]


def _best(found: np.ndarray, size: int) -> np.ndarray:
    """Of ``found`` (window, id, score) the first ``size`` of each window: highest scores, then smallest ids."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < size]


def _search(rows: DataFrame, windows: Windows, size: int) -> DataFrame:
    """The first ``size`` rows in each window."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        best, low, block = np.empty((3, 0), np.int64), w.low.copy(), max(1, PAIRS // len(w.low))
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            vectors = matrix(batch["vector"], w.vector.shape[1])
            for k in range(0, len(ids), block):
                at, row, score = pairs_above(w.vector, low, vectors[k:k + block])
                row += k
                fits = ((w.label[at] == labels[row]) == w.own_label) & (w.anchor_id[at] != ids[row]) & (score <= w.top[at])
                best = _best(np.concatenate([best, np.stack([at, ids[row], score])[:, fits]], axis=1), size)
                # Once a window is full here, only rows that score as high as its last one matter.
                full = np.flatnonzero(np.bincount(best[0], minlength=len(low)) == size)
                low[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.record_batch([pa.array(w.anchor_id[best[0]]), pa.array(w.top[best[0]]), pa.array(best[1]), pa.array(best[2])],
                              ["anchor_id", "top", "vec_id", "score"])

    place = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "vec_id")
    return map_batches(rows, search, FOUND).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= size)


def fill_windows(rows: DataFrame, windows: Windows, lows: np.ndarray, size: int) -> DataFrame:
    """The first ``size`` rows in each window (all, if fewer), as ``anchor_id, top, vec_id, score, rank``.

    ``lows`` has a row of thresholds for each pass, falling; the last are the lowest scores that count. Windows that
    are full after a pass take no part in later ones.
    """
    done = [rows.sparkSession.createDataFrame([], FOUND + ", rank int")]
    for k in range(len(lows)):
        if not len(windows.low):
            break
        found = stored(_search(rows, replace(windows, low=lows[k]), size), "windows")
        if k == len(lows) - 1:
            done.append(found)
            break
        full = found.where(F.col("rank") == size).select("anchor_id", "top").collect()  # of one block of anchors
        full = {tuple(row) for row in full}
        is_full = np.array([pair in full for pair in zip(windows.anchor_id.tolist(), windows.top.tolist(), strict=True)])
        done.append(found.withColumn("_n", F.count("*").over(Window.partitionBy("anchor_id", "top"))).where(F.col("_n") == size).drop("_n"))
        windows, lows = windows.take(~is_full), lows[:, ~is_full]
    return reduce(DataFrame.union, done)


def _percent(score: np.ndarray, share: int) -> np.ndarray:
    """The lowest whole number that is at least ``share`` percent of each score."""
    return -(-share * score // 100)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, size: int = 64) -> DataFrame:
    """Negatives for each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, vector``; scores are inner products of whole-number vectors (see ``whole_vectors``,
    which also says which rows are left out; so are those with a null id or label). An anchor's positives are its
    first ``positives`` other rows of the same label, highest scores first, ties by smaller id. Of the rows with another
    label that score at least ``share`` percent of the positive and no more than it, the first ``negatives`` are returned.
    An anchor id that occurs repeatedly counts once, and is never its own partner; other repeated rows are rows of
    their own. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").where("vec_id is not null and label is not null")
    rows = stored(whole_vectors(vectors, size), "vectors")
    once = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(once.select("vec_id", "row.*"), "anchors")
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    mined = [rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")]
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        ids, labels, vector = table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"], size)
        own = (vector ** 2).sum(axis=1)
        lows = np.stack([_percent(own, 50), _percent(own, 25), np.full(len(own), -NO_LIMIT)])
        found = fill_windows(rows, Windows(ids, labels, vector, own, np.full(len(own), NO_LIMIT), True), lows, positives)
        partners = stored(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        tops = partners.select("anchor_id", "positive_score").where("positive_score >= 0").distinct().orderBy("anchor_id", "positive_score").toArrow()
        at, top = np.searchsorted(ids, tops["anchor_id"].to_numpy()), tops["positive_score"].to_numpy()
        lows = np.stack([_percent(top, (100 + share) // 2), _percent(top, share)])
        found = fill_windows(rows, Windows(ids[at], labels[at], vector[at], top, top, False), lows, negatives)
        found = found.select("anchor_id", F.col("top").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        mined.append(partners.join(found, ["anchor_id", "positive_score"]).select(mined[0].columns))
    return reduce(DataFrame.union, mined)
