"""Benchmark passages in training texts: n-gram seeds, then Smith-Waterman alignment.

Words are compared in lower case and without punctuation. The 3-word grams of the benchmark items
are looked up in every text. An item's seeds are those that are rare among the items: a stock phrase of many
items says little about which of them a text holds. How many texts hold a gram plays no part, since copies of
the item make its own grams frequent there. A text that holds two seeds of an item (or the only one of a
short item) is aligned with it word by word, so edited, shortened or extended copies score by how much of the item they keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm import words
from ledgerspark.llm.tables import map_batches, split_by_ids, stored, without_ids

GRAM_WORDS = 3
#: Alignment points of an equal word; another word in its place, or a word too many or too few, costs one.
MATCH = 2
#: A leak keeps at least this share of the points of a full copy.
MIN_SCORE = 0.5
#: A gram of more items than this is no seed, unless it is in the rarer half of an item's grams.
RARE_ITEMS = 10
#: The filter that texts are scanned with has 2 ** FILTER_BITS places (4 MB), whatever the size of the benchmark.
FILTER_BITS = 22


def _place(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _grams(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The rows and hashes of all grams of some texts."""
    found = words.find_words(texts.lower(), words.PUNCTUATION)
    at, grams = words.windows(found.hashes, found.bounds, GRAM_WORDS)
    return found.rows[at], grams


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words.slices(batch["text"]):
            rows, grams = _grams(texts)
            yield pa.record_batch([batch["item_id"].take(pa.array(rows + texts.first)), pa.array(grams.view(np.int64))],
                                  ["item_id", "gram"])


def gram_hits(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """``(doc_id, gram)`` for the texts that hold one of ``grams (gram)``, and a few that only seem to."""
    places = grams.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("place")).distinct().toArrow()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[places["place"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch["text"]):
                rows, found = _grams(texts)
                hit = shared.value[_place(found)]
                pairs = np.unique(np.stack([rows[hit] + texts.first, found[hit].view(np.int64)]), axis=1)
                yield pa.record_batch([batch["doc_id"].take(pa.array(pairs[0])), pa.array(pairs[1])], ["doc_id", "gram"])

    return map_batches(docs, scan, "doc_id long, gram long")


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment of two word sequences: its points, and where it starts and ends in ``text``.

    Each number of a row of the alignment table holds the points in its upper and the start in its lower half.
    """
    n = len(text)
    point, gaps = np.int64(1 << 32), np.arange(n + 1, dtype=np.int64) << 32
    fresh = np.arange(n + 1, dtype=np.int64)
    row, best, end = fresh.copy(), np.int64(0), 0
    for word in item:
        step = np.maximum(fresh, row - point)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, MATCH, -1) * point)
        row = np.maximum(np.maximum.accumulate(step + gaps) - gaps, fresh)
        top = int(np.argmax(row >> 32))
        if row[top] >> 32 > best >> 32:
            best, end = row[top], top
    return int(best >> 32), int(best & 0xFFFFFFFF), end


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, starts, ends = [], [], []
        items = batch["item_text"]
        for texts in words.slices(batch["text"]):
            found = words.find_words(texts.lower(), words.PUNCTUATION)
            letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            for row in range(len(texts)):
                item = words.find_words(next(words.slices(items.slice(texts.first + row, 1))).lower(), words.PUNCTUATION)
                a, b = found.bounds[row:row + 2]
                points, start, end = align(found.hashes[a:b], item.hashes)
                origin = letters[texts.offsets[row]]
                scores.append(points / (MATCH * len(item.hashes)))
                starts.append(letters[found.starts[a + start]] - origin if points else 0)
                ends.append(letters[found.ends[a + end - 1]] - origin if points else 0)
        yield pa.record_batch([batch["doc_id"], batch["item_id"], pa.array(scores, pa.float64()),
                               pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                              ["doc_id", "item_id", "score", "start", "end"])


def seeds_of(grams: DataFrame) -> DataFrame:
    """The rare ones among the distinct ``grams (item_id, gram)``, with the number of the item's seeds in ``seeds``."""
    held = grams.join(grams.groupBy("gram").agg(F.count("*").alias("_items")), "gram")
    item = Window.partitionBy("item_id")
    ranked = held.withColumns({"_rank": F.row_number().over(item.orderBy("_items", "gram")), "_grams": F.count("*").over(item)})
    rare = ranked.where((F.col("_items") <= RARE_ITEMS) | (2 * F.col("_rank") <= F.col("_grams") + 1))
    return rare.select("item_id", "gram", F.count("*").over(item).alias("seeds"))


def candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs ``(doc_id, item_id)`` that share enough seeds to be aligned."""
    grams = stored(map_batches(items, _item_grams, "item_id long, gram long").distinct(), "item-grams")
    seeds = stored(seeds_of(grams), "seeds")
    hits = stored(gram_hits(docs, seeds), "gram-hits")
    return stored(hits.join(seeds, "gram").groupBy("doc_id", "item_id").agg(F.count("*").alias("n"), F.first("seeds").alias("seeds"))
                  .where("n >= least(2, seeds)").select("doc_id", "item_id"), "candidates")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per text of ``docs (doc_id, text)`` and item of ``benchmark (item_id, text)`` that it holds.

    ``score`` is the share of alignment points of a full copy, ``start`` and ``end`` the characters of
    the best aligned passage. Null and empty texts hold nothing, and an item of fewer than three words
    is never found. An item that occurs twice in a text is reported once. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    pairs = candidates(docs, items)
    texts = split_by_ids(docs, pairs)[0].join(pairs, "doc_id").join(items.withColumnRenamed("text", "item_text"), "item_id")
    return map_batches(texts.select("doc_id", "text", "item_id", "item_text"), _align_pairs,
                       "doc_id long, item_id long, score double, start long, end long").where(F.col("score") >= MIN_SCORE)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    return without_ids(docs, stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks"))
