"""Quality rules for texts: length, symbols, repeated lines and words, and a suffix-array test for repetition.

The suffix array covers the words of a text. Only suffixes whose first ``SEED_WORDS`` words occur
elsewhere in the text can start a repeated substring of that length, so only these are sorted, by
prefix doubling. The longest common prefixes of neighbours in that order bound the intervals of
maximal repeated substrings; each suffix contributes the span of the longest interval that it lies
in. A text is rejected when these spans together cover too much of it or when one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import words
from ledgerspark.llm.tables import map_batches

SEED_WORDS = 4
#: Rejected above these: the share of words in repeated substrings, and the words of the longest repeat.
MAX_COVERED_PERCENT = 50
MAX_REPEAT_WORDS = 200
#: Rejected below this many words, or above this share of words in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
            covered_words long, longest_repeat long, base_failed boolean, kept boolean"""


def _in_rows(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal spans of the same row."""
    return words.scramble(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a span."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which] > 1


def repeated_spans(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a maximal repeated substring of a row starts, and the length of the longest there."""
    at, keys = words.windows(hashes, bounds, SEED_WORDS)
    n, rows = len(hashes), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    suffixes = at[_repeated(_in_rows(keys, rows[at]))]
    if len(suffixes) == 0:
        return suffixes, suffixes
    ends = bounds[rows + 1]

    # Ranks by the first SEED_WORDS words, for the suffixes and for what follows those words. Equal ones share a rank.
    places = np.union1d(suffixes, suffixes[suffixes + SEED_WORDS < ends[suffixes]] + SEED_WORDS)
    columns = [rows[places]]
    for k in range(SEED_WORDS):
        inside = places + k < ends[places]
        columns.append(np.where(inside, hashes[np.minimum(places + k, n - 1)], np.uint64(0)))
    order = np.lexsort(columns[::-1])
    opens = np.concatenate([[True], np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)])
    rank = np.zeros(n + 1, np.int64)
    rank[places[order]] = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0)) + 1
    ranks, size, live = [rank], SEED_WORDS, suffixes
    while True:
        live = live[_repeated(rank[live])]
        if len(live) == 0:
            break
        after = np.where(live + size < ends[live], rank[np.minimum(live + size, n)], 0)
        order = np.lexsort([after, rank[live]])
        live, old, after = live[order], rank[live[order]], after[order]
        first = np.concatenate([[True], old[1:] != old[:-1]])
        opens = first | np.concatenate([[True], after[1:] != after[:-1]])
        index = np.arange(len(live))
        rank = rank.copy()
        rank[live] = old + np.maximum.accumulate(np.where(opens, index, 0)) - np.maximum.accumulate(np.where(first, index, 0))
        ranks.append(rank)
        size *= 2
    order = np.argsort(rank[suffixes])
    left, right = suffixes[order[:-1]], suffixes[order[1:]]
    common = np.zeros(len(left), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        i, j = np.minimum(left + common, n), np.minimum(right + common, n)
        same = (ranks[k][i] == ranks[k][j]) & (ranks[k][i] > 0)
        common += np.where(same, SEED_WORDS << k, 0)
    going = common > 0
    for _ in range(SEED_WORDS - 1):
        i, j = left + common, right + common
        going &= (i < ends[left]) & (j < ends[right])
        going[going] = hashes[i[going]] == hashes[j[going]]
        common += going
    longest = np.zeros(len(suffixes), np.int64)
    longest[:-1] = common
    longest[1:] = np.maximum(longest[1:], common)
    return suffixes[order], longest


def measure(texts: words.Texts) -> dict[str, np.ndarray]:
    """The figures of each text that the rules look at."""
    found = words.find_words(texts)
    n, rows, bounds = len(found.hashes), found.rows, found.bounds

    def per_row(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])

    letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    chars = letters[found.ends] - letters[found.starts]
    at, triples = words.windows(found.hashes, bounds, 3)
    again = at[_repeated(_in_rows(triples, rows[at]))] if len(at) else at

    line_starts, line_ends, line_bounds = words.runs(texts.data != 10, texts.offsets)
    with_word = np.searchsorted(found.starts, line_ends) > np.searchsorted(found.starts, line_starts)
    line_rows = np.repeat(np.arange(len(texts)), np.diff(line_bounds))[with_word]
    lines = _in_rows(words.span_hashes(texts.data, line_starts, line_ends)[with_word], line_rows)
    firsts = np.unique(lines, return_index=True)[1]
    count = len(texts)

    suffixes, lengths = repeated_spans(found.hashes, bounds)
    longest = np.zeros(count, np.int64)
    np.maximum.at(longest, rows[suffixes], lengths)
    return {
        "n_words": np.diff(bounds),
        "word_chars": per_row(chars, bounds),
        "n_symbols": per_row(_SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(line_rows, minlength=count) - np.bincount(line_rows[firsts], minlength=count),
        "n_repeat_words": per_row(_covered(again, 3, n), bounds),
        "covered_words": per_row(_covered(suffixes, lengths, n), bounds),
        "longest_repeat": longest,
    }


def verdicts(texts: words.Texts) -> dict[str, np.ndarray]:
    """The figures of each text, whether it fails the simple rules, and whether it is kept."""
    found = measure(texts)
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
    fine = ((100 * found["covered_words"] <= MAX_COVERED_PERCENT * found["n_words"])
            & (found["longest_repeat"] <= MAX_REPEAT_WORDS))
    return {**found, "base_failed": failed, "kept": fine & ~failed}


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words.slices(batch["text"]):
            columns = {"doc_id": batch["doc_id"].slice(texts.first, len(texts)), **verdicts(texts)}
            yield pa.record_batch([pa.array(x) for x in columns.values()], list(columns))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words.slices(batch["text"]):
            yield batch.slice(texts.first, len(texts)).filter(pa.array(verdicts(texts)["kept"]))


def judge_repetition(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)`` with the figures of its text and whether it is ``kept``.

    A null, empty or blank text has no words and fails. Repeated rows are judged alike. Lines are
    cut at newlines only and compared whole; blank lines do not count. Other columns are ignored.
    """
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), _judge, SCHEMA)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` passes the rules."""
    return map_batches(docs, _keep, docs.schema)
