"""Byte-level BPE encoding and decoding with a transducer lexicon of the corpus's frequent words.

Texts are cut into pieces (a word with the space before it, a number, punctuation, white space) by
character classes. Frequent pieces are counted over the whole corpus and compiled with their ids
into a minimal transducer; the distinct pieces of a slice of texts are looked up in it together, and
the merge rules are applied exactly to those it lacks. The ids equal those of the tokenizer whose
JSON file is given, also for special tokens that occur in a text.
"""

from __future__ import annotations

import json
import tempfile
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import words
from ledgerspark.llm.lexicon import Lexicon, compile_lexicon
from ledgerspark.llm.tables import map_batches

#: Texts are encoded in slices of about this size; more text shares more pieces but takes more memory.
SLICE_BYTES = 3 << 20
#: A piece is frequent from this share of all pieces of some slice; the lexicon takes the most frequent.
FREQUENT = 2e-5
LEXICON_PIECES = 50_000
LONGEST_FREQUENT = 32

LETTER, NUMBER, SPACE, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that form a piece with the apostrophe before them.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
NO_MERGE = 1 << 40


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            kinds[code] = LETTER if kind == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


class Vocabulary:
    """Merge rules and token bytes of a byte-level BPE tokenizer file, as arrays of fixed size."""

    def __init__(self, file: str):
        spec = json.loads(Path(file).read_text(encoding="utf-8"))
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {text.encode(): number for text, number in special.items()}
        tokens = {number: bytes(byte_of[c] for c in text) for text, number in vocab.items()} | {
            number: text for text, number in self.special.items()}
        table = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.token_starts = np.cumsum([0, *map(len, table)])
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.of_byte = np.array([vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in merges])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge rule for each pair of tokens; ``NO_MERGE`` where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NO_MERGE)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and tokens of many non-empty pieces; each round merges the best pair of every unfinished one

        wherever it occurs: a rule that uses the merged token always ranks lower."""
        lengths = ends - starts
        piece = np.repeat(np.arange(len(starts)), lengths)
        tokens = self.of_byte[data[np.arange(len(piece)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(tokens), NO_MERGE)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        rank[inner] = self.ranks(tokens[inner], tokens[inner + 1])
        while len(tokens):
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(tokens)))
            ready = np.repeat(best == NO_MERGE, sizes)
            if ready.any():
                done.append((piece[ready], tokens[ready]))
                piece, tokens, rank = piece[~ready], tokens[~ready], rank[~ready]
                best, sizes = best[best < NO_MERGE], sizes[best < NO_MERGE]
                if not len(tokens):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of overlapping pairs, as in a run of one letter, every other one is merged.
            opens = np.concatenate([[True], (np.diff(at) > 1) | (piece[at[1:]] != piece[at[:-1]])])
            at = at[(at - np.maximum.accumulate(np.where(opens, at, 0))) % 2 == 0]
            tokens[at] = self._merged[rank[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            piece, tokens, rank = piece[keep], tokens[keep], rank[keep]
            for left in (at - 1, at):
                left = left[left >= 0]
                right = np.minimum(left + 1, len(tokens) - 1)
                rank[left] = np.where((piece[left] == piece[right]) & (left < right), self.ranks(tokens[left], tokens[right]), NO_MERGE)
        pieces, tokens = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.empty(0, np.int64),) * 2
        return np.bincount(pieces, minlength=len(starts)), tokens[np.argsort(pieces, kind="stable")]


def _sections(texts: words.Texts, special: dict[bytes, int]) -> tuple[np.ndarray, dict[int, int]]:
    """Byte offsets that no piece crosses: ends of texts and of special tokens; and the tokens by start."""
    data, cuts, found = texts.data.tobytes(), [texts.offsets], {}
    for text, number in special.items():
        at = data.find(text)
        while at >= 0:
            end = at + len(text)
            if np.searchsorted(texts.offsets, at, "right") == np.searchsorted(texts.offsets, end, "left"):
                found[at] = number
                cuts.append(np.array([at, end]))
            at = data.find(text, end)
    return np.unique(np.concatenate(cuts)), found


def cut_pieces(texts: words.Texts, special: dict[bytes, int]) -> tuple[np.ndarray, dict[int, int]]:
    """Where the pieces of some texts start, in bytes, with the end of the last; and special tokens by start."""
    cuts, found = _sections(texts, special)
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if len(codes) == 0:
        return np.zeros(1, np.int64), found
    in_bytes = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    kinds = character_classes()[codes]
    edge = np.zeros(len(codes) + 1, bool)
    edge[np.searchsorted(in_bytes, cuts)] = True
    starts = edge.copy()
    starts[1:-1] |= kinds[1:] != kinds[:-1]
    # White space before a word gives its last character away: a space joins the word, others stand alone.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:-1])
    starts[last] = True
    starts[last[codes[last] == 32] + 1] = False
    quotes = np.flatnonzero((codes[:-1] == 39) & starts[:-2] & starts[1:-1] & ~edge[1:-1])
    for ending in CONTRACTIONS:
        fits = quotes[quotes + len(ending) < len(codes)]
        for k, letter in enumerate(ending, 1):
            fits = fits[(codes[fits + k] == ord(letter)) & ~edge[fits + k]]
        starts[fits + 1] = False
        starts[fits + 1 + len(ending)] = True
        quotes = np.setdiff1d(quotes, fits, assume_unique=True)
    pieces = in_bytes[starts]
    if found:
        inside = np.zeros(len(texts.data) + 1, bool)
        sizes = {number: len(text) for text, number in special.items()}
        for at, number in found.items():
            inside[at + 1:at + sizes[number]] = True
        pieces = pieces[~inside[pieces]]
    return pieces, found


def frequent_pieces(docs: DataFrame, vocabulary: Vocabulary) -> list[bytes]:
    """The most frequent pieces of all texts, at most ``LEXICON_PIECES``.

    A piece as frequent as ``FREQUENT`` in the corpus is so in at least one slice, so slices report no others.
    """
    special = vocabulary.special

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch["text"], SLICE_BYTES):
                starts, _ = cut_pieces(texts, special)
                hashes = words.span_hashes(texts.data, starts[:-1], starts[1:])
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                often = (counts > max(1, FREQUENT * len(hashes))) & (starts[first + 1] - starts[first] <= LONGEST_FREQUENT)
                data = texts.data.tobytes()
                yield pa.record_batch([pa.array([data[starts[k]:starts[k + 1]] for k in first[often]], pa.binary()),
                                       pa.array(counts[often])], ["piece", "n"])

    counts = map_batches(docs.select("text"), count, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [bytes(row.piece) for row in counts.orderBy(F.desc("n"), "piece").limit(LEXICON_PIECES).select("piece").collect()]


def lexicon_of(docs: DataFrame, vocabulary: Vocabulary) -> str:
    """Compile the frequent pieces of ``docs`` and send the file to all executors; return its name there."""
    pieces = frequent_pieces(docs, vocabulary)
    lengths = np.array([len(p) for p in pieces], np.int64)
    ends = np.cumsum(lengths)
    counts, ids = vocabulary.merge(np.frombuffer(b"".join(pieces), np.uint8), ends - lengths, ends)
    folder = tempfile.mkdtemp(prefix="lexicon-")
    file = Path(compile_lexicon(dict(zip(pieces, np.split(ids, np.cumsum(counts)[:-1]), strict=True)) if pieces else {}, folder))
    file = file.rename(file.with_name(f"{Path(folder).name}.npy"))
    docs.sparkSession.sparkContext.addFile(str(file))
    return file.name


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of many slices of ``pool``."""
    before = np.cumsum(lengths) - lengths
    return pool[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def encode_texts(texts: words.Texts, vocabulary: Vocabulary, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of some texts, and each text's range of ids."""
    starts, found = cut_pieces(texts, vocabulary.special)
    hashes = words.span_hashes(texts.data, starts[:-1], starts[1:])
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    place = lexicon.find(texts.data, starts[first], starts[first + 1])
    new = place < 0
    counts, merged = vocabulary.merge(texts.data, starts[first[new]], starts[first[new] + 1])
    pool = np.concatenate([lexicon.ids, merged, list(found.values())]).astype(np.int64)
    begin, length = lexicon.offsets[place], lexicon.offsets[place + 1 - new] - lexicon.offsets[place]
    begin[new], length[new] = len(lexicon.ids) + np.cumsum(counts) - counts, counts
    begin, length = begin[which], length[which]
    for k, at in enumerate(found):
        piece = np.searchsorted(starts, at)
        begin[piece], length[piece] = len(lexicon.ids) + len(merged) + k, 1
    bounds = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(starts, texts.offsets)]
    return _gather(pool, begin, length), bounds


def encoder(docs: DataFrame, tokenizer_file: str):
    """A step for Arrow batches that replaces ``text`` by ``ids``, an array of token ids (empty for a null text)."""
    shared = Vocabulary(tokenizer_file)
    name = lexicon_of(docs, shared)
    shared = docs.sparkSession.sparkContext.broadcast(shared)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(SparkFiles.get(name))
        for batch in batches:
            for texts in words.slices(batch["text"], SLICE_BYTES):
                ids, bounds = encode_texts(texts, shared.value, lexicon)
                rows = batch.slice(texts.first, len(texts))
                yield rows.set_column(rows.schema.get_field_index("text"), "ids", pa.ListArray.from_arrays(
                    pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))))

    return encode


def decoder(docs: DataFrame, tokenizer_file: str):
    """A step for Arrow batches that adds ``decoded``, the text of ``ids``; broken characters become U+FFFD."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = shared.value.token_starts
        for batch in batches:
            column = batch["ids"].fill_null([]) if batch["ids"].null_count else batch["ids"]
            ids = column.flatten().to_numpy()
            lengths = cuts[ids + 1] - cuts[ids]
            data = _gather(shared.value.token_bytes, cuts[ids], lengths).tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *column.value_lengths().to_pylist()])]
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return decode


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs (doc_id, text)`` as ``doc_id, ids``, with the token ids of each whole text.

    A null or empty text has no ids, repeated rows give repeated rows, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(docs, encoder(docs, tokenizer_file), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded (doc_id, ids)`` with the text of the ids in ``decoded``; empty for null or no ids. Repeated rows stay."""
    return map_batches(encoded.select("doc_id", "ids"), decoder(encoded, tokenizer_file),
                       "doc_id long, ids array<int>, decoded string")
