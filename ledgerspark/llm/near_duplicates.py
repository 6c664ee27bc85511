"""Near-duplicate documents: SetSketch registers, banded candidates, joint likelihood, exact check.

A document is the set of its distinct 5-word shingles. Each of its 128 registers holds the
exponentially spaced, truncated minimum of one hash function over the set, so the registers of
parts merge by maximum and similar sets agree in many registers. Documents that agree in a band of
registers are candidates. The likelihood of how many registers are equal, higher or lower rules out
hopeless pairs, and the rest are compared on their full sets.

Candidates in a band are not expanded into all pairs. Each document is first compared with the hub
of its band, and what these links join needs no further comparison. Candidates that this leaves in
different groups must share one of their rarest shingles: a set of n has to share six sevenths of
itself with a larger one, so the rarest seventh cannot all differ. They meet on those shingles, and
how far down the order they first meet bounds what they can have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import words
from ledgerspark.llm.components import connected_components
from ledgerspark.llm.tables import map_batches, split_by_ids, stored, without_ids

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
REGISTERS = 128
BAND = 4
#: Ratio of neighbouring register limits, and the register of a minimum of 1. Registers take 16 bits; with
#: wider steps unrelated sets would agree in a band by chance, and their pairs grow as the square of the input.
BASE = 1.001
ORIGIN = 2800
#: The table that counts how common shingles are has 2 ** COUNT_BITS places (8 MB).
COUNT_BITS = 20


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set; those of a union are the larger of both registers."""
    factors = (words.weights(REGISTERS) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    found = np.zeros(REGISTERS, np.uint16)
    for k in range(0, len(shingles), 2048):
        low = (shingles[k:k + 2048] >> np.uint64(32)).astype(np.uint32)
        least = (low[:, None] * factors).min(axis=0)
        waits = -np.log1p(-(least + 0.5) / 2.0**32)
        part = np.clip(np.floor(1 + ORIGIN - np.log(waits) / np.log(BASE)), 0, 65535)
        found = np.maximum(found, part.astype(np.uint16))
    return found


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, marks, sketches = [], [], []
        for texts in words.slices(batch["text"]):
            for shingles in words.shingle_sets(texts, SHINGLE_WORDS):
                sizes.append(len(shingles))
                total = [shingles.sum(dtype=np.uint64), words.scramble(shingles + np.uint64(1)).sum(dtype=np.uint64)]
                marks.append(np.array(total, np.uint64).tobytes())
                sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                               pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "same", "registers"])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document: set size, a mark that equal sets share, and the registers (null for an empty set)."""
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       _sketch, "doc_id long, n_shingles long, same binary, registers binary")


def _bands(sketches: DataFrame) -> DataFrame:
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", 2 * k * BAND + 1, 2 * BAND))
                      for k in range(REGISTERS // BAND)])
    return sketches.select("doc_id", F.explode(bands).alias("band"))


def plausible(higher: np.ndarray, lower: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether register counts leave room for the wanted similarity.

    ``higher`` and ``lower`` count the registers of set a above and below those of set b. With the
    sizes known, each similarity gives both events a probability. A pair is ruled out when the best
    similarity of at least the threshold is ``exp(15)`` times less likely than the best of all.
    """
    share = size_a / (size_a + size_b)
    grid = np.linspace(0, 1, 101)[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    above, below = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    equal = np.clip(1 - above - below, 1e-12, 1)
    fit = higher * np.log(above) + lower * np.log(below) + (REGISTERS - higher - lower) * np.log(equal)
    return fit[grid[:, 0] >= SIMILARITY_PERCENT / 100].max(axis=0) >= fit.max(axis=0) - 15


def _rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b"))
        keep = plausible((a > b).sum(axis=1), (a < b).sum(axis=1), batch["size_a"].to_numpy(), batch["size_b"].to_numpy())
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _plausible_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs that neither their set sizes nor their registers rule out."""
    side = {x: sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"size_{x}"),
                               F.col("registers").alias(f"registers_{x}")) for x in "ab"}
    joined = pairs.join(side["a"], "a").join(side["b"], "b").where(
        f"100 * least(size_a, size_b) >= {SIMILARITY_PERCENT} * greatest(size_a, size_b)")
    return map_batches(joined, _rule_out, "a long, b long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, hub = None, None
    for batch in batches:
        keep, hubs = [], batch["b"].to_pylist()
        for texts in words.slices(batch["text_a"]):
            for shingles in words.shingle_sets(texts, SHINGLE_WORDS):
                row = len(keep)
                if last != hubs[row]:
                    text = next(words.slices(batch["text_b"].slice(row, 1)))
                    last, hub = hubs[row], next(words.shingle_sets(text, SHINGLE_WORDS))
                common = len(np.intersect1d(shingles, hub, assume_unique=True))
                keep.append(100 * common >= SIMILARITY_PERCENT * (len(shingles) + len(hub) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for texts in words.slices(batch["text"]):
            for shingles in words.shingle_sets(texts, SHINGLE_WORDS):
                np.add.at(counts, _bucket(shingles), 1)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])


def _rarest_shingles(texts: DataFrame) -> DataFrame:
    """Of each text the rarest quarter of its shingles, with their positions in the order of rarity.

    Rarity is counted over all ``texts`` in a table of fixed size, where shingles may share a place;
    any order that is the same for all texts is correct, a good one leaves fewer candidates.
    """
    counted = map_batches(texts.select("text"), _count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    table = np.zeros(1 << COUNT_BITS, np.int64)
    table[found["bucket"].to_numpy()] = found["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in words.slices(batch["text"]):
                sizes, rarest = [], []
                for shingles in words.shingle_sets(part, SHINGLE_WORDS):
                    order = np.argsort(shared.value[_bucket(shingles)], kind="stable")
                    sizes.append(len(shingles))
                    rarest.append(shingles[order[:len(shingles) * (100 - SIMILARITY_PERCENT) // 100 + 1]])
                lengths = [len(x) for x in rarest]
                rows = np.repeat(np.arange(len(part)), lengths)
                yield pa.record_batch(
                    [*(batch[c].take(pa.array(rows + row)) for c in ("doc_id", "component")), pa.array(np.repeat(sizes, lengths)),
                     pa.array(np.concatenate(rarest).view(np.int64)), pa.array(np.concatenate([np.arange(x) for x in lengths]))],
                    ["doc_id", "component", "size", "shingle", "place"])
                row += len(part)

    return map_batches(texts, pick, "doc_id long, component long, size long, shingle long, place long")


def _pairs_across(rarest: DataFrame) -> DataFrame:
    """Pairs of different components whose rarest shingles leave room for the wanted similarity."""
    a, b = rarest.where("7 * place <= size").alias("a"), rarest.alias("b")
    return (a.join(b, F.expr("""a.shingle = b.shingle and a.component != b.component
                and (a.size < b.size or a.size = b.size and a.doc_id < b.doc_id) and 4 * a.size >= 3 * b.size
                and 7 * least(a.size - a.place, b.size - b.place) >= 3 * (a.size + b.size)"""))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with both texts; rows of the same ``b`` come together."""
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    return stored(map_batches(_with_texts(pairs, texts), _compare, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs (doc_id, text)``: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least 0.75; a
    component is what links connect, named by its smallest id, and only that document is kept.
    A-Z count as lower case. A text of one to four words is one shingle; a null, empty or blank text
    has none and stays alone. ``doc_id`` must be unique and not null. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(sketch_documents(docs), "sketches")
    # Equal sets share one representative, the smallest id; only representatives are compared.
    equal = sketches.where("registers is not null").groupBy("same", "n_shingles").agg(
        F.min_by(F.struct("doc_id", "registers"), "doc_id").alias("first"))
    firsts = stored(equal.select("same", "n_shingles", "first.*"), "distinct-sets")

    bands = _bands(firsts)
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = stored(bands.join(hubs, "band").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct(), "stars")
    ids = stored(stars.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    texts = stored(split_by_ids(docs, ids)[0].join(ids, "doc_id", "left_semi"), "candidate-texts")
    links = _links(_plausible_pairs(stars, firsts), texts)
    groups = connected_components(links)

    named = texts.join(groups, texts.doc_id == groups.id, "left").select(
        "doc_id", "text", F.coalesce("component", "doc_id").alias("component"))
    across = _pairs_across(stored(_rarest_shingles(named), "rarest-shingles"))
    groups = connected_components(links.union(_links(_plausible_pairs(across, firsts), texts)))

    named = firsts.join(groups, firsts.doc_id == groups.id, "left").select(
        "same", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    return (sketches.join(named, ["same", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose document is the first of its group.

    Rows that agree in ``doc_id`` and ``text`` count once. Rows without an id stay, each text once.
    """
    firsts = without_ids(docs, stored(near_duplicate_groups(docs).where("doc_id is not null and not kept").select("doc_id").distinct(), "duplicates"))
    repeated = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    # Only the few texts that may have a repeated id are moved.
    possible, others = split_by_ids(firsts, repeated)
    return others.union(possible.dropDuplicates(["doc_id", "text"]))
