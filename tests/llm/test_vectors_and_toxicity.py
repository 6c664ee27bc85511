"""Clusters and hard negatives against brute force, the toxicity network against finite differences and held-out texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import clustering, hard_negatives, toxicity, words

SCHEMA = "vec_id long, label int, vector array<double>, cluster string, top string"


def vectors(spark, rows):
    """Rows with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def some_vectors(n, size, labels=3, seed=0):
    random_ = np.random.default_rng(seed)
    rows = [(k, int(random_.integers(labels)), (random_.integers(-9, 10, size) / 20).tolist()) for k in range(n)]
    # Ties: every fifth vector is the same.
    rows = [(k, label, rows[0][2] if k % 5 == 0 else v) for k, label, v in rows]
    odd = [(n, None, rows[1][2]), (n + 1, 1, None), (n + 2, 1, rows[1][2][:-1]), (n + 3, 1, [*rows[1][2][:-1], None]),
           (n + 4, 1, [*rows[1][2][:-1], float("nan")]), (n + 5, 1, [float("inf"), *rows[1][2][1:]]), (n + 6, 1, [])]
    return rows, odd


def whole(vector):
    return np.floor(np.array(vector) * 256).astype(int)


def test_clusters_equal_brute_force(spark):
    rows, odd = some_vectors(90, 6)
    full = {k: whole(v) for k, _, v in [*rows, odd[0]]}
    order = sorted(full, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [full[k] for k in order[:7]]

    def nearest(v):
        return min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids))

    for _ in range(3):
        members = {}
        for v in full.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [sum(members[k]) // len(members[k]) if k in members else c for k, c in enumerate(centroids)]
    expected = {k: nearest(v) for k, v in full.items()}
    got = clustering.cluster_vectors(vectors(spark, rows + odd), 7, 3, seed=1, size=6).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == expected and len(got) == len(expected)
    for row in got:
        assert row.centroid == centroids[row.cluster].tolist()
        assert row.cluster_inertia == sum(d for d, c in expected.values() if c == row.cluster)
        assert row.inertia == sum(d for d, _ in expected.values())


def test_few_and_no_vectors_cluster(spark):
    two = vectors(spark, [(1, 0, [0.5, 0.25]), (1, 0, [0.5, 0.25]), (None, 0, [9.0, 9.0])])
    assert {(r.vec_id, r.distance) for r in clustering.cluster_vectors(two, 5, 2, size=2).collect()} == {(1, 0), (None, 0)}
    assert clustering.cluster_vectors(two.limit(0), 5, 2, size=2).count() == 0
    with pytest.raises(Exception, match="component is beyond"):
        clustering.cluster_vectors(vectors(spark, [(1, 0, [1e30, 0.0])]), 2, 1, size=2).count()


def expected_negatives(rows, is_anchor, share=80):
    out = set()
    score = {a: {b: int(whole(v) @ whole(w)) for b, _, w in rows} for a, _, v in rows if is_anchor(a)}
    label = {k: lab for k, lab, _ in rows}
    for a, scores in score.items():
        order = sorted((b for b in scores if b != a), key=lambda b: (-scores[b], b))
        for p in [b for b in order if label[b] == label[a]][:5]:
            fits = [b for b in order if label[b] != label[a] and share * scores[p] <= 100 * scores[b] <= 100 * scores[p]]
            out |= {(a, p, rank, b, scores[p], scores[b]) for rank, b in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("size", [6, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)  # several blocks of anchors
    rows, odd = some_vectors(150, size, seed=size)
    got = hard_negatives.mine_hard_negatives(vectors(spark, rows + odd), F.col("vec_id") % 6 == 0, size=size)
    expected = expected_negatives(rows, lambda k: k % 6 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected


def test_pairs_above_a_threshold_are_complete():
    random_ = np.random.default_rng(3)
    anchors, rows = (random_.normal(0, 1, (n, 64)) * np.linspace(0.1, 3, 64) * 40 for n in (20, 300))
    anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    exact = anchors @ rows.T
    for low in (np.quantile(exact, 0.99, axis=1).astype(np.int64), np.full(20, -hard_negatives.NO_LIMIT)):
        at, row, score = hard_negatives.pairs_above(anchors, low, rows)
        assert set(zip(at, row, strict=True)) == set(zip(*np.nonzero(exact >= low[:, None]), strict=True))
        assert (score == exact[at, row]).all()


def test_no_anchors_give_no_negatives(spark):
    rows, _ = some_vectors(10, 4)
    assert hard_negatives.mine_hard_negatives(vectors(spark, rows), F.lit(False), size=4).count() == 0


def test_windows_cover_every_word():
    counts = np.array([0, 1, 47, 48, 49, 72, 73, 500])
    text, start = toxicity.window_starts(counts)
    for k, n in enumerate(counts):
        covered = {w for s in start[text == k] for w in range(s, min(n, s + toxicity.WINDOW))}
        assert covered == set(range(n)) and (start[text == k] < max(n, 1)).all()


def test_slopes_equal_finite_differences():
    texts = pa.array(["one small text of seven words here", "", "two three four" * 30, None, "a b c " * 40])
    w = toxicity.windows_of(next(words.slices(texts)))
    net = toxicity.Network(np.sort(w.hashes[:5]), np.random.default_rng(0))
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    labels, slots = np.arange(len(w.at)) % 2, net.slots(w.hashes)

    def loss():
        logit = net.logits(w)
        return np.mean(np.log1p(np.exp(logit)) - labels * logit)

    for name, slope in net.slopes(slots, w.runs, w.bounds, w.at, labels).items():
        values, at = net.p[name].reshape(-1), np.abs(slope).argmax()
        before = values[at]
        values[at] = before + 1e-3
        above = loss()
        values[at] = before - 1e-3
        assert slope.ravel()[at] == pytest.approx((above - loss()) / 2e-3, rel=1e-2)
        values[at] = before


def test_toxic_texts_are_told_apart(spark):
    """Made-up texts; made-up insults, about one in sixty words, make them toxic."""
    draw = random.Random(5)
    rows = []
    for k in range(400):
        said = [f"w{draw.randrange(900)}" for _ in range(draw.randrange(30, 200))]
        if k % 4 == 0:
            for at in draw.sample(range(len(said)), 1 + len(said) // 60):
                said[at] = draw.choice(["grobnik", "flurzig", "Snorbart"])
        rows.append((k, " ".join(said), "extra", 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    network = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, network).collect()}
    held = [(scores[k] >= 0.3) == (k % 4 == 0) for k in range(300, 400)]
    assert sum(held) >= 95
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "..."), (3, "Snorbart"), (4, "w1 " * 30_000)], "doc_id long, text string")
    got = [(r.doc_id, r.score) for r in toxicity.score_documents(odd, network).collect()]
    assert len(got) == 5 and got[0] == got[1] and all(0 <= s <= 1 for _, s in got)
    nothing = toxicity.train(docs.limit(0), labels)
    assert {r.score for r in toxicity.score_documents(odd, nothing).collect()} == {0.5}
