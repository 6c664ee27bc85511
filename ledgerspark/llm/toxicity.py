"""A toxicity score from a small bidirectional recurrent network that reads every text in overlapping windows.

Each word enters as the sum of what is known of the word itself and of its characters (runs of four letters), so that
unseen forms of a known word still count. Gated recurrent units read a window forwards and backwards, attention
pools their states into one, and the most toxic window decides the score of the text.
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

#: Words of a window, and from the start of one window to the next.
WINDOW, STRIDE = 48, 24
#: The network is fitted on at most this many labelled texts, and on this many evenly spaced windows of each.
TRAINING_ROWS, TRAINING_WINDOWS = 3000, 16
VOCABULARY = 20_000
#: A word is learned by itself if it occurs in this many training texts.
MIN_TEXTS = 3
RUN, RUN_BITS = 4, 13
INPUT, STATE = 12, 8
#: Rounds of learning, the texts of each at least, those of a step, and the first rate.
ROUNDS, ROUND_ROWS, BATCH, RATE = 7, 2500, 128, 0.01
#: The weight of a standard deviation by which a word leans towards toxic texts, before learning.
LEAN = 0.2
#: Share of the words of a training batch that are read by their characters alone.
HIDDEN_WORDS = 0.3


@dataclass
class Windows:
    """Windows over the words of some texts. ``at`` holds each one's distinct words, padded with their number."""

    #: The hash of each distinct word, its letter runs, and each word's range of runs.
    hashes: np.ndarray
    runs: np.ndarray
    bounds: np.ndarray
    at: np.ndarray
    #: The text of each window; texts without words have one empty window.
    text: np.ndarray


def window_starts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and first word of each window of texts with ``counts`` words; together they cover every word."""
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(counts)), n)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def windows_of(texts: words.Texts) -> Windows:
    found = words.find_words(texts.lower(), words.PUNCTUATION)
    hashes, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
    # Letter runs of the distinct words, each with a space before it.
    size = found.ends[first] - found.starts[first] + 1
    begin = np.cumsum(size) - size
    letters = texts.lower().data[np.maximum(_ranges(found.starts[first] - 1, size), 0)].astype(np.uint64)
    letters[begin] = 32
    runs = np.zeros(max(0, len(letters) - RUN + 1), np.uint64)
    for k in range(RUN):
        runs = runs << np.uint64(8) | letters[k:len(letters) - RUN + 1 + k]
    counts = np.maximum(size - RUN + 1, 0)
    runs = (words.scramble(runs[_ranges(begin, counts)]) >> np.uint64(64 - RUN_BITS)).astype(np.int32)

    text, start = window_starts(np.diff(found.bounds))
    place = (found.bounds[text] + start)[:, None] + np.arange(WINDOW)
    at = np.append(which, len(hashes))[np.where(place < found.bounds[text + 1][:, None], place, len(which))]
    return Windows(hashes, runs, np.concatenate([[0], np.cumsum(counts)]), at, text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """``words`` are the sorted hashes of the vocabulary, ``p`` the parameters; row 0 of ``p['word']`` is for other words."""

    def __init__(self, vocabulary: np.ndarray, random: np.random.Generator):
        self.words = vocabulary
        shapes = {"word": (len(vocabulary) + 1, INPUT), "run": (1 << RUN_BITS, INPUT), "input": (INPUT, 6 * STATE), "bias": (6 * STATE,),
                  "forward": (STATE, 3 * STATE), "backward": (STATE, 3 * STATE), "attention": (2 * STATE,), "output": (2 * STATE,), "base": (1,)}
        scale = {"word": 0.01, "run": 0.01, "bias": 0, "base": 0}
        self.p = {k: (random.normal(0, scale.get(k, 0.3), shape)).astype(np.float32) for k, shape in shapes.items()}

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary row of each word."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def embed(self, slots: np.ndarray, runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The input vector of each distinct word: its own and the mean of its letter runs."""
        out, n = self.p["word"][slots], np.diff(bounds)
        some = n > 0
        if some.any():
            out[some] += np.add.reduceat(self.p["run"][runs], bounds[:-1][some], axis=0) / n[some, None]
        return out

    def read(self, entered: np.ndarray, at: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, ...]:
        """The logit of each window, and what led to it: states by step and window, attention, and the pooled state.

        ``entered`` has a row for each distinct word with its share of the gates. ``keep`` collects each step's gates."""
        inside = (at < len(entered)).T.astype(np.float32)[:, :, None]
        # Windows without words are read as one unknown word.
        inside[0] = 1
        gates = np.concatenate([entered, self.p["bias"][None]])
        states = np.zeros((WINDOW, len(at), 2 * STATE), np.float32)
        for side, name in enumerate(("forward", "backward")):
            own, weights = np.ascontiguousarray(gates[:, side * 3 * STATE:(side + 1) * 3 * STATE]), self.p[name]
            h = np.zeros((len(at), STATE), np.float32)
            for t in range(WINDOW)[::-1 if side else 1]:
                a, u = own[at[:, t]], h @ weights
                zr = _sigmoid(a[:, :2 * STATE] + u[:, :2 * STATE])
                z, r = zr[:, :STATE], zr[:, STATE:]
                new = np.tanh(a[:, 2 * STATE:] + r * u[:, 2 * STATE:])
                if keep is not None:
                    keep.append((side, t, h, z, r, new, u[:, 2 * STATE:]))
                h = (new + z * (h - new)) * inside[t]
                states[t, :, side * STATE:(side + 1) * STATE] = h
        weight = np.where(inside[:, :, 0] > 0, states @ self.p["attention"], -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        return pooled @ self.p["output"] + self.p["base"], states, weight, pooled, inside

    def logits(self, w: Windows) -> np.ndarray:
        entered = self.embed(self.slots(w.hashes), w.runs, w.bounds) @ self.p["input"] + self.p["bias"]
        return self.read(entered, w.at)[0]

    def slopes(self, slots: np.ndarray, runs: np.ndarray, bounds: np.ndarray, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The slope of the mean logistic loss in each parameter, by backpropagation through both directions."""
        p, steps = self.p, []
        vectors = self.embed(slots, runs, bounds)
        logit, states, weight, pooled, inside = self.read(vectors @ p["input"] + p["bias"], at, steps)
        error = (_sigmoid(logit) - labels).astype(np.float32) / len(labels)
        out = {k: np.zeros_like(v) for k, v in p.items()}
        out["output"], out["base"] = error @ pooled, error.sum(keepdims=True)
        to_pooled = error[:, None] * p["output"]
        by_weight = np.einsum("tns,ns->tn", states, to_pooled)
        to_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        out["attention"] = np.einsum("tn,tns->s", to_score, states)
        to_state = weight[:, :, None] * to_pooled + to_score[:, :, None] * p["attention"]
        to_gates = np.zeros((len(slots) + 1, 6 * STATE), np.float32)
        last = None
        for side, t, h, z, r, new, u in reversed(steps):
            if side != last:
                carried, last = np.zeros_like(h), side
            d = (to_state[t, :, side * STATE:(side + 1) * STATE] + carried) * inside[t]
            dz, dn = d * (h - new) * z * (1 - z), d * (1 - z) * (1 - new ** 2)
            dr = dn * u * r * (1 - r)
            name = ("forward", "backward")[side]
            du = np.concatenate([dz, dr, dn * r], axis=1)
            out[name] += h.T @ du
            carried = d * z + du @ p[name].T
            np.add.at(to_gates[:, side * 3 * STATE:(side + 1) * 3 * STATE], at[:, t], np.concatenate([dz, dr, dn], axis=1))
        out["bias"] = to_gates.sum(axis=0)
        out["input"] = vectors.T @ to_gates[:-1]
        to_vectors = to_gates[:-1] @ p["input"].T
        np.add.at(out["word"], slots, to_vectors)
        n = np.diff(bounds)
        np.add.at(out["run"], runs, np.repeat(to_vectors / np.maximum(n, 1)[:, None], n, axis=0))
        return out


def _most_toxic(logits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The window of each text with the highest logit; windows lie in the order of their texts."""
    order = np.lexsort((-logits, text))
    return order[np.unique(text[order], return_index=True)[1]]


def _leaning(feature: np.ndarray, label: np.ndarray, share: float, size: int) -> np.ndarray:
    """How far the toxic texts among those with each feature exceed ``share``, in standard deviations; rare features lean little."""
    n, toxic = np.bincount(feature, minlength=size), np.bincount(feature, label, minlength=size)
    return (toxic - n * share) / np.sqrt(n * share * (1 - share) + 1)


def fit(w: Windows, labels: np.ndarray, seed: int = 0) -> Network:
    """Learn from texts whose windows are ``w`` and whose 0 or 1 is in ``labels``, by Adam.

    A toxic text need not be toxic everywhere: each round learns from the windows that now seem the most toxic."""
    random = np.random.default_rng(seed)
    inside = w.at < len(w.hashes)
    text, word = np.divmod(np.unique(np.repeat(w.text, inside.sum(axis=1)) * len(w.hashes) + w.at[inside]), max(1, len(w.hashes)))
    times = np.bincount(word, minlength=len(w.hashes))
    common = np.argsort(-times, kind="stable")[:VOCABULARY]
    net = Network(np.sort(w.hashes[common[times[common] >= MIN_TEXTS]]), random)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    net.p["base"][:] = np.log(share / (1 - share))
    slots, n = net.slots(w.hashes), np.diff(w.bounds)
    # The first input says how much more often than by chance a word, or a letter run, occurs in toxic texts.
    net.p["word"][:, 0] = LEAN * _leaning(slots[word], labels[text], share, len(net.words) + 1)
    net.p["word"][0, 0] = 0
    held = np.unique(np.repeat(text, n[word]) << RUN_BITS | w.runs[_ranges(w.bounds[word], n[word])])
    net.p["run"][:, 0] = LEAN * _leaning(held & (1 << RUN_BITS) - 1, labels[held >> RUN_BITS], share, 1 << RUN_BITS)
    first, second = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    step = 0
    for turn in range(ROUNDS if len(labels) else 0):
        chosen = _most_toxic(net.logits(w) if turn else np.append(net.embed(slots, w.runs, w.bounds)[:, 0], 0)[w.at].max(axis=1), w.text)
        order = np.concatenate([random.permutation(len(chosen)) for _ in range(-(-ROUND_ROWS // len(chosen)))])
        for k in range(0, len(order), BATCH):
            rows = order[k:k + BATCH]
            at = w.at[chosen[rows]]
            used = np.unique(at[at < len(w.hashes)])
            at = np.searchsorted(used, at)
            cuts = np.concatenate([[0], np.cumsum(n[used])])
            runs = w.runs[_ranges(w.bounds[used], n[used])]
            known = np.where(random.random(len(used)) < HIDDEN_WORDS, 0, slots[used])
            step += 1
            for name, slope in net.slopes(known, runs, cuts, at, labels[rows]).items():
                first[name] += 0.1 * (slope - first[name])
                # In the tables, a share of the largest slope keeps rare words from moving as far as common ones.
                size = slope ** 2 + (0.1 * (slope ** 2).max() if name in ("word", "run") else 0)
                second[name] += 0.01 * (size - second[name])
                net.p[name] -= RATE * (1 - turn / ROUNDS) * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-7)
    return net


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spaced windows of labelled texts, as texts of their own."""
    for batch in batches:
        for texts in words.slices(batch["text"]):
            found = words.find_words(texts, words.PUNCTUATION)
            text, start = window_starts(np.diff(found.bounds))
            n = np.bincount(text, minlength=len(texts))
            number = start // STRIDE
            kept = number * TRAINING_WINDOWS // n[text] != (number - 1) * TRAINING_WINDOWS // n[text]
            text, start = text[kept], start[kept]
            begin, end = found.bounds[text] + start, np.minimum(found.bounds[text] + start + WINDOW, found.bounds[text + 1])
            data = texts.data.tobytes()
            cut = [data[found.starts[a]:found.ends[b - 1]] if b > a else b"" for a, b in zip(begin, end, strict=True)]
            rows = batch.select(["doc_id", "label"]).take(pa.array(text + texts.first))
            yield rows.append_column("passage", pa.array([c.decode("utf-8", "replace") for c in cut], pa.string()))


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit on the texts of ``docs (doc_id, text)`` with a 0 or 1 in ``labels (doc_id, label)``.

    Of more than ``TRAINING_ROWS`` labels, those with the smallest hash of their id are taken. Null labels are
    ignored; without any label every text scores 0.5.
    """
    chosen = (labels.where("label is not null").select("doc_id", F.col("label").cast("double"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    found = map_batches(rows, _passages, "doc_id long, label double, passage string").toPandas().sort_values(["doc_id", "passage"])
    _, first, text = np.unique(found["doc_id"], return_index=True, return_inverse=True)
    passages = pa.array(found["passage"], pa.string())
    if not len(passages):
        undecided = Network(np.empty(0, np.uint64), np.random.default_rng(0))
        undecided.p["output"][:] = 0
        return undecided
    whole = next(words.slices(passages, 1 << 40))
    w = windows_of(whole)
    w.text = text[w.text]
    return fit(w, found["label"].to_numpy()[first])


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) for each row of ``docs (doc_id, text)``.

    Every window of the whole text is scored. A null or empty text scores as one unknown word. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch["text"]):
                w = windows_of(texts)
                highest = np.maximum.reduceat(shared.value.logits(w), np.searchsorted(w.text, np.arange(len(texts))))
                yield pa.record_batch([batch["doc_id"].slice(texts.first, len(texts)), pa.array(_sigmoid(highest.astype(float)))], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), score, "doc_id long, score double")
