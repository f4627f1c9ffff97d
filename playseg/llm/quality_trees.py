"""Quality classifier: gradient-boosted trees on histograms of document statistics.

The statistics of all documents come from their bytes and word hashes, whole texts at a time.  The
trees are fitted on a bounded sample of labelled documents, and kept as flat arrays of features,
cuts, children and values, so that a batch of documents walks down a tree with one array lookup a level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playseg.llm.labels import labelled_sample, sampling_shift
from playseg.llm.words import hash_spans, mix, slices, word_spans

#: Labelled documents of either class that the trees are fitted on at most.
MOST_LABELLED = 20_000
TREES, DEPTH, RATE, BINS, DAMPING = 80, 4, 0.2, 64, 5.0
FEATURES = (
    "words", "word_bytes", "upper", "digits", "exclamations", "points", "symbols", "other_ascii", "beyond_ascii",
    "lines", "repeated_next", "distinct_words", "distinct_triples",
)


def _classes() -> np.ndarray:
    """A class for each byte, in the order of the features from ``upper`` to ``lines``; 0 for none."""
    kind = np.zeros(256, np.uint8)
    kind[33:127] = 6
    kind[ord("a") : ord("z") + 1] = 0
    for k, chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", ".,;:?", "#*$%&|<>"), 1):
        kind[[ord(c) for c in chars]] = k
    kind[128:] = 7
    kind[ord("\n")] = 8
    return kind


_CLASSES = _classes()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text, most of them as shares; zeros for null and blank texts."""
    data, starts, ends, bounds = word_spans(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    if not len(starts):
        return out
    hashes = hash_spans(data, starts, ends)
    triples = mix(mix(hashes[:-2] * np.uint64(3) + hashes[1:-1]) * np.uint64(3) + hashes[2:]) if len(hashes) > 2 else hashes[:0]
    for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        n = high - low
        if not n:
            continue
        size = int(ends[high - 1] - starts[low])
        kinds = np.bincount(_CLASSES[data[starts[low] : ends[high - 1]]], minlength=9)[1:] / size
        own, own3 = hashes[low:high], triples[low : max(high - 2, low)]
        again = np.count_nonzero(own[1:] == own[:-1]) / n
        distinct = [len(np.unique(x)) / max(len(x), 1) for x in (own, own3)]
        out[i] = [np.log1p(n), size / n, *kinds, again, distinct[0], distinct[1] if n > 2 else 1.0]
    return out


@dataclass(frozen=True)
class Trees:
    """Inner nodes have a feature and a cut, and their children at ``child`` and the place after it."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    start: float


def _walk(trees: Trees, x: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Sum of the leaves that each row of ``x`` reaches from the roots."""
    out, every = np.zeros(len(x)), np.arange(len(x))
    for root in roots:
        node = np.full(len(x), root)
        for _ in range(DEPTH):
            node = trees.child[node] + (x[every, trees.feature[node]] > trees.cut[node])
        out += trees.value[node]
    return out


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the log-loss.  Without rows of both classes, all scores are the classes' share."""
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    size = TREES * ((2 << DEPTH) - 1) if 0 < y.sum() < len(y) else 0
    # A leaf is its own child, with a cut that no value exceeds.
    trees = Trees(
        np.zeros(TREES if size else 0, int), np.zeros(size, int), np.full(size, np.inf), np.arange(size), np.zeros(size), start
    )
    if not size:
        return trees
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    margin, free = np.full(len(y), start), 0
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        rows, slope, bend = np.arange(len(y)), y - p, p * (1 - p)
        level, at = [free], np.zeros(len(y), int)
        trees.roots[t] = free
        free += 1
        for depth in range(DEPTH + 1):
            s, b = (np.bincount(at, v[rows], len(level)) for v in (slope, bend))
            trees.value[level] = RATE * s / (b + DAMPING)
            if depth == DEPTH:
                break
            gains = np.zeros((len(level), len(cuts), BINS - 1))
            for f in range(len(cuts)):
                place = at * BINS + bins[rows, f]
                left = [np.bincount(place, v[rows], len(level) * BINS).reshape(-1, BINS).cumsum(1)[:, :-1] for v in (slope, bend)]
                right = [whole[:, None] - part for whole, part in zip((s, b), left)]
                gain = sum(v**2 / (w + DAMPING) for v, w in (left, right)) - (s**2 / (b + DAMPING))[:, None]
                gains[:, f, : len(cuts[f])] = gain[:, : len(cuts[f])]
            best = gains.reshape(len(level), -1).argmax(1)
            goes, below = np.full(len(rows), -1), []
            for k, (node, (f, cut)) in enumerate(zip(level, zip(*np.unravel_index(best, gains.shape[1:])))):
                if gains[k, f, cut] > 1e-3:
                    trees.feature[node], trees.cut[node], trees.child[node] = f, cuts[f][cut], free
                    own = at == k
                    goes[own] = len(below) + (bins[rows[own], f] > cut)
                    below += [free, free + 1]
                    free += 2
            if not below:
                break
            rows, at, level = rows[goes >= 0], goes[goes >= 0], below
        margin += _walk(trees, x, trees.roots[t : t + 1])
    return trees


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Trees:
    """Fit on documents (``doc_id``, ``text``) whose ``quality`` label is 0 or 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = pa.array(list(statistics(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("y"), rows], ["y", "x"])

    sample = labelled_sample(docs, labels, "quality", most).select("text", "y").mapInArrow(run, "y int, x array<double>")
    rows = sample.toArrow()
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    trees = fit(x, rows.column("y").to_numpy().astype(float))
    return replace(trees, start=trees.start + sampling_shift(labels, "quality", most)) if len(x) else trees


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """doc_id, score of every document (``doc_id``, ``text``): 0 to 1, higher for likelier good.

    Null, empty and blank texts have statistics of 0.  Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                margin = sent.value.start + _walk(sent.value, statistics(part.column("text")), sent.value.roots)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-margin)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
