"""Toxicity by class-conditional Kneser-Ney models of spelling.

Toxic and ordinary documents each get a model of which byte follows the last five within a word.
Both fall back on the same shorter contexts, counted over all documents by how many longer ones they
occur in, so a rare or new expression is judged by its parts.  A toxic text is mostly ordinary words:
its likelihood is that of a mixture in which ``TOXIC_SHARE`` of the words come from the toxic model.
The log-ratio of the two likelihoods, summed over the words and divided by the root of their number,
becomes a probability by logistic regression on documents that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playseg.llm.labels import in_part, labelled_sample, sampling_shift
from playseg.llm.words import LOWER, hash_spans, slices, word_spans
from playseg.session import scratch_table

ORDER = 6
DISCOUNT = 0.75
TOXIC_SHARE = 0.02
#: Labelled documents of either class that a model is fitted on at most.
MOST_LABELLED = 20_000
#: Bytes of text that are scored at a time.
_SLICE = 2 << 20
_SPACE = np.uint64(32)


@dataclass(frozen=True)
class ToxicityModel:
    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray
    slope: float = 0.0
    offset: float = 0.0


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << (8 * n)) - 1)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grams of the distinct words, where each word's begin, and for each word in the texts its number, and bounds.

    A gram is a byte of the word, or the space after it, with up to five bytes before it from the
    space that precedes the word, packed into an integer.
    """
    data, starts, ends, bounds = word_spans(texts)
    _, at, number = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[at] + 2
    begins = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    inner = np.arange(begins[-1]) - np.repeat(begins[:-1], lengths)
    source = np.repeat(starts[at], lengths) + inner - 1
    letter = (inner > 0) & (inner < np.repeat(lengths, lengths) - 1)
    stream = np.full(len(inner), _SPACE)
    stream[letter] = LOWER[data[source[letter]]]
    grams = stream.copy()
    for back in range(1, ORDER):
        reach = np.flatnonzero(inner >= back)
        grams[reach] |= stream[reach - back] << np.uint64(8 * back)
    return grams[inner > 0], begins[:-1] - np.arange(len(at)), number, bounds


def _gram_counts(sample: DataFrame) -> DataFrame:
    """gram, ordinary, toxic: how often each gram occurs in the documents of each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, begins, number, bounds = _distinct_words(part.column("text"))
                if not len(grams):
                    continue
                toxic = np.repeat(part.column("y").to_numpy(), np.diff(bounds))
                lengths = np.diff(np.append(begins, len(grams)))
                keys, at = np.unique(grams, return_inverse=True)
                counts = [
                    np.bincount(at, np.repeat(np.bincount(number[toxic == y], minlength=len(begins)), lengths), len(keys))
                    for y in (0, 1)
                ]
                columns = [pa.array(keys.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "ordinary", "toxic"])

    found = sample.select("text", "y").mapInArrow(run, "gram long, ordinary long, toxic long")
    return found.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _shared_chances(grams: np.ndarray) -> np.ndarray:
    """Of each gram without its first byte: its last byte's chance after the others, from shared counts."""
    length = np.ceil(np.log2(grams.astype(np.float64) + 1) / 8).astype(int)
    levels, longer = {}, np.zeros(0, np.uint64)
    for n in range(ORDER - 1, 0, -1):
        longer = np.union1d(longer, grams[length == n + 1])
        levels[n] = np.unique(longer & _mask(n), return_counts=True)
        longer = levels[n][0]
    chances = {}
    for n in range(1, ORDER):
        keys, count = levels[n]
        _, at = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, types = np.bincount(at, count)[at], np.bincount(at)[at]
        below = chances[n - 1][np.searchsorted(levels[n - 1][0], keys & _mask(n - 1))] if n > 1 else 1 / 256
        chances[n] = np.maximum(count - DISCOUNT, 0) / total + DISCOUNT * types / total * below
    out = np.empty(len(grams))
    for n in range(1, ORDER):
        own = length == n + 1
        out[own] = chances[n][np.searchsorted(levels[n][0], grams[own] & _mask(n))]
    return out


def _ratios(grams: np.ndarray, counts: list[np.ndarray]) -> ToxicityModel:
    """Log-ratios of the two classes: of each gram, and of new grams after a known context."""
    shared = _shared_chances(grams)
    contexts, at = np.unique(grams >> np.uint64(8), return_inverse=True)
    chance, left = [], []
    for count in counts:
        total = np.bincount(at, count, len(contexts))
        types = np.bincount(at, count > 0, len(contexts))
        rest = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1.0)
        chance.append(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[at] + rest[at] * shared)
        left.append(rest)
    ratio = [np.log(x[1] / x[0]).astype(np.float32) for x in (chance, left)]
    return ToxicityModel(grams, ratio[0], contexts, ratio[1])


def _word_ratios(grams: np.ndarray, begins: np.ndarray, model: ToxicityModel) -> np.ndarray:
    keys, at = np.unique(grams, return_inverse=True)
    out = np.zeros(len(keys))
    for stored, values, wanted in (
        (model.contexts, model.context_ratio, keys >> np.uint64(8)),
        (model.grams, model.gram_ratio, keys),
    ):
        if len(stored):
            place = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
            out = np.where(stored[place] == wanted, values[place], out)
    return np.add.reduceat(out[at], begins) if len(begins) else np.zeros(0)


def _evidence(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and evidence: the length-normalised log-ratio of each text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                grams, begins, number, bounds = _distinct_words(part.column("text"))
                ratio = np.minimum(_word_ratios(grams, begins, sent.value), 50)
                word = np.log1p(TOXIC_SHARE * np.expm1(ratio))
                sums = np.concatenate([[0], np.cumsum(word[number])])[bounds]
                evidence = np.diff(sums) / np.sqrt(np.maximum(np.diff(bounds), 1))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(evidence)], [*keep, "evidence"])

    chosen = docs.select(*keep, "text")
    schema = T.StructType([*chosen.schema.fields[:-1], T.StructField("evidence", T.DoubleType())])
    return chosen.mapInArrow(run, schema)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic regression, by Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    weights, damping = np.zeros(2), np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + damping @ weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + damping, slope)
        weights = weights - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on documents (``doc_id``, ``text``) whose ``toxic`` label is 0 or 1.

    Four fifths of the sample are counted, the others set the scale of the score.  Where either part
    lacks documents of a class, nothing tells the classes apart, and every score is one half.
    """
    sample = scratch_table(labelled_sample(docs, labels, "toxic", most), "toxicity_sample")
    counts = _gram_counts(sample.where(~in_part("doc_id", 5, 0))).toArrow()
    grams = counts.column("gram").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(grams)
    found = _ratios(grams[order], [counts.column(c).to_numpy()[order].astype(float) for c in ("ordinary", "toxic")])
    unseen = _evidence(sample.where(in_part("doc_id", 5, 0)), found, ("y",)).toArrow()
    x, y = (unseen.column(c).to_numpy().astype(float) for c in ("evidence", "y"))
    both = 0 < y.sum() < len(y) and all(counts.column(c).to_numpy().any() for c in ("ordinary", "toxic"))
    if not both:
        return ToxicityModel(found.grams, found.gram_ratio, found.contexts, found.context_ratio)
    slope, offset = _logistic(x, y)
    offset += sampling_shift(labels, "toxic", most)
    return ToxicityModel(found.grams, found.gram_ratio, found.contexts, found.context_ratio, slope, offset)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score of every document (``doc_id``, ``text``): 0 to 1, higher for likelier toxic.

    Null, empty and blank texts hold no evidence and get the score of a neutral text.  Other
    columns are ignored; repeated rows are scored alike.
    """
    return _evidence(docs, model).select("doc_id", _probability(model).alias("score"))


def _probability(model: ToxicityModel):
    return 1 / (1 + F.exp(-(model.slope * F.col("evidence") + model.offset)))


def keep_ordinary(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is at most ``most``, in the same task that scores them.

    A model that can't tell the classes apart scores one half, so by default it rejects nothing.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    return _evidence(rows, model, ("row",)).where(_probability(model) <= most).select("row.*")
