"""Toxicity scores from subword embeddings.

A passage is a bag of character n-grams.  Each n-gram has a small vector, the
vectors of a passage are averaged, and a linear softmax turns the average
into the odds of being toxic.  Vectors and softmax are trained together in
NumPy.  A misspelt or newly compounded insult shares most n-grams with known
ones, so it scores high without having been seen.

Labels are given per document, while an insult takes a word or two.  First
models are therefore trained with every passage carrying its document's
label, and the final one only on the passages that they single out in toxic
documents which they have not seen.  A document scores as its most toxic passage, so that a single
insult in a book-length text counts.

Once trained, the model is one number per n-gram bucket (its vector times the
softmax weights), which is all that scoring needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.text_arrays import LOWER, NOT_ALNUM, SPACE, pieces, word_spans

GRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
PASSAGE_WORDS = 4
BATCH = 128  # passages of each class in a training step
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds per n-gram bucket, and the line that maps a document's highest passage to its log-odds."""

    bucket_logits: np.ndarray
    slope: float
    intercept: float


def _grams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the places where an n-gram within one word starts and its bucket.

    ``data`` is lower-cased with single-byte separators; the separator before
    and after a word counts as part of the word, marking its beginning and end.
    """
    separators = np.cumsum(data == SPACE, dtype=np.int32)
    wide = data.astype(np.uint64)
    packed = wide.copy()
    for n in range(2, max(GRAM_SIZES) + 1):
        if len(data) < n:
            return
        packed = packed[:-1] | (wide[n - 1 :] << np.uint64(8 * (n - 1)))
        if n in GRAM_SIZES:
            at = np.flatnonzero(separators[n - 2 : len(data) - 1] == separators[: len(data) - n + 1])
            yield at, ((packed[at] * _FACTOR) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased data, the start of every passage, and each document's first passage.

    A document without words has one passage without n-grams.
    """
    data = np.where(NOT_ALNUM[data], np.uint8(SPACE), LOWER[data])
    words, _ = word_spans(data, NOT_ALNUM)
    first_word = np.searchsorted(words, bounds)
    rank = np.arange(len(words)) - np.repeat(first_word[:-1], np.diff(first_word))
    starts = np.union1d(words[(rank % PASSAGE_WORDS == 0) & (rank > 0)] - 1, bounds[:-1])
    return data, starts, np.searchsorted(starts, bounds)


def highest_passages(texts: pa.Array, bucket_logits: np.ndarray) -> np.ndarray:
    """The log-odds of the most toxic passage of every text (0 for a text without words)."""
    out = np.zeros(len(texts))
    for first, end, raw, bounds in pieces(texts):
        data, starts, of_doc = _passages(raw, bounds)
        total = np.zeros(len(data) + 1)
        grams = np.zeros(len(data) + 1)
        for at, bucket in _grams(data):
            total[at] += bucket_logits[bucket]
            grams[at] += 1
        mean = np.add.reduceat(total, starts) / np.maximum(np.add.reduceat(grams, starts), 1)
        out[first:end] = np.maximum.reduceat(mean, of_doc[:-1])
    return out


@dataclass(frozen=True)
class _Bags:
    """The n-gram buckets of all passages, where each passage begins, and the text it comes from."""

    buckets: np.ndarray
    begins: np.ndarray
    owner: np.ndarray


def _training_bags(texts: pa.Array) -> _Bags:
    buckets, sizes, owners = [], [], []
    for first, _, raw, bounds in pieces(texts):
        data, starts, of_doc = _passages(raw, bounds)
        found = list(_grams(data))
        at = np.concatenate([np.empty(0, np.int64), *(a for a, _ in found)])
        bucket = np.concatenate([np.empty(0, np.int32), *(b for _, b in found)])
        passage = np.searchsorted(starts, at, side="right") - 1
        order = np.argsort(passage, kind="stable")
        count = np.bincount(passage, minlength=len(starts))
        buckets.append(bucket[order])
        sizes.append(count)
        owners.append(first + np.repeat(np.arange(len(of_doc) - 1), np.diff(of_doc)))
    size = np.concatenate(sizes)
    keep = size > 0
    begins = np.concatenate([[0], np.cumsum(size[keep])])
    return _Bags(np.concatenate(buckets), begins, np.concatenate(owners)[keep])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _mean_logits(bags: _Bags, bucket_logits: np.ndarray) -> np.ndarray:
    """Average n-gram log-odds of every passage."""
    return np.add.reduceat(bucket_logits[bags.buckets], bags.begins[:-1]) / np.diff(bags.begins)


def _fit(bags: _Bags, toxic: np.ndarray, clean: np.ndarray, steps: int, dims: int, rate: float, seed: int) -> np.ndarray:
    """Train vectors and softmax together on batches of as many toxic as clean passages; returns log-odds per bucket."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dims))
    softmax = rng.normal(0, 0.1, (dims, 2))
    sizes = np.diff(bags.begins)
    label = np.repeat([1.0, 0.0], BATCH)
    for _ in range(steps if len(toxic) and len(clean) else 0):
        batch = np.concatenate([rng.choice(toxic, BATCH), rng.choice(clean, BATCH)])
        n = sizes[batch]
        cuts = np.concatenate([[0], np.cumsum(n)[:-1]])
        ids = bags.buckets[np.repeat(bags.begins[batch] - cuts, n) + np.arange(n.sum())]
        mean = np.add.reduceat(vectors[ids], cuts, axis=0) / n[:, None]
        scores = mean @ softmax
        error = _sigmoid(scores[:, 1] - scores[:, 0]) - label
        slope = np.stack([-error, error], axis=1)
        to_vectors = (slope @ softmax.T) / n[:, None]
        softmax -= rate * (mean.T @ slope) / len(batch)
        np.add.at(vectors, ids, -rate * np.repeat(to_vectors, n, axis=0))
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, steps: int = 1000, dims: int = 8, rate: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax on labelled texts.

    A quarter of the texts is set aside to calibrate the scores.  The others
    form two halves, each of which trains a first model with every passage
    labelled as its document; each model then finds the toxic passages of the
    half that it has not seen, and the final model is trained on those.

    With one class only, or too few texts, every text scores that class's
    share (one half without any text).
    """
    labels = np.asarray(labels, dtype=np.int64)
    share = float(labels.mean()) if len(labels) else 0.5
    constant = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    part = np.empty(len(labels), dtype=np.int64)  # 0 and 1: the halves, 2: calibration; each class is dealt out evenly
    for label in (0, 1):
        members = np.random.default_rng(seed).permutation(np.flatnonzero(labels == label))
        part[members] = np.array([0, 1, 0, 1, 2, 0, 1, 2])[np.arange(len(members)) % 8]
    if min(np.bincount(3 * labels + part, minlength=6)) == 0:
        return constant
    bags = _training_bags(texts)
    if not len(bags.owner):
        return constant
    toxic, half = labels[bags.owner] == 1, part[bags.owner]
    found = np.zeros(len(toxic), dtype=bool)
    for k in (0, 1):
        own = half == k
        logits = _fit(bags, np.flatnonzero(own & toxic), np.flatnonzero(own & ~toxic), steps, dims, rate, seed + k)
        mean = _mean_logits(bags, logits)
        other = half == 1 - k
        clean = mean[other & ~toxic]
        if len(clean):
            found |= other & toxic & (mean > np.quantile(clean, 0.998))
    clean = np.flatnonzero((half < 2) & ~toxic)
    logits = _fit(bags, np.flatnonzero(found), clean, steps, dims, rate, seed + 2)
    aside = np.flatnonzero(part == 2)
    return ToxicityModel(logits, *_calibrate(highest_passages(texts.take(pa.array(aside)), logits), labels[aside]))


def _calibrate(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from highest passage to label, by Newton steps."""
    spread = max(float(score.std()), 1e-6)
    x = np.stack([score / spread, np.ones(len(score))], axis=1)
    w = np.zeros(2)
    for _ in range(25):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - labels) + 1e-2 * w)
    return float(w[0] / spread), float(w[1])


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability of being toxic for every text; NULL and empty texts included."""
    return _sigmoid(model.slope * highest_passages(texts, model.bucket_logits) + model.intercept)
