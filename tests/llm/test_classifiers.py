"""Toxicity and quality models on documents that they have not seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from basketlab.llm import quality_model, toxicity
from basketlab.llm.learned import labelled_sample, score_column
from tests.llm.conftest import WORDS

INSULTS = ["gronkhead", "slimeface", "dumbleton"]  # made up for the test


def corpus(seed, bad, n=300):
    """Documents of which every other one is label 1 after ``bad`` has changed its words."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.choice([20, 60, 200]))
        if i % 2:
            words = bad(rng, words)
        texts.append(" ".join(words))
        labels.append(i % 2)
    return pa.array(texts), np.array(labels)


def insulted(rng, words):
    for _ in range(2):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return words


def misspelt(rng, words):
    words[rng.randrange(len(words))] = rng.choice(["gronkheads", "slimefaced", "dumblletonn"])
    return words


def littered(rng, words):
    half = len(words) // 2
    return words[:half] + [w + rng.choice(["$$$", "%%%"]) for w in words[half:]]


def test_toxicity_finds_unseen_misspellings():
    model = toxicity.train(*corpus(1, insulted))
    for bad, accuracy in ((insulted, 0.98), (misspelt, 0.8)):
        texts, labels = corpus(2, bad)
        assert np.mean((toxicity.score_texts(texts, model) >= 0.5) == labels) > accuracy


def test_quality_finds_a_poor_half():
    texts, poor = corpus(1, littered)
    model = quality_model.train(texts, 1 - poor)
    texts, poor = corpus(2, littered)
    assert np.mean((quality_model.score_texts(texts, model) >= 0.5) == (1 - poor)) > 0.97


@pytest.mark.parametrize("module", [toxicity, quality_model])
def test_one_class_or_no_labels_give_the_share(module):
    texts = pa.array(["some text", None, ""])
    for labels, low, high in (([1, 1, 1], 0.9, 1), ([0, 0, 0], 0, 0.1)):
        scores = module.score_texts(texts, module.train(texts, np.array(labels)))
        assert ((scores >= low) & (scores <= high)).all()
    none = module.train(pa.array([], pa.string()), np.array([], dtype=int))
    assert np.allclose(module.score_texts(texts, none), 0.5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {"encode": (quality_model.FEATURES, 3), "encode_bias": (3,), "content": (3, 3), "gate": (3, 3), "attend": (3,), "score": (3,), "score_bias": (1,)}
    w = {k: rng.normal(0, 0.5, s) for k, s in shapes.items()}
    x, first, labels = rng.normal(0, 1, (7, quality_model.FEATURES)), np.array([0, 2, 3, 7]), np.array([1.0, 0.0, 1.0])

    def loss():
        logit = quality_model._forward(w, x, first)["logit"]
        return np.mean(np.log1p(np.exp(-np.where(labels == 1, logit, -logit))))

    for name, gradient in quality_model._gradients(w, x, first, labels).items():
        at = tuple(0 for _ in shapes[name])
        w[name][at] += 1e-5
        up = loss()
        w[name][at] -= 2e-5
        down = loss()
        w[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-6


@pytest.mark.parametrize("module", [toxicity, quality_model])
def test_whole_tables(spark, documents, no_documents, module):
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    texts, known = labelled_sample(documents, labels, "toxic", per_class=12, max_chars=10_000)
    assert sorted(np.bincount(known)) == [12, 12] and max(len(t or "") for t in texts.to_pylist()) <= 10_000
    model = module.train(texts, known)
    scores = [r[0] for r in documents.select(score_column(documents, model, module.score_texts)).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert no_documents.select(score_column(no_documents, model, module.score_texts)).count() == 0
    assert len(labelled_sample(no_documents, labels, "toxic")[1]) == 0
