"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from basketlab.llm.periodic_runs import find_runs, periodic_runs


def brute_force(words):
    """Every maximal stretch for every period, kept if no smaller period fits it."""
    runs = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(6, 4 * p) and not any(
                all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, p)
            ):
                runs.append((start, end - start, p))
            start = end - p + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def repetitive(rng):
    """Words of a small alphabet, with stretches repeated at many periods and nested in each other."""
    words = [str(rng.randrange(3)) for _ in range(rng.randrange(8))]
    for _ in range(rng.randrange(1, 6)):
        unit = rng.choices(words or ["0"], k=rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 33]))
        if rng.random() < 0.4:
            unit = (unit * 5)[: rng.randrange(1, 40)] + [str(rng.randrange(4))]
        words = words[: rng.randrange(len(words) + 1)] + (unit * 9)[: len(unit) * rng.randrange(2, 8) + rng.randrange(9)] + words[-5:]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_those_of_all_periods(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng)[:400] for _ in range(60)] + [[], ["0"], ["0"] * 5, ["0"] * 6]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    codes = np.array([hash(w) & 0xFFFF for t in texts for w in t], dtype=np.uint64)
    found = [[] for _ in texts]
    for document, *run in find_runs(codes, bounds).tolist():
        found[document].append(tuple(run))
    assert found == [brute_force(t) for t in texts]


def test_runs_and_collapsed_texts_of_whole_documents(spark, documents, odd_texts):
    rng = random.Random(1)
    added = [" \n".join(repetitive(rng)) + rng.choice(["", "\t"]) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate([*odd_texts, *added, added[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.periodic_runs for r in periodic_runs(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(r.start, r.length, r.period) for r in found[i].runs]
        if len(words) < 2000:
            assert runs == brute_force(words)
        assert (found[i].n_words, found[i].collapsed) == (len(words), collapsed(words, runs) if len(words) < 2000 else " ".join(words))


def test_other_columns_and_empty_tables_stay(documents, no_documents):
    scanned = periodic_runs(documents)
    assert scanned.columns == [*documents.columns, "periodic_runs"]
    assert periodic_runs(scanned.withColumn("n_words", scanned.doc_id)).count() == documents.count()
    assert periodic_runs(no_documents).count() == 0
