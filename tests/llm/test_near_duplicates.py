"""Near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from basketlab.llm.components import connected_components
from basketlab.llm.near_duplicates import near_duplicates
from corpus_pipeline import remove_near_duplicates
from tests.llm.conftest import WORDS


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(rows, width, percent):
    sets = {i: shingle_set(text, width) for i, text in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


@pytest.mark.parametrize("width,percent,seed", [(3, 90, 1), (5, 80, 2), (3, 90, 3)])
def test_components_equal_those_of_all_pairs(spark, odd_texts, width, percent, seed):
    rng = random.Random(seed)
    texts = list(odd_texts)
    passage = rng.choices(WORDS, k=50)
    for _ in range(6):  # a large family, small ones, chains of edits, and texts that share a passage
        original = rng.choices(WORDS, k=rng.randrange(5, 160))
        for _ in range(rng.choice([2, 3, 40])):
            texts.append(" ".join(edited(rng, original, rng.randrange(6))))
        for _ in range(6):
            original = edited(rng, original, 2)
            texts.append(" ".join(original))
        texts.append(" ".join(passage + rng.choices(WORDS, k=rng.randrange(40))))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width, percent).collect()}
    assert found == brute_force(rows, width, percent)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_texts_with_a_passage_more_or_less(spark, width, percent):
    rng = random.Random(width)
    texts = []
    for n in range(80, 140, 5):  # made-up words, so that every passage is rare
        original = [f"w{rng.randrange(10**9)}" for _ in range(n)]
        passage = [f"p{rng.randrange(10**9)}" for _ in range(n * (99 - percent) // 100)]
        at = rng.randrange(1, n - len(passage))
        changed = [original + passage, original[:at] + passage + original[at:], original[:at] + original[at + len(passage) :]]
        texts += [" ".join(original), " ".join(changed[n // 5 % 3])]
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    expected = brute_force(rows, width, percent)
    assert len({group for _, group in expected.values()}) < len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_odd_tables(spark, documents, no_documents):
    assert near_duplicates(no_documents).count() == 0
    assert near_duplicates(documents).count() == documents.count()
    twice = near_duplicates(documents.unionByName(documents))
    assert twice.count() == 2 * documents.count()
    assert twice.where("component_id > doc_id").count() == 0


def rows_with_odd_ids():
    """Three texts, each with a near copy, under missing and repeated ids; made up for the tests."""
    rng = random.Random(4)
    texts = [[str(n) for n in rng.sample(range(10**6), 60)] for _ in range(3)]
    whole, longer = [" ".join(t) for t in texts], [" ".join([*t, "more"]) for t in texts]
    return [(None, whole[0]), (None, longer[0]), (7, whole[1]), (7, whole[2]), (8, longer[2]), (9, longer[1])]


def test_one_text_of_each_group_stays_where_ids_are_missing_or_repeat(spark):
    rows = rows_with_odd_ids()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = remove_near_duplicates(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    left = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(left) == 3 and set(rows[2:4]) < set(left) < set(rows)


def test_near_copies_are_linked_where_ids_are_missing_or_repeat(spark):
    rows = [*rows_with_odd_ids(), (10, rows_with_odd_ids()[0][1])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [
        (0, 56, 10), (0, 57, 10), (7, 56, 7), (7, 56, 7), (8, 57, 7), (9, 57, 7), (10, 56, 10),
    ]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, k) for k in range(101, 160)] + [(200, 200), (101, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, **{k: 100 for k in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
