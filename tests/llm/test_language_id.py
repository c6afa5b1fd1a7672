"""Language scores against sums over all segmentations, and on texts that were not learned from."""

from __future__ import annotations

import base64
import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlab.llm import language_id
from basketlab.llm.jobs import language_predictions

# made-up languages: endings that each of them uses
ENDINGS = {"aa": ["tion", "ing", "ed"], "bb": ["heit", "ung", "ö"], "cc": ["mento", "ing", "idad"]}
PIECES = [b"tion", b"ing", b" ed", b"ed", b"heit", b"ung", "ö".encode(), b"mento", b"idad", b" ab", b"ab", b"Xy", b"far too long"]


@pytest.fixture(scope="module")
def vocabulary():
    return language_id.read_vocabulary([base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(PIECES)] + [b"\n"])


def sentences(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(ENDINGS))
        words = ["".join(rng.choices("abcdeö", k=rng.randrange(1, 4))) + rng.choice(ENDINGS[lang]) for _ in range(rng.randrange(8, 60))]
        rows.append((" ".join(words).capitalize() + ".", lang))
    return rows


def log_probability(word, share):
    """Sum over every way to cut the word into pieces."""

    @lru_cache(maxsize=None)
    def from_byte(i):
        return 1.0 if i == len(word) else sum(share(word[i:j]) * from_byte(j) for j in range(i + 1, min(len(word), i + 8) + 1))

    return np.log(from_byte(0))


def test_scores_sum_over_all_segmentations(vocabulary):
    texts, langs = zip(*sentences(1, 60))
    model = language_id.train(pa.array(texts), list(langs), vocabulary)
    assert np.allclose(model.shares.sum(axis=0), 1)
    numbers = {int(k).to_bytes(8, "little").rstrip(b"\0"): i + 1 for i, k in enumerate(vocabulary.keys)}
    assert b" ed" in numbers and b"Xy" not in numbers and b"far too long" not in numbers
    text = "Abedtion edheit, IDAD ööö " + "ab" * 50
    words = [b" abedtion", b" edheit", b" idad", " ööö".encode(), *(b" " * (k == 0) + (b"ab" * 50)[max(0, 32 * k - 1) : 32 * k + 31] for k in range(4))]
    totals = [sum(log_probability(w, lambda p: model.shares[numbers.get(p, 0), k]) for w in words) for k in range(3)]
    best, score = language_id.text_languages(pa.array([None, text, ""]), model)
    assert best[1] == np.argmax(totals)
    assert np.isclose(score[1], 1 / np.exp(np.array(totals) - max(totals)).sum())
    assert np.allclose(score[[0, 2]], 1 / 3)


def test_each_pass_makes_the_sample_likelier(vocabulary):
    texts, langs = zip(*sentences(2, 80))
    own = np.searchsorted(sorted(ENDINGS), langs)
    before = -np.inf
    for passes in range(4):
        model = language_id.train(pa.array(texts), list(langs), vocabulary, passes)
        total = 0.0
        for _, _, words, word, bounds in language_id._distinct_words(pa.array(texts)):
            total += language_id._word_logs(words, model)[word, np.repeat(own, np.diff(bounds))].sum()
        assert total > before
        before = total


def test_unseen_texts_and_odd_rows(spark, vocabulary, odd_texts):
    rows = [(i, *row) for i, row in enumerate(sentences(3, 600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(*language_id.language_sample(docs, F.col("doc_id") < 300, per_language=60), vocabulary)
    found = docs.select("doc_id", "lang", language_id.predicted_language(docs, model).alias("found")).where("doc_id >= 300").collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.98
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([*odd_texts, "12 34!", "あ"])], "lang long, text string")
    for row in odd.select("*", language_id.predicted_language(odd, model).alias("found")).collect():
        has_letter = any(c.isalpha() for c in row.text or "")
        assert (row.found.lang in ENDINGS) == has_letter and (row.found.lang == "und") == (not has_letter)
        assert 0 <= row.found.score <= 1


def test_sample_is_bounded_and_an_unlabelled_table_is_undetermined(spark, vocabulary):
    rows = [(None, f"same {i % 2}", "aa") for i in range(50)] + [(i, "word " * i, "bb") for i in range(50)] + [(1, None, "aa"), (1, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts, langs = language_id.language_sample(docs, per_language=10, max_chars=100)
    assert 0 < langs.count("aa") <= 10 and 0 < langs.count("bb") <= 10 and max(len(t.as_py()) for t in texts) <= 100
    none = language_id.train(*language_id.language_sample(docs.where("lang IS NULL")), vocabulary)
    assert {tuple(r.found) for r in docs.select(language_id.predicted_language(docs, none).alias("found")).collect()} == {("und", 0.0)}


def test_predictions_of_the_sample_tables(spark, sf001):
    found = language_predictions(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    counted = found.join(docs, "doc_id").where("held_out").agg(F.count("lang"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert counted[0] > 100 and counted[1] > 0.98
