"""Every column of the corpus jobs, on odd texts, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from basketlab.llm import jobs
from tests.llm.conftest import WORDS
from tests.llm.test_text_operators import measures

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def crc(value):
    return zlib.crc32(str(value).encode())


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark, odd_texts, tmp_path_factory):
    """A folder with odd documents, some with license names, and labels for most of them; all made up."""
    rng = random.Random(8)
    notices = ["Apache License", "apache\nlicense apache-license", "CC BY cc by", "MIT License.", "mit licence", "GNU general, public license"]
    texts = [*odd_texts, *notices, *(" ".join([*rng.choices(WORDS, k=60), rng.choice(notices)]) for _ in range(150))]
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "xx") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, i // 2 % 2) for i in range(0, len(texts), 1) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), dict(enumerate(texts))


def results(spark, job, corpus):
    folder, texts = corpus
    rows = job(spark, folder).collect()
    assert len(rows) == len(texts) == len({r.doc_id for r in rows})
    return [(r, texts[r.doc_id]) for r in rows]


def test_license_mentions(spark, corpus):
    for row, text in results(spark, jobs.license_mentions, corpus):
        words = re.findall(ALNUM, lower(text))
        places = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        labels = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(labels))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        found = row.labels.split(",") if row.labels else []
        assert found == sorted(set(found)) and set(labels) <= set(found)
        assert (row.score == 1 if places else 0 <= row.score < 1) and (row.score > 0) == bool(found)


@pytest.mark.parametrize("job,folds,held", [(jobs.toxicity_scores, 5, 0), (jobs.quality_scores, 3, 1)])
def test_scores(spark, corpus, job, folds, held):
    for row, _ in results(spark, job, corpus):
        assert row.held_out == (crc(row.doc_id) % folds == held)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)


def test_quality_verdicts(spark, corpus):
    for row, text in results(spark, jobs.quality_verdicts, corpus):
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = measures(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures(text)
        assert row.base_failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
        assert row.kept == (not row.base_failed and row.broken_rule is None)


def test_token_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    for row, text in results(spark, jobs.token_round_trip, corpus):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), decoded)]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *digests)


def test_shard_assignment(spark, corpus):
    slots = Counter()
    for row, text in results(spark, jobs.shard_assignment, corpus):
        data = (text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        slots[row.shard, row.slot] += 1
    assert all(n == 1 and (slot == 0 or (shard, slot - 1) in slots) for (shard, slot), n in slots.items())


def test_source_mix(spark, corpus):
    rows = results(spark, jobs.source_mix, corpus)
    for row, text in rows:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and 0 <= row.taken <= 2 * row["size"]
    assert abs(sum(r.taken for r, _ in rows) - 1.5 * sum(r["size"] for r, _ in rows)) < 2000


def test_fingerprints_and_similar_documents(spark, corpus):
    prints = results(spark, jobs.fingerprint_report, corpus)
    by_text = {text or "": row.fingerprint for row, text in prints}
    assert all(row.fingerprint == by_text[text or ""] and row.n_chars == len(text or "") for row, text in prints)
    groups = results(spark, jobs.similar_documents, corpus)
    first = {}
    for row, text in sorted(groups, key=lambda r: r[0].doc_id):
        words = tuple(re.findall(r"[^\x20\x09-\x0D]+", lower(text)))
        assert row.n_shingles == (len({words[i : i + 3] for i in range(max(1, len(words) - 2))}) if words else 0)
        assert row.component_id == first.setdefault(words, row.component_id) <= row.doc_id if words else row.component_id == row.doc_id
