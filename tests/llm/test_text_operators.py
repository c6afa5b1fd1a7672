"""License notices, quality rules, fingerprints and token counts against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basketlab.llm import fingerprints, license_notices, quality_rules
from basketlab.llm.token_counts import count_document_tokens
from tests.llm.conftest import WORDS

SPACED_WORD = r"[^\x20\x09-\x0D]+"


def test_license_spans(spark, documents, no_documents):
    texts = {
        100: "This work is under the GNU General\nPublic License, or the MIT-License; MIT license",
        101: "Relased under the Apache Lisense. Not an apachelicense.",
        102: "cc-by cc by ccby",
        103: "GNU Genral Pubic License x mit licence",
    }
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    rows = {r.doc_id: r for r in license_notices.license_spans(docs).collect()}
    spans = {i: [(s.label, s.first_word, s.n_words, s.errors) for s in rows[i].license_spans] for i in texts}
    assert spans[100] == [("gpl", 5, 4, 0), ("mit", 11, 2, 0), ("mit", 13, 2, 0)]
    assert spans[101][0] == ("apache", 3, 2, 1)
    assert spans[102] == [("cc-by", 0, 2, 0), ("cc-by", 2, 2, 0)]
    assert spans[103] == [("gpl", 0, 4, 2), ("mit", 5, 2, 1)]
    for r in docs.collect():
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), r.text or "")
        assert rows[r.doc_id].license_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))
    assert license_notices.license_spans(no_documents).count() == 0


def test_neighbouring_and_repeated_notices():
    find = lambda text, *notices: license_notices.find_notices(f" {text} ".encode(), notices or license_notices.NOTICES)
    apache = license_notices.Notice("apache license", "apache", 2)
    assert find("apache license apache lisense apache license", apache) == [(0, 1, 15, 0), (0, 16, 30, 1), (0, 31, 45, 0)]
    assert [f[3] for f in find("apach€ license apache lisénse", apache)] == [1, 2]
    assert [license_notices.NOTICES[f[0]].label for f in find("permission is hereby grantd free of charge to any person obtaining a copy")] == ["mit"]
    started = time.perf_counter()
    many = find(" ".join(["apache license apache lisense"] * 4000), apache)
    assert len(many) == 8000 and time.perf_counter() - started < 20


def measures(text):
    text = text or ""
    words = re.findall(SPACED_WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(SPACED_WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_measures_and_rules(spark, documents, no_documents):
    rng = random.Random(4)
    more = [" ".join(rng.choices(["a", "b", "c$"], k=rng.randrange(60))) + "\n" + rng.choice(["a", "b\nb", " \n "]) for _ in range(150)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(more)], "doc_id long, text string"))
    measured = quality_rules.text_measures(docs)
    for r in measured.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.text)
    rules = quality_rules.default_rules()
    one = quality_rules.apply_rules(measured, rules, list(rules))
    other = quality_rules.apply_rules(measured, rules, list(rules)[::-1])
    passed = [{r.doc_id for r in d.where("broken_rule IS NULL").select("doc_id").collect()} for d in (one, other)]
    assert passed[0] == passed[1] and 0 < len(passed[0]) < docs.count()
    assert one.exceptAll(other).count() == 0  # the rule named does not depend on the order either
    assert sorted(quality_rules.measured_order(measured, rules)) == sorted(rules)
    assert quality_rules.apply_rules(quality_rules.text_measures(no_documents), rules).count() == 0


def table_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ("".join(rng.choices("abcd", k=rng.randrange(66))) for _ in range(2))
        assert fingerprints.edit_distance(a, b) == table_distance(a, b)


def test_fingerprints_follow_edits(spark, documents, no_documents):
    docs = documents.select("doc_id", "text")
    rows = sorted(docs.collect(), key=lambda r: -r.doc_id)
    for parts in (1, 7):
        found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, parts).collect()}
        assert len(found) == len(rows)
        for row, following in zip(rows, rows[1:] + rows[:1]):
            text, r = row.text or "", found[row.doc_id]
            third = len(text) // 3
            edited = text[: len(text) - third] + (following.text or "")[:third]
            assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(text)
            assert 0 <= r.near_next <= 1
            assert r.near_next == fingerprints.likeness(r.fingerprint, found[following.doc_id].fingerprint)
            if text == edited:
                assert r.near_edited == 1
            elif len(set(text.split())) > 60:
                assert r.near_edited > 0.3
    assert len({r.fingerprint for r in found.values()}) <= len({r.text or "" for r in rows})
    assert fingerprints.compare_with_edits(no_documents).count() == 0
    assert fingerprints.compare_with_edits(docs.union(docs)).count() == 2 * len(rows)
    missing = docs.union(docs.limit(3).select(F.lit(None).cast("long"), "text"))
    assert fingerprints.compare_with_edits(missing).count() == len(rows) + 3


def test_token_counts_across_blocks(spark, scratch_dir):
    rng = np.random.default_rng(2)
    expected = {}
    for name, open_end in (("part-0", False), ("part-1", True), ("part-2", False)):
        # ids whose bytes could be mistaken for a separator when read out of step
        lengths = [int(n) for n in rng.choice([0, 1, 2, 5, 40, 300], 60)] if name != "part-2" else []
        documents = [rng.choice([0x80C4, 0xC4C4, 7], n) for n in lengths]
        ids = np.concatenate([np.append(d, 0xC480) for d in documents] + [np.empty(0, int)])
        if open_end:
            ids, lengths = np.append(ids, [5, 6, 7]), [*lengths, 3]
        ids.astype(">u2").tofile(f"{scratch_dir}/{name}")
        expected[name] = lengths
    for block in (4, 64, 1 << 19):
        found = count_document_tokens(spark, scratch_dir, 0xC480, block).collect()
        for name, lengths in expected.items():
            own = sorted((r.document, r.n_tokens) for r in found if r.file.endswith(name))
            assert own == list(enumerate(lengths))
