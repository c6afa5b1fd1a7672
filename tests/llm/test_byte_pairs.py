"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

from basketlab.llm.byte_pairs import BytePairCoder, TokenColumns

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def coder(path):
    with open(path, encoding="utf-8") as file:
        return BytePairCoder(file.read())


def test_random_characters_and_special_tokens(coder, library):
    rng = random.Random(3)

    def draw():
        return chr(rng.choice([rng.randrange(32, 127), rng.randrange(1, 0x3000), 0x1F600, 32, 10, 97, 98]))

    texts = ["".join(draw() for _ in range(150)) for _ in range(200)]
    texts += ["a" * k for k in range(40)] + ["aab" * 30, "x<|endoftext|> y<|endoftext|>", "   \n\n  z  "]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_every_token_is_encoded_as_itself(coder, library):
    for token in range(0, 50_000, 7):
        text = library.decode([token])
        if "�" not in text:
            assert coder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_incomplete_characters_decode_as_the_library_does(coder, library):
    ids = library.encode("\U0001f600 あ", add_special_tokens=False).ids
    for cut in range(len(ids) + 1):
        assert coder.decode(ids[:cut]) == library.decode(ids[:cut], skip_special_tokens=False)


def test_columns_round_trip(documents, no_documents, path, library):
    columns = TokenColumns(documents, path)
    encoded = documents.select("doc_id", "text", columns.encode("text").alias("ids"))
    for row in encoded.select("text", "ids", columns.decode("ids").alias("decoded")).collect():
        assert row.decoded == (row.text or "")
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
    assert no_documents.select(columns.encode("text")).count() == 0
