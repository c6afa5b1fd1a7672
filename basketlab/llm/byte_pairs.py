"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that its encoding can
end with.  An automaton over the vocabulary lists all tokens that end at each
position; the one that goes well with the last token of the remaining prefix
is stored, and following these tokens back from the end of the word gives the
ids.  This takes one pass per word, however the merges nest, and yields the
same ids as merging pairs in order.

A word is encoded once per Python worker and then looked up.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text into words before merging.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words remembered per Python worker.
REMEMBERED_WORDS = 700_000
REMEMBERED_PAIRS = 1_000_000


class _Remembered(dict):
    """A table that works out missing entries, and starts afresh between texts when it is full."""

    def __init__(self, work_out: Callable[[Any], Any], limit: int) -> None:
        super().__init__()
        self._work_out, self._limit = work_out, limit

    def __missing__(self, key: Any) -> Any:
        value = self[key] = self._work_out(key)
        return value

    def trim(self) -> None:
        if len(self) > self._limit:
            self.clear()


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes with the vocabulary of a byte-level tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self._letters = {b: letter for b, letter in enumerate(_byte_letters())}
        self._merged: dict[tuple[int, int], int] = {}  # two touching tokens -> the token they merge into
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank = {i: -1 for i in vocab.values()}  # order of the merge that makes a token; -1 for a single byte
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token = vocab[left + right]
            self._merged[vocab[left], vocab[right]] = token
            if token not in self._parts:
                self._parts[token] = (vocab[left], vocab[right])
                self._rank[token] = rank
        # whether two tokens go together, by the left one's id times 2**32 plus the right one's
        self._pairs = _Remembered(lambda pair: self._stay_apart(pair >> 32, pair & 0xFFFFFFFF, len(self._rank)), REMEMBERED_PAIRS)
        self._words = _Remembered(self.encode_word, REMEMBERED_WORDS)
        self._size = {i: len(t) for t, i in vocab.items()}
        self._ends = ahocorasick.Automaton()
        for text, token in vocab.items():
            if len(text) == 1 or token in self._parts and self._stay_apart(*self._parts[token], self._rank[token]):
                self._ends.add_word(text, token)
        self._ends.make_automaton()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = special
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._find = regex.compile(WORD).findall
        byte_of = {letter: b for b, letter in self._letters.items()}
        self._bytes = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for text, token in vocab.items():
            self._bytes[token] = bytes(byte_of[c] for c in text) if all(c in byte_of for c in text) else text.encode()
        for text, token in special.items():
            self._bytes[token] = text.encode()

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge of a rank under ``before`` joins the end of ``left`` to the start of ``right``.

        The two tokens are taken apart again, latest merge first.  A merge
        across the boundary would have come first if it ranks below the merge
        just undone; of equal ranks, the one further left comes first.
        """
        limit = before
        while True:
            across = self._merged.get((left, right))
            if across is not None and self._rank[across] < limit:
                return False
            if self._rank[left] > self._rank[right]:
                limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word."""
        letters = word.encode("utf-8").decode("latin-1").translate(self._letters)
        if letters in self._ends:
            return (self._ends.get(letters),)
        size, pairs = self._size, self._pairs
        last = [-1] * (len(letters) + 1)  # the last token of each prefix
        for end, token in self._ends.iter(letters):
            if last[end + 1] < 0:
                before = end + 1 - size[token]
                if before == 0 or pairs[last[before] << 32 | token]:
                    last[end + 1] = token
        ids = []
        at = len(letters)
        while at:
            ids.append(last[at])
            at -= self._size[last[at]]
        return tuple(reversed(ids))

    def _plain_ids(self, text: str) -> list[int]:
        self._words.trim()
        self._pairs.trim()
        return list(chain.from_iterable(map(self._words.__getitem__, self._find(text))))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of special tokens become their ids."""
        if self._split is None or not any(s in text for s in self._special):
            return self._plain_ids(text)
        ids: list[int] = []
        for part in self._split.split(text):
            ids.extend([self._special[part]] if part in self._special else self._plain_ids(part))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(tokenizer_json: str) -> BytePairCoder:
    return BytePairCoder(tokenizer_json)


def _read_whole(docs: DataFrame, path: str) -> str:
    """The tokenizer file's text, read on the driver from a local path or any store that Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


class TokenColumns:
    """Column expressions that encode texts and decode ids with one tokenizer file.

    The file (a few megabytes) is read once on the driver and broadcast.
    """

    def __init__(self, docs: DataFrame, tokenizer_path: str) -> None:
        self._file = docs.sparkSession.sparkContext.broadcast(_read_whole(docs, tokenizer_path))

    def encode(self, text: str | Column) -> Column:
        """Token ids of each whole text; none for a NULL or empty text."""
        file = self._file

        def ids(texts: pa.Array) -> pa.Array:
            coder = _coder(file.value)
            found = [np.array(coder.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
            ends = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

        return F.arrow_udf(ids, "array<int>")(text)

    def decode(self, ids: str | Column) -> Column:
        """The text of each list of token ids; empty for NULL."""
        file = self._file

        def texts(lists: pa.Array) -> pa.Array:
            coder = _coder(file.value)
            return pa.array([coder.decode(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []) for ids in lists], pa.string())

        return F.arrow_udf(texts, "string")(ids)
