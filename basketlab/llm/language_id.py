"""Language of a text from the pieces that its words can be cut into.

Every language has a probability for each piece of one fixed vocabulary, that
of a public tokenizer.  A word can be cut into pieces in many ways; its
probability is the sum over all of them, computed from left to right by the
forward algorithm.  A text scores as the product over its words, so no single
segmentation has to be right and unknown words still count by their parts.

Piece probabilities are learned by expectation maximisation on a bounded
sample: each pass counts how often every piece is expected over all
segmentations of the sample's words.

Words are runs of ASCII letters and digits and of non-ASCII characters, with
A-Z in lower case and a space in front, which is how the vocabulary writes the
beginning of a word.  Words are cut after 32 bytes, however long they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.llm.text_arrays import LOWER, NOT_ALNUM, SPACE, pieces, span_hashes, word_spans

# Bounds of the training sample: texts of each language, and the longest of them.
PER_LANGUAGE = 300
MAX_CHARS = 20_000

UNDETERMINED = "und"
PIECE_BYTES = 8  # longer pieces of the vocabulary are left out; eight bytes fit a 64-bit number
WORD_BYTES = 32
FLOOR = 1e-7  # share of every piece in every language, seen or not
_CHUNK = 1 << 21  # numbers held at once per position of a chunk of words
_FILTER_BITS = 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as sorted 64-bit numbers, and which hashes of such numbers occur."""

    keys: np.ndarray
    filter: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each piece, from 1; 0 for what is none."""
        found = np.zeros(len(keys), dtype=np.int32)
        maybe = np.flatnonzero(self.filter[_slots(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        found[maybe] = np.where(self.keys[at] == keys[maybe], at + 1, 0)
        return found


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and the probability of every piece (from row 1) in each."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    shares: np.ndarray


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * _FACTOR) >> np.uint64(64 - _FILTER_BITS)


def read_vocabulary(lines: list[bytes]) -> Vocabulary:
    """The short pieces of a rank file (a base64 piece and its rank per line), and every single byte."""
    found = {bytes([b]) for b in range(1, 256)}
    for line in lines:
        piece = base64.b64decode(line.split()[0]) if line.strip() else b""
        inner = np.frombuffer(piece.removeprefix(b" "), dtype=np.uint8)
        if len(piece) <= PIECE_BYTES and len(inner) and not NOT_ALNUM[inner].any() and (LOWER[inner] == inner).all():
            found.add(piece)
    keys = np.sort(np.array([int.from_bytes(piece, "little") for piece in found], dtype=np.uint64))
    known = np.zeros(1 << _FILTER_BITS, dtype=bool)
    known[_slots(keys)] = True
    return Vocabulary(keys, known)


@dataclass(frozen=True)
class _Words:
    """Distinct words (with the space in front) one after another, the longest first."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _distinct_words(texts: pa.Array) -> Iterator[tuple[int, int, _Words, np.ndarray, np.ndarray]]:
    """Per run of texts its bounds, its distinct words, and each text's words as numbers of those."""
    for first, end, raw, bounds in pieces(texts):
        data = np.where(NOT_ALNUM[raw], np.uint8(SPACE), LOWER[raw])
        starts, ends = word_spans(data, NOT_ALNUM)
        starts = starts - 1  # a separator stands before every word
        parts = -(-(ends - starts) // WORD_BYTES)
        if len(parts) and parts.max() > 1:
            number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + number * WORD_BYTES
            ends = np.minimum(np.repeat(ends, parts), starts + WORD_BYTES)
        _, pick, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[pick]
        order = np.argsort(-sizes, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        sizes = sizes[order]
        begin = np.cumsum(sizes) - sizes
        buffer = data[np.repeat(starts[pick][order] - begin, sizes) + np.arange(sizes.sum())]
        yield first, end, _Words(buffer, begin, sizes), rank[word], np.searchsorted(starts, bounds)


def _piece_numbers(words: _Words, vocabulary: Vocabulary) -> list[np.ndarray]:
    """For each length, the number of the piece that begins at every byte of the words."""
    left = np.repeat(words.starts + words.sizes, words.sizes) - np.arange(len(words.data))
    packed = np.zeros(len(words.data), dtype=np.uint64)
    wide = np.concatenate([words.data, np.zeros(PIECE_BYTES, np.uint8)]).astype(np.uint64)
    numbers = []
    for n in range(PIECE_BYTES):
        packed |= wide[n : n + len(packed)] << np.uint64(8 * n)
        inside = np.flatnonzero(left > n)
        found = np.zeros(len(packed), dtype=np.int32)
        found[inside] = vocabulary.find(packed[inside])
        numbers.append(found)
    return numbers


def _forward(words: _Words, numbers: list[np.ndarray], shares: np.ndarray) -> np.ndarray:
    """``[i, w]``: probability of the first ``i`` bytes of word ``w``, summed over all segmentations, per language."""
    longest = int(words.sizes[0]) if len(words.sizes) else 0
    total = np.zeros((longest + 1, len(words.sizes), shares.shape[1]))
    total[0] = 1
    for i in range(1, longest + 1):
        active = int(np.searchsorted(-words.sizes, -i, side="right"))
        for n in range(1, min(i, PIECE_BYTES) + 1):
            number = numbers[n - 1][words.starts[:active] + i - n]
            hit = np.flatnonzero(number)
            total[i, hit] += total[i - n, hit] * shares[number[hit]]
    return total


def _chunks(words: _Words, numbers: list[np.ndarray], languages: int) -> Iterator[tuple[slice, _Words, list[np.ndarray]]]:
    step = max(1, _CHUNK // (languages * WORD_BYTES))
    for at in range(0, len(words.sizes), step):
        part = slice(at, at + step)
        sizes, begin = words.sizes[part], words.starts[at]
        end = begin + sizes.sum()
        yield part, _Words(words.data[begin:end], words.starts[part] - begin, sizes), [n[begin:end] for n in numbers]


def _word_logs(words: _Words, model: LanguageModel) -> np.ndarray:
    """Log-probability of every word in every language."""
    logs = np.empty((len(words.sizes), len(model.languages)))
    for part, some, numbers in _chunks(words, _piece_numbers(words, model.vocabulary), len(model.languages)):
        total = _forward(some, numbers, model.shares)
        logs[part] = np.log(total[some.sizes, np.arange(len(some.sizes))])
    return logs


def _expected_counts(words: _Words, numbers: list[np.ndarray], shares: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often every piece is expected in each language, over all segmentations of words that occur ``times`` times."""
    before = _forward(words, numbers, shares)
    index = np.arange(len(words.sizes))
    counts = np.zeros_like(shares)
    after = np.zeros_like(before)  # probability of what follows each position, already weighted by the word's count
    after[words.sizes, index] = times / before[words.sizes, index]
    for i in range(len(before) - 1, 0, -1):
        active = int(np.searchsorted(-words.sizes, -i, side="right"))
        for n in range(1, min(i, PIECE_BYTES) + 1):
            number = numbers[n - 1][words.starts[:active] + i - n]
            hit = np.flatnonzero(number)
            passed = after[i, hit] * shares[number[hit]]
            after[i - n, hit] += passed
            np.add.at(counts, number[hit], passed * before[i - n, hit])
    return counts


def train(texts: pa.Array, languages: list[str], vocabulary: Vocabulary, passes: int = 4) -> LanguageModel:
    """Learn the piece probabilities of every language from texts whose language is given.

    All languages share one floor for pieces that they do not use, so a
    language with few texts has no advantage on unknown words.
    """
    names = tuple(sorted(set(languages)))
    of_text = np.searchsorted(names, languages) if names else np.empty(0, np.int64)
    shares = np.full((len(vocabulary.keys) + 1, len(names)), 1 / len(vocabulary.keys))
    shares[0] = 0
    parts = []
    for first, end, words, word, bounds in _distinct_words(texts):
        language = np.repeat(of_text[first:end], np.diff(bounds))
        times = np.bincount(word * len(names) + language, minlength=len(words.sizes) * len(names))
        parts.append((words, _piece_numbers(words, vocabulary), times.reshape(-1, len(names))))
    for _ in range(passes if parts else 0):
        counts = np.zeros_like(shares)
        for words, numbers, times in parts:
            for part, some, own in _chunks(words, numbers, len(names)):
                counts += _expected_counts(some, own, shares, times[part])
        shares = counts / np.maximum(counts.sum(axis=0), 1) + FLOOR
        shares[0] = 0
        shares /= shares.sum(axis=0)
    return LanguageModel(vocabulary, names, shares)


def text_languages(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The number of the likeliest language of every text and its probability, all being equally likely beforehand."""
    total = np.zeros((len(texts), len(model.languages)))
    for first, end, words, word, bounds in _distinct_words(texts):
        sums = np.concatenate([np.zeros((1, total.shape[1])), np.cumsum(_word_logs(words, model)[word], axis=0)])
        total[first:end] = sums[bounds[1:]] - sums[bounds[:-1]]
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return total.argmax(axis=1), 1 / odds.sum(axis=1)


def language_sample(docs: DataFrame, allowed: Column | None = None, per_language: int = PER_LANGUAGE, max_chars: int = MAX_CHARS) -> tuple[pa.Array, list[str]]:
    """Up to ``per_language`` texts of each language and their languages, for training.

    Texts are picked by a hash, so the same table gives the same sample; of
    those picked, texts over ``max_chars`` are left out.  Rows with a NULL
    ``lang`` or ``text`` are not used, nor those that do not meet ``allowed``.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = (known if allowed is None else known.where(allowed)).select("lang", "text", F.xxhash64("doc_id", "text").alias("pick"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    picked = known.select("lang", "pick").withColumn("n", first).where(F.col("n") <= per_language).select("lang", "pick").distinct()
    found = known.join(F.broadcast(picked), ["lang", "pick"]).where(F.length("text") <= max_chars)
    table = found.dropDuplicates(["lang", "pick"]).orderBy("lang", "pick").select("text", "lang").toArrow()
    return table["text"].combine_chunks(), table["lang"].to_pylist()


def predicted_language(docs: DataFrame, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for the whole ``text`` of each row.

    ``score`` is the language's probability among those that the model knows.
    A NULL text, one without a letter, and every text where no language was
    learned are undetermined (``und``, score 0).  Very long texts are read as
    a whole; each repeated row is scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        best, score = text_languages(texts, shared.value)
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(docs["text"].rlike(r"\p{L}"), F.arrow_udf(predict, "lang string, score double")(docs["text"])).otherwise(unknown)
