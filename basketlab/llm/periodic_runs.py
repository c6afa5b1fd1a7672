"""Stretches of text that repeat with a period, such as a line pasted dozens of times.

A run is a stretch of consecutive words that repeats at least four times with
its smallest period and that cannot be extended.  Runs of every period are
found without comparing each word with all earlier ones:

* Small periods are found directly, by comparing the words with themselves
  shifted by one, two and three places.
* For longer ones a synchronising set is chosen at each dyadic scale ``t``.
  Whether a position belongs to it depends only on the next ``2 * t`` words:
  among the ``t + 1`` blocks of ``t`` words that begin there, the first or
  last one has the smallest hash.  So where a text repeats, its chosen
  positions repeat too.  Two successive chosen positions with equal contexts,
  ``t`` to ``2 * t`` words apart, propose their distance as a period.
* Blocks inside a region of a much smaller period have many equal hashes and
  are left out of the choice.  Those regions are known by then, from the
  smaller scales.

Each proposal is extended word by word to both sides, so every run reported is
exact.  Words are compared by 64-bit hashes.  All documents of a batch are
searched together by array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.text_arrays import SPACE, WHITE, mix, pieces, span_hashes, word_spans

SMALL_PERIODS = (1, 2, 3)
LEAST_REPEATS = 4
LEAST_WORDS = 6

_STEP = np.uint64(0xD6E8FEB86659FD93)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_BETWEEN = np.uint64(0xA5A5 << 32)  # start of the values that separate documents

RUN_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays share."""
    size, at, most = 32, 0, min(len(a), len(b))
    while at < most:
        end = min(at + size, most)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(np.argmax(differ))
        at, size = end, 4 * size
    return most


def _small_runs(seq: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """Runs of a small prime period (or 1) as ``(start, end, period)``."""
    if len(seq) <= period:
        return []
    same = np.concatenate([[False], seq[period:] == seq[:-period], [False]])
    change = np.flatnonzero(same[1:] != same[:-1])
    start, end = change[::2], change[1::2] + period
    keep = end - start >= LEAST_REPEATS * period
    start, end = start[keep], end[keep]
    if period > 1:  # a stretch of one repeated word has period 1
        varied = seq[start] != seq[start + 1]
        if period > 2:
            varied |= seq[start + 1] != seq[start + 2]
        start, end = start[varied], end[varied]
    return [(a, b, period) for a, b in zip(start.tolist(), end.tolist())]


def _chosen(blocks: np.ndarray, t: int) -> np.ndarray:
    """Positions where the first or last of the next ``t + 1`` blocks has the smallest hash."""
    low, width = blocks, 1
    while width < t:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(blocks) - t], blocks[t:])
    return np.flatnonzero(((low == blocks[: len(low)]) | (low == blocks[t:])) & (low != _NEVER))


def _proposals(blocks: np.ndarray, contexts: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions, and the distance of ``t`` to ``2 * t - 1`` at which the context of each one returns."""
    at = _chosen(blocks, t)
    at = at[at < len(contexts)]
    order = np.argsort(contexts[at], kind="stable")
    at = at[order]
    apart = at[1:] - at[:-1]
    returns = (contexts[at[1:]] == contexts[at[:-1]]) & (apart >= t) & (apart < 2 * t)
    first, apart = at[:-1][returns], apart[returns]
    order = np.argsort(first)
    return first[order], apart[order]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows ``(document, start, length, period)`` of all runs, in order.

    ``words`` holds the word hashes of all documents; those of document ``i``
    are ``words[bounds[i]:bounds[i + 1]]``.  Runs with the smallest period
    ``p`` have at least ``4 * p`` words, and at least 6.
    """
    sizes = np.diff(bounds)
    document = np.repeat(np.arange(len(sizes)), sizes)
    # a value of its own after each document, so that no run crosses documents
    seq = np.empty(len(words) + len(sizes), dtype=np.uint64)
    seq[np.arange(len(words)) + document] = words
    gaps = bounds[1:] + np.arange(len(sizes))
    seq[gaps] = mix(_BETWEEN + np.arange(len(sizes), dtype=np.uint64))
    room = np.repeat(sizes, sizes + 1)

    found = [run for period in SMALL_PERIODS for run in _small_runs(seq, period)]
    t = max(SMALL_PERIODS) + 1
    at = np.flatnonzero(room >= LEAST_REPEATS * t)  # where in seq the remaining documents stand
    blocks, width = seq[at], 1
    while len(at):
        while width < t:
            blocks, width = mix(blocks[:-width]) + blocks[width:] * _STEP, 2 * width
        contexts = mix(blocks[:-t]) + blocks[t:] * _STEP
        repetitive = [(a, b) for a, b, p in found if LEAST_REPEATS * p <= t <= b - a]
        usable = blocks
        if repetitive:
            change = np.zeros(len(seq) + 1, dtype=np.int64)
            np.add.at(change, [a for a, _ in repetitive], 1)
            np.add.at(change, [b - t + 1 for _, b in repetitive], -1)
            usable = np.where(np.cumsum(change)[at[: len(blocks)]] > 0, _NEVER, blocks)
        known: dict[int, int] = {}  # where the latest run of each period ends
        for i, period in zip(*(x.tolist() for x in _proposals(usable, contexts, t))):
            i = int(at[i])
            if i + period + 2 * t <= known.get(period, 0):
                continue
            end = i + period + _equal_length(seq[i:], seq[i + period :])
            start = i - _equal_length(seq[:i][::-1], seq[: i + period][::-1])
            known[period] = end
            if end - start >= LEAST_REPEATS * period:
                found.append((start, end, period))
        # longer periods need longer documents
        t *= 2
        stay = room[at] >= LEAST_REPEATS * t
        if not stay.all():
            at = at[stay]
            blocks, width = seq[at], 1
    if not found:
        return np.empty((0, 4), dtype=np.int64)
    start, end, period = np.array([f for f in found if f[1] - f[0] >= LEAST_WORDS] or np.empty((0, 3)), dtype=np.int64).T
    owner = np.searchsorted(gaps, start)
    begin = bounds[:-1] + np.arange(len(sizes))
    rows = np.stack([owner, start - begin[owner], end - start, period], axis=1)
    return rows[np.lexsort((period, start))]


def _kept_words(n: int, firsts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words remain when every run keeps only its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    start = firsts[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    return np.cumsum(change[:-1]) == 0


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """The given words of each of ``n`` documents with one space between them."""
    last = np.ones(len(owner), dtype=bool)
    last[:-1] = owner[1:] != owner[:-1]
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] = 1
    change[ends + ~last] -= 1  # the separator after a word comes along, but not after the last word
    used = np.cumsum(change[:-1], dtype=np.int8) > 0
    text = np.where(WHITE[data], np.uint8(SPACE), data)[used]
    lengths = np.bincount(owner, weights=ends - starts + ~last, minlength=n).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(text)]).cast(pa.string())


def _scan(texts: pa.Array) -> pa.Array:
    out = []
    for first, end, data, bounds in pieces(texts):
        starts, ends = word_spans(data, WHITE)
        firsts = np.searchsorted(starts, bounds)
        runs = find_runs(span_hashes(data, starts, ends), firsts)
        kept = _kept_words(len(starts), firsts, runs)
        owner = np.repeat(np.arange(end - first), np.diff(firsts))[kept]
        collapsed = _joined(data, starts[kept], ends[kept], owner, end - first)
        offsets = np.searchsorted(runs[:, 0], np.arange(end - first + 1)).astype(np.int32)
        fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        listed = pa.ListArray.from_arrays(pa.array(offsets), fields)
        out.append(pa.StructArray.from_arrays([pa.array(np.diff(firsts)), listed, collapsed], ["n_words", "runs", "collapsed"]))
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))), ("collapsed", pa.string())])
    return pa.concat_arrays([part.cast(kind) for part in out]) if out else pa.array([], kind)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``periodic_runs`` added (replaced if present), a struct of:

    * ``n_words``: the words of the whole ``text``, separated by ASCII white space;
    * ``runs``: every run's first word (from 0), length and smallest period, in this order;
    * ``collapsed``: the words left when each run keeps only its first period, with one space between them.

    A NULL or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows each get their own result, and a very long text is searched
    as a whole, in memory of a few dozen times its size.
    """
    return docs.withColumn("periodic_runs", F.arrow_udf(_scan, RUN_SCHEMA)(docs["text"]))
