"""Text columns as flat byte arrays.

Arrow already stores a text column as one byte buffer with offsets.  The
helpers here keep it that way, so that word boundaries, n-grams and hashes of
thousands of documents are computed by a few array operations instead of a
Python loop per word.  Work is done in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once; a longer document is a piece of its own.
PIECE_BYTES = 1 << 20

SPACE = 0x20

# Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Bytes that separate words written between white space.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes that separate words made of ASCII letters, digits and non-ASCII characters.
NOT_ALNUM = np.ones(256, dtype=bool)
NOT_ALNUM[0x30:0x3A] = NOT_ALNUM[0x41:0x5B] = NOT_ALNUM[0x61:0x7B] = NOT_ALNUM[0x80:] = False


def spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each between two spaces, and the texts' bounds.

    Text ``i`` with its spaces is ``data[bounds[i]:bounds[i + 1]]``.  A NULL
    text counts as empty.
    """
    texts = texts.cast(pa.large_string())
    blank = pa.scalar("", pa.large_string())
    joined = pc.binary_join_element_wise(
        blank, texts, blank, pa.scalar(" ", pa.large_string()), null_handling="replace", null_replacement=""
    )
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(joined) + 1 + joined.offset)[joined.offset :]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if len(joined) else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, end, data, bounds)`` for runs of texts of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        data, bounds = spaced(texts.slice(first, end - first))
        yield first, end, data, bounds
        first = end


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; ``data`` begins and ends with a separator."""
    inside = ~separators[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    return change[::2], change[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * PIECE_BYTES)
        for k, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of bytes, from one running sum over the data."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])
