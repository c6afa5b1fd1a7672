"""Search for short license notices, allowing for a few typing errors.

A notice of ``n`` letters with at most ``k`` errors, cut into ``k + 1`` pieces,
contains at least one piece unchanged.  Plain substring search for the pieces
therefore finds every candidate; only the surroundings of a hit are then
matched against the notice with a bounded number of insertions, deletions and
substitutions.  With no errors allowed the only piece is the notice itself.

Texts are compared as words: runs of ASCII letters and digits and of
non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.llm.text_arrays import LOWER, NOT_ALNUM, SPACE


@dataclass(frozen=True)
class Notice:
    """Words to look for (lower case, single spaces), the label they stand for, and the errors allowed."""

    words: str
    label: str
    errors: int = 0


NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 2),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit", 1),
    Notice("bsd license", "bsd", 1),
    Notice("mozilla public license", "mpl", 3),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("all rights reserved", "reserved", 2),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("eclipse public license", "epl", 2),
    Notice("boost software license", "boost", 2),
    Notice("isc license", "isc"),
    Notice("cc0 1 0 universal", "cc0", 1),
    Notice("spdx license identifier", "spdx", 2),
    # sentences that open the texts of the licenses themselves
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 5),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("this program is free software you can redistribute it and or modify it", "gpl", 5),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 5),
)

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("label", T.StringType()),
            T.StructField("notice", T.StringType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("errors", T.IntegerType()),
            T.StructField("found", T.StringType()),
        ]
    )
)

_WORDS_ONLY = bytes(np.where(NOT_ALNUM, np.uint8(SPACE), LOWER).tolist())


@lru_cache(maxsize=256)
def _search(notice: Notice) -> tuple[list[tuple[bytes, int]], regex.Pattern]:
    """The notice's pieces with their places in it, and the pattern that verifies a candidate."""
    text = notice.words.encode("utf-8")
    cuts = [len(text) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
    pieces = [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]
    pattern = regex.compile(rf"(?be)(?<= )(?:{regex.escape(notice.words, literal_spaces=True)}){{e<={notice.errors}}}(?= )")
    return pieces, pattern


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def _match_between(text: bytes, pattern: regex.Pattern, low: int, high: int) -> tuple[int, int, int] | None:
    """``(start, end, errors)`` of the best match in ``text[low:high]``."""
    while low < high and text[low] & 0xC0 == 0x80:  # the rest of a character that begins before
        low += 1
    window = text[low:high].decode("utf-8", "ignore")
    match = pattern.search(window)
    if not match:
        return None
    start = low + len(window[: match.start()].encode("utf-8"))
    return start, start + len(match.group().encode("utf-8")), sum(match.fuzzy_counts)


def find_notices(text: bytes, notices: Sequence[Notice]) -> list[tuple[str, int, int, int, int]]:
    """``(notice index, start, end, errors)`` of every notice in words separated and surrounded by single spaces.

    Notices without errors are all reported.  Those with errors are searched
    for between the others, from left to right, and do not overlap them or
    each other.
    """
    found = []
    for k, notice in enumerate(notices):
        whole = notice.words.encode("utf-8")
        exact = [(at + 1, at + 1 + len(whole)) for at in _places(text, b" " + whole + b" ")]
        found += [(k, a, b, 0) for a, b in exact]
        if not notice.errors:
            continue
        taken = [(0, 0), *exact, (len(text), len(text))]  # in order, so that only neighbours need a look
        pieces, pattern = _search(notice)
        slack = 4 * notice.errors + 1  # an error may be a character of four bytes
        for at, offset in sorted({(at, offset) for piece, offset in pieces for at in _places(text, piece)}):
            after = bisect(taken, (at, len(text)))
            if at < taken[after - 1][1]:
                continue
            low = max(taken[after - 1][1], at - offset - slack)
            high = min(taken[after][0], at - offset + len(whole) + slack)
            match = _match_between(text, pattern, low, high)
            if match:
                insort(taken, match[:2])
                found.append((k, *match))
    return sorted(found, key=lambda f: (f[1], f[0]))


def license_spans(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """All rows and columns of ``docs`` with ``license_words`` and ``license_spans`` added (replaced if present).

    ``license_words`` is the number of words of the whole text.  Each span
    tells the label and notice, the number of its first word (from 0), how
    many words it has, the errors in it, and the words as found.  A NULL or
    empty text has no words and no spans.
    """
    notices = tuple(notices)

    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = (value.as_py() or "").encode("utf-8").translate(_WORDS_ONLY).split()
            text = b" " + b" ".join(words) + b" "
            found = find_notices(text, notices)
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == SPACE) if found else None
            spans = [
                {
                    "label": notices[k].label,
                    "notice": notices[k].words,
                    "first_word": int(np.searchsorted(spaces, start)) - 1,
                    "n_words": int(np.searchsorted(spaces, end) - np.searchsorted(spaces, start)) + 1,
                    "errors": errors,
                    "found": text[start:end].decode("utf-8"),
                }
                for k, start, end, errors in found
            ]
            rows.append({"words": len(words), "spans": spans})
        return pa.array(rows, returned)

    returned = pa.struct(
        [
            ("words", pa.int64()),
            (
                "spans",
                pa.list_(
                    pa.struct(
                        [
                            ("label", pa.string()),
                            ("notice", pa.string()),
                            ("first_word", pa.int64()),
                            ("n_words", pa.int64()),
                            ("errors", pa.int32()),
                            ("found", pa.string()),
                        ]
                    )
                ),
            ),
        ]
    )
    kind = T.StructType([T.StructField("words", T.LongType()), T.StructField("spans", SPANS)])
    scanned = docs.withColumn("license_spans", F.arrow_udf(scan, kind)(docs["text"]))
    return scanned.withColumns({"license_words": F.col("license_spans.words"), "license_spans": F.col("license_spans.spans")})
