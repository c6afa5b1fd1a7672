"""Quality rules in the order that rejects most for the least work.

A document is rejected by the first rule that it breaks.  A rule counts what it
needs from the text itself, so rules that come later cost nothing for a
document that is already rejected.  The order comes from running each rule,
counting included, on a small sample, and dividing the share that it rejects
by the time it takes.  Verdicts and the rules named in them do not depend on it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.row_ids import free_name

WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

SAMPLE_ROWS = 1000
TRIALS = 3  # runs of each rule on the sample, of which the fastest counts


def _count_of(text: Column, characters: str) -> Column:
    """How many of the given characters a text holds."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words within three-word windows that occur twice or more in the same list."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )
    return windows


def text_measures(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with counts over the whole text added (replaced if present).

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_lines``, the lines with a word, and
    ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, the
    words within three-word windows that occur twice or more.  Words are
    separated by ASCII white space; a NULL text counts as empty.  Repeated rows
    are each counted, and a very long text is counted as a whole in one task.
    """
    words, split, windows = (free_name(docs, name) for name in ("words", "lines", "windows"))
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    first = docs.withColumns(
        {
            words: F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            split: lines,
            "word_chars": (F.length(text) - _count_of(text, WHITE)).cast("long"),
            "n_symbols": _count_of(text, SYMBOLS).cast("long"),
        }
    )
    second = first.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "n_lines": F.size(split).cast("long"),
            "n_dup_lines": (F.size(split) - F.size(F.array_distinct(split))).cast("long"),
            windows: _repeated_words(F.col(words)),
        }
    ).drop(words, split)
    hashes = F.col(f"{windows}.hash")
    # sorting brings equal windows together; most texts have none and are not sorted
    some = F.size(F.array_distinct(hashes)) < F.size(windows)
    third = second.withColumn(windows, F.when(some, F.array_sort(windows)))
    w = F.col(windows)
    equal = F.filter(w, lambda x, i: (x["hash"] == F.get(w, i - 1)["hash"]) | (x["hash"] == F.get(w, i + 1)["hash"]))
    fourth = third.withColumn(windows, F.array_sort(F.transform(equal, lambda x: x["at"])))
    at = F.col(windows)
    covered = F.transform(at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return fourth.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop(windows)


def _given(value: Column, condition: Callable[[Column], Column]) -> Column:
    """``condition`` of a value that it uses several times and that is computed once."""
    return F.transform(F.array(value), condition)[0]


def default_rules(n_words: Column | None = None) -> dict[str, Column]:
    """Conditions that mark a text as unfit, each over the ``text`` alone, or with its ``n_words`` where they are known."""
    text = F.coalesce(F.col("text"), F.lit(""))
    n_words = F.regexp_count(text, F.lit(WORD)) if n_words is None else n_words
    word_chars = F.length(text) - _count_of(text, WHITE)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    return {
        "symbols": _count_of(text, SYMBOLS) > 0.2 * n_words,
        "repeated lines": _given(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)) > 0.3 * F.size(found)),
        "long words": word_chars > 20 * n_words,
        "capitals": _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ") > 0.4 * F.greatest(word_chars, F.lit(1)),
        "exclamations": _count_of(text, "!?") > 0.3 * n_words,
    }


def measured_order(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by the share of a sample that they reject per second of work, highest first.

    The sample has at most ``sample_rows`` rows, picked by a hash of the text.
    What Spark needs to start a job is measured without a rule and taken off.
    """
    sample = docs.orderBy(F.xxhash64("text")).limit(sample_rows).persist()
    try:
        rows = sample.count()

        def seconds(condition: Column) -> tuple[float, int]:
            best = float("inf")
            for _ in range(TRIALS):
                started = time.perf_counter()
                rejected = sample.where(condition).count()
                best = min(best, time.perf_counter() - started)
            return best, rejected

        start, _ = seconds(F.xxhash64("text") == 0)
        value = {}
        for name, broken in rules.items():
            taken, rejected = seconds(broken)
            value[name] = (rejected + 1) / (rows + 2) / max(taken - start, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: (-value[name], name))


def apply_rules(docs: DataFrame, rules: Mapping[str, Column], order: list[str] | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with ``broken_rule`` added (replaced if present).

    It names the first rule of ``rules`` that the row breaks, or is NULL.  Rules
    are tried in ``order`` (by default the measured one) until one is broken;
    only then are they gone through by name.  A condition that is NULL counts
    as not broken, and so does every rule for a text without words.  Repeated
    rows get equal verdicts, and very long texts are judged as a whole.
    """
    rejected, named = F.lit(False), F.lit(None).cast("string")
    for name in reversed(order or measured_order(docs, rules)):
        rejected = F.when(rules[name], F.lit(True)).otherwise(rejected)
    for name in reversed(list(rules)):
        named = F.when(rules[name], F.lit(name)).otherwise(named)
    return docs.withColumn("broken_rule", F.when(rejected, named))
