"""Quality rules over whole texts, applied as a short-circuit cascade.

Every rule rejects some texts at some cost.  Both are measured on a sample, and
the rules are then tried in order of rejections per second: a text that one rule
rejects never reaches the next.  The order changes the speed, not the verdict.

Everything here is a Column expression evaluated by Spark itself.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from trawl.session import cut_lineage

BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 3  # words of a window whose repeats are counted
FEW_WORDS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in the text.

    Sorting the windows by their hash brings equal ones together; each keeps its
    position, from which the words that they cover are counted.
    """
    window = lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))

    def covered(sorted_windows: Column) -> Column:
        hash_at = lambda k: F.get(sorted_windows, k)["hash"]

        def again(w: Column, k: Column) -> Column:
            return F.coalesce(hash_at(k + 1) == w["hash"], F.lit(False)) | ((k > 0) & (hash_at(F.greatest(k - 1, F.lit(0))) == w["hash"]))

        positions = F.sort_array(F.transform(F.filter(sorted_windows, again), lambda w: w["at"]))
        gap = lambda at, p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW)))
        return _let(positions, lambda at: F.aggregate(F.transform(at, lambda p, j: gap(at, p, j)), F.lit(0).cast("long"), lambda total, x: total + x))

    windows = F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.when(F.size(words) > WINDOW, _let(F.sort_array(windows), covered)).otherwise(F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """Struct of counts over a whole text; all zero for null.

    n_words: runs of non-blank characters; word_chars: their characters;
    n_symbols: characters among ``#*$%&|<>``; n_lines: lines with a word;
    n_dup_lines: such lines that are equal to an earlier one;
    n_repeat_words: see ``repeated_words``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c: c.cast("long")
    return _let(
        words,
        lambda w: F.struct(
            long(F.size(w)).alias("n_words"),
            long(F.length(F.array_join(w, ""))).alias("word_chars"),
            long(F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))).alias("n_symbols"),
            _let(lines, lambda x: long(F.size(x))).alias("n_lines"),
            _let(lines, lambda x: long(F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def base_failed(s: Column) -> Column:
    """Texts under 50 words, or with more than half of their words in repeated windows."""
    return (s.n_words < FEW_WORDS) | (100 * s.n_repeat_words > 50 * s.n_words)


def standard_rules(text: Column, s: Column) -> dict[str, Column]:
    """Reasons to reject a text that passed the base rules, by name."""
    characters = F.length(text)
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    return {
        "symbols": 10 * s.n_symbols > s.n_words,
        "repeated lines": 10 * s.n_dup_lines > 3 * s.n_lines,
        "word length": (s.word_chars < 2 * s.n_words) | (s.word_chars > 12 * s.n_words),
        "capitals": 2 * without(r"[^\p{Lu}]+") > characters,
        "few letters": 2 * without(r"[^\p{L}]+") < characters,
        "exclamations": 10 * without(r"[^!?]+") > s.n_words,
    }


def cascade_order(sample: DataFrame, rules: Callable[[Column, Column], dict[str, Column]] = standard_rules, runs: int = 3) -> list[str]:
    """Rule names by rejections per second on ``sample`` (text, s), best first.

    A rule's cost is the shortest of ``runs`` timed passes over the sample.
    """
    sample = cut_lineage(sample)
    worth = {}
    for name, rejects in rules(sample["text"], sample["s"]).items():
        seconds, rejected = float("inf"), 0
        for _ in range(runs):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            seconds = min(seconds, time.perf_counter() - began)
        worth[name] = rejected / seconds
    return sorted(worth, key=lambda name: (-worth[name], name))


def judge_texts(documents: DataFrame, rules: Callable[[Column, Column], dict[str, Column]] = standard_rules, sample_size: int = 1_000) -> DataFrame:
    """(doc_id, n_words ... n_repeat_words, base_failed, kept) of every document.

    About ``sample_size`` documents, a fixed random choice by id, set the order
    of the rules.  A null or empty text has no words and fails the base rules.
    """
    measured = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_statistics(documents["text"]).alias("s"))
    million = 1_000_000
    share = min(million, sample_size * million // max(1, documents.count()) + 1)
    order = cascade_order(measured.where(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < share).select("text", "s"), rules)
    text, s = F.col("text"), F.col("s")
    rejects = rules(text, s)
    kept = F.when(base_failed(s), False)
    for name in order:
        kept = kept.when(rejects[name], False)
    return measured.select("doc_id", "s.*", base_failed(s).alias("base_failed"), kept.otherwise(True).alias("kept"))
