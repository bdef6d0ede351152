"""Benchmark passages found in documents, with a budget of edits.

An item of m words may differ from its copy in a text by up to a fifth of m
word edits (insertions, deletions, replacements).  Cut into one piece more
than that budget, at least one piece must survive unchanged, so exact hits of
pieces find every candidate place.  Myers' bit-parallel edit distance, with
words as symbols, then verifies the place.

Case and punctuation do not count.  An item of fewer than five words has no
budget: it must occur as it is.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trawl.llm.texts import per_text

EDITS_PER_WORD = 0.2
BLOCK_WORDS = 500_000  # words of benchmark text searched for at once, about 100 MB per worker
WORD = re.compile(r"\w+")
HITS = "array<struct<item: long, edits: int, first_word: int, last_word: int>>"
HITS_ARROW = pa.list_(pa.struct({"item": pa.int64(), "edits": pa.int32(), "first_word": pa.int32(), "last_word": pa.int32()}))


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def pieces(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """(position, words) of each of the budget-plus-one pieces, as equal as can be."""
    parts = int(len(words) * EDITS_PER_WORD) + 1
    for k in range(parts):
        start, end = len(words) * k // parts, len(words) * (k + 1) // parts
        yield start, words[start:end]


def nearest(pattern: list[str], text: list[str]) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where that part ends.

    Myers' algorithm: the column of the dynamic programme is kept as bit
    vectors of its steps up and down, one bit for each word of the pattern.
    """
    m = len(pattern)
    places: dict[str, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best = (m, 0)
    for end, word in enumerate(text, 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up = right_up << 1 & full  # a match may begin anywhere in the text
        right_down = right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


@lru_cache(maxsize=4)
def _finder(items: tuple[tuple[int, str], ...]):
    """Function from a text to its hits, for items given as (id, words joined by spaces)."""
    import ahocorasick

    split = [text.split(" ") for _, text in items]
    owners: dict[str, list[tuple[int, int]]] = {}
    for i, words in enumerate(split):
        for start, piece in pieces(words):
            owners.setdefault(f" {' '.join(piece)} ", []).append((i, start))
    automaton = ahocorasick.Automaton()
    for piece, places in owners.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()

    def find(text: str) -> list[dict]:
        words = words_of(text)
        line = f" {' '.join(words)} "
        starts: list[int] = []
        best: dict[int, dict] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in automaton.iter(line):
            if not starts:  # the place of every word, only for a text with a hit
                starts = [0]
                for word in words:
                    starts.append(starts[-1] + len(word) + 1)
            at = bisect_right(starts, end - length + 1) - 1
            for i, offset in places:
                item, pattern = items[i][0], split[i]
                budget = int(len(pattern) * EDITS_PER_WORD)
                known = best.get(item)
                if (i, at - offset) in tried or known and known["edits"] == 0:
                    continue
                tried.add((i, at - offset))
                begin = max(0, at - offset - budget)
                edits, stop = nearest(pattern, words[begin : at - offset + len(pattern) + budget])
                if edits <= budget and (not known or edits < known["edits"]):
                    back = nearest(pattern[::-1], words[begin : begin + stop][::-1])[1]  # the same match read backwards gives its start
                    best[item] = {"item": item, "edits": edits, "first_word": begin + stop - back, "last_word": begin + stop - 1}
        return list(best.values())

    return find


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """Items in blocks of bounded size, fetched partition by partition; the texts of one id stay together."""
    block: dict[tuple[int, str], None] = {}
    size, last = 0, None
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    for row in items.orderBy("item_id").toLocalIterator():
        words = words_of(row.text)
        if not words:
            continue
        if size + len(words) > BLOCK_WORDS and block and row.item_id != last:
            yield tuple(sorted(block))
            block, size = {}, 0
        last = row.item_id
        block[(row.item_id, " ".join(words))] = None
        size += len(words)
    if block:
        yield tuple(sorted(block))


def _hits(text: Column, block: tuple[tuple[int, str], ...]) -> Column:
    return per_text(lambda: _finder(block), HITS, HITS_ARROW)(text)


def benchmark_hits(text: Column, benchmark: DataFrame) -> Column:
    """Array of the benchmark items found in each whole text: item, edits, first and last word.

    Each item id counts once, at the closest match of any of its texts.  A null
    text has no hits.
    """
    found = [_hits(text, block) for block in _blocks(benchmark)]
    return F.concat(*found) if found else F.array().cast(HITS)
