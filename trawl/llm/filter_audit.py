"""How quality filters overlap: what each removes, depending on those applied before it.

Each document is reduced to a mask of the filters that it fails.  All orders of
the filters can then be counted from the numbers of documents by mask.

One filter removes copies: texts that a document with a smaller id has too.
Copies are found with compressed tries that hold the smallest id at the end of
each text.  Every task first puts its own texts into tries, which leaves one row of
each distinct text.  These are dealt by the way they begin: texts that share a
prefix meet in one trie, and a prefix that too many texts share is lengthened
until its range is small.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trawl.session import ship_package

PREFIXES = (4, 16, 64, 256, 1_024, 4_096)  # bytes by which texts may be dealt, then whole texts
RANGE_BYTES = 1_000_000  # texts of a range are longer in total only if their prefix is the whole text
CELLS = 1 << 20  # prefixes are weighed in so many cells, which bounds what a task is told about them
HELD_BYTES = 64_000_000  # texts that a task keeps in its own trie
SEED = 42
FILTERS = "ABCD"
COPY = "E"


class TextTrie:
    """Compressed trie of whole texts with the smallest id of each.

    A node is a list: the bytes that lead to it, its children by their first
    byte, and the smallest id of the text that ends there (None: none does).
    """

    def __init__(self) -> None:
        self.root = [b"", {}, None]

    def insert(self, text: bytes, order: tuple) -> list:
        """The node where the text ends, after its smallest id has been updated."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                at = len(text)
            elif text.startswith(child[0], at):
                at += len(child[0])
            else:
                same = self._shared(child[0], text, at)
                upper = [child[0][:same], {child[0][same]: child}, None]
                child[0] = child[0][same:]
                child = node[1][text[at]] = upper
                at += same
            node = child
        if node[2] is None or order < node[2]:
            node[2] = order
        return node

    @staticmethod
    def _shared(label: bytes, text: bytes, at: int) -> int:
        """Length of the longest start of ``label`` that the text has at ``at``; it has not all of it."""
        known, beyond = 1, len(label)
        while beyond - known > 1:
            middle = (known + beyond) // 2
            if text.startswith(label[known:middle], at + known):
                known = middle
            else:
                beyond = middle
        return known


def text_failures(text: bytes) -> int:
    """Filters that a text fails, as a mask: bit 0 for A and so on.

    A: fewer than 50 words.  B: less than 65 % of the words differ.  C: capitals
    A to Z are more than 5 % of the characters.  D: holds one of ``#$%&*|``.
    """
    words = text.split()  # bytes split at the six ASCII blanks only
    without = lambda characters: len(text.translate(None, characters))
    characters = without(bytes(range(0x80, 0xC0)))  # all but the later bytes of a character
    capitals = len(text) - without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * characters, without(b"#$%&*|") < len(text))
    return sum(failed << k for k, failed in enumerate(tests))


def _crowded_cells(documents: DataFrame) -> bytes:
    """One bit for each cell: whether the texts whose prefixes fall into it exceed a range."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    cells = F.array_distinct(F.array(*[F.pmod(F.xxhash64(F.substring(text, 1, n)), F.lit(CELLS)) for n in PREFIXES]))
    weighed = documents.select(F.octet_length(text).alias("size"), F.explode(cells).alias("cell")).groupBy("cell").agg(F.sum("size").alias("size"))
    crowded = weighed.where(F.col("size") > RANGE_BYTES).select("cell").toArrow()["cell"].to_numpy()
    marks = np.zeros(CELLS, bool)
    marks[crowded] = True
    return np.packbits(marks).tobytes()


def _order(key: object) -> tuple:
    return (key is None, key)  # a document without an id comes after all others


def _own_copies(crowded: bytes, failures: Callable[[bytes], int], copy: int):
    """Function over (id, source, text): the copies among a task's texts, and one row of each other text."""

    def text_range(text: bytes) -> int:
        import xxhash

        for n in PREFIXES:
            place = xxhash.xxh64_intdigest(text[:n], SEED)
            cell = place % CELLS
            if not crowded[cell >> 3] >> (7 - (cell & 7)) & 1:
                return place
        return xxhash.xxh64_intdigest(text, SEED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, size = TextTrie(), [], 0

        def settled(key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            first: Counter = Counter()  # rows that may be the first of their text
            nodes, rows, total = {}, [], 0
            for key, source, failed, node, text in held:
                if _order(key) > node[2]:
                    rows.append((key, source, failed | copy, 1, None, len(rows)))
                else:
                    first[id(node), source] += 1
                    nodes[id(node)] = key, failed, text
            for (node, source), n in first.items():
                key, failed, text = nodes[node]
                rows.append((key, source, failed, n, text, np.uint64(text_range(text)).astype(np.int64)))
            types = [key_type, pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.int64()]
            for row in range(0, len(rows), 500):
                part = zip(*rows[row : row + 500])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(part, types)], names=["doc_id", "part", "failed", "n", "text", "range"])

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for key, source, text in zip(*batch.columns):
                key, text = key.as_py(), text.as_py()
                held.append((key, source.as_py(), failures(text), trie.insert(text, _order(key)), text))
                size += len(text) + 100
                if size > HELD_BYTES:
                    yield from settled(key_type)
                    trie, size = TextTrie(), 0
                    held.clear()
        if held:
            yield from settled(key_type)

    return run


def _copies(copy: int):
    """Function over rows in order of range and id: marks the texts that a smaller id has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, current = TextTrie(), None
        for batch in batches:
            failed = batch.column("failed").to_pylist()
            for k, (key, text, place) in enumerate(zip(batch.column("doc_id"), batch.column("text"), batch.column("range").to_pylist())):
                if not text.is_valid:
                    continue
                if place != current:
                    trie, current = TextTrie(), place
                order = _order(key.as_py())
                if order > trie.insert(text.as_py(), order)[2]:
                    failed[k] |= copy
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), batch.column("n")], names=["doc_id", "part", "failed", "n"])

    return run


def failure_masks(documents: DataFrame, failures: Callable[[bytes], int] = text_failures, copy: int = 1 << len(FILTERS)) -> DataFrame:
    """(doc_id, part, failed, n): how many documents of an id and source fail which filters.

    ``copy`` is the bit of the filter against copies.  A null text counts as
    empty, a null source as the empty string.  Rows that share an id and a text are
    not copies of each other.
    """
    ship_package(documents.sparkSession)
    key = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = f"doc_id {key}, part string, failed int, n long"
    own = texts.mapInArrow(_own_copies(_crowded_cells(documents), failures, copy), f"{counted}, text binary, range long")
    dealt = own.repartition("range").sortWithinPartitions("range", F.col("doc_id").asc_nulls_last())
    return dealt.mapInArrow(_copies(copy), counted)


def filter_steps(names: str) -> list[dict]:
    """Every step of every order of the filters: its filter's bit and the mask of those before it."""
    bits = {name: 1 << k for k, name in enumerate(names)}
    return [
        {"filter_order": "".join(order), "step": k + 1, "bit": bits[order[k]], "before": sum(bits[f] for f in order[:k])}
        for order in permutations(names)
        for k in range(len(names))
    ]


def audit_filters(documents: DataFrame, labels: DataFrame, failures: Callable[[bytes], int] = text_failures, names: str = FILTERS) -> DataFrame:
    """One row for each source, order of the filters and step, with numbers of documents.

    kept: left after the step.  removed: taken out by it.  redundant: fail its
    filter but were out already.  unique_fails: fail this filter only.
    good_lost and toxic_lost: removed here though labelled good, or toxic.
    shapley: removed by the filter in all orders together.

    ``failures`` gives the mask of a text for the filters in ``names``; the filter
    against copies, E, is added to them.  An id labelled more than once is good or toxic if
    any of its labels says so.
    """
    names += COPY
    masks = failure_masks(documents, failures, 1 << len(names) - 1).groupBy("doc_id", "part", "failed").agg(F.sum("n").alias("n"))
    said = lambda label: F.coalesce(F.max(F.col(label) == 1), F.lit(False)).alias(label)
    known = labels.groupBy("doc_id").agg(said("quality"), said("toxic"))
    tallies = masks.join(known, "doc_id", "left").groupBy("part", "failed", F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.sum("n").alias("n"))

    steps = F.from_json(F.lit(json.dumps(filter_steps(names))), "array<struct<filter_order: string, step: int, bit: int, before: int>>")
    failed = F.col("failed")
    fails, earlier = failed.bitwiseAND(F.col("bit")) != 0, failed.bitwiseAND(F.col("before")) != 0
    first_in = F.lit(factorial(len(names))) / F.bit_count(failed)  # orders in which one of the failed filters comes first
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return tallies.select("*", F.inline(steps)).groupBy("part", "filter_order", "step").agg(
        count(~fails & ~earlier).alias("kept"),
        count(fails & ~earlier).alias("removed"),
        count(fails & earlier).alias("redundant"),
        count(failed == F.col("bit")).alias("unique_fails"),
        count(fails & ~earlier & F.col("good")).alias("good_lost"),
        count(fails & ~earlier & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * first_in.cast("long")).otherwise(0)).alias("shapley"),
    )
