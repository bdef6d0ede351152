"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is a bit-wise majority vote of the hashes of a text's word
shingles.  To find all fingerprints within ``bits`` differing bits, the 64
bits are cut into more blocks than that: two close fingerprints then agree in
at least ``blocks - bits`` whole blocks, so they meet under one combination of
that many blocks.  Hamming distance is verified there, and linked fingerprints
form groups by connected components.

Copies with one fingerprint are a single node throughout.  Where many different
fingerprints meet, links are found by growing groups from one member at a time,
so a group of n near copies gives about n links rather than all n * n / 2 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trawl.llm.texts import per_text
from trawl.session import cut_lineage

SEED = 42
MEETING = 500_000  # most fingerprints that one comparison holds in memory (4 MB)
GROUP_PARTS = 32  # tasks that share the members of one group
PAIRWISE = 16  # up to here all members that meet are compared at once


def fingerprint_of(text: str, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs of non-blank characters, ASCII capitals lowered.  A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    count = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: count - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends[-count:].tolist())]
    votes = np.zeros(64, np.int64)
    for k in range(0, count, 65_536):  # a very long text is counted in parts
        bits = np.unpackbits(np.array(hashes[k : k + 65_536], ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of each whole text as a long; null counts as empty."""
    return per_text(lambda: lambda t: fingerprint_of(t, shingle), "long", pa.int64())(text)


def _block_masks(blocks: int, shared: int) -> list[int]:
    """For every choice of ``shared`` blocks, the mask of their bits as a signed number."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(single, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _grow(members: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members within ``bits`` of each other.

    Each member is compared only with those not yet reached, which a tight
    group soon runs out of.
    """
    rest, waiting = members, []
    while len(rest):
        if not waiting:
            waiting, rest = [rest[:1]], rest[1:]
            continue
        front = waiting.pop()
        for one in front:
            near = np.bitwise_count(rest ^ one) <= bits
            if near.any():
                found = rest[near]
                yield np.full(len(found), one), found
                waiting.append(found)
                rest = rest[~near]


def _verified(bits: int):
    """Function over batches sorted by place: links between fingerprints that meet."""

    def links(place: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.concatenate(([True], np.any(place[:, 1:] != place[:, :-1], axis=0))))
        lengths = np.diff(np.append(starts, len(marks)))
        small = np.repeat(lengths <= PAIRWISE, lengths)
        run = np.repeat(np.arange(len(starts)), lengths)
        for step in range(1, min(PAIRWISE, int(lengths.max()))):
            near = (run[step:] == run[:-step]) & small[step:]
            near[near] = np.bitwise_count(marks[step:][near] ^ marks[:-step][near]) <= bits
            yield marks[:-step][near], marks[step:][near]
        for k in np.flatnonzero(lengths > PAIRWISE):
            yield from _grow(marks[starts[k] : starts[k] + lengths[k]], bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((5, 0), np.int64)  # the last place may go on in the next batch
        for batch in batches:
            held = np.concatenate((held, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)), axis=1)
            same = np.all(held[:4] == held[:4, -1:], axis=0)
            done = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if done:
                yield from written(held[:, :done])
                held = held[:, done:].copy()
        if held.shape[1]:
            yield from written(held)

    def written(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in links(rows[:4], rows[4].view(np.uint64)):
            if len(a):
                a, b = a.view(np.int64), b.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return run


def close_pairs(marks: DataFrame, bits: int, blocks: int | None = None) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``mark`` within ``bits`` bits.

    Not every close pair is listed, but every close pair is joined by a path
    of listed links.  ``blocks`` sets how finely fingerprints are dealt; more
    blocks mean more copies of each and fewer strangers that meet.  By default
    it follows the number of fingerprints; the result is the same.
    """
    if blocks is None:
        n, blocks = marks.count(), bits + 2
        while blocks < 2 * bits + 2 and n >> (64 * (blocks - bits) // blocks) > 8:
            blocks += 1
    masks = _block_masks(blocks, blocks - bits)
    dealt = marks.select(F.posexplode(F.array(*[F.col("mark").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared"), "mark")
    crowds = cut_lineage(dealt.groupBy("choice", "shared").count().where(F.col("count") > MEETING // 2).select("choice", "shared", F.ceil(F.col("count") / (MEETING // 2)).cast("int").alias("parts")))
    if crowds.isEmpty():
        dealt = dealt.select("choice", "shared", F.lit(0).alias("i"), F.lit(0).alias("j"), "mark")
    else:
        # a crowd is cut into parts, and every two of its parts meet in a task of their own
        part = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
        others = F.when(F.col("parts") > 1, F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part)).otherwise(F.array(F.lit(0)))
        dealt = dealt.join(crowds, ["choice", "shared"], "left").fillna({"parts": 1})
        dealt = dealt.select("choice", "shared", part.alias("part"), F.explode(others).alias("other"), "mark")
        dealt = dealt.select("choice", "shared", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "mark")
    place = ["choice", "shared", "i", "j"]
    met = dealt.repartition(*place).sortWithinPartitions(*place)
    return met.mapInArrow(_verified(bits), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(mark, root) for every mark in ``links`` (a, b): the smallest mark it is connected to.

    Alternates two steps until nothing changes: every mark's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are.  Each
    round is checkpointed, so a lost executor repeats one round only.  So are
    the smallest neighbours: both sides of a join then have exchanges of their
    own, and Spark shares the links of one hot mark among several tasks.
    """
    links, before = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("mark"), F.col("v").alias("root")).union(links.select("v", "v").distinct())
        before = now
        both = links.union(links.select("v", "u"))
        least = cut_lineage(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = cut_lineage(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = cut_lineage(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(small.union(least.select("u", "m")).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row for each document.

    ``component_id`` is the smallest doc_id that a chain of close fingerprints
    reaches, the document's own included.  Null and empty texts share the
    fingerprint 0.  Documents without an id take part; if a group has none but
    such documents, its component_id is null.
    """
    marked = cut_lineage(documents.select("doc_id", fingerprint(documents["text"], shingle).alias("mark")))
    nodes = cut_lineage(marked.groupBy("mark").agg(F.min("doc_id").alias("first")))
    linked = nodes.join(connected(close_pairs(nodes.select("mark"), bits)), "mark")
    # a group may hold much of the table: its members are dealt to several tasks, each with the group's smallest id
    parts = F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1)))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id")).withColumn("part", parts)
    members = linked.select("mark", "root", F.pmod(F.xxhash64("mark"), F.lit(GROUP_PARTS)).cast("int").alias("part"))
    members = members.join(smallest, ["root", "part"]).select("mark", F.struct("component_id").alias("group"))
    alone = F.when(F.col("group").isNull(), F.col("first")).otherwise(F.col("group.component_id"))
    # fixed first: the join below then has its own exchanges, whose large partitions (many copies of a text) Spark splits
    groups = cut_lineage(nodes.join(members, "mark", "left").select("mark", alone.alias("component_id")))
    return marked.join(groups, "mark").select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """The document with the smallest id of every group, all columns as they were.

    Rows that repeat an id are one document and leave one row.  Documents
    without an id cannot represent a group and all stay.
    """
    stay = near_duplicates(documents, shingle, bits).where("doc_id = component_id").select("doc_id").distinct()
    kept = documents.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(documents.columns).union(documents.where("doc_id IS NULL"))
