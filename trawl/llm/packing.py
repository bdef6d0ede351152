"""Packing of tokenized documents into training sequences of fixed length.

Documents are packed best-fit where they are read: longest piece first, each
into the open sequence that it fills best.  Sequences that end up nearly full
are final.  The others climb a tree: the sequences of several tasks meet in
one, are packed best-fit again as items, and so on up to a single task.  Only
(sequence, length) pairs climb; token ids stay in the table written at first.

What climbs is bounded at every node: the emptiest ``CLIMBING`` sequences go on,
since only they can still take in others, and the rest are final as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from trawl.llm.byte_tokens import encoder
from trawl.session import cut_lineage, scratch_path, ship_package

BATCH_TOKENS = 6_000_000  # tokens that a task packs at once, 24 MB of ids
NEARLY_FULL = 0.995
FAN_IN = 8  # tasks that meet in a node of the tree
CLIMBING = 2_000  # most sequences that a node passes on
MOVES = "bin long, into long, shift int, fill int, node long, open boolean"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest first, each into the fullest bin that still holds it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some bin has room for exactly r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - room
        by_room[room - length].append(chosen)
        rooms |= 1 << room - length
    return bins, offsets


def _still_open(fills: np.ndarray, capacity: int) -> np.ndarray:
    """Which of the sequences climb on: those not nearly full, the emptiest if there are too many."""
    under = np.flatnonzero(fills < NEARLY_FULL * capacity)
    if len(under) > CLIMBING:
        under = under[np.argsort(fills[under], kind="stable")[:CLIMBING]]
    still = np.zeros(len(fills), bool)
    still[under] = True
    return still


def _packed_locally(tokenizer_json: str, capacity: int, end_token: int, schema: pa.Schema):
    """Function over batches of (id, text): pieces with their ids and their place in local sequences."""
    end = np.array([end_token], "<u4").tobytes()

    def cut(ids: bytes) -> Iterator[tuple[int, bytes]]:
        n = len(ids) // 4
        start, stop = 0, (n - 1) % capacity + 1  # the first piece takes what does not fill a sequence
        while start < n:
            yield start, ids[4 * start : 4 * stop]
            start, stop = stop, stop + capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer_json), TaskContext.get().partitionId() << 32
        keys, pieces, starts, ids, held = [], [], [], [], 0

        def flushed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            bins, offsets = best_fit(lengths, capacity)
            fills = np.bincount(bins, lengths).astype(np.int64)
            still = _still_open(fills, capacity)
            columns = [keys, pieces, starts, lengths, ids, bins + number, offsets, fills[bins], still[bins]]
            number += len(fills)
            for a in range(0, len(ids), 2_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[a : a + 2_000], t) for c, t in zip(columns, schema.types)], schema=schema)

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                for piece, (start, part) in enumerate(cut(encode(text.as_py() or "") + end)):
                    keys.append(key.as_py())
                    pieces.append(piece)
                    starts.append(start)
                    ids.append(part)
                    held += len(part) // 4
                if held >= BATCH_TOKENS:
                    yield from flushed()
                    keys, pieces, starts, ids, held = [], [], [], [], 0
        if ids:
            yield from flushed()

    return run


def _merged(capacity: int):
    """Function over all open sequences of one node: packs them as items."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("into", "ascending"), ("shift", "ascending"), ("bin", "ascending")])
        into, shift, fill = (table[c].to_numpy() for c in ("into", "shift", "fill"))
        items, first, item = np.unique(into, return_index=True, return_inverse=True)
        bins, offsets = best_fit(fill[first], capacity)
        fills = np.bincount(bins, fill[first]).astype(np.int64)
        heads = np.full(len(fills), np.iinfo(np.int64).max)
        np.minimum.at(heads, bins, items)  # a merged sequence keeps the smallest number of its parts
        own = bins[item]
        columns = [table["bin"], heads[own], shift + offsets[item], fills[own], table["node"], _still_open(fills, capacity)[own]]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()]
        return pa.table([c.cast(t) if isinstance(c, pa.ChunkedArray) else pa.array(c, t) for c, t in zip(columns, types)], names=table.column_names)

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_token: int = 0) -> DataFrame:
    """Pieces of tokenized documents, placed in as few sequences of ``capacity`` tokens as best-fit finds.

    Every document is its whole text's ids followed by ``end_token``; a null
    text is that token alone.  Only a longer document is cut: into full
    sequences after a first piece that takes the rest.  Rows that repeat an id
    are packed as documents of their own.

    One row per piece: doc_id, piece, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), sequence_id, offset.  The table
    of ids is written once under the session's checkpoint folder.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    key = documents.schema["doc_id"]
    schema = T.StructType([T.StructField("doc_id", key.dataType)]).add("piece", "integer").add("start", "long").add("length", "integer").add("ids", "binary").add("bin", "long").add("offset", "integer").add("fill", "integer").add("open", "boolean")
    arrow = documents.select("doc_id").limit(0).toArrow().schema
    arrow = pa.schema([("doc_id", arrow.field(0).type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary()), ("bin", pa.int64()), ("offset", pa.int32()), ("fill", pa.int32()), ("open", pa.bool_())])
    path = scratch_path(spark, "packed")
    documents.select("doc_id", "text").mapInArrow(_packed_locally(tokenizer, capacity, end_token, arrow), schema).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(schema).parquet(path)

    climbing = pieces.where("open AND offset = 0").select("bin", F.col("bin").alias("into"), F.lit(0).alias("shift"), "fill", F.shiftright("bin", 32).alias("node"), "open")
    climbing, moves = cut_lineage(climbing), []
    nodes = (climbing.agg(F.max("node")).first()[0] or 0) + 1
    while True:
        nodes = -(-nodes // FAN_IN)
        climbing = climbing.withColumn("node", F.floor(F.col("node") / FAN_IN))
        merged = cut_lineage(climbing.groupBy("node").applyInArrow(_merged(capacity), MOVES))
        if nodes == 1:
            moves.append(merged)
            break
        moves.append(merged.where("NOT open"))
        climbing = merged.where("open")
    placed = moves[0]
    for more in moves[1:]:
        placed = placed.union(more)

    final = pieces.where("NOT open").select("doc_id", "piece", "start", "length", "ids", F.col("bin").alias("sequence_id"), "offset")
    moved = pieces.where("open").select("doc_id", "piece", "start", "length", "ids", "bin", "offset").join(placed.select("bin", "into", "shift"), "bin")
    return final.union(moved.select("doc_id", "piece", "start", "length", "ids", F.col("into").alias("sequence_id"), F.col("offset") + F.col("shift")))
