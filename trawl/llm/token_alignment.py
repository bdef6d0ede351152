"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

A byte-level BPE vocabulary (A) and a sentencepiece vocabulary (B) cut the same
bytes into tokens.  Where both end a token at the same byte, a group ends.  Each
pair of an A token and a B token that share bytes is a link.

How often an id pair is linked in the whole corpus is counted through an
inverted index.  Each pair has, for every block of documents, a compressed
bitmap of the documents that link it.  Documents that link it several times are
marked in further bitmaps, one for each binary digit of the number of further
links.  Counting set bits gives documents and links of a pair, and the same
bitmaps lead its count back to its documents.

A frequent pair is spread over as many rows as there are blocks, and a block
is small enough for one task, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from trawl.llm.byte_tokens import DOUBLED, UNUSUAL, WordIds, plain_encoder, token_bytes
from trawl.operators.joins import join_small
from trawl.session import cut_lineage, scratch_path, ship_package

BLOCK = 8_192  # most documents in a block
BITS = BLOCK // 8  # bytes of a bitmap that is written out; one with fewer set bits lists their places
PENDING = 2_000_000  # links that a task holds before it counts them
BLOCK_PAIRS = 4_000_000  # a block ends early when it holds so many (document, pair) entries
PART = 1_000_000  # characters of a text that are tokenized at once
OUTPUT = 16_000_000  # bytes of groups that are handed on at once
CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
SPACE_MARK = "▁"  # how sentencepiece writes a space


class Aligner:
    """Tokens, groups and links of texts under both vocabularies."""

    def __init__(self, tokenizer_json: str, model: bytes) -> None:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self.encode = plain_encoder(tokenizer_json), processor.encode
        self.bytes = token_bytes(tokenizer_json), [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(b) for b in table], np.int64) for table in self.bytes]
        self.cuttable = not any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in pieces)
        # ids of a word after a space, or of one that starts with a line break, where B puts a space of its own
        ids = processor.encode
        self.words = WordIds(self.encode[0]).__getitem__, WordIds(lambda w: ids(w[1:]) if w[0] == " " else ids(w)[1:]).__getitem__
        # ids as text, followed by a comma, by the end of a group's A tokens, or by the end of the group
        a, b = map(len, self.bytes)
        self.written = [f"{i}{end}" for n, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(n)]

    def parts(self, text: str) -> Iterator[str]:
        """The text, a very long one cut at single spaces, which no token of either vocabulary crosses."""
        start = 0
        while self.cuttable and len(text) - start > PART:
            cut = CUT.search(text, start + PART)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.end()
        yield text[start:]

    def ids(self, part: str) -> list[np.ndarray] | None:
        """A and B ids of a space and the part; None if they do not give back its bytes."""
        whole = " " + part
        if self.cuttable and not UNUSUAL.search(part) and not DOUBLED.search(whole) and whole[-1] != " ":
            words = part.replace("\n", " \n").split(" ")
            ids = [np.frombuffer(b"".join(map(own, words)), "<u4").astype(np.int64) for own in self.words]
            if all(lengths[own].sum() == len(whole.encode()) for lengths, own in zip(self.lengths, ids)):
                return ids  # such texts have no other form of the same length
        ids = [self.encode[0](whole), self.encode[1](part)]
        if any(b"".join(map(table.__getitem__, own)) != whole.encode() for table, own in zip(self.bytes, ids)):
            return None
        return [np.array(own, np.int64) for own in ids]

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray] | None:
        """Numbers of A tokens, B tokens and groups, the groups as text, and the links as A id << 32 | B id.

        None for an empty text and for one whose tokens do not give back its bytes.
        """
        totals, groups, links = np.zeros(3, np.int64), [], []
        for part in self.parts(text) if text else ():
            found = self.ids(part)
            if found is None:
                return None
            a, b = found
            marks = np.zeros(len(part.encode()) + 2, np.int8)  # bytes where a token of A (1), of B (2) or of both (3) has ended
            marks[self.lengths[0][a].cumsum()] = 1
            marks[self.lengths[1][b].cumsum()] += 2
            marks = marks[marks > 0]  # each of these ends one link
            in_a, in_b, both = marks != 2, marks != 1, marks == 3
            before_a, before_b, before = in_a.cumsum(), in_b.cumsum(), both.cumsum() - both
            links.append(a[before_a - in_a] << 32 | b[before_b - in_b])
            # in each group, the A tokens come first: they stand behind the B tokens of earlier groups
            tokens = np.empty(len(a) + len(b), np.int64)
            earlier = np.concatenate(([0], before_b[both]))[before[in_a]]
            tokens[np.arange(len(a)) + earlier] = a + len(self.bytes[0]) * both[in_a]
            tokens[np.arange(len(b)) + before_a[both][before[in_b]]] = 2 * len(self.bytes[0]) + b + len(self.bytes[1]) * both[in_b]
            groups.append("".join(map(self.written.__getitem__, tokens.tolist())))
            totals += len(a), len(b), both.sum()
        return (*totals.tolist(), "".join(groups)[:-1], np.concatenate(links)) if links else None


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def bitmaps(runs: np.ndarray, places: np.ndarray, number: int) -> pa.Array:
    """Compressed bitmaps 0 to ``number`` - 1 of the places set in each, both arrays in ascending order of run.

    Up to half as many places as a bitmap has bytes are listed, two bytes each; more are written as bits.
    """
    counts = np.bincount(runs, minlength=number)
    dense = counts * 2 >= BITS
    sizes = np.where(dense, BITS, counts * 2)
    offsets = np.concatenate(([0], sizes.cumsum()))
    data = np.zeros(offsets[-1], np.uint8)
    listed = ~dense[runs]
    data[np.repeat(~dense, sizes)] = places[listed].astype("<u2").view(np.uint8)
    bits = np.zeros((dense.sum(), BLOCK), bool)
    bits[(dense.cumsum() - 1)[runs[~listed]], places[~listed]] = True
    data[np.repeat(dense, sizes)] = np.packbits(bits, axis=1, bitorder="little").ravel()
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), number, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def set_places(maps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bitmap, place) of every set bit."""
    sizes = np.diff(np.frombuffer(maps.buffers()[1], np.int32)[maps.offset : maps.offset + len(maps) + 1]) if len(maps) else np.zeros(0, np.int32)
    data = b"".join(maps.to_pylist())
    dense = sizes == BITS
    flat, of = np.frombuffer(data, np.uint8), np.repeat(dense, sizes)
    rows, bits = np.unpackbits(flat[of].reshape(-1, BITS), axis=1, bitorder="little").nonzero()
    listed = np.repeat(np.flatnonzero(~dense), sizes[~dense] // 2)
    return np.concatenate((listed, np.flatnonzero(dense)[rows])), np.concatenate((flat[~of].view("<u2").astype(np.int64), bits))


class _Block:
    """(pair, document, links) of up to ``BLOCK`` documents."""

    def __init__(self) -> None:
        self.documents, self.links, self.waiting, self.entries = 0, [], 0, []

    def add(self, links: np.ndarray | None) -> None:
        if links is not None:
            self.links.append((self.documents, links))
            self.waiting += len(links)
        self.documents += 1
        if self.waiting > PENDING:
            self.count()

    def count(self) -> None:
        if self.links:
            pairs, pair = np.unique(np.concatenate([own for _, own in self.links]), return_inverse=True)
            document = np.repeat([k for k, _ in self.links], [len(own) for _, own in self.links])
            entry, times = np.unique(pair * BLOCK + document, return_counts=True)
            self.entries.append((pairs[entry // BLOCK], (entry % BLOCK).astype(np.int16), times))
            self.links, self.waiting = [], 0

    @property
    def full(self) -> bool:
        return self.documents == BLOCK or sum(len(e[0]) for e in self.entries) >= BLOCK_PAIRS

    def postings(self) -> Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]:
        """A ids, B ids, bitmaps of documents, and bitmaps of further links, all in order of pair."""
        self.count()
        if not self.entries:
            return
        pair, document, times = map(np.concatenate, zip(*self.entries))
        order = pair.argsort(kind="stable")  # documents were counted in ascending order
        pairs, run = np.unique(pair[order], return_inverse=True)
        document, further = document[order].astype(np.int64), times[order] - 1
        digits = int(further.max()).bit_length()
        planes = [bitmaps(run[has], document[has], len(pairs)) for has in ((further >> k & 1).astype(bool) for k in range(digits))]
        for start in range(0, len(pairs), 10_000):
            part = slice(start, start + 10_000)
            own = pairs[part]
            stacked = pa.array([list(p) for p in zip(*[plane[part].to_pylist() for plane in planes])] if planes else [[]] * len(own), pa.list_(pa.binary()))
            marked = (run >= start) & (run < start + len(own))
            yield pa.array(own >> 32, pa.int32()), pa.array(own & 0xFFFFFFFF, pa.int32()), bitmaps(run[marked] - start, document[marked], len(own)), stacked


POSTINGS = "a int, b int, documents binary, further array<binary>"
TOTALS = "n_a long, n_b long, n_groups long, groups string, place int, block long"


def _indexed(tokenizer_json: str, model: bytes):
    """Function over batches of (id, text): a row for every document, and the postings of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, model)
        number, block = TaskContext.get().partitionId() << 32, _Block()
        ids = ["n_a", "n_b", "n_groups", "groups", "place", "block", "a", "b", "documents", "further"]
        types = [pa.int64()] * 3 + [pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.binary())]

        def written(key: pa.Array, **columns) -> pa.RecordBatch:
            filled = [pa.array(columns[n], t) if n in columns else pa.nulls(len(key), t) for n, t in zip(ids, types)]
            return pa.RecordBatch.from_arrays([key, *filled], names=["doc_id", *ids])

        def closed(key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            for a, b, documents, further in block.postings():
                yield written(pa.nulls(len(a), key_type), block=[number] * len(a), a=a, b=b, documents=documents, further=further)

        key_type = None
        for batch in batches:
            keys, rows, size, start = batch.column(0), [], 0, 0
            key_type = keys.type
            for k, text in enumerate(batch.column(1)):
                found = aligner.align(text.as_py() or "") or (0, 0, 0, "", None)
                rows.append((*found[:4], block.documents, number))
                block.add(found[4])
                size += len(found[3])
                if block.full:
                    yield from closed(key_type)
                    number, block = number + 1, _Block()
                if size > OUTPUT or k == len(keys) - 1:
                    yield written(keys[start : k + 1], **dict(zip(ids, zip(*rows))))
                    rows, size, start = [], 0, k + 1
        if block.documents:
            yield from closed(key_type)

    return run


def _scored(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """The documents of one block with the counts that the postings bring them."""
    sums, best = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
    if len(postings):
        links, leads = (postings[c].to_numpy() for c in ("links", "leads"))
        further = postings["further"].to_pylist()
        maps = [(set_places(postings["documents"].combine_chunks()), 1)]
        for k in range(max(map(len, further))):
            plane = pa.array([planes[k] if k < len(planes) else b"" for planes in further], pa.binary())
            maps.append((set_places(plane), 1 << k))
        for (row, place), times in maps:
            np.add.at(sums, place, links[row] * times)
            np.add.at(best, place, leads[row].astype(np.int64) * times)
    place = documents["place"].to_numpy()
    return documents.drop_columns(["place", "block"]).append_column("n_best", pa.array(best[place])).append_column("count_sum", pa.array(sums[place]))


def pair_counts(postings: DataFrame) -> DataFrame:
    """(a, b, in_documents, links, leads) of every linked id pair.

    ``leads`` marks the pairs with the most links of their B id, ties included.
    """
    set_bits = lambda bits: F.when(F.octet_length(bits) == BITS, F.bitmap_count(bits)).otherwise((F.octet_length(bits) / 2).cast("long"))
    further = F.aggregate(F.transform("further", lambda bits, k: F.call_function("shiftleft", set_bits(bits), k)), F.lit(0).cast("long"), lambda total, n: total + n)
    marked = set_bits(F.col("documents"))
    counts = cut_lineage(postings.groupBy("a", "b").agg(F.sum(marked).alias("in_documents"), F.sum(marked + further).alias("links")))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return cut_lineage(counts.join(most, "b").select("a", "b", "in_documents", "links", (F.col("links") == F.col("most")).alias("leads")))


def align_corpus(documents: DataFrame, tokenizer_file: str, model_file: str, groups: Callable[[Column], Column] = lambda groups: groups) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers cut every document, and how often their ids are linked in the corpus.

    The first table has one row for each document: doc_id, n_a, n_b, n_groups,
    groups, n_best and count_sum.  ``groups`` holds the ids in order, as in
    ``a1,a2|b1;a3|b2,b3``; it is several times as long as the text, so a function
    may be given that shortens it before it is written.  ``count_sum`` adds up,
    over the document's links, how often their id pairs are linked in the corpus;
    ``n_best`` counts the links whose pair is the most frequent one of its B id.
    The second table is that of ``pair_counts``.

    A null or empty text, and one that a tokenizer does not give back byte by
    byte, has no tokens: zeros and no groups.  Rows that repeat an id are documents of
    their own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    with open(model_file, "rb") as f:
        model = f.read()
    key = documents.schema["doc_id"].dataType.simpleString()
    path = scratch_path(spark, "alignment")
    indexed = documents.select("doc_id", "text").mapInArrow(_indexed(tokenizer, model), f"doc_id {key}, {TOTALS}, {POSTINGS}")
    indexed.withColumn("groups", groups(F.col("groups"))).write.option("compression", "zstd").parquet(path)

    postings = spark.read.schema(f"block long, {POSTINGS}").parquet(path).where("documents IS NOT NULL")
    counts = pair_counts(postings)
    scored = join_small(postings, counts.select("a", "b", "links", "leads"), ["a", "b"]).select("block", "documents", "further", "links", "leads")
    own = spark.read.schema(f"doc_id {key}, {TOTALS}").parquet(path).where("place IS NOT NULL")
    result = own.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(_scored, f"doc_id {key}, n_a long, n_b long, n_groups long, groups string, n_best long, count_sum long")
    return result, counts
