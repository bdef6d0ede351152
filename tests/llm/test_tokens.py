"""Token counts and token ids against the tokenizer libraries, and the packing of pieces."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trawl.llm import byte_tokens, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
# made-up texts with the cases that cutting at blanks could get wrong
ODD = ["", " ", "  ", "\n", "a", " a", "a ", "a  b", "a   b", "a\nb", "a\n\nb", "a \nb", "a\n b", "\na", "▁a", "x▁▁y", "a\tb", "<s></s>", "a<|endoftext|>b", "don't 'll", "naïve 12½ ² ﬁ", "日本語 текст", "a\u00a0b\u2003c", "\x00\x1c\x1f", "!?!", "e\u0301a"]


def texts():
    draw = random.Random(3)
    parts = ["the", "Cat", "s", "'s", "12", " ", " ", "  ", "\n", "\t", ".", ",", "é", "ß", "▁", "½", "—", "\u00a0", "😀", "<|endoftext|>", "<s>"]
    return ODD + ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(4000)] + ["word and more words\n" * 20_000, "x" * 50_000]


def test_counts_equal_the_library():
    import sentencepiece

    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    whole = token_counts.whole_tokens(model)
    assert len(whole) > 10_000
    count, library = token_counts._counter(model, whole), sentencepiece.SentencePieceProcessor(model_proto=model)
    wrong = [t[:50] for t in texts() if count(t) != len(library.encode(t))]
    assert wrong == []


def test_ids_equal_the_library():
    from tokenizers import Tokenizer

    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    encode, library = byte_tokens.encoder(spec), Tokenizer.from_str(spec)
    wrong = [t[:50] for t in texts() if np.frombuffer(encode(t), "<u4").tolist() != library.encode(t, add_special_tokens=False).ids]
    assert wrong == []


def test_count_column_keeps_other_columns(spark):
    rows = spark.createDataFrame([(1, None, 7), (1, "", 8), (1, "a b", 9)], "doc_id long, text string, n_tokens int")
    counted = rows.withColumn("own", token_counts.token_count(F.col("text"), os.path.join(FOLDER, "piece_bpe_32k.model")))
    assert sorted((r.n_tokens, r.own) for r in counted.collect()) == [(7, 0), (8, 0), (9, 2)]


def test_best_fit_fills_the_fullest_bin():
    bins, offsets = packing.best_fit(np.array([3, 7, 6, 4, 10]), 10)
    assert bins[1] == bins[0] and bins[2] == bins[3] and len(set(bins.tolist())) == 3
    assert offsets.tolist() == [7, 0, 0, 6, 0]


@pytest.mark.parametrize("partitions", [1, 20])
def test_packed_pieces_rebuild_every_document(spark, partitions):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    words = ["one two three " * k for k in range(40)]
    rows = [(i % 37, t, "x", 5) for i, t in enumerate([None, "", *words, *words])]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, bin int").repartition(partitions)
    pieces = packing.pack_documents(docs, path, capacity=32).collect()
    library = Tokenizer.from_file(path)
    ends = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    assert sum(p.length for p in pieces) == ends
    assert all(len(p.ids) == 4 * p.length and p.length <= 32 and (p.length == 32 or p.piece == 0) for p in pieces)
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 32
    assert len(by_sequence) <= 1.1 * ends / 32 + 2
    own = sorted(np.frombuffer(p.ids, "<u4").tolist() for p in pieces if p.start == 0)
    want = [library.encode(t or "", add_special_tokens=False).ids + [0] for _, t, *_ in rows]
    assert own == sorted(ids[: (len(ids) - 1) % 32 + 1] for ids in want)


def test_few_climbing_sequences_are_enough(monkeypatch):
    """As few sequences as if every underfull one climbed, over a tree of 64 tasks."""
    draw = np.random.default_rng(4)
    tasks = [np.minimum(draw.lognormal(5.5, 1.2, 1500).astype(int) + 1, 2048) for _ in range(64)]

    def sequences(climbing):
        monkeypatch.setattr(packing, "CLIMBING", climbing)
        final, level = 0, tasks
        while True:
            passed = []
            for lengths in level:
                bins, _ = packing.best_fit(lengths, 2048)
                fills = np.bincount(bins, lengths).astype(int)
                still = packing._still_open(fills, 2048)
                final += int((~still).sum())
                passed.append(fills[still])
            if len(level) == 1:
                return final + len(passed[0])
            level = [np.concatenate(passed[k : k + packing.FAN_IN]) for k in range(0, len(passed), packing.FAN_IN)]

    every = sequences(10**9)
    assert sequences(2_000) == every and sequences(10) <= every + 1
    assert every <= sum(t.sum() for t in tasks) / (2048 * packing.NEARLY_FULL) + 1


def test_packing_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert packing.pack_documents(empty, os.path.join(FOLDER, "byte_bpe_50k.json")).collect() == []
