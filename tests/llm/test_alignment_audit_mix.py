"""Token alignment and the filter audit against plain loops, the training mix against its targets; all rows are made up."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trawl.llm import filter_audit, mixing, token_alignment
from trawl.llm.byte_tokens import token_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
TOKENIZER, MODEL = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
WORDS = "river garden letter éclair Straße naïve 12,5 don't x=y; <s> <|endoftext|> 日本 ok ok ok".split()


def rows(n, seed=5):
    """Texts of all lengths with copies, odd characters, repeated rows and missing values."""
    draw = random.Random(seed)
    texts = [None, "", " ", "a▁b", "\n", "x  y\n\n z ", "tab\tand more"]
    texts += [draw.choice([" ", "\n", " ", "  "]).join(draw.choices(WORDS, k=draw.randint(1, 90))) for _ in range(n)]
    texts += draw.choices(texts, k=n // 2) + ["same start " * 30 + str(k % 20) for k in range(40)]
    made = [(k, t, draw.choice(["a", "b", "", None])) for k, t in enumerate(texts)]
    draw.shuffle(made)
    return made + [made[3], (made[4][0], "other text", "a"), (None, texts[9], "a"), (None, texts[9], "b")]


def frame(spark, made):
    return spark.createDataFrame([(*r, 1, 2) for r in made], "doc_id long, text string, source string, block int, part int").repartition(3)


def walked(text, a_bytes, processor, encode):
    """Groups and links of one text, found by walking both token lists."""
    if not text:
        return [], []
    a, b = encode(text), processor.encode(text)
    piece = lambda i: bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace("▁", " ").encode()
    spans = [[(i, bytes_of(i)) for i in ids] for ids, bytes_of in ((a, a_bytes.__getitem__), (b, piece))]
    if any(b"".join(part for _, part in own) != (" " + text).encode() for own in spans):
        return [], []
    owner = [[i for i, (_, part) in enumerate(own) for _ in part] for own in spans]  # token of every byte
    links = sorted(set(zip(*owner)))
    groups, last = [], (-1, -1)
    for k, at in enumerate(zip(*owner)):
        if k == len(owner[0]) - 1 or all(own[k] != own[k + 1] for own in owner):
            groups.append("|".join(",".join(map(str, ids[last[s] + 1 : at[s] + 1])) for s, ids in enumerate((a, b))))
            last = at
    return groups, [(a[i], b[j]) for i, j in links]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_walking_both_token_lists(spark, monkeypatch, small):
    import sentencepiece
    from tokenizers import Tokenizer

    if small:  # the same where texts, links and blocks are cut
        monkeypatch.setattr(token_alignment, "PART", 40)
    made = rows(60)
    library, processor = Tokenizer.from_file(TOKENIZER), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    library.encode_special_tokens = True
    with open(TOKENIZER, encoding="utf-8") as f:
        a_bytes = token_bytes(f.read())
    found = [(i, *walked(t, a_bytes, processor, lambda t: library.encode(" " + t, add_special_tokens=False).ids)) for i, t, _ in made]
    counts = Counter(link for _, _, links in found for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = [(i, ";".join(g), len(g), len(x), sum(counts[p] == most[p[1]] for p in x), sum(map(counts.__getitem__, x))) for i, g, x in found]

    if small:
        with open(TOKENIZER, encoding="utf-8") as f, open(MODEL, "rb") as m:
            aligner = token_alignment.Aligner(f.read(), m.read())
        cut = [aligner.align(t or "") for _, t, _ in made]
        assert [c[3] if c else "" for c in cut] == [w[1] for w in want]
        return
    aligned, pairs = token_alignment.align_corpus(frame(spark, made), TOKENIZER, MODEL)
    got = [(r.doc_id, r.groups, r.n_groups, r.n_a + r.n_b - r.n_groups, r.n_best, r.count_sum) for r in aligned.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    documents = Counter(link for _, _, links in found for link in set(links))
    assert {(r.a, r.b): (r.in_documents, r.links) for r in pairs.collect()} == {p: (documents[p], n) for p, n in counts.items()}


def test_bitmaps_round_trip():
    draw = np.random.default_rng(1)
    sets = [np.sort(draw.choice(token_alignment.BLOCK, n, replace=False)) for n in (0, 1, 511, 512, 513, 8_192, 0, 3)]
    runs = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    maps = token_alignment.bitmaps(runs, np.concatenate(sets), len(sets))
    assert max(map(len, maps.to_pylist())) == token_alignment.BITS
    back = sorted(zip(*(x.tolist() for x in token_alignment.set_places(maps))))
    assert back == list(zip(runs.tolist(), np.concatenate(sets).tolist()))
    assert len(token_alignment.set_places(pa.array([], pa.binary()))[0]) == 0


def test_blocks_that_end_early(monkeypatch):
    monkeypatch.setattr(token_alignment, "PENDING", 10)
    block, want = token_alignment._Block(), defaultdict(Counter)
    draw = np.random.default_rng(2)
    for document in range(30):
        links = draw.integers(0, 4, draw.integers(0, 12)) << 32 | 7
        block.add(links if len(links) else None)
        for link in links.tolist():
            want[link >> 32][document] += 1
    got = defaultdict(Counter)
    for a, b, documents, further in block.postings():
        assert set(b.to_pylist()) == {7}
        for own, marked, planes in zip(a.to_pylist(), documents, further.to_pylist()):
            for k, bits in enumerate([marked.as_py(), *planes]):
                for place in token_alignment.set_places(pa.array([bits], pa.binary()))[1].tolist():
                    got[own][place] += 1 << k - 1 if k else 1
    assert got == want


def audited(made, labels):
    """The audit by its definition: every order is applied to every document."""
    key = lambda i: (i is None, i)
    least, good, toxic = {}, set(), set()
    for i, text, _ in made:
        least[text or ""] = min(least.get(text or "", key(i)), key(i))
    for i, quality, harmful in labels:
        good |= {i} if i is not None and quality == 1 else set()
        toxic |= {i} if i is not None and harmful == 1 else set()
    out, removed_by = defaultdict(lambda: [0] * 6), Counter()
    for i, text, source in made:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        tests = len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), key(i) > least[text]
        failed = {name for name, fails in zip("ABCDE", tests) if fails}
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order):
                row = out[source or "", "".join(order), step + 1]
                if name in failed:
                    row[2 if gone else 1] += 1
                    if not gone:
                        removed_by[source or "", name] += 1
                        row[4] += i in good
                        row[5] += i in toxic
                    gone = True
                row[0] += not gone
                row[3] += failed == {name}
    return sorted((*k, *v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items())


@pytest.mark.parametrize("range_bytes, held", [(1_000_000, 64_000_000), (50, 3_000)])
def test_audit_equals_applying_every_order(spark, monkeypatch, range_bytes, held):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(filter_audit, "HELD_BYTES", held)
    made = rows(80)
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(60)] + [(3, None, 1), (4, 1, None), (None, 1, 1)]
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_audit.audit_filters(frame(spark, made), known).collect())) == audited(made, labels)


def test_trie_keeps_the_smallest_id():
    draw, trie, want = random.Random(4), filter_audit.TextTrie(), {}
    for order in draw.sample(range(5_000), 5_000):
        text = bytes(draw.choices(b"ab", k=draw.randint(0, 9)))
        want[text] = min(order, want.get(text, order))
        assert trie.insert(text, order)[2] == want[text]


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    made = [(i, " ".join(["w"] * int(draw.paretovariate(1) * 20)), "big" if i % 3 else draw.choice(["x", "y", "z", None])) for i in range(900)]
    made += [(None, None, "x"), (1000, " \t", "empty"), made[5], made[5]]
    docs = spark.createDataFrame([(*r, 0, 0) for r in made], "doc_id long, text string, source string, size int, copies int")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(made)
    assert sorted(r.size for r in mixed) == sorted(len((t or "").split()) for _, t, _ in made)
    assert {r.copies for r in mixed} <= {0, 1, 2}
    taken, sizes, targets = Counter(), Counter(), {}
    for r in mixed:
        taken[r.source] += r.copies * r.size
        sizes[r.source] += r.size
        targets[r.source] = r.target
        assert r.source_size == sum(s.size for s in mixed if s.source == r.source)
    weights = dict(zip(sorted((s for s in sizes if s is not None)), (3, 1, 2, 3, 1))) | {None: 2}
    full = {s for s in sizes if targets[s] >= 2 * sizes[s]}
    levels = [targets[s] / weights[s] for s in sizes if s not in full]
    assert max(levels) == pytest.approx(min(levels)) and all(2 * sizes[s] <= levels[0] * weights[s] for s in full)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, mixed), key=repr)


def test_tilt_solves_the_dual(spark):
    """The rates are optimal: tilted rates that meet the target have the least cost of all that do."""
    sizes = [1, 4, 4, 10, 50, 200]
    histogram = spark.createDataFrame([("s", n, sizes.count(n)) for n in set(sizes)], "source string, size long, documents long")
    for target in (40.0, 269.0, 400.0, 538.0):
        solved = mixing.balance(histogram, spark.createDataFrame([("s", 269, target)], "source string, source_size long, target double"), 2, True).first()
        rates = [min(2.0, np.exp(solved.tilt * n / (n + solved.mean))) for n in sizes]
        assert np.dot(rates, sizes) == pytest.approx(target, rel=2e-4)


def test_empty_tables(spark):
    docs = frame(spark, rows(2)).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    aligned, pairs = token_alignment.align_corpus(docs, TOKENIZER, MODEL)
    for table in (aligned, pairs, filter_audit.audit_filters(docs, labels), mixing.mix_sources(docs)):
        assert table.count() == 0


def test_word_count(spark):
    texts = [None, "", " ", "\n a\tb\x0b\x0cc\r", "a b\x1cc d", "x " * 1000]
    counted = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").select("k", mixing.word_count(F.col("text")).alias("n"))
    assert [r.n for r in counted.orderBy("k").collect()] == [0, 0, 0, 3, 2, 1000]
