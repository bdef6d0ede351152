"""SimHash groups, benchmark leaks, rule statistics and shards against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trawl.llm import decontamination, hilbert_shards, rule_cascade, simhash


def sentences(n, seed=1, length=60):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 5))) for _ in range(length)) for _ in range(n)]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", " \t", "One", "a b c", "A b c d e", "a b a b a b a b", "É é\u00a0x y z w", sentences(1)[0]]:
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text, 4) & (1 << 64) - 1 == want


def components(marks, bits):
    """Smallest member of each mark's group, all pairs compared."""
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    for i, a in enumerate(marks):
        for b in marks[:i]:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {m: find(m) for m in marks}


def test_links_connect_what_all_pairs_would(spark, monkeypatch):
    draw = random.Random(5)
    marks = set()
    for size in (1,) * 60 + (2, 5, 30, 120):  # the last is a crowd around one mark
        centre = draw.getrandbits(64)
        for _ in range(size):
            m = centre
            for b in draw.sample(range(64), draw.randint(0, 5)):
                m ^= 1 << b
            marks.add(m - (1 << 64) if m >> 63 else m)
    marks = sorted(marks)
    table, want = spark.createDataFrame([(m,) for m in marks], "mark long"), components(marks, 4)
    for crowd in (simhash.MEETING, 20):  # with and without cutting crowds into parts
        monkeypatch.setattr(simhash, "MEETING", crowd)
        for blocks in (None, 5, 8):
            found = {r.mark: r.root for r in simhash.connected(simhash.close_pairs(table, 4, blocks)).collect()}
            assert {m: found.get(m, m) for m in marks} == want


def test_near_duplicates(spark):
    a, b, c = sentences(3, length=400)
    rows = [(5, a, 1), (3, a, 2), (9, a + " end", 3), (7, b, 4), (8, None, 5), (2, "", 6), (None, c, 7), (7, b, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 2), (2, 2), (None, None)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 7]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    draw = random.Random(2)
    for _ in range(400):
        pattern, text = draw.choices("abc", k=draw.randint(1, 70)), draw.choices("abc", k=draw.randint(0, 90))
        assert decontamination.nearest(pattern, text)[0] == edit_distance(pattern, text)


def test_benchmark_hits(spark):
    items, noise = sentences(4, 7, 30), sentences(6, 8, 200)
    edited = items[1].split()
    edited[4:5], edited[20:21] = ["new", "words"], []
    halved = " ".join(items[2].split()[:15])
    texts = [noise[0] + " " + items[0].upper() + "! " + noise[1], noise[2] + " " + " ".join(edited), halved + " " + noise[3], noise[4], None, "", items[0] + " " + items[0] + " " + items[1], "one tiny quiz here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (8, None), (9, ""), (10, "Tiny quiz"), (11, "tiny quizzes"), (None, items[3])], "item_id long, text string")
    hits = docs.select("item_id", F.inline(decontamination.benchmark_hits(docs["text"], benchmark))).collect()
    assert sorted((h.item_id, h.item, h.edits) for h in hits) == [(0, 0, 0), (1, 1, 3), (6, 0, 0), (6, 1, 0), (7, 10, 0)]
    first = next(h for h in hits if h.item_id == 0)
    assert (first.first_word, first.last_word) == (200, 229)
    assert docs.select(F.size(decontamination.benchmark_hits(docs["text"], benchmark.limit(0)))).distinct().collect()[0][0] == 0


def test_hits_have_the_fewest_edits(monkeypatch):
    """Every item within its budget is found, at its least distance to any part of the text."""
    draw = random.Random(9)
    for _ in range(400):
        items = [(k, " ".join(draw.choices("abcdef", k=draw.randint(1, 25)))) for k in range(4)]
        text = draw.choices("abcdefgh", k=draw.randint(0, 60))
        for _, item in items[:2]:
            copy = item.split()
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy)) : draw.randrange(len(copy)) + 1] = draw.choices("abcx", k=draw.randint(1, 2))
            text += copy + draw.choices("gh", k=3)
        found = {h["item"]: h["edits"] for h in decontamination._finder(tuple(items))(" ".join(text))}
        least = {k: edit_distance(item.split(), text) for k, item in items}
        assert found == {k: n for k, n in least.items() if n <= int(len(items[k][1].split()) * 0.2)}


def test_texts_of_one_item_stay_together(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 8)
    texts = ["a b c d e f", "k l m n o p"]
    benchmark = spark.createDataFrame([(1, texts[0]), (2, "q r s t u v"), (1, texts[1]), (3, texts[0])], "item_id long, text string")
    docs = spark.createDataFrame([(" ".join(texts),)], "text string")
    hits = docs.select(F.inline(decontamination.benchmark_hits(docs["text"], benchmark))).collect()
    assert sorted((h.item, h.edits) for h in hits) == [(1, 0), (3, 0)]


def test_rule_statistics(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "a a a a a a", "x\n\nx\n x\nx", "#a$ |<b>", "é\u00a0é é"]
    texts += ["".join(draw.choice(["a", "b", "c#", "dd"]) + draw.choice([" ", "  ", "\n", "\t"]) for _ in range(draw.randint(1, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in rule_cascade.judge_texts(docs).collect():
        text = texts[row.doc_id] or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_repeat_words) == want, text
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.base_failed and row.kept)
    assert rule_cascade.judge_texts(docs.limit(0)).collect() == []


def test_order_of_rules_does_not_change_the_verdict(spark, monkeypatch):
    texts = [" ".join(sentences(1, i, 80)) + (" ### *** $$$ &&& %%% |||" * 5 if i % 3 == 0 else "") for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    usual = sorted((r.doc_id, r.kept) for r in rule_cascade.judge_texts(docs).collect())
    assert usual == [(i, i % 3 != 0) for i in range(30)]
    monkeypatch.setattr(rule_cascade, "cascade_order", lambda sample, rules: sorted(rules(F.col("text"), F.col("s")), reverse=True))
    assert sorted((r.doc_id, r.kept) for r in rule_cascade.judge_texts(docs).collect()) == usual


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (3, 2)):
        cells = {hilbert_shards.hilbert_position(p, bits): p for p in np.ndindex(*(2**bits,) * dimensions)}
        assert sorted(cells) == list(range(2 ** (bits * dimensions)))
        assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(len(cells) - 1))


def test_cells_follow_whole_values(spark):
    """Made-up addresses that share a long start lie in cells of equal size, in their order."""
    draw = random.Random(6)
    urls = [f"https://example.org/{draw.randrange(400):04}" for _ in range(1000)] + [None] * 200 + ["https://example.org/hot"] * 500
    docs = spark.createDataFrame([(u,) for u in urls], "url string").repartition(6)
    ordered, edges = sorted(urls, key=lambda u: u or ""), hilbert_shards._text_edges(docs, "url", 16)
    assert edges == [ordered[-(-k * len(urls) // 16) - 1] for k in range(1, 16)]
    cells = docs.select("url", hilbert_shards.curve_position(docs, ["url"]).alias("cell")).distinct().collect()
    assert {r.url: r.cell for r in cells} == {u: sum((u or "") > (e or "") for e in edges) for u in set(urls)}
    assert hilbert_shards._text_edges(docs.limit(0), "url", 16) == []


@pytest.mark.parametrize("rows_per_file", [0, 7])
def test_shards(spark, scratch, rows_per_file):
    """The same law holds where Spark cuts what a task writes into several files."""
    spark.conf.set("spark.sql.files.maxRecordsPerFile", rows_per_file)
    try:
        shards_hold_the_law(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def shards_hold_the_law(spark, scratch):
    rows = [(i if i % 50 else None, f"text {i % 7}" if i % 9 else None, ["en", "de", None][i % 3], i % 40, i, 0, 0) for i in range(203)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, slot int, shard int, shard_input int").repartition(5)
    found = hilbert_shards.write_shards(docs, scratch("shards"), 8, ["n_chars", "lang"]).collect()
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sorted(r.slot_input for r in found) == list(range(203))
    spans = [len({r.n_chars for r in found if r.shard == s}) for s in range(8)]
    assert np.mean(spans) < 30  # a shard holds a part of the 40 values only
    assert hilbert_shards.write_shards(docs.limit(0), scratch("shards"), 8, ["n_chars", "lang"]).collect() == []
