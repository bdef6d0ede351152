"""Pipeline stages and whole-table jobs on small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline
from trawl.llm import queries

WORDS = "river garden letter winter morning silver market window forest bridge paper summer".split()
LEAK = "which of these seven planets has the shortest year when it is counted in earth days"
JOBS = [
    queries.document_token_counts,
    queries.document_quality,
    queries.document_toxicity,
    queries.document_languages,
    queries.document_near_duplicates,
    queries.document_rules,
    queries.document_shards,
]


def prose(seed, words=120):
    draw = random.Random(seed)
    word = lambda: draw.choice(WORDS) + "".join(draw.choices("abcdefghijklmnoprstu", k=2))
    return " ".join(f"the {word()} {word()} and {word()}." for _ in range(words // 5))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Tables whose columns beside the usual ones bear names that the operators use themselves."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i, 120 * 4 ** (i % 4)) for i in range(60)}  # good and bad texts of many lengths
    texts |= {i: "###$$ " * 40 + texts[i].upper() + "!!!" for i in range(40, 60)}  # junk
    texts |= {60: texts[3], 61: texts[3] + " end", 62: texts[5] + " " + LEAK, 63: None, 64: "", 65: prose(65, 30_000), 66: "?? 12 !!"}
    rows = [(i, t, "en" if i != 7 else None, "web" if i % 3 else None, len(t or ""), i, "x", 0.5) for i, t in texts.items()]
    rows += [rows[9], (None, prose(99), "en", None, None, None, None, None)]
    docs = "doc_id long, text string, lang string, source string, n_chars long, mark long, label string, score double"
    labels = [(i, int(i < 40), int(i % 4 == 0), "u") for i in range(60)] + [(3, 1, 0, None), (4, None, None, "u"), (None, 0, 0, "u")]
    pages = [(i, f"http://www.example.com/en/{i}" if i % 2 else f"http://x.example/{i}", None) for i in range(30)] + [(40, None, ""), (41, "no scheme", "")]
    for name, data, schema in (
        ("documents", rows, docs),
        ("labels", labels, "doc_id long, quality int, toxic int, url string"),
        ("benchmark", [(1, LEAK, "x"), (2, None, None)], "item_id long, text string, mark string"),
        ("pages", pages, "page_id long, url string, quality string"),
    ):
        table = spark.createDataFrame(data, schema)
        table.repartition(3).write.parquet(f"{folder}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder


def test_pipeline_keeps_clean_documents(spark, base):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, f"{base}/full").select("doc_id").collect()}
    assert kept >= {*range(40), 65, None}
    assert not kept & {*range(40, 60), 60, 61, 62, 63, 64, 66}


def test_every_stage_alone(spark, base):
    docs = queries.read(spark, f"{base}/full", "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{base}/full")
        assert kept.schema == docs.schema and 0 < kept.count() < docs.count(), name
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{base}/full").count() == 0, name


def test_jobs_return_a_row_for_every_document(spark, base):
    for job in JOBS:
        assert job(spark, f"{base}/full").count() == 69, job.__name__


def test_jobs_on_empty_tables(spark, base):
    for job in [*JOBS, queries.benchmark_leaks, queries.page_url_verdicts, queries.packed_sequences, corpus_pipeline.run]:
        assert job(spark, f"{base}/empty").count() == 0, job.__name__


def test_url_verdicts_on_odd_pages(spark, base):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.page_url_verdicts(spark, f"{base}/full").collect()}
    assert len(found) == 32 and found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[40] == found[41] == ("", "", None, "allow")
