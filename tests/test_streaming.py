"""Streams equal their batch forms after a stop and restart, and replays add nothing."""

import datetime as dt

from pyspark.sql import functions as F

from trawl.operators.joins import first_per_key
from trawl.plans import vacancies
from trawl.streaming import jobs
from trawl.streaming import stores
from trawl.streaming.stores import all_inserted, current_snapshot, insert_new_sink, upsert_sink

SITES = "host string, site string, profile string, label string, key_prefix string"
CAPS = "page_id bigint, url string, attempt int, status int, fetched_at timestamp, html string"
T0 = dt.datetime(2024, 1, 1)


def _card(vid, title, pay):
    # made-up listing card markup for the test
    return (
        '<div class="vacancy-serp-item">'
        f'<a data-qa="vacancy-serp__vacancy-title" href="https://jobs.example/vacancy/{vid}?from=s">{title}</a>'
        f'<span data-qa="vacancy-serp__vacancy-compensation">{pay}</span>'
        '<a data-qa="vacancy-serp__vacancy-employer">ООО Ромашка</a></div>'
    )


def _listing(page_id, cards, late=0):
    html = "<html><body>" + "".join(_card(*c) for c in cards)
    return (page_id, f"https://jobs.example/search/vacancy?page={page_id}", 1, 200, T0 - dt.timedelta(days=late), html)


def _captures(spark):
    rows = [
        _listing(1, [(10, "A", "100 000 руб."), (11, "B", "от 50 000 руб.")]),
        _listing(2, [(11, "B2", "до 90 000 руб."), (12, "C", "По договорённости")], late=20),  # fetched earlier
        (3, "https://jobs.example/search/vacancy?page=3", 1, 503, T0, None),
        _listing(4, [(12, "C2", "1 руб."), (13, "D", "x")]),
        _listing(4, [(12, "C2", "1 руб."), (13, "D", "x")]),  # a repeated row
        _listing(5, [(10, "A2", "5 руб."), (14, "E", "200\u202f000 – 300\u202f000 руб.")]),
    ]
    return spark.createDataFrame(rows, CAPS)


def _sites(spark):
    return spark.createDataFrame([("jobs.example", "jobs_a", "vacancy_board_a", "Jobs", "jb")], SITES)


def _land(caps, landing, ids):
    for i in ids:
        caps.where(F.col("page_id") == i).write.mode("append").parquet(landing)


def test_vacancy_stream_restart_equals_batch(spark, scratch):
    caps, sites = _captures(spark), _sites(spark)
    landing, store, cp = scratch("landing"), scratch("store"), scratch("cp")
    _land(caps, landing, [1, 2])
    jobs.vacancy_stream_ingest(spark, sites, landing, store, cp)
    _land(caps, landing, [3, 4, 5])
    out = jobs.vacancy_stream_ingest(spark, sites, landing, store, cp)
    again = jobs.vacancy_stream_ingest(spark, sites, landing, store, cp)  # nothing new: unchanged

    recs = jobs.vacancy_batch_records(caps, sites).where(F.col("key").isNotNull())
    want = first_per_key(recs, "key", ["page_id", "pos"]).select(*jobs.VACANCY_COLUMNS)
    rows = sorted(map(tuple, out.collect()))
    assert rows == sorted(map(tuple, want.collect()))
    assert rows == sorted(map(tuple, again.collect()))
    by_key = {r.key: r for r in out.collect()}
    assert by_key["jb11"].title == "B" and by_key["jb11"].page_id == 1  # arrival order, not fetched_at
    assert by_key["jb10"].title == "A"  # a stored key is never replaced


def test_vacancy_cards_of_made_up_pages(spark):
    caps, sites = _captures(spark), _sites(spark)
    recs = {(r.page_id, r.pos): r for r in jobs.vacancy_batch_records(caps, sites).collect()}
    assert len(recs) == 8  # the repeated capture counts once, the failed one not at all
    r = recs[(5, 2)]
    assert (r.salary_min, r.salary_max, r.currency, r.salary_kind) == (200000, 300000, "руб.", "range")
    assert r.link == "https://jobs.example/vacancy/14" and r.key == "jb14"
    assert recs[(2, 2)].salary_kind == "negotiable"
    assert vacancies.salary_at_least(spark.createDataFrame([(None, 100000)], "salary_min bigint, salary_max bigint"), 100000).count() == 1


def _bucket_files(store):
    """Data files of an upsert store with their modification times."""
    import pathlib

    return {str(f): f.stat().st_mtime_ns for f in pathlib.Path(store.removeprefix("file:"), "data").rglob("*.parquet")}


def test_interrupted_upsert_is_merged_anew(spark, scratch):
    """A batch that wrote buckets but no log line did not happen."""
    store = scratch("interrupted")
    sink = upsert_sink(store, lambda b: b, "key", ["t"], ["key", "v", "t"], buckets=4)
    frame = lambda rows: spark.createDataFrame(rows, "key string, v string, t int")
    sink(frame([("a", "1", 1)]), 0)
    frame([("a", "half written", 9)]).write.parquet(f"{store}/data/folder=1-stopped/bucket=0")
    sink(frame([("a", "2", 2)]), 1)
    assert [(r.key, r.v) for r in current_snapshot(spark, store).collect()] == [("a", "2")]


def test_insert_reads_only_batches_that_may_hold_its_keys(spark, scratch, monkeypatch):
    store, read = scratch("filtered"), []
    plain = stores._Store.read
    monkeypatch.setattr(stores._Store, "read", lambda self, parts: read.append({f.split("-")[0] for f, _ in parts}) or plain(self, parts))
    frame = lambda rows: spark.createDataFrame(rows, "key string, v string, t int")
    sink = insert_new_sink(store, lambda b: b, "key", ["t"], ["key", "v", "t"], buckets=4)
    for batch in range(3):
        sink(frame([(f"{batch}/{i}", "first", i) for i in range(300)]), batch)
    assert read == [set(), set()]  # no batch holds keys of another
    read.clear()
    sink(frame([("1/7", "late", 0), ("new", "b", 2), ("new", "a", 1), (None, "x", 0)]), 3)
    assert read == [{"1"}]
    sink(frame([("other", "replayed", 1)]), 3)  # a batch id that is known adds nothing
    sink(frame([]), 4)
    found = {r.key: r.v for r in all_inserted(spark, store).collect()}
    assert len(found) == 901 and found["1/7"] == "first" and found["new"] == "a"
    assert all_inserted(spark, store).count() == 901


def test_bloom_filter_has_no_false_negatives():
    import numpy as np

    draw = np.random.default_rng(3)
    for n in (1, 2, 1000, 50_000):
        held, others = draw.integers(-(2**63), 2**63, n), draw.integers(-(2**63), 2**63, 100_000)
        bits = stores.bloom_filter(held)
        assert stores.may_hold(bits, held).all()
        assert stores.may_hold(bits, others).mean() < (0.001 if n > 2 else 0.05)
