"""Rows chosen by address: copies dropped, wide columns taken where they lie, hot links shared among tasks."""

import pytest
from pyspark.sql import functions as F

from trawl.operators.links import follow_links, page_links
from trawl.sources import rows, tables
from trawl.sources.pages import build_page_table

COPIES = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (2, "b"), (4, None), (4, None), (None, "n"), (None, "n")]
DISTINCT = [(1, "a"), (2, "b"), (3, "c"), (4, None), (None, "n")]


@pytest.mark.parametrize("at_once", [1_000_000, 2])
def test_copies_and_chosen_rows(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(rows, "ROWS_AT_ONCE", at_once)
    memory = spark.createDataFrame(COPIES, "k int, v string")
    memory.repartition(5).write.parquet(path := scratch("rows"))
    for table in (memory, spark.read.parquet(path)):
        addressed = rows.with_addresses(table)
        assert sorted(map(tuple, rows.without_copies(addressed, "k").collect()), key=repr) == sorted(DISTINCT, key=repr)
        chosen = addressed.where("k = 2").select(*rows.ADDRESS, F.lit(7).alias("own"))
        assert sorted(map(tuple, rows.rows_at(addressed, chosen).select("k", "v", "own").collect())) == [(2, "b", 7)] * 3


def test_blocks_read_only_their_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_AT_ONCE", 10)
    spark.range(80).repartition(16).write.parquet(path := scratch("blocks"))
    table = rows.with_addresses(spark.read.parquet(path))
    files = [set(f._file for f in table.where(F.pmod(rows.FILE, F.lit(4)) == k).select(rows.FILE).distinct().collect()) for k in range(4)]
    partitions = [table.where(F.pmod(rows.FILE, F.lit(4)) == k).rdd.getNumPartitions() for k in range(4)]
    assert sum(map(len, files)) == 16 and all(n <= len(own) for n, own in zip(partitions, files))
    assert rows.rows_at(table, table.select(*rows.ADDRESS)).count() == 80


def _site(spark):
    """A made-up site where every page links the front page."""
    body = '<a href="/">front</a><a href="/p{}">next</a>'
    pages = [(k, f"http://a.example/p{k}" if k else "http://a.example/", 1, 200, None, body.format(k + 1)) for k in range(400)]
    return spark.createDataFrame(pages + pages[:9], tables.SCHEMAS["captures"])


def test_links_of_a_page_table_are_not_shuffled(spark, scratch):
    base = scratch("site")
    _site(spark).write.parquet(f"{base}/captures.parquet")
    spark.createDataFrame([("a.example", "a", "p", None, None)], tables.SCHEMAS["sites"]).write.parquet(f"{base}/sites.parquet")
    edges = page_links(tables.captures(spark, build_page_table(spark, base, scratch("pages"))))
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert all("RoundRobin" in line for line in plan.splitlines() if "Exchange" in line)
    assert edges.count() == 800


def test_hot_link_is_shared_among_tasks(spark):
    captures = _site(spark)
    edges = page_links(captures)
    want = sorted((k, t) for k in range(400) for t in (0, k + 1) if t < 400)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = follow_links(edges, captures).select("page_id", "target_page_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted((r.page_id, r.target_page_id) for r in found) == want
    assert len({r.task for r in found if r.target_page_id == 0}) > 1
