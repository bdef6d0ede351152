"""Crawl jobs parse pages where they are read: no join or aggregation moves a page body."""

import contextlib
import io
import os
import re

import pytest

from trawl.plans import mail, pages, products, vacancies
from trawl.sources import rows

JOBS = {
    "listing chains": lambda s, b: vacancies.listing_chain_pages(s, b)[1],
    "vacancy details": vacancies.crawl_details,
    "pagination": pages.pagination_chains,
    "depths": pages.crawl_depths,
    "products": products.crawl_product_records,
    "ads": products.ad_crawl_export,
    "songs": mail.song_collect,
    "validation": pages.capture_validation,
    "first success": pages.capture_first_success,
    "snapshot": pages.page_snapshot,
    "links": pages.page_links,
}


def moved_bodies(df) -> list[str]:
    """Exchanges whose rows hold html, apart from dealing a small scan to more tasks, and aggregations of it.

    An aggregation has an exchange that carries the body under another name.
    """
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain("formatted")
    nodes = re.findall(r"\(\d+\) Exchange\nInput[^\n]*\nArguments:[^\n]*", out.getvalue())
    nodes += re.findall(r"\(\d+\) \w*Aggregate[^\n]*\nInput[^\n]*\nKeys[^\n]*\nFunctions[^\n]*", out.getvalue())
    return [n for n in nodes if re.search(r"\bhtml#", n.split("\n", 2)[-1] if "Aggregate" in n else n) and "RoundRobin" not in n]


@pytest.mark.parametrize("name", JOBS)
def test_no_exchange_carries_html(spark, data_dir, monkeypatch, name):
    """Plans of all steps that the job checkpoints or writes count, with broadcasts off."""
    frame, found = type(spark.range(1)), []
    checkpoint, write = frame.checkpoint, frame.write.fget
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: found.extend(moved_bodies(self)) or checkpoint(self, *a, **k))
    monkeypatch.setattr(frame, "write", property(lambda self: found.extend(moved_bodies(self)) or write(self)))
    monkeypatch.setattr(rows, "ROWS_AT_ONCE", 20)  # as if there were very many pages to choose
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found += moved_bodies(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == []


def test_an_aggregated_body_is_noticed(spark):
    from pyspark.sql import functions as F

    captures = spark.createDataFrame([(1, "x")], "page_id long, html string")
    assert moved_bodies(captures.groupBy("page_id").agg(F.first("html").alias("w")))
    assert not moved_bodies(captures.groupBy("page_id").agg(F.count("*")))
