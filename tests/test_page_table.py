"""Jobs read the same records from the site-partitioned page table as from the capture log."""

import os

from trawl.plans import mail, vacancies
from trawl.sources import tables
from trawl.sources.pages import build_page_table, split_captures, validate_captures


def test_jobs_on_page_table(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    located = build_page_table(spark, base, scratch("page_table"))
    for job in (vacancies.vacancy_cards, mail.mail_messages):
        raw = sorted(map(tuple, job(spark, base).collect()))
        pruned_df = job(spark, located)
        assert sorted(map(tuple, pruned_df.collect())) == raw
    plan = vacancies.vacancy_cards(spark, located)._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert any("site#" in f and "dynamicpruning" in f for f in filters), filters


def test_log_without_valid_or_invalid_pages(spark, scratch):
    sites = spark.createDataFrame([("a.example", "a", "p", None, None)], tables.SCHEMAS["sites"])
    good, bad = (1, "http://a.example/", 1, 200, None, "<p>"), (2, "http://a.example/", 1, 404, None, None)
    for rows, counts in (([good], (1, 0)), ([bad], (0, 1)), ([], (0, 0)), ([good, bad, good], (1, 1))):
        log = spark.createDataFrame(rows, tables.SCHEMAS["captures"])
        paths = split_captures(validate_captures(log, sites), scratch("split"))
        assert tuple(spark.read.schema(log.schema).parquet(p).count() for p in paths) == counts
