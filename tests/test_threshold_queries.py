"""Threshold queries equal a plain filter of the records they read."""

import os

from trawl.plans import vacancies


def test_detail_salary_query_is_a_filter_of_the_crawl(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    crawl = vacancies.crawl_details(spark, base).collect()
    cols = ["site", "link", "title", "salary_min", "salary_max", "currency", "salary_kind"]
    want = sorted(
        tuple(r[c] for c in cols)
        for r in crawl
        if (r.salary_min is not None and r.salary_min >= 100_000) or (r.salary_max is not None and r.salary_max >= 100_000)
    )
    got = sorted(map(tuple, vacancies.vacancy_detail_salary_query(spark, base).collect()))
    assert got == want and len(got) > 0
