"""Openings, combined vacancies, pay and coverage on small made-up records."""

import datetime as dt

from trawl.plans import reports

D = [dt.datetime(2024, 1, d) for d in range(1, 29)]


def test_openings(spark):
    rows = [
        ("b2", "«Cook»  and baker", "Firm", "l2", "jobs_b"),
        ("a1", "cook AND baker ", '"firm"', "l1", "jobs_a"),
        ("a3", "Cook", None, "l3", "jobs_a"),
        ("a4", "Cook", None, "l4", "jobs_a"),
        ("a5", "Cook", "«»", "l5", "jobs_a"),
        ("a6", "Cook-baker", "Firm", "l6", "jobs_a"),
    ]
    found = {r.first_key: r for r in reports.openings(spark.createDataFrame(rows, "key string, title string, employer string, link string, site string")).collect()}
    assert sorted(found) == ["a1", "a3", "a4", "a5", "a6"]
    assert (found["a1"].keys, found["a1"].sites, found["a1"].title) == (["a1", "b2"], ["jobs_a", "jobs_b"], "cook AND baker ")


def test_combined_vacancies(spark):
    salary = "salary_min long, salary_max long, currency string, salary_kind string"
    cards = spark.createDataFrame(
        [("k1", "Card", 10, 20, "USD", "range", "Firm", "link1", "a", D[3], 1, 1), ("k1", "Later", 1, 2, "EUR", "range", "Other", "link9", "a", D[9], 2, 1), ("k2", "Only card", None, None, None, "missing", None, "link2", "a", D[4], 3, 1)],
        f"key string, title string, {salary}, employer string, link string, site string, fetched_at timestamp, page_id long, pos int",
    )
    details = spark.createDataFrame(
        [("k1", "Old", 5, None, "USD", "from", "HTTPS://J.example/1?x=1", "a", D[1], 7), ("k1", " ", None, None, None, "missing", "https://j.example/1", "a", D[5], 8), ("k3", "Page", None, None, None, "missing", "HTTPS://J.example/P3?x=1", "b", D[6], 9)],
        f"key string, title string, {salary}, url string, site string, fetched_at timestamp, page_id long",
    )
    found = {r.key: r for r in reports.combine_vacancies(cards, details).collect()}
    assert tuple(found["k1"])[1:] == ("Card", 10, 20, "USD", "range", "Firm", "link1", "a", "both", D[1], D[9])
    assert tuple(found["k2"])[1:] == ("Only card", None, None, None, "missing", None, "link2", "a", "listing", D[4], D[4])
    assert tuple(found["k3"])[1:] == ("Page", None, None, None, "missing", None, "https://j.example/P3", "b", "detail", D[6], D[6])


def test_pay(spark):
    rows = [("baker", "a", "k1", D[1], 1, 1, 100, None, "USD"), ("baker", "a", "k1", D[2], 2, 1, 900, None, "EUR"), ("baker", "a", "k2", D[1], 1, 2, None, 201, "USD"), ("baker", "a", "k3", D[1], 1, 3, None, None, None)]
    found = reports.pay_by_keyword(spark.createDataFrame(rows, "keyword string, site string, key string, fetched_at timestamp, page_id long, pos int, salary_min long, salary_max long, currency string"))
    assert sorted(map(tuple, found.collect()), key=str) == [("baker", "a", "USD", 2, 2, 100, 150.5, 201), ("baker", "a", None, 1, 0, None, None, None)]


def test_coverage(spark):
    weeks = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)]
    pages = spark.createDataFrame([(1, "s", weeks[0]), (2, "s", weeks[0]), (3, "s", weeks[1]), (4, "s", weeks[2])], "page_id long, site string, week date")
    records = spark.createDataFrame([(1, "x", ["u"]), (2, "  ", []), (4, None, ["u"])], "page_id long, name string, urls array<string>")
    found = reports.coverage(pages, [(records, ["name", "urls"])], {"s": ["name", "urls"]})
    got = sorted(map(tuple, found.select("field", "week", "records", "filled", "share", "previous_share").collect()))
    assert got == [
        ("name", weeks[0], 2, 1, 0.5, None), ("name", weeks[1], 0, 0, None, 0.5), ("name", weeks[2], 1, 0, 0.0, 0.5),
        ("urls", weeks[0], 2, 1, 0.5, None), ("urls", weeks[1], 0, 0, None, 0.5), ("urls", weeks[2], 1, 1, 1.0, 0.5),
    ]
