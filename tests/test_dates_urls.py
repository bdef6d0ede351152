"""Date words, literal dates, URL normalising, ids, keys and seeds."""

import datetime as dt

from pyspark.sql import functions as F

from trawl.functions.dates import expand_day_words, iso_date, relative_date
from trawl.functions.urls import (
    canonical_url,
    host_in_domain,
    normalize_url,
    product_id,
    record_key,
    url_host,
    vacancy_id_path_style,
    vacancy_id_slug_style,
)


def test_day_words(spark):
    df = spark.createDataFrame([("Сегодня, 9:05",), ("Вчера, 9:05",), ("12 февраля, 10:00",), ("сегодня",)], "t string")
    got = [r.d for r in df.select(expand_day_words(F.col("t"), F.to_date(F.lit("2024-03-01"))).alias("d")).collect()]
    assert got == ["1 марта, 9:05", "29 февраля, 9:05", "12 февраля, 10:00", "сегодня"]


def test_relative_and_iso_dates(spark):
    df = spark.createDataFrame(
        [("вчера в 21:10", "2024-02-10T23:30:00+03:00"), ("09:15", "2024-02-30T00:00:00"), ("Вчера", None)],
        "t string, a string",
    )
    rows = df.select(relative_date(F.col("t"), F.to_date(F.lit("2024-03-01"))).alias("r"), iso_date(F.col("a")).alias("i")).collect()
    assert [r.r for r in rows] == [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 1)]
    assert [r.i for r in rows] == [dt.date(2024, 2, 10), None, None]


def test_urls(spark):
    df = spark.createDataFrame(
        [("  HTTPS://Shop.Example/Product/A-0012/?q=1#x ",), ("mailto:someone",), ("/relative/path",)], "u string"
    )
    rows = df.select(normalize_url(F.col("u")).alias("n"), url_host(F.col("u")).alias("h"), product_id(F.col("u")).alias("p")).collect()
    assert rows[0].n == "https://shop.example/Product/A-0012/?q=1#x"
    assert rows[0].h == "shop.example" and rows[0].p == "0012"
    assert rows[1].h is None and rows[2].h is None


def test_domain_ids_keys(spark):
    df = spark.createDataFrame(
        [("spb.jobs.example", "jobs.example", "https://spb.jobs.example/vacancy/12345?from=x", "https://b.example/vakansii/dev-777.html")],
        "h string, d string, a string, b string",
    )
    r = df.select(
        host_in_domain(F.col("h"), F.col("d")).alias("in"),
        host_in_domain(F.lit("notjobs.example"), F.col("d")).alias("out"),
        vacancy_id_path_style(F.col("a")).alias("ia"),
        vacancy_id_slug_style(F.col("b")).alias("ib"),
        record_key(F.lit("hhru"), vacancy_id_path_style(F.col("a"))).alias("k"),
        record_key(F.lit("hhru"), F.lit(None).cast("bigint")).alias("nk"),
        canonical_url(F.lit("https://x.example/v/1?query=a&id=2&from=b#f")).alias("c"),
        canonical_url(F.lit("https://x.example/v/1?from=b")).alias("c2"),
    ).first()
    assert (r["in"], r["out"], r.ia, r.ib, r.k, r.nk) == (True, False, 12345, 777, "hhru12345", None)
    assert r.c == "https://x.example/v/1?id=2#f" and r.c2 == "https://x.example/v/1"


def test_resolve_url_and_source_label(spark):
    from trawl.functions.urls import resolve_url, source_label

    df = spark.createDataFrame(
        [(" https://news.example/a/b/ ", "../c?x=1#f", "Ньюс"), ("https://news.example/", None, None), ("https://n.example/", "//cdn.example/i.png", None)],
        "base string, href string, origin string",
    )
    rows = df.select(resolve_url(F.col("base"), F.col("href")).alias("u"), source_label(F.col("base"), F.col("origin")).alias("s")).collect()
    assert [r.u for r in rows] == ["https://news.example/a/c?x=1#f", None, "https://cdn.example/i.png"]
    assert [r.s for r in rows] == ["news.example / Ньюс", "news.example", "n.example"]


def test_seed_url_form_encoding(spark):
    from urllib.parse import quote_plus

    from trawl.functions.urls import seed_url

    words = ["аналитик", "юрист дуна", "c++", "a*b~c", "sql & bi", "100%"]
    df = spark.createDataFrame([("shop", w) for w in words] + [("news_a", "x")], "site string, keyword string")
    got = [r.u for r in df.select(seed_url(F.col("site"), F.col("keyword")).alias("u")).collect()]
    want = ["https://stroy-dom.example/search/?q=" + quote_plus(w) for w in words] + [None]
    assert got == want
