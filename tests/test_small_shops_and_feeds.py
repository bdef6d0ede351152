"""Shop, ad, mail, song and news jobs on made-up pages, with the expected rows written out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trawl.functions.dates import ingested_at
from trawl.plans import mail, news, products, vacancies
from trawl.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 2, 10, 9)
SHOP, ADS, POST, SONG, NEWS, AGG, JOBS = (f"https://{name}.example" for name in ("shop", "ads", "mail", "songs", "news", "agg", "jobs"))
DRILL, GLUE = f"{SHOP}/product/drill-11/", f"{SHOP}/product/glue-12/"
LARGE = "phytpj4_plp largeCard"


def product(name, price, image=""):
    return f'<h1 slot="title"> {name} </h1><meta itemprop="price" content="{price}"><dt>Weight</dt><dd> 2 </dd>{image}'


def message(body, sender="Ann", signature=""):
    return (f'<span class="letter-contact" title="a@x.example">{sender}</span><div class="letter__date">Вчера, 10:00</div>'
            f'<h2 class="thread__subject thread__subject_pony-mode">Hi</h2><div class="js-helper js-readmsg-msg">{body}</div>{signature}')


def song(singer, title):
    return f'<a class="header_with_cover_art-primary_info-primary_artist">{singer}</a><h1 class="header_with_cover_art-primary_info-title"> {title}</h1>'


IMAGE = '<picture><source media="only screen and (min-width: 768px)" srcset="https://img.example/11/a.jpg"></picture>'
NESTED = "<div><div><div><div>outer <div>inner text</div></div><div>a later sibling</div></div></div></div>"
AD = ('<span class="title-info-title-text">Sofa</span><span class="js-item-price">1</span><span class="js-item-price">2 500</span>'
      '<div class="gallery-img-wrapper"><div class="gallery-img-frame" data-url="https://img.example/s.jpg"></div></div>')
CARD = '<article><h2>{}</h2><a href="{}">{}</a><span class="mg-card-source__time">{}</span></article>'
JOB = ('<div class="vacancy-serp-item"><a data-qa="vacancy-serp__vacancy-title" href="/vacancy/{}?from=a&x=1&query=b">{}</a>'
       '<span data-qa="vacancy-serp__vacancy-compensation">{}</span><a data-qa="vacancy-serp__vacancy-employer">Firm</a></div>')


@pytest.fixture(scope="module")
def base(spark):
    from trawl.session import scratch_path

    folder = scratch_path(spark, "small-shops")
    search = f'<div class="{LARGE}"><a href="/product/drill-11/">d</a></div><div class="other"><a href="/product/no/">n</a></div>'
    pages = [
        (1, f"{SHOP}/search/?q=drill", 0, search + '<a aria-label="Следующая страница: 2" href="/search/?q=drill&page=2">next</a>'),
        (2, f"{SHOP}/search/?q=drill&page=2", 0, f'<div class="{LARGE}"><a href="{GLUE}">g</a></div><div class="{LARGE}"><a href="https://else.example/product/x/">x</a></div>'),
        (3, DRILL, 1, product("Drill", "1 000", IMAGE)),
        (4, DRILL, 3, product("Drill Pro", "call us")),
        (5, GLUE, 2, product("Glue", "90")),
        (6, f"{SHOP}/product/unlinked-13/", 2, product("Unlinked", "5")),
        (10, f"{ADS}/city?q=sofa", 0, '<a data-marker="item-title" href="/city/sofa_1">s</a><a data-marker="item-title" href="/city/gone">g</a>'),
        (11, f"{ADS}/city/sofa_1", 1, AD),
        (20, f"{POST}/1", 0, message(NESTED, signature='<div data-signature-widget="content"></div>')),
        (21, f"{POST}/2", 0, message("", sender="")),
        (30, f"{SONG}/a", 0, song("Singer A", "Title A")),
        (31, f"{SONG}/f", 0, song("Singer F", "Title F")),
        (40, f"{NEWS}/", 1, '<a href="/news/one">1</a><a href="/news/one">again</a><a href="/other">2</a>'),
        (41, f"{NEWS}/news/one", 1, '<h1 itemprop="headline">One thing</h1><time pubdate datetime="2024-02-01T10:00">t</time>'),
        (42, f"{AGG}/", 1, CARD.format("Card", f"{NEWS}/news/one", "Outlet", "вчера в 10:00")),
        (43, f"{AGG}/", 2, CARD.format("Card later", f"{NEWS}/news/one", "Outlet", "10:00")),
        (50, f"{JOBS}/search", 0, JOB.format(7, "Baker", "от 50 000 руб.") + JOB.format(8, "Cook", "")),
    ]
    rows = [(i, url, 1, 200, DAY + dt.timedelta(days=day), html) for i, url, day, html in pages]
    links = [f"{SONG}/{k}" for k in "abcdef"]
    hosts = {"shop": "product_catalog", "ads": "classified_board", "mail": "mailbox", "songs": "song_chart", "news": "news_portal_b", "agg": "news_aggregator", "jobs": "vacancy_board_a"}
    codes = {"news": "news_b", "agg": "news_agg", "jobs": "jobs_a"}
    for name, content in {
        "captures": rows + rows[2:3],
        "sites": [(f"{h}.example", codes.get(h, h), p, None, "j" if h == "jobs" else None) for h, p in hosts.items()],
        "seed_urls": [("shop", "drill", f"{SHOP}/search/?q=drill"), ("ads", "sofa", f"{ADS}/city?q=sofa"), ("jobs_a", "baker", f"{JOBS}/search")],
        "media_fetches": [(f"https://img.example/{n}.jpg", 200, DAY, bytearray(b"image")) for n in ("11/a", "s")],
        "scroll_snapshots": [(1, 0, DAY, [f"{POST}/1"], "window"), (1, 1, DAY, [f"{POST}/1", f"{POST}/2", f"{POST}/3"], "window"), (2, 0, DAY, links[:2], "growing"), (2, 1, DAY, links, "growing"), (2, 2, DAY, links, "growing")],
    }.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_product_links_and_crawl(spark, base):
    assert rows_of(products.product_listing_links(spark, base), "page_id", "pos", "link") == [(1, 1, DRILL), (2, 1, GLUE)]
    store = products.product_crawl_upsert(spark, base)
    assert rows_of(store, "link", "name", "price") == [(DRILL, "Drill Pro", Decimal("1000.00")), (GLUE, "Glue", Decimal("90.00"))]
    drill = store.where(F.col("link") == DRILL).first()
    assert {k: v.num for k, v in drill.parameters.items()} == {"Weight": 2.0}


def test_ad_crawl(spark, base):
    found = products.ad_crawl_export(spark, base)
    assert rows_of(found, "name", "price", F.col("photos.url")) == [("Sofa", Decimal("2500.00"), ["https://img.example/s.jpg"])]
    assert rows_of(found, "ad_id") == rows_of(spark.range(1).select(F.sha1(F.lit(f"{ADS}/city/sofa_1").cast("binary")).alias("ad_id")), "ad_id")


def test_mail_and_songs(spark, base):
    nothing = "Без текста, или содержимое представляет собой динамический элемент"
    found = rows_of(mail.mail_collect(spark, base), "link", "sender", "text", "signature")
    assert found == [(f"{POST}/1", "Ann <a@x.example>", "inner text", ""), (f"{POST}/2", "a@x.example", nothing, "Без подписи")]
    assert rows_of(mail.song_collect(spark, base), "session_id", "pos", "singer", "title") == [(2, 1, "Singer A", "Title A")]  # the sixth song is beyond the top five


def test_news(spark, base):
    one = f"{NEWS}/news/one"
    label = "agg.example / Outlet"
    want = [(40, "news.example", "One thing", one, dt.date(2024, 2, 1)), (42, label, "Card", one, dt.date(2024, 2, 10)), (43, label, "Card later", one, dt.date(2024, 2, 12))]
    columns = ["front_page_id", "source", "title", "link", "published"]
    assert rows_of(news.news_collect(spark, base), *columns) == want
    assert rows_of(news.news_insert_new(spark, base), *columns) == want[:1]


def test_vacancy_export_and_links(spark, base):
    want = [("Baker", 50000, None, "руб.", f"{JOBS}/vacancy/7?x=1", "Firm", "jobs.example"), ("Cook", None, None, None, f"{JOBS}/vacancy/8?x=1", "Firm", "jobs.example")]
    export = vacancies.vacancy_flat_export(spark, base)
    assert rows_of(export, "title", "salary_min", "salary_max", "currency", F.regexp_replace("link", r"\?.*", "").alias("link"), "employer", "site") == [(*w[:4], w[4].split("?")[0], *w[5:]) for w in want]
    links = vacancies.vacancy_links_canonical(spark, base)
    assert rows_of(links, "page_id", "pos", "clean_url", "rebuilt") == [(50, p, f"{JOBS}/vacancy/{n}?x=1", f"{JOBS}/vacancy/{n}") for p, n in ((1, 7), (2, 8))]


def test_insert_time_is_the_minute_of_the_run(spark):
    run = spark.sql("SELECT TIMESTAMP '2024-02-10 09:41:59' AS t")
    assert run.select(ingested_at(F.col("t"))).first()[0] == dt.datetime(2024, 2, 10, 9, 41)
