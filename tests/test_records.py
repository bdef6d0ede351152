"""Record builders over made-up pages of each kind: mail, news, ads, products."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from trawl import profiles as P
from trawl.plans import mail, news, products
from trawl.sources.pages import pages_of_profiles

SITES = "host string, site string, profile string, label string, key_prefix string"
CAPS = "page_id bigint, url string, attempt int, status int, fetched_at timestamp, html string"
T0 = dt.datetime(2024, 2, 10, 12, 0)


def _pages(spark, rows, sites, profiles):
    caps = spark.createDataFrame([(i, u, 1, 200, T0, h) for i, u, h in rows], CAPS)
    return pages_of_profiles(spark, caps, spark.createDataFrame(sites, SITES), profiles)


def test_mail_messages(spark):
    # made-up mailbox pages for the test
    full = ('<span class="letter-contact" title="ann@mail.example">Ann Lee</span>'
            '<div class="letter__date">Сегодня, 9:05</div>'
            '<h2 class="thread__subject thread__subject_pony-mode"> Отчёт </h2>'
            '<div class="js-helper js-readmsg-msg"><div><div><div><div>Привет,<br>\nвсё готово</div></div></div></div></div>'
            '<div data-signature-widget="content"></div>')
    bare = ('<span class="letter-contact" title="bo@mail.example"></span><div class="letter__date">Вчера, 23:59</div>'
            '<div class="js-helper js-readmsg-msg"><div><div><div><div>  </div></div></div></div></div>')
    rows = [(1, "https://mail.example/msg/1", full), (2, "https://mail.example/msg/2", bare),
            (3, "https://mail.example/inbox/", "<p>no letter here</p>")]
    pages = _pages(spark, rows, [("mail.example", "mail", P.MAILBOX, None, None)], [P.MAILBOX])
    got = {r.page_id: r for r in mail.message_records(pages).collect()}
    assert set(got) == {1, 2}
    a, b = got[1], got[2]
    assert (a.sender, a.date_text, a.subject, a.text, a.signature) == (
        "Ann Lee <ann@mail.example>", "1 марта, 9:05", "Отчёт", "Привет,\nвсё готово", "")
    assert b.sender == "bo@mail.example"  # an empty contact name counts as absent
    assert (b.date_text, b.subject, b.text, b.signature) == ("29 февраля, 23:59", None, mail.NO_TEXT, mail.NO_SIGNATURE)


def test_news_articles_and_cards(spark):
    # made-up news pages for the test
    article_a = ('<div class="cols__inner"><h1 class="hdr__inner">Главное за день </h1>'
                 '<span class="note">x</span><span datetime="2024-02-29T23:30:00-05:00">вчера</span></div>')
    article_b = '<h1 itemprop="headline">Новость</h1><time pubdate datetime="2024-02-30T10:00:00">x</time>'
    front = ('<a href="/a/12345678/">one</a><a href="/a/123456789/">no</a><a href="/news/x">no</a>')
    agg = ('<article><h2>Заголовок</h2><div><a href="https://agg.example/story/1?src=a">Читать</a>'
           '<a href="https://agg.example/story/1">Нана-Ньюс</a></div>'
           '<span class="mg-card-source__time">вчера в 21:10</span></article>'
           '<article><h2>Без источника</h2><span class="mg-card-source__time">09:15</span></article>')
    sites = [("news-a.example", "news_a", P.NEWS_A, None, None), ("news-b.example", "news_b", P.NEWS_B, None, None),
             ("agg.example", "news_agg", P.NEWS_AGG, None, None)]
    rows = [(1, "https://news-a.example/politics/12345678/", article_a), (2, "https://news-b.example/news/2024/x/", article_b),
            (3, "https://news-a.example/", front), (4, "https://agg.example/", agg)]
    pages = _pages(spark, rows, sites, list(news.PORTALS) + [P.NEWS_AGG])
    arts = {r.page_id: r for r in news.article_records(pages.where(F.col("profile").isin(*news.PORTALS))).collect()}
    assert set(arts) == {1, 2}  # the front page is not an article
    assert (arts[1].title, arts[1].published, arts[1].source) == ("Главное за день", dt.date(2024, 2, 29), "news-a.example")
    assert (arts[2].title, arts[2].published) == ("Новость", None)  # an impossible date gives null
    links = news.article_links(pages.where(F.col("profile").isin(*news.PORTALS)))
    assert [r.link for r in links.where("page_id = 3").collect()] == ["https://news-a.example/a/12345678/"]
    cards = {r.pos: r for r in news.card_records(pages.where(F.col("profile") == P.NEWS_AGG)).collect()}
    assert (cards[1].source, cards[1].link, cards[1].title, cards[1].published) == (
        "agg.example / Нана-Ньюс", "https://agg.example/story/1", "Заголовок", dt.date(2024, 2, 9))
    assert (cards[2].source, cards[2].link, cards[2].published) == ("agg.example", None, dt.date(2024, 2, 10))


def test_ads_and_products(spark):
    # made-up ad and product pages for the test
    ad = ('<span class="title-info-title-text"> Коляска </span>'
          '<span class="js-item-price">5 265</span><span class="js-item-price">5 265</span>'
          '<div class="gallery-img-wrapper x"><div class="gallery-img-frame y" data-url="https://img.ads.example/1/a.jpg"></div>'
          '<div class="gallery-img-frame" data-url="https://img.ads.example/1/b.jpg"></div></div>')
    ad_one_price = '<span class="title-info-title-text">Стол</span><span class="js-item-price">100</span>'
    product = ('<h1 slot="title">Дрель\n</h1><meta itemprop="price" content="12 990.5">'
               '<dl><dt> Вес </dt><dd>1,5</dd><dt>Мощность</dt><dd>800</dd><dt>Цвет</dt></dl>'
               '<picture><source media="only screen and (min-width: 768px)" srcset="https://img.shop.example/up/7/7_01.jpg">'
               '<source media="only screen and (max-width: 767px)" srcset="small.jpg"></picture>')
    sites = [("ads.example", "ads", P.ADS, None, None), ("shop.example", "shop", P.CATALOG, None, None)]
    rows = [(1, "https://ads.example/spb/kolyaska_1", ad), (2, "https://ads.example/spb/stol_2", ad_one_price),
            (3, "https://shop.example/product/drel-00123/", product)]
    pages = _pages(spark, rows, sites, [P.ADS, P.CATALOG])
    ads = {r.page_id: r for r in products.ad_records(pages.where(F.col("profile") == P.ADS)).collect()}
    assert (ads[1].name, ads[1].price, ads[1].photo_urls) == (
        "Коляска", Decimal("5265.00"), ["https://img.ads.example/1/a.jpg", "https://img.ads.example/1/b.jpg"])
    assert (ads[2].name, ads[2].price) == ("Стол", None)  # no second price element
    prod = products.product_records(products.product_pages(pages.where(F.col("profile") == P.CATALOG))).first()
    assert (prod.product_id, prod.name, prod.price, prod.link) == ("00123", "Дрель", Decimal("12990.50"), "https://shop.example/product/drel-00123/")
    params = {k: (tuple(v) if v else None) for k, v in prod.parameters.items()}
    assert params == {"Вес": ("1,5", None), "Мощность": ("800", 800.0), "Цвет": None}
    assert prod.mismatch is True
    assert prod.image_urls == ["https://img.shop.example/up/7/7_01.jpg"]
