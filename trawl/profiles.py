"""Extraction profiles: what to read on each kind of page, as plain data.

Profile names match ``sites.profile``.  Each entry is an
:class:`~trawl.operators.extract.Extraction`; jobs pick the ones they need
and may apply several in one pass when the field names agree.  Selectors
describe the sites' markup and are meant to be replaced when a site changes
its layout.
"""

from __future__ import annotations

from trawl.functions.dom import step
from trawl.operators.extract import DEEPEST, Extraction, Field

BOARD_A = "vacancy_board_a"
BOARD_B = "vacancy_board_b"
NEWS_A = "news_portal_a"
NEWS_B = "news_portal_b"
NEWS_AGG = "news_aggregator"
CATALOG = "product_catalog"
ADS = "classified_board"
MAILBOX = "mailbox"
SONGS = "song_chart"


def _sel(*steps):
    return tuple(steps)


# --- job boards: listing cards -------------------------------------------------

LISTING_CARDS = {
    BOARD_A: Extraction(
        card=_sel(step("div", cls="vacancy-serp-item")),
        fields={
            "title": Field(_sel(step("a", equals={"data-qa": "vacancy-serp__vacancy-title"}))),
            "href": Field(_sel(step("a", equals={"data-qa": "vacancy-serp__vacancy-title"})), "@href", resolve=True),
            "salary_text": Field(_sel(step("span", equals={"data-qa": "vacancy-serp__vacancy-compensation"}))),
            "employer": Field(_sel(step("a", equals={"data-qa": "vacancy-serp__vacancy-employer"}))),
        },
    ),
    BOARD_B: Extraction(
        card=_sel(step("div", equals={"class": "Fo44F QiY08 LvoDO"})),
        fields={
            "title": Field(_sel(step("a", equals={"target": "_blank"}))),
            "href": Field(_sel(step("a", equals={"target": "_blank"})), "@href", resolve=True),
            "salary_text": Field(_sel(step("span", equals={"class": "_1h3Zg _2Wp8I _2rfUm _2hCDz _2ZsgW"}))),
            "employer": Field(_sel(step("a", equals={"target": "_self"}))),
        },
    ),
}

# Links from listing pages to vacancy detail pages.
DETAIL_LINKS = {
    BOARD_A: Extraction(fields={"links": Field(
        _sel(step("div", cls="vacancy-serp"), step("div", cls="vacancy-serp-item"),
             step("div", cls="vacancy-serp-item__row_header"), step("a", cls="bloko-link")),
        "@href", pick=None, resolve=True)}),
    BOARD_B: Extraction(fields={"links": Field(
        _sel(step("div", cls="f-test-search-result-item"), step("div", equals={"spacing": "3"}),
             step("a", equals={"target": "_blank"})),
        "@href", pick=None, resolve=True)}),
}

# Vacancy detail pages: title plus the salary as words (a) or fragments (b).
VACANCY_DETAIL = {
    BOARD_A: Extraction(fields={
        "title": Field(_sel(step("div", cls="vacancy-title"), step("h1", cls="bloko-header-1")), "own"),
        "salary_words": Field(_sel(step("div", cls="vacancy-title"), step("span", equals={"data-qa": "bloko-header-2"})), "own"),
        "salary_parts": Field(_sel(step("div", cls="vacancy-title"), step("span", equals={"data-qa": "bloko-header-2"})), "texts", pick=None),
    }),
    BOARD_B: Extraction(fields={
        "title": Field(_sel(step("div", cls="f-test-vacancy-base-info"), step("h1")), "own"),
        "salary_words": Field(_sel(step("div", cls="f-test-vacancy-base-info"), step("span", equals={"class": "_1h3Zg _2Wp8I _2rfUm _2hCDz"})), "own"),
        "salary_parts": Field(_sel(step("div", cls="f-test-vacancy-base-info"), step("span", equals={"class": "_1h3Zg _2Wp8I _2rfUm _2hCDz"})), "texts", pick=None),
    }),
}

# --- pagination ---------------------------------------------------------------

# The next-page link of a listing page (first match).
NEXT_LINK = {
    BOARD_A: Extraction(fields={"next_url": Field(
        _sel(step("a", cls="bloko-button", equals={"data-qa": "pager-next"})), "@href", resolve=True)}),
    BOARD_B: Extraction(fields={"next_url": Field(_sel(step("a", equals={"rel": "next"})), "@href", resolve=True)}),
    CATALOG: Extraction(fields={"next_url": Field(
        _sel(step("a", contains={"aria-label": "Следующая страница"})), "@href", resolve=True)}),
}

# A listing page in one parse: next link, cards and detail links.
LISTING_PAGE = {
    board: Extraction(fields={
        "next_url": NEXT_LINK[board].fields["next_url"],
        "cards": LISTING_CARDS[board],
        "detail_links": DETAIL_LINKS[board].fields["links"],
    })
    for board in (BOARD_A, BOARD_B)
}

# Board b prints its pager twice; the detail crawl follows the second copy.
NEXT_LINK_SECOND_B = Extraction(fields={"next_url": Field(_sel(step("a", equals={"rel": "next"})), "@href", pick=2, resolve=True)})

# The detail crawl reads board b's second pager copy.
LISTING_PAGE_SECOND_NEXT = {
    BOARD_A: LISTING_PAGE[BOARD_A],
    BOARD_B: Extraction(fields={**LISTING_PAGE[BOARD_B].fields, "next_url": NEXT_LINK_SECOND_B.fields["next_url"]}),
}

# --- news ------------------------------------------------------------------------

# Every a element's raw href and the same href resolved, position by position.
ANCHOR_HREFS = Extraction(fields={
    "hrefs": Field(_sel(step("a")), "@href", pick=None),
    "urls": Field(_sel(step("a")), "@href", pick=None, resolve=True),
})

NEWS_ARTICLE = {
    NEWS_A: Extraction(fields={
        "title": Field(_sel(step("div", cls="cols__inner"), step("h1", cls="hdr__inner")), "own"),
        "raw_date": Field(_sel(step("div", cls="cols__inner"), step("span", has=("datetime",))), "@datetime"),
    }),
    NEWS_B: Extraction(fields={
        "title": Field(_sel(step("h1", equals={"itemprop": "headline"})), "own"),
        "raw_date": Field(_sel(step("time", has=("pubdate",))), "@datetime"),
    }),
}

NEWS_CARDS = Extraction(
    card=_sel(step("article")),
    fields={
        "link": Field(_sel(step("a", last_of_type=True)), "@href"),
        "origin": Field(_sel(step("a", last_of_type=True)), "own"),
        "title": Field(_sel(step("h2")), "own"),
        "time_text": Field(_sel(step("span", equals={"class": "mg-card-source__time"})), "own"),
    },
)

# Every news page in one parse: portal pages give their links and article
# fields, aggregator pages their cards.
NEWS_PAGE = {
    NEWS_A: Extraction(fields={**ANCHOR_HREFS.fields, **NEWS_ARTICLE[NEWS_A].fields}),
    NEWS_B: Extraction(fields={**ANCHOR_HREFS.fields, **NEWS_ARTICLE[NEWS_B].fields}),
    NEWS_AGG: Extraction(fields={"cards": NEWS_CARDS}),
}

# --- products and ads -----------------------------------------------------------

PRODUCT_LINKS = Extraction(fields={"links": Field(
    _sel(step("div", equals={"class": "phytpj4_plp largeCard"}), step("a", child=True)), "@href", pick=None, resolve=True)})

PRODUCT_PAGE = Extraction(fields={
    "name": Field(_sel(step("h1", equals={"slot": "title"})), "own"),
    "names": Field(_sel(step("dt")), "own", pick=None),
    "values": Field(_sel(step("dd")), "own", pick=None),
    "price_raw": Field(_sel(step("meta", equals={"itemprop": "price"})), "@content"),
    "image_urls": Field(_sel(step("source", contains={"media": "only screen and (min-width: 768px)"})), "@srcset", pick=None),
})

# Catalog search pages: the next-page link and the product links, in one pass.
CATALOG_SEARCH = Extraction(fields={**NEXT_LINK[CATALOG].fields, **PRODUCT_LINKS.fields})

# Every match of the product page fields, for configurable loading.
PRODUCT_MATCHES = Extraction(fields={
    "name": Field(_sel(step("h1", equals={"slot": "title"})), "own", pick=None),
    "names": Field(_sel(step("dt")), "own", pick=None),
    "values": Field(_sel(step("dd")), "own", pick=None),
    "price": Field(_sel(step("meta", equals={"itemprop": "price"})), "@content", pick=None),
    "image_urls": Field(_sel(step("source", contains={"media": "only screen and (min-width: 768px)"})), "@srcset", pick=None),
})

AD_LINKS = Extraction(fields={"links": Field(
    _sel(step("a", equals={"data-marker": "item-title"})), "@href", pick=None, resolve=True)})

AD_PAGE = Extraction(fields={
    "name": Field(_sel(step("span", cls="title-info-title-text")), "own"),
    "price_raw": Field(_sel(step("span", equals={"class": "js-item-price"})), "full", pick=2),
    "photo_urls": Field(_sel(step("div", cls="gallery-img-wrapper"), step("div", cls="gallery-img-frame")), "@data-url", pick=None),
})

# --- mail and songs ---------------------------------------------------------------

MAIL_LINKS = Extraction(fields={"links": Field(
    _sel(step("a", cls="js-tooltip-direction_letter-bottom")), "@href", pick=None, resolve=True)})

MAIL_PAGE = Extraction(fields={
    "name": Field(_sel(step("span", cls="letter-contact"))),
    "email": Field(_sel(step("span", cls="letter-contact")), "@title"),
    "date_raw": Field(_sel(step("div", cls="letter__date"))),
    "subject": Field(_sel(step("h2", cls="thread__subject thread__subject_pony-mode"))),
    "body": Field(_sel(step("div", cls="js-helper js-readmsg-msg"), step("div"), step("div"), step("div"), step("div")), pick=DEEPEST),
    "signature": Field(_sel(step("div", equals={"data-signature-widget": "content"}))),
})

SONG_LINKS = Extraction(fields={"links": Field(
    _sel(step("a", cls="mini_card mini_card--small")), "@href", pick=None, resolve=True)})

SONG_PAGE = Extraction(fields={
    "singer": Field(_sel(step("a", cls="header_with_cover_art-primary_info-primary_artist"))),
    "title": Field(_sel(step("h1", cls="header_with_cover_art-primary_info-title"))),
})
