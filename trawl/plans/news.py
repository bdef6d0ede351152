"""News jobs: two portals (front page -> article pages) and an aggregator (cards).

Portal articles are found by filtering front-page links with each portal's
article rule and joining the links with the page table; the aggregator's
cards carry everything on the front page itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trawl import profiles as P
from trawl.functions.dates import iso_date, relative_date
from trawl.functions.text import clean_text, strip_all
from trawl.functions.urls import source_label, url_path
from trawl.operators.extract import explode_cards, extract
from trawl.operators.joins import first_per_key
from trawl.operators.links import follow_links
from trawl.session import cut_lineage, scratch_path
from trawl.sources import sinks, tables
from trawl.sources.pages import pages_of_profiles

AS_OF = "2024-03-01"
PORTALS = (P.NEWS_A, P.NEWS_B)
EIGHT_DIGIT_SEGMENT = r"/[0-9]{8}/"
NEWS_PREFIX = "/news/"


def _news_pages(spark: SparkSession, base: str, profiles) -> DataFrame:
    return pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), list(profiles))


PAGE_COLUMNS = ["page_id", "url", "host", "site", "profile", "fetched_at"]


def parse_news(pages: DataFrame) -> DataFrame:
    """Usable news captures parsed once each, by their profile.

    Portal pages give every a-element href (raw and resolved) plus the
    article title and datetime attribute; aggregator pages give their
    cards.  The result is narrow; copies of a page_id are dropped on it.
    """
    return (
        pages
        .select(*PAGE_COLUMNS, extract(P.NEWS_PAGE, F.col("html"), F.col("url"), F.col("profile")).alias("x"))
        .dropDuplicates(["page_id"])
        .select(*PAGE_COLUMNS, "x.*")
    )


def links_of(parsed: DataFrame) -> DataFrame:
    """Article links of parsed portal pages, by each portal's rule.

    news_a keeps hrefs with an eight-digit path segment; news_b keeps raw
    hrefs starting with '/news/'.  Kept hrefs are resolved against the page
    URL and deduplicated per page.
    """
    portal = parsed.where(F.col("profile").isin(*PORTALS))
    rows = portal.select(
        "page_id", "url", "site", "fetched_at", F.explode(F.arrays_zip("hrefs", "urls")).alias("h")
    ).select("page_id", "url", "site", "fetched_at", F.col("h.hrefs").alias("href"), F.col("h.urls").alias("link"))
    rows = rows.where(F.col("href").isNotNull())
    keep = ((F.col("site") == "news_a") & F.col("href").rlike(EIGHT_DIGIT_SEGMENT)) | (
        (F.col("site") == "news_b") & F.col("href").startswith(NEWS_PREFIX)
    )
    return rows.where(keep).select("page_id", "site", "link", "fetched_at").dropDuplicates(["page_id", "link"])


def articles_of(parsed: DataFrame) -> DataFrame:
    """Source, title, link and date of parsed portal article pages (not front pages)."""
    articles = parsed.where(F.col("profile").isin(*PORTALS) & (url_path(F.col("url")) != "/"))
    return articles.select(
        "page_id",
        F.col("host").alias("source"),
        clean_text(F.col("title")).alias("title"),
        strip_all(F.col("url")).alias("link"),
        F.col("raw_date").alias("raw"),
        iso_date(F.col("raw_date")).alias("published"),
        "fetched_at",
    )


def cards_of(parsed: DataFrame) -> DataFrame:
    """Aggregator cards with origin-qualified source; dates relative to capture day."""
    agg = parsed.where(F.col("profile") == P.NEWS_AGG).select("page_id", "host", "fetched_at", "cards")
    cards = explode_cards(agg, "cards")
    origin = strip_all(F.col("origin"))
    return cards.select(
        "page_id",
        "pos",
        "fetched_at",
        "host",
        source_label(F.col("host"), origin, is_host=True).alias("source"),
        origin.alias("origin"),
        F.col("title"),  # own text of the heading, as printed
        F.col("link"),
        F.col("time_text"),
        relative_date(F.col("time_text"), F.to_date(F.col("fetched_at"))).alias("published"),
    )


def article_links(pages: DataFrame) -> DataFrame:
    """Article links of portal pages (usable captures with site info)."""
    return links_of(parse_news(pages.where(F.col("profile").isin(*PORTALS))))


def article_records(pages: DataFrame) -> DataFrame:
    """Records of portal article pages; front pages are not parsed."""
    return articles_of(parse_news(pages.where(F.col("profile").isin(*PORTALS) & (url_path(F.col("url")) != "/"))))


def card_records(pages: DataFrame) -> DataFrame:
    """Records of the cards on aggregator pages."""
    return cards_of(parse_news(pages.where(F.col("profile") == P.NEWS_AGG)))


def news_article_links(spark: SparkSession, base: str) -> DataFrame:
    """Article links on every portal capture, by each portal's rule."""
    return article_links(_news_pages(spark, base, PORTALS)).select("page_id", "site", "link")


def news_articles(spark: SparkSession, base: str) -> DataFrame:
    """Records of every captured portal article page."""
    return article_records(_news_pages(spark, base, PORTALS)).select("page_id", "source", "title", "link", "published")


def news_article_dates(spark: SparkSession, base: str) -> DataFrame:
    """The datetime attribute of every article and its literal date."""
    return article_records(_news_pages(spark, base, PORTALS)).select("page_id", "raw", "published")


def news_cards(spark: SparkSession, base: str) -> DataFrame:
    """Records from the aggregator's front-page cards."""
    return card_records(_news_pages(spark, base, [P.NEWS_AGG])).select("page_id", "pos", "source", "title", "link", "published")


def news_relative_dates(spark: SparkSession, base: str) -> DataFrame:
    """Card times resolved against a fixed day (2024-03-01)."""
    cards = card_records(_news_pages(spark, base, [P.NEWS_AGG]))
    return cards.select("page_id", "pos", "time_text", relative_date(F.col("time_text"), F.to_date(F.lit(AS_OF))).alias("published"))


def news_source_labels(spark: SparkSession, base: str) -> DataFrame:
    """Host label of every news capture, plus the origin labels of aggregator cards."""
    pages = _news_pages(spark, base, PORTALS + (P.NEWS_AGG,))
    labels = pages.select("page_id", F.col("host").alias("label")).dropDuplicates(["page_id"])
    cards = card_records(pages.where(F.col("profile") == P.NEWS_AGG)).where(F.col("origin").isNotNull())
    per_page = cards.groupBy("page_id").agg(F.array_sort(F.collect_set("source")).alias("labels"))
    return labels.join(per_page, "page_id", "left").select(
        "page_id", "label", F.coalesce("labels", F.array().cast("array<string>")).alias("labels")
    )


def collect_news(spark: SparkSession, base: str) -> DataFrame:
    """One run over every front capture: portal articles plus aggregator cards.

    Columns: front_page_id, front_fetched_at, source, title, link, published.
    """
    captures = tables.captures(spark, base)
    # every news page parsed once; the narrow result feeds links, articles and cards
    parsed = cut_lineage(parse_news(_news_pages(spark, base, PORTALS + (P.NEWS_AGG,))))
    fronts = parsed.where(url_path(F.col("url")) == "/")
    links = links_of(fronts)
    targets = follow_links(links.select("page_id", "link", "fetched_at"), captures, "link")
    articles = articles_of(parsed)
    portal = targets.join(
        articles.select(F.col("page_id").alias("target_page_id"), "source", "title", "published"), "target_page_id"
    ).select(
        F.col("page_id").alias("front_page_id"), F.col("fetched_at").alias("front_fetched_at"),
        "source", "title", "link", "published",
    )
    cards = cards_of(fronts).select(
        F.col("page_id").alias("front_page_id"), F.col("fetched_at").alias("front_fetched_at"),
        "source", "title", "link", "published",
    )
    return portal.unionByName(cards)


def news_collect(spark: SparkSession, base: str) -> DataFrame:
    """News from both portals and the aggregator, appended to a collection per source site.

    The collection is partitioned by the source's host: aggregator labels
    name thousands of outlets ('host / outlet'), which as folders would
    give one tiny file each; the full label stays a column.
    """
    rows = collect_news(spark, base).drop("front_fetched_at").withColumn(
        "source_host", F.substring_index(F.col("source"), " / ", 1)
    )
    path = scratch_path(spark, "news_collection")
    sinks.append_records(rows, path, "source_host")
    return sinks.read_collection(spark, path, "source_host").select(
        "front_page_id", "source", "title", "link", "published"
    )


def news_insert_new(spark: SparkSession, base: str) -> DataFrame:
    """Each article link once: the record of the earliest front capture wins."""
    rows = collect_news(spark, base).where(F.col("link").isNotNull())
    firsts = first_per_key(rows, "link", ["front_fetched_at", "front_page_id", "link"],
                           ["source", "title", "published", "front_page_id", "front_fetched_at"])
    return firsts.select("link", "source", "title", "published", "front_page_id")
