"""Streaming forms of the vacancy, news and product collections.

Each job turns a micro-batch of captures into records with the batch jobs'
own functions and merges them into a store:

* vacancies -- insert-if-absent on ``key``, first card by (page_id, pos);
* news -- insert-if-absent on ``link``, first record by (page_id, pos),
  article pages counting as position 0;
* products -- upsert on ``link`` in page_id order, images attached from the
  (static) media fetch log.

Slices of captures arrive in page_id order and each is processed whole, so
the streamed store equals the batch job ordered by page_id, however a slice
is split into files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trawl import profiles as P
from trawl.functions.urls import url_path
from trawl.operators.media import attach_media, first_downloads
from trawl.plans import news, products, vacancies
from trawl.session import cut_lineage
from trawl.sources.pages import pages_of_profiles
from trawl.streaming.stores import (
    all_inserted,
    capture_stream,
    current_snapshot,
    insert_new_sink,
    run_available,
    upsert_sink,
)

VACANCY_COLUMNS = vacancies.STORE_COLUMNS + ["page_id"]
NEWS_COLUMNS = ["link", "source", "title", "published", "page_id"]
PRODUCT_COLUMNS = products.RECORD_COLUMNS


def vacancy_batch_records(batch: DataFrame, sites: DataFrame) -> DataFrame:
    """Keyed cards of the listing captures in one batch."""
    pages = pages_of_profiles(batch.sparkSession, batch, sites, list(vacancies.BOARDS))
    return vacancies.vacancy_records(vacancies.listing_cards(pages)).select(*VACANCY_COLUMNS, "pos")


def news_batch_records(batch: DataFrame, sites: DataFrame) -> DataFrame:
    """Portal article records (position 0) and aggregator front-page cards of one batch."""
    pages = pages_of_profiles(batch.sparkSession, batch, sites, list(news.PORTALS) + [P.NEWS_AGG])
    parsed = news.parse_news(pages)
    articles = news.articles_of(parsed).select(*NEWS_COLUMNS, F.lit(0).alias("pos"))
    cards = news.cards_of(parsed.where(url_path(F.col("url")) == "/")).select(*NEWS_COLUMNS, "pos")
    return articles.unionByName(cards).where(F.col("link").isNotNull())


def product_batch_records(batch: DataFrame, sites: DataFrame, downloads: DataFrame) -> DataFrame:
    """Product records of one batch with image descriptors."""
    pages = products.product_pages(pages_of_profiles(batch.sparkSession, batch, sites, [P.CATALOG]))
    recs = products.product_records(pages)
    return attach_media(recs, "page_id", "image_urls", downloads, "images").select(*PRODUCT_COLUMNS, "page_id")


def vacancy_stream_ingest(
    spark: SparkSession, sites: DataFrame, source: str, store: str, checkpoint: str
) -> DataFrame:
    """Insert-if-absent of vacancy cards from captures landing in ``source``."""
    sink = insert_new_sink(
        store, lambda b: vacancy_batch_records(b, sites), "key", ["page_id", "pos"], VACANCY_COLUMNS + ["pos"]
    )
    run_available(capture_stream(spark, source), sink, checkpoint)
    return all_inserted(spark, store).select(*VACANCY_COLUMNS)


def news_stream_collect(
    spark: SparkSession, sites: DataFrame, source: str, store: str, checkpoint: str
) -> DataFrame:
    """News records deduplicated by link for ever, from captures landing in ``source``."""
    sink = insert_new_sink(
        store, lambda b: news_batch_records(b, sites), "link", ["page_id", "pos"], NEWS_COLUMNS + ["pos"]
    )
    run_available(capture_stream(spark, source), sink, checkpoint)
    return all_inserted(spark, store).select(*NEWS_COLUMNS)


def product_stream_upsert(
    spark: SparkSession,
    sites: DataFrame,
    media: DataFrame,
    source: str,
    store: str,
    checkpoint: str,
) -> DataFrame:
    """Product records upserted on link in arrival (page_id) order."""
    downloads = cut_lineage(first_downloads(media))  # reduced once, read by every batch
    sink = upsert_sink(
        store, lambda b: product_batch_records(b, sites, downloads), "link", ["page_id"], PRODUCT_COLUMNS + ["page_id"]
    )
    run_available(capture_stream(spark, source), sink, checkpoint)
    return current_snapshot(spark, store).select(*PRODUCT_COLUMNS)
