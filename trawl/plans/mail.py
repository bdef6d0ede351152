"""Mailbox messages and chart songs, reached through scrolled link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trawl import profiles as P
from trawl.functions.dates import expand_day_words
from trawl.functions.text import strip_all
from trawl.functions.values import format_sender, with_default
from trawl.operators.extract import extract
from trawl.operators.links import follow_links
from trawl.operators.scroll import final_links, window_links
from trawl.session import scratch_path
from trawl.sources import tables
from trawl.sources.pages import pages_of_profiles
from trawl.plans import sql_text

# Results stated in SQL over the raw tables (DuckDB dialect).
SCROLL_WINDOW_LINKS_SQL = sql_text("scroll_window_links")
SCROLL_FINAL_LINKS_SQL = sql_text("scroll_final_links")

AS_OF = "2024-03-01"
NO_TEXT = "Без текста, или содержимое представляет собой динамический элемент"  # "no text, or dynamic content"
NO_SIGNATURE = "Без подписи"  # "no signature"
SONGS_PER_LIST = 5


def message_records(pages: DataFrame) -> DataFrame:
    """Messages of mailbox pages that name a sender, with placeholders."""
    per_page = pages.select(
        "page_id", "url", extract({"x": P.MAIL_PAGE}, F.col("html"), F.col("url")).alias("m")
    ).dropDuplicates(["page_id"])
    rows = per_page.where(F.col("m.name").isNotNull() | F.col("m.email").isNotNull())
    raw_date = strip_all(F.col("m.date_raw"))
    return rows.select(
        "page_id",
        "url",
        format_sender(F.nullif(strip_all(F.col("m.name")), F.lit("")), F.col("m.email")).alias("sender"),
        raw_date.alias("raw"),
        expand_day_words(raw_date, F.to_date(F.lit(AS_OF))).alias("date_text"),
        strip_all(F.col("m.subject")).alias("subject"),
        with_default(strip_all(F.col("m.body")), NO_TEXT, empty_is_missing=True).alias("text"),
        with_default(strip_all(F.col("m.signature")), NO_SIGNATURE, empty_is_missing=False).alias("signature"),
    )


def _mail_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), [P.MAILBOX])


def mail_messages(spark: SparkSession, base: str) -> DataFrame:
    """Sender, date, subject, body and signature of every captured message page."""
    return message_records(_mail_pages(spark, base)).select("page_id", "sender", "date_text", "subject", "text", "signature")


def mail_day_words(spark: SparkSession, base: str) -> DataFrame:
    """Mail dates with 'Сегодня'/'Вчера' replaced by day and month."""
    return message_records(_mail_pages(spark, base)).select("page_id", "raw", "date_text")


def scroll_window_links(spark: SparkSession, base: str) -> DataFrame:
    """Distinct links of each moving-window session up to where it stopped changing."""
    return window_links(tables.snapshots(spark, base))


def scroll_final_links(spark: SparkSession, base: str) -> DataFrame:
    """Links of each growing list at the step where it stopped growing."""
    return final_links(tables.snapshots(spark, base))


def mail_collect(spark: SparkSession, base: str) -> DataFrame:
    """Merged mailbox link lists joined with message pages; written once per run."""
    captures = tables.captures(spark, base)
    links = window_links(tables.snapshots(spark, base))
    targets = follow_links(links, captures, "link")
    msgs = message_records(_mail_pages(spark, base))
    out = targets.join(msgs.withColumnRenamed("page_id", "target_page_id"), "target_page_id").select(
        "session_id", "link", "sender", "date_text", "subject", "text", "signature"
    )
    path = scratch_path(spark, "mail_messages")
    out.write.parquet(path)
    return spark.read.parquet(path)


def song_collect(spark: SparkSession, base: str) -> DataFrame:
    """Singer and title of the first five songs of each growing chart list."""
    captures = tables.captures(spark, base)
    top = final_links(tables.snapshots(spark, base)).where(F.col("pos") <= SONGS_PER_LIST)
    targets = follow_links(top, captures, "link")
    pages = pages_of_profiles(spark, captures, tables.sites(spark, base), [P.SONGS])
    songs = pages.select(
        F.col("page_id").alias("target_page_id"), extract({"x": P.SONG_PAGE}, F.col("html"), F.col("url")).alias("s")
    ).dropDuplicates(["target_page_id"])
    out = targets.join(songs, "target_page_id").select(
        "session_id", "pos", "link", strip_all(F.col("s.singer")).alias("singer"), strip_all(F.col("s.title")).alias("title")
    )
    path = scratch_path(spark, "songs")
    out.write.parquet(path)
    return spark.read.parquet(path)
