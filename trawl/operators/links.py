"""The link edge table and the operators built on it.

``page_links`` parses each usable capture where it lies (a tokenizer pass,
no tree) and emits one narrow row per href.  Everything after that --
dedup, counts, filters, following links to pages -- shuffles only those
narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trawl.functions.urls import drop_fragment, host_in_domain, normalize_url, url_host
from trawl.operators.extract import links, spread
from trawl.operators.joins import join_small
from trawl.session import cut_lineage
from trawl.sources.pages import is_page_table, latest_pages, usable_captures
from trawl.sources.rows import with_addresses, without_copies

# Article rules of the two news portals.
EIGHT_DIGIT_SEGMENT = r"/[0-9]{8}/"
NEWS_PREFIX = "/news/"


def page_links(captures: DataFrame) -> DataFrame:
    """Every element with an href on every usable capture, in document order.

    Columns: page_id, src_url, pos (1-based), href (entities decoded,
    untrimmed), url (resolved, fragment kept; null if unresolvable), plus
    fetched_at of the capture.  Repeated page_id rows count once: they are
    left out before pages are parsed, and a page table has none.  So no row is
    shuffled between the scan and the edges.
    """
    if is_page_table(captures):
        captures = spread(captures)
    else:
        captures = without_copies(spread(with_addresses(captures)), "page_id")
    per_page = usable_captures(captures).select(
        "page_id", F.col("url").alias("src_url"), "fetched_at", links(F.col("html"), F.col("url")).alias("links")
    )
    # posexplode would have Spark test the links for emptiness first, and so parse every page twice
    return per_page.select(
        "page_id", "src_url", "fetched_at", F.posexplode_outer("links").alias("p", "l")
    ).where(F.col("p").isNotNull()).select(
        "page_id", "src_url", (F.col("p") + 1).cast("int").alias("pos"), F.col("l.href").alias("href"),
        F.col("l.url").alias("url"), "fetched_at",
    )


def distinct_links(edges: DataFrame) -> DataFrame:
    """One row per (page_id, url) by exact string, with the first position."""
    return edges.where(F.col("url").isNotNull()).groupBy("page_id", "url").agg(F.min("pos").alias("first_pos"))


def link_counts(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Links per page with and without repeats; pages without links give zeros."""
    counts = edges.groupBy("page_id").agg(
        F.count("*").alias("links"), F.count_distinct("url").alias("distinct_links")
    )
    return pages.select("page_id").distinct().join(counts, "page_id", "left").select(
        "page_id",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("distinct_links", F.lit(0)).cast("bigint").alias("distinct_links"),
    )


def article_rules(edges: DataFrame) -> DataFrame:
    """Flags for the two article rules on every link."""
    return edges.select(
        "page_id",
        "pos",
        "href",
        F.coalesce(F.col("href").rlike(EIGHT_DIGIT_SEGMENT), F.lit(False)).alias("by_digits"),
        F.coalesce(F.col("href").startswith(NEWS_PREFIX), F.lit(False)).alias("by_prefix"),
    )


def allowed_domain_links(edges: DataFrame, sites: DataFrame) -> DataFrame:
    """Links whose host is the page's allowed domain or a subdomain of it.

    The allowed domain is the sites host equal to the page host without a
    leading 'www.'; pages on unknown hosts keep nothing.
    """
    domains = sites.select(F.lower("host").alias("domain")).distinct()
    page_domain = F.regexp_replace(url_host(F.col("src_url")), r"^www\.", "")
    rows = edges.withColumn("_page_domain", page_domain)
    rows = join_small(rows, domains, F.col("_page_domain") == F.col("domain"), "inner")
    return rows.where(host_in_domain(url_host(F.col("url")), F.col("domain"))).drop("_page_domain")


def first_n(edges: DataFrame, n: int) -> DataFrame:
    """The first n links of each page in document order (positions are dense)."""
    return edges.where(F.col("pos") <= n)


def follow_links(link_urls: DataFrame, captures: DataFrame, url_col: str = "url") -> DataFrame:
    """Pair each link with the latest usable capture of its URL.

    URLs compare after trimming, lower-casing scheme and host and removing
    the fragment.  Adds target_page_id; links without a page drop out.

    Every page may link the same URL.  The pages are therefore fixed before the
    join: both of its sides are then plain shuffles, and adaptive execution
    deals the links of a hot URL to several tasks.
    """
    latest = latest_pages(
        usable_captures(captures).withColumn("norm_url", drop_fragment(F.col("norm_url")))
    )
    latest = cut_lineage(latest.select(F.col("norm_url").alias("_target"), F.col("page_id").alias("target_page_id")))
    keyed = link_urls.withColumn("_target", drop_fragment(normalize_url(F.col(url_col))))
    return keyed.join(latest, "_target").drop("_target")


def uncaptured(kept_links: DataFrame, captures: DataFrame) -> DataFrame:
    """Crawl frontier: distinct normalised link URLs that have no usable capture."""
    known = (
        usable_captures(captures)
        .select(drop_fragment(F.col("norm_url")).alias("_u"))
        .distinct()
    )
    keyed = kept_links.withColumn("_u", drop_fragment(normalize_url(F.col("url"))))
    # one row per URL before the anti-join: a URL linked from every page is
    # reduced map-side instead of skewing the join
    per_url = keyed.where(F.col("_u").isNotNull()).groupBy("_u").agg(
        F.count_distinct("page_id").alias("sources"), F.min("fetched_at").alias("first_seen")
    )
    return per_url.join(known, "_u", "left_anti").select(F.col("_u").alias("url"), "sources", "first_seen")
