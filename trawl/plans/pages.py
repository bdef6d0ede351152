"""Page-table and link-graph jobs: validation, snapshots, edges, crawling.

All of them read the capture log; only ``page_snapshot`` and
``capture_first_success`` carry page bodies through a shuffle (they return
them).  Link jobs shuffle narrow edge rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trawl import profiles as P
from trawl.functions.urls import drop_fragment, normalize_url, seed_url
from trawl.operators.crawl import chain_nodes, pagination_chains as follow_chains, shortest_depths
from trawl.operators.extract import extract
from trawl.operators.links import (
    allowed_domain_links,
    article_rules,
    distinct_links,
    first_n,
    follow_links,
    link_counts,
    page_links as edge_table,
    uncaptured,
)
from trawl.session import cut_lineage, scratch_path
from trawl.sources import pages as page_source, tables
from trawl.sources.pages import latest_pages, pages_of_profiles, usable_captures
from trawl.plans import sql_text

# Results stated in SQL over the raw tables (DuckDB dialect).
CAPTURE_VALIDATION_SQL = sql_text("capture_validation")
CAPTURE_FIRST_SUCCESS_SQL = sql_text("capture_first_success")
SITE_DISPATCH_SQL = sql_text("site_dispatch")
PAGE_SNAPSHOT_SQL = sql_text("page_snapshot")
SEED_URL_BUILD_SQL = sql_text("seed_url_build")

FIRST_LINKS = 5
CHAIN_CAP = 5


def capture_validation(spark: SparkSession, base: str) -> DataFrame:
    """Valid pages and a quarantine with reasons, written apart and read back."""
    checked = page_source.validate_captures(tables.captures(spark, base), tables.sites(spark, base))
    valid_path, quarantine_path = page_source.split_captures(checked, scratch_path(spark, "pages"))
    schema, columns = "page_id bigint, url string, status int, reason string", ["page_id", "url", "status", "valid", "reason"]
    valid = spark.read.schema(schema).parquet(valid_path).withColumn("valid", F.lit(True)).select(columns)
    return valid.union(spark.read.schema(schema).parquet(quarantine_path).withColumn("valid", F.lit(False)).select(columns))


def capture_first_success(spark: SparkSession, base: str) -> DataFrame:
    """First successful fetch per normalised URL, with attempt and failure counts."""
    return page_source.first_success(tables.captures(spark, base))


def page_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Latest usable capture per URL with its site and profile."""
    return page_source.page_snapshot(tables.captures(spark, base), tables.sites(spark, base))


def site_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Extraction profile per usable capture, unknown hosts set aside."""
    return page_source.site_dispatch(tables.captures(spark, base), tables.sites(spark, base))


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """Edge table of every link on every usable capture."""
    return edge_table(tables.captures(spark, base)).select("page_id", "src_url", "pos", "href", "url")


def page_links_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct resolved links per page with their first position."""
    return distinct_links(edge_table(tables.captures(spark, base)))


def page_link_counts(spark: SparkSession, base: str) -> DataFrame:
    """Links per usable page, with and without repeats (zeros for pages without links)."""
    captures = tables.captures(spark, base)
    usable = page_source.usable(captures).select("page_id")
    return link_counts(edge_table(captures), usable)


def article_link_filter(spark: SparkSession, base: str) -> DataFrame:
    """The two news article rules evaluated on every link."""
    return article_rules(edge_table(tables.captures(spark, base)))


def link_domain_filter(spark: SparkSession, base: str) -> DataFrame:
    """Links kept on the page's allowed domain or its subdomains."""
    kept = allowed_domain_links(edge_table(tables.captures(spark, base)), tables.sites(spark, base))
    return kept.select("page_id", "pos", "url", "domain")


def first_n_links(spark: SparkSession, base: str) -> DataFrame:
    """The first five links of every page in document order."""
    return first_n(edge_table(tables.captures(spark, base)), FIRST_LINKS).select(
        "page_id", "pos", F.col("url").alias("link")
    )


def linked_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct discovered link paired with the latest capture of its URL."""
    captures = tables.captures(spark, base)
    return follow_links(distinct_links(edge_table(captures)), captures).select("page_id", "url", "target_page_id")


def uncaptured_links(spark: SparkSession, base: str) -> DataFrame:
    """Crawl frontier: allowed-domain links without any usable capture."""
    captures = tables.captures(spark, base)
    kept = allowed_domain_links(edge_table(captures), tables.sites(spark, base))
    return uncaptured(kept, captures)


def next_links(pages: DataFrame) -> DataFrame:
    """Next-page link of each listing capture by its profile's selector."""
    return (
        pages
        .select("page_id", "url", extract(P.NEXT_LINK, F.col("html"), F.col("url"), F.col("profile")).alias("n"))
        .select("page_id", "url", "n.next_url")
        .dropDuplicates(["page_id"])
    )


def next_page_links(spark: SparkSession, base: str) -> DataFrame:
    """The single next-page link of every listing capture."""
    pages = pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), list(P.NEXT_LINK))
    return next_links(pages)


def pagination_chains(spark: SparkSession, base: str) -> DataFrame:
    """Pages reached from each seed through next links, at most five per seed."""
    pages = pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), list(P.NEXT_LINK))
    latest = latest_pages(pages)
    nxt = next_links(pages).join(latest.select("page_id"), "page_id", "left_semi")
    paged_sites = tables.sites(spark, base).where(F.col("profile").isin(*P.NEXT_LINK)).select("site").distinct()
    seed_rows = (
        tables.seeds(spark, base)
        .join(paged_sites, "site", "left_semi")
        .select(F.col("url").alias("seed_url"))
        .distinct()
    )
    return follow_chains(seed_rows, chain_nodes(latest, nxt), CHAIN_CAP)


def crawl_depths(spark: SparkSession, base: str) -> DataFrame:
    """Fewest links from any seed to every captured page, within allowed domains."""
    captures = tables.captures(spark, base)
    sites = tables.sites(spark, base)
    usable = usable_captures(captures).withColumn("norm_url", drop_fragment(F.col("norm_url")))
    latest = cut_lineage(latest_pages(usable))  # narrow, read three times
    edges = allowed_domain_links(edge_table(captures), sites)
    edges = edges.join(latest.select("page_id", F.col("norm_url").alias("src")), "page_id")
    edges = edges.select("src", drop_fragment(normalize_url(F.col("url"))).alias("dst"))
    nodes = latest.select(F.col("norm_url").alias("dst"))
    edges = edges.join(nodes, "dst", "left_semi")
    seeds = (
        tables.seeds(spark, base)
        .select(drop_fragment(normalize_url(F.col("url"))).alias("url"))
        .join(latest.select(F.col("norm_url").alias("url")), "url", "left_semi")
    )
    return shortest_depths(seeds, edges)


def seed_url_build(spark: SparkSession, base: str) -> DataFrame:
    """Search start URLs from each (site, keyword) by the site's template."""
    seeds = tables.seeds(spark, base).where(F.col("keyword").isNotNull()).select("site", "keyword").distinct()
    return seeds.select("site", "keyword", seed_url(F.col("site"), F.col("keyword")).alias("url"))
