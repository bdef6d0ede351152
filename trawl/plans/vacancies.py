"""Vacancy jobs: cards from two job boards, salaries, keys, stores, crawls.

Flow: captures -> listing pages of both boards -> cards (one UDF pass per
page) -> cleaned text, typed salary, id and key (all Catalyst) -> keyed
store.  Listing chains are followed from seeds with a frontier loop;
detail pages are reached by joining cleaned links with the page table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from trawl import profiles as P
from trawl.functions.dates import ingested_at
from trawl.functions.salary import parse_salary, parse_salary_fragments, parse_salary_words
from trawl.functions.text import clean_text
from trawl.functions.urls import (
    canonical_url,
    normalize_url,
    record_key,
    url_from_id,
    url_host,
    vacancy_id_path_style,
    vacancy_id_slug_style,
)
from trawl.operators.crawl import chain_nodes, pagination_chains
from trawl.operators.extract import explode_cards, extract
from trawl.operators.joins import first_per_key
from trawl.operators.merge import insert_new, union_sources
from trawl.session import cut_lineage, scratch_path
from trawl.sources import sinks, tables
from trawl.sources.pages import latest_pages, pages_of_profiles

BOARDS = (P.BOARD_A, P.BOARD_B)
AS_OF = "2024-03-01 00:00:00"
SALARY_THRESHOLD = 100_000
LISTING_PAGE_CAP = 5
STORE_COLUMNS = [
    "key", "vacancy_id", "title", "salary_min", "salary_max", "currency",
    "salary_kind", "link", "employer",
]


PAGE_COLUMNS = ["page_id", "url", "fetched_at", "host", "site", "profile", "key_prefix", "label"]


def listing_cards(pages: DataFrame) -> DataFrame:
    """Cards of listing pages (rows of usable board captures with site info).

    One UDF pass per capture; copies of a page_id are dropped on the
    extracted arrays, never on the HTML.
    """
    per_page = pages.select(
        *PAGE_COLUMNS, extract(P.LISTING_CARDS, F.col("html"), F.col("url"), F.col("profile")).alias("cards"),
    ).dropDuplicates(["page_id"])
    return cards_of(per_page)


def cards_of(per_page: DataFrame) -> DataFrame:
    """One cleaned row per card of pages carrying a ``cards`` array."""
    cards = explode_cards(per_page.select(*PAGE_COLUMNS, "cards"), "cards")
    return cards.select(
        "page_id", "pos", "url", "fetched_at", "host", "site", "profile", "key_prefix",
        F.col("title").alias("raw_title"),
        clean_text(F.col("title")).alias("title"),
        "href",
        "salary_text",
        F.col("employer").alias("raw_employer"),
        clean_text(F.col("employer")).alias("employer"),
    )


def vacancy_records(cards: DataFrame) -> DataFrame:
    """Cards plus typed salary, vacancy id, store key and canonical link."""
    is_a = F.col("profile") == P.BOARD_A
    vid = F.when(is_a, vacancy_id_path_style(F.col("href"))).otherwise(vacancy_id_slug_style(F.col("href")))
    return (
        cards.withColumn("_s", parse_salary(F.col("salary_text")))
        .withColumn("vacancy_id", vid)
        .withColumn("key", record_key(F.col("key_prefix"), F.col("vacancy_id")))
        .withColumn(
            "link",
            F.when(is_a & F.col("vacancy_id").isNotNull(), url_from_id(F.col("host"), F.col("vacancy_id"))).otherwise(
                F.col("href")
            ),
        )
        .select("*", "_s.*")
        .drop("_s")
    )


def board_records(spark: SparkSession, base: str, boards=BOARDS) -> DataFrame:
    pages = pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), list(boards))
    return vacancy_records(listing_cards(pages))


# ---------------------------------------------------------------- card queries


def vacancy_cards(spark: SparkSession, base: str) -> DataFrame:
    """Every card on every usable listing capture of both boards."""
    return board_records(spark, base).select("page_id", "pos", "site", "title", "href", "salary_text", "employer")


def vacancy_card_salaries(spark: SparkSession, base: str) -> DataFrame:
    """Listing salary text parsed into min, max, currency and kind."""
    return board_records(spark, base).select("page_id", "pos", "salary_min", "salary_max", "currency", "salary_kind")


def vacancy_keys(spark: SparkSession, base: str) -> DataFrame:
    """Vacancy id, store key and canonical link of every card."""
    return board_records(spark, base).select("page_id", "pos", "vacancy_id", "key", "link")


def text_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Raw and cleaned title and employer of every card."""
    return board_records(spark, base).select("page_id", "pos", "raw_title", "title", "raw_employer", "employer")


def source_union(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of the two boards' record tables.

    The card records of both boards come from one pass over the pages and
    are fixed once; each board's table is its share of them.
    """
    cols = ["site", "page_id", "pos", "title", "salary_min", "salary_max", "currency", "link", "employer"]
    records = cut_lineage(board_records(spark, base).select("profile", *cols))
    per_board = [records.where(F.col("profile") == b).select(*cols) for b in BOARDS]
    return union_sources(*per_board)


# --------------------------------------------------------------------- stores


def _first_card_per_key(records: DataFrame) -> DataFrame:
    keyed = records.where(F.col("key").isNotNull())
    return first_per_key(keyed, "key", ["fetched_at", "page_id", "pos"],
                         [c for c in STORE_COLUMNS if c != "key"] + ["site", "fetched_at", "page_id", "pos"])


def vacancy_full_store(spark: SparkSession, base: str) -> DataFrame:
    """Keyed store rebuilt from every listing capture; first card per key wins.

    ``seen`` counts all cards with the key.  The store is written
    partitioned by site and read back.
    """
    # one extraction pass, read by both the per-key pick and the counts
    records = cut_lineage(board_records(spark, base).where(F.col("key").isNotNull()))
    seen = records.groupBy("key").agg(F.count("*").alias("seen"))
    store = _first_card_per_key(records).join(seen, "key").select(
        *STORE_COLUMNS, "site", "seen", ingested_at(F.to_timestamp(F.lit(AS_OF))).alias("ingested_at")
    )
    path = scratch_path(spark, "vacancy_store")
    sinks.write_store(store, path, partition_by="site")
    return sinks.read_store(spark, path).select(*STORE_COLUMNS, "site", "seen", "ingested_at")


def vacancy_insert_new(spark: SparkSession, base: str) -> DataFrame:
    """Insert-if-absent: later-batch vacancies whose key the earlier store lacks."""
    records = cut_lineage(board_records(spark, base).where(F.col("key").isNotNull()))  # read by both batches
    cutoff = F.to_timestamp(F.lit("2024-02-01 00:00:00"))
    order = ["fetched_at", "page_id", "pos"]
    existing = first_per_key(records.where(F.col("fetched_at") < cutoff), "key", order, STORE_COLUMNS[1:])
    incoming = records.where(F.col("fetched_at") >= cutoff).select(*STORE_COLUMNS, *order)
    return insert_new(existing, incoming, "key", order).select(*STORE_COLUMNS)


def _board_seeds(spark: SparkSession, base: str) -> DataFrame:
    return (
        tables.seeds(spark, base)
        .where(F.col("site").isin("jobs_a", "jobs_b"))
        .select(F.col("url").alias("seed_url"))
        .distinct()
    )


def parsed_listing_pages(pages: DataFrame, specs: dict, current: DataFrame) -> DataFrame:
    """Listing pages parsed once: next link, cards and detail links per ``current`` page.

    Every page is parsed where it is read, and the narrow results are then
    reduced to the current ones.  They are checkpointed, because the chain
    loop and the card and link steps all read them.
    """
    return cut_lineage(
        pages
        .select(*PAGE_COLUMNS, extract(specs, F.col("html"), F.col("url"), F.col("profile")).alias("x"))
        .dropDuplicates(["page_id"])
        .select(*PAGE_COLUMNS, "x.next_url", "x.cards", "x.detail_links")
        .join(current.select("page_id"), "page_id", "left_semi")
    )


def listing_chain_pages(spark: SparkSession, base: str, max_pages: int | None = LISTING_PAGE_CAP,
                        second_next_on_b: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Listing pages reached from the boards' seeds.

    Returns (chains, parsed, pages): chains as :func:`pagination_chains`;
    parsed holds the current listing pages parsed once
    (:func:`parsed_listing_pages`); pages are all usable board captures
    with site info, HTML included.
    """
    captures = tables.captures(spark, base)
    sites = tables.sites(spark, base)
    pages = pages_of_profiles(spark, captures, sites, list(BOARDS))
    latest = cut_lineage(latest_pages(pages))  # narrow, read by the parse and the chain loop
    specs = P.LISTING_PAGE_SECOND_NEXT if second_next_on_b else P.LISTING_PAGE
    parsed = parsed_listing_pages(pages, specs, latest)
    chains = pagination_chains(_board_seeds(spark, base), chain_nodes(latest, parsed.select("page_id", "next_url")), max_pages)
    return chains, parsed, pages


def _reached(chains: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed pages that some chain reached (both inputs are narrow)."""
    return parsed.join(chains.select("page_id").distinct(), "page_id", "left_semi")


def _reached_cards(chains: DataFrame, parsed: DataFrame) -> DataFrame:
    """Card records of the reached pages only."""
    return vacancy_records(cards_of(_reached(chains, parsed)))


def listing_records(spark: SparkSession, base: str) -> DataFrame:
    """Keyed cards of the listing pages reached from the seeds in at most five pages each."""
    chains, parsed, _ = listing_chain_pages(spark, base)
    records = _reached_cards(chains, parsed).where(F.col("key").isNotNull())
    return records.select(
        *STORE_COLUMNS, "site", ingested_at(F.to_timestamp(F.lit(AS_OF))).alias("ingested_at"),
        "fetched_at", "page_id", "pos",
    )


def ingest_listings(incoming: DataFrame, store_path: str) -> DataFrame:
    """Append the unseen keys of ``incoming`` to the store (partitioned by site); a rerun appends nothing."""
    spark = incoming.sparkSession
    try:
        existing = sinks.read_store(spark, store_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a damaged store is not an empty one
        existing = spark.createDataFrame([], incoming.select("key").schema)
    new_rows = insert_new(existing, incoming, "key", ["fetched_at", "page_id", "pos"]).drop("fetched_at", "page_id", "pos")
    new_rows = cut_lineage(new_rows)  # fixed before the store it was checked against grows
    sinks.write_store(new_rows, store_path, partition_by="site", mode="append")
    return sinks.read_store(spark, store_path)


def vacancy_listing_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Keyed vacancy store from the boards' listing chains (first card per key wins)."""
    path = scratch_path(spark, "vacancy_listing_store")
    incoming = cut_lineage(listing_records(spark, base))
    ingest_listings(incoming, path)
    store = ingest_listings(incoming, path)  # a rerun must leave the store unchanged
    return store.select(*STORE_COLUMNS, "site", "ingested_at")


def salary_at_least(store: DataFrame, amount: int) -> DataFrame:
    """Keep a vacancy when either bound reaches ``amount``; currency is ignored."""
    return store.where((F.col("salary_min") >= amount) | (F.col("salary_max") >= amount))


def vacancy_salary_query(spark: SparkSession, base: str) -> DataFrame:
    """Vacancies in the listing store paying at least 100,000 on either bound."""
    path = scratch_path(spark, "vacancy_listing_store")
    store = ingest_listings(listing_records(spark, base), path)
    return salary_at_least(store, SALARY_THRESHOLD).select(
        "key", "title", "salary_min", "salary_max", "currency", "employer", "site"
    )


def vacancy_flat_export(spark: SparkSession, base: str) -> DataFrame:
    """All cards of the reached listing pages, repeats kept, exported to CSV."""
    chains, parsed, _ = listing_chain_pages(spark, base)
    rows = _reached_cards(chains, parsed).select(
        "title", "salary_min", "salary_max", "currency", "link", "employer", F.col("host").alias("site")
    )
    cols = ["title", "salary_min", "salary_max", "currency", "link", "employer", "site"]
    path = scratch_path(spark, "vacancy_flat_csv")
    sinks.export_csv(rows, path, cols, mode="overwrite")
    back = sinks.read_csv_export(spark, path, cols)
    return back.select(
        "title", F.col("salary_min").cast("bigint"), F.col("salary_max").cast("bigint"), "currency", "link",
        "employer", "site",
    )


# ------------------------------------------------------------------- detail pages


def vacancy_detail_links(spark: SparkSession, base: str) -> DataFrame:
    """Detail links selected on board listing pages, deduplicated per page."""
    pages = pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), list(BOARDS))
    per_page = pages.select(
        "page_id", extract(P.DETAIL_LINKS, F.col("html"), F.col("url"), F.col("profile")).alias("d")
    ).dropDuplicates(["page_id"])
    rows = per_page.select("page_id", F.posexplode("d.links").alias("p", "link")).where(F.col("link").isNotNull())
    return rows.groupBy("page_id", "link").agg((F.min("p") + 1).cast("int").alias("first_pos"))


def detail_records(pages: DataFrame) -> DataFrame:
    """Title and parsed salary from board detail pages (rows with a title)."""
    per_page = pages.select(
        "page_id", "url", "fetched_at", "host", "site", "profile", "label",
        extract(P.VACANCY_DETAIL, F.col("html"), F.col("url"), F.col("profile")).alias("d"),
    ).dropDuplicates(["page_id"])
    salary = F.when(F.col("profile") == P.BOARD_A, parse_salary_words(F.col("d.salary_words"))).otherwise(
        parse_salary_fragments(F.col("d.salary_parts"))
    )
    return (
        per_page.where(F.col("d.title").isNotNull())
        .select("*", clean_text(F.col("d.title")).alias("title"), salary.alias("_s"))
        .select("page_id", "url", "fetched_at", "host", "site", "profile", "label", "title", "_s.*")
    )


def detail_salaries(spark: SparkSession, base: str) -> DataFrame:
    """Salaries of vacancy detail pages: word form (board a), fragments (board b)."""
    pages = pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), list(BOARDS))
    return detail_records(pages).select("page_id", "salary_min", "salary_max", "currency", "salary_kind")


# Parameters a board adds to detail URLs to track the search that led there:
# the listing link and the fetched page URL differ only in these.
MATCH_DROP_PARAMS = ("from", "query", "search_id")


def crawl_details(spark: SparkSession, base: str) -> DataFrame:
    """Listing chains without a cap -> detail links -> detail records.

    Links and pages are matched on their normalised URL with the tracking
    parameters removed on both sides; the link reported drops 'from' and
    'query'.  One row per (site label, link).
    """
    chains, parsed, pages = listing_chain_pages(spark, base, max_pages=None, second_next_on_b=True)
    found = _reached(chains, parsed).select(F.explode("detail_links").alias("raw_link")).where(
        F.col("raw_link").isNotNull()
    )
    found = found.select(canonical_url(normalize_url(F.col("raw_link"))).alias("link")).distinct()
    found = found.withColumn("match_url", canonical_url(F.col("link"), MATCH_DROP_PARAMS))
    latest = latest_pages(pages.withColumn("norm_url", canonical_url(F.col("norm_url"), MATCH_DROP_PARAMS)))
    # narrow (link, page_id) pairs, fixed once: they come out of an extraction pass
    targets = cut_lineage(
        found.join(latest.select(F.col("norm_url").alias("match_url"), "page_id"), "match_url").drop("match_url")
    )
    out = targets.join(detail_records(pages), "page_id").select(
        "title", "salary_min", "salary_max", "currency", "salary_kind", "link", F.col("label").alias("site")
    )
    return first_per_key(out, ["site", "link"], ["title"], ["title", "salary_min", "salary_max", "currency", "salary_kind"])


def vacancy_detail_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Detail crawl of both boards, appended to one collection per site and read back."""
    records = crawl_details(spark, base)
    path = scratch_path(spark, "vacancy_detail_collections")
    sinks.append_records(records, path, "site")
    return sinks.read_collection(spark, path, "site").select(
        "title", "salary_min", "salary_max", "currency", "salary_kind", "link", "site"
    )


def vacancy_detail_salary_query(spark: SparkSession, base: str) -> DataFrame:
    """Detail-page vacancies paying at least 100,000 on either bound, currency ignored.

    The same threshold question as :func:`vacancy_salary_query`, asked of
    the detail crawl, whose salaries come from the word and fragment
    formats (so a from-only or to-only detail salary can qualify).
    """
    return salary_at_least(crawl_details(spark, base), SALARY_THRESHOLD).select(
        "site", "link", "title", "salary_min", "salary_max", "currency", "salary_kind"
    )


def record_routed_append(spark: SparkSession, base: str) -> DataFrame:
    """Two runs appending detail records to per-site collections: every record twice."""
    records = crawl_details(spark, base).select("site", "title", "salary_min", "salary_max", "currency", "link")
    path = scratch_path(spark, "vacancy_routed")
    materialized = scratch_path(spark, "vacancy_routed_run")
    records.write.parquet(materialized)
    run = spark.read.parquet(materialized)
    sinks.append_records(run, path, "site")
    sinks.append_records(run, path, "site")
    return sinks.read_collection(spark, path, "site").select("site", "title", "salary_min", "salary_max", "currency", "link")


def vacancy_links_canonical(spark: SparkSession, base: str) -> DataFrame:
    """Vacancy links on board pages with tracking parameters removed, or rebuilt from the id."""
    from trawl.operators.links import page_links
    from trawl.sources.pages import with_sites

    edges = page_links(tables.captures(spark, base)).withColumn("host", url_host(F.col("src_url")))
    edges = with_sites(edges, tables.sites(spark, base)).where(F.col("profile").isin(*BOARDS))
    path = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    digits = F.regexp_extract(path, r"^/vacancy/([0-9]+)", 1)
    rows = edges.where(path.rlike(r"^/vacancy/[0-9]") | path.startswith("/vakansii/"))
    return rows.select(
        "page_id", "pos", "url", canonical_url(F.col("url")).alias("clean_url"),
        F.when(digits != "", F.concat(F.lit("https://"), url_host(F.col("url")), F.lit("/vacancy/"), digits)).alias("rebuilt"),
    )
