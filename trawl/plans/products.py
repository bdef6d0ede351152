"""Product catalog and classified-ad jobs, with image downloads.

Catalog search chains lead to product pages; each product page gives one
record (id, name, attribute map, price, image URLs); image URLs become
descriptors of successful downloads; records merge into a store keyed by
link.  Ads follow the same shape without pagination and are exported to
CSV next to the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trawl import profiles as P
from trawl.functions.text import strip_all
from trawl.functions.urls import host_in_domain, normalize_url, product_id, url_host, url_path, url_query
from trawl.functions.values import parse_price, zip_attributes
from trawl.operators.crawl import chain_nodes, pagination_chains
from trawl.operators.extract import extract
from trawl.operators.joins import first_per_key
from trawl.operators.loading import Loader, load_fields, run_stages
from trawl.operators.media import attach_media, first_downloads, media_path
from trawl.operators.merge import upsert
from trawl.operators.ordering import with_previous
from trawl.session import cut_lineage, scratch_path
from trawl.sources import sinks, tables
from trawl.sources.pages import latest_pages, pages_of_profiles
from trawl.plans import sql_text

# Results stated in SQL over the raw tables (DuckDB dialect).
MEDIA_DOWNLOADS_SQL = sql_text("media_downloads")
MEDIA_PATHS_SQL = sql_text("media_paths")
MEDIA_STORE_SQL = sql_text("media_store")

RECORD_COLUMNS = ["link", "product_id", "name", "price", "parameters", "images"]
AD_COLUMNS = ["ad_id", "name", "price", "photos"]


def _shop_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), [P.CATALOG])


def product_pages(pages: DataFrame) -> DataFrame:
    return pages.where(url_path(F.col("url")).startswith("/product/"))


def product_records(pages: DataFrame) -> DataFrame:
    """One record per product page; image URLs still raw."""
    per_page = pages.select(
        "page_id", "url", "fetched_at", extract({"x": P.PRODUCT_PAGE}, F.col("html"), F.col("url")).alias("p")
    ).dropDuplicates(["page_id"])
    return per_page.select(
        "page_id",
        "fetched_at",
        strip_all(F.col("url")).alias("link"),
        product_id(F.col("url")).alias("product_id"),
        strip_all(F.col("p.name")).alias("name"),
        parse_price(F.col("p.price_raw")).alias("price"),
        F.col("p.price_raw").alias("price_raw"),
        zip_attributes(F.col("p.names"), F.col("p.values")).alias("parameters"),
        (F.size("p.names") != F.size("p.values")).alias("mismatch"),
        F.col("p.image_urls").alias("image_urls"),
    )


def records_with_images(records: DataFrame, media: DataFrame) -> DataFrame:
    return attach_media(records, "page_id", "image_urls", first_downloads(media), "images")


def product_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Product records of every captured product page."""
    return product_records(product_pages(_shop_pages(spark, base))).select(
        "page_id", "link", "product_id", "name", "price", "parameters", "image_urls"
    )


def product_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Attribute names and values paired by position, with a count mismatch flag."""
    return product_records(product_pages(_shop_pages(spark, base))).select("page_id", "parameters", "mismatch")


def product_media_attach(spark: SparkSession, base: str) -> DataFrame:
    """Image descriptors of successful downloads for every product page."""
    recs = product_records(product_pages(_shop_pages(spark, base))).select("page_id", "image_urls")
    return records_with_images(recs, tables.media_fetches(spark, base)).select("page_id", "images")


def product_upsert(spark: SparkSession, base: str) -> DataFrame:
    """All product records merged on link in capture order."""
    recs = product_records(product_pages(_shop_pages(spark, base)))
    recs = records_with_images(recs, tables.media_fetches(spark, base))
    merged = upsert(None, recs.select(*RECORD_COLUMNS, "fetched_at", "page_id"), "link", ["fetched_at", "page_id"])
    return merged.select(*RECORD_COLUMNS)


# Product fields as loaders: cleaning steps per match, then list or first value.
PRODUCT_LOADERS = {
    "name": Loader("name", (strip_all,), first=True),
    "price": Loader("price", (parse_price,), first=True),
    "names": Loader("names", (strip_all,)),
    "values": Loader("values", (strip_all,)),
    "image_urls": Loader("image_urls", (strip_all,)),
}


def field_loading(spark: SparkSession, base: str) -> DataFrame:
    """Product page matches loaded field by field: cleaned, nulls dropped, list or first."""
    pages = product_pages(_shop_pages(spark, base))
    matches = pages.select(
        "page_id", extract({"x": P.PRODUCT_MATCHES}, F.col("html"), F.col("url")).alias("m")
    ).dropDuplicates(["page_id"]).select("page_id", "m.*")
    return load_fields(matches, PRODUCT_LOADERS, keep=["page_id"])


def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Every captured price of each product link, in capture order.

    One row per product page capture with the price of the link's previous
    capture (by fetched_at, then page_id) and whether it changed; the first
    capture of a link has no previous price.  Captures are grouped by day
    for the ordering step, so a link captured very often is not one task.
    """
    recs = product_records(product_pages(_shop_pages(spark, base))).select("link", "page_id", "fetched_at", "price")
    day = F.floor(F.unix_micros(F.col("fetched_at")) / F.lit(86_400_000_000))
    hist = with_previous(recs, "link", ["fetched_at", "page_id"], ["price", "page_id"], bucket=day)
    return hist.select(
        "link", "page_id", "fetched_at", "price",
        F.col("prev_price").alias("previous_price"),
        F.col("prev_page_id").alias("previous_page_id"),
        (F.col("prev_page_id").isNotNull() & ~F.col("price").eqNullSafe(F.col("prev_price"))).alias("changed"),
    )


def product_listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Product links on catalog search pages, kept on the shop's domain."""
    pages = _shop_pages(spark, base)
    search = pages.where(url_query(F.col("url")).rlike(r"(^|&)q="))
    per_page = search.select(
        "page_id", "host", extract({"x": P.PRODUCT_LINKS}, F.col("html"), F.col("url")).alias("l")
    ).dropDuplicates(["page_id"])
    rows = per_page.select("page_id", "host", F.posexplode("l.links").alias("p", "link"))
    return rows.where(host_in_domain(url_host(F.col("link")), F.col("host"))).select(
        "page_id", (F.col("p") + 1).cast("int").alias("pos"), "link"
    )


def crawl_product_records(spark: SparkSession, base: str) -> DataFrame:
    """Shop seeds -> search chains (no cap) -> product links -> product records.

    Each search page is parsed once for both its next link and its product
    links; that narrow result is checkpointed because the chain loop and
    the link step both read it.
    """
    pages = _shop_pages(spark, base)
    latest = cut_lineage(latest_pages(pages))  # narrow, read by the parse and the chain loop
    search = pages.where(url_query(F.col("url")).rlike(r"(^|&)q="))
    per_page = cut_lineage(
        search
        .select("page_id", "host", extract({"x": P.CATALOG_SEARCH}, F.col("html"), F.col("url")).alias("s"))
        .dropDuplicates(["page_id"])
        .select("page_id", "host", "s.next_url", "s.links")
        .join(latest.select("page_id"), "page_id", "left_semi")
    )
    seeds = tables.seeds(spark, base).where(F.col("site") == "shop").select(F.col("url").alias("seed_url")).distinct()
    chains = pagination_chains(seeds, chain_nodes(latest, per_page.select("page_id", "next_url")), None)
    reached = per_page.join(chains.select("page_id").distinct(), "page_id", "left_semi")
    links = reached.select("host", F.explode("links").alias("link")).where(
        host_in_domain(url_host(F.col("link")), F.col("host"))
    )
    targets = links.select(normalize_url(F.col("link")).alias("norm_url")).distinct()
    records = product_records(product_pages(pages)).withColumn("norm_url", normalize_url(F.col("link")))
    return records.join(targets, "norm_url", "left_semi").drop("norm_url")


def product_crawl_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Crawl, attach media (stage 200), upsert by link (stage 300) into a new snapshot.

    The store is built, then the same crawl is merged into it again: the
    second snapshot equals the first, as a rerun must leave it unchanged.
    """
    records = cut_lineage(crawl_product_records(spark, base))
    wanted = records.select(F.explode("image_urls").alias("url")).distinct()
    downloads = cut_lineage(first_downloads(tables.media_fetches(spark, base).join(wanted, "url", "left_semi")))
    order = ["fetched_at", "page_id"]

    def with_media(recs: DataFrame) -> DataFrame:
        return attach_media(recs, "page_id", "image_urls", downloads, "images")

    def merge_into(existing: DataFrame | None):
        return lambda recs: upsert(existing, recs.select(*RECORD_COLUMNS, *order), "link", order)

    first = scratch_path(spark, "product_store")
    run_stages(records, [(300, merge_into(None)), (200, with_media)]).write.parquet(first)
    second = scratch_path(spark, "product_store")
    run_stages(records, [(200, with_media), (300, merge_into(spark.read.parquet(first)))]).write.parquet(second)
    return spark.read.parquet(second).select(*RECORD_COLUMNS)


def media_downloads(spark: SparkSession, base: str) -> DataFrame:
    """First successful download per image URL, with attempt counts."""
    return first_downloads(tables.media_fetches(spark, base))


def media_paths(spark: SparkSession, base: str) -> DataFrame:
    """Grouped and default storage paths of every fetched image URL."""
    urls = tables.media_fetches(spark, base).select("url").distinct()
    return urls.select("url", media_path(F.col("url")).alias("m")).select("url", "m.*")


def media_store(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of every successful download once, stored grouped by product folder."""
    d = first_downloads(tables.media_fetches(spark, base), with_content=True).where(F.col("checksum").isNotNull())
    rows = d.select(
        "url", media_path(F.col("url")).getField("path").alias("path"), "checksum", "size", "content"
    ).withColumn("folder", F.substring_index(F.col("path"), "/", 1))
    path = scratch_path(spark, "media_store")
    sinks.write_media(rows, path, "folder")
    return sinks.read_media(spark, path).select("url", "path", "folder", "checksum", "size", "content")


def product_prices(spark: SparkSession, base: str) -> DataFrame:
    """Raw and decimal prices from product pages and ad pages."""
    prod = product_records(product_pages(_shop_pages(spark, base))).select(
        "page_id", F.lit("product").alias("kind"), F.col("price_raw").alias("raw")
    )
    ads = ad_records(ad_pages(spark, base)).select("page_id", F.lit("ad").alias("kind"), F.col("price_raw").alias("raw"))
    return prod.unionByName(ads).withColumn("price", parse_price(F.col("raw")))


# --------------------------------------------------------------------------- ads


def ad_pages(spark: SparkSession, base: str) -> DataFrame:
    pages = pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), [P.ADS])
    return pages.where(url_query(F.col("url")).isNull())


def ad_records(pages: DataFrame) -> DataFrame:
    """Ad pages with a title: name, second price element, photo URLs."""
    per_page = pages.select(
        "page_id", "url", "fetched_at", extract({"x": P.AD_PAGE}, F.col("html"), F.col("url")).alias("a")
    ).dropDuplicates(["page_id"])
    return per_page.where(F.col("a.name").isNotNull()).select(
        "page_id",
        "url",
        "fetched_at",
        strip_all(F.col("a.name")).alias("name"),
        F.col("a.price_raw").alias("price_raw"),
        parse_price(F.col("a.price_raw")).alias("price"),
        F.col("a.photo_urls").alias("photo_urls"),
    )


def ad_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Every captured ad page with photo descriptors."""
    recs = ad_records(ad_pages(spark, base))
    out = attach_media(recs, "page_id", "photo_urls", first_downloads(tables.media_fetches(spark, base)), "photos")
    return out.select("page_id", "url", "name", "price", "photos")


def ad_id(url: F.Column) -> F.Column:
    """Stable ad id: lower-case hex SHA-1 of the trimmed page URL."""
    return F.sha1(F.encode(strip_all(url), "UTF-8"))


def ad_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Ad records exported to a UTF-8 CSV (header once per file) and read back."""
    ads = ad_records_job(spark, base).select(ad_id(F.col("url")).alias("ad_id"), "name", "price", "photos")
    path = scratch_path(spark, "ads_csv")
    sinks.export_csv(ads, path, AD_COLUMNS, mode="append")
    return sinks.read_csv_export(spark, path, AD_COLUMNS)


def ad_crawl_export(spark: SparkSession, base: str) -> DataFrame:
    """Ads from seed search pages, stored and exported to CSV with identical ids."""
    captures = tables.captures(spark, base)
    sites = tables.sites(spark, base)
    pages = pages_of_profiles(spark, captures, sites, [P.ADS])
    latest = latest_pages(pages)
    seeds = tables.seeds(spark, base).where(F.col("site") == "ads").select(normalize_url(F.col("url")).alias("norm_url")).distinct()
    found = pages.select("page_id", "host", extract({"x": P.AD_LINKS}, F.col("html"), F.col("url")).alias("l"))
    found = found.join(latest.join(seeds, "norm_url").select("page_id"), "page_id", "left_semi")
    links = found.select("host", F.explode("l.links").alias("link")).where(
        host_in_domain(url_host(F.col("link")), F.col("host"))
    ).select(normalize_url(F.col("link")).alias("norm_url")).distinct()
    targets = latest.join(links, "norm_url").select("page_id")
    recs = ad_records(pages).join(targets, "page_id", "left_semi")
    recs = attach_media(recs, "page_id", "photo_urls", first_downloads(tables.media_fetches(spark, base)), "photos")
    ads = first_per_key(recs.select(ad_id(F.col("url")).alias("ad_id"), "name", "price", "photos", "page_id"),
                        "ad_id", ["page_id"], ["name", "price", "photos"]).select(*AD_COLUMNS)
    store, csv = scratch_path(spark, "ads_store"), scratch_path(spark, "ads_csv")
    sinks.write_fanout(
        ads,
        [lambda d: d.write.mode("append").parquet(store), lambda d: sinks.export_csv(d, csv, AD_COLUMNS, mode="append")],
        scratch_path(spark, "ads_run"),
    )
    return spark.read.parquet(store).select(*AD_COLUMNS)
