"""Input tables of captured web data, read with explicit schemas.

Each table lives at ``<base>/<name>.parquet`` unless a mapping of table
names to locations is given instead of a base folder.  Declaring the schema keeps
reads independent of file footers and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # page fetch log: one row per attempt; equal page_id rows are copies
    "captures": "page_id bigint, url string, attempt int, status int, fetched_at timestamp, html string",
    # image download log
    "media_fetches": "url string, status int, fetched_at timestamp, content binary",
    # saved API calls
    "api_responses": "response_id bigint, endpoint string, status int, requested_at timestamp, body string",
    # links visible after each scroll step of a browsing session
    "scroll_snapshots": "session_id bigint, step int, taken_at timestamp, links array<string>, list_kind string",
    # search start points
    "seed_urls": "site string, keyword string, url string",
    # site directory: host -> site code, extraction profile, label, key prefix
    "sites": "host string, site string, profile string, label string, key_prefix string",
}


def table_path(base, name: str) -> str:
    """Location of a table: ``<base>/<name>.parquet``, or ``base[name]`` when
    ``base`` maps table names to locations (see :func:`locations`)."""
    if isinstance(base, Mapping):
        return base[name]
    return f"{base.rstrip('/')}/{name}.parquet"


def locations(base: str, **overrides: str) -> dict:
    """Table name -> location under ``base``, with some tables read elsewhere.

    Every job accepts the result in place of a base folder, e.g. to read
    captures from a site-partitioned page table.
    """
    out = {name: table_path(base, name) for name in SCHEMAS}
    out.update(overrides)
    return out


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def captures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "captures")


def sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sites")


def seeds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "seed_urls")


def media_fetches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "media_fetches")


def api_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scroll_snapshots")
