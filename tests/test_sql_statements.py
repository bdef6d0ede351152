"""Jobs whose result plain SQL can state: Spark output equals the DuckDB statement."""

import datetime as dt
import math
import os

import duckdb
import pytest

from trawl.plans import api, mail, pages, products

TABLES = ["captures", "sites", "media_fetches", "scroll_snapshots", "api_responses", "seed_urls"]

CASES = [
    (pages.capture_validation, pages.CAPTURE_VALIDATION_SQL),
    (pages.capture_first_success, pages.CAPTURE_FIRST_SUCCESS_SQL),
    (pages.site_dispatch, pages.SITE_DISPATCH_SQL),
    (pages.page_snapshot, pages.PAGE_SNAPSHOT_SQL),
    (pages.seed_url_build, pages.SEED_URL_BUILD_SQL),
    (products.media_downloads, products.MEDIA_DOWNLOADS_SQL),
    (products.media_paths, products.MEDIA_PATHS_SQL),
    (products.media_store, products.MEDIA_STORE_SQL),
    (mail.scroll_window_links, mail.SCROLL_WINDOW_LINKS_SQL),
    (mail.scroll_final_links, mail.SCROLL_FINAL_LINKS_SQL),
    (api.api_response_validation, api.API_RESPONSE_VALIDATION_SQL),
    (api.api_repositories_dump, api.API_REPOSITORY_NAMES_SQL),
    (api.api_profiles_dump, api.API_PROFILES_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, base).collect())
    assert got == want
