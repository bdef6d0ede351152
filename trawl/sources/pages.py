"""The page table: from a raw fetch log to usable, current pages.

Design rule for scale: HTML is parsed where it is read and never shuffled
for bookkeeping.  Choosing "the latest usable capture of a URL" is done on
narrow columns (normalised URL, page_id, fetched_at) with partial
aggregation, which also tames the hot aggregator URL that holds a tenth of
all rows; extraction results are then joined back by page_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trawl.functions.urls import normalize_url, url_host, url_scheme
from trawl.operators.extract import spread
from trawl.operators.joins import join_small
from trawl.session import cut_lineage
from trawl.sources.rows import ADDRESS, FILE, rows_at, with_addresses, without_copies


def usable_condition(status: Column | None = None, html: Column | None = None) -> Column:
    """Status 200 and a non-empty body."""
    status = F.col("status") if status is None else status
    html = F.col("html") if html is None else html
    return (status == 200) & html.isNotNull() & (F.length(html) > 0)


def is_page_table(captures: DataFrame) -> bool:
    """Whether the captures are a table that :func:`build_page_table` wrote, known by its ``site`` column.

    Such a table is guaranteed to hold usable captures only, and each page_id once.
    """
    return "site" in captures.columns


def usable(captures: DataFrame) -> DataFrame:
    """Usable rows.  A page table holds no others, so no body is read to tell."""
    if is_page_table(captures):
        return captures
    return captures.where(usable_condition())


def usable_captures(captures: DataFrame) -> DataFrame:
    """Usable rows with their normalised URL and host, and their addresses if the captures have them.

    Repeated page_id rows are still present; callers drop them on their
    narrow results (the copies are identical).
    """
    return usable(captures).select(
        "page_id",
        "url",
        "fetched_at",
        "html",
        normalize_url(F.col("url")).alias("norm_url"),
        url_host(F.col("url")).alias("host"),
        *[c for c in ADDRESS if c in captures.columns],
    )


def with_sites(df: DataFrame, sites: DataFrame, host_col: str = "host") -> DataFrame:
    """Attach site, profile, label and key_prefix by exact host match."""
    directory = sites.select(
        F.col("host").alias("_site_host"), "site", "profile", "label", "key_prefix"
    ).dropDuplicates(["_site_host"])
    out = join_small(df, directory, F.col(host_col) == F.col("_site_host"), "left")
    return out.drop("_site_host")


def pages_of_profiles(spark: SparkSession, captures: DataFrame, sites: DataFrame, profiles) -> DataFrame:
    """Usable captures whose host maps to one of the given profiles.

    On a page table partitioned by ``site`` (see :func:`build_page_table`)
    the join with the site directory prunes folders at run time, so only those
    of the matching sites are read.  Rows are dealt to enough tasks here, at
    the scan: later joins then carry extraction results, not bodies.
    """
    profiles = [profiles] if isinstance(profiles, str) else list(profiles)
    captures = spread(captures)
    if "site" in captures.columns:
        wanted = sites.where(F.col("profile").isin(profiles)).select("site")
        captures = captures.join(wanted, "site", "left_semi")
    return with_sites(usable_captures(captures), sites).where(F.col("profile").isin(profiles))


def latest_pages(usable: DataFrame) -> DataFrame:
    """Latest usable capture per normalised URL, on narrow columns only.

    Returns norm_url, page_id, fetched_at and ``captures`` (distinct usable
    page_ids).  ``max_by`` is a partial aggregate, so a hot URL is reduced
    map-side before the shuffle.
    """
    narrow = usable.select("norm_url", "page_id", "fetched_at").dropDuplicates(["page_id"])
    return narrow.groupBy("norm_url").agg(
        F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("w"),
        F.count("*").alias("captures"),
    ).select("norm_url", "w.page_id", "w.fetched_at", "captures")


def page_snapshot(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """The current page table: latest usable capture per URL, with its site.

    The captures that stay are chosen, counted and given their sites on narrow
    columns; their bodies are then taken where they lie.
    """
    captures = with_addresses(captures)
    usable = usable_captures(captures)
    at = F.struct("page_id", "fetched_at", "host", *ADDRESS)
    best = usable.select("norm_url", "page_id", at.alias("at")).dropDuplicates(["page_id"]).groupBy("norm_url").agg(
        F.max_by("at", F.struct("at.fetched_at", "at.page_id")).alias("at"), F.count("*").alias("captures")
    )
    chosen = with_sites(best.select(F.col("norm_url").alias("url"), "at.*", "captures"), sites)
    return rows_at(captures.select("html", *ADDRESS), chosen).select(
        "url", "page_id", "fetched_at", "host", "site", "profile", "html", "captures"
    )


def validate_captures(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per distinct page_id with ``valid`` and the first failing reason.

    Reasons in order: bad_url (no http/https scheme or no host), status
    (not 200), no_body (null or empty html), unknown_host (not in sites).
    Quarantined rows keep all their values; ``site`` is the host's site
    code (null for unknown hosts).
    """
    known = sites.select(F.col("host").alias("_known"), "site").dropDuplicates(["_known"])
    rows = without_copies(with_addresses(captures).drop("site"), "page_id").withColumn("_host", url_host(F.col("url")))
    rows = join_small(rows, known, F.col("_host") == F.col("_known"), "left")
    scheme = url_scheme(F.col("url"))
    reason = (
        F.when(~F.coalesce(scheme.isin("http", "https"), F.lit(False)) | F.col("_host").isNull(), F.lit("bad_url"))
        .when(F.col("status") != 200, F.lit("status"))
        .when(F.col("html").isNull() | (F.length("html") == 0), F.lit("no_body"))
        .when(F.col("_known").isNull(), F.lit("unknown_host"))
    )
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_host", "_known")


def split_captures(validated: DataFrame, folder: str) -> tuple[str, str]:
    """Write valid captures and the rest, with reasons, as two tables in one pass.

    Returns their paths, ``<folder>/valid=true`` (the page table) and
    ``<folder>/valid=false`` (the quarantine).  Both are partitioned by site, so
    an extraction job for one site reads only that site's folder.  Rows are not
    shuffled by site (one site may hold most pages); each task sorts its rows
    to write one file per site at a time.  ``folder`` must not exist yet.
    """
    parts = ["valid", "site"]
    validated.sortWithinPartitions(*parts).write.mode("errorifexists").partitionBy(*parts).parquet(folder)
    written = validated.sparkSession.read.schema(validated.schema).parquet(folder)
    paths = []
    for valid in ("true", "false"):
        paths.append(f"{folder}/valid={valid}")
        if written.where(f"valid = {valid}").isEmpty():  # no row made this folder: leave an empty table there
            validated.limit(0).drop("valid").write.parquet(paths[-1])
    return paths[0], paths[1]


def build_page_table(spark: SparkSession, base, out_dir: str) -> dict:
    """Validate the capture log once and write the page table for later jobs.

    Valid captures (one row per page_id) and the quarantine of all others go to
    ``<out_dir>/captures`` (see :func:`split_captures`).  Returns table
    locations with ``captures`` pointing at the page table: passed to any job
    instead of a base folder, it makes each job read only its own sites' pages.
    """
    from trawl.sources import tables

    checked = validate_captures(tables.captures(spark, base), tables.sites(spark, base))
    pages_path, _ = split_captures(checked, f"{out_dir.rstrip('/')}/captures")
    if isinstance(base, str):
        return tables.locations(base, captures=pages_path)
    return {**base, "captures": pages_path}


def first_success(captures: DataFrame) -> DataFrame:
    """First status-200 fetch of every normalised URL, null where none succeeded.

    The success is the smallest (fetched_at, attempt, page_id) with status
    200.  attempts counts distinct page_ids, failures those not 200.
    """
    captures = with_addresses(captures)
    rows = captures.select(
        "page_id", normalize_url(F.col("url")).alias("nurl"), "status", "attempt", "fetched_at", *ADDRESS
    ).dropDuplicates(["page_id"])
    ok = F.col("status") == 200
    found = cut_lineage(rows.groupBy(F.col("nurl").alias("url")).agg(
        F.min_by(
            F.when(ok, F.struct("page_id", "attempt", "fetched_at", *ADDRESS)),
            F.when(ok, F.struct("fetched_at", "attempt", "page_id")),
        ).alias("s"),
        F.count("*").alias("attempts"),
        F.count(F.when(~ok, 1)).alias("failures"),
    ).select("url", "s.*", "attempts", "failures"))
    won = rows_at(captures.select("html", *ADDRESS), found.where(F.col(FILE).isNotNull()))
    lost = found.where(F.col(FILE).isNull()).withColumn("html", F.lit(None).cast("string"))
    columns = ["url", "page_id", "attempt", "fetched_at", "html", "attempts", "failures"]
    return won.select(columns).union(lost.select(columns))


def site_dispatch(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Extraction profile per usable capture; unknown hosts get handled = false."""
    rows = (
        usable(captures)
        .select("page_id", "url")
        .dropDuplicates(["page_id"])
        .withColumn("host", url_host(F.col("url")))
    )
    rows = with_sites(rows, sites)
    return rows.select("page_id", "host", "site", "profile", F.col("profile").isNotNull().alias("handled"))


def load_page_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Saved page files as a page table: one row per file, body decoded as UTF-8.

    A file named ``<digits>.<ext>`` keeps that number as its page_id (a
    crawler's own capture id); other files get a stable hash of the path,
    so reloads agree.  The URL is the file's path; fetched_at its
    modification time.  Files are read where they lie, one task per split.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    stem = F.regexp_extract(F.col("path"), r"/([0-9]+)\.[^/.]*$", 1)
    return files.select(
        F.coalesce(stem.try_cast("bigint"), F.xxhash64("path")).alias("page_id"),
        F.col("path").alias("url"),
        F.lit(200).alias("status"),
        F.col("modificationTime").alias("fetched_at"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
    )
