"""Reports across jobs: openings, combined vacancies, pay by profession, extraction coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T, Window

from trawl import profiles as P
from trawl.functions.text import strip_all
from trawl.functions.urls import normalize_url, record_key, vacancy_id_path_style, vacancy_id_slug_style
from trawl.operators.joins import first_per_key, last_per_key
from trawl.plans import mail, news, products, vacancies
from trawl.session import cut_lineage
from trawl.sources import tables
from trawl.sources.pages import pages_of_profiles, usable_captures, with_sites

SALARY = ["salary_min", "salary_max", "currency", "salary_kind"]
SPACE = r"(?U)\s+"  # white space of every kind

# fields whose presence is watched, by site code
WATCHED = {
    "jobs_a": ["title", "href", "salary_text", "employer"],
    "jobs_b": ["title", "href", "salary_text", "employer"],
    "news_a": ["title", "published"],
    "news_b": ["title", "published"],
    "news_agg": ["title", "link"],
    "shop": ["name", "price", "parameters", "image_urls"],
    "ads": ["name", "price"],
    "mail": ["sender", "subject"],
}


def _comparable(text: Column) -> Column:
    """Text without quotation marks, white space as single spaces, case ignored; null if nothing is left."""
    bare = F.regexp_replace(F.regexp_replace(text, '[«»„“”"]', ""), SPACE, " ")
    bare = F.lower(F.trim(bare))
    return F.when(bare != "", bare)


def openings(store: DataFrame) -> DataFrame:
    """One row per opening: stored vacancies whose title and employer both agree.

    A vacancy without a title or an employer is an opening by itself.
    """
    title, employer = _comparable(F.col("title")), _comparable(F.col("employer"))
    alone = F.when(title.isNull() | employer.isNull(), F.col("key"))
    same = [F.when(alone.isNull(), title).alias("_title"), F.when(alone.isNull(), employer).alias("_employer"), alone.alias("_alone")]
    groups = store.select("key", "title", "employer", "link", "site", *same).groupBy("_title", "_employer", "_alone")
    return groups.agg(
        F.min_by(F.struct(F.col("key").alias("first_key"), "title", "employer", "link"), "key").alias("first"),
        F.array_sort(F.collect_set("key")).alias("keys"),
        F.array_sort(F.collect_set("site")).alias("sites"),
    ).select("first.*", "keys", "sites")


def vacancy_openings(spark: SparkSession, base: str) -> DataFrame:
    """Openings of both boards, each listed once however often it is advertised."""
    return openings(vacancies.vacancy_full_store(spark, base))


def combine_vacancies(cards: DataFrame, details: DataFrame) -> DataFrame:
    """One record per key from listing cards and detail pages, with first and last sighting.

    The title is the detail page's unless blank.  The salary is the detail
    page's if that gives a bound or there is no card.  Everything else is the
    first card's where there is one.
    """
    seen = cards.select("key", "fetched_at").unionByName(details.select("key", "fetched_at"))
    seen = seen.groupBy("key").agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    listed = first_per_key(cards, "key", ["fetched_at", "page_id", "pos"], ["title", *SALARY, "employer", "link", "site"])
    shown = last_per_key(details, "key", ["fetched_at", "page_id"], ["title", *SALARY, "url", "site"])
    pack = lambda df, name: df.select("key", F.struct(*[c for c in df.columns if c != "key"]).alias(name))
    both = seen.join(pack(listed, "card"), "key", "left").join(pack(shown, "page"), "key", "left")
    use_page = F.col("page.salary_min").isNotNull() | F.col("page.salary_max").isNotNull() | F.col("card").isNull()
    page_title = F.when(F.regexp_replace("page.title", SPACE, "") != "", F.col("page.title"))
    return both.select(
        "key",
        F.coalesce(page_title, "card.title").alias("title"),
        *[F.when(use_page, F.col(f"page.{c}")).otherwise(F.col(f"card.{c}")).alias(c) for c in SALARY],
        "card.employer",
        F.when(F.col("card").isNotNull(), F.col("card.link")).otherwise(F.substring_index(normalize_url(F.col("page.url")), "?", 1)).alias("link"),
        F.coalesce("card.site", "page.site").alias("site"),
        F.when(F.col("page").isNull(), "listing").when(F.col("card").isNull(), "detail").otherwise("both").alias("source"),
        "first_seen",
        "last_seen",
    )


def vacancy_combined(spark: SparkSession, base: str) -> DataFrame:
    """Every vacancy of both boards once, from its cards and its detail pages."""
    pages = pages_of_profiles(spark, tables.captures(spark, base), tables.sites(spark, base), list(vacancies.BOARDS))
    cards = cut_lineage(vacancies.vacancy_records(vacancies.listing_cards(pages)).where("key IS NOT NULL"))
    prefixes = tables.sites(spark, base).where(F.col("profile").isin(*vacancies.BOARDS)).groupBy("site").agg(F.min("key_prefix").alias("key_prefix"))
    url = strip_all(F.col("url"))
    number = F.when(F.col("profile") == P.BOARD_A, vacancy_id_path_style(url)).otherwise(vacancy_id_slug_style(url))
    details = vacancies.detail_records(pages).join(prefixes, "site").withColumn("key", record_key(F.col("key_prefix"), number))
    return combine_vacancies(cards, cut_lineage(details.where("key IS NOT NULL")))


def pay_by_keyword(found: DataFrame) -> DataFrame:
    """Vacancies and pay per (keyword, site, currency), from keyed cards; each key counts once per keyword and site."""
    once = first_per_key(found, ["keyword", "site", "key"], ["fetched_at", "page_id", "pos"], ["salary_min", "salary_max", "currency"])
    pay = F.coalesce("salary_min", "salary_max")
    return once.groupBy("keyword", "site", "currency").agg(
        F.count("*").alias("vacancies"),
        F.count(pay).alias("paid"),
        F.min(pay).alias("pay_low"),
        F.median(pay).alias("pay_median"),
        F.max(pay).alias("pay_high"),
    )


def vacancy_pay_report(spark: SparkSession, base: str) -> DataFrame:
    """What each searched profession pays on each job board."""
    chains, parsed, _ = vacancies.listing_chain_pages(spark, base, max_pages=None, second_next_on_b=True)
    keyword = F.lower(strip_all(F.col("keyword")))
    seeds = tables.seeds(spark, base).where(F.col("site").isin("jobs_a", "jobs_b") & (keyword != ""))
    seeds = seeds.select(keyword.alias("keyword"), F.col("site").alias("seed_site"), F.col("url").alias("seed_url")).distinct()
    searched = chains.join(seeds, "seed_url").select("keyword", "seed_site", "page_id").distinct()
    cards = vacancies.vacancy_records(vacancies.cards_of(parsed)).where("key IS NOT NULL").drop("site")
    return pay_by_keyword(searched.withColumnRenamed("seed_site", "site").join(cards, "page_id"))


def _filled(frame: DataFrame, column: str) -> Column:
    """Neither null, nor blank text, nor an empty map or list."""
    c, kind = F.col(column), frame.schema[column].dataType
    if isinstance(kind, T.StringType):
        return F.coalesce(F.regexp_replace(c, SPACE, "") != "", F.lit(False))
    if isinstance(kind, (T.ArrayType, T.MapType)):
        return F.coalesce(F.size(c) > 0, F.lit(False))
    return c.isNotNull()


def coverage(pages: DataFrame, records: list[tuple[DataFrame, list[str]]], watched: dict[str, list[str]]) -> DataFrame:
    """Weekly share of records that have each watched field.

    ``pages`` has (page_id, site, week); ``records`` pairs frames that have a
    page_id with their fields.  Weeks with pages but no record are listed too.
    """
    marks = None
    for frame, fields in records:
        own = frame.select("page_id", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), _filled(frame, f).cast("long").alias("has")) for f in fields])))
        marks = own if marks is None else marks.unionByName(own)
    counts = marks.join(pages, "page_id").groupBy("site", "week", "field").agg(F.count("*").alias("records"), F.sum("has").alias("filled"))
    fields = F.create_map(*[x for site, names in watched.items() for x in (F.lit(site), F.array(*map(F.lit, names)))])
    weeks = pages.select("site", "week").distinct().select("site", "week", F.explode(fields[F.col("site")]).alias("field"))
    shares = weeks.join(counts, ["site", "week", "field"], "left").fillna(0, ["records", "filled"])
    shares = shares.withColumn("share", F.when(F.col("records") > 0, F.col("filled") / F.col("records")))
    before = Window.partitionBy("site", "field").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    return shares.withColumn("previous_share", F.last("share", ignorenulls=True).over(before))


def extraction_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of records with each field per site and week, to notice a site's layout change."""
    week = F.to_date(F.date_trunc("week", "fetched_at"))
    usable = usable_captures(tables.captures(spark, base)).select("page_id", "host", week.alias("week")).dropDuplicates(["page_id"])
    pages = cut_lineage(with_sites(usable, tables.sites(spark, base)).where(F.col("site").isNotNull()).select("page_id", "site", "week"))
    records = [
        (vacancies.vacancy_cards(spark, base), WATCHED["jobs_a"]),
        (news.news_articles(spark, base), WATCHED["news_a"]),
        (news.news_cards(spark, base), WATCHED["news_agg"]),
        (products.product_records_job(spark, base), WATCHED["shop"]),
        (products.ad_records(products.ad_pages(spark, base)), WATCHED["ads"]),
        (mail.mail_messages(spark, base), WATCHED["mail"]),
    ]
    return coverage(pages, records, WATCHED).select("site", "week", "field", "records", "filled", "share", "previous_share")
