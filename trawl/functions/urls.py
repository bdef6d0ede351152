"""URL functions as Column expressions: normalising, hosts, ids, keys, seeds.

Hosts are read with a regular expression rather than ``parse_url``: the
latter rejects URLs that browsers accept (spaces, stray characters) and
keeps the host's case.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from trawl.functions.text import strip_all

# scheme://[userinfo@]host[:port]rest
_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$"
_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def normalize_url(c: Column) -> Column:
    """Trim white space; lower-case scheme and host; keep the rest as is."""
    t = strip_all(c)
    return F.when(
        t.rlike(_AUTHORITY),
        F.concat(
            F.lower(F.regexp_extract(t, _AUTHORITY, 1)),
            F.lower(F.regexp_extract(t, _AUTHORITY, 2)),
            F.regexp_extract(t, _AUTHORITY, 3),
        ),
    ).otherwise(t)


def drop_fragment(c: Column) -> Column:
    return F.regexp_replace(c, "#.*$", "")


def url_scheme(c: Column) -> Column:
    s = F.regexp_extract(strip_all(c), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    return F.when(s != "", F.lower(s))


def url_host(c: Column) -> Column:
    """Lower-case host of a (trimmed) absolute URL; null when there is none."""
    h = F.regexp_extract(strip_all(c), _HOST, 1)
    return F.when(h != "", F.lower(h))


def url_path(c: Column) -> Column:
    """Path of an absolute URL ('' when absent), without query or fragment."""
    return F.regexp_extract(strip_all(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def url_query(c: Column) -> Column:
    """Query string without '?', null when the URL has none."""
    t = strip_all(c)
    return F.when(t.rlike(r"^[^#]*\?"), F.regexp_extract(t, r"^[^?#]*\?([^#]*)", 1))


def host_in_domain(host: Column, domain: Column) -> Column:
    """True when host is the domain or one of its subdomains (case-blind)."""
    h, d = F.lower(host), F.lower(domain)
    return (h == d) | h.endswith(F.concat(F.lit("."), d))


def vacancy_id_path_style(href: Column) -> Column:
    """Board a: fifth '/'-separated part ('https:' is the first), cut before '?'."""
    return F.substring_index(F.split_part(href, F.lit("/"), F.lit(5)), "?", 1).try_cast("bigint")


def vacancy_id_slug_style(href: Column) -> Column:
    """Board b: text after the last '-', with any query and '.html' removed."""
    no_query = F.substring_index(href, "?", 1)
    return F.substring_index(F.replace(no_query, F.lit(".html"), F.lit("")), "-", -1).try_cast("bigint")


def product_id(url: Column) -> Column:
    """Text after the last '-' of the URL path with slashes removed; zeros kept."""
    return F.substring_index(F.replace(url_path(url), F.lit("/"), F.lit("")), "-", -1)


def record_key(prefix: Column, record_id: Column) -> Column:
    """Site prefix + id, so equal ids on two sites never collide; null id gives null."""
    return F.when(record_id.isNotNull(), F.concat(prefix, record_id.cast("string")))


def url_from_id(host: Column, record_id: Column, path: str = "/vacancy/") -> Column:
    return F.concat(F.lit("https://"), host, F.lit(path), record_id.cast("string"))


# Query parameters that only track where a click came from.
TRACKING_PARAMS = ("from", "query")


def canonical_url(url: Column, drop_params=TRACKING_PARAMS) -> Column:
    """Remove the named query parameters, keep the others in order.

    The '?' goes when no parameter remains; a fragment is kept.
    """
    base = F.regexp_extract(url, r"^([^?#]*)", 1)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    frag = F.regexp_extract(url, r"(#.*)$", 1)
    names = F.array(*[F.lit(p) for p in drop_params])
    kept = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~F.array_contains(names, F.substring_index(p, "=", 1))
    )
    return F.concat(
        base,
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")),
        frag,
    )


# Search start URL templates per site code: prefix + form-encoded keyword + suffix.
SEED_TEMPLATES = {
    "jobs_a": ("https://rabota-sever.example/search/vacancy?text=", "&area=2"),
    "jobs_b": ("https://trud-yug.example/vacancy/search/?keywords=", ""),
    "shop": ("https://stroy-dom.example/search/?q=", ""),
    "ads": ("https://doska-obyavleniy.example/sankt-peterburg?q=", ""),
}


def form_encode(c: Column) -> Column:
    """Form encoding in UTF-8: space as '+', all but letters, digits and ``-._~`` as %XX."""
    return F.replace(F.replace(F.url_encode(c), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def seed_url(site: Column, keyword: Column, templates=None) -> Column:
    """Start URL for a site and keyword; null for sites without a template."""
    templates = templates or SEED_TEMPLATES
    out = F.lit(None).cast("string")
    q = form_encode(keyword)
    for code, (prefix, suffix) in templates.items():
        out = F.when(site == code, F.concat(F.lit(prefix), q, F.lit(suffix))).otherwise(out)
    return out


def join_url(base: str | None, href: str | None) -> str | None:
    """RFC 3986 resolution of ``href`` against ``base`` (trimmed); None if it fails."""
    if href is None:
        return None
    try:
        return urljoin((base or "").strip(), href)
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def _resolve_batch(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([join_url(b, h) for b, h in zip(base, href)], dtype=object)


def resolve_url(base: Column, href: Column) -> Column:
    """Absolute URL of a relative link, Arrow-batched (Spark has no built-in).

    Extraction resolves links inside its own UDF pass; use this for links
    that are already columns.
    """
    from trawl.session import ship_package

    ship_package()
    return _resolve_batch(base, href)


AGGREGATED_SEPARATOR = " / "


def source_label(url_or_host: Column, origin: Column | None = None, is_host: bool = False) -> Column:
    """Full host name of a page, or 'host / origin' for aggregated items with an origin."""
    host = url_or_host if is_host else url_host(url_or_host)
    if origin is None:
        return host
    return F.when(origin.isNotNull(), F.concat(host, F.lit(AGGREGATED_SEPARATOR), origin)).otherwise(host)
