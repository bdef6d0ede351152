"""Typed values from extracted text: numbers, prices, attribute maps, defaults."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from trawl.functions.text import strip_all

# A plain decimal number: optional sign, digits, optional fraction and exponent.
# Guarding the cast keeps '1d', 'nan', 'inf' and '1,5' as text only.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A price: digits with an optional '.' and up to two decimals.
PRICE = r"^[0-9]+(\.[0-9]{0,2})?$"

ATTR_VALUE = "struct<text:string,num:double>"
PRICE_TYPE = "decimal(18,2)"


def number_or_text(text: Column) -> Column:
    """struct(text, num): num is the text as a double when it is a plain number."""
    return F.struct(
        text.alias("text"),
        F.when(text.rlike(NUMBER), text.try_cast("double")).alias("num"),
    )


def parse_price(raw: Column) -> Column:
    """Price text with all white space removed, as decimal(18,2); else null."""
    t = F.regexp_replace(raw, r"(?U)\s", "")
    return F.when(t.rlike(PRICE), t.try_cast(PRICE_TYPE))


def zip_attributes(names: Column, values: Column) -> Column:
    """Pair names with values by position into map<name, struct(text, num)>.

    Names and values are stripped.  A missing value gives a null entry,
    surplus values are ignored, and a repeated name keeps its last pair.
    """
    names = F.transform(names, strip_all)
    values = F.transform(values, strip_all)
    pairs = F.transform(names, lambda n, i: F.struct(n.alias("k"), i.alias("i")))
    last_only = F.filter(
        pairs,
        lambda p: p["k"].isNotNull()
        & ~F.array_contains(F.slice(names, p["i"] + 2, F.greatest(F.size(names), F.lit(1))), p["k"]),
    )
    entries = F.transform(
        last_only,
        lambda p: F.struct(
            p["k"].alias("key"),
            F.when(
                F.get(values, p["i"]).isNotNull(), number_or_text(F.get(values, p["i"]))
            ).alias("value"),
        ),
    )
    return F.coalesce(
        F.map_from_entries(entries), F.create_map().cast(f"map<string,{ATTR_VALUE}>")
    ).cast(f"map<string,{ATTR_VALUE}>")


def with_default(text: Column, default: str, empty_is_missing: bool) -> Column:
    """Placeholder for a missing value; also for an empty one if asked."""
    if empty_is_missing:
        return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))
    return F.coalesce(text, F.lit(default))


def format_sender(name: Column, email: Column) -> Column:
    """'name <email>', or whichever is present alone, null if both are null."""
    return (
        F.when(name.isNotNull() & email.isNotNull(), F.concat(name, F.lit(" <"), email, F.lit(">")))
        .when(name.isNotNull(), name)
        .otherwise(email)
    )
