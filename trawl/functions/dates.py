"""Date functions.  Every relative date takes an explicit ``as_of`` day."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Russian month names in the genitive case, January to December.
GENITIVE_MONTHS = [
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
]
TODAY_WORD = "Сегодня"  # "Today", as mail lists print it
YESTERDAY_WORD = "Вчера"  # "Yesterday"
YESTERDAY_LOWER = "вчера"  # as news cards print it


def iso_date(text: Column) -> Column:
    """Date of the first YYYY-MM-DD in the text, read literally (no zone shift).

    No match, or an impossible date such as 2024-02-30, gives null.
    """
    return F.try_to_date(F.regexp_extract(text, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def relative_date(text: Column, as_of: Column) -> Column:
    """Yesterday when the text contains lower-case 'вчера', otherwise as_of."""
    return F.when(text.contains(YESTERDAY_LOWER), F.date_sub(as_of, 1)).otherwise(as_of)


def day_month(d: Column) -> Column:
    """'<day> <genitive month>' with an unpadded day and no year."""
    months = F.array(*[F.lit(m) for m in GENITIVE_MONTHS])
    return F.concat(F.dayofmonth(d).cast("string"), F.lit(" "), F.element_at(months, F.month(d)))


def expand_day_words(text: Column, as_of: Column) -> Column:
    """Replace 'Сегодня' (else 'Вчера') by the day and month it stands for."""
    return (
        F.when(text.contains(TODAY_WORD), F.replace(text, F.lit(TODAY_WORD), day_month(as_of)))
        .when(text.contains(YESTERDAY_WORD), F.replace(text, F.lit(YESTERDAY_WORD), day_month(F.date_sub(as_of, 1))))
        .otherwise(text)
    )


def ingested_at(as_of: Column) -> Column:
    """Insert time of a store row: the run's as_of instant, to the minute."""
    return F.date_trunc("minute", as_of)


def as_of_timestamp(value: str) -> Column:
    return F.to_timestamp(F.lit(value))
