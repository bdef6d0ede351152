"""Salary parsing: every branch of the listing, word and fragment formats."""

import pytest
from pyspark.sql import functions as F

from trawl.functions.salary import parse_salary, parse_salary_fragments, parse_salary_words

NB, NNB = "\u00a0", "\u202f"  # no-break space, narrow no-break space


def _listing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_salary(F.col("t")).alias("s")).orderBy("i").collect()
    return [tuple(r.s) for r in rows]


def test_listing_rules(spark):
    got = _listing(spark, [
        None,
        "По договорённости",
        f"100{NNB}000 – 150{NNB}000 руб.",
        f"100{NB}000 — 150{NB}000 руб.",
        f"от 80{NB}000 руб.",
        f"до 120{NNB}000 руб.",
        f"90{NNB}000 руб.",
        f"от 50{NB}000 до 70{NB}000 руб.",
        f"70{NB}000 руб./месяц",
        "от руб.",
        "USD",
    ])
    assert got == [
        (None, None, None, "missing"),
        (None, None, None, "negotiable"),
        (100000, 150000, "руб.", "range"),
        (100000, 150000, "руб.", "range"),
        (80000, None, "руб.", "from"),
        (None, 120000, "руб.", "to"),
        (90000, 90000, "руб.", "exact"),
        (50000, None, "руб.", "from"),  # 'от N до M' keeps N only
        (70000, 70000, "месяц", "exact"),  # the last letter run is read as the currency
        (None, None, None, "unparsed"),
        (None, None, None, "unparsed"),
    ]


def test_negotiable_is_checked_before_to(spark):
    # 'договорённости' contains 'до'; the phrase must win
    assert _listing(spark, ["По договорённости"])[0][3] == "negotiable"


@pytest.mark.parametrize(
    "text, want",
    [
        ("з/п не указана", (None, None, None, "missing")),
        (f"от 100{NB}000 до 150{NB}000 руб.", (100000, 150000, "руб.", "range")),
        (f"от 100{NB}000 руб.", (100000, None, "руб.", "from")),
        (f"до 90{NB}000 USD", (None, 90000, "USD", "to")),
        (f"75{NB}000 руб.", (75000, 75000, "руб.", "exact")),
    ],
)
def test_detail_words(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert tuple(df.select(parse_salary_words(F.col("t")).alias("s")).first().s) == want


@pytest.mark.parametrize(
    "parts, want",
    [
        (["По договорённости"], (None, None, None, "negotiable")),
        (["от", " ", f"60{NB}000{NB}руб."], (60000, None, "руб.", "from")),
        (["до", " ", f"90{NB}000{NB}руб."], (None, 90000, "руб.", "to")),
        ([f"50{NB}000", f"70{NB}000", "руб."], (50000, 70000, "руб.", "range")),
        ([f"50{NB}000", "руб."], (50000, 50000, "руб.", "exact")),
        ([], (None, None, None, "missing")),
    ],
)
def test_detail_fragments(spark, parts, want):
    df = spark.createDataFrame([(parts,)], "p array<string>")
    assert tuple(df.select(parse_salary_fragments(F.col("p")).alias("s")).first().s) == want
