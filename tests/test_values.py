"""Typed values: numbers, prices, attribute maps, placeholders, senders."""

from decimal import Decimal

from pyspark.sql import functions as F

from trawl.functions.text import clean_text, strip_all
from trawl.functions.values import format_sender, number_or_text, parse_price, with_default, zip_attributes


def test_number_or_text(spark):
    vals = ["1.5", "-2", "3e2", "1,5", "1d", "nan", "inf", "1_0", " 7"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: r.n.num for r in df.select("v", number_or_text(F.col("v")).alias("n")).collect()}
    assert got == {"1.5": 1.5, "-2": -2.0, "3e2": 300.0, "1,5": None, "1d": None, "nan": None,
                   "inf": None, "1_0": None, " 7": None}


def test_parse_price(spark):
    vals = ["1 299", "1 299.50", "12 000", "12.345", "abc", None, "", "99."]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v string")
    got = [r.p for r in df.select("i", parse_price(F.col("v")).alias("p")).orderBy("i").collect()]
    assert got == [Decimal("1299.00"), Decimal("1299.50"), Decimal("12000.00"), None, None, None, None,
                   Decimal("99.00")]


def test_zip_attributes(spark):
    df = spark.createDataFrame(
        [
            (1, [" Цвет ", "Вес", "Цвет"], ["красный", "1.5", "синий\n"]),  # repeated name: last wins
            (2, ["a", "b", "c"], ["1"]),  # fewer values than names
            (3, ["a"], ["x", "y"]),  # surplus values ignored
            (4, [], []),
        ],
        "i int, n array<string>, v array<string>",
    )
    rows = {r.i: r.m for r in df.select("i", zip_attributes(F.col("n"), F.col("v")).alias("m")).collect()}
    assert {k: tuple(v) for k, v in rows[1].items()} == {"Цвет": ("синий", None), "Вес": ("1.5", 1.5)}
    assert {k: (tuple(v) if v else None) for k, v in rows[2].items()} == {"a": ("1", 1.0), "b": None, "c": None}
    assert {k: tuple(v) for k, v in rows[3].items()} == {"a": ("x", None)}
    assert rows[4] == {}


def test_placeholders_and_sender(spark):
    df = spark.createDataFrame(
        [(None, None, "Ann", "a@x.example"), ("", "", None, "b@x.example"), ("t", "s", "Bo", None), (None, None, None, None)],
        "body string, sig string, name string, email string",
    )
    rows = df.select(
        with_default(F.col("body"), "NONE", True).alias("b"),
        with_default(F.col("sig"), "NOSIG", False).alias("s"),
        format_sender(F.col("name"), F.col("email")).alias("f"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("NONE", "NOSIG", "Ann <a@x.example>"),
        ("NONE", "", "b@x.example"),
        ("t", "s", "Bo"),
        ("NONE", "NOSIG", None),
    ]


def test_text_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([("  Инженер данных \n",), (None,)], "t string")
    rows = df.select(clean_text(F.col("t")).alias("c"), clean_text(clean_text(F.col("t"))).alias("cc"),
                     strip_all(F.col("t")).alias("s")).collect()
    assert rows[0].c == "Инженер данных" and rows[0].cc == rows[0].c
    assert rows[0].s == "Инженер данных"
    assert rows[1].c is None
