"""CSV exports, saved API answers, repeated merges and damaged stores."""

import csv
import glob
import json
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from trawl.functions.salary import parse_salary_words
from trawl.functions.urls import form_encode
from trawl.plans import api, vacancies
from trawl.streaming.stores import all_inserted, current_snapshot, insert_new_sink


def test_json_shapes():
    cases = {"[]": "array", "[] x": None, '{"a":1,"a":2}': "object", '{"error":{}}': "error", '{"response":[]}': "response", '{"response":1}': "object", " 3 \n": "scalar", "NaN": None, '{"a":': None, "": None, "1" * 5000: "scalar"}
    assert {body: api.json_shape(body) for body in cases} == cases
    assert api.json_shape(None) is None


def test_archive_keeps_answers_whole(spark, scratch):
    bodies = ['{"b":1,"a":{"x":"\\u00e9"}}', '[\n {"id": 1.50}\n]', '"я \\n"', None]
    df = spark.createDataFrame([(i, "e", 500, b) for i, b in enumerate(bodies)], "response_id long, endpoint string, status int, body string")
    df = df.withColumn("requested_at", F.to_timestamp(F.lit("2024-01-02 03:04:05.678901")))
    path = scratch("archive")
    for _ in range(2):  # saving again replaces the archive
        back = api.archive_responses(df, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.select(*back.columns).collect()))


def test_a_damaged_store_is_not_an_empty_one(spark, scratch):
    path = scratch("store")
    with pytest.raises(ValueError):
        all_inserted(spark, path)
    insert_new_sink(path, lambda b: b, "key", ["n"], ["key", "n"])(spark.createDataFrame([("k", 1)], "key string, n int"), 0)
    assert all_inserted(spark, path).count() == 1
    shutil.copytree(f"{path}/log".removeprefix("file:"), f"{(gone := scratch('gone'))}/log".removeprefix("file:"))  # a store without its data
    path = scratch("listings")
    incoming = spark.createDataFrame([("k", "site", 1, 1, 1)], "key string, site string, fetched_at int, page_id int, pos int")
    assert vacancies.ingest_listings(incoming, path).count() == 1
    assert vacancies.ingest_listings(incoming, path).count() == 1
    os.makedirs(broken := scratch("broken"))
    for read in (lambda: all_inserted(spark, gone), lambda: current_snapshot(spark, gone).count(), lambda: vacancies.ingest_listings(incoming, broken)):
        with pytest.raises(AnalysisException):
            read()


def test_form_encoding(spark):
    assert spark.range(1).select(form_encode(F.lit("a*b~c d-é"))).first()[0] == "a%2Ab~c+d-%C3%A9"


def test_salary_words_split_on_single_spaces(spark):
    df = spark.createDataFrame([("от  5 руб.",), ("По договорённости",)], "t string").coalesce(1)
    assert [tuple(r[0]) for r in df.select(parse_salary_words(F.col("t"))).collect()] == [(None, None, "руб.", "from"), (None, None, "договорённости", "exact")]
