"""Downloads, descriptors, storage paths, API response checks and capture validation."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from trawl.operators.loading import Loader, load_fields, run_stages
from trawl.plans.api import classify
from trawl.sources.pages import validate_captures

T0 = dt.datetime(2024, 1, 1)


def _md5(b):
    return hashlib.md5(b).hexdigest()


def test_api_classify(spark):
    rows = [
        (1, "https://api.example/users/ann/repos", 200, '[{"name": "a"}, {"name": null}]'),
        (2, "https://api.example/users/ann/repos", 503, None),
        (3, "https://api.example/users/ann/repos", 200, ""),
        (4, "https://api.example/users/ann/repos", 200, '[{"name": "a"'),
        (5, "https://api.example/method/users.get?user_ids=1", 200, '{"error": {"error_code": 5}}'),
        (6, "https://api.example/method/users.get?user_ids=1", 200, '{"response": [{"id": 1}]}'),
        (7, "https://api.example/method/users.get?user_ids=1", 200, '[{"id": 1}]'),
        (8, "https://api.example/users/bo/repos", 200, '{"message": "x"}'),
    ]
    df = spark.createDataFrame([(i, e, s, T0, b) for i, e, s, b in rows],
                               "response_id bigint, endpoint string, status int, requested_at timestamp, body string")
    got = {r.response_id: r.reason for r in classify(df).collect()}
    assert got == {1: None, 2: "status", 3: "no_body", 4: "malformed", 5: "api_error", 6: None,
                   7: "unexpected_shape", 8: "unexpected_shape"}


def test_validate_captures(spark):
    sites = spark.createDataFrame([("jobs.example", "jobs_a", "p", None, None)],
                                  "host string, site string, profile string, label string, key_prefix string")
    caps = spark.createDataFrame(
        [
            (1, "https://jobs.example/a", 1, 200, T0, "<html>"),
            (1, "https://jobs.example/a", 1, 200, T0, "<html>"),  # a repeated row
            (2, "ftp://jobs.example/a", 1, 200, T0, "<html>"),
            (3, " HTTPS://JOBS.example/b ", 1, 429, T0, None),
            (4, "https://jobs.example/c", 2, 200, T0, ""),
            (5, "https://elsewhere.example/", 1, 200, T0, "<p>"),
            (6, "https:///nohost", 1, 200, T0, "<p>"),
        ],
        "page_id bigint, url string, attempt int, status int, fetched_at timestamp, html string",
    )
    got = {r.page_id: (r.valid, r.reason) for r in validate_captures(caps, sites).collect()}
    assert got == {1: (True, None), 2: (False, "bad_url"), 3: (False, "status"), 4: (False, "no_body"),
                   5: (False, "unknown_host"), 6: (False, "bad_url")}


def test_field_loaders_and_stages(spark):
    df = spark.createDataFrame([(1, [" ", " A ", "B"], ["x", None])], "id int, names array<string>, v array<string>")
    strip = F.trim
    def empty_to_null(c):
        return F.when(c != "", c)

    out = load_fields(df, {
        "first": Loader("names", (strip, empty_to_null), first=True),
        "all": Loader("names", (strip,)),
        "vals": Loader("v"),
    }, keep=["id"]).first()
    assert (out.first, out.all, out.vals) == ("A", ["", "A", "B"], ["x"])
    order = []
    staged = run_stages(df, [(300, lambda d: (order.append(300), d)[1]), (200, lambda d: (order.append(200), d)[1])])
    assert order == [200, 300] and staged.count() == 1
