"""Saved API responses: validation, repository lists and user profiles.

Whether a body is valid JSON, and of what shape, is told by ``json_shape``;
records are read with ``from_json`` and an explicit schema.  Malformed bodies
become nulls instead of failed tasks.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from trawl.functions.urls import url_path
from trawl.session import scratch_path, ship_package
from trawl.sources import tables
from trawl.plans import sql_text

# Results stated in SQL over the raw tables (DuckDB dialect).
API_RESPONSE_VALIDATION_SQL = sql_text("api_response_validation")
API_REPOSITORY_NAMES_SQL = sql_text("api_repository_names")
API_PROFILES_SQL = sql_text("api_profiles")

REPO_SCHEMA = "array<struct<name:string>>"
PROFILE = "struct<first_name:string,id:bigint,last_name:string,can_access_closed:boolean,is_closed:boolean,bdate:string>"
PROFILE_ENVELOPE = f"struct<response:array<{PROFILE}>>"


def json_shape(body: str | None) -> str | None:
    """What a response body holds, null if it is not one valid JSON value.

    'array', 'scalar', or for an object 'error' (has that key), 'response'
    (has a list under that key) or 'object'.  Repeated keys are valid.
    """
    try:
        value = json.loads(body or "", parse_constant=_refuse, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if isinstance(value, dict):
        return "error" if "error" in value else "response" if isinstance(value.get("response"), list) else "object"
    return "array" if isinstance(value, list) else "scalar"


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


@F.pandas_udf(T.StringType())
def _shapes(bodies: pd.Series) -> pd.Series:
    return bodies.map(json_shape)


def _shape(body: Column) -> Column:
    """``json_shape`` of each body; Spark's own checks accept text after the value and refuse repeated keys."""
    ship_package()
    return _shapes(body)


def classify(responses: DataFrame) -> DataFrame:
    """Each response with ``valid`` and the first failing reason.

    status (not 200), no_body (null or empty), malformed (not JSON),
    api_error (object with 'error'), unexpected_shape (repos endpoints must
    return an array, users.get endpoints an object with a 'response' array).
    """
    path = url_path(F.col("endpoint"))
    responses = responses.withColumn("shape", _shape(F.col("body")))
    shape = F.col("shape")
    is_repos = path.endswith("/repos")
    is_users = path.endswith("/users.get")
    shape_ok = (is_repos & (shape == "array")) | (is_users & (shape == "response"))
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("body").isNull() | (F.length("body") == 0), F.lit("no_body"))
        .when(shape.isNull(), F.lit("malformed"))
        .when(shape == "error", F.lit("api_error"))
        .when(~shape_ok, F.lit("unexpected_shape"))
    )
    return responses.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("shape")


def api_response_validation(spark: SparkSession, base: str) -> DataFrame:
    """Usable or quarantined, with a reason; the two parts are written apart."""
    checked = classify(tables.api_responses(spark, base))
    good, bad = scratch_path(spark, "api_valid"), scratch_path(spark, "api_quarantine")
    checked.where("valid").write.parquet(good)
    checked.where("NOT valid").write.parquet(bad)
    both = spark.read.parquet(good).unionByName(spark.read.parquet(bad))
    return both.select("response_id", "endpoint", "valid", "reason")


def repository_names(responses: DataFrame) -> DataFrame:
    """One row per repository element of successful '/repos' responses."""
    path = url_path(F.col("endpoint"))
    rows = responses.where((F.col("status") == 200) & path.endswith("/repos") & (_shape(F.col("body")) == "array"))
    parsed = rows.select(
        "response_id",
        F.regexp_extract(path, r"/([^/]*)/repos$", 1).alias("user"),
        F.from_json("body", REPO_SCHEMA).alias("repos"),
    )
    return parsed.select("response_id", "user", F.posexplode("repos").alias("p", "r")).select(
        "response_id", (F.col("p") + 1).cast("int").alias("pos"), "user", F.col("r.name").alias("name")
    )


def api_repositories_dump(spark: SparkSession, base: str) -> DataFrame:
    """Repository names saved as JSON and read back with an explicit schema."""
    rows = repository_names(tables.api_responses(spark, base))
    path = scratch_path(spark, "api_repos_json")
    rows.write.mode("overwrite").json(path)
    return spark.read.schema("response_id bigint, pos int, user string, name string").json(path)


ARCHIVE_SCHEMA = "response_id bigint, endpoint string, status int, requested_at timestamp, body string"
ARCHIVE_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_responses(responses: DataFrame, path: str) -> DataFrame:
    """Save whole answers as JSON files, replacing the archive at ``path``, and read them back.

    The body is kept as text, so every character of it survives: unknown
    fields, key order, white space and escapes.
    """
    columns = ["response_id", "endpoint", "status", "requested_at", "body"]
    responses.select(*columns).write.mode("overwrite").options(**ARCHIVE_TIMES).json(path)
    return responses.sparkSession.read.schema(ARCHIVE_SCHEMA).options(**ARCHIVE_TIMES).json(path)


def api_response_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every answer that is valid JSON, whatever its status, saved whole and read back."""
    responses = tables.api_responses(spark, base)
    return archive_responses(responses.where(_shape(F.col("body")).isNotNull()), scratch_path(spark, "api_archive"))


def api_profiles_dump(spark: SparkSession, base: str) -> DataFrame:
    """User profiles flattened from the 'response' envelopes of archived answers."""
    responses = tables.api_responses(spark, base)
    ok = (F.col("status") == 200) & url_path(F.col("endpoint")).endswith("/users.get") & (_shape(F.col("body")) == "response")
    saved = archive_responses(responses.where(ok), scratch_path(spark, "api_profiles"))
    return saved.select("response_id", F.posexplode(F.from_json("body", PROFILE_ENVELOPE)["response"]).alias("p", "r")).select(
        "response_id", (F.col("p") + 1).cast("int").alias("pos"),
        "r.id", "r.first_name", "r.last_name", "r.can_access_closed", "r.is_closed", "r.bdate",
    )
