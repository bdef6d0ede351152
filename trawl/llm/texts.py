"""Helpers shared by the text operators: per-text Arrow functions and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trawl.session import ship_package


def per_text(make: Callable[[], Callable[[str], object]], returns: str, arrow: pa.DataType) -> Callable[[Column], Column]:
    """A column function that computes one value per text, a null text counting as empty.

    ``make`` runs once per task and returns the function of one text, so a
    task sets up its tables once.  Texts are taken from the Arrow batch one
    at a time: only one decoded text is held besides the batch itself.
    """
    ship_package()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        value = make()
        for texts in batches:
            yield pa.array([value(t.as_py() or "") for t in texts], arrow)

    return F.arrow_udf(run, returns)


def remainder(ids: Column, divisor: int) -> Column:
    """crc32 of an id's text, modulo ``divisor``: a fixed random split that needs no state. A null id counts as empty."""
    return F.crc32(F.coalesce(ids.cast("string"), F.lit("")).cast("binary")) % divisor


def known_labels(labels: DataFrame, label: str, use: Column) -> DataFrame:
    """(doc_id, label) of the label rows that ``use`` selects.

    Null labels are left out and an id labelled twice counts with its larger label.
    """
    return labels.where(use & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, use: Column, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, a fixed random choice by id.

    ``use`` selects the label rows that may be learnt from (see
    :func:`known_labels`).  Only the chosen ids (at most ``limit`` of them)
    are broadcast to the scan of the documents, whose texts are not shuffled.
    """
    chosen = known_labels(labels, label, use).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
