"""The previous row in order within a group, without one task per group.

``lag`` over ``Window.partitionBy(key)`` sends a whole group to one task;
a group holding a third of all rows would make that task the job.  Here
the window runs over (key, bucket of the order column) instead, and the
first row of each bucket takes its predecessor from the last row of the
previous non-empty bucket, found on a summary table with one row per
bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET_WIDTH = 4096


def with_previous(
    df: DataFrame,
    key: str,
    order,
    cols: list[str],
    prefix: str = "prev_",
    bucket_width: int = BUCKET_WIDTH,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the row just
    before in ``order`` within the same ``key`` (null on a group's first row).

    ``order`` is a column name or a list of them and must be unique within
    a key.  ``bucket`` must not decrease along ``order``; by default it is
    ``floor(order / bucket_width)`` for a single integer order column.
    """
    order = [order] if isinstance(order, str) else list(order)
    if bucket is None:
        bucket = F.floor(F.col(order[0]) / bucket_width)
    bucketed = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inside = bucketed.select(
        "*",
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols],
        (F.row_number().over(w) == 1).alias("_first_in_bucket"),
    )
    # one row per non-empty bucket: its last row's values, and the bucket after it
    summary = bucketed.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.struct(*order)).alias("_last")
    )
    summary = summary.withColumn("_next_bucket", F.lead("_bucket").over(Window.partitionBy(key).orderBy("_bucket")))
    carried = summary.where(F.col("_next_bucket").isNotNull()).select(
        F.col(key).alias("_k"), F.col("_next_bucket").alias("_b"), "_last"
    )
    joined = inside.join(
        carried,
        (inside[key] == carried["_k"]) & (inside["_bucket"] == carried["_b"]) & inside["_first_in_bucket"],
        "left",
    )
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first_in_bucket"), F.col(f"_last.{c}")).otherwise(F.col(f"_in_{c}")).alias(prefix + c)
            for c in cols
        ],
    )
