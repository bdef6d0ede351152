"""Infinitely scrolling lists, captured as one link snapshot per scroll step.

Each snapshot is compared with its predecessor in step order.  The
predecessor comes from :func:`~trawl.operators.ordering.with_previous`,
which never puts a whole session in one task, so one very long session
does not become the job.  Per-session stop steps are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trawl.operators.ordering import with_previous


def _ordered(snapshots: DataFrame, kind: str) -> DataFrame:
    rows = snapshots.where(F.col("list_kind") == kind).dropDuplicates(["session_id", "step"])
    rows = rows.select("session_id", "step", "links")
    return with_previous(rows, "session_id", "step", ["links"])


def window_links(snapshots: DataFrame) -> DataFrame:
    """Moving-window lists: distinct links seen up to the step that repeats its predecessor.

    The stop step is the first step whose links equal the previous step's
    (same elements, same order); without one, the last step.
    """
    rows = _ordered(snapshots, "window")
    stop = rows.groupBy("session_id").agg(
        F.coalesce(F.min(F.when(F.col("links") == F.col("prev_links"), F.col("step"))), F.max("step")).alias("stop_step")
    )
    kept = rows.join(stop, "session_id").where(F.col("step") <= F.col("stop_step"))
    return kept.select("session_id", F.explode("links").alias("link")).where(F.col("link").isNotNull()).distinct()


def final_links(snapshots: DataFrame) -> DataFrame:
    """Growing lists: links of the first step that did not grow (else the last step).

    Order and repeats are kept; pos is 1-based.
    """
    rows = _ordered(snapshots, "growing")
    final = rows.groupBy("session_id").agg(
        F.coalesce(
            F.min(F.when(F.col("prev_links").isNotNull() & (F.size("links") <= F.size("prev_links")), F.col("step"))),
            F.max("step"),
        ).alias("final_step")
    )
    chosen = rows.join(final, "session_id").where(F.col("step") == F.col("final_step"))
    return chosen.select("session_id", "final_step", F.posexplode("links").alias("p", "link")).select(
        "session_id", (F.col("p") + 1).cast("int").alias("pos"), "link", F.col("final_step").cast("int")
    )
