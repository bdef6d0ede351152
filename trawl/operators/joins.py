"""Join helpers with explicit broadcast decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Lookup tables (site directory, allowed domains) are broadcast only when a
# count proves them small; otherwise the join is left to the planner.
BROADCAST_MAX_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting it only below ``max_rows``.

    The count runs on the lookup side alone (a tiny job for a directory
    table).  Above the bound the planner chooses a shuffle join, and AQE
    can still switch to broadcast from runtime sizes.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def first_per_key(df: DataFrame, key, order: list[str], payload: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    A ``min_by`` aggregate, not a window: partial aggregation collapses a
    hot key map-side, so one key holding a third of the rows never lands
    whole in one task.
    """
    keys = [key] if isinstance(key, (str, Column)) else list(key)
    key_names = [k if isinstance(k, str) else None for k in keys]
    payload = payload or [c for c in df.columns if c not in key_names]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_best"))
    return best.select(*keys, "_best.*")


def last_per_key(df: DataFrame, key, order: list[str], payload: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    keys = [key] if isinstance(key, (str, Column)) else list(key)
    payload = payload or [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_best"))
    return best.select(*keys, "_best.*")

