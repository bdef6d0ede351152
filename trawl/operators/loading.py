"""Per-field loading of extracted matches.

Extraction returns every match of a field as an array.  A loader maps
cleaning functions over the matches (each a ``Column -> Column``
expression), drops matches that became null, and keeps either the whole
list or its first value.  Everything stays a Catalyst expression
(``transform``, ``filter``, ``try_element_at``), so loading adds no Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Loader:
    """How one output field is loaded from an array column of matches.

    source: input column holding array<string> matches.
    steps: functions applied in order to every match; a null result drops it.
    first: keep the first remaining non-empty value instead of the list.
    """

    source: str
    steps: tuple = field(default_factory=tuple)
    first: bool = False


def _one_arg(fn: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Wrap ``fn`` so ``transform`` passes only the element (two-parameter
    functions such as ``trim`` would otherwise receive the index too)."""
    return lambda x: fn(x)


def load(matches: Column, steps: tuple = (), first: bool = False) -> Column:
    """Apply ``steps`` to each match, drop nulls, then the list or its first value."""
    out = matches
    for fn in steps:
        out = F.transform(out, _one_arg(fn))
    out = F.filter(out, lambda x: x.isNotNull())
    if first:
        non_empty = F.filter(out, lambda x: x.cast("string") != "")
        return F.try_element_at(non_empty, F.lit(1))
    return out


def load_fields(df: DataFrame, loaders: dict[str, Loader], keep: list[str] | None = None) -> DataFrame:
    """One column per loader, next to the ``keep`` columns."""
    cols = [F.col(c) for c in (keep or [])]
    cols += [load(F.col(spec.source), spec.steps, spec.first).alias(name) for name, spec in loaders.items()]
    return df.select(*cols)


def run_stages(df: DataFrame, stages: list[tuple[int, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Apply record stages in ascending priority (lower numbers first)."""
    for _, stage in sorted(stages, key=lambda s: s[0]):
        df = df.transform(stage)
    return df
