"""Text cleaning as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Java regex; (?U) makes \s match Unicode white space (U+00A0, U+202F, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_all(c: Column) -> Column:
    """Remove leading and trailing white space of every kind, newlines included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """U+00A0 becomes a space, then both ends are stripped; inner runs stay.

    Idempotent: cleaning twice equals cleaning once.  Null stays null.
    """
    return strip_all(F.translate(c, "\u00a0", " "))
