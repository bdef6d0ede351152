"""Salary parsing for the three ways job boards print pay.

All three return ``struct<salary_min:bigint, salary_max:bigint,
currency:string, salary_kind:string>`` built from Catalyst expressions, so
parsing runs in generated code next to the scan.

Kinds: missing, negotiable, range, from, to, exact, and unparsed when the
text promises a number that is not there.  ``от`` means "from" and ``до``
"up to"; the order of the listing rules matters because
``договорённости`` contains ``до``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NBSP = "\u00a0"  # no-break space
NNBSP = "\u202f"  # narrow no-break space
EN_DASH = "\u2013"
EM_DASH = "\u2014"
NEGOTIABLE = "По договорённости"  # "by agreement"
NOT_GIVEN = "з/п не указана"  # "pay not stated"
FROM_WORD = "от"
TO_WORD = "до"
def _null_long() -> Column:
    return F.lit(None).cast("bigint")


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _salary(lo: Column, hi: Column, currency: Column, kind: Column) -> Column:
    return F.struct(
        lo.cast("bigint").alias("salary_min"),
        hi.cast("bigint").alias("salary_max"),
        currency.cast("string").alias("currency"),
        kind.alias("salary_kind"),
    )


def _amount(text: Column) -> Column:
    """Digits of a printed amount (group separators removed) as bigint, else null."""
    return F.regexp_replace(text, f"[{NBSP}{NNBSP} ]", "").try_cast("bigint")


def parse_salary(text: Column) -> Column:
    """Listing-card salary text.

    Narrow spaces are deleted; n1 and n2 are the first two digit runs; the
    currency is the last run of Cyrillic or Latin letters and dots.  First
    rule wins: null -> missing; the negotiable phrase -> negotiable; an en or
    em dash -> range n1..n2; 'от' -> from n1; 'до' -> to n1; otherwise exact.
    ``от N до M`` therefore keeps only N, and a '/месяц' suffix becomes the
    currency, as on the boards' own listings.
    """
    t = F.regexp_replace(text, f"[{NBSP}{NNBSP}]", "")
    nums = F.regexp_extract_all(t, F.lit(r"(\d+)"), 1)
    n1 = F.try_element_at(nums, F.lit(1)).try_cast("bigint")
    n2 = F.try_element_at(nums, F.lit(2)).try_cast("bigint")
    cur = F.try_element_at(F.regexp_extract_all(t, F.lit("([А-Яа-яЁёA-Za-z.]+)"), 1), F.lit(-1))
    is_range = t.contains(EN_DASH) | t.contains(EM_DASH)
    is_from = t.contains(FROM_WORD)
    is_to = t.contains(TO_WORD)
    unparsed = _salary(_null_long(), _null_long(), _null_str(), F.lit("unparsed"))
    return (
        F.when(text.isNull(), _salary(_null_long(), _null_long(), _null_str(), F.lit("missing")))
        .when(t == NEGOTIABLE, _salary(_null_long(), _null_long(), _null_str(), F.lit("negotiable")))
        .when(
            is_range,
            F.when(n1.isNotNull() & n2.isNotNull(), _salary(n1, n2, cur, F.lit("range"))).otherwise(unparsed),
        )
        .when(is_from, F.when(n1.isNotNull(), _salary(n1, _null_long(), cur, F.lit("from"))).otherwise(unparsed))
        .when(is_to, F.when(n1.isNotNull(), _salary(_null_long(), n1, cur, F.lit("to"))).otherwise(unparsed))
        .otherwise(F.when(n1.isNotNull(), _salary(n1, n1, cur, F.lit("exact"))).otherwise(unparsed))
    )


def parse_salary_words(text: Column) -> Column:
    """Detail-page salary written as words: ``от N до M CUR``.

    Tokens are split on ASCII spaces only (digit groups use U+00A0).  With
    both 'от' and 'до' the bounds are tokens 2 and 4; with one of them
    token 2; with neither token 1 for both.  The last token is the currency.
    """
    tokens = F.split(text, " ")
    has_from = F.array_contains(tokens, FROM_WORD)
    has_to = F.array_contains(tokens, TO_WORD)

    def tok(i: int) -> Column:
        return _amount(F.try_element_at(tokens, F.lit(i)))

    cur = F.try_element_at(tokens, F.lit(-1))
    return (
        F.when(text.isNull() | (text == NOT_GIVEN), _salary(_null_long(), _null_long(), _null_str(), F.lit("missing")))
        .when(has_from & has_to, _salary(tok(2), tok(4), cur, F.lit("range")))
        .when(has_from, _salary(tok(2), _null_long(), cur, F.lit("from")))
        .when(has_to, _salary(_null_long(), tok(2), cur, F.lit("to")))
        .otherwise(_salary(tok(1), tok(1), cur, F.lit("exact")))
    )


def parse_salary_fragments(parts: Column) -> Column:
    """Detail-page salary spread over several text nodes.

    A fragment equal to the negotiable phrase -> negotiable.  A first
    fragment 'от' or 'до' -> from/to, with fragment 3 split on U+00A0: the
    last piece is the currency and the rest the amount.  Otherwise fragments
    1 and 2 are the bounds and the last fragment the currency; when fragment
    2 holds no digit the salary is exact.
    """
    first = F.try_element_at(parts, F.lit(1))
    second = F.try_element_at(parts, F.lit(2))
    third_pieces = F.split(F.coalesce(F.try_element_at(parts, F.lit(3)), F.lit("")), NBSP)
    third_amount = _amount(F.array_join(F.slice(third_pieces, 1, F.greatest(F.size(third_pieces) - 1, F.lit(0))), ""))
    third_cur = F.try_element_at(third_pieces, F.lit(-1))
    third_cur = F.when(third_cur != "", third_cur)
    last = F.try_element_at(parts, F.lit(-1))
    lo = _amount(first)
    return (
        F.when(parts.isNull() | (F.size(parts) == 0), _salary(_null_long(), _null_long(), _null_str(), F.lit("missing")))
        .when(F.array_contains(parts, NEGOTIABLE), _salary(_null_long(), _null_long(), _null_str(), F.lit("negotiable")))
        .when(first == FROM_WORD, _salary(third_amount, _null_long(), third_cur, F.lit("from")))
        .when(first == TO_WORD, _salary(_null_long(), third_amount, third_cur, F.lit("to")))
        .when(second.isNull() | ~second.rlike(r"\d"), _salary(lo, lo, last, F.lit("exact")))
        .otherwise(_salary(lo, _amount(second), last, F.lit("range")))
    )
