"""Page-to-row extraction: the only Python on the hot path.

Every extraction parses a page once inside an Arrow-batched UDF and
returns all requested fields together, so Catalyst still prunes columns and
pushes filters below the UDF (a scalar UDF keeps both, unlike
``mapInPandas``).  Everything downstream of the returned struct -- cleaning,
typing, keys, joins -- is built-in Spark.

An :class:`Extraction` is plain data: an optional card selector (one output
row per matching block, fields looked up inside the block) and a mapping of
field name to :class:`Field`.  Several extractions sharing field names can
be applied in one pass, chosen per row by a profile column.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from trawl.functions import dom
from trawl.functions.urls import join_url
from trawl.session import ship_package


DEEPEST = "deepest"
RESULTS_HELD = 64  # pages whose results a task gathers before it hands them on


@dataclass(frozen=True)
class Field:
    """What to read for one output field.

    selector: tuple of :class:`dom.Step`.
    value: 'own' text, 'full' text, 'texts' (text nodes) or '@attribute'.
    pick: 1-based index of the match to keep (negative counts from the
        end), DEEPEST for the one inside most elements (the first of several),
        or None to keep every match.
    resolve: resolve the value as a link against the page URL.
    """

    selector: tuple
    value: str = "full"
    pick: int | str | None = 1
    resolve: bool = False

    @property
    def is_list(self) -> bool:
        return self.pick is None or self.value == "texts"

    def spark_type(self) -> T.DataType:
        return T.ArrayType(T.StringType()) if self.is_list else T.StringType()


@dataclass(frozen=True)
class Extraction:
    """Fields to read from a page, or from each card of it.

    ``fields`` maps an output name to a :class:`Field`, or to a nested card
    :class:`Extraction` whose cards are looked up inside the enclosing
    scope (giving an array of structs), so one parse can return page-level
    values and card lists together.
    """

    fields: dict = field(default_factory=dict)
    card: tuple | None = None


resolve_link = join_url


def _read_field(scope: dom.Element, spec: Field, base: str | None):
    matches = dom.select(scope, spec.selector)
    if spec.pick == DEEPEST:
        matches = [max(matches, key=dom.Element.depth)] if matches else []
    elif spec.pick is not None:
        idx = spec.pick - 1 if spec.pick > 0 else len(matches) + spec.pick
        matches = matches[idx : idx + 1] if 0 <= idx < len(matches) else []
    values = []
    for el in matches:
        v = dom.element_value(el, spec.value)
        if isinstance(v, list):
            values.extend(v)
        else:
            values.append(v)
    if spec.resolve:
        values = [resolve_link(base, v) for v in values]
    if spec.is_list:
        return values
    return values[0] if values else None


def _read_scope(scope: dom.Element, spec: Extraction, base: str | None):
    def row(el):
        return {
            name: _read_scope(el, f, base) if isinstance(f, Extraction) else _read_field(el, f, base)
            for name, f in spec.fields.items()
        }

    if spec.card is None:
        return row(scope)
    return [row(card) for card in dom.select(scope, spec.card)]


def _extract_one(html: str | None, base: str | None, spec: Extraction):
    page = dom.parse_html(html)
    try:
        return _read_scope(page, spec, base)
    finally:
        page.release()


def _result_type(spec: Extraction) -> T.DataType:
    row = T.StructType(
        [T.StructField(n, _result_type(f) if isinstance(f, Extraction) else f.spark_type()) for n, f in spec.fields.items()]
    )
    return row if spec.card is None else T.ArrayType(row)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind.fields])
    return pa.list_(_arrow_type(kind.elementType)) if isinstance(kind, T.ArrayType) else pa.string()


def _in_parts(value: Callable, returns: pa.DataType) -> Callable:
    """A function of Arrow batches that computes ``value`` of each page, given its body, URL and so on.

    A batch may hold thousands of pages.  Besides the batch itself a task
    holds one decoded page and the results of RESULTS_HELD pages.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for start in range(0, len(columns[0]), RESULTS_HELD):
                pages = zip(*[c.slice(start, RESULTS_HELD) for c in columns])
                yield pa.array([value(*[v.as_py() for v in page]) for page in pages], returns)

    return run


def _page_by_page(value: Callable, returns: T.DataType) -> Callable[..., Column]:
    ship_package()
    return F.arrow_udf(_in_parts(value, _arrow_type(returns)), returns)


# Runs of these characters can only appear in decoded markup as themselves or
# through a numeric character reference: no named reference produces them.
_PLAIN_RUN = re.compile(r"[A-Za-z0-9 \-]{3,}")


def _selector_needs(selector: tuple) -> list[str]:
    """Text every match of ``selector`` has in its raw markup (attribute values)."""
    needs: list[str] = []
    for st in selector:
        values = list(st.classes) + [v for _, v in st.equals] + [v for _, v in st.contains]
        for v in values:
            needs.extend(_PLAIN_RUN.findall(v))
    return needs


def _spec_gate(spec: Extraction, html: Column) -> Column | None:
    """A JVM-side test true for every page on which ``spec`` can match anything.

    A page-level spec matches something only if one of its fields does; a
    field only if its selector's attribute values appear in the page.  None
    when some field has no such text (the page must always be parsed).
    """
    selectors = [spec.card] if spec.card is not None else [
        f.card if isinstance(f, Extraction) else f.selector for f in spec.fields.values()
    ]
    alternatives = []
    for sel in selectors:
        needs = _selector_needs(sel) if sel is not None else []
        if not needs:
            return None
        alternatives.append(reduce(lambda a, b: a & b, [html.contains(n) for n in needs]))
    return html.contains("&#") | reduce(lambda a, b: a | b, alternatives)


def _gated_html(specs: dict, html: Column, profile: Column | None) -> Column:
    """The page body, or null where no spec for the page's profile can match.

    Skipped pages give the same empty result as parsing them would, but
    their bodies are never sent to Python.
    """
    gates = {name: _spec_gate(spec, html) for name, spec in specs.items()}
    if any(g is None for g in gates.values()):
        return html
    if profile is None or len(specs) == 1:
        return F.when(next(iter(gates.values())), html)
    cond = F.lit(False)
    for name, g in gates.items():
        cond = F.when(profile == name, g).otherwise(cond)
    return F.when(cond, html)


def extract(specs: dict, html: Column, url: Column, profile: Column | None = None) -> Column:
    """Column holding the extraction of each page.

    ``specs`` maps a profile name to an :class:`Extraction`.  Card
    extractions must all share one result type.  Page-level extractions
    may differ: the result struct holds every field of every spec (a name
    used twice must keep its type), and fields a page's spec lacks are
    null, so pages of several kinds are parsed in one pass.  With one
    spec, ``profile`` may be omitted.  Pages whose profile has no spec give
    null fields.
    """
    specs = dict(specs)
    first = next(iter(specs.values()))
    if first.card is None and all(spec.card is None for spec in specs.values()):
        merged: dict = {}
        for spec in specs.values():
            for f in _result_type(spec).fields:
                if merged.setdefault(f.name, f.dataType) != f.dataType:
                    raise ValueError(f"field {f.name!r} has two types across extraction specs")
        rtype = T.StructType([T.StructField(n, t) for n, t in merged.items()])
    else:
        rtype = _result_type(first)
        for spec in specs.values():
            if _result_type(spec) != rtype:
                raise ValueError("card extraction specs must share one result type")
    only = first if len(specs) == 1 else None

    unknown = {} if first.card is None else None

    def read(html: str | None, base: str | None, name: str | None):
        spec = only or specs.get(name)
        return _extract_one(html, base, spec) if spec is not None else unknown

    udf = _page_by_page(read, rtype)
    return udf(_gated_html(specs, html, profile), url, profile if profile is not None else F.lit(None).cast("string"))


LINKS = T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("url", T.StringType())]))


def _read_links(html: str | None, base: str | None) -> list[dict]:
    return [{"href": href, "url": resolve_link(base, href)} for href in dom.scan_hrefs(html)]


def links(html: Column, url: Column) -> Column:
    """array<struct<href, url>> of every element with an href, in document order."""
    return _page_by_page(_read_links, LINKS)(html, url)


def spread(df: DataFrame) -> DataFrame:
    """Give a parse-heavy stage enough tasks; ``df`` must be a plain scan, whose tasks are known without running it.

    Large inputs arrive in many file splits and are parsed where they are
    read.  A small input may sit in a single row group and so in one task;
    only then is it dealt round-robin over the cluster's default
    parallelism before the UDF runs.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def explode_cards(df: DataFrame, cards_col: str, pos_col: str = "pos") -> DataFrame:
    """One row per card with a 1-based position; pages without cards vanish.

    ``posexplode_outer`` plus a null filter evaluates the UDF once, where a
    plain ``posexplode`` over the UDF column would evaluate it twice.
    """
    others = [c for c in df.columns if c != cards_col]
    return (
        df.select(*others, F.posexplode_outer(cards_col).alias("_pos", "_card"))
        .where(F.col("_pos").isNotNull())
        .select(*others, (F.col("_pos") + 1).cast("int").alias(pos_col), "_card.*")
    )
