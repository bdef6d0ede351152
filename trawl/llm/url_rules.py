"""URL filtering by hand-written host rules and mined association rules.

Hand-written rules decide first.  Every other URL is judged by rules mined
from labelled URLs: FP-growth finds combinations of URL tokens that go with
unwanted pages.  Rules are pruned by support and confidence, and a rule is
dropped when a part of its tokens already blocks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window, functions as F

from trawl.llm.texts import per_text
from trawl.session import cut_lineage

UNWANTED = "*unwanted*"  # no URL token holds an asterisk
TOKEN = re.compile(r"[a-z0-9]+(?:-[a-z0-9]+)*")


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII capitals lowered; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of rules (``host/path`` to verdict) that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the longest ends up outermost
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def url_tokens(url: str) -> list[str]:
    """Distinct lower-case tokens of a URL without its scheme; hyphenated words stay whole, numbers are left out."""
    return sorted({t for t in TOKEN.findall(url.lower().partition("://")[2]) if not t.isdigit()})


@dataclass(frozen=True)
class MinedRules:
    """Combinations of items that mark unwanted URLs; ``items`` names the item of each token in use.

    Tokens that occur in exactly the same labelled URLs are one item: any of them stands for it.
    """

    items: dict[str, str]
    rules: tuple[frozenset[str], ...]


def _finder(rules: Iterable[frozenset[str]]) -> Callable[[set[str]], bool]:
    """Whether a set holds all of some rule; an inverted index lists each rule under one of its items."""
    index: dict[str, list[frozenset[str]]] = {}
    for rule in rules:
        index.setdefault(min(rule), []).append(rule)
    return lambda held: any(rule <= held for item in held for rule in index.get(item, ()))


def _shortest(found: DataFrame) -> list[frozenset[str]]:
    """Rules (column ``rule``, items parted by blanks) that hold no other rule; longer ones are dropped before they are collected."""
    kept: list[frozenset[str]] = []
    size = F.size(F.split("rule", " "))
    for n in sorted(r[0] for r in found.select(size).distinct().collect()):
        shorter = tuple(kept)
        covered = per_text(lambda: lambda rule, held=_finder(shorter): held(set(rule.split(" "))), "boolean", pa.bool_())
        kept += [frozenset(r.rule.split(" ")) for r in found.where((size == n) & ~covered(found.rule)).orderBy("rule").collect()]
    return kept


def mine_rules(labelled: DataFrame, min_confidence: float = 0.5, min_share: float = 0.001, min_urls: int = 20) -> MinedRules:
    """Token combinations that mark unwanted URLs, from rows (url, unwanted).

    A combination must hold in at least ``min_share`` of the labelled URLs
    and at least ``min_urls`` of them, together with the unwanted mark, and
    at least ``min_confidence`` of the URLs that have it must be unwanted.

    Tokens that mark unwanted URLs alone are rules of their own.  Only the
    others are combined: without tokens too rare among unwanted URLs or found
    in every URL, and with tokens of exactly the same URLs as one item.
    """
    tokens = per_text(lambda: url_tokens, "array<string>", pa.list_(pa.string()))
    known = labelled.where("url IS NOT NULL AND unwanted IS NOT NULL")
    known = cut_lineage(known.select(tokens(known.url).alias("tokens"), "unwanted").where(F.size("tokens") > 0))
    n = known.count()
    least = max(min_share * n, min_urls)
    where = F.xxhash64("tokens").cast("decimal(38,0)")  # URLs with the same tokens need no telling apart
    seen = known.select(F.explode("tokens").alias("token"), "unwanted", where.alias("at")).groupBy("token").agg(F.count("*").alias("urls"), F.count_if("unwanted").alias("bad"), F.sum("at").alias("at"))
    seen = seen.where(F.col("bad") >= least).withColumn("alone", F.col("bad") >= min_confidence * F.col("urls"))
    # at most 1 / min_share tokens of each URL position remain
    common = seen.where(F.col("alone") | (F.col("urls") < n)).select("token", "alone", F.min("token").over(Window.partitionBy("urls", "at")).alias("item")).collect()
    items, alone = {r.token: r.item for r in common}, sorted({r.item for r in common if r.alone})
    single = [frozenset({item}) for item in alone]
    joint = {r.token for r in common if r.token == r.item and not r.alone}
    if not joint:
        return MinedRules(items, tuple(single))

    kept = F.array_intersect("tokens", F.array(*map(F.lit, sorted(joint))))
    baskets = known.select(F.when(F.col("unwanted"), F.array_append(kept, F.lit(UNWANTED))).otherwise(kept).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, least / n), minConfidence=min_confidence).fit(baskets).associationRules
    found = found.where((F.col("consequent") == F.array(F.lit(UNWANTED))) & (F.size("antecedent") > 1))
    return MinedRules(items, (*single, *_shortest(cut_lineage(found.select(F.array_join(F.array_sort("antecedent"), " ").alias("rule"))))))


def matches_rules(url: Column, mined: MinedRules) -> Column:
    """Whether any mined rule fits the URL; false for null."""

    def matcher() -> Callable[[str], bool]:
        held = _finder(mined.rules)
        return lambda text: held({mined.items[t] for t in url_tokens(text) if t in mined.items})

    return per_text(matcher, "boolean", pa.bool_())(url)
