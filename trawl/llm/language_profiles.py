"""Language of a text by rank-order n-gram profiles.

A profile lists the most frequent n-grams (one to three letters, words
separated by a space) in order.  A text gets the language whose profile is
nearest by out-of-place distance: the sum, over the text's own profile, of
how far each n-gram's rank is from its rank in the language, an absent
n-gram counting as the full profile length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, Window

from trawl.llm.texts import per_text

PROFILE = 300
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text as packed code points, and their counts.

    Everything but letters counts as a space; runs of spaces count once.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([32], np.where(letter, codes, 32), [32])).astype(np.int64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    pairs = codes[:-1] | codes[1:] << 21
    triples = pairs[:-1] | codes[2:] << 42
    return np.unique(np.concatenate((codes[codes != 32], pairs, triples)), return_counts=True)


def profile(text: str) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first; ties by code."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ordered n-grams of each language."""

    grams: dict[str, list[int]]

    def classifier(self):
        """A function from text to {lang, score}; the score is 1 at distance 0 and 0 where no n-gram is shared."""
        languages = sorted(self.grams)
        known = np.unique(np.concatenate([np.array(self.grams[x], np.int64) for x in languages] + [np.empty(0, np.int64)]))
        ranks = np.full((len(known) + 1, len(languages)), -1, np.int64)  # the last row: an n-gram of no language
        for k, language in enumerate(languages):
            ranks[np.searchsorted(known, self.grams[language]), k] = np.arange(len(self.grams[language]))

        def classify(text: str) -> dict:
            own = profile(text)
            if not len(own) or not languages:
                return {"lang": UNKNOWN, "score": 0.0}
            at = np.searchsorted(known, own)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != own)] = len(known)
            rank = ranks[at]
            distance = np.where(rank < 0, PROFILE, np.abs(rank - np.arange(len(own))[:, None])).sum(0)
            best = int(distance.argmin())
            return {"lang": languages[best], "score": 1 - float(distance[best]) / (PROFILE * len(own))}

        return classify


def fit_languages(documents: DataFrame, use: Column, texts_per_language: int = 1_000) -> LanguageProfiles:
    """Build a profile for every non-null ``lang`` among the documents that ``use`` selects.

    About ``texts_per_language`` whole texts of each language are counted, a
    fixed random choice by id (all texts of a rarer language).
    """
    known = documents.where(use & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageProfiles({})
    million = 1_000_000
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, -(-texts_per_language * million // n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < share[F.col("lang")])

    def counted(text: str) -> list[dict]:
        grams, counts = gram_counts(text)
        return [{"gram": g, "n": n} for g, n in zip(grams.tolist(), counts.tolist())]

    grams = per_text(lambda: counted, "array<struct<gram: long, n: long>>", pa.list_(pa.struct({"gram": pa.int64(), "n": pa.int64()})))
    totals = sample.select("lang", F.inline(grams(F.col("text")))).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", order).where(F.col("rank") <= PROFILE).orderBy("lang", "rank")
    profiles: dict[str, list[int]] = {}
    for row in top.collect():  # PROFILE rows per language
        profiles.setdefault(row.lang, []).append(row.gram)
    return LanguageProfiles(profiles)


def language(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct of the predicted language and its score; ``und`` and 0 without any letter."""
    return per_text(profiles.classifier, "lang string, score double", pa.struct({"lang": pa.string(), "score": pa.float64()}))(text)
