"""Toxic text found by a linear model over character n-grams.

A text's feature for an n-gram is the number of its distinct words that hold
the n-gram, multiplied by the n-gram's naive Bayes log-count ratio between
toxic and other texts.  A logistic regression weighs these scaled features.
The score of a text is then a sum over its distinct words, and each task
remembers the words it has weighed.

N-grams are kept as 64-bit hashes, so a model is two arrays, and words of any
length are read whole, in parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trawl.llm.fitting import descend, sigmoid
from trawl.llm.texts import labelled_texts, per_text
from trawl.session import cut_lineage

SIZES = (3, 7)  # shortest and longest n-gram, word edges included
REMEMBERED = 400_000  # words whose weight a task keeps
PART = 1 << 18  # characters hashed at once
BASE = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str) -> set[str]:
    """Lower-case runs of letters."""
    return set(WORD.findall(text.lower()))


def _gram_hashes(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place of the word, hash) for the n-grams of words between edge marks, repeats included."""
    codes = np.frombuffer(("_" + "_ _".join(words) + "_").encode("utf-32-le", "surrogatepass"), np.uint32)
    before = 0  # words that end before this part
    for a in range(0, len(codes), PART):
        part = codes[a : a + PART + SIZES[1] - 1]
        letter = part != 32
        word = before + np.cumsum(~letter[:PART])
        inside, hashes = letter, part.astype(np.uint64)
        for n in range(2, min(SIZES[1], len(part)) + 1):
            inside = inside[:-1] & letter[n - 1 :]
            hashes = hashes[:-1] * BASE + part[n - 1 :]
            if n >= SIZES[0]:
                use = np.flatnonzero(inside[:PART])
                yield word[use], hashes[use]
        before = int(word[-1])


def held_grams(words: Sequence[str], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair (place of the word, place of the n-gram) where a word holds one of the sorted hashes ``grams``."""
    pairs = [np.empty(0, np.int64)]
    for word, hashes in _gram_hashes(words) if len(words) and len(grams) else ():
        place = np.minimum(np.searchsorted(grams, hashes), len(grams) - 1)
        known = grams[place] == hashes
        pairs.append(np.unique(word[known] * len(grams) + place[known]))
    return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(grams)))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes, the weight of each (its ratio included) and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _scorer(model: ToxicityModel) -> Callable[[str], float]:
    remembered: dict[str, float] = {}

    def score(text: str) -> float:
        words = distinct_words(text)
        new = [w for w in words if w not in remembered]
        word, gram = held_grams(new, model.grams)
        weighed = np.bincount(word, model.weights[gram], len(new)).tolist()
        total = fsum([*(remembered[w] for w in words if w in remembered), *weighed])  # exact: the order of a set does not matter
        if len(remembered) < REMEMBERED:
            remembered.update((w, x) for w, x in zip(new, weighed) if len(w) <= 40)
        return float(sigmoid(model.intercept + total))

    return score


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (word, toxic, seen) to the sums of both counts by n-gram, for each batch of words."""
    for batch in batches:
        word, toxic, seen = batch.columns
        found = [*_gram_hashes(word.to_pylist())] if len(word) else []
        if found:
            hashes, gram = np.unique(np.concatenate([h for _, h in found]), return_inverse=True)
            holder, gram = np.divmod(np.unique(np.concatenate([w for w, _ in found]) * len(hashes) + gram), len(hashes))
            sums = [np.bincount(gram, c.to_numpy()[holder], len(hashes)).astype(np.int64) for c in (toxic, seen)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hashes.view(np.int64), *sums)], names=["gram", "toxic", "seen"])


def telling_grams(rows: DataFrame, evidence: float, smoothing: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and log-count ratios of the n-grams that tell toxic texts from others.

    ``rows`` has (words, label).  A frequent word is counted before it is cut
    up.  The likelihood ratio statistic (G) of an n-gram's two counts against
    those of all n-grams must reach ``evidence``.
    """
    by_word = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("seen"))
    counts = by_word.mapInArrow(_gram_counts, "gram long, toxic long, seen long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    counts = counts.select("gram", "toxic", (F.col("seen") - F.col("toxic")).alias("other")).persist()
    try:
        toxic, other, kinds = counts.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
        if not toxic or not other:
            return np.empty(0, np.uint64), np.empty(0)
        part = lambda count, all_of_kind: F.col(count) * F.log(F.greatest(count, F.lit(1e-9)) * (toxic + other) / ((F.col("toxic") + F.col("other")) * all_of_kind))
        share = lambda count, all_of_kind: F.log((F.col(count) + smoothing) / (all_of_kind + smoothing * kinds))
        telling = counts.where(2 * (part("toxic", toxic) + part("other", other)) >= evidence)
        found = telling.select("gram", (share("toxic", toxic) - share("other", other)).alias("ratio")).toArrow()
    finally:
        counts.unpersist()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["ratio"].to_numpy()[order]


def fit_toxicity(documents: DataFrame, labels: DataFrame, use: Column, limit: int = 10_000, evidence: float = 40.0, smoothing: float = 1.0) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents among the label rows that ``use`` selects.

    Every n-gram enters the model whose counts in toxic and other texts differ
    beyond chance: at the default ``evidence``, one n-gram in four billion would
    by luck.  Only these n-grams and each text's counts of them reach the
    driver.  Without texts of both kinds no text scores 0.5 or more.
    """
    words = per_text(lambda: lambda text: sorted(distinct_words(text)), "array<string>", pa.list_(pa.string()))
    sample = labelled_texts(documents, labels, "toxic", use, limit)
    sample = cut_lineage(sample.select("label", words(sample.text).alias("words")))
    grams, ratio = telling_grams(sample, evidence, smoothing)
    if not len(grams):
        return ToxicityModel(grams, ratio, -2.0)

    def held(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([held_grams(words.as_py(), grams)[1] for words in lists], pa.list_(pa.int64()))

    rows = sample.select("label", F.arrow_udf(held, "array<long>")("words").alias("held")).toArrow().combine_chunks()
    toxic, lists = rows["label"].to_numpy().astype(float), rows["held"].chunk(0)
    text, gram = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    forward = lambda w: np.bincount(text, (w[:-1] * ratio)[gram], len(lists)) + w[-1]
    backward = lambda r: np.append(np.bincount(gram, r[text], len(grams)) * ratio, r.sum())
    weights = descend(forward, backward, np.zeros(len(grams) + 1), toxic, penalty=1e-5, steps=300)
    return ToxicityModel(grams, weights[:-1] * ratio, float(weights[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of each whole text from 0 to 1; null counts as empty."""
    return per_text(lambda: _scorer(model), "double", pa.float64())(text)
