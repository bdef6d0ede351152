"""Text quality learnt from preferences between pairs of texts.

Under the Bradley-Terry model one text is preferred to another with
probability sigmoid(s(a) - s(b)).  With s linear in a few text statistics,
the weights are a logistic regression on feature differences of all pairs of
a good and a bad labelled text.  The cut between good and bad is a quantile
of the scores: the share of bad texts among the labelled ones.

A pair's loss depends on two scores only, so the pairs are never formed: Spark
sums the texts of about equal score, and the driver pairs these few sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trawl.llm.fitting import sigmoid
from trawl.llm.texts import known_labels, per_text
from trawl.session import cut_lineage

SYMBOLS = b"#*$%&|<>~^=+@\\{}[]_"
CAPITALS = bytes(range(65, 91))
STATISTICS = 11  # numbers that describe a text
CUT_SCORE = 0.3  # the score given to a text at the cut
LEVELS = 16  # steps of score, in each unit, at which texts are summed up


def text_statistics(text: str) -> list[float]:
    """Statistics of the whole text; an empty text gives zeros."""
    raw, words = text.encode(), text.split()
    if not words:
        return [0.0] * STATISTICS
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    n = len(words)

    def share(characters: bytes) -> float:
        return (len(raw) - len(raw.translate(None, characters))) / n

    return [
        min(share(SYMBOLS), 3.0),
        min(share(b"!?"), 3.0),
        min(share(CAPITALS) * n / len(raw), 1.0),
        min(share(b"0123456789"), 5.0),
        min(share(b".,;:"), 2.0),
        1 - len(set(lines)) / len(lines),
        1 - len(set(words)) / n,
        1 - len(set(zip(words, words[1:], words[2:]))) / (n - 2) if n > 2 else 0.0,
        min(len(raw) / n, 30.0) / 10,
        math.log(n) / 10,
        len(lines) / n,
    ]


@dataclass(frozen=True)
class RankingModel:
    """Feature weights and the score at the cut."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: str) -> float:
        """Quality from 0 to 1; CUT_SCORE or more means good."""
        margin = sum(w * x for w, x in zip(self.weights, text_statistics(text))) - self.cut
        return float(sigmoid(margin + math.log(CUT_SCORE / (1 - CUT_SCORE)) + 1e-9))


FEATURES = [f"x{i}" for i in range(STATISTICS)]
FIRST, SECOND = np.triu_indices(STATISTICS)  # the pairs of features whose products are summed


def _raw_score(weights: np.ndarray) -> Column:
    return sum((F.col(x) * float(w) for x, w in zip(FEATURES, weights)), F.lit(0.0))


def level_sums(rows: DataFrame, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For bad and for good texts: number, feature sums and sums of feature products at each level of score."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack(x)
            groups, group = np.unique(np.column_stack([label, np.rint(x @ weights * LEVELS)]), axis=0, return_inverse=True)
            values = np.column_stack([np.ones(len(x)), x, x[:, FIRST] * x[:, SECOND]])
            sums = np.column_stack([np.bincount(group.ravel(), v, len(groups)) for v in values.T])
            places = np.tile(np.arange(values.shape[1]), len(groups))
            columns = [*np.repeat(groups.astype(np.int64), values.shape[1], axis=0).T, places, sums.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["label", "level", "place", "value"])

    parts = rows.select("label", *FEATURES).mapInArrow(add_up, "label long, level long, place long, value double")
    found = parts.groupBy("label", "level", "place").agg(F.sum("value").alias("value")).toArrow()
    label, level, place, value = (c.to_numpy() for c in found.columns)
    sums = []
    for own in (label == 0, label == 1):
        levels, at = np.unique(level[own], return_inverse=True)
        table = np.zeros((len(levels), 1 + STATISTICS + len(FIRST)))
        table[at, place[own]] = value[own]
        squares = np.empty((len(levels), STATISTICS, STATISTICS))
        squares[:, FIRST, SECOND] = squares[:, SECOND, FIRST] = table[:, 1 + STATISTICS :]
        sums.append((table[:, 0], table[:, 1 : 1 + STATISTICS], squares))
    return sums


def pair_loss(bad: tuple, good: tuple, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss over all (good, bad) pairs, with its first and second derivatives."""
    (m, y, yy), (n, x, xx) = bad, good
    low, high = y @ weights / m, x @ weights / n
    loss, slope, bend = 0.0, np.zeros(len(weights)), np.zeros((len(weights),) * 2)
    for k in range(0, len(n), 256):  # some levels at a time: there may be thousands on both sides
        part = slice(k, k + 256)
        gap = high[part, None] - low
        wrong = sigmoid(-gap)
        curve = wrong * (1 - wrong)
        loss += n[part] @ np.logaddexp(0, -gap) @ m
        slope += y.T @ (n[part] @ wrong) - x[part].T @ (wrong @ m)
        mixed = x[part].T @ curve @ y
        bend += np.tensordot(curve @ m, xx[part], 1) + np.tensordot(n[part] @ curve, yy, 1) - mixed - mixed.T
    pairs = n.sum() * m.sum()
    return loss / pairs, slope / pairs, bend / pairs


def fit_pairs(rows: DataFrame, penalty: float = 1e-3, steps: int = 30) -> RankingModel:
    """Fit weights on all (good, bad) pairs of ``rows`` (label and FEATURES) by Newton's method, and set the cut.

    Without texts of both kinds there is nothing to prefer: all weights are
    zero and every text counts as good.
    """
    weights = np.zeros(STATISTICS)
    bad, good = level_sums(rows, weights)
    if not len(bad[0]) or not len(good[0]):
        return RankingModel((0.0,) * STATISTICS, 0.0)
    worst, total = bad[0].sum(), bad[0].sum() + good[0].sum()
    mean, square = (bad[1].sum(0) + good[1].sum(0)) / total, np.diagonal(bad[2].sum(0) + good[2].sum(0)) / total
    ridge = penalty * (np.sqrt(np.maximum(square - mean**2, 0)) + 1e-6) ** 2  # as if all features had one spread
    best, least, move = weights, np.inf, weights
    for _ in range(steps):
        loss, slope, bend = pair_loss(bad, good, weights)
        loss += ridge @ weights**2 / 2
        if loss > least + 1e-6:  # too far
            move = move / 2
        else:
            best, least = weights, loss
            move = -np.linalg.solve(bend + np.diag(ridge), slope + ridge * weights)
            if -move @ (slope + ridge * weights) < 1e-6:  # twice what is left to gain
                best = weights + move
                break
        weights = best + move
        bad, good = level_sums(rows, weights)
    around = [float((worst + half) / total) for half in (-0.5, 0.5)]  # the last bad place and the first good one
    below, above = rows.agg(F.percentile_approx(_raw_score(best), around, 1_000_000)).first()[0]
    return RankingModel(tuple(best.tolist()), float(below + (above - below) * (1 - worst / total)))


def fit_quality(documents: DataFrame, labels: DataFrame, use: Column) -> RankingModel:
    """Learn from every labelled document among the label rows that ``use`` selects.

    Texts are described where they are read; only the statistics are joined
    with the labels.
    """
    statistics = per_text(lambda: text_statistics, "array<double>", pa.list_(pa.float64()))
    described = documents.select("doc_id", statistics(documents["text"]).alias("x"))
    rows = described.join(known_labels(labels, "quality", use), "doc_id")
    return fit_pairs(cut_lineage(rows.select("label", *[F.col("x")[i].alias(x) for i, x in enumerate(FEATURES)])))


def quality_score(text: Column, model: RankingModel) -> Column:
    """Quality of each whole text from 0 to 1; null counts as empty."""
    return per_text(lambda: model.score, "double", pa.float64())(text)
