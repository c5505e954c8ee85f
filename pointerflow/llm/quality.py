"""Quality scores of documents by a generalised additive model with pairwise interactions.

A few figures describe each whole text: its length, letters, symbols,
repetition and lines.  Each figure is cut into bins.  Shallow trees, boosted
on one figure after the other in turn, add up to one lookup table per
figure, and trees over two figures to a table for each of the pairs that
explain most of what is left.  A score is then a sum of table entries,
looked up for a whole batch at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointerflow.functions.shipping import release, ship_by_value
from pointerflow.llm.sampling import spread

FIGURES = [
    "words", "upper_case", "digits", "punctuation", "symbols", "distinct_words", "repeated_neighbours",
    "word_length", "short_words", "sentence_ends", "repeated_lines", "line_length",
]
PUNCTUATION = np.frombuffer(b".,;:'\"()-", np.uint8)
SYMBOLS = np.frombuffer(b"!#$%&*+/<=>?@[\\]^_`{|}~", np.uint8)


def describe(text: str | None) -> list[float]:
    """The figures of one whole text, in the order of ``FIGURES``; all 0 if it has no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FIGURES)
    n = len(words)
    lines = [line for line in text.split("\n") if line]
    bytes_ = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    visible = max(1, bytes_[33:].sum())
    upper, lower = bytes_[65:91].sum(), bytes_[97:123].sum()
    lengths = np.fromiter(map(len, words), np.int64, n)
    return [
        np.log1p(n), upper / max(1, upper + lower), bytes_[48:58].sum() / visible, bytes_[PUNCTUATION].sum() / visible,
        bytes_[SYMBOLS].sum() / visible, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        lengths.mean(), (lengths <= 3).mean(), bytes_[46] / n, 1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
    ]


def figures(text: Column) -> Column:
    """Figures (``array<double>``) that describe each whole text; null counts as empty."""

    def described(texts: pa.Array) -> pa.Array:
        release()
        return pa.array([describe(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(described, "array<double>")(text)


def best_split(gradient: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_w = gradient.sum(), weight.sum()
    gain = left_g ** 2 / (left_w + penalty) + (all_g - left_g) ** 2 / (all_w - left_w + penalty) \
        - all_g ** 2 / (all_w + penalty)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, penalty: float = 1.0) -> np.ndarray:
    """Value of each bin under a tree of the given depth over a table with one or two axes."""
    cuts = [(*best_split(gradient.sum(axis=tuple(a for a in range(gradient.ndim) if a != axis)),
                         weight.sum(axis=tuple(a for a in range(gradient.ndim) if a != axis)), penalty), axis)
            for axis in range(gradient.ndim)] if depth else [(0.0, 0, 0)]
    gain, at, axis = max(cuts)
    if gain <= 1e-9:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + penalty))
    halves = zip(np.split(gradient, [at], axis), np.split(weight, [at], axis))
    return np.concatenate([shallow_tree(g, w, depth - 1, penalty) for g, w in halves], axis)


@dataclass
class AdditiveModel:
    """A lookup table over the bins of each term, a figure or a pair of figures."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """Bin of each figure of each row."""
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Sum of the table entries of binned rows."""
        entries = (table[tuple(bins[:, term].T)] for term, table in self.tables.items())
        return sum(entries, np.full(len(bins), self.intercept))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for rows of figures."""
        return 1 / (1 + np.exp(-np.clip(self.total(self.bins(rows)), -30, 30)))

    def boost(self, terms: list[tuple[int, ...]], bins: np.ndarray, labels: np.ndarray, rounds: int,
              rate: float = 0.1) -> None:
        """Improve the tables of ``terms`` in turn, a shallow tree at a time."""
        total = self.total(bins)
        shapes = {term: tuple(len(self.edges[i]) + 1 for i in term) for term in terms}
        flat = {term: np.ravel_multi_index(tuple(bins[:, term].T), shapes[term]) for term in terms}
        for _ in range(rounds):
            for term in terms:
                gradient, weight = self.slopes(total, labels, flat[term], shapes[term])
                step = rate * shallow_tree(gradient, weight, 2)
                self.tables[term] = self.tables.get(term, 0) + step
                total = total + step.ravel()[flat[term]]

    @staticmethod
    def slopes(total: np.ndarray, labels: np.ndarray, flat: np.ndarray, shape: tuple[int, ...]) \
            -> tuple[np.ndarray, np.ndarray]:
        """Sums per bin of the gradient and curvature of the log-likelihood."""
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        size = int(np.prod(shape))
        return (np.bincount(flat, labels - p, size).reshape(shape), np.bincount(flat, p * (1 - p), size).reshape(shape))


def fit_tables(rows: np.ndarray, labels: np.ndarray, *, bins: int = 32, rounds: int = 150, pairs: int = 4) \
        -> AdditiveModel:
    """Fit the tables to rows of figures and their 0/1 labels.

    Without rows of both labels there is nothing to tell apart, and every
    text gets the share of label 1 (a half if there are no rows).
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, cuts)) if len(rows) else np.array([]) for column in rows.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    binned = model.bins(rows)
    model.boost([(i,) for i in range(len(edges))], binned, labels, rounds)

    total = model.total(binned)

    def explained(pair: tuple[int, int]) -> float:
        shape = tuple(len(edges[i]) + 1 for i in pair)
        gradient, weight = model.slopes(total, labels, np.ravel_multi_index(tuple(binned[:, pair].T), shape), shape)
        values = shallow_tree(gradient, weight, 2)
        return float((values * gradient - values ** 2 * weight / 2).sum())

    best = sorted(combinations(range(len(edges)), 2), key=explained, reverse=True)[:pairs]
    model.boost(best, binned, labels, rounds // 3)
    return model


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn quality from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    The model is fitted on at most ``max_rows`` labelled documents, chosen
    by a hash of their id; only their figures reach the driver.
    """
    chosen = spread(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id", max_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", figures(F.col("text")).alias("figures"), F.col("quality").cast("double").alias("quality")) \
        .toPandas().sort_values("doc_id")
    data = np.array(rows["figures"].tolist(), float).reshape(-1, len(FIGURES))
    return fit_tables(data, rows["quality"].to_numpy(float))


def score(text: Column, model: AdditiveModel) -> Column:
    """Probability (0 to 1) that each whole text is of good quality; a null text is scored as an empty one."""

    def scores(rows: pa.Array) -> pa.Array:
        data = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FIGURES))
        return pa.array(model.scores(data), pa.float64())

    return F.arrow_udf(scores, "double")(figures(text))


ship_by_value(__name__)
