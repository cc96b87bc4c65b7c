"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few numbers: shares of symbols, capitals, short words,
repeats and the like. Each number has a lookup table of contributions, and so
have some pairs of numbers. Cyclic boosting learns them: round after round,
every table in turn takes a small step along a shallow tree over its bins. A
score is then a few table lookups and their sum, and every table can be read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.sources.tables import read_table

FEATURES = ["words", "word_length", "short_words", "distinct_words", "repeated_words", "capitals", "digits",
            "symbols", "bars", "full_stops", "distinct_lines", "line_length", "other_scripts"]
# Labelled documents that a model is fitted on, at most: they are drawn by a
# hash of their id, and their features meet on the driver (2 MB).
MAX_FIT_ROWS = 20_000
BYTE = np.arange(256)
CAPITAL, DIGIT = (BYTE >= 65) & (BYTE <= 90), (BYTE >= 48) & (BYTE <= 57)
SYMBOL = np.isin(BYTE, list(b"!#$%&*+/<=>@\\^_`{|}~"))


def text_features(text: str | None) -> list[float]:
    """The numbers of ``FEATURES``; all zero for a text without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, n)
    letters = int(lengths.sum())
    lines = raw.split(b"\n")
    share = lambda mask: float(counts[mask].sum()) / letters
    return [float(np.log(n)), letters / n, float((lengths <= 3).mean()), len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, share(CAPITAL), share(DIGIT), share(SYMBOL), counts[124] / n,
            counts[46] / n, len(set(lines)) / len(lines), n / len(lines), share(BYTE >= 128)]


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a shallow tree over ordered bins, fitted to their gradients."""
    total_g, total_w = gradient.sum(), weight.sum()
    value = np.full(len(gradient), total_g / (total_w + 1.0))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + 1.0) + (total_g - g) ** 2 / (total_w - w + 1.0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total_g**2 / (total_w + 1.0) + 1e-9:
            value = np.r_[_tree(gradient[:cut], weight[:cut], depth - 1),
                          _tree(gradient[cut:], weight[cut:], depth - 1)]
    return value


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best split of a two-way table into four blocks, and its gain."""
    def blocks(table: np.ndarray) -> np.ndarray:
        c = table.cumsum(0).cumsum(1)
        a, top, left = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([a, top - a, left - a, c[-1, -1] - top - left + a])

    g, w = blocks(gradient), blocks(weight)
    gain = (g**2 / (w + 1.0)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf = (g / (w + 1.0))[:, i, j]
    step = np.empty_like(gradient)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = leaf
    return step, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Lookup tables of single features and of pairs of features."""

    cuts: list[np.ndarray]
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, features[:, f], side="right") for f, c in enumerate(self.cuts)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of a good text, between 0 and 1."""
        bins = self.bins(features)
        total = self.base + sum(t[b] for t, b in zip(self.single, bins))
        total = total + sum(t[bins[i], bins[j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 120, rate: float = 0.15,
                       n_bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Fit the tables of single features first, then those of the pairs that
    still explain most."""
    cuts = [np.unique(np.quantile(f, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(f) else np.zeros(0)
            for f in features.T]
    rate_1 = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(cuts, float(np.log(rate_1 / (1 - rate_1))), [np.zeros(len(c) + 1) for c in cuts])
    if not len(labels):
        return model
    bins, total = model.bins(features), np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.single):
            g, w = (np.bincount(bins[f], x, len(table)) for x in slopes())
            step = rate * _tree(g, w, depth=2)
            table += step
            total += step[bins[f]]

    def pair_step(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(cuts[i]) + 1, len(cuts[j]) + 1
        g, w = (np.bincount(bins[i] * shape[1] + bins[j], x, shape[0] * shape[1]).reshape(shape) for x in slopes())
        return _quadrants(g, w)

    usable = [(i, j) for i, j in combinations(range(len(cuts)), 2) if len(cuts[i]) and len(cuts[j])]
    best = sorted(usable, key=lambda p: -pair_step(*p)[1])[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(cuts[i]) + 1, len(cuts[j]) + 1)) for i, j in best}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * pair_step(i, j)[0]
            table += step
            total += step[bins[i], bins[j]]
    return model


def feature_table(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> AdditiveModel:
    """Learn from labelled documents what marks a good text.

    ``labels`` has the columns doc_id and quality (0 or 1); rows with a null
    in either count for nothing, and of several labels of a document the best
    counts. Only texts are looked at, never ids, languages or sources.
    """
    sample = (labels.filter("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "quality": rows["quality"],
                                "features": list(feature_table(rows["text"]))})

    # The sample is bounded, so it goes to the documents, not they to it.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
            .mapInPandas(measure, "doc_id long, quality int, features array<double>").toPandas().sort_values("doc_id"))
    return fit_additive_model(np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES)),
                              rows["quality"].to_numpy(float))


def quality_score(model: AdditiveModel) -> Callable[[Column | str], Column]:
    """A column function from a text to its score; an empty or null text has
    the score that the model gives to no words at all."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(feature_table(texts)))

    return F.pandas_udf(score, "double")


def run_document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
