"""A quality classifier: regularised quadratic discriminant analysis over document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpointed

_BYTES = np.arange(256)
_KINDS = np.stack(
    [
        np.isin(_BYTES, list(b"#*$%&|<>")),
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:?")),
        _BYTES == 33,
        _BYTES == 10,
        (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),
        (_BYTES < 32) & ~np.isin(_BYTES, [9, 10, 13]),
    ]
).astype(float)
N_STATISTICS = len(_KINDS) + 7


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; those of an empty text for null."""
    data = (text or "").encode()
    words = data.split()
    n, size = len(words) + 1, len(data) + 1
    shares = _KINDS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size
    lines = [x for x in data.split(b"\n") if x]
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    other = [
        (1 + len(set(lines))) / (1 + len(lines)),
        (1 + len(counts)) / n,
        (1 + pairs) / n,
        max(counts.values(), default=0) / n,
    ]
    return np.concatenate(
        [np.log(shares + 0.002), np.log(np.array(other) + 0.01), [np.log(size), np.log(n), np.log(size / n)]]
    )


def statistics_of(column: str) -> Column:
    """:func:`statistics` of a text column."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return measure(column)


@dataclass(frozen=True)
class Discriminant:
    """Gaussian densities of the two classes, with the inverse Cholesky factors of their covariances."""

    log_prior: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    log_det: np.ndarray

    @classmethod
    def fit(cls, n: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
        """From each class's row count, sums and sums of products.

        Each covariance is drawn towards the diagonal of the one of all rows, which
        also keeps it invertible. Class counts are smoothed, so a missing class is no error.
        """
        d = sums.shape[1]
        total = max(n.sum(), 1)
        mean = sums.sum(0) / total
        spread = np.diag(np.diag(products.sum(0) / total - np.outer(mean, mean)).clip(0) + 1e-3)
        means, whiteners, log_det = [], [], []
        for k in range(2):
            own = (sums[k] + mean) / (n[k] + 1)
            cov = (products[k] - np.outer(own, sums[k]) - np.outer(sums[k], own) + n[k] * np.outer(own, own) + d * spread) / (n[k] + d)
            lower = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * spread)
            means.append(own)
            whiteners.append(np.linalg.inv(lower))
            log_det.append(2 * np.log(np.diag(lower)).sum())
        return cls(np.log((n + 1) / (n.sum() + 2)), np.array(means), np.array(whiteners), np.array(log_det))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        distance = [(((rows - m) @ w.T) ** 2).sum(axis=1) for m, w in zip(self.means, self.whiteners)]
        density = [p - (q + x) / 2 for p, q, x in zip(self.log_prior, self.log_det, distance)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per class and place, the partial sums of a task: count, sums and products in one row of numbers."""
    sums = np.zeros((2, 1 + N_STATISTICS + N_STATISTICS**2))
    for batch in batches:
        rows = np.stack(batch["statistics"]) if len(batch) else np.empty((0, N_STATISTICS))
        for k in range(2):
            x = rows[batch["label"].to_numpy() == k]
            sums[k] += np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])
    at = np.indices(sums.shape)
    yield pd.DataFrame({"label": at[0].ravel(), "place": at[1].ravel(), "value": sums.ravel()})


def fit(measured: DataFrame, labels: DataFrame, label: str = "quality") -> Discriminant:
    """Learns from all rows of ``measured`` (``doc_id, statistics``) that ``labels`` marks 0 or 1."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    parts = measured.join(known, "doc_id").select("statistics", "label").mapInPandas(_moments, "label int, place int, value double")
    sums = np.zeros((2, 1 + N_STATISTICS + N_STATISTICS**2))
    for row in parts.groupBy("label", "place").agg(F.sum("value").alias("value")).collect():  # of fixed size
        sums[row["label"], row["place"]] = row["value"]
    return Discriminant.fit(sums[:, 0], sums[:, 1 : 1 + N_STATISTICS], sums[:, 1 + N_STATISTICS :].reshape(2, N_STATISTICS, -1))


def score_column(model: Discriminant, of: str) -> Column:
    """The model's score of a column of statistics."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype=float)

    return score(of)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of every document.

    ``labels`` (``doc_id, quality``) are the rows to learn from. Only statistics of the whole
    text enter a score; null counts as empty. Without labels all scores are one half
    or near it. Repeated rows are scored each.
    """
    measured = checkpointed(docs.select("doc_id", statistics_of("text").alias("statistics")))
    return measured.select("doc_id", score_column(fit(measured, labels), "statistics").alias("score"))


def without_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents with a score of at least ``least``, all columns kept."""
    # Kept first, so that no task needs one Python worker to measure and a second one to learn.
    measured = checkpointed(docs.select("doc_id", statistics_of("text").alias("statistics")))
    model = fit(measured, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(texts.map(statistics))) if len(texts) else [], dtype=float)

    return docs.filter(score("text") >= least)
