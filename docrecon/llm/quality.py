"""Text quality as a Bradley-Terry ranking learned from all labelled documents.

Every labelled document meets one common opponent: a good one wins and a bad one loses. The
model learns one weight per text feature and the opponent's strength by logistic loss. Each step
adds up its sums over all documents where they are, so only sums reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.llm.storage import batch_long_texts, evaluated_once, saved
from docrecon.llm.words import mix, ngram_hashes, series_chunks, split_words, text_chunks

MOST_STEPS = 50

_BYTES = np.arange(256)
_CLASSES = [
    np.isin(_BYTES, np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)),
    np.isin(_BYTES, np.frombuffer(b"0123456789", np.uint8)),
    np.isin(_BYTES, np.frombuffer(b".,", np.uint8)),
    (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, np.frombuffer(
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.,", np.uint8)),
    _BYTES == 10,
    _BYTES > 127,
]


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of numbers per text: length, word length, kinds of characters, repetition.

    Every number is defined for an empty text, where counts and shares are 0.
    """
    words = split_words(texts)
    n = len(texts)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    ends = np.cumsum([1, *(len(t) + 1 for t in texts)])
    size = np.maximum(np.diff(ends) - 1, 1)

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    def repeated(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Number of hashes in each text that occurred in it before."""
        _, first = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)
        return np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    owner = words.owner
    runs = ngram_hashes(words.hashes, 5)
    inside = owner[:len(runs)] == owner[len(owner) - len(runs):]
    next_same = np.concatenate([(words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]), [False]])
    shares = [per_text(kind[words.data], ends) / size for kind in _CLASSES]
    columns = [
        np.log1p(count), per_text(words.ends - words.starts, words.first) / some,
        *shares, *(np.sqrt(s) for s in shares),
        repeated(words.hashes, owner) / some,
        repeated(runs[inside], owner[:len(runs)][inside]) / some,
        per_text(next_same[:len(owner)], words.first) / some,
    ]
    return np.column_stack(columns)


@dataclass
class QualityModel:
    """A document's strength is its standardised features times ``weights``; ``cut`` is the
    common opponent's strength, which scores one half."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.hstack([x, x * x])

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.standardised(features) @ self.weights

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Between 0 and 1; a half or more means good."""
        return 1 / (1 + np.exp(np.clip(self.cut - self.strength(text_features(texts)), -500, 500)))


def add_up(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``measure(good, x)`` over all batches of ``rows``; None if there are no rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                part = measure(batch.column("good").to_numpy(zero_copy_only=False) == 1, x)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    parts = [row.total for row in rows.mapInArrow(add, "total array<double>").collect()]
    return np.sum(parts, axis=0) if parts else None


def fit(rows: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Fit weights and cut on all ``rows`` (``good``, and features ``x``) by Newton's method.

    Without both kinds there is nothing to prefer: all weights stay 0 and every text scores
    one half.
    """
    size = text_features([]).shape[1]
    model = QualityModel(np.zeros(size), np.ones(size), np.zeros(2 * size))
    sums = add_up(rows, lambda good, x: np.concatenate([[len(good), good.sum()], x.sum(0), (x * x).sum(0)]))
    if sums is None or sums[1] in (0, sums[0]):
        return model
    n, (mean, square) = sums[0], np.split(sums[2:] / sums[0], 2)
    model.mean, model.scale = mean, np.maximum(np.sqrt(np.maximum(square - mean * mean, 0)), 1e-6)
    held = np.append(np.full(2 * size, penalty), 0)
    weights, step, last = np.zeros(2 * size + 1), np.zeros(2 * size + 1), np.inf

    def measure(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        x = np.hstack([model.standardised(x), np.ones((len(x), 1))])
        strength = x @ weights
        wins = 1 / (1 + np.exp(-np.clip(strength, -500, 500)))
        loss = np.logaddexp(0, np.where(good, -strength, strength)).sum()
        return np.concatenate([[loss], (good - wins) @ x, ((x * (wins * (1 - wins))[:, None]).T @ x).ravel()])

    for _ in range(MOST_STEPS):
        sums = add_up(rows, measure) / n
        loss = sums[0] + (held * weights * weights).sum() / 2
        if loss > last + 1e-12:
            # The step went too far.
            step = step / 2
            weights = weights - step
            continue
        last, slope = loss, sums[1:len(weights) + 1] - held * weights
        bend = sums[len(weights) + 1:].reshape(len(weights), -1) + np.diag(held + 1e-9)
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    model.weights, model.cut = weights[:-1], -float(weights[-1])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> QualityModel:
    """Learn from every labelled document.

    ``may_learn`` is a condition on ``labels``. Rows with a null key or label are left out.
    """
    batch_long_texts(docs.sparkSession)
    rows = (labels.where(may_learn & F.col(key).isNotNull() & F.col(label).isNotNull())
            .select(F.col(key).alias("id"), F.col(label).cast("int").alias("good")).dropDuplicates(["id"]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(list(text_features(texts)), pa.list_(pa.float64()))], ["id", "x"])

    # Measured before the join, so that it never shuffles texts.
    measured = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        measure, f"id {docs.schema[key].dataType.simpleString()}, x array<double>")
    return fit(saved(measured.join(rows, "id").select("good", "x"), "quality-features"))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` (0 to 1) of every whole text. Null texts score like empty ones; every
    row is scored, repeated ones too; other columns are not read."""

    batch_long_texts(docs.sparkSession)

    @F.pandas_udf("double")
    def score(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in column:
            parts = [model.score(chunk) for chunk in series_chunks(texts)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.select(F.col(key), evaluated_once(score)(F.col(text)).alias("score"))
