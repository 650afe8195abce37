"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

The n-grams (one to three letters of lower-case text, words set apart by a space) are hashed
to a fixed number of features. Follow-the-regularised-leader training with an elastic net
keeps the weights sparse, and a temperature fitted on rows kept aside calibrates the scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.llm.storage import batch_long_texts, evaluated_once
from docrecon.llm.words import series_chunks, text_chunks

FEATURES = 1 << 14
SAMPLE_ROWS = 4_000
LANGUAGE_ROWS = 200
UNKNOWN = "und"

_NOT_LETTERS = regex.compile(r"\P{L}+")


def letter_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams of the texts, and how many each text has."""
    plain = [f" {_NOT_LETTERS.sub(' ', t.decode().lower()).strip()} " for t in texts]
    plain = [t if len(t) > 2 else "" for t in plain]
    sizes = np.array([len(t) for t in plain], np.int64)
    codes = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32)
    pairs = codes * np.uint32(2654435761) + np.roll(codes, -1) * np.uint32(40503)
    triples = pairs * np.uint32(2246822519) + np.roll(codes, -2) * np.uint32(3266489917)
    grams = np.column_stack([codes * np.uint32(2654435769), pairs * np.uint32(2654435769), triples])
    # N-grams that would reach into the next text are left out: three of every text.
    inside, ends = np.ones(grams.shape, bool), np.cumsum(sizes)[sizes > 0]
    inside[ends - 1, 1:] = inside[ends - 2, 2] = False
    grams = grams[inside]
    return (grams ^ (grams >> np.uint32(15))) * np.uint32(2654435769) >> np.uint32(18), np.maximum(3 * sizes - 3, 0)


@dataclass
class LanguageModel:
    """``weights`` has a row per feature, inverse document frequency included, and a column per
    language; the last row is the intercept."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row per text; all 0 for a text without a letter."""
        grams, sizes = letter_ngrams(texts)
        some = sizes > 0
        logits = np.zeros((len(texts), len(self.languages)))
        if some.any():
            starts = (np.cumsum(sizes) - sizes)[some]
            for i in range(len(self.languages)):
                logits[some, i] = np.add.reduceat(self.weights[:-1, i][grams], starts)
        logits = (logits / np.maximum(sizes, 1)[:, None] + self.weights[-1]) / self.temperature
        return softmax(logits) * some[:, None]


def softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(-1, keepdims=True))
    return out / out.sum(-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 0.01, l2: float = 0.01, passes: int = 3) -> np.ndarray:
    """Weights by the per-coordinate FTRL-proximal rule. A row is (features, values); the last
    feature is the intercept, which every row has with value 1 and which is not penalised by l1."""
    z, n = np.zeros((FEATURES + 1, n_classes)), np.zeros((FEATURES + 1, n_classes))
    target = np.eye(n_classes)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for (at, values), wanted in zip(rows, classes, strict=True):
            now = weights(at)
            slope = values[:, None] * (softmax(values @ now) - target[wanted])
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * now
            n[at] = grown
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature with the least log loss on rows the weights were not fitted to."""
    if not len(classes):
        return 1.0
    grid = np.geomspace(0.02, 20, 120)
    loss = [-np.log(softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def count_features(docs: DataFrame) -> tuple[np.ndarray, int, dict[str, int]]:
    """In how many of the documents (``lang``, ``text``) each feature occurs, the number of
    documents, and how many texts with a letter each language has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen = np.zeros(FEATURES + 1, np.int64), np.zeros((64, FEATURES), bool)
        languages = Counter()
        for part, texts in text_chunks(batches):
            names = part.column("lang").to_pylist()
            for i in range(0, len(texts), 64):
                grams, sizes = letter_ngrams(texts[i:i + 64])
                seen[:] = False
                seen[np.repeat(np.arange(len(sizes)), sizes), grams] = True
                found[:-1] += seen.sum(0)
                found[-1] += len(sizes)
                languages.update(name for name, size in zip(names[i:i + 64], sizes, strict=True) if size)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*at.tolist(), *[None] * len(languages)], pa.int64()),
             pa.array([*[None] * len(at), *languages], pa.string()),
             pa.array([*found[at].tolist(), *languages.values()], pa.int64())], ["feature", "lang", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "feature long, lang string, n long")
    rows = counted.groupBy("feature", "lang").agg(F.sum("n").alias("n")).toPandas()
    features, languages = rows[rows.feature.notna()], rows[rows.feature.isna()]
    out = np.zeros(FEATURES + 1, np.int64)
    out[features.feature.to_numpy(np.int64)] = features.n.to_numpy(np.int64)
    return out[:-1], int(out[-1]), dict(zip(languages.lang, languages.n.tolist(), strict=True))


def rows_per_language(counts: Iterable[int], rows: int) -> int:
    """The bound for each language with which all of them together fill ``rows``, but at least ``LANGUAGE_ROWS``."""
    counts = sorted(counts)
    for i, n in enumerate(counts):
        share = rows // (len(counts) - i)
        if n > share:
            return max(share, LANGUAGE_ROWS)
        rows -= n
    return max(LANGUAGE_ROWS, *counts)


def train_language(docs: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text",
                   lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn the languages of the rows where ``may_learn`` holds and ``lang`` is not null.

    Document frequencies cover all those rows; the weights are fitted to about ``sample_rows``
    of them, picked by a hash. Each language has the same room in that sample, at least
    ``LANGUAGE_ROWS`` however many languages there are, and one with fewer rows gives them all, so
    rare languages are learned too. The intercepts then give every language its share of all
    rows again. None if there is no such row.
    """
    batch_long_texts(docs.sparkSession)
    known = docs.where(may_learn & F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.xxhash64(key, text).alias("order"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    seen_in, documents, counts = count_features(known)
    if not counts:
        return None
    weight = np.log((1 + documents) / (1 + seen_in)) + 1
    room = rows_per_language(counts.values(), sample_rows)
    # Hashes are spread evenly over all 64-bit numbers, so a bound on them takes a share of the rows without a sort.
    bounds = docs.sparkSession.createDataFrame(
        [(name, (2**64 - 1) * min(room, n) // n - 2**63) for name, n in counts.items()], "lang string, last long")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            grams, sizes = letter_ngrams(texts)
            found = [np.unique(g, return_counts=True) for g in np.split(grams, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), part.column("order"),
                 pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
                 pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))],
                ["lang", "rank", "features", "counts"])

    rows = (known.join(F.broadcast(bounds), "lang").where("order <= last").select("lang", "order", "text")
            .mapInArrow(measure, "lang string, rank long, features array<int>, counts array<int>").toPandas())
    rows = rows[[len(f) > 0 for f in rows.features]].sort_values(["rank", "lang"])
    languages = sorted(set(rows.lang))
    classes = np.searchsorted(languages, rows.lang.to_numpy(object).tolist())
    scale = np.append(weight * 20, 1.0)
    vectors = [(np.append(f, FEATURES), np.append(np.asarray(c) / sum(c) * scale[f], 1.0))
               for f, c in zip(rows.features, rows.counts, strict=True)]
    aside = rows.groupby("lang").cumcount().to_numpy() % 5 == 4
    weights = fit_ftrl([v for v, a in zip(vectors, aside, strict=True) if not a], classes[~aside], len(languages))
    logits = np.array([values @ weights[at] for (at, values), a in zip(vectors, aside, strict=True) if a])
    temperature = fit_temperature(logits, classes[aside])
    shares = np.array([counts[name] for name in languages]) / np.bincount(classes[~aside])
    weights[-1] += temperature * np.log(shares / shares.max())
    return LanguageModel(languages, (weights * scale[:, None]).astype(np.float32), temperature)


def identify(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    Texts that are null or have no letter get ``und`` and score 0, as do all without a model.
    """

    @F.pandas_udf("lang string, score double")
    def predict(column: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in column:
            if model is None:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            parts = [model.probabilities(chunk) for chunk in series_chunks(texts)]
            found = np.concatenate([np.zeros((0, len(model.languages))), *parts])
            best, score = found.argmax(1) if len(found) else [], found.max(1, initial=0)
            yield pd.DataFrame({"lang": [model.languages[b] if s > 0 else UNKNOWN
                                         for b, s in zip(best, score, strict=True)], "score": score})

    return evaluated_once(predict)(text)
