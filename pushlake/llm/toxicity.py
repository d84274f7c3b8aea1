"""Scoring texts for toxicity with a linear classifier over character n-grams.

Each n-gram that occurs in a text is a feature whose value is its naive Bayes
log-count ratio, how much commoner it is in toxic texts than in others; a
logistic regression over these values gives the score. The model is small and
fixed in size, so scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
SIZES = (4, 5, 6)
MAX_TEXTS = 3000
# Chance exceeds this about once in 400,000 features.
LEAST_CHI_SQUARE = 22.0


class NgramReader:
    """Turns a text into the distinct buckets of its character n-grams."""

    def __init__(self) -> None:
        self.latest = np.zeros(BUCKETS, dtype=np.int32)

    def buckets(self, text: str | None) -> np.ndarray:
        """Buckets of the lower-cased text's n-grams, white space counting as one space."""
        spaced = f" {' '.join((text or '').lower().split())} "
        codes = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        found, rolling = [], codes
        for size in range(2, max(SIZES) + 1):
            if len(codes) < size:
                break
            rolling = rolling[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
            if size in SIZES:
                spread = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
                found.append(spread >> np.uint32(12))
        if not found:
            return np.empty(0, dtype=np.int64)
        every = np.concatenate(found).astype(np.int64)
        places = np.arange(len(every), dtype=np.int32)
        self.latest[every] = places
        return every[self.latest[every] == places]


@dataclass
class ToxicityModel:
    """`weights` has one value per bucket, the product of ratio and coefficient."""

    weights: np.ndarray
    intercept: float

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[buckets].sum() + self.intercept, -50, 50))))


def _chi_square(in_toxic: np.ndarray, in_others: np.ndarray, n_toxic: int, n_others: int) -> np.ndarray:
    """How surely texts with a feature differ in label from those without, per feature."""
    n, having = n_toxic + n_others, in_toxic + in_others
    excess = in_toxic * float(n_others) - in_others * float(n_toxic)
    return n * excess**2 / np.maximum(float(n_toxic * n_others) * having * (n - having), 1)


def fit_texts(texts: list[str | None], toxic: np.ndarray, share: float, steps: int = 80, penalty: float = 0.02) -> ToxicityModel:
    """Fit on labelled texts. `share` is how common toxic texts are where the model is used.

    Without texts of both labels every text scores `share`.
    """
    share = float(np.clip(share, 1e-4, 1 - 1e-4))
    prior = np.log(share / (1 - share))
    toxic = np.asarray(toxic, dtype=bool)
    if not len(texts) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), prior)
    reader = NgramReader()
    rows = [reader.buckets(text) for text in texts]
    counts = [
        np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == label]), minlength=BUCKETS)
        for label in (True, False)
    ]
    ratio = np.log((counts[0] + 1) / (counts[0].sum() + BUCKETS)) - np.log((counts[1] + 1) / (counts[1].sum() + BUCKETS))
    # Of a million n-grams many differ between the labels by chance alone.
    ratio[_chi_square(*counts, int(toxic.sum()), int((~toxic).sum())) < LEAST_CHI_SQUARE] = 0
    rows = [r[ratio[r] != 0] for r in rows]
    used, column = np.unique(np.concatenate(rows), return_inverse=True)
    if not len(used):
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), prior)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = ratio[used]
    values = value[column]
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    coefficient, intercept = np.zeros(len(used)), 0.0
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, coefficient[column] * values, minlength=len(rows)) + intercept
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic)
        gradient = np.bincount(column, error[row], minlength=len(used)) * value + penalty * coefficient / len(used) ** 0.5
        gradient = np.append(gradient, error.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        coefficient, intercept = coefficient - move[:-1], intercept - move[-1]
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = coefficient * value
    # Both labels weigh the same in the fit; the prior puts their real shares back.
    return ToxicityModel(weights, float(intercept + prior))


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from `labels` (`doc_id, toxic`) and the texts of `docs`.

    At most `max_texts` texts are read, half of them toxic where there are
    enough, chosen by a hash of the id. Labels that are null count for nothing;
    an id with several labels counts as toxic if one says so.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic").orderBy(order, "doc_id").limit(max_texts // 2).union(
        known.where("NOT toxic").orderBy(order, "doc_id").limit(max_texts // 2)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "text").limit(max_texts)
    sample = rows.select("text", "toxic").toPandas()
    return fit_texts(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=bool), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """`docs` with a score from 0 to 1 in `column`, replaced if it exists; higher is likelier toxic.

    Null and empty texts have no n-grams and get the model's base score.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = NgramReader()
        loaded = ToxicityModel(*shared.value)
        for batch in texts:
            yield pd.Series([loaded.score(own.buckets(text)) for text in batch], dtype="float64")

    return docs.withColumn(column, score("text"))
