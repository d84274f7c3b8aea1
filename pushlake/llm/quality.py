"""Scoring texts for quality by learning which of two documents is the better one.

Pairs of a good and a poor document are compared as in a tournament: the odds
that one wins depend on the difference of their scores, which are weighted sums
of measurements of the text (how much of it is symbols, capitals, repetition
and so on). The scores rank documents; the share of poor documents among the
labelled ones then says where in the ranking they begin.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushlake.operators.numbering import number_rows
from pushlake.session import materialize

# Fewer texts than this many are compared in several pairs each.
MIN_PAIRS = 40_000
WINDOW = 100
# No measurement counts for more than this many standard deviations.
LIMIT = 3.0
# Scores from here on are good.
GOOD_FROM = 0.3

LETTER, CAPITAL, DIGIT, SPACE, STOP, SYMBOL = range(6)
# Marks of ordinary sentences; all others count as symbols.
SENTENCE_MARKS = set(".,;:?'\"()-–—…’“”«»¿¡、。，；：？「」")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, SYMBOL, dtype=np.uint8)
    for code in range(len(kinds)):
        character, category = chr(code), unicodedata.category(chr(code))
        if category == "Lu":
            kinds[code] = CAPITAL
        elif category[0] in "LM":
            kinds[code] = LETTER
        elif category[0] == "N":
            kinds[code] = DIGIT
        elif character.isspace():
            kinds[code] = SPACE
        elif character in SENTENCE_MARKS:
            kinds[code] = STOP
    return kinds


def measure(text: str | None) -> list[float]:
    """What a text is like, whatever its length; all zeros if it has no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * 11
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.bincount(_kinds()[codes], minlength=6)
    letters, visible = max(1, counts[LETTER] + counts[CAPITAL]), len(codes) - counts[SPACE]
    windows = [words[i : i + WINDOW] for i in range(0, len(words), WINDOW)]
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        counts[CAPITAL] / letters,
        counts[DIGIT] / visible,
        counts[STOP] / visible,
        counts[SYMBOL] / visible,
        float(counts[SYMBOL] > 0),
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        1 - sum(len(set(window)) for window in windows) / len(words),
        1 - len(set(lines)) / len(lines),
        min(visible / len(words), 30.0),
        min(len(words) / len(lines), 100.0),
        float(np.log(len(words))),
    ]


@dataclass
class QualityModel:
    """Scores are weighted measurements, shifted so that good documents reach `GOOD_FROM`."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    shift: float

    def strength(self, measured: np.ndarray) -> np.ndarray:
        return np.clip((measured - self.mean) / self.spread, -LIMIT, LIMIT) @ self.weights

    def score(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strength(measured) + self.shift, -50, 50)))


def _constant(share_good: float) -> QualityModel:
    """All texts score alike: the share of good ones."""
    size, share = len(measure(None)), float(np.clip(share_good, 1e-4, 1 - 1e-4))
    return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), float(np.log(share / (1 - share))))


def _pairs(rows: DataFrame, good: int, poor: int, model: QualityModel) -> DataFrame:
    """The `difference` of scaled measurements, good less poor, of pairs that every text of `rows` takes part in.

    Texts of the rarer label meet several of the other one. Small tables go
    round repeatedly, with other partners each time, up to `MIN_PAIRS`.
    """
    order = [F.xxhash64("doc_id", "measured")]
    winners = number_rows(rows.where("good"), order, "place").select((F.col("place") - 1).alias("winner"), F.col("measured").alias("won"))
    losers = number_rows(rows.where("NOT good"), order, "place").select((F.col("place") - 1).alias("loser"), F.col("measured").alias("lost"))
    most = max(good, poor)
    rounds = min(-(-MIN_PAIRS // most), min(good, poor))
    met = rows.sparkSession.range(rounds * most).select(
        F.expr(f"id % {most} % {good}").alias("winner"), F.expr(f"(id % {most} + id div {most}) % {poor}").alias("loser")
    )

    def scaled(column: str, i: int) -> Column:
        value = (F.col(column)[i] - float(model.mean[i])) / float(model.spread[i])
        return F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), value))

    difference = F.array(*[scaled("won", i) - scaled("lost", i) for i in range(len(model.mean))])
    return materialize(met.join(winners, "winner").join(losers, "loser").select(difference.alias("difference")))


def _learn_weights(pairs: DataFrame, size: int, penalty: float) -> np.ndarray:
    """The weights under which the good texts of `pairs` most likely win.

    Each step sums slope and curvature over all pairs, in one row per task.
    """
    weights = np.zeros(size)
    for _ in range(30):

        def sums(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                if len(batch):
                    difference = np.stack(batch["difference"].to_numpy())
                    lost = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
                    curve = (difference * (lost * (1 - lost))[:, None]).T @ difference
                    total += np.concatenate([[len(batch)], difference.T @ lost, curve.ravel()])
            yield pd.DataFrame({"sums": [total]})

        total = np.sum([row.sums for row in pairs.mapInPandas(sums, "sums array<double>").collect()], axis=0)
        gradient = -total[1 : 1 + size] / total[0] + penalty * weights
        curve = total[1 + size :].reshape(size, size) / total[0] + penalty * np.eye(size)
        step = np.linalg.solve(curve, gradient)
        # Large first steps would overshoot where the labels separate well.
        weights = weights - step * min(1.0, 2.0 / max(1e-12, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, penalty: float = 0.001) -> QualityModel:
    """Learn from `labels` (`doc_id, quality`) and the texts of `docs`, all that have a label.

    Null labels count for nothing; an id with several labels counts as poor if
    one says so. The scores of as many texts as are poor lie below `GOOD_FROM`.
    Without texts of both labels all texts score alike.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(text) for text in texts])

    # Measured before the join, so that no text is shuffled.
    rows = materialize(docs.select("doc_id", measured("text").alias("measured")).join(known, "doc_id"))
    size = len(measure(None))
    columns = [F.col("measured")[i] for i in range(size)]
    found = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    good, poor = found[:2]
    if not good or not poor:
        return _constant(0.0 if poor else 1.0)
    mean, spread = np.array(found[2 : 2 + size]), np.array(found[2 + size :])
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), np.zeros(size), 0.0)
    model.weights = _learn_weights(_pairs(rows, good, poor, model), size, penalty)

    @F.pandas_udf("double")
    def strength(values: pd.Series) -> pd.Series:
        return pd.Series(model.strength(np.stack(values.to_numpy())) if len(values) else [], dtype="float64")

    # Many copies of a text have one strength. Their ids spread them over several tasks.
    ranked = number_rows(rows.select("doc_id", strength("measured").alias("strength")), [F.col("strength"), F.col("doc_id")], "place")
    threshold = ranked.where(F.col("place").isin(poor, poor + 1)).agg(F.avg("strength")).first()[0]
    model.shift = float(np.log(GOOD_FROM / (1 - GOOD_FROM)) - threshold)
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """`docs` with a score from 0 to 1 in `column`, replaced if it exists; higher is better.

    Texts without words, null ones included, all get the same score.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measure(text) for text in texts]).reshape(len(texts), -1)), dtype="float64")

    return docs.withColumn(column, score("text"))
