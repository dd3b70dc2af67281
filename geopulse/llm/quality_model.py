"""A learned quality score for texts.

Statistics of the whole text (length, repetition, classes of characters) go through
random Fourier features, whose inner products approximate a Gaussian kernel, so a
linear ridge fit on them bends like a kernel machine but needs only one pass: every
partition sums its share of the normal equations, Spark adds the shares cell by
cell, and the driver solves one small system.  Isotonic regression on labelled texts
that the fit has not seen turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.arrow_batches import map_texts
from geopulse.llm.words import split_words, utf8

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SEED = 7
# Bytes counted together; each class gives one statistic, its share of the text.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "line_feed": b"\n", "stop": b".,;:", "shout": b"!?",
    "bar": b"|", "symbol": b"#*$%&<>@^~", "bracket": b"()[]{}/\\=_+-", "quote": b"\"'`", "not_ascii": bytes(range(128, 256)),
}
CLASS_OF_BYTE = np.array([[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)], float)


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of one text; all zero for null or a text without words."""
    words = split_words(text)
    if not words:
        return np.zeros(len(BYTE_CLASSES) + 7)
    n, raw = len(words), np.frombuffer(utf8(text), np.uint8)
    lines = text.split("\n")
    distinct = len(set(words))
    return np.concatenate([
        np.sqrt(np.bincount(raw, minlength=256) @ CLASS_OF_BYTE / len(raw)),
        [np.log1p(n), np.log1p(distinct), distinct / n, np.log(len(raw) / n), len(set(lines)) / len(lines),
         sum(map(bytes.__eq__, words, words[1:])) / n, np.log1p(max(map(len, words)))],
    ])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``stats`` array in place of the text column."""
    return map_texts(docs, text, lambda texts: [list(map(text_statistics, texts))], "stats array<double>")


@dataclass
class QualityModel:
    """A fitted score; ``steps`` and ``levels`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, with a constant."""
        rng = np.random.default_rng(SEED)
        directions = rng.normal(size=(stats.shape[1], FEATURES)) / KERNEL_WIDTH
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((stats - self.mean) / self.scale, -5, 5)
        return np.hstack([np.cos(x @ directions + shifts) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1; a little of the raw score keeps the order within a step."""
        raw = self.raw(stats)
        return 0.99 * np.interp(raw, self.steps, self.levels) + 0.01 * np.clip(raw, 0, 1)


def fit_quality_model(labelled: DataFrame) -> QualityModel | None:
    """Fit on ``stats, label`` (0 or 1) rows where ``calibrate`` is false, calibrate on the others.

    Returns None without any row to fit on.
    """
    fitting = labelled.where(~F.col("calibrate"))
    moments = fitting.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("scale")
    ).orderBy("i").toPandas()
    if moments.empty:
        return None
    size = FEATURES + 1
    model = QualityModel(moments["mean"].to_numpy(), np.maximum(moments["scale"].to_numpy(), 1e-6),
                         np.zeros(size), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    upper = np.triu_indices(size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This partition's share of Z'Z (upper half) and Z'y, as numbered cells."""
        products, targets, seen = np.zeros((size, size)), np.zeros(size), 0
        for batch in batches:
            z = model.features(np.stack(batch.column("stats").to_numpy(zero_copy_only=False)))
            products += z.T @ z
            targets += z.T @ batch.column("label").to_numpy()
            seen += len(z)
        if seen:
            cells = np.concatenate([products[upper], targets, [seen]])
            yield pa.record_batch({"cell": np.arange(len(cells), dtype=np.int32), "value": cells})

    shares = fitting.select("stats", F.col("label").cast("double").alias("label"))
    cells = shares.mapInArrow(sum_partition, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = cells.orderBy("cell").toPandas()["value"].to_numpy()
    products = np.zeros((size, size))
    products[upper] = values[:len(upper[0])]
    products = products + np.triu(products, 1).T + RIDGE * values[-1] / FEATURES * np.eye(size)
    model.weights = np.linalg.solve(products, values[len(upper[0]):-1])
    model.steps, model.levels = isotonic_curve(labelled.where("calibrate"), model)
    return model


def isotonic_curve(labelled: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve from raw score to share of label 1, from at most 1,201 score bins."""
    bins = labelled.select(F.round(F.greatest(F.lit(-0.1), F.least(F.lit(1.1), raw_score(model))), 3).alias("raw"), "label")
    counts = bins.groupBy("raw").agg(F.count("label").alias("n"), F.sum("label").alias("ones")).orderBy("raw").toPandas()
    if counts.empty:
        return model.steps, model.levels
    blocks: list[list[float]] = []  # [sum of raw * n, n, ones]
    for raw, n, ones in counts.itertuples(index=False):
        blocks.append([raw * n, n, ones])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 1], sums[:, 2] / sums[:, 1]


def raw_score(model: QualityModel) -> Column:
    return F.pandas_udf(lambda stats: pd.Series(model.raw(np.stack(stats.to_numpy()))), "double")("stats")


def quality_score(model: QualityModel | None) -> Column:
    """Score column over ``stats``; 0.5 for every text when nothing could be learned."""
    if model is None:
        return F.lit(0.5)
    return F.pandas_udf(lambda stats: pd.Series(model.score(np.stack(stats.to_numpy()))), "double")("stats")
