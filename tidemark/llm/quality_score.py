"""A learned quality score: random Fourier features, ridge regression, isotonic calibration.

Each text is reduced to a few statistics. Random cosines of them approximate a
Gaussian kernel, so that a linear fit over the cosines can follow curved borders
between good and bad texts. The fit needs only sums over the labelled rows, which
every task adds up by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import annotated, stored
from tidemark.llm.text import SPACED, Texts, Words, repeated

#: Random features.
FEATURES = 200
#: Weight of the ridge penalty, in labelled rows.
RIDGE = 1.0
#: Bins of raw scores, from -0.5 to 1.5, that the calibration is fitted on.
BINS = 500
#: One in so many labelled rows serves the calibration only.
CALIBRATION = 4

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>{}[]=\\/^~_@"))
_STOP = np.isin(_BYTES, list(b".,;:"))
_SHOUT = np.isin(_BYTES, list(b"!?"))
STATISTICS = 14


def _statistics(column: pa.Array) -> list[pa.Array]:
    texts = Texts(column)
    words = Words(texts, SPACED)
    data, n = texts.data, words.counts
    size, many = np.maximum(np.diff(texts.bounds), 1), np.maximum(n, 1)
    letters = np.maximum(texts.count(_UPPER[data] | _LOWER[data]), 1)
    by_row = lambda flags, rows: np.bincount(rows[flags], minlength=texts.rows)
    _, seen = repeated(words.rows, words.hashes)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    runs, at = words.runs(3)
    _, seen_run = repeated(words.rows[at], runs)
    lengths = words.ends - words.starts
    lines = texts.count(data == 10) + 1
    found = [
        np.log1p(n),
        np.log1p(size / many),
        np.log1p(many / lines),
        texts.count(_UPPER[data]) / letters,
        *(texts.count(kind[data]) / size for kind in (_DIGIT, _SYMBOL, _STOP, _SHOUT)),
        texts.count(data >= 128) / size,
        by_row(seen, words.rows) / many,
        by_row(again, words.rows) / many,
        by_row(seen_run, words.rows[at]) / many,
        by_row(lengths <= 3, words.rows) / many,
        by_row(lengths > 12, words.rows) / many,
    ]
    flat = pa.array(np.stack(found, axis=1).astype(np.float64).ravel())
    return [pa.ListArray.from_arrays(pa.array(np.arange(texts.rows + 1) * STATISTICS, pa.int32()), flat)]


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Lengths, character shares and repetition of every whole text, as ``statistics``."""
    return annotated(docs, _statistics, "statistics array<double>", keep)


@dataclass
class QualityModel:
    """Scaling of the statistics, the random features, their weights, and the calibration."""

    means: np.ndarray
    spreads: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def features(self, statistics: pa.Array) -> np.ndarray:
        """The random features of each row, and a constant one."""
        x = statistics.flatten().to_numpy().reshape(-1, STATISTICS)
        x = np.clip((x - self.means) / self.spreads, -5, 5)
        return np.hstack([np.cos(x @ self.directions + self.phases) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def bins(self, statistics: pa.Array) -> np.ndarray:
        """The bin of each row's uncalibrated score."""
        raw = self.features(statistics) @ self.weights
        return np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)


def isotonic(good: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """The rising shares that fit the bins best; bins without rows lie on the line between others."""
    blocks: list[list[float]] = []
    for k in np.flatnonzero(all_):
        blocks.append([good[k], all_[k], k, k])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + n, blocks[-1][2], last]
    if not blocks:
        return np.full(len(all_), 0.5)
    at = [x for *_, first, last in blocks for x in (first, last)]
    return np.interp(np.arange(len(all_)), at, np.repeat([g / n for g, n, *_ in blocks], 2))


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the score on all labelled rows.

    ``statistics`` has ``doc_id`` and ``statistics``; ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; rows with other values are passed over). Without labels every
    text gets 0.5.
    """
    draw = np.random.default_rng(3)
    moments = statistics.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col").alias("m"), F.stddev_pop("col").alias("s")).collect()
    means, spreads = np.zeros(STATISTICS), np.ones(STATISTICS)
    for row in moments:
        means[row["pos"]], spreads[row["pos"]] = row["m"], max(row["s"], 1e-3)
    directions = draw.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
    model = QualityModel(means, spreads, directions, draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.full(BINS, 0.5))

    marks = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    rows = stored(statistics.join(marks, "doc_id").select("doc_id", "statistics", "quality"), "labelled")
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0
    upper = np.triu_indices(FEATURES + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, targets = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            z = model.features(batch.column("statistics"))
            products += z.T @ z
            targets += z.T @ batch.column("quality").to_numpy()
        values = np.concatenate([products[upper], targets])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])

    total = rows.filter(~calibrates).mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    if not total.num_rows:
        return model
    values = np.zeros(total.num_rows)
    values[total["cell"].to_numpy()] = total["value"].to_numpy()
    products = np.zeros((FEATURES + 1, FEATURES + 1))
    products[upper] = values[: len(upper[0])]
    products = products + np.triu(products, 1).T
    model.weights = np.linalg.solve(products + RIDGE * np.eye(FEATURES + 1), values[len(upper[0]) :])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.bins(batch.column("statistics"))), batch.column("quality")], ["bin", "quality"])

    bins = rows.filter(calibrates).mapInArrow(binned, "bin long, quality double").groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
    good, all_ = np.zeros(BINS), np.zeros(BINS)
    for row in bins.collect():
        good[row["bin"]], all_[row["bin"]] = row["good"], row["n"]
    model.levels = isotonic(good, all_)
    return model


def score_texts(statistics: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row of ``statistics``."""
    sent = statistics.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column):
        flat = pa.array(np.concatenate(column.to_numpy())) if len(column) else pa.array([], pa.float64())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * STATISTICS, pa.int32()), flat)
        return type(column)(sent.value.levels[sent.value.bins(lists)])

    return statistics.withColumn("score", score("statistics")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
