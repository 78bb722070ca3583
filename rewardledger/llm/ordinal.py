"""Quality classifier: ordinal cumulative-link regression on graded ratings.

Every text gets one score from hashed-text weights, and ordered thresholds cut the score line into
grades: P(grade <= k) = logistic(threshold_k - score). All grades share the weights, so a few ratings
of each are enough. The model gives the expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.names import spare_name
from rewardledger.llm.samples import labelled_sample
from rewardledger.llm.text_hash import Words, hash_spans, mix, slices
from rewardledger.llm.workers import prepare_workers

BITS = 16
#: Rated documents that the model is fitted on.
SAMPLE = 10_000
STEPS = 300
RATE = 0.1
DECAY = 1e-5

_CAPITALS, _REPEAT, _SHORT = (1 << BITS), (1 << BITS) + 1, (1 << BITS) + 2
WIDTH = (1 << BITS) + 3


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows ``(columns, values, starts)``; every text has an entry at least.

    Columns are hashed words and hashed separators between words, weighted by the square root of their
    share, then the shares of capitalised words and of words that repeat the one before, and a measure
    of shortness.
    """
    columns, values, sizes = [], [], []
    for _, run in slices(texts):
        words = Words(run, lower=False)
        gaps = hash_spans(words.data, words.ends[:-1], words.starts[1:]) if len(words.starts) else words.hashes
        word_columns = (mix(words.hashes) >> np.uint64(64 - BITS)).astype(np.int64)
        gap_columns = (mix(gaps ^ np.uint64(1)) >> np.uint64(64 - BITS)).astype(np.int64)
        first, second = words.data[words.starts], words.data[words.starts + 1]
        capitals = (first >= 65) & (first <= 90) & (second >= 65) & (second <= 90)
        repeats = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]]) if len(words.hashes) else capitals
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            n = b - a
            found, counts = np.unique(np.concatenate([word_columns[a:b], gap_columns[a:max(a, b - 1)]]), return_counts=True)
            columns += [found, [_CAPITALS, _REPEAT, _SHORT]]
            values += [np.sqrt(counts / max(n, 1)), [capitals[a:b].mean() if n else 0, repeats[a + 1:b].mean() if n > 1 else 0,
                                                     1 / np.sqrt(1 + n)]]
            sizes.append(len(found) + 3)
    return (np.concatenate([*columns, []]).astype(np.int32), np.concatenate([*values, []]).astype(np.float32),
            np.cumsum([0, *sizes])[:-1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class OrdinalModel:
    """Shared weights and ascending thresholds between ``grades``."""

    def __init__(self, grades: list, weights: np.ndarray, thresholds: np.ndarray):
        self.grades, self.weights, self.thresholds = grades, weights.astype(np.float32), thresholds

    def at_most(self, texts: list[str | None]) -> np.ndarray:
        """P(grade <= k) for each text and each grade but the last."""
        columns, values, starts = text_features(texts)
        scores = np.add.reduceat(self.weights[columns] * values, starts) if len(starts) else np.zeros(0)
        return _logistic(self.thresholds[None, :] - scores[:, None])


def fit(columns: np.ndarray, values: np.ndarray, starts: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood by Adam steps on all rows; the gaps between thresholds are kept positive by
    fitting their logarithms."""
    levels = np.unique(grades)
    y, last = np.searchsorted(levels, grades), len(levels) - 1
    if last < 1:
        return OrdinalModel(levels.tolist(), np.zeros(WIDTH), np.zeros(0))
    below = np.array([(y <= k).mean() for k in range(last)])
    thresholds = np.log(below / (1 - below))
    free = np.concatenate([np.zeros(WIDTH), thresholds[:1], np.log(np.diff(thresholds) + 1e-3)])
    rows = np.repeat(np.arange(len(starts)), np.diff([*starts, len(columns)]))
    speed, power = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, STEPS + 1):
        gaps = np.exp(free[WIDTH + 1:])
        cuts = free[WIDTH] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.add.reduceat(free[columns] * values, starts)
        upper = np.where(y < last, _logistic(cuts[np.minimum(y, last - 1)] - scores), 1.0)
        lower = np.where(y > 0, _logistic(cuts[np.maximum(y - 1, 0)] - scores), 0.0)
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance / len(y), lower * (1 - lower) / chance / len(y)
        slope = np.zeros_like(free)
        slope[:WIDTH] = np.bincount(columns, (up - down)[rows] * values, minlength=WIDTH) + DECAY * free[:WIDTH]
        by_cut = np.bincount(np.maximum(y - 1, 0), np.where(y > 0, down, 0), minlength=last)[:last] \
            - np.bincount(np.minimum(y, last - 1), np.where(y < last, up, 0), minlength=last)[:last]
        slope[WIDTH] = by_cut.sum()
        slope[WIDTH + 1:] = by_cut[::-1].cumsum()[::-1][1:] * gaps
        speed = 0.9 * speed + 0.1 * slope
        power = 0.999 * power + 0.001 * slope**2
        free -= RATE * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(levels.tolist(), free[:WIDTH], free[WIDTH] + np.concatenate([[0], np.cumsum(np.exp(free[WIDTH + 1:]))]))


def train(docs: DataFrame, ratings: DataFrame, grade_col: str, id_col: str = "doc_id", text_col: str = "text",
          sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` rated documents; ratings that are NULL or have no document don't count."""
    prepare_workers(docs.sparkSession)
    rated = ratings.where(F.col(grade_col).isNotNull()).select(id_col, F.col(grade_col).cast("double").alias("_grade"))

    @F.arrow_udf("struct<columns: array<int>, values: array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        columns, values, starts = text_features(texts.to_pylist())
        offsets = pa.array([*starts, len(columns)], pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(columns)),
                                           pa.ListArray.from_arrays(offsets, pa.array(values))], ["columns", "values"])

    table = (labelled_sample(docs, rated, sample, id_col, text_col).select(id_col, "_grade", features("text").alias("f"))
             .select(id_col, "_grade", "f.*").toArrow().sort_by(id_col))
    if not len(table):
        return OrdinalModel([0.0], np.zeros(WIDTH), np.zeros(0))
    columns, values = table["columns"].combine_chunks(), table["values"].combine_chunks()
    sizes = columns.value_lengths().to_numpy()
    return fit(columns.flatten().to_numpy(), values.flatten().to_numpy(), np.cumsum([0, *sizes])[:-1], table["_grade"].to_numpy())


def grade(docs: DataFrame, model: OrdinalModel, wanted: float, text_col: str = "text",
          names: tuple[str, str] = ("expected_grade", "tail_probability")) -> DataFrame:
    """``docs`` with the expected grade and the chance of grade ``wanted`` or more, in columns of the given
    ``names``; ``docs`` may not have columns of these names.

    NULL and empty texts are scored as texts without words. A model that saw a single grade expects
    that grade everywhere.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected_grade: double, tail_probability: double>")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        levels = np.array(known.grades, dtype=np.float64)
        at_most = np.column_stack([known.at_most(texts.to_pylist()), np.ones(len(texts))])
        chances = np.diff(at_most, axis=1, prepend=0)
        return pa.StructArray.from_arrays([pa.array(chances @ levels), pa.array(np.clip(chances[:, levels >= wanted].sum(axis=1), 0, 1))],
                                          ["expected_grade", "tail_probability"])

    taken = {c.lower() for c in docs.columns} & {n.lower() for n in names}
    if taken:
        raise ValueError(f"the table already has columns named {', '.join(sorted(taken))}")
    scored = spare_name(docs, "graded")
    return (docs.withColumn(scored, score(text_col)).withColumn(names[0], F.col(f"{scored}.expected_grade"))
            .withColumn(names[1], F.col(f"{scored}.tail_probability")).drop(scored))
