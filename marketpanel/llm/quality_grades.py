"""A quality classifier for graded ratings: ordinal regression on hashed words.

One weight per hashed feature gives a text a score; ordered thresholds cut the
score into grades (cumulative logits). The score's distance to the thresholds
gives the chance of each grade, and so the expected grade and the chance of
the top grade.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 18
REMEMBERED = 500_000


class FeatureOf(dict):
    """The hashed feature of a word, lower-cased; remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = zlib.crc32(word.lower()) >> (32 - BITS)
        return n


FEATURE_OF = FeatureOf()


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a whole text.

    Its words, and in steps of a tenth how many words are distinct, how many
    are in capitals and how many are single marks. None for no words.
    """
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, np.int32)
    distinct = set(words)
    capitals = sum(map(bytes.isupper, distinct)) / len(distinct)
    symbols = sum(words.count(w) for w in (b"|", b"*", b"#", b"-") if w in distinct)
    shape = (f"distinct {10 * len(distinct) // len(words)}", f"capitals {int(10 * capitals)}", f"symbols {10 * symbols // len(words)}")
    return np.unique(np.fromiter([*map(FEATURE_OF.__getitem__, distinct), *(FEATURE_OF[s.encode()] for s in shape)], np.int32))


@F.arrow_udf(T.BinaryType())
def features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py()).tobytes() for t in texts], pa.binary())


def length_scale(rows: list[np.ndarray]) -> np.ndarray:
    """Damps the sum over a long text's many features, but not so far that a few telling words drown."""
    return np.maximum(1.0, [len(r) for r in rows]) ** -0.25


@dataclass
class GradeModel:
    """Weights by feature, a threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() for r in rows]) * length_scale(rows)

    def at_least(self, rows: list[np.ndarray]) -> np.ndarray:
        """Per text and threshold: the chance of a grade above it."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.scores(rows)[:, None], -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.3, decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood of the cumulative logits, by gradient steps scaled per weight.

    Features seen in fewer than ten texts get no weight.
    """
    levels = int(grades.max()) if len(grades) else 0
    flat = np.concatenate([*rows, np.zeros(0, np.int32)])
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    often = np.bincount(flat, minlength=1 << BITS) >= 10
    size = length_scale(rows)
    flat, owner = flat[often[flat]], owner[often[flat]]
    above = (grades[:, None] > np.arange(levels)).astype(float)
    share = np.clip(above.mean(axis=0), 0.01, 0.99)
    thresholds = np.log((1 - share) / share)
    weights, seen = np.zeros(1 << BITS), np.full(1 << BITS, 1e-8)
    for _ in range(steps if levels else 0):
        score = np.bincount(owner, weights[flat], len(rows)) * size
        cumulative = 1 / (1 + np.exp(thresholds - score[:, None]))
        edges = np.hstack([np.ones((len(rows), 1)), cumulative, np.zeros((len(rows), 1))])
        slopes = edges * (1 - edges)
        at = np.arange(len(rows)), grades
        upper, lower = edges[at], edges[at[0], grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        pull = (slopes[at] - slopes[at[0], grades + 1]) / chance
        gradient = np.bincount(flat, (pull * size)[owner], 1 << BITS) - decay * len(rows) * weights
        seen += gradient**2
        weights += rate * gradient / np.sqrt(seen)
        for k in range(levels):
            side = (grades == k) * 1.0 - (grades == k + 1)
            thresholds[k] += rate * np.mean(side * slopes[:, k + 1] / chance)
        thresholds = np.maximum.accumulate(thresholds)
    return GradeModel(weights.astype(np.float32), thresholds)


def rated_features(docs: DataFrame, ratings: DataFrame, id_column: str, text_column: str, rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of at most ``rows`` rated documents, chosen by a hash of the id."""
    sample = ratings.select(F.col(id_column).alias("rated"), F.col("grade").cast("int").alias("grade")).dropna()
    sample = sample.orderBy(F.xxhash64("rated"), "rated", "grade").limit(rows)
    d = docs.select(F.col(id_column).alias("rated"), F.col(text_column).alias("text"))
    # The sample's size is bounded by ``rows``.
    found = d.join(F.broadcast(sample), "rated").select("rated", "grade", features("text").alias("features")).collect()
    found.sort(key=lambda r: (r["rated"], r["grade"], r["features"]))
    return [np.frombuffer(r["features"], np.int32) for r in found], np.array([r["grade"] for r in found], int)


def grade_documents(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text", train_rows: int = 6000, select_from: float = 0.5) -> DataFrame:
    """Grade every document by a model fitted to rated ones.

    ``ratings`` has the document's id and an integer ``grade`` from 0, higher
    is better. The model is fitted on at most ``train_rows`` ratings. Returns
    id, ``expected_grade``, ``top_chance`` (of the highest grade) and
    ``selected`` (a top chance of ``select_from`` or more). Texts that are null
    or without words get a score of zero; without any ratings, or with one
    grade only, nothing is told apart: the expected grade is 0 and the top
    chance 1. One result for each input row; other columns are ignored.
    """
    model = fit(*rated_features(docs, ratings, id_column, text_column, train_rows))
    return docs.select(F.col(id_column).alias("id"), grades_by(docs.sparkSession, model)(text_column).alias("g")).select(
        "id", "g.*", (F.col("g.top_chance") >= select_from).alias("selected")
    )


def grades_by(spark: SparkSession, model: GradeModel) -> Callable[[str], Column]:
    """A column function that grades texts; the model is broadcast, its size set by ``BITS``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType().add("expected_grade", T.DoubleType()).add("top_chance", T.DoubleType()))
    def grade(texts: pa.Array) -> pa.Array:
        chances = shared.value.at_least([text_features(t.as_py()) for t in texts])
        top = chances[:, -1] if chances.shape[1] else np.ones(len(texts))
        return pa.StructArray.from_arrays([pa.array(chances.sum(axis=1), pa.float64()), pa.array(top, pa.float64())], ["expected_grade", "top_chance"])

    return grade
