"""Quality grades by ordinal regression on hashed text features.

All grades share one set of feature weights; ordered thresholds on their sum
separate the grades (a cumulative-link model).  The fitted model gives the
expected grade of a text and the probability of the best grade, by which
texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import slices
from tablewright.llm.toxicity import held_out
from tablewright.sources.tables import read_table

#: Slots of the hashed byte trigrams.
SLOTS = 4096
#: Letters count as one of two kinds and digits as one, so that features tell how a text is written rather than what it says.
SHAPE = bytes(97 if chr(b).islower() or b >= 0x80 else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b for b in range(256))


@dataclass
class GradeModel:
    """Feature weights, ordered thresholds between the grades, and the grades' values."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def features(texts: list[str | None]) -> np.ndarray:
    """Square roots of the shares of hashed trigrams, of the text as it is and of its shape."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for k, text in enumerate(texts):
        data = (text or "").encode()
        for salt, form in enumerate((data, data.translate(SHAPE))):
            b = np.frombuffer(b" " + form + b" ", np.uint8).astype(np.uint32)
            slot = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) + np.uint32(salt << 24)) * np.uint32(2654435761) >> np.uint32(20) if len(b) > 2 else b[:0]
            out[k] += np.bincount(slot, minlength=SLOTS)
    total = out.sum(axis=1, keepdims=True)
    return np.sqrt(out / np.maximum(total, 1))


def above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of a grade above each threshold."""
    return 1 / (1 + np.exp(-np.clip(scores[:, None] - thresholds[None, :], -30, 30)))


def train(texts: list[str], ratings: list[int], rounds: int = 400, ridge: float = 1e-3) -> GradeModel:
    """Fit weights and thresholds by gradient steps on the likelihood of the ratings."""
    grades, level = np.unique(np.array(ratings, dtype=np.float64), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(np.zeros(SLOTS), np.empty(0), grades if len(grades) else np.zeros(1))
    design = features(texts)
    # Thresholds start where the grades' shares put them; their gaps stay positive as exponentials.
    share = np.array([(level >= k).mean() for k in range(1, len(grades))])
    start = -np.log(share / (1 - share))
    values = np.concatenate([np.zeros(SLOTS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(level))
    for step in range(1, rounds + 1):
        weights, gaps = values[:SLOTS], np.exp(values[SLOTS + 1:])
        thresholds = values[SLOTS] + np.append(0, np.cumsum(gaps))
        p = np.column_stack([np.ones(len(level)), above(design @ weights.astype(np.float32), thresholds), np.zeros(len(level))])
        likely = np.maximum(p[rows, level] - p[rows, level + 1], 1e-9)
        slope = p * (1 - p)
        by_score = (slope[rows, level] - slope[rows, level + 1]) / likely
        by_threshold = np.zeros((len(level), len(thresholds) + 2))
        by_threshold[rows, level] -= slope[rows, level] / likely
        by_threshold[rows, level + 1] += slope[rows, level + 1] / likely
        own = by_threshold[:, 1:-1].mean(axis=0)
        tail = np.cumsum(own[::-1])[::-1]
        gradient = np.concatenate([design.T @ by_score.astype(np.float32) / len(level) - ridge * weights, tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        values = values + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    gaps = np.exp(values[SLOTS + 1:])
    return GradeModel(values[:SLOTS], values[SLOTS] + np.append(0, np.cumsum(gaps)), grades)


def fit_grades(documents: DataFrame, ratings: DataFrame, usable: Column | None = None, rating: str = "quality", per_grade: int = 2000, longest: int = 20000) -> GradeModel:
    """Fit a model to the graded documents of ``ratings`` (``doc_id`` and ``rating``, an integer grade; null rows are left out).

    ``usable`` selects the ratings that may be learned from.  About
    ``per_grade`` documents of each grade are used, picked by a hash of the
    id, and of those the ones of at most ``longest`` characters.
    """
    known = ratings.select("doc_id", F.col(rating).cast("int").alias("grade")).where(F.col("grade").isNotNull() & (F.lit(True) if usable is None else usable))
    counts = known.groupBy("grade").count().collect()
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["grade"], min(1.0, per_grade / r["count"]))])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("grade")])
    rows = documents.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(picked), "doc_id").orderBy("doc_id").collect()
    return train([r.text for r in rows], [r.grade for r in rows])


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``top_probability`` (of the best grade) of every document.

    A null or empty text is graded as one without features.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in slices(batches, "text"):
            texts = part.column(1).to_pylist()
            p = np.vstack([above(features(texts[k:k + 256]) @ own.weights.astype(np.float32), own.thresholds) for k in range(0, len(texts), 256)])
            expected = own.grades[0] + p @ np.diff(own.grades)
            top = p[:, -1] if p.shape[1] else np.ones(len(p))
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(expected), pa.array(top)], names=["doc_id", "expected_grade", "top_probability"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, expected_grade double, top_probability double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document, learned from the ratings outside the held-out third; ``selected`` if the best grade is likelier than not."""
    documents = read_table(spark, root, "documents")
    model = fit_grades(documents, read_table(spark, root, "labels"), ~held_out())
    return grade_documents(documents, model).select("doc_id", held_out().alias("held_out"), "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("selected"))
