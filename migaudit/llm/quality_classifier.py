"""A quality score learned from labels: regularised quadratic discriminant analysis.

Each class of documents is a normal distribution over transformed text statistics.  A document's score compares its
log densities under the two, from Mahalanobis distances computed with the covariances' Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.llm.words import WordHasher, pieces, sequence_hashes, texts_of
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table, write_and_read

THRESHOLD = 0.3
# How far a class covariance moves towards its own diagonal, and the least variance of a statistic.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-4
FEATURES = ("words", "word_length", "capitals", "symbols", "exclamations", "digits", "punctuation", "repeated_words",
            "repeated_runs", "doubled_words", "line_breaks")

_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"#*$%&|<>=~^\\_{}[]", b"!", b"0123456789", b".,;:?'\"()-", b"\n"), 2):
    _KINDS[list(_bytes)] = _kind
_KINDS[65:91] = 1


def features(text: bytes | None, hasher: WordHasher) -> np.ndarray:
    """The statistics of one text; shares are square-rooted, which spreads out the small ones."""
    text = text or b""
    words = hasher(text)
    kinds = sum((np.bincount(_KINDS[np.frombuffer(p, np.uint8)], minlength=7) for p in pieces(text)), np.zeros(7))
    runs = sequence_hashes(words, 5)
    # Texts of a few words are measured as if more of average words followed, so that one capital is not a third of all.
    n, size = len(words) + 10, len(text) + 60
    shares = [*(k / size for k in kinds[1:6]), (len(words) - len(np.unique(words))) / n,
              (len(runs) - len(np.unique(runs))) / n, np.count_nonzero(words[1:] == words[:-1]) / n, kinds[6] / n]
    return np.concatenate([[np.log(n), np.log(size / n)], np.sqrt(shares)])


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        values = [features(text, hasher) for text in texts_of(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(values, pa.list_(pa.float64()))], ["doc_id", "features"])


@dataclass
class Normal:
    """A normal distribution with its share of all rows and the Cholesky factor of its covariance."""

    share: float
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, share: float, count: int, total: np.ndarray, products: np.ndarray) -> Normal:
        mean = total / count
        covariance = products / count - np.outer(mean, mean)
        variances = np.diag(np.maximum(np.diag(covariance), LEAST_VARIANCE))
        covariance = (1 - SHRINKAGE) * (covariance - np.diag(np.diag(covariance)) + variances) + SHRINKAGE * variances
        return cls(share, mean, np.linalg.cholesky(covariance))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Up to a constant that all such distributions share."""
        distances = np.linalg.solve(self.factor, (rows - self.mean).T)
        return np.log(self.share) - np.log(np.diag(self.factor)).sum() - (distances**2).sum(axis=0) / 2


def fit(examples: DataFrame) -> dict[int, Normal]:
    """A distribution for each value of ``quality`` (0 or 1), from all rows of ``examples(features, quality)``.

    Only sums are gathered: one row for each class.
    """
    size = len(FEATURES)
    f = [F.col("features")[i] for i in range(size)]
    sums = examples.where("quality in (0, 1)").groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*(F.sum(x) for x in f)).alias("total"),
        F.array(*(F.sum(x * y) for x in f for y in f)).alias("products")).collect()
    rows = sum(r.n for r in sums)
    return {r.quality: Normal.of(r.n / rows, r.n, np.array(r.total), np.array(r.products).reshape(size, size))
            for r in sums}


def _scorer(classes: dict[int, Normal]):
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        rows = np.array(column.to_pylist(), float).reshape(-1, len(FEATURES))
        if len(classes) < 2:
            return pa.array(np.full(len(rows), float(classes.keys() == {1}) if classes else 0.5))
        difference = classes[0].log_density(rows) - classes[1].log_density(rows)
        return pa.array(1 / (1 + np.exp(np.clip(difference, -500, 500))))
    return score


def quality_scores(docs: DataFrame, labels: DataFrame, held_out) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely each text of ``docs`` is to be labelled 1.

    The classifier learns from all rows of ``labels(doc_id, quality)`` whose document is not ``held_out``, a condition
    on ``doc_id``; null labels are ignored.  Scores depend on the text only.  Null and empty texts are scored as texts
    without words.  With labels of one class only, that class is certain; without any, the score is 0.5.
    """
    measured = write_and_read(docs.select("doc_id", "text").mapInArrow(
        _feature_batches, "doc_id long, features array<double>"),
        f"{new_run_dir(docs.sparkSession, 'quality-features')}/features")
    classes = fit(measured.where(~held_out).join(labels.select("doc_id", "quality"), "doc_id"))
    scored = measured.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             _scorer(classes)("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a fifth of the documents, by id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"), held_out)
