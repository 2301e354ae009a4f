"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of the text. Its covariance is shrunk towards
a scaled identity, and the Cholesky factor of the shrunk matrix is kept, so that scoring a document
needs two triangular products: the score is the logistic of the difference of the two Mahalanobis
log densities plus the log odds of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from carepath.llm.tables import text_chunks

STATISTICS = ("word_length", "upper_share", "symbol_share", "digit_share", "symbol_ended_words",
              "repeated_neighbours", "vocabulary", "blank_share")

_CLASS = np.zeros((256, 5))
_CLASS[ord("A"):ord("Z") + 1, 0] = 1
_CLASS[ord("a"):ord("z") + 1, 1] = 1
_CLASS[128:, 1] = 0.5
_CLASS[ord("0"):ord("9") + 1, 2] = 1
_CLASS[[9, 10, 11, 12, 13, 32], 3] = 1
# Punctuation of ordinary prose does not count as symbols.
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"?()-"], 4] = 1
_PROSE_END = frozenset(b".,;:'\")-") | frozenset(b for b in range(128, 256)) | frozenset(
    b for b in range(128) if chr(b).isalnum())


def text_statistics(text: bytes) -> list[float]:
    """The transformed statistics of one UTF-8 text, in the order of ``STATISTICS``.

    An empty text has none of anything: every share is 0.
    """
    size = len(text) + 1
    upper, lower, digits, blanks, symbols = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS)
    words = text.split()
    n = len(words)
    odd_ends = sum(w[-1] not in _PROSE_END for w in words)
    same = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p((size - 1 - blanks) / (n + 1)),
        np.sqrt(upper / (upper + lower + 5)),
        np.sqrt(symbols / (size + 10)),
        np.sqrt(digits / (size + 10)),
        np.sqrt(odd_ends / (n + 3)),
        np.sqrt(same / (n + 3)),
        np.log((len(set(words)) + 5) / (n + 5)) / np.log(n + 10),
        np.sqrt(blanks / size),
    ]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussians: per class the mean, the inverse Cholesky factor and the log normaliser."""

    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, np.ndarray]
    whiteners: tuple[np.ndarray, np.ndarray]
    offsets: tuple[float, float]

    @classmethod
    def fit(cls, x: np.ndarray, label: np.ndarray, shrinkage: float) -> QuadraticDiscriminant:
        """Fit on rows ``x`` with labels 0 and 1.

        ``shrinkage`` from 0 to 1 moves a class covariance towards its mean variance times the
        identity. A class with no row keeps the pooled spread and the prior of half a row.
        """
        x = x.reshape(-1, len(STATISTICS))
        centre = x.mean(0) if len(x) else np.zeros(x.shape[1])
        scale = x.std(0) + 1e-6 if len(x) else np.ones(x.shape[1])
        z, dims = (x - centre) / scale, x.shape[1]
        means, whiteners, offsets = [], [], []
        for c in (0, 1):
            rows = z[label == c]
            mean = rows.mean(0) if len(rows) else np.zeros(dims)
            spread = np.cov(rows.T, bias=True) if len(rows) > 1 else np.eye(dims)
            target = max(np.trace(spread) / dims, 1e-3) * np.eye(dims)
            factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * target)
            means.append(mean)
            whiteners.append(np.linalg.inv(factor))
            offsets.append(float(np.log(len(rows) + 0.5) - np.log(np.diag(factor)).sum()))
        return cls(centre, scale, tuple(means), tuple(whiteners), tuple(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        z = (x - self.centre) / self.scale
        low, high = (self.offsets[c] - 0.5 * np.square((z - self.means[c]) @ self.whiteners[c].T).sum(1)
                     for c in (0, 1))
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def document_statistics(docs: DataFrame, carry: list[str], text_col: str = "text") -> DataFrame:
    """The ``carry`` columns and ``stats``, the array of text statistics; null text counts as empty."""
    schema = docs.select(*carry).schema.add("stats", ArrayType(DoubleType()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "_text"):
            stats = [text_statistics(t) for t in part.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in carry), pa.array(stats, pa.list_(pa.float64()))],
                names=[*carry, "stats"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("_text")
    return docs.select(*carry, text).mapInArrow(measure, schema)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      label_col: str = "quality", shrinkage: float = 0.02,
                      max_rows: int = 50_000, seed: int = 7) -> QuadraticDiscriminant:
    """Fit on the labelled documents; only labels 0 and 1 count.

    The driver receives eight numbers for each of at most about ``max_rows`` labelled documents; with
    more labels, a uniform sample by id of that size is used. The sampled labels are small enough to go
    to every task, so no text is shuffled.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    total = known.count()
    if total > max_rows:
        share = F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(1_000_000))
        known = known.where(share < int(1_000_000 * max_rows / total))
    rows = docs.select(F.col(id_col).alias("_id"), F.col("text").alias("_body")).join(F.broadcast(known), "_id")
    table = document_statistics(rows, ["_label"], "_body").toArrow()
    stats = np.array(table.column("stats").to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    return QuadraticDiscriminant.fit(stats, table.column("_label").to_numpy(), shrinkage)


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, carry: list[str],
                  text_col: str = "text") -> DataFrame:
    """The ``carry`` columns and ``score`` from 0 to 1: how likely the text is of good quality.

    Every row is scored, with null text as empty, and repeated rows get equal scores.
    """
    schema = docs.select(*carry).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "_text"):
            stats = np.array([text_statistics(t) for t in part.column("_text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in carry), pa.array(model.score(stats))],
                names=[*carry, "score"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("_text")
    return docs.select(*carry, text).mapInArrow(score, schema)


def of_good_quality(docs: DataFrame, model: QuadraticDiscriminant, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``threshold`` or more, with their columns as they are."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            stats = np.array([text_statistics(t or b"") for t in texts])
            yield part.filter(pa.array(model.score(stats) >= threshold))

    return docs.mapInArrow(select, docs.schema)
