"""Severity of toxic language by cumulative-link ordinal regression.

One weight vector scores a text; ordered thresholds turn the score into the chance of each
grade or more.  Features are words and word beginnings, hashed, of which only those that are
clearly more common in toxic texts enter the model.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tables import with_fields
from cargolens.llm.words import ALPHANUMERIC, find_words, hash_spans, slices, text_bytes
from cargolens.session import ship_package

BUCKETS = 1 << 20
STEMS = (4, 5, 6)  # bytes of word beginnings
SAMPLE_DOCUMENTS = 200_000
_LOWER = np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x7F4A7C15)
_LOWER[65:91] = _LOWER[97:123]


class SeverityModel(NamedTuple):
    features: np.ndarray  # sorted buckets
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and word beginning."""
    words = find_words(texts, ALPHANUMERIC)
    data, rows = text_bytes(texts)
    start = np.repeat(rows[:-1], np.diff(words.first)) + words.start
    length = words.end - words.start
    row = words.row()
    out = [(row, words.hash)]
    for stem in STEMS:
        long = length > stem
        out.append((row[long], hash_spans(data, start[long], start[long] + stem, _LOWER) + np.uint64(stem)))
    row, hashes = (np.concatenate(x) for x in zip(*out))
    return row, (hashes % np.uint64(BUCKETS)).astype(np.int64)


class SparseRows:
    """Feature values of the rows, as far as they aren't 0, for the two products that fitting needs."""

    dtype = np.dtype(float)

    def __init__(self, row: np.ndarray, at: np.ndarray, value: np.ndarray, shape: tuple[int, int]):
        self.row, self.at, self.value, self.shape = row, at, value, shape

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.at] * self.value, self.shape[0])

    @property
    def T(self) -> SparseRows:
        return SparseRows(self.at, self.row, self.value, self.shape[::-1])


def draw_labels(labels: DataFrame, doc_id: str = "doc_id", most: int = SAMPLE_DOCUMENTS, seed: int = 0) -> DataFrame:
    """``labels``, or about ``most`` of them by a hash of their id, so that they can be broadcast."""
    share = most / max(labels.count(), most)
    return labels.where(F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30))


def telling_features(docs: DataFrame, toxic: int, clean: int, least_documents: int = 4, lift: float = 10.0) -> np.ndarray:
    """Buckets in ``least_documents`` toxic texts (``grade`` > 0) or more, and there ``lift`` times as often as in others.

    ``toxic`` and ``clean`` say how many texts there are of both kinds.
    """
    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches, "text"):
            row, bucket = _features(part.column("text"))
            graded = part.column("grade").to_numpy() > 0
            once = np.unique(row * BUCKETS + bucket)
            for k in (0, 1):
                total[k] += np.bincount(once[graded[once // BUCKETS] == k] % BUCKETS, minlength=BUCKETS)
        at = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0, at]), pa.array(total[1, at])], ["bucket", "clean", "toxic"])

    rate = lambda column, n: (F.col(column) + 0.5) / (n + 1.0)
    counts = docs.select("text", "grade").mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    strong = counts.where((F.col("toxic") >= least_documents) & (rate("toxic", toxic) >= lift * rate("clean", clean)))
    return np.array(sorted(r.bucket for r in strong.select("bucket").collect()), np.int64)  # at most BUCKETS


def _counts(features: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse log counts ``(row, feature, value)`` of the model's features."""
    row, bucket = _features(texts)
    at = np.minimum(np.searchsorted(features, bucket), max(len(features) - 1, 0))
    known = features[at] == bucket if len(features) else np.zeros(len(bucket), bool)
    cell, n = np.unique(row[known] * (len(features) or 1) + at[known], return_counts=True)
    return cell // (len(features) or 1), cell % (len(features) or 1), np.log1p(n)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _shares(grades: np.ndarray, times: np.ndarray, levels: int) -> np.ndarray:
    """Weight of each row; clean and toxic texts weigh the same in all."""
    share = times / np.maximum(np.bincount(grades, times, minlength=levels), 1)[grades]
    share[grades > 0] /= levels - 1
    return share / share.sum()


def fit_numpy(x: np.ndarray | SparseRows, grades: np.ndarray, levels: int, penalty: float | np.ndarray = 1e-3, steps: int = 400, rate: float = 0.05,
              times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by gradient descent with adaptive steps.

    A row counts ``times`` times, once by default.
    """
    p = np.concatenate([np.zeros(x.shape[1]), [1.0], np.zeros(levels - 2)])
    first, second, width = np.zeros_like(p), np.zeros_like(p), x.shape[1]
    share = _shares(grades, np.ones(len(grades)) if times is None else times, levels)
    for step in range(1, steps + 1):
        gaps = np.exp(p[width + 1:])
        cuts = np.concatenate([p[width:width + 1], p[width] + np.cumsum(gaps)])
        above = np.concatenate([np.ones((len(x), 1)), _sigmoid((x @ p[:width].astype(x.dtype))[:, None] - cuts), np.zeros((len(x), 1))], 1)
        slope = above * (1 - above)
        rows = np.arange(len(x))
        chance = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-9)
        by_cut = np.zeros((len(x), levels + 1))  # d log-likelihood / d (score - cut)
        by_cut[rows, grades] += slope[rows, grades] / chance
        by_cut[rows, grades + 1] -= slope[rows, grades + 1] / chance
        by_cut = by_cut[:, 1:-1] * share[:, None]
        cut = by_cut.sum(0)
        gradient = np.concatenate([-(x.T @ by_cut.sum(1).astype(x.dtype)) + penalty * p[:width], [cut.sum()], np.cumsum(cut[::-1])[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        p = p - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return p[:width], np.concatenate([p[width:width + 1], p[width] + np.cumsum(np.exp(p[width + 1:]))])


def train(docs: DataFrame, text: str = "text", grade: str = "grade", levels: int = 4, most: int = SAMPLE_DOCUMENTS) -> SeverityModel:
    """Fit to graded texts, about ``most`` of them where there are more: 0 is clean, higher is worse.

    However rare a telling word is among the toxic texts, it weighs as much as its own texts
    suggest.  Where labels only tell toxic from clean, toxic texts are graded 1 to ``levels - 1``
    by how much they use the telling features.  Without toxic texts nothing is ever toxic.  Rows
    without text or grade are left out; a repeated row counts each time.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(grade).cast("int").alias("grade")).dropna()
    toxic, clean = rows.agg(F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") <= 0)).first()
    share = most / max(toxic + clean, most)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    features = telling_features(rows, int(toxic * share), int(clean * share))
    if not len(features):
        return SeverityModel(features, np.zeros(0), np.array([40.0]))
    shared = docs.sparkSession.sparkContext.broadcast(features)

    def run(batches):
        for part in slices(batches, "text"):
            row, at, value = _counts(shared.value, part.column("text"))
            edges = np.searchsorted(row, np.arange(part.num_rows + 1))
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(v)) for v in (at, value)]
            yield pa.RecordBatch.from_arrays([part.column("grade"), *lists], ["grade", "at", "value"])

    # Texts without any feature differ by grade alone; the others are few and short.
    got = rows.mapInArrow(run, "grade int, at array<long>, value array<double>").groupBy("grade", "at", "value").count().collect()
    got = sorted((r.grade, r.at, r.value, r["count"]) for r in got)
    grades, times = (np.array([r[k] for r in got]) for k in (0, 3))
    row = np.repeat(np.arange(len(got)), [len(r[1]) for r in got])
    at, value = (np.array([v for r in got for v in r[k]], kind) for k, kind in ((1, np.int64), (2, float)))
    x = SparseRows(row, at, value, (len(got), len(features)))
    if grades.max() == 1 and levels > 2:
        amount, toxic = x @ np.ones(len(features)), grades > 0
        cuts = np.quantile(np.repeat(amount[toxic], times[toxic]), np.arange(1, levels - 1) / (levels - 1))
        grades[toxic] += np.searchsorted(cuts, amount[toxic], "right")
    grades = np.clip(grades, 0, levels - 1)
    share = _shares(grades, times, levels)
    penalty = 0.02 * np.bincount(at, share[row] * value ** 2, len(features))
    return SeverityModel(features, *fit_numpy(x, grades, levels, penalty, times=times))


def grade_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` with the expected ``severity`` (0 to the highest grade), ``chance_toxic`` and ``toxic``.

    A null text or one without words has none of the features and gets the severity of plain text.
    Whole texts are read, however long, and each row is graded by itself.  Given columns with the
    names of the results are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("severity", "chance_toxic", "toxic")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        for part in slices(batches, text):
            row, at, value = _counts(m.features, part.column(text))
            score = np.bincount(row, m.weights[at] * value if len(at) else None, part.num_rows)
            above = _sigmoid(score[:, None] - m.thresholds)
            more = [pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)]
            yield pa.RecordBatch.from_arrays([*part.columns, *more], [*part.schema.names, "severity", "chance_toxic", "toxic"])

    return docs.mapInArrow(run, with_fields(docs.schema, "severity double, chance_toxic double, toxic boolean"))
