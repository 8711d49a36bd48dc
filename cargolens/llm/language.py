"""Language identification: averaged hashed subword embeddings under a linear softmax.

The model is small enough to train in numpy on a bounded sample.  For prediction, embeddings
and output weights multiply into one table of scores per subword, so a whole text costs one
lookup per byte and subword length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tables import with_fields
from cargolens.llm.words import slices, text_bytes
from cargolens.session import ship_package

BUCKETS = 1 << 15
LENGTHS = (3, 4)  # bytes of a subword
TAIL = max(LENGTHS) - 1
SAMPLE_DOCUMENTS = 4000
UNKNOWN = "und"
_STEP = 1 << 20

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[65:91] += 32
_SPACED[[i for i in range(128) if not chr(i).isalpha()]] = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # subword bucket x language
    bias: np.ndarray
    temperature: float
    least_score: float  # calibrated: lower scores are rejected


def _subwords(data: np.ndarray):
    """Bucket of the subword at each byte, one array per length; digits and marks count as spaces."""
    b = _SPACED[data]
    upper = np.flatnonzero((b[1:] < 0x9F) & (b[1:] >= 0x80) & (b[:-1] == 0xC3)) + 1
    b[upper] += 32  # capital letters of Latin-1
    code = np.zeros(len(b), np.uint32)
    for k in range(max(LENGTHS)):
        code[:max(len(b) - k, 0)] |= b[k:].astype(np.uint32) << np.uint32(8 * k)
        if k + 1 in LENGTHS:
            mixed = (code ^ np.uint32(k + 1)) * np.uint32(2654435761)
            yield ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)) >> np.uint32(17)


def _spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts between spaces; no subword begins in a text's last ``TAIL`` bytes."""
    return text_bytes(pc.binary_join_element_wise(" ", texts.fill_null(""), " " * TAIL, ""))


def _row_means(model_scores: np.ndarray, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean of the score rows of all subwords of each text."""
    total = np.zeros((len(ends) - 1, model_scores.shape[1]))
    for low in range(0, len(data), _STEP):
        high = min(low + _STEP, len(data))
        start, end = np.clip(ends[:-1], low, high) - low, np.clip(ends[1:] - TAIL, low, high) - low
        for buckets in _subwords(data[low:high + TAIL]):
            sums = np.zeros((high - low + 1, total.shape[1]))
            np.cumsum(model_scores[buckets[:high - low]], axis=0, out=sums[1:])
            total += sums[end] - sums[start]
    return total / ((np.diff(ends) - TAIL) * len(LENGTHS))[:, None]


def _subword_counts(docs: DataFrame) -> DataFrame:
    """Distinct subword buckets of whole texts and their shares."""
    def run(batches):
        for part in slices(batches, "text", _STEP):
            data, ends = _spaced(part.column("text"))
            found = []
            for a, b in zip(ends[:-1], ends[1:]):
                counts = sum(np.bincount(x[:-TAIL], minlength=BUCKETS) for x in _subwords(data[a:b]))
                at = np.flatnonzero(counts)
                found.append((at.astype(np.int32).tobytes(), (counts[at] / counts.sum()).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([part.column("lang"), *(pa.array(x, pa.binary()) for x in zip(*found))], ["lang", "at", "share"])

    return docs.mapInArrow(run, "lang string, at binary, share binary")


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_numpy(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, width: int = 8, epochs: int = 4,
              rate: float = 0.5, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent, one document at a time; returns scores per subword and the bias."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 1 / width, (BUCKETS, width))
    output, bias = np.zeros((width, languages)), np.zeros(languages)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(docs)):
            at, share = docs[i]
            mean = share @ embedding[at]
            error = _softmax(mean @ output + bias)
            error[labels[i]] -= 1
            # Shares are tiny, so each embedding takes its part relative to an average subword.
            embedding[at] -= step * np.outer(np.minimum(share * len(at), 4), output @ error)
            output -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
    return embedding @ output, bias


def train(docs: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE_DOCUMENTS, seed: int = 0) -> LanguageModel:
    """Fit on at most about ``sample`` labelled texts, drawn from all rows and evenly over languages.

    A fifth of the sample is kept apart to set the temperature of the scores and the score below
    which a prediction is rejected: the one that 1 % of the correct predictions fall under, at
    most one half.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    languages = sorted(counts)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / len(languages) / counts[k]))]), F.col("lang"))
    drawn = rows.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) < share * (1 << 20))
    got = sorted(_subword_counts(drawn).collect())
    data = [(np.frombuffer(r.at, np.int32), np.frombuffer(r.share, np.float32).astype(np.float64)) for r in got]
    labels = np.array([languages.index(r.lang) for r in got])
    apart = np.arange(len(data)) % 5 == 4
    scores, bias = fit_numpy([d for d, x in zip(data, apart) if not x], labels[~apart], len(languages), seed=seed)
    if not apart.any():
        return LanguageModel(languages, scores, bias, 1.0, 0.0)
    logits = np.array([share @ scores[at] + bias for (at, share), x in zip(data, apart) if x])
    truth = labels[apart]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.5, 20, 40), key=loss)
    best = _softmax(logits / temperature)
    correct = best.max(1)[best.argmax(1) == truth]
    return LanguageModel(languages, scores, bias, float(temperature), float(min(0.5, np.quantile(correct, 0.01))) if len(correct) else 0.0)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` (0 to 1) and ``rejected``.

    Only the text is read.  A null text or one without letters is ``und`` with score 0 and
    rejected, as is every text when the model has no languages; otherwise ``lang_pred`` is the
    best learned language, and ``rejected`` says that the score is too low to trust it.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        names = pa.array(m.languages or [UNKNOWN], pa.string())
        for part in slices(batches, text, _STEP):
            data, ends = _spaced(part.column(text))
            chances = _softmax((_row_means(m.scores, data, ends) + m.bias) / m.temperature) if m.languages else np.zeros((part.num_rows, 1))
            columns = [*part.columns, names.take(pa.array(chances.argmax(1))), pa.array(chances.max(1))]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "lang_pred", "score"])

    out = docs.mapInArrow(run, with_fields(docs.schema, "lang_pred string, score double"))
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    return out.withColumns({"lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(has_letter, F.col("score")).otherwise(0.0),
                            "rejected": ~has_letter | (F.col("score") < model.least_score)})
