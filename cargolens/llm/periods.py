"""Stretches of a text that repeat themselves word by word, such as looping output.

The suffixes of a text are united by falling length of their common beginning.  Each class keeps
its positions in order; two positions that become neighbours at a distance within that length
begin a stretch whose period is the distance.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.session import ship_package

_FACTORS = np.random.default_rng(3).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _repeats(words: np.ndarray, size: int) -> bool:
    """Whether any ``size`` consecutive words occur twice (may also say so of texts without)."""
    n = len(words) - size + 1
    if n < 2:
        return False
    grams = sum((words[k:k + n].astype(np.uint64) * _FACTORS[k % 64] for k in range(size)), np.zeros(n, np.uint64))
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def common_beginnings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``words`` in order, and how many words each has in common with the next."""
    n = len(words)
    levels, size = [], 1
    rank = np.unique(words, return_inverse=True)[1]
    while True:
        levels.append((size, np.append(rank, -1)))
        if size >= n or rank.max() == n - 1:
            break
        after = np.full(n, -1)
        after[:n - size] = rank[size:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1]
        size *= 2
    order = np.argsort(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(max(n - 1, 0), np.int64)
    for size, rank in reversed(levels):
        same = (rank[a] == rank[b]) & (a < n) & (b < n)
        shared[same] += size
        a[same] += size
        b[same] += size
    return order, shared


def find_runs(words: np.ndarray, least_length: int = 6, least_exponent: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every longest periodic stretch, by start, then period.

    A stretch counts with its smallest period, when it has ``least_length`` words or more and
    holds its period ``least_exponent`` times (at least 2).
    """
    shortest = min(max(least_length, least_exponent * q) - q for q in range(1, least_length + 1))
    if not _repeats(words, shortest):
        return []
    order, shared = common_beginnings(words)
    edges = np.flatnonzero(shared >= shortest)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    known = words.tolist()
    home, found = {}, {}

    def seed(low: int, high: int, common: int) -> None:
        period = high - low
        length = period + common
        if length >= least_length and length >= least_exponent * period and (not low or known[low - 1] != known[high - 1]):
            found[low, length] = min(period, found.get((low, length), period))

    for a, b, common in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        few, many = home.get(a) or [a], home.get(b) or [b]
        if len(few) > len(many):
            few, many = many, few
        for i, x in enumerate(few):
            at = bisect_left(many, x)
            if at and (not i or few[i - 1] < many[at - 1]):
                seed(many[at - 1], x, common)
            if at < len(many) and (i + 1 == len(few) or many[at] < few[i + 1]):
                seed(x, many[at], common)
        if len(few) < 32:
            for x in few:
                insort(many, x)
        else:
            many += few
            many.sort()
        for x in few:
            home[x] = many
        home[a] = home[b] = many
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """Each document's ``doc_id``, its periodic ``runs`` and the text ``collapsed`` to one period of each.

    Words are what ASCII white space separates; ``runs`` count them from 0.  ``collapsed`` joins
    the words that stay by single spaces.  A null text has no words and collapses to an empty one.
    Every row is treated by itself, so repeated rows and ids don't matter; other columns are not
    carried along.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            runs, texts = [], []
            for value in batch.column("text"):
                words = (value.as_py() or "").encode().split()
                index = {}
                numbers = np.fromiter(map(index.setdefault, words, count()), np.int64, len(words))
                found = find_runs(numbers, least_length, least_exponent)
                if found:
                    stays = np.ones(len(words), bool)
                    for start, length, period in found:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(words).decode())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
