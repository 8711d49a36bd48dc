"""Benchmark passages in training documents, by winnowed fingerprints.

Of every ``WINDOW - GRAM + 1`` consecutive word grams the one with the lowest hash is kept, in
documents and benchmark items alike.  A span of ``WINDOW`` shared words therefore always has a
fingerprint in common, and hits are extended to whole windows around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tables import hash_filter, in_filter, materialise, with_fields
from cargolens.llm.words import ALPHANUMERIC, Words, find_words, grams, mix, slices, with_word_count
from cargolens.session import ship_package

WINDOW = 10
GRAM = 5
AROUND = WINDOW - GRAM + 1  # windows that hold a given gram


def winnow(hashes: np.ndarray, whole: np.ndarray, span: int) -> np.ndarray:
    """Positions of the lowest of each ``span`` consecutive hashes from the starts in ``whole`` (the last, if equal)."""
    start = np.flatnonzero(whole)
    best, at = hashes[start], start.copy()
    for k in range(1, span):
        lower = hashes[start + k] <= best
        best[lower] = hashes[start + k][lower]
        at[lower] = start[lower] + k
    return np.unique(at)


def window_prints(words: Words, short: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all rows: their hashes, word positions, window lengths and the hashes of the windows around.

    Long windows are found by winnowing.  For each length in ``short`` every run of so many words
    is a fingerprint and a window by itself.
    """
    gram, _ = grams(words, GRAM)
    window, fits = grams(words, WINDOW)
    window[~fits] = 0
    at = winnow(gram, fits, AROUND)
    begins = at[:, None] - np.arange(AROUND)
    near = np.where(begins >= np.repeat(words.first[:-1], np.diff(words.first))[at][:, None], window[np.maximum(begins, 0)], 0)
    parts = [(gram[at], at, np.full(len(at), WINDOW), near)]
    for length in short:
        run, fits = grams(words, length)
        at = np.flatnonzero(fits)
        own = np.zeros((len(at), AROUND), np.uint64)
        own[:, 0] = mix(run[at] + np.uint64(length))
        parts.append((own[:, 0], at, np.full(len(at), length), own))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _prints(texts: DataFrame, text: str, short: list[int], wanted: np.ndarray | None, items: bool) -> DataFrame:
    """One row for each fingerprint with the columns of ``texts`` but the text."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def run(batches):
        for part in slices(batches, text):
            words = find_words(part.column(text), ALPHANUMERIC)
            prints, at, length, near = window_prints(words, short)
            rows = words.row()[at]
            keep = np.ones(len(at), bool)
            if items:  # a short item is one window as a whole
                keep = (length == WINDOW) | (length == np.diff(words.first)[rows])
            if shared:
                keep &= in_filter(shared.value, prints)
            rows, at, near = rows[keep], at[keep], near[keep]
            out = part.drop_columns([text]).take(pa.array(rows))
            more = [pa.array(prints[keep].view(np.int64)), pa.array((at - words.first[rows]).astype(np.int32)),
                    pa.array(length[keep].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * AROUND), pa.array(near.ravel().view(np.int64)))]
            yield pa.RecordBatch.from_arrays([*out.columns, *more], [*out.schema.names, "print", "at", "length", "windows"])

    return texts.mapInArrow(run, with_fields(texts.drop(text).schema, "print long, at int, length int, windows array<long>"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated``.

    A window is ten consecutive words of an item, or all words of a shorter one.  ``n_hit`` counts
    the document's words inside any occurrence of a window, ``items`` lists the ids with one,
    sorted as strings.  Null texts and texts without words neither hit nor are hit; items without
    an id mark words but aren't listed.
    """
    ship_package(docs.sparkSession)
    added = ["n_words", "n_hit", "n_items", "items", "contaminated"]
    docs = docs.drop(*added)
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
    sizes = with_word_count(items, "text", "n", ALPHANUMERIC).where(F.col("n").between(1, WINDOW - 1)).select("n").distinct()
    short = sorted(r.n for r in sizes.collect())  # WINDOW - 1 values at most
    index = materialise(_prints(items, "text", short, None, True).select("item", "print", "length", F.col("windows").alias("sought"))
                        .distinct(), "benchmark-prints")
    texts = docs.select(F.md5(F.col(text)).alias("key"), F.col(text).alias("text")).where("text is not null")
    hits = materialise(_prints(texts, "text", short, hash_filter(index, "print"), False).distinct(), "document-prints")
    start = F.col("at") - F.col("back")
    matched = (hits.join(index, ["print", "length"])
               .select("key", "item", "length", "at", F.posexplode(F.arrays_zip("windows", "sought")).alias("back", "w"))
               .where("w.windows = w.sought and w.windows <> 0")
               .groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items"),
                                   F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + F.col("length")).alias("end")))).alias("spans")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
                          lambda x, s: F.struct(F.greatest(x.reach, s.end).alias("reach"),
                                                (x.n + F.greatest(F.lit(0), s.end - F.greatest(x.reach, s.start))).alias("n")))
    found = materialise(matched.select(F.col("key").alias("_key"), "items", covered.n.cast("long").alias("n_hit")), "contaminated-texts")
    out = with_word_count(docs, text, "n_words", ALPHANUMERIC).withColumn("_key", F.md5(F.col(text))).join(found, "_key", "left")
    no_items = F.array().cast("array<string>")
    return out.select(*docs.columns, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                      F.size(F.coalesce("items", no_items)).cast("long").alias("n_items"),
                      F.coalesce("items", no_items).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
