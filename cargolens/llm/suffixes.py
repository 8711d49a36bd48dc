"""Removal of byte strings that occur earlier in the corpus, by suffix sorting in buckets.

Suffixes only need an order over their first ``length`` bytes, since longer repeats consist of
such strings.  A difference cover picks the sample: two equal strings of that length, wherever
they start, hold a sampled position at the same place in both, and the bytes from there on have
equal names.  So the names of the sample settle first which suffixes can tie at all.  Only those
are dealt to buckets by their leading digest bits, and each task sorts one bucket at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tables import materialise
from cargolens.llm.words import mix, slices, text_bytes
from cargolens.session import ship_package

PERIOD = 57
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])  # every distance modulo PERIOD lies between two of these
BUCKET_BYTES = 16 << 20  # text per bucket
PACK_KEYS = 2 << 20
NAME_BYTES, SUFFIX_BYTES = 5, 7  # sent of each digest; the bucket tells its leading bits
_BLOCK = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_VALUE = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_LAST = 2**63 - 1


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def digests(body: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit digests of the ``length`` bytes from each of the ascending positions ``at``."""
    up, down = _powers(_BLOCK + 4096)
    step = _BLOCK + 4096 - length
    out = np.empty(len(at), np.uint64)
    for low in range(0, len(body), step):
        a, b = np.searchsorted(at, [low, low + step])
        if a < b:
            part = _VALUE[body[low:low + step + length]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * up[:len(part)], out=sums[1:])
            here = at[a:b] - low
            out[a:b] = (sums[here + length] - sums[here]) * down[here]
    return mix(out)


def _buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int32)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and which of them occur more than once."""
    keys = np.sort(keys)
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.diff(np.append(new, len(keys))) > 1


def _told(keys: np.ndarray, answers: list | None, count: int) -> np.ndarray:
    """Which of a document's distinct ``keys`` the buckets' answers mark."""
    out = np.zeros(len(keys), bool)
    for answer in answers or ():
        bucket = np.frombuffer(answer["buckets"], np.int32)
        low, high = np.searchsorted(_buckets(keys, count), [bucket, bucket + 1])
        size = high - low
        space = (size + 7) // 8 * 8
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        bits = np.unpackbits(np.frombuffer(answer["marks"], np.uint8)).view(bool)
        out[place + np.repeat(low, size)] |= bits[place + np.repeat(np.cumsum(space) - space, size)]
    return out


def _among(keys: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among the ordered ``few``."""
    return few[np.minimum(np.searchsorted(few, keys), len(few) - 1)] == keys if len(few) else np.zeros(len(keys), bool)


def _names(body: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions of a text and their names."""
    reach = length - PERIOD + 1
    at = (np.arange(0, max(len(body), 1), PERIOD)[:, None] + COVER).ravel()
    at = at[:np.searchsorted(at, len(body) - reach, "right")] if len(body) >= length else at[:0]
    return at, digests(body, at, reach)


def _suffixes(body: np.ndarray, length: int, answers: list | None, count: int) -> np.ndarray:
    """Starts of the suffixes that share a name with another one."""
    at, names = _names(body, length)
    known, twice = _distinct(names)
    shared = at[_among(names, known[twice | _told(known, answers, count)])]
    if not len(shared):
        return shared
    n = len(body) + 1
    open_ = np.bincount(np.maximum(shared - PERIOD + 1, 0), minlength=n) - np.bincount(shared + 1, minlength=n)
    return np.flatnonzero(np.cumsum(open_)[:len(body) - length + 1] > 0)


def _pack(ranks: list, texts: list, keys: list, count: int, width: int) -> pa.RecordBatch:
    """One row per bucket: its documents, how many keys each has, and the keys, ascending in each document."""
    doc = np.repeat(np.arange(len(keys), dtype=np.int32), [len(k) for k in keys])
    key = np.concatenate(keys)
    bucket = _buckets(key, count)
    order = np.argsort(bucket.astype(np.uint16) if count <= 1 << 16 else bucket, kind="stable")
    doc, bucket = doc[order], bucket[order]
    low = np.ascontiguousarray(key[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (bucket[1:] != bucket[:-1])]))
    sizes = np.diff(np.append(new, len(doc))).astype(np.int32)
    members, of = doc[new], bucket[new]
    rank, text = np.array(ranks, np.int64)[members], np.array(texts, np.int64)[members]
    edges = np.append(np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]])), len(of))
    starts = np.append(new, len(doc))
    part = int.from_bytes(os.urandom(8)) >> 1
    rows = [(part, int(of[a]), rank[a:b].tobytes(), text[a:b].tobytes(), sizes[a:b].tobytes(), low[starts[a]:starts[b]].tobytes())
            for a, b in zip(edges[:-1], edges[1:])]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.binary()] * 4])], _PACK)


_PACK = ["part", "bucket", "ranks", "texts", "sizes", "keys"]


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _sort_bucket(bucket: int, packs: list[dict], width: int, earlier: bool) -> pa.RecordBatch:
    """Marks of the keys that other documents have too (``earlier``: documents of lower rank)."""
    rank, text = (np.concatenate([np.frombuffer(p[c], np.int64) for p in packs]) for c in ("ranks", "texts"))
    sizes = np.concatenate([np.frombuffer(p["sizes"], np.int32) for p in packs])
    low = np.frombuffer(b"".join(p["keys"] for p in packs), np.uint8).reshape(-1, width)
    wide = np.zeros((len(low), 8), np.uint8)
    wide[:, :width] = low
    key = wide.view("<u8").ravel()
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    ties = np.diff(np.append(first, len(key)))
    if earlier:
        owner = np.repeat(rank, sizes)[order]
        found = owner > np.repeat(np.minimum.reduceat(owner, first), ties)
    else:
        found = np.repeat(ties > 1, ties)
    starts = np.cumsum(sizes) - sizes
    space = (sizes + 7) // 8
    ends = np.concatenate([[0], np.cumsum(space)])
    bits = np.zeros(int(ends[-1]) * 8, bool)
    bits[(np.arange(len(key)) + np.repeat(ends[:-1] * 8 - starts, sizes))[order[found]]] = True
    marks = np.packbits(bits)
    told = np.add.reduceat(marks, ends[:-1], dtype=np.int64) > 0
    marks = marks[np.repeat(told, space)]
    held = np.cumsum([0, *[len(p["ranks"]) // 8 for p in packs]])
    at = np.concatenate([[0], np.cumsum(told)])[held]
    byte = np.concatenate([[0], np.cumsum(space * told)])[held]
    rank, text, space = rank[told], text[told], space[told].astype(np.int32)
    rows = [(pack["part"], bucket, rank[a:b].tobytes(), text[a:b].tobytes(), space[a:b].tobytes(), marks[c:d].tobytes())
            for pack, a, b, c, d in zip(packs, at[:-1], at[1:], byte[:-1], byte[1:])]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.binary()] * 4])],
                                      ["part", "bucket", "ranks", "texts", "spaces", "marks"])


def _by_document(answers: list[dict]) -> pa.RecordBatch:
    """The buckets' answers about one part of the documents, as one row per document."""
    rank, text = (np.concatenate([np.frombuffer(a[c], np.int64) for a in answers]) for c in ("ranks", "texts"))
    space = np.concatenate([np.frombuffer(a["spaces"], np.int32) for a in answers]).astype(np.int64)
    bucket = np.repeat(np.array([a["bucket"] for a in answers], np.int32), [len(a["ranks"]) // 8 for a in answers])
    start = np.cumsum(space) - space
    order = np.lexsort((bucket, text, rank))
    rank, text, bucket, space, start = rank[order], text[order], bucket[order], space[order], start[order]
    ends = np.concatenate([[0], np.cumsum(space)])
    marks = np.frombuffer(b"".join(a["marks"] for a in answers), np.uint8)[np.repeat(start - ends[:-1], space) + np.arange(ends[-1])]
    new = np.flatnonzero(np.concatenate([[True], (rank[1:] != rank[:-1]) | (text[1:] != text[:-1])])) if len(rank) else np.zeros(0, np.int64)
    edges = np.append(new, len(rank))
    return pa.RecordBatch.from_arrays([pa.array(rank[new]), pa.array(text[new]), _binaries(bucket, edges * 4), _binaries(marks, ends[edges])],
                                      ["rank", "key", "buckets", "marks"])


def _ask(docs: DataFrame, length: int, count: int, suffixes: bool) -> DataFrame:
    """For each document, which of its names (or suffixes) other (or earlier) documents have, by bucket."""
    width = SUFFIX_BYTES if suffixes else NAME_BYTES

    def deal(batches: Iterator[pa.RecordBatch]):
        ranks, texts, keys, held = [], [], [], 0
        for part in slices(batches, "text"):
            data, rows = text_bytes(part.column("text"))
            told = part.column("names") if suffixes else None
            for i, (rank, text) in enumerate(zip(part.column("rank").to_pylist(), part.column("key").to_pylist())):
                body = data[rows[i]:rows[i + 1]]
                found = digests(body, _suffixes(body, length, told[i].as_py(), count), length) if suffixes else _names(body, length)[1]
                if len(found):
                    ranks.append(rank)
                    texts.append(text)
                    keys.append(_distinct(found)[0])
                    held += len(found)
                if held >= PACK_KEYS:
                    yield _pack(ranks, texts, keys, count, width)
                    ranks, texts, keys, held = [], [], [], 0
        if held:
            yield _pack(ranks, texts, keys, count, width)

    def by(column: str, batches: Iterator[pa.RecordBatch]):
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        return ((value, list(group)) for value, group in groupby(rows, lambda row: row[column]))

    def settle(batches: Iterator[pa.RecordBatch]):
        return (_sort_bucket(bucket, packs, width, suffixes) for bucket, packs in by("bucket", batches))

    def gather(batches: Iterator[pa.RecordBatch]):
        return (_by_document(answers) for _, answers in by("part", batches))

    packs = docs.mapInArrow(deal, "part long, bucket int, ranks binary, texts binary, sizes binary, keys binary")
    answers = packs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        settle, "part long, bucket int, ranks binary, texts binary, spaces binary, marks binary")
    # Written out, since parts are numbered at random and a repeated task would number them anew.
    answers = materialise(answers, "bucket-answers").repartition("part").sortWithinPartitions("part")
    return (answers.mapInArrow(gather, "rank long, key long, buckets binary, marks binary")
            .groupBy("rank", "key").agg(F.collect_set(F.struct("buckets", "marks")).alias("told")))


def remove_earlier_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Each document's ``doc_id``, its text's ``n_bytes``, the byte spans removed and the bytes ``kept``.

    A byte goes when a string of ``length`` bytes (57 to 4,096) covers it that also starts earlier: in a
    document with a smaller whole-number id, or further up in the same one.  Strings may overlap and are judged on
    the texts as given.  Documents without an id rank last; rows that share an id rank alike, so
    neither removes from the other.  A null text is empty.  Other columns are not carried along.
    """
    if not PERIOD <= length <= 4096:
        raise ValueError(f"length must lie between {PERIOD} and 4096")
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    ranked = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("rank"),
                         F.xxhash64(body).alias("key"), F.xxhash64(body, F.lit(1)).alias("key2"), body.alias("text"))
    # Whole copies of an earlier text need no search: all their strings are repeats.
    groups = materialise(ranked.groupBy("key", "key2").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last"), F.max(F.octet_length("text")).alias("size")), "texts")
    count = 1 + int(groups.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
    copied = materialise(groups.where("last > first").drop("last", "size"), "copied-texts")
    ranked = ranked.join(copied, ["key", "key2"], "left").withColumn("copy", F.coalesce(F.col("rank") > F.col("first"), F.lit(False)))
    fresh = ranked.where(~F.col("copy") & (F.octet_length("text") >= length)).select("rank", "key", "text")
    names = materialise(_ask(fresh, length, count, False).withColumnRenamed("told", "names"), "shared-names")
    found = _ask(fresh.join(names, ["rank", "key"]), length, count, True).withColumnRenamed("told", "suffixes")
    told = materialise(names.join(found, ["rank", "key"], "left"), "earlier-suffixes")

    def cut(batches: Iterator[pa.RecordBatch]):
        for part in slices(batches, "text"):
            data, rows = text_bytes(part.column("text"))
            spans, kept = [], []
            for i, copy in enumerate(part.column("copy").to_pylist()):
                body = data[rows[i]:rows[i + 1]]
                gone = np.zeros(len(body) + 1, np.int64)
                if copy and len(body) >= length:
                    gone[0] = 1
                elif not copy:
                    start = _suffixes(body, length, part.column("names")[i].as_py(), count)
                    keys = digests(body, start, length)
                    known, twice = _distinct(keys)
                    again = _among(keys, known[_told(known, part.column("suffixes")[i].as_py(), count)])
                    if twice.any():
                        order = np.argsort(keys, kind="stable")
                        again[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
                    gone[start[again]] += 1
                    gone[start[again] + length] -= 1
                lost = np.cumsum(gone)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], lost.view(np.int8), [0]]))).reshape(-1, 2)
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
                kept.append(body[~lost].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(rows)), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "removed_spans", "kept"])

    kind = ranked.schema["doc_id"].dataType.simpleString()
    return (ranked.join(told, ["rank", "key"], "left").select("doc_id", "text", "copy", "names", "suffixes")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"))
