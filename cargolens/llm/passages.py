"""Removal of passages that occur in several documents, by global hashing of text units."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.contamination import winnow
from cargolens.llm.tables import hash_filter, in_filter, materialise, with_fields
from cargolens.llm.words import ALPHANUMERIC, Words, find_words, grams, hash_spans, slices, text_bytes
from cargolens.session import ship_package

WINDOW_WORDS = 16
SPAN = 8  # of so many consecutive windows one is hashed, so a passage may reach 7 words further at both ends
EDGE = SPAN - 1
_BREAKS = np.isin(np.arange(256), list(b"\n\r"))
_LAST = 2**63 - 1


def text_units(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each row; first and end word of each unit, its digest, and whether it is a whole line.

    Units are whole lines, and overlapping windows of words chosen by the lowest hash among
    neighbours.  That choice moves with the text, so a passage pasted into the middle of a line
    yields the same windows everywhere; they cover all but up to ``EDGE`` words at its ends.  Case, spacing and
    punctuation don't count.  In scripts written without spaces each character counts as a word.
    """
    words = find_words(texts, ALPHANUMERIC, by_character=True)
    hashes, _ = grams(words, WINDOW_WORDS)
    _, fits = grams(words, WINDOW_WORDS + SPAN - 1)
    window = winnow(hashes, fits, SPAN)
    data, rows = text_bytes(texts)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])[np.repeat(rows[:-1], np.diff(words.first)) + words.start]
    new = np.ones(len(breaks), bool)
    new[1:] = np.diff(breaks) > 0
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    line = np.flatnonzero(new)
    line_end = np.append(line[1:], len(breaks))[:len(line)]
    start, end = np.concatenate([line, window]), np.concatenate([line_end, window + WINDOW_WORDS])
    digests = np.concatenate([hash_spans(words.hash, line, line_end), hashes[window]])
    order = np.argsort(start, kind="stable")
    return words, start[order], end[order], digests[order], order < len(line)


def _around(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Marks of the ``EDGE`` words before (nearest first) and after each unit, 0 beyond the text."""
    at = np.concatenate([start[:, None] - 1 - np.arange(EDGE), end[:, None] + np.arange(EDGE)], 1)
    row = np.searchsorted(words.first, start, "right") - 1
    inside = (at >= words.first[row][:, None]) & (at < words.first[row + 1][:, None])
    return np.where(inside, words.hash[np.clip(at, 0, max(len(words.hash) - 1, 0))].astype(np.uint32) | np.uint32(1), np.uint32(0))


def _reach(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and after a unit equal those around its other copy."""
    same = (own == other) & (own != 0)
    return np.cumprod(same[:, :EDGE], 1).sum(1), np.cumprod(same[:, EDGE:], 1).sum(1)


def _unit_digests(docs: DataFrame, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    """One row for each distinct unit of each text, with the columns of ``docs`` but the text; for ``wanted`` digests with the words around."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None
    rest = docs.drop(text)

    def run(batches):
        for part in slices(batches, text):
            words, start, end, digests, _ = text_units(part.column(text))
            rows = words.row()[start]
            if shared:
                may = in_filter(shared.value, digests)
                rows, digests, start, end = rows[may], digests[may], start[may], end[may]
            order = np.lexsort((digests, rows))
            rows, digests, start, end = rows[order], digests[order], start[order], end[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
            kept = part.drop_columns([text]).take(pa.array(rows[new]))
            more = {"digest": pa.array(digests[new].view(np.int64))}
            if shared:
                marks = _around(words, start[new], end[new])
                ends = np.arange(len(marks) + 1, dtype=np.int32) * np.int32(8 * EDGE)
                more["around"] = pa.Array.from_buffers(pa.binary(), len(marks), [None, pa.py_buffer(ends), pa.py_buffer(marks.tobytes())])
            yield pa.RecordBatch.from_arrays([*kept.columns, *more.values()], [*kept.schema.names, *more])

    return docs.mapInArrow(run, with_fields(rest.schema, "digest long, around binary" if shared else "digest long"))


def _runs(marked: np.ndarray) -> np.ndarray:
    """First and end position of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]]))).reshape(-1, 2)


def _covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in any of the spans."""
    return np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def _cut(text: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray):
    """The text without the words that are ``gone``, and the character spans taken out.

    Marks at the beginning and end of a line go with its first and last word.
    """
    at, kept, spans = 0, [], []
    for a, b in _runs(gone):
        low, high = int(start[a]), int(start[b]) if b < len(start) else len(text)
        before = int(end[a - 1]) if a else 0
        ahead, behind = (np.flatnonzero(_BREAKS[np.frombuffer(text[x:y], np.uint8)]) for x, y in ((before, low), (int(end[b - 1]), high)))
        low = before + int(ahead[-1]) + 1 if len(ahead) else low if a else 0
        high = int(end[b - 1]) + int(behind[0]) + 1 if len(behind) else high
        kept.append(text[at:low])
        spans.append((low, high))
        at = high
    kept.append(text[at:])
    if spans:
        chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        spans = [{"start": int(chars[a]), "end": int(chars[b])} for a, b in spans]
    return b"".join(kept), spans


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 25,
                             short_lines: bool = False) -> DataFrame:
    """``docs`` with each repeated passage kept only where it comes first, and ``removed_spans``.

    Documents rank by their whole-number id (null last), passages within one by position.  A
    repeated passage goes when it has at least ``least_words`` words, so that chance repeats of
    short phrases stay; with ``short_lines`` a repeated whole line goes at any length.  ``removed_spans`` lists the character spans taken out of the original
    text.  Rows that share an id rank alike and both keep what they share; so do rows without
    one.  Null texts stay null, texts without words stay as they are.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("removed_spans")
    ranked = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("rank"), F.col(text).alias("text"))
    repeated = (_unit_digests(ranked, "text").groupBy("digest").agg(F.min("rank").alias("origin"), F.max("rank").alias("last"))
                .where("last > origin").drop("last"))
    repeated = materialise(repeated, "repeated-units")
    keyed = ranked.select("rank", F.xxhash64("text").alias("key"), "text")
    found = _unit_digests(keyed, "text", hash_filter(repeated, "digest")).join(repeated, "digest")
    found = materialise(found.withColumn("around", F.expr("if(rank = origin, around, null)")), "found-units")
    origins = found.where("rank = origin").groupBy("digest").agg(F.min("around").alias("around"))
    later = (found.where("rank > origin").drop("around").join(origins, "digest")
             .groupBy("rank", "key").agg(F.collect_list(F.struct("digest", "around")).alias("_later")))
    later = materialise(later, "later-units")

    def run(batches):
        for part in slices(batches, text):
            column = part.column(text)
            words, start, end, digests, whole = text_units(column)
            first = np.searchsorted(start, words.first)
            lists = part.column("_later")
            texts, spans = [], []
            for i, (value, a, b) in enumerate(zip(column, first[:-1], first[1:])):
                body = value.as_py()
                own = digests[a:b]
                _, once, which = np.unique(own, return_index=True, return_inverse=True)
                earlier = once[which] + a
                again = start[a:b] >= end[earlier]  # a copy that overlaps the first is part of it
                other = lists[i].values if lists[i].is_valid else None
                if other is not None:
                    known = other.field("digest").to_numpy().view(np.uint64)
                    order = np.argsort(known)
                    place = order[np.minimum(np.searchsorted(known, own, sorter=order), len(known) - 1)]
                    before = known[place] == own
                    again |= before
                found = []
                if again.any():
                    base, n = words.first[i], words.first[i + 1] - words.first[i]
                    low, high = start[a:b][again], end[a:b][again]
                    marks = _around(words, start[earlier[again]], end[earlier[again]])
                    if other is not None:
                        around = np.frombuffer(b"".join(other.field("around").to_pylist()), np.uint32).reshape(-1, 2 * EDGE)
                        marks = np.where(before[again][:, None], around[place[again]], marks)
                    back, on = _reach(_around(words, low, high), marks)
                    line = whole[a:b][again]
                    lines = _covered(low[line] - base, high[line] - base, n)
                    gone = lines | _covered((low - back)[~line] - base, (high + on)[~line] - base, n)
                    for low, high in _runs(gone):
                        gone[low:high] = high - low >= least_words
                    cut, found = _cut(body.encode(), words.start[base:base + n], words.end[base:base + n], gone | lines if short_lines else gone)
                    body = cut.decode()
                texts.append(body)
                spans.append(found)
            names = part.schema.names[:-1]
            columns = [pa.array(texts, column.type) if n == text else part.column(n) for n in names]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], [*names, "removed_spans"])

    out = docs.withColumns({"_rank": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)), "_key": F.xxhash64(text)})
    later = later.withColumnsRenamed({"rank": "_rank", "key": "_key"})
    joined = out.join(later, ["_rank", "_key"], "left").select(*docs.columns, "_later")
    return joined.mapInArrow(run, with_fields(docs.schema, "removed_spans array<struct<start: int, end: int>>"))
