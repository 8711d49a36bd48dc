"""Words of whole Arrow text columns as numpy arrays.

The text operators work on 64-bit word hashes.  Everything here runs on the UTF-8 bytes
of a column slice at once, so a task never holds Python objects per word and its memory
follows the slice size, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cargolens.llm.tables import with_fields
from cargolens.session import ship_package

SLICE_BYTES = 2 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_PLACE = _RNG.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(word_ranges: list[tuple[int, int]]) -> np.ndarray:
    """True for the bytes inside any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in word_ranges:
        table[low:high + 1] = True
    return table


# Runs of anything but ASCII white space.
NON_SPACE = byte_class([(0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF)])
# Runs of digits, letters and every character beyond ASCII.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])


def _spaceless() -> np.ndarray:
    """Bytes per character, by its first two UTF-8 bytes, in scripts written without spaces (0 in others)."""
    table = np.zeros(1 << 16, np.uint8)
    for low, high in [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE383), (0xE390, 0xE3BF), (0xE480, 0xE9BF), (0xEFA4, 0xEFAB)]:
        table[low:high + 1] = 3  # Thai and Lao, Burmese, Khmer, kana, Chinese characters
    table[0xF0A0:0xF0B3 + 1] = 4
    return table


_SPACELESS = _spaceless()
_WIDE_MARKS = [(0xE38080, 0xE38084), (0xE38088, 0xE380A0), (0xEFBC81, 0xEFBC8F), (0xEFBC9A, 0xEFBCA0), (0xEFBDA1, 0xEFBDA4)]


class Words(NamedTuple):
    """Words of a column slice: those of row i are ``first[i]:first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray  # byte offsets within the row's text
    end: np.ndarray
    hash: np.ndarray  # A-Z counts as a-z

    def row(self) -> np.ndarray:
        """Row number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes each time (one row at least)."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; a null row is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data if data is not None else b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, lookup: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of spans of ``values`` (through ``lookup``, if given); spans are in order and disjoint."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, "right")))
        low, high = int(start[at]), int(end[to - 1])
        n = high - low
        places = np.full(n, _STEP, np.uint64)
        back = np.full(n, _STEP_INVERSE, np.uint64)
        places[:1] = back[:1] = 1
        sums = np.zeros(n + 1, np.uint64)
        part = values[low:high] if lookup is None else lookup[values[low:high]]
        np.cumsum(part * np.cumprod(places), out=sums[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * np.cumprod(back)[a] + (b - a).astype(np.uint64)
        at = to
    return mix(out)


def find_words(texts: pa.Array, word_bytes: np.ndarray, by_character: bool = False) -> Words:
    """Words of every row: the longest runs of ``word_bytes``.

    With ``by_character``, each character of scripts written without spaces is a word, and their
    punctuation marks are none.
    """
    data, rows = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[rows] = True
    if by_character:
        lead = np.flatnonzero(data >= 0xE0)  # characters of three or four bytes
        pair = data[lead].astype(np.int64) << 8 | data[lead + 1]
        size = _SPACELESS[pair]
        cut[lead[size > 0]] = cut[(lead + size)[size > 0]] = True
        code = pair << 8 | data[lead + 2]
        marks = lead[np.logical_or.reduce([(code >= low) & (code <= high) for low, high in _WIDE_MARKS])]
        for k in (1, 2, 3):
            inside[marks + k] = False
    start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    first = np.searchsorted(start, rows)
    base = np.repeat(rows[:-1], np.diff(first))
    return Words(first, start - base, end - base, hash_spans(data, start, end, _BYTE_VALUE))


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they all lie in the word's row."""
    n = len(words.hash)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        total[:n - k] += words.hash[k:] * _PLACE[k]
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    return mix(total), left >= size


def with_word_count(docs: DataFrame, text: str, name: str, word_bytes: np.ndarray) -> DataFrame:
    """Add the number of words of each text as ``name`` (0 for null)."""
    ship_package(docs.sparkSession)

    def run(batches):
        for part in slices(batches, text):
            counts = np.diff(find_words(part.column(text), word_bytes).first)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts)], [*part.schema.names, name])

    return docs.mapInArrow(run, with_fields(docs.schema, f"`{name}` long"))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each row, sorted, and where each row's begin.

    A row with fewer words has its whole sequence as the only shingle; one without words has none.
    """
    hashes, whole = grams(words, size)
    counts = np.diff(words.first)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.first[i], words.first[i + 1]
        hashes[a] = mix(np.array([(words.hash[a:b] * _PLACE[:b - a]).sum() + np.uint64(b - a)], np.uint64))[0]
        whole[a] = True
    rows, hashes = words.row()[whole], hashes[whole]
    edges = np.searchsorted(rows, np.arange(len(words.first)))
    for a, b in zip(edges[:-1], edges[1:]):
        hashes[a:b].sort()
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(len(words.first)))
