"""Token counts of whole texts without tokenising each text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tables import materialise, with_fields
from cargolens.llm.words import slices
from cargolens.session import ship_package

COMMON_PIECES = 200_000  # joined inside the tasks: a third of all words may be one piece
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
# No white space, letters whose lower case depends on their place, accents of their own (which some letters
# take up in lower case only).
_EXACT = re.compile(r"[\x1c-\x1f\u03a3\u0300-\u036f]")
_CHUNK = re.compile(r"[^ \t\n\r]+")


def count_pieces(texts: Iterable[str | None]) -> Counter:
    """Pre-tokens of the texts and their numbers: between white space, lower case, marks behind a word apart."""
    chunks = Counter()
    for text in texts:
        if text:  # special strings begin with <|
            chunks.update(_CHUNK.findall(text) if "<|" in text or _EXACT.search(text) else text.lower().split())
    pieces = Counter()
    for chunk, n in chunks.items():
        word = chunk.rstrip(_MARKS)
        if len(word) < len(chunk) and word.isalpha() and word.lower().isalpha():
            pieces[word] += n
            pieces[chunk[len(word):]] += n
        else:
            pieces[chunk] += n
    return pieces


def _distinct_pieces(texts: DataFrame) -> DataFrame:
    def run(batches):
        for part in slices(batches, "text"):
            uses = count_pieces(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(uses, pa.string()), pa.array(uses.values(), pa.int64())], ["piece", "uses"])

    return texts.mapInArrow(run, "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))


def _tokens_per_piece(pieces: DataFrame, tokenizer_json: str) -> DataFrame:
    shared = pieces.sparkSession.sparkContext.broadcast(tokenizer_json)  # the vocabulary file, a few MB

    def run(batches):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for part in slices(batches, "piece", 1 << 18):
            coded = tokenizer.encode_batch_fast(part.column("piece").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([len(x) for x in coded], pa.int64())], ["piece", "uses", "tokens"])

    return pieces.mapInArrow(run, "piece string, uses long, tokens long")


def _piece_counts(docs: DataFrame, common: dict[str, int]) -> DataFrame:
    """The tokens of each row's ``common`` pieces, and how often it has each other piece."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        known = shared.value
        kind = pa.list_(pa.struct([("piece", pa.string()), ("times", pa.int64())]))
        for part in slices(batches, "text"):
            totals, rest = [], []
            for text in part.column("text").to_pylist():
                counts = count_pieces([text])
                totals.append(sum(n * known[p] for p, n in counts.items() if p in known))
                rest.append([{"piece": p, "times": n} for p, n in counts.items() if p not in known])
            own = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(totals, pa.int64()), pa.array(rest, kind)], [*own.schema.names, "common", "rest"])

    return docs.mapInArrow(run, with_fields(docs.drop("text").schema, "common long, rest array<struct<piece: string, times: long>>"))


def count_tokens(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file that ignores case and splits at
    white space and between letters and marks.  Texts are cut there, each distinct piece is tokenised once for the whole table, and
    its count is joined to the documents' piece frequencies: that of the most common pieces from a
    table of fixed size in each task, that of all others by a shuffle.  Special strings inside a text
    count as the library takes them.  Null and empty texts have no bytes and no tokens.
    """
    ship_package(docs.sparkSession)
    pieces = _distinct_pieces(docs.select(F.col(text).alias("text")))
    sizes = materialise(_tokens_per_piece(pieces, tokenizer_json), "piece-tokens")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text).alias("text"))
    common = {r.piece: r.tokens for r in sizes.orderBy(F.desc("uses"), "piece").limit(COMMON_PIECES).where(F.length("piece") <= 64).collect()}
    counted = materialise(_piece_counts(rows, common), "piece-counts")
    rest = (counted.select("row", F.inline("rest")).join(sizes, "piece").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("tokens")).alias("more")))
    return counted.join(rest, "row", "left").select(F.col("id").alias(doc_id), "n_bytes", (F.col("common") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
