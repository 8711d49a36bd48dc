"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's set holds its distinct word shingles.  Its signature has ``CHUNKS`` chunks of
``CHUNK_SYMBOLS`` b-bit minima.  Two signatures that differ in fewer than ``2 * CHUNKS``
symbols have, by the pigeonhole principle, a chunk with at most one error; leaving out each
symbol of a chunk in turn enumerates those errors, so both documents share a key.  Sets with
a similarity of 0.8 miss all keys about once in a million pairs.  Every link is confirmed on
the full sets.

Groups of copies never become lists of pairs:

* texts with equal sets collapse to one class first;
* members of a key are compared with one of them, and only those that stay unconnected with
  each other afterwards;
* members of very full keys (long shared passages, thousands of edited copies) are matched by
  their rarest shingles instead: two sets can only be similar enough if they share one of
  these, which is exact and leaves documents apart that share nothing but common passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tables import connected_components, hash_filter, in_filter, materialise, with_fields
from cargolens.llm.words import NON_SPACE, find_words, mix, shingle_sets, slices
from cargolens.session import ship_package

CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 8, 4, 16
FULL_KEY = 16  # members from which a key is refined by rare shingles

_RNG = np.random.default_rng(71)
_XOR = _RNG.integers(0, 2**64, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64)
_TIMES = _RNG.integers(0, 2**63, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """b-bit MinHash signature of each non-empty set, one row each."""
    out = np.empty((len(first), len(_XOR)), np.uint64)
    for k, (x, t) in enumerate(zip(_XOR, _TIMES)):
        out[:, k] = np.minimum.reduceat((sets ^ x) * t, first)
    return mix(out) >> np.uint64(64 - SYMBOL_BITS)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """A key for each chunk and each of its symbols left out."""
    keys = []
    for c in range(CHUNKS):
        for left_out in range(CHUNK_SYMBOLS):
            key = np.full(len(signature), c * CHUNK_SYMBOLS + left_out + 1, np.uint64)
            for s in range(CHUNK_SYMBOLS):
                if s != left_out:
                    key = mix(key * np.uint64(1 << SYMBOL_BITS) + signature[:, c * CHUNK_SYMBOLS + s])
            keys.append(key)
    return np.stack(keys, 1)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def with_set_class(docs: DataFrame, text: str, size: int, add: str = "", wanted: np.ndarray | None = None) -> DataFrame:
    """Add ``_size`` (of the shingle set) and ``_class``, equal for equal sets and null for empty ones.

    ``add`` names one more column: ``_keys`` of the signature or the ``_set`` itself.  With
    ``wanted``, only rows whose class may be in that filter are returned.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def run(batches):
        for part in slices(batches, text):
            sets, first = shingle_sets(find_words(part.column(text), NON_SPACE), size)
            counts = np.diff(first)
            full = counts > 0
            ids = np.zeros(len(counts), np.uint64)
            if full.any():
                at = first[:-1][full]
                ids[full] = mix(np.add.reduceat(sets, at) ^ mix(np.add.reduceat(mix(sets), at)) + counts[full].astype(np.uint64))
            columns = [pa.array(counts.astype(np.int64)), pa.array(ids.view(np.int64), mask=~full)]
            if add == "_keys":
                keys = chunk_keys(signatures(sets, first[:-1][full])) if full.any() else np.zeros((0, 1), np.uint64)
                columns.append(_lists(keys.ravel(), np.concatenate([[0], np.cumsum(full * keys.shape[1])])))
            elif add:
                columns.append(_lists(sets, first))
            out = pa.RecordBatch.from_arrays(part.columns + columns, part.schema.names + ["_size", "_class", add][:2 + bool(add)])
            yield out.filter(pa.array(full & in_filter(shared.value, ids))) if shared else out

    kinds = "_size long, _class long" + (f", {add} array<long>" if add else "")
    return docs.mapInArrow(run, with_fields(docs.schema, kinds))


def _similar(percent: int, common: Column, a: Column, b: Column) -> Column:
    return common * 100 >= (a + b - common) * percent


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``(a, b)`` whose full sets are similar enough."""
    left, right = (sets.select(F.col("_class").alias(c), F.col("_set").alias(f"set_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(percent, common, F.size("set_a"), F.size("set_b"))).select("a", "b"))


def _rare_shingle_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Keys ``(key, id, n, at)`` from the rarest shingles of each set, enough for every similar pair to share one."""
    shingles = sets.select(F.col("_class").alias("id"), F.size("_set").alias("n"), F.explode("_set").alias("key"))
    spread = materialise(shingles.groupBy("key").agg(F.count("*").alias("df")), "shingle-counts")
    spread = spread.where("df > 1")
    ranked = (shingles.join(spread, "key", "left").groupBy("id")
              .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct(F.coalesce("df", F.lit(1)).alias("df"), "key"))).alias("s")))
    length = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    return (ranked.select("id", "n", F.posexplode(F.slice("s", F.lit(1), length)).alias("at", "s"))
            .where("s.df > 1").select("s.key", "id", "n", "at"))


def _with_hub(members: DataFrame) -> DataFrame:
    """Add the number of members of each key and the one all are compared with; single members go."""
    hubs = (members.groupBy("key").agg(F.count("*").alias("members"), F.min(F.struct("at", F.xxhash64("id"), "id"))["id"].alias("hub"))
            .where("members > 1"))
    return members.join(materialise(hubs, "hubs"), "key")


def linked_classes(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``(node, root)`` for every set class that is similar to another one."""
    signed = with_set_class(docs.select(text), text, size, "_keys").where("_class is not null")
    classes = signed.groupBy("_class").agg(F.first("_size").alias("n"), F.first("_keys").alias("keys"))
    members = classes.select(F.explode("keys").alias("key"), F.col("_class").alias("id"), F.col("n").cast("int").alias("n"),
                             F.lit(0).alias("at"))
    members = materialise(_with_hub(materialise(members, "signature-keys")), "key-members")
    sets = with_set_class(docs.select(text), text, size, "_set", hash_filter(members, "id"))
    sets = materialise(sets.groupBy("_class").agg(F.first("_set").alias("_set")), "shingle-sets")

    full = members.where(F.col("members") > FULL_KEY).select(F.col("id").alias("_class")).distinct()
    rare = _with_hub(materialise(_rare_shingle_keys(sets.join(full, "_class", "left_semi"), percent), "rare-keys"))
    keyed = materialise(members.where(F.col("members") <= FULL_KEY).unionByName(rare), "keyed")

    fits = "100 * least(n_a, n_b) >= {0} * greatest(n_a, n_b)".format(percent)
    to_hub = keyed.where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = materialise(_confirm(to_hub, sets, percent), "hub-links")
    found = materialise(connected_components(links), "hub-components")

    placed = (keyed.join(found.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    placed = materialise(placed.join(materialise(mixed, "mixed-keys"), "key"), "open-members")
    one, two = (placed.select("key", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "at", "root", "hub")]) for s in "ab")
    # Positions in the rarity order bound what two sets can still share.
    reach = ("1 + least(n_a - at_a - 1, n_b - at_b - 1) >= ceil({0} * (n_a + n_b) / (100D + {0}) - 1e-6)").format(percent)
    rest = (one.join(two, "key").where("id_a < id_b and root_a <> root_b and id_a <> hub_a and id_b <> hub_a")
            .where(fits).where(f"(at_a = 0 and at_b = 0) or {reach}")
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    more = _confirm(rest, sets, percent)
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """All rows of ``docs`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets share at least ``percent`` per cent of their union;
    ``component_id`` is the smallest id reachable by links, ``kept`` marks the rows that carry
    it.  A text that is null or has no words links with nothing and is kept; a text with fewer
    words than a shingle counts as one shingle.  Rows that repeat an id and a text are all
    marked alike.  Rows without an id take part; among rows that all lack one, all are kept.
    """
    roots = materialise(linked_classes(docs, text, shingle_words, percent), "components")
    classed = with_set_class(docs.select(doc_id, text), text, shingle_words).where("_class is not null")
    classes = classed.groupBy("_class").agg(F.min(doc_id).alias("low"), F.count("*").alias("copies"))
    classes = materialise(classes.join(roots.withColumnRenamed("node", "_class"), "_class", "left")
                          .where("copies > 1 or root is not null").withColumn("root", F.coalesce("root", "_class")), "copies")
    lowest = materialise(classes.groupBy("root").agg(F.min("low").alias("component_id")), "lowest-ids")
    groups = materialise(classes.join(lowest, "root").select("_class", "component_id"), "groups")
    out = with_set_class(docs.drop("n_shingles", "component_id", "kept"), text, shingle_words)
    component = F.coalesce("component_id", doc_id)
    return (out.join(groups, "_class", "left").withColumn("component_id", component)
            .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
            .withColumnRenamed("_size", "n_shingles").drop("_class"))
