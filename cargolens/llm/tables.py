"""Intermediate tables of multi-step jobs, bounded membership filters and connected components."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargolens.session import materialise

FILTER_BITS = 1 << 24


def with_fields(schema: StructType, more: str) -> StructType:
    """``schema`` with the fields of a DDL text behind its own."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def hash_filter(df: DataFrame, column: str) -> np.ndarray:
    """Bitmap over the low bits of a column of 64-bit hashes: always 2 MB, whatever the input.

    Python tasks use it to drop hashes that surely have no partner.  A full bitmap only lets
    more through; an exact join must follow.
    """
    bit = F.col(column).bitwiseAND(FILTER_BITS - 1)
    words = (df.where(F.col(column).isNotNull())
             .groupBy(F.shiftright(bit, 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(%s & 31 as int))" % column)).alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 32, "<u4")
    if words:
        at, bits = np.array(words, np.int64).T
        out[at] = bits
    return out


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be members."""
    low = hashes & np.uint64(FILTER_BITS - 1)
    return (bitmap[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def _rank(column: Column, turn: int) -> Column:
    return F.struct(F.xxhash64(column, F.lit(turn)).alias("rank"), column.alias("id"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` per node of ``edges``; nodes are linked when their roots are equal.

    Each turn relabels every node by the neighbour that ranks lowest in a fresh random order,
    which keeps connectivity and removes a constant share of the labels, so a few turns do even
    for long chains.  Only minima are aggregated and the relabelling joins split by key range
    size, so a node with very many links needs no task of its own.
    """
    links = materialise(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        turn = len(moves)
        move = (both.groupBy("a").agg(F.min(_rank(F.col("b"), turn)).alias("m"))
                .select(F.col("a").alias("node"), F.least("m", _rank(F.col("a"), turn))["id"].alias("label")))
        moves.append(move := materialise(move, "moves"))
        left, right = (move.select(F.col("node").alias(c), F.col("label").alias(f"to_{c}")) for c in "ab")
        links = materialise(links.join(left, "a").join(right, "b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                            .where("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(found: DataFrame, move: DataFrame) -> DataFrame:
        step = move.select(F.col("node").alias("root"), F.col("label").alias("next"))
        return found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))

    return reduce(follow, moves[1:], moves[0].withColumnRenamed("label", "root"))
