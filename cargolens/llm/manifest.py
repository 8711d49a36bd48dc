"""Merkle manifest of a dataset: a digest tree that proves each row belongs to one root.

The rows of each group form a tree, and the groups' roots form one more tree above them.  Rows
are numbered once; then a whole stretch of levels is hashed inside blocks of neighbouring rows,
where siblings lie a fixed number of rows ahead or behind.  A group that holds most rows is
spread over many blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.ordered import global_row_number, join_on_keys, keyed_prefix
from cargolens.llm.tables import materialise

BLOCK_ROWS = 2200  # at most so many neighbours per window


def digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda found, level: F.sha2(F.concat(level["left"], found, level["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _levels(arity: int) -> int:
    levels = 1
    while arity ** (levels + 1) <= BLOCK_ROWS:
        levels += 1
    return levels


def _climb(nodes: DataFrame, arity: int) -> DataFrame:
    """Siblings of every node over several levels (``_path``), and on each block's first row its top (``_top``).

    ``nodes`` has ``_tree``, ``_place`` (from 0), ``_size`` (nodes of the tree) and ``_hash``.
    """
    levels = _levels(arity)
    place, size = F.col("_place"), F.col("_size")
    rows = nodes.withColumn("_block", F.floor(place / arity ** levels))
    ordered = Window.partitionBy("_tree", "_block").orderBy("_place")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    empty = F.lit("")
    for level in range(levels):
        step, own = arity ** level, F.col(f"_h{level}" if level else "_hash")
        count, number = F.ceil(size / step), F.floor(place / step)
        slot = number % arity
        run = F.least(F.lit(arity), count - number + slot)
        rows = rows.withColumns({f"_back{k}": F.lag(own, k * step).over(ordered) for k in range(1, arity)}
                                | {f"_on{k}": F.lead(own, k * step).over(ordered) for k in range(1, arity)})
        left = F.concat(*[F.when(slot >= k, F.col(f"_back{k}")).otherwise(empty) for k in range(arity - 1, 0, -1)])
        right = F.concat(*[F.when(slot + k < run, F.col(f"_on{k}")).otherwise(empty) for k in range(1, arity)])
        rows = rows.withColumns({"_left": left, "_right": right})
        here = (place % step == 0) & (count > 1)
        parent = F.when(count > 1, F.sha2(F.concat(own, "_right"), 256)).otherwise(own)
        rows = rows.withColumns({f"_s{level}": F.when(here, F.struct(F.col("_left").alias("left"), F.col("_right").alias("right"))),
                                 f"_h{level + 1}": F.when(place % (step * arity) == 0, parent)})
    rows = rows.withColumns({f"_s{k}": F.last(f"_s{k}", ignorenulls=True).over(so_far) for k in range(levels)})
    return rows.select(*nodes.columns, "_block", F.array_compact(F.array(*[f"_s{k}" for k in range(levels)])).alias("_path"),
                       F.col(f"_h{levels}").alias("_top"))


def _prove_trees(nodes: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with their whole ``_path``, and the root of each tree as ``(_tree, _root)``."""
    tiers, width = [], arity ** _levels(arity)
    while True:
        tiers.append(tier := materialise(_climb(nodes, arity), "digest-levels"))
        nodes = tier.where(F.col("_place") % width == 0).select(
            "_tree", F.col("_block").alias("_place"), F.ceil(F.col("_size") / width).alias("_size"), F.col("_top").alias("_hash"))
        if (nodes.agg(F.max("_size")).first()[0] or 1) <= 1:
            break
    found = tiers.pop()
    while tiers:
        above = found.select("_tree", F.col("_place").alias("_block"), F.col("_path").alias("_above"))
        below = tiers.pop()
        found = below.join(above, ["_tree", "_block"]).select(*[c for c in below.columns if c != "_path"], F.concat("_path", "_above").alias("_path"))
    return found.drop("_block", "_top", "_size", "_hash"), nodes.select("_tree", F.col("_hash").alias("_root"))


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", arity: int = 3) -> DataFrame:
    """``leaves`` with their group's ``subroot``, the ``root`` of all groups, and the ``proof``.

    Leaves ascend by ``order`` in each group (null first; equal ones by digest).  While several
    nodes remain, every ``arity`` consecutive ones are hashed to one; the last run may be shorter.
    Groups ascend likewise, null first.  ``proof`` lists, from the leaf up to the root, the
    digests ``left`` and ``right`` of the node, each side joined to one text.  Given columns named
    ``subroot``, ``root`` or ``proof`` are replaced; equal rows get places of their own.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    own = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])  # keeps their names apart from those used here
    rows = leaves.select(own.alias("_row"), F.col(group).alias("_group"), F.col(order).alias("_order"), F.col(leaf).alias("_hash"))
    placed = keyed_prefix(rows, ["_group"], [F.col("_order").asc_nulls_first(), F.col("_hash")], idx_col="_index").drop("_order")
    sizes = placed.groupBy("_group").agg(F.count("*").alias("_size"))
    trees = materialise(global_row_number(sizes, [F.col("_group").asc_nulls_first()], "_tree"), "digest-trees")
    nodes = join_on_keys(placed, trees, ["_group"]).withColumn("_place", F.col("_index") - 1).drop("_group", "_index")
    found, subroots = _prove_trees(nodes, arity)
    forest = subroots.select(F.lit(0).alias("_tree"), (F.col("_tree") - 1).alias("_place"), F.lit(trees.count()).alias("_size"), F.col("_root").alias("_hash"), F.col("_root").alias("subroot"))
    above, roots = _prove_trees(forest, arity)
    tops = above.crossJoin(F.broadcast(roots.select(F.col("_root").alias("root")))).select(
        (F.col("_place") + 1).alias("_tree"), "subroot", "root", F.col("_path").alias("_above"))
    return found.join(tops, "_tree").select("_row.*", "subroot", "root", F.concat("_path", "_above").alias("proof"))
