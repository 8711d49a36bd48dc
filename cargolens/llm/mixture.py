"""Mixing of sources to target weights, dealt out by a splitting tree.

The documents of a source form blocks of similar size.  A source's target fixes how many of its
blocks are drawn.  The drawn blocks are dealt to shards by splitting block quotas in two again
and again, each time with one multivariate hypergeometric draw: the shards are as mixed as a
full shuffle would make them and the totals are exact.  Rows are then ordered at random inside
each shard.

Sources may be as many as documents.  Their targets and draws are tables; the tree splits the
quotas of a fixed number of lots of sources, and inside a lot the blocks take its places in
random order, which deals them as a tree over the sources themselves would.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.ordered import global_row_number
from cargolens.llm.tables import materialise
from cargolens.llm.words import NON_SPACE, with_word_count

BLOCK_WORDS = 1 << 16
MOST_BLOCKS = 1 << 20  # a source beyond this many gets larger blocks instead
BLOCKS_PER_SHARD = 64
LOTS = 64


def add_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all ``words`` split by ``weight``; what exceeds ``most`` times a source's words is shared again."""
    limit = F.col("words") * F.lit(float(most))
    wanted, level, capped = None, 0.0, -1
    while True:
        above = (F.col("weight") * F.lit(level) > limit) & (F.col("words") > 0)
        now = sources.agg(F.sum("words").alias("all"), F.count_if(above).alias("capped"), F.sum(F.when(above, limit)).alias("full"),
                          F.sum(F.when(~above & (F.col("words") > 0), F.col("weight"))).alias("open")).first()
        wanted = share * (now["all"] or 0)
        if now["capped"] == capped or not now["open"]:
            break
        capped, level = now["capped"], (wanted - (now["full"] or 0)) / now["open"]
    return sources.withColumn("target", F.when(F.col("words") > 0, F.least(limit, F.col("weight") * F.lit(level))).otherwise(0.0))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) in each shard (row); columns sum to ``quotas``, rows differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    take = int(quotas.sum()) * half // shards
    left = rng.multivariate_hypergeometric(quotas, take, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def _draw_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Blocks in random order, again and again up to their source's target; the last is ``open`` for its first words only."""
    copies = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    turns = blocks.where("target > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    # A source has a bounded number of blocks, whatever its documents.
    order = Window.partitionBy("_number").orderBy("copy", F.xxhash64(F.lit(seed), "_number", "_block", "copy"), "_block")
    reach = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    drawn = turns.withColumn("reach", reach).withColumn("before", F.col("reach") - F.col("words")).where("before < target")
    return drawn.select("_number", "_block", "copy", F.when(F.col("reach") > F.col("target"), F.col("target") - F.col("before")).alias("open"))


def _deal(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """Give each drawn block its ``shard``."""
    lot = F.pmod("_number", F.lit(LOTS)).cast("int")
    quotas = np.zeros(LOTS, np.int64)
    for row in drawn.groupBy(lot.alias("lot")).count().collect():
        quotas[row.lot] = row["count"]
    ends = split_quotas(quotas, shards, np.random.default_rng(seed)).cumsum(0)

    @F.pandas_udf("int")
    def shard_at(lots: pd.Series, places: pd.Series) -> pd.Series:
        out = np.zeros(len(lots), np.int32)
        for one in lots.unique():
            own = (lots == one).to_numpy()
            out[own] = np.searchsorted(ends[:, one], places[own], side="left")
        return pd.Series(out)

    place = F.row_number().over(Window.partitionBy("lot").orderBy(F.xxhash64("copy", "_block", "_number", F.lit(seed)), "_number", "_block", "copy"))
    return drawn.withColumn("lot", lot).withColumn("at", place).withColumn("shard", shard_at("lot", "at")).drop("lot", "at")


def assign_draws(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (5, 2, 1),
                 share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``draws``.

    Sources in code point order (null last) have the given weights in turn and together get
    ``share`` of all words, none more than ``most`` times its own.  ``draws`` lists the shard and
    the place in it for each time the mix takes the row: never more often than ``most`` rounded
    up, and an unused row has none.  A source meets its target up to half a document.  Null and
    blank texts have size 0.  Rows that repeat an id and a text are drawn alike; the result
    depends on the rows and ``seed`` alone.
    """
    docs = docs.drop("size", "source_size", "target", "draws")
    keyed = with_word_count(docs, text, "size", NON_SPACE).withColumns({"_key": F.xxhash64(doc_id, text), "_source": F.col(source)})
    rows = materialise(keyed.select("_source", "_key", "size"), "document-sizes")

    sources = global_row_number(rows.groupBy("_source").agg(F.sum("size").alias("words")), [F.col("_source").isNull(), F.col("_source")], "_number")
    turn = (F.pmod(F.col("_number") - 1, F.lit(len(weights))) + 1).cast("int")
    sources = materialise(sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)), "sources")
    words = sources.agg(F.sum("words")).first()[0] or 0
    block_words = max(BLOCK_WORDS, words // MOST_BLOCKS)
    named = materialise(add_targets(sources, share, most).select(
        "_number", F.col("_source").alias("_name"), F.col("words").alias("source_size"), "target",
        (F.floor(F.col("words") / block_words) + 1).alias("_blocks")), "source-targets")

    def place_in_blocks(table: DataFrame) -> DataFrame:
        return table.join(named, F.col("_source").eqNullSafe(F.col("_name"))).withColumn("_block", F.expr("pmod(_key, _blocks)"))

    blocks = place_in_blocks(rows).groupBy("_number", "_block", "source_size", "target").agg(F.sum("size").alias("words"))
    drawn = materialise(_draw_blocks(blocks, seed), "drawn-blocks")
    dealt = _deal(drawn, max(1, -(-int(share * words) // (BLOCKS_PER_SHARD * block_words))), seed)

    # Of its last block, a source gives the rows that come first in the shard, up to its target.
    place = lambda copy: F.xxhash64("_key", F.lit(seed), copy)
    last = (place_in_blocks(rows.where("size > 0")).join(drawn.where("open is not null"), ["_number", "_block"])
            .groupBy("_number", "copy", "open", place(F.col("copy")).alias("place")).agg(F.sum("size").alias("words")))
    running = F.sum("words").over(Window.partitionBy("_number", "copy").orderBy("place"))
    cuts = last.withColumn("reach", running - F.col("words") / 2).where("reach <= open").groupBy("_number", "copy").agg(F.max("place").alias("cut"))
    cut = F.when(F.col("open").isNotNull(), F.coalesce("cut", F.lit(-2**63)))
    plan = materialise(dealt.join(cuts, ["_number", "copy"], "left").groupBy("_number", "_block")
                       .agg(F.sort_array(F.collect_list(F.struct("copy", "shard", cut.alias("cut")))).alias("_plan")), "block-draws")
    draws = F.transform(F.filter(F.coalesce("_plan", F.array().cast("array<struct<copy:int,shard:int,cut:long>>")),
                                 lambda d: d.cut.isNull() | (place(d.copy) <= d.cut)),
                        lambda d: F.struct(d.shard.alias("shard"), place(d.copy).alias("place")))
    return place_in_blocks(keyed).join(plan, ["_number", "_block"], "left").select(*docs.columns, "size", "source_size", "target", draws.alias("draws"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each of its draws, with its ``shard``, in random order inside shards."""
    drawn = assign_draws(docs, **options).select(*docs.columns, F.explode("draws").alias("draw"))
    drawn = drawn.select(*docs.columns, "draw.shard", "draw.place")
    return drawn.repartition("shard").sortWithinPartitions("shard", "place").drop("place")
