"""Order-dependent computations that stay distributed under skew.

A window without ``partitionBy`` (or partitioned by a key that holds a third of the
rows) funnels that data through one task.  The helpers here range-partition the rows
by (key, order), compute local results per range partition, add the totals of all
earlier range partitions of the same key, and so never hold more than one range
partition of a key in one task:

* :func:`keyed_prefix` – per-key 1-based row index and inclusive running sums.
* :func:`global_row_number` / :func:`dense_rank_by` – whole-table ranks.
* :func:`exact_quantiles` – exact linear-interpolation quantiles from value histograms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.session import materialise, shuffle_partitions


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary value; keeps the left key columns."""
    if not keys:
        return left.join(right, how=how)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def keyed_prefix(df: DataFrame, keys: list[str], order: list, sums: list[str] = (),
                 idx_col: str = "_idx", cum_prefix: str = "_cum_", n_parts: int | None = None,
                 back: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """Add a per-key 1-based row index and inclusive running sums in ``order``.

    ``back`` names columns for the running sum of a column so many rows before, null where the
    key has fewer.  Only the last rows of a range partition are handed on to the next one.

    ``order`` must make rows unique within a key for a deterministic index.  The
    range-partitioned rows are written once to the shared folder, so this call runs a job.
    """
    n = n_parts or shuffle_partitions(df.sparkSession)
    order_cols = [_as_col(c) for c in order]
    # The partition tag is read by two branches (local scan and partition totals); the
    # tagged rows are written so both see one evaluation of the range split.
    ranged = materialise(df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
                         .withColumn("_pid", F.spark_partition_id()), "ranged")
    w_local = Window.partitionBy("_pid", *keys).orderBy(*order_cols)
    w_run = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_lidx", F.row_number().over(w_local))
    for c in sums:
        local = local.withColumn(f"_lsum_{c}", F.sum(c).over(w_run))
    totals = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_tn"),
                                                *[F.sum(c).alias(f"_ts_{c}") for c in sums])
    w_off = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys,
                            F.coalesce(F.sum("_tn").over(w_off), F.lit(0)).alias("_on"),
                            *[F.coalesce(F.sum(f"_ts_{c}").over(w_off), F.lit(0)).alias(f"_os_{c}")
                              for c in sums])
    out = join_on_keys(local, offsets, ["_pid", *keys])
    out = out.withColumn(idx_col, (F.col("_on") + F.col("_lidx")).cast("bigint"))
    for c in sums:
        out = out.withColumn(f"{cum_prefix}{c}", F.col(f"_os_{c}") + F.col(f"_lsum_{c}"))
    if back:
        out = _rows_back(out, ranged, totals, offsets, keys, w_local, w_run, back)
    return out.drop("_pid", "_lidx", "_on", *[f"_lsum_{c}" for c in sums], *[f"_os_{c}" for c in sums])


def _rows_back(out: DataFrame, ranged: DataFrame, totals: DataFrame, offsets: DataFrame, keys: list[str], w_local, w_run,
               back: dict[str, tuple[str, int]]) -> DataFrame:
    """Add earlier running sums: a plain lag inside a range partition, the handed-on rows at its beginning."""
    reach = max(k for _, k in back.values())
    split = totals.withColumn("_more", F.lead("_pid").over((Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_pid"))) \
        .where("_more is not null").select("_pid", *keys, F.col("_tn").alias("_end"))
    used = sorted({c for c, _ in back.values()})
    # Keys in several partitions are at most as many as partitions, each with ``reach`` rows.
    handed = join_on_keys(ranged, F.broadcast(split), ["_pid", *keys])
    handed = handed.withColumns({"_lidx": F.row_number().over(w_local)} | {f"_h_{c}": F.sum(c).over(w_run) for c in used}) \
        .where(F.col("_lidx") > F.col("_end") - reach)
    handed = join_on_keys(handed, F.broadcast(offsets), ["_pid", *keys]).select(
        *keys, (F.col("_on") + F.col("_lidx")).alias("_at"), *[(F.col(f"_os_{c}") + F.col(f"_h_{c}")).alias(f"_h_{c}") for c in used])
    handed = handed.checkpoint()
    for name, (c, k) in back.items():
        rows = handed.select(*keys, (F.col("_at") + k).alias("_want"), F.col(f"_h_{c}").alias("_handed"))
        near = F.col(f"_os_{c}") + F.lag(f"_lsum_{c}", k).over(w_local)
        wanted = out.withColumns({name: near, "_want": F.when(F.col("_lidx") <= k, F.col("_on") + F.col("_lidx")).otherwise(-1)})
        out = join_on_keys(wanted, F.broadcast(rows), [*keys, "_want"], "left").withColumn(name, F.coalesce(name, "_handed")).drop("_want", "_handed")
    return out


def global_row_number(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """1-based position of each row in ``order`` over the whole frame."""
    return keyed_prefix(df, [], order, idx_col=name)


def dense_rank_by(df: DataFrame, value: str, name: str = "dense_rank", ascending: bool = True) -> DataFrame:
    """Dense rank of ``value`` over the whole frame; ranks only the distinct values."""
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    order = [F.col(value).asc() if ascending else F.col(value).desc()]
    ranked = keyed_prefix(distinct, [], order, idx_col=name)
    return join_on_keys(df, ranked.withColumn(name, F.col(name).cast("int")), [value], "left")


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """NumPy's linear interpolation (stable form for t >= 0.5)."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    many_distinct: bool = False) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per key.

    Works on the histogram ``(key, value, count)`` built with map-side combine, so a hot
    key costs one row per distinct value instead of one buffer of all its rows.  With
    ``many_distinct`` the running counts use :func:`keyed_prefix`, otherwise a window over
    each key's histogram (fine when distinct values per key are few, e.g. whole days).
    Returns one row per key with one column per entry of ``probs``.
    """
    hist = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("_c")))
    if many_distinct:
        cum = keyed_prefix(hist, keys, [F.col(value).asc()], sums=["_c"]).withColumnRenamed("_cum__c", "_cum")
    else:
        w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(value) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = hist.withColumn("_cum", F.sum("_c").over(w))
    totals = hist.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    cum = join_on_keys(cum, totals, keys)
    aggs = []
    for name, q in probs.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        aggs += [F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_lo_{name}"),
                 F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_hi_{name}"),
                 F.max(pos - lo).alias(f"_t_{name}")]
    out = cum.groupBy(*keys).agg(*aggs)
    for name in probs:
        a = F.col(f"_lo_{name}").cast("double")
        b = F.col(f"_hi_{name}").cast("double")
        out = out.withColumn(name, _lerp(a, b, F.col(f"_t_{name}")))
    return out.select(*keys, *probs.keys())
