"""Numeric helpers: rounding, min-max scaling, great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.schema import EARTH_RADIUS_KM


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round like NumPy: scale, round half to even, unscale (``0.25 -> 0.2``).

    Spark's ``round`` rounds half up, so it is not used for scores.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; null unless all four coordinates exist."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
    present = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(present, dist)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row (broadcast, no shuffle)."""
    return df.join(F.broadcast(one_row), how="inner")


def minmax_scaled(df: DataFrame, columns: list[str], prefix: str = "mm_") -> DataFrame:
    """Add ``mm_<c>`` = (c - min) / (max - min) over all rows of ``df``.

    When a column has at most one distinct non-null value every row (null rows
    included) gets 1.0; otherwise a null value stays null.  The bounds come from one
    global aggregate (partial per partition, then merged) broadcast back to the rows.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}")]
    bounds = df.agg(*aggs)
    out = attach_scalars(df, bounds)
    for c in columns:
        mn, mx = F.col(f"_mn_{c}"), F.col(f"_mx_{c}")
        flat = mn.isNull() | (mn == mx)
        out = out.withColumn(f"{prefix}{c}", F.when(flat, F.lit(1.0))
                             .otherwise((F.col(c) - mn) / (mx - mn)))
    return out.drop(*[f"_mn_{c}" for c in columns], *[f"_mx_{c}" for c in columns])


def safe_ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)
