"""Landing the order workbook as the canonical cleaned shipments table.

Steps, in order: normalise text, parse dates, derive lead time, drop incomplete rows,
drop negative lead times, keep the first line (smallest ``row_id``) of each order id,
then enrich with destination and factory coordinates and the route distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import days_between_floor, month_start, parse_date
from cargolens.functions.joins import broadcast_if_small
from cargolens.functions.numeric import haversine_km
from cargolens.functions.text import clean_title, clean_upper, squish
from cargolens.schema import CLEAN_COLUMNS, REQUIRED_CLEAN_FIELDS

TITLE_COLUMNS = ["city", "region", "ship_mode", "country_region"]
KEEP_CASE_COLUMNS = ["factory", "product_name"]


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Text clean-up, date parsing and lead time on raw workbook rows (no rows dropped)."""
    # Generated columns are worked out once per row, however many conditions read them.
    dates = F.inline(F.array(F.struct(*[parse_date(c).alias(c) for c in ["order_date", "ship_date"]])))
    out = orders.select(*[c for c in orders.columns if c not in ("order_date", "ship_date")], dates).select(*orders.columns)
    for c in TITLE_COLUMNS:
        out = out.withColumn(c, clean_title(c))
    for c in KEEP_CASE_COLUMNS:
        out = out.withColumn(c, squish(c))
    out = out.withColumn("state", clean_upper("state"))
    return out.withColumn("lead_time_days", days_between_floor("order_date", "ship_date"))


def keep_first_per_order(df: DataFrame, rank_cols: list[str]) -> DataFrame:
    """One row per order_id: the row with the smallest ``rank_cols`` tuple.

    Rows go to their order id first.  Combining them before that would sort every input file
    by order id, only to find few repeats in it.
    """
    payload = [c for c in df.columns if c != "order_id"]
    rank = F.struct(*[F.col(c) for c in rank_cols])
    kept = df.repartition("order_id").groupBy("order_id").agg(F.min_by(F.struct(*payload), rank).alias("_r"))
    return kept.select("order_id", "_r.*")


def resolve_factory_coords(factory_sites: DataFrame) -> DataFrame:
    """Current coordinates per factory: the listing with the largest site_id."""
    return (factory_sites.groupBy("factory")
            .agg(F.max_by(F.struct(F.col("latitude").alias("factory_lat"),
                                   F.col("longitude").alias("factory_lon")), F.col("site_id")).alias("_s"))
            .select("factory", "_s.factory_lat", "_s.factory_lon"))


def state_lookup(state_geo: DataFrame) -> DataFrame:
    return state_geo.select("state", "state_code", F.col("country").alias("destination_country"),
                            F.col("latitude").alias("dest_lat"), F.col("longitude").alias("dest_lon"))


def enrich_geo(df: DataFrame, state_geo: DataFrame, factory_sites: DataFrame) -> DataFrame:
    """Left-join destination and factory coordinates (both lookups are dimension-sized)."""
    out = df.join(broadcast_if_small(state_lookup(state_geo)), "state", "left")
    out = out.join(broadcast_if_small(resolve_factory_coords(factory_sites)), "factory", "left")
    return out.withColumn("route_distance_km",
                          haversine_km(F.col("factory_lat"), F.col("factory_lon"),
                                       F.col("dest_lat"), F.col("dest_lon")))


def clean_orders(orders: DataFrame, state_geo: DataFrame, factory_sites: DataFrame) -> DataFrame:
    """The cleaned shipments table: one row per kept order, canonical columns."""
    # Cleaning keeps nulls, so rows without a required field can go before it.
    norm = normalize_orders(orders.dropna(subset=[c for c in REQUIRED_CLEAN_FIELDS if c in orders.columns]))
    complete = norm.where("order_date is not null and ship_date is not null").where(F.col("lead_time_days") >= 0)
    first = keep_first_per_order(complete.select(*[c for c, _ in CLEAN_COLUMNS if c in complete.columns]),
                                 ["row_id"])
    first = (first.withColumn("route_label", F.concat(F.col("factory"), F.lit(" -> "), F.col("state")))
             .withColumn("order_month", month_start("order_date")))
    out = enrich_geo(first, state_geo, factory_sites)
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS])


def quality_report(orders: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row counting what cleaning removed or flagged.

    Duplicates are counted on the raw rows, before incomplete rows go; a null order id
    counts as one value.
    """
    norm = normalize_orders(orders)
    raw = norm.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        (F.sum(F.col("order_date").isNull().cast("long")) + F.sum(F.col("ship_date").isNull().cast("long")))
        .alias("missing_dates"),
        F.coalesce(F.sum((F.col("lead_time_days") < 0).cast("long")), F.lit(0)).alias("negative_lead_times"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")
         - F.max(F.col("order_id").isNull().cast("long"))).alias("duplicate_orders_removed"),
    )
    kept = cleaned.agg(F.count(F.lit(1)).alias("_kept"),
                       F.coalesce(F.sum((F.col("lead_time_days") > 60).cast("long")), F.lit(0))
                       .alias("lead_time_over_60_days"))
    return (raw.join(kept, how="inner")
            .select(F.col("raw_rows").cast("bigint"),
                    (F.col("raw_rows") - F.col("_kept")).cast("bigint").alias("removed_rows"),
                    F.col("missing_dates").cast("bigint"),
                    F.col("negative_lead_times").cast("bigint"),
                    F.col("lead_time_over_60_days").cast("bigint"),
                    F.coalesce(F.col("duplicate_orders_removed"), F.lit(0)).cast("bigint")
                    .alias("duplicate_orders_removed")))


def validation_messages(columns: list[str], required: list[str] | None = None) -> list[str]:
    """Messages naming required columns missing from a landed table (decided on the driver)."""
    required = required or ["order_id", "order_date", "ship_date", "ship_mode", "country_region", "city",
                            "state", "region", "product_name", "sales", "units", "gross_profit", "cost"]
    present = set(columns)
    return [f"missing required column: {c}" for c in required if c not in present]
