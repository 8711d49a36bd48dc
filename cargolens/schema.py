"""Canonical shipment schema and the fixed business constants the jobs share."""

from __future__ import annotations

# Column-name aliases recognised on uploaded files, per canonical target.  Targets are
# tried in this order and each takes the first alias present among columns not yet used.
FIELD_ALIASES: dict[str, list[str]] = {
    "order_id": ["order id", "order_id", "id", "shipment_id"],
    "order_date": ["order date", "order_date", "booking date", "shipment date", "created_at"],
    "ship_date": ["ship date", "ship_date", "delivery date", "dispatch date", "delivered_at"],
    "lead_time_days": ["lead_time", "lead time", "lead_time_days", "lead days", "days", "delivery_time",
                       "transit_days", "delivery_days", "days_in_transit", "shipping_days", "fulfillment_days"],
    "ship_mode": ["ship mode", "ship_mode", "shipping mode", "mode", "vehicle", "service_level", "service_type",
                  "carrier_service", "transport_mode", "mode_of_transport"],
    "country_region": ["country/region", "country region", "country", "destination_country"],
    "city": ["city", "destination city", "destination"],
    "state": ["state/province", "state province", "state", "province", "destination_state", "delivery_state",
              "consignee_state", "recipient_state"],
    "region": ["region", "zone", "corridor", "delivery_zone", "shipping_zone", "distribution_zone", "territory"],
    "product_name": ["product name", "product_name", "product", "item", "sku_name"],
    "sales": ["sales", "revenue", "amount", "order_value", "shipment_value", "invoice_amount", "billed_amount"],
    "units": ["units", "quantity", "qty", "volume", "quantity_shipped", "item_count", "piece_count", "num_units"],
    "gross_profit": ["gross profit", "gross_profit", "profit", "margin_value"],
    "cost": ["cost", "shipping_cost", "expense", "freight_cost", "shipping_fee", "carrier_cost", "transport_cost",
             "handling_cost"],
    "factory": ["factory", "warehouse", "warehouse or factory", "origin", "origin_factory", "dispatch_center",
                "fulfillment_center", "warehouse_code", "sender"],
    "factory_lat": ["factory_lat", "factory latitude", "origin_lat", "origin latitude"],
    "factory_lon": ["factory_lon", "factory longitude", "origin_lon", "origin longitude"],
    "route_distance_km": ["distance", "route_distance_km", "distance_km", "miles", "kilometers"],
    "traffic_condition": ["traffic", "traffic_condition", "congestion", "congestion_level"],
    "weather_condition": ["weather", "weather_condition"],
    "customer_id": ["customer id", "customer_id", "customer"],
}

# A landed file is usable when its mapped columns cover one of these sets.
MINIMAL_SCHEMAS: list[set[str]] = [
    {"order_date", "region", "state", "ship_mode", "units"},
    {"factory", "city", "ship_mode"},
    {"lead_time_days", "ship_mode", "route_distance_km"},
]

# Service-level target in days per ship mode; any other mode gets DEFAULT_SLA_DAYS.
SLA_DAYS = {"Same Day": 1, "First Class": 3, "Second Class": 5, "Standard Class": 7}
DEFAULT_SLA_DAYS = 7

# Priority band implied by a ship mode; any other mode is "Standard".
PRIORITY_FROM_MODE = {"Same Day": "Critical", "First Class": "Expedited",
                      "Second Class": "Standard", "Standard Class": "Economy"}

# Cost multiplier per requested priority.
PRIORITY_COST_FACTOR = {"Economy": 0.92, "Standard": 1.0, "Expedited": 1.22, "Critical": 1.45}
PRIORITIES = ["Economy", "Standard", "Expedited", "Critical"]

# Meteorological seasons by month number.
SEASON_BY_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8), "Autumn": (9, 10, 11)}

# Month-day strings (MM-dd) treated as holidays.
HOLIDAY_MONTH_DAYS = ["01-01", "07-01", "07-04", "11-11", "11-28", "12-24", "12-25", "12-26", "12-31"]

# Units buckets: Small <= 5 < Medium <= 20 < Large, with codes 1, 2, 3.
UNITS_BUCKETS = [("Small", 5, 1), ("Medium", 20, 2), ("Large", None, 3)]

DEFAULT_DELAY_THRESHOLD = 7
EARTH_RADIUS_KM = 6371.0

# Columns of the cleaned shipments table, in output order.
CLEAN_COLUMNS = [
    ("order_id", "string"), ("row_id", "bigint"), ("order_date", "timestamp"), ("ship_date", "timestamp"),
    ("ship_mode", "string"), ("customer_id", "string"), ("city", "string"), ("state", "string"),
    ("region", "string"), ("country_region", "string"), ("product_name", "string"), ("factory", "string"),
    ("units", "bigint"), ("sales", "double"), ("cost", "double"), ("gross_profit", "double"),
    ("lead_time_days", "bigint"), ("route_label", "string"), ("order_month", "date"), ("state_code", "string"),
    ("destination_country", "string"), ("dest_lat", "double"), ("dest_lon", "double"),
    ("factory_lat", "double"), ("factory_lon", "double"), ("route_distance_km", "double"),
]

# Fields a workbook row needs before it is kept.
REQUIRED_CLEAN_FIELDS = ["order_id", "order_date", "ship_date", "state", "region", "ship_mode", "factory", "units"]

# Fields a live shipment record must carry to be accepted (plus units >= 1).
LIVE_REQUIRED_FIELDS = ["order_id", "order_date", "ship_date", "ship_mode", "country_region", "city", "state",
                        "region", "product_name", "sales", "units", "gross_profit", "cost"]

LIVE_COLUMNS = [
    ("order_id", "string"), ("order_date", "string"), ("ship_date", "string"), ("ship_mode", "string"),
    ("country_region", "string"), ("city", "string"), ("state", "string"), ("region", "string"),
    ("product_name", "string"), ("sales", "double"), ("units", "bigint"), ("gross_profit", "double"),
    ("cost", "double"), ("factory", "string"), ("customer_id", "string"), ("ingested_at", "timestamp"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)
