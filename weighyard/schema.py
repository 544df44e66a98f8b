"""Field names and types of the shipment feed and of the typed tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 fields of a shipment record, in the order the feed delivers them.
FEED_FIELDS = [
    "tedlr_shipment_no", "tedlr_plant", "tedlr_division", "tedlr_distribution_channel",
    "tedlr_customer_no", "tedlr_customer_name", "tedlr_material_no", "tedlr_material_description",
    "tedlr_truck_number", "tedlr_driver_code", "tedlr_driver_name", "tedlr_packerid", "tedlr_dispatcher",
    "tedlr_planned_qty", "tedlr_weighin", "tedlr_weighout", "tedlr_net_weight",
    "tedlr_planning_date", "tedlr_planning_time", "tedlr_weighin_date", "tedlr_weighin_time",
    "tedlr_weighout_date", "tedlr_weighout_time", "createdon", "tedlr_name", "modifiedon",
]

# A landed record: the 26 feed fields as text, plus the fetch that delivered it.
RECORD_COLUMNS = FEED_FIELDS + ["fetch_id"]
RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in FEED_FIELDS]
    + [T.StructField("fetch_id", T.LongType(), True)]
)

# A feed record as a JSON object: 26 text fields.
FEED_RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in FEED_FIELDS])

FETCH_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("record_type", T.StringType(), True),
    T.StructField("requested_date", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("landing", T.StringType(), True),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

PLANT_SCHEMA = T.StructType([
    T.StructField("plant", T.StringType(), True),
    T.StructField("label", T.StringType(), True),
    T.StructField("report_order", T.IntegerType(), True),
    T.StructField("reported", T.BooleanType(), True),
])

QTY_TYPE = T.DecimalType(18, 3)
SUM_TYPE = T.DecimalType(28, 3)

# Typed shipment columns, in output order, with the feed field each comes from.
TEXT_COLUMNS = {
    "shipment_no": "tedlr_shipment_no",
    "plant": "tedlr_plant",
    "division": "tedlr_division",
    "customer_no": "tedlr_customer_no",
    "customer": "tedlr_customer_name",
    "material_no": "tedlr_material_no",
    "material": "tedlr_material_description",
    "truck_number": "tedlr_truck_number",
    "packer": "tedlr_packerid",
}
QUANTITY_COLUMNS = {
    "planned_qty": "tedlr_planned_qty",
    "weighin_weight": "tedlr_weighin",
    "weighout_weight": "tedlr_weighout",
    "net_weight": "tedlr_net_weight",
}
STAMP_COLUMNS = {
    "planning_ts": ("tedlr_planning_date", "tedlr_planning_time"),
    "weighin_ts": ("tedlr_weighin_date", "tedlr_weighin_time"),
    "weighout_ts": ("tedlr_weighout_date", "tedlr_weighout_time"),
}
RECORD_TIME_COLUMNS = {
    "created_at": "createdon",
    "modified_at": "modifiedon",
}

SHIPMENT_COLUMNS = (
    ["shipment_no", "fetch_id"]
    + [c for c in TEXT_COLUMNS if c != "shipment_no"]
    + list(QUANTITY_COLUMNS)
    + list(STAMP_COLUMNS)
    + list(RECORD_TIME_COLUMNS)
)

# The feed fields the typed shipment row is made from, in feed order; the others are carried only.
_TYPED_SOURCES = (
    set(TEXT_COLUMNS.values())
    | set(QUANTITY_COLUMNS.values())
    | {part for parts in STAMP_COLUMNS.values() for part in parts}
    | set(RECORD_TIME_COLUMNS.values())
)
TYPED_FIELDS = [f for f in FEED_FIELDS if f in _TYPED_SOURCES]
CARRIED_FIELDS = [f for f in FEED_FIELDS if f not in _TYPED_SOURCES]

SHIPMENT_SCHEMA = T.StructType(
    [T.StructField("shipment_no", T.StringType(), True), T.StructField("fetch_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS if c != "shipment_no"]
    + [T.StructField(c, QTY_TYPE, True) for c in QUANTITY_COLUMNS]
    + [T.StructField(c, T.TimestampNTZType(), True) for c in STAMP_COLUMNS]
    + [T.StructField(c, T.TimestampNTZType(), True) for c in RECORD_TIME_COLUMNS]
)

STATUS_METRICS = ["qty", "trucks_awaiting", "trucks_inside", "trucks_departed"]


def require_columns(columns, required, what: str = "input") -> None:
    """Raise ValueError naming every required column that is absent."""
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{what} lacks required field(s): {', '.join(missing)}")
