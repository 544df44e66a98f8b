"""Day-by-day views over the whole snapshot: weigh-ins and departures, customer and packer
quantities per day, and the backlog of trucks still waiting.

Each is one scan and one aggregation whose groups are (day, plant, ...) keys; partial
aggregation keeps the shuffle at one row per key and task, however many trucks share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.functions.numbers import sum_or_zero
from weighyard.operators.filters import BAGGED, BULK


def daily_dispatch_history(shipments: DataFrame) -> DataFrame:
    """Per (plant, material, day): trucks weighed in, trucks departed, departed planned qty and net weight.

    A shipment contributes to the day of its weigh-in and to the day of its weigh-out, so each
    row is expanded into at most two events before one aggregation.
    """
    rows = shipments.where(F.col("plant").isNotNull() & F.col("material").isNotNull())
    events = F.array(
        F.struct(F.to_date("weighin_ts").alias("day"), F.lit(True).alias("is_in")),
        F.struct(F.to_date("weighout_ts").alias("day"), F.lit(False).alias("is_in")),
    )
    exploded = rows.select("plant", "material", "planned_qty", "net_weight", F.inline(events)).where(
        F.col("day").isNotNull())
    out = F.col("is_in") == F.lit(False)
    return exploded.groupBy("plant", "material", "day").agg(
        F.count_if(F.col("is_in")).alias("trucks_weighed_in"),
        F.count_if(out).alias("trucks_departed"),
        sum_or_zero(F.when(out, F.col("planned_qty"))).alias("departed_planned_qty"),
        sum_or_zero(F.when(out, F.col("net_weight"))).alias("departed_net_weight"),
    )


def customer_dispatch_history(shipments: DataFrame) -> DataFrame:
    """Per (day, plant, customer, division, material) of weigh-out: trucks and quantity.

    Quantity is planned quantity for bagged ('01') and net weight for bulk ('02'), unpaired.
    """
    rows = shipments.where(
        F.col("weighout_ts").isNotNull() & F.col("division").isin(BAGGED, BULK)
        & F.col("plant").isNotNull() & F.col("customer").isNotNull() & F.col("material").isNotNull()
    )
    qty = F.when(F.col("division") == BAGGED, F.col("planned_qty")).otherwise(F.col("net_weight"))
    return rows.groupBy(F.to_date("weighout_ts").alias("day"), "plant", "customer", "division", "material").agg(
        F.count(F.lit(1)).alias("trucks"),
        sum_or_zero(qty).alias("qty"),
    )


def packer_daily_output(shipments: DataFrame) -> DataFrame:
    """Per (day, plant, packer) of weigh-out, any division: trucks and planned quantity."""
    rows = shipments.where(
        F.col("weighout_ts").isNotNull() & F.col("plant").isNotNull() & F.col("packer").isNotNull())
    return rows.groupBy(F.to_date("weighout_ts").alias("day"), "plant", "packer").agg(
        F.count(F.lit(1)).alias("trucks"),
        sum_or_zero("planned_qty").alias("qty"),
    )


def waiting_backlog(shipments: DataFrame) -> DataFrame:
    """Every shipment not yet weighed in, however old, per (plant, material, planning_date)."""
    rows = shipments.where(
        F.col("weighin_ts").isNull() & F.col("plant").isNotNull() & F.col("material").isNotNull())
    return rows.groupBy("plant", "material", F.to_date("planning_ts").alias("planning_date")).agg(
        F.count(F.lit(1)).alias("trucks"),
        sum_or_zero("planned_qty").alias("qty"),
    )
