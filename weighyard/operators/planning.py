"""How the plan held, and how well the packers fill their bags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.functions.numbers import sum_or_zero
from weighyard.operators.filters import BAGGED


def plan_fulfilment_by_day(shipments: DataFrame) -> DataFrame:
    """Per (plant, material, planned_day): trucks planned, and when they left.

    Each truck counts in one of left_that_day, left_later, left_earlier and not_left. qty_planned sums the
    planned quantity of all trucks, qty_left that of the trucks that have left.
    """
    planned, left = F.to_date("planning_ts"), F.to_date("weighout_ts")
    rows = shipments.where("plant IS NOT NULL AND material IS NOT NULL AND planning_ts IS NOT NULL").select(
        "plant", "material", planned.alias("planned_day"), left.alias("_left"), "planned_qty")
    return rows.groupBy("plant", "material", "planned_day").agg(
        F.count(F.lit(1)).alias("trucks_planned"),
        F.count_if(F.col("_left") == F.col("planned_day")).alias("left_that_day"),
        F.count_if(F.col("_left") > F.col("planned_day")).alias("left_later"),
        F.count_if(F.col("_left") < F.col("planned_day")).alias("left_earlier"),
        F.count_if(F.col("_left").isNull()).alias("not_left"),
        sum_or_zero("planned_qty").alias("qty_planned"),
        sum_or_zero(F.when(F.col("_left").isNotNull(), F.col("planned_qty"))).alias("qty_left"),
    )


def packer_fill_weight(shipments: DataFrame) -> DataFrame:
    """Per (day, plant, packer, material) of bagged departures: the average weight of a bag in kilograms.

    The planned quantity is the number of bags and the net weight is in tonnes. kg_per_bag weighs every bag
    alike, so large loads count for more; lightest_kg and heaviest_kg are the extremes of single trucks.
    """
    def kilograms(tonnes, bags):
        # Both sides are whole numbers before they are divided, so the average stays between the extremes.
        return (tonnes * 1_000_000).cast("double") / (bags * 1_000).cast("double")

    rows = shipments.where(
        (F.col("division") == BAGGED) & F.col("weighout_ts").isNotNull() & (F.col("planned_qty") > 0)
        & (F.col("net_weight") > 0) & F.col("plant").isNotNull() & F.col("packer").isNotNull()
        & F.col("material").isNotNull())
    one = kilograms(F.col("net_weight"), F.col("planned_qty"))
    return rows.groupBy(F.to_date("weighout_ts").alias("day"), "plant", "packer", "material").agg(
        F.count(F.lit(1)).alias("trucks"),
        kilograms(F.sum("net_weight"), F.sum("planned_qty")).alias("kg_per_bag"),
        F.min(one).alias("lightest_kg"),
        F.max(one).alias("heaviest_kg"),
    )
