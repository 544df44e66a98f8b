"""Trucks recorded as inside twice at the same time, which points to a wrong truck number or stamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_VISIT = ["shipment_no", "truck_number", "plant", "weighin_ts", "weighout_ts"]


def truck_visit_conflicts(shipments: DataFrame) -> DataFrame:
    """Visits that overlap another visit of the same truck, with the number of those.

    A visit runs from weigh-in to a later weigh-out. Visits that only touch do not conflict. Columns:
    shipment_no, truck_number, plant, weighin_ts, weighout_ts, conflicts.

    No pairs are formed. The visits that conflict with one are those begun before it ends, less those ended
    by the time it begins, less itself. Both counts are running sums over the truck's weighings in order of
    time: inside an hour, on top of the sums of the hours before. A truck number that a large share of all
    shipments carries is thereby spread over its hours.
    """
    visits = shipments.where("truck_number <> '' AND weighin_ts < weighout_ts").select(*_VISIT)
    weighings = visits.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("_begins")).withColumn(
        "_at", F.when(F.col("_begins"), F.col("weighin_ts")).otherwise(F.col("weighout_ts"))).withColumn(
        "_hour", F.date_trunc("HOUR", "_at"))
    begun, ended = F.col("_begins").cast("bigint"), (~F.col("_begins")).cast("bigint")

    hours = weighings.groupBy("truck_number", "_hour").agg(F.sum(begun).alias("_begun"), F.sum(ended).alias("_ended"))
    earlier = Window.partitionBy("truck_number").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("truck_number", "_hour", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_begun", "_ended")])

    # At the same second ends come first: a visit beginning there is free of them, and they of it.
    inside = Window.partitionBy("truck_number", "_hour").orderBy("_at", "_begins").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = weighings.withColumns({"_begun": F.sum(begun).over(inside), "_ended": F.sum(ended).over(inside)}).join(
        before, ["truck_number", "_hour"])
    part = F.when(F.col("_begins"), -(F.col("_ended") + F.col("_ended_before"))).otherwise(
        F.col("_begun") + F.col("_begun_before"))
    return counted.groupBy(*_VISIT).agg((F.sum(part) - 1).alias("conflicts")).where("conflicts > 0")
