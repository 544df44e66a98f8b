"""Trucks inside the plant: how long they stay between the two weighings, and whether the
weighbridge's recorded net weight agrees with the two weighings, and which stays were unusual.

All read the current shipment rows. Time at the plant is grouped by the day a truck left; its
quantiles are exact. Trucks are first counted by whole seconds of stay, on the map side already, so a
plant and material with a third of all trucks is as small a group as any other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.operators.quantiles import counted_quantiles

DEFAULT_TOLERANCE = Decimal("0.001")
#: A stay is unusual this many times further from the median than half of all stays are; those count as a minute at least.
UNUSUAL = 5


def _seconds_inside() -> F.Column:
    return F.timestamp_diff("SECOND", F.col("weighin_ts"), F.col("weighout_ts"))


def truck_turnaround_by_day(shipments: DataFrame) -> DataFrame:
    """Per plant, material and day of weigh-out: trucks that left, and their minutes at the plant.

    Minutes run from weigh-in to weigh-out. A truck weighed out before it was weighed in is not
    timed; it counts in inverted_trucks. Columns: plant, material, day, trucks, avg_minutes,
    p50_minutes, p90_minutes (nearest-rank quantiles), max_minutes, inverted_trucks.
    """
    rows = shipments.where(
        F.col("plant").isNotNull() & F.col("material").isNotNull()
        & F.col("weighin_ts").isNotNull() & F.col("weighout_ts").isNotNull()
    ).select("plant", "material", F.to_date("weighout_ts").alias("day"), _seconds_inside().alias("_s"))
    timed = F.when(F.col("_s") >= 0, F.col("_s"))
    minutes = timed / F.lit(60.0)
    agg = rows.groupBy("plant", "material", "day").agg(
        F.count(timed).alias("trucks"),
        F.sum(timed).alias("_total_s"),
        *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY CASE WHEN _s >= 0 THEN _s END)").alias(name)
          for name, q in (("_p50", 0.5), ("_p90", 0.9))],
        F.max(minutes).alias("max_minutes"),
        F.count_if(F.col("_s") < 0).alias("inverted_trucks"),
    )
    return agg.select(
        "plant", "material", "day", "trucks",
        (F.col("_total_s") / (F.lit(60.0) * F.col("trucks"))).alias("avg_minutes"),
        (F.col("_p50") / 60.0).alias("p50_minutes"),
        (F.col("_p90") / 60.0).alias("p90_minutes"),
        "max_minutes", "inverted_trucks",
    )


def weighbridge_mismatch(shipments: DataFrame, tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Shipments whose recorded net weight differs from weigh-out minus weigh-in by more than
    `tolerance`; difference is net_weight - (weighout_weight - weighin_weight). Only trucks that were
    weighed out count: until then the feed reports a weigh-out weight of zero.

    Columns: shipment_no, plant, material, weighout_ts, weighin_weight, weighout_weight,
    net_weight, difference.
    """
    difference = F.col("net_weight") - (F.col("weighout_weight") - F.col("weighin_weight"))
    return shipments.select(
        "shipment_no", "plant", "material", "weighout_ts", "weighin_weight", "weighout_weight", "net_weight",
        difference.alias("difference"),
    ).where(F.col("weighout_ts").isNotNull() & (F.col("weighout_weight") > 0)
            & (F.abs(F.col("difference")) > F.lit(Decimal(tolerance))))


def turnaround_outliers(shipments: DataFrame, times: int = UNUSUAL) -> DataFrame:
    """Finished visits whose length is unusual for their plant and material, short or long.

    The usual length is the median, and the usual distance from it the median distance, at least a minute. A few
    extreme stays move neither. A visit more than `times` that distance from the median is listed. Columns:
    shipment_no, plant, material, truck_number, weighin_ts, weighout_ts, stay_s, usual_s, distance_s (the usual one).

    Lengths are judged, not visits: equal ones are counted first, and the visits of unusual length looked up after.
    """
    kind = ["plant", "material"]
    stays = shipments.where("plant IS NOT NULL AND material IS NOT NULL AND weighout_ts > weighin_ts").select(
        "shipment_no", *kind, "truck_number", "weighin_ts", "weighout_ts", _seconds_inside().alias("stay_s"))
    lengths = stays.groupBy(*kind, "stay_s").agg(F.count(F.lit(1)).alias("visits"))
    usual = counted_quantiles(lengths, kind, "stay_s", {"usual_s": (1, 2)}, times="visits").drop("n")
    compared = lengths.join(usual, kind).withColumn("off_s", F.abs(F.col("stay_s") - F.col("usual_s")))
    distance = counted_quantiles(compared, kind, "off_s", {"median_off_s": (1, 2)}, times="visits").select(
        *kind, F.greatest("median_off_s", F.lit(60)).alias("distance_s"))
    unusual = compared.join(distance, kind).where(F.col("off_s") > times * F.col("distance_s"))
    return stays.join(unusual, [*kind, "stay_s"]).select(
        "shipment_no", *kind, "truck_number", "weighin_ts", "weighout_ts", "stay_s", "usual_s", "distance_s")
