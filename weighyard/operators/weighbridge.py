"""Whether a weighbridge reads true, judged by trucks that come empty again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.operators.quantiles import counted_quantiles


def weighbridge_drift(shipments: DataFrame) -> DataFrame:
    """Per plant and day of weigh-in: the median difference between an empty truck's weight and its usual one.

    A truck's usual weight is the median of all its weighings at any plant; a truck weighed once tells nothing and
    drops out. Columns: plant, day, weighings, drift (tonnes, above 0 if the bridge reads heavy).
    """
    weighings = shipments.where(
        F.col("plant").isNotNull() & F.col("weighin_ts").isNotNull() & (F.col("weighin_weight") > 0) & (F.col("truck_number") != "")
    ).select("plant", F.to_date("weighin_ts").alias("day"), "truck_number", "weighin_weight")
    usual = counted_quantiles(weighings, ["truck_number"], "weighin_weight", {"usual": (1, 2)}).where("n > 1")
    off = weighings.join(usual.select("truck_number", "usual"), "truck_number").select(
        "plant", "day", (F.col("weighin_weight") - F.col("usual")).alias("off"))
    drift = counted_quantiles(off, ["plant", "day"], "off", {"drift": (1, 2)})
    return drift.select("plant", "day", F.col("n").alias("weighings"), F.col("drift").cast("decimal(18,3)").alias("drift"))
