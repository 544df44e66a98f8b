"""Packer output today: planned quantity of departed trucks per packer, over all divisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.functions.days import DAY_MATCH_DATE, DEFAULT_HISTORY
from weighyard.functions.numbers import sum_or_zero
from weighyard.operators.customers import departed_rows


def qty_by_packer(departed: DataFrame) -> DataFrame:
    """Planned quantity per plant and packer; NULL packers drop out, '' is a packer of its own."""
    return (
        departed.where(F.col("packer").isNotNull())
        .groupBy("plant", "packer")
        .agg(sum_or_zero("planned_qty").alias("qty"))
    )


def packer_output(shipments: DataFrame, as_of, plants, history: int = DEFAULT_HISTORY,
                  day_match: str = DAY_MATCH_DATE) -> DataFrame:
    """Columns: plant, packer, qty. No Total row; a plant without departures has no rows."""
    cols = ["plant", "packer", "planned_qty", "planning_ts", "weighout_ts"]
    return qty_by_packer(departed_rows(shipments, as_of, plants, history, day_match, columns=cols))
