"""Row-level lists behind the board: shipments in planned order, and the trucks behind each status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.functions.days import DAY_MATCH_DATE, DEFAULT_HISTORY
from weighyard.operators.filters import any_flag, lookback, with_flags
from weighyard.operators.ordering import number_rows


def planning_order_listing(shipments: DataFrame, as_of, history: int = DEFAULT_HISTORY) -> DataFrame:
    """Lookback shipments numbered by planned arrival (ties by shipment number), seq from 1."""
    cols = ["shipment_no", "plant", "material", "customer", "planning_ts", "weighin_ts", "weighout_ts"]
    rows = lookback(shipments, as_of, history).select(*cols)
    numbered = number_rows(rows, [F.col("planning_ts"), F.col("shipment_no")], name="seq")
    return numbered.select("seq", *cols)


def truck_status_detail(shipments: DataFrame, as_of, history: int = DEFAULT_HISTORY,
                        day_match: str = DAY_MATCH_DATE) -> DataFrame:
    """Each lookback shipment with at least one status flag, NULL plant and material kept."""
    cols = ["shipment_no", "plant", "material", "customer", "truck_number", "planning_ts", "weighin_ts",
            "weighout_ts"]
    rows = with_flags(lookback(shipments, as_of, history).select(*cols), as_of, day_match)
    return rows.where(any_flag()).select(*cols, "waiting", "inside", "departed")
