"""Customers served today: bagged and bulk quantities per customer, materials paired side by side.

Both sides are cut from one aggregation (per plant, customer, division and material), so the
shipments are read and shuffled once, and the full outer join pairs groups, not shipments: its
input is at most (customers x materials) rows per plant, and the m x n pairing per customer is
the table's defined shape, not an accident of joining raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.functions.days import DAY_MATCH_DATE, DEFAULT_HISTORY
from weighyard.functions.numbers import null_to_zero, sum_or_zero, to_whole
from weighyard.operators.filters import BAGGED, BULK, for_plants, is_departed, lookback

_KEYS = ["plant", "customer"]


def departed_rows(shipments: DataFrame, as_of, plants, history: int = DEFAULT_HISTORY,
                  day_match: str = DAY_MATCH_DATE, columns=None) -> DataFrame:
    """Lookback rows of the given plants weighed out on the report day."""
    cols = columns or ["plant", "division", "customer", "material", "packer", "planned_qty", "net_weight",
                       "planning_ts", "weighout_ts"]
    rows = for_plants(lookback(shipments, as_of, history).select(*cols), plants)
    return rows.where(is_departed(as_of, day_match))


def by_customer_and_division(departed: DataFrame) -> DataFrame:
    """Planned quantity and net weight of bagged and bulk departures per plant, customer, division
    and material, in one aggregation that both sides of the table are cut from."""
    return (
        departed.where(F.col("division").isin(BAGGED, BULK) & F.col("customer").isNotNull()
                       & F.col("material").isNotNull())
        .groupBy("plant", "customer", "division", "material")
        .agg(sum_or_zero("planned_qty").alias("planned_qty"), sum_or_zero("net_weight").alias("net_weight"))
    )


def bagged_by_customer(groups: DataFrame) -> DataFrame:
    """Planned quantity of bagged ('01') departures per plant, customer and material."""
    return groups.where(F.col("division") == BAGGED).select(
        "plant", "customer", F.col("material").alias("bagged_material"), F.col("planned_qty").alias("qty_bagged"))


def bulk_by_customer(groups: DataFrame) -> DataFrame:
    """Net weight of bulk ('02') departures per plant, customer and material."""
    return groups.where(F.col("division") == BULK).select(
        "plant", "customer", F.col("material").alias("bulk_material"), F.col("net_weight").alias("qty_bulk"))


def pair_bagged_bulk(bagged: DataFrame, bulk: DataFrame, strict: bool = True) -> DataFrame:
    """Every bagged group of a customer beside every bulk group of the same customer and plant.

    A side that is missing gives NULL material; qty_bagged is then 0 and qty_bulk NULL. With
    `strict`, qty_bagged must be whole and the job fails on a fractional sum.
    """
    joined = bagged.join(bulk, _KEYS, "full")
    qty_bagged = null_to_zero("qty_bagged")
    return joined.select(
        "plant", "customer", "bagged_material",
        to_whole(qty_bagged, strict, "bagged quantity").alias("qty_bagged"),
        "bulk_material", "qty_bulk",
    )


def customer_dispatch(shipments: DataFrame, as_of, plants, history: int = DEFAULT_HISTORY,
                      day_match: str = DAY_MATCH_DATE, strict: bool = True) -> DataFrame:
    """Columns: plant, customer, bagged_material, qty_bagged, bulk_material, qty_bulk."""
    groups = by_customer_and_division(departed_rows(shipments, as_of, plants, history, day_match))
    return pair_bagged_bulk(bagged_by_customer(groups), bulk_by_customer(groups), strict)
