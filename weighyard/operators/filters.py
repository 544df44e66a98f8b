"""Row selections of the dispatch board: lookback, the three truck statuses, plants and divisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighyard.functions.days import DAY_MATCH_DATE, DEFAULT_HISTORY, lookback_start, same_day

BAGGED = "01"
BULK = "02"
#: The day a truck was planned for, as stored snapshots keep it for finding the files of a few days.
PLANNED_ON = "planned_on"


def lookback(df: DataFrame, as_of, history: int = DEFAULT_HISTORY, column: str = "planning_ts") -> DataFrame:
    """Rows planned on or after the as_of day minus `history` days; no upper bound; NULL drops out.

    `history=None` keeps every row.
    """
    if history is None:
        return df
    start = F.lit(lookback_start(as_of, history))
    kept = df.where(F.to_date(F.col(column)) >= start)
    return kept.where(F.col(PLANNED_ON) >= start) if column == "planning_ts" and PLANNED_ON in df.columns else kept


def is_waiting() -> Column:
    """Not yet weighed in, whatever day it was planned."""
    return F.col("weighin_ts").isNull()


def is_inside(as_of, day_match: str = DAY_MATCH_DATE) -> Column:
    """Weighed in on the report day (whether or not it has left since)."""
    return same_day("weighin_ts", as_of, day_match)


def is_departed(as_of, day_match: str = DAY_MATCH_DATE) -> Column:
    """Weighed out on the report day."""
    return same_day("weighout_ts", as_of, day_match)


def with_flags(df: DataFrame, as_of, day_match: str = DAY_MATCH_DATE) -> DataFrame:
    """Add the three independent boolean flags waiting, inside and departed."""
    return df.withColumns({
        "waiting": is_waiting(),
        "inside": is_inside(as_of, day_match),
        "departed": is_departed(as_of, day_match),
    })


def any_flag() -> Column:
    return F.col("waiting") | F.col("inside") | F.col("departed")


def waiting(df: DataFrame) -> DataFrame:
    return df.where(is_waiting())


def weighed_in_on(df: DataFrame, as_of, day_match: str = DAY_MATCH_DATE) -> DataFrame:
    return df.where(is_inside(as_of, day_match))


def departed_on(df: DataFrame, as_of, day_match: str = DAY_MATCH_DATE) -> DataFrame:
    return df.where(is_departed(as_of, day_match))


def for_plants(df: DataFrame, plants) -> DataFrame:
    """Rows whose plant equals one of the given codes (exact text)."""
    return df.where(F.col("plant").isin(list(plants)))
