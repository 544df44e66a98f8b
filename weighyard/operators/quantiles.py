"""Exact quantiles of very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_quantiles(df: DataFrame, groups: list[str], value: str, quantiles: dict[str, tuple[int, int]],
                      times: str | None = None) -> DataFrame:
    """Per group: n (rows with a value) and, for each name, the value at position part/whole * n, rounded up, in
    ascending order. `quantiles` maps names to (part, whole). A row counts once, or as often as its column `times` says.

    Equal values are counted before they move, so what a task sorts is bounded by a group's distinct values.
    Groups may be NULL; a group without a value has no row.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        (F.count(F.lit(1)) if times is None else F.sum(times)).alias("_n"))
    whole_group = Window.partitionBy(*groups)
    placed = counted.withColumns({
        "_upto": F.sum("_n").over(whole_group.orderBy(value)),
        "_all": F.sum("_n").over(whole_group),
    })
    return placed.groupBy(*groups).agg(F.max("_all").alias("n"), *[
        F.min(F.when(F.col("_upto") * whole >= F.col("_all") * part, F.col(value))).alias(name)
        for name, (part, whole) in quantiles.items()])
