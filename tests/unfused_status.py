"""The status table built step by step: separate aggregates per status, outer-joined by material,
with a hand-made total row appended.

This is the direct form of the board, useful to read and to test against; `status_board`
computes the same rows with one grouping-sets aggregation, which is what jobs run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weighyard.functions.days import DAY_MATCH_DATE, DEFAULT_HISTORY
from weighyard.functions.numbers import null_to_zero, sum_or_zero
from weighyard.operators.filters import departed_on, lookback, waiting, weighed_in_on

TOTAL_LABEL = "Total"


def trucks_by_material(df: DataFrame, name: str) -> DataFrame:
    """Row count per material (NULL materials drop out)."""
    return df.where(F.col("material").isNotNull()).groupBy("material").agg(F.count(F.lit(1)).alias(name))


def waiting_qty_by_material(df: DataFrame) -> DataFrame:
    """Planned quantity of waiting shipments per material."""
    return waiting(df).where(F.col("material").isNotNull()).groupBy("material").agg(sum_or_zero("planned_qty")
                                                                                    .alias("qty"))


def align_metrics(tables: list[DataFrame], key: str = "material") -> DataFrame:
    """Line up one-row-per-key tables by a chain of full outer joins."""
    return reduce(lambda a, b: a.join(b, [key], "full"), tables)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, the ones a total adds up."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def grand_total(df: DataFrame) -> DataFrame:
    """One row summing every numeric column; a global aggregate yields a row even for no input."""
    return df.agg(*[null_to_zero(F.sum(c), df.schema[c].dataType if c != "qty" else T.DecimalType(28, 3))
                    .alias(c) for c in numeric_columns(df)])


def label_total(total: DataFrame, columns: list[str], key: str = "material") -> DataFrame:
    """Name the total row and give it the table's column order."""
    return total.withColumn(key, F.lit(TOTAL_LABEL)).select(*columns)


def append_total(table: DataFrame, total: DataFrame) -> DataFrame:
    """UNION ALL by column name."""
    return table.unionByName(total)


def unfused_status(shipments: DataFrame, as_of, history: int = DEFAULT_HISTORY,
                   day_match: str = DAY_MATCH_DATE) -> DataFrame:
    """Consolidated board from four aggregates, three outer joins and an appended total."""
    rows = lookback(shipments, as_of, history)
    aligned = align_metrics([
        waiting_qty_by_material(rows),
        trucks_by_material(waiting(rows), "trucks_awaiting"),
        trucks_by_material(weighed_in_on(rows, as_of, day_match), "trucks_inside"),
        trucks_by_material(departed_on(rows, as_of, day_match), "trucks_departed"),
    ])
    table = aligned.select(
        "material", F.lit(False).alias("is_total"),
        null_to_zero("qty").alias("qty"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("trucks_awaiting", "trucks_inside", "trucks_departed")],
    )
    columns = table.columns
    total = grand_total(table.drop("is_total")).withColumn("is_total", F.lit(True))
    return append_total(table, label_total(total, columns))
