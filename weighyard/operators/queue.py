"""Trucks standing in the queue at the gate: planned by an hour, but not weighed in yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighyard.functions.days import DEFAULT_HISTORY, as_datetime

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def truck_queue_by_hour(shipments: DataFrame, as_of, history: int = DEFAULT_HISTORY) -> DataFrame:
    """Per plant and full hour up to `as_of`, the trucks in the queue; hours with an empty queue have no row.

    A truck is in the queue from the first full hour at or after its planned arrival to the last one before
    its weigh-in, and never longer than `history` days after the day it was planned for. Each truck adds one
    arrival and one leaving; both are summed by hour before a running count turns them into queue lengths.
    """
    moment = F.lit(as_datetime(as_of)).cast("timestamp_ntz")
    hours = shipments.where("plant IS NOT NULL AND planning_ts IS NOT NULL").select(
        "plant",
        F.expr(f"timestampdiff(HOUR, {_EPOCH}, planning_ts + INTERVAL '59:59' MINUTE TO SECOND)").alias("first"),
        F.least(
            F.timestamp_diff("HOUR", F.expr(_EPOCH), moment),
            F.expr(f"timestampdiff(HOUR, {_EPOCH}, CAST(date_add(to_date(planning_ts), {int(history)}) AS TIMESTAMP_NTZ)) + 23"),
            F.expr(f"timestampdiff(HOUR, {_EPOCH}, weighin_ts - INTERVAL '1' SECOND)"),  # NULL is skipped
        ).alias("last")).where("first <= last")
    moves = hours.select("plant", F.explode(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change")))).alias("m"))
    changes = moves.groupBy("plant", "m.at").agg(F.sum("m.change").alias("change"))
    by_hour = Window.partitionBy("plant").orderBy("at")
    spans = changes.select("plant", "at", F.sum("change").over(by_hour).alias("trucks"), F.lead("at").over(by_hour).alias("next"))
    filled = spans.where("trucks > 0").select("plant", F.explode(F.sequence("at", F.col("next") - 1)).alias("at"), "trucks")
    return filled.select("plant", F.expr(f"timestampadd(HOUR, at, {_EPOCH})").alias("hour"), "trucks")
