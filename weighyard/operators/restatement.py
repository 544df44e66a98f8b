"""Departures as a day's report knew them, beside what is known of that day now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighyard.functions.days import plant_date
from weighyard.functions.numbers import sum_or_zero
from weighyard.operators.ingest import type_records
from weighyard.operators.snapshot import RANK, for_records
from weighyard.schema import TYPED_FIELDS


def dispatch_restatement(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per (day, plant, material) with a departure then or now: trucks, planned quantity and net weight.

    "Then" is the state at the midnight (plant time) that ends the day, from the records landed by it; "now"
    is the state from all records. Records of fetches missing from the log have no landing time and count
    only now.

    The records of a shipment are first reduced to the newest one of each day they landed on. A running
    maximum over those few rows gives the version that was current from each landing day to the next, so a
    departure was known when its day closed if that day lies in the span of its version.
    """
    # A record landed exactly at midnight still belongs to the day that ends there.
    log = fetches.select("fetch_id", "requested_at",
                         plant_date(F.col("landed_at") - F.expr("INTERVAL '0.000001' SECOND")).alias("_since"))
    typed = type_records(records.select(*TYPED_FIELDS, "fetch_id")).join(for_records(log), "fetch_id", "left")
    newest = typed.groupBy("shipment_no", "_since").agg(F.max(F.struct(*RANK)).alias("_newest"))
    by_landing = Window.partitionBy("shipment_no").orderBy(F.col("_since").asc_nulls_last())
    current = newest.select(
        "_since",
        F.max("_newest").over(by_landing.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_current"),
        F.lead("_since").over(by_landing).alias("_until"),
        F.lead("shipment_no").over(by_landing).isNull().alias("_now"))
    versions = current.select("_current.*", "_since", "_until", "_now")
    day = F.to_date("weighout_ts")
    then = F.coalesce((F.col("_since") <= day) & (F.col("_until").isNull() | (day < F.col("_until"))), F.lit(False))
    departed = versions.where("weighout_ts IS NOT NULL AND plant IS NOT NULL AND material IS NOT NULL").select(
        day.alias("day"), "plant", "material", "planned_qty", "net_weight", then.alias("_then"), "_now",
    ).where("_then OR _now")
    sums = [F.count_if(F.col(f"_{state}")).alias(f"trucks_{state}") for state in ("then", "now")]
    for name, column in (("qty", "planned_qty"), ("net", "net_weight")):
        sums += [sum_or_zero(F.when(F.col(f"_{state}"), F.col(column))).alias(f"{name}_{state}") for state in ("then", "now")]
    return departed.groupBy("day", "plant", "material").agg(*sums)
