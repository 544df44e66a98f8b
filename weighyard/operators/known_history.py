"""Every state in which a shipment was known, with the time from which and until which it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighyard.operators.ingest import type_records
from weighyard.operators.snapshot import RANK, for_records
from weighyard.schema import SHIPMENT_COLUMNS, TYPED_FIELDS


def shipment_history(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per shipment and period in which its current row stayed the same: the snapshot's columns,
    known_from and known_until (NULL for the last period).

    The rows with known_from at or before a moment, and known_until after it or NULL, are the snapshot as of that
    moment. Records count from the landing of their fetch; those of fetches missing from the log never do.

    Records are first reduced to the newest one of each shipment and landing. A running maximum over those gives
    the version that was current from each landing on.
    """
    log = fetches.select("fetch_id", "requested_at", F.col("landed_at").alias("known_from"))
    typed = type_records(records.select(*TYPED_FIELDS, "fetch_id")).join(for_records(log), "fetch_id")
    landed = typed.groupBy("shipment_no", "known_from").agg(F.max(F.struct(*RANK)).alias("_newest"))
    in_time = Window.partitionBy("shipment_no").orderBy("known_from")
    current = landed.select("shipment_no", "known_from", F.max("_newest").over(
        in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_current"))
    before = F.lag("_current").over(in_time)
    changed = current.withColumn("_before", before).where("_before IS NULL OR NOT (_before <=> _current)")
    periods = changed.withColumn("known_until", F.lead("known_from").over(in_time))
    return periods.select("shipment_no", "_current.*", "known_from", "known_until").select(*SHIPMENT_COLUMNS, "known_from", "known_until")
