"""The current version of every shipment, chosen from all its landed records.

Version rule: the greatest modified_at wins, an unparsable one ranking lowest; ties go to the record whose
fetch was requested later, then to the larger fetch_id. Rows still tied may differ (a stamp filled in one and
blank in the other). Their typed values are then compared from plant to created_at; at the first difference
the greater value wins, NULL being lowest and text going by code point. A malformed quantity reads as NULL
and therefore never beats a number.

The choice is one aggregation, `max(struct(rank, values))` per shipment number, over typed rows: typed values
are smaller than the delivered text, and Spark computes the maximum partially before the shuffle, so a
shipment with very many records (repeats, refetches) never lands whole in one task. The carried-only fields
(driver, dispatcher, ...) take no part, so the scan prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.operators.ingest import type_records
from weighyard.schema import SHIPMENT_COLUMNS, TYPED_FIELDS

#: The columns that settle rows tied on modified_at, requested_at and fetch_id, in the order they are compared.
SETTLING = [c for c in SHIPMENT_COLUMNS if c not in ("shipment_no", "fetch_id", "modified_at")]
RANK = ["modified_at", "requested_at", "fetch_id", *SETTLING]
#: So many fetches of the log are sent to the records at most; with more, the records are moved to the log.
MOST_FETCHES = 2_000_000


def for_records(log: DataFrame, most_sent: int = MOST_FETCHES) -> DataFrame:
    """Rows of the fetch log (few and narrow columns), ready to be joined to landed records.

    A fetch delivers hundreds of wide records. So the log is sent to them: dealing the records out by fetch would
    sort them all once more, and part the versions of a shipment before the older ones are dropped.
    """
    return F.broadcast(log) if log.count() <= most_sent else log


def with_requested_at(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the requested_at of each row's fetch (NULL when the fetch is unknown)."""
    return rows.join(for_records(fetches.select("fetch_id", "requested_at")), "fetch_id", "left")


def latest_shipments(typed: DataFrame, fetches: DataFrame, extra=()) -> DataFrame:
    """The current row of each shipment among typed rows. `extra` names further columns to keep; they settle
    ties last."""
    ranked = with_requested_at(typed, fetches)
    best = ranked.groupBy("shipment_no").agg(F.max(F.struct(*RANK, *extra)).alias("_best"))
    return best.select("shipment_no", "_best.*").select(*SHIPMENT_COLUMNS, *extra)


def shipment_snapshot(records: DataFrame, fetches: DataFrame, extra=None) -> DataFrame:
    """The current typed row per shipment from raw landed records and the fetch log.

    `extra` adds named expressions over the current record's feed fields.
    """
    typed = type_records(records.select(*TYPED_FIELDS, "fetch_id"), extra)
    return latest_shipments(typed, fetches, list(extra or ()))


def landed_by(records: DataFrame, fetches: DataFrame, cutoff_utc) -> tuple[DataFrame, DataFrame]:
    """Records and fetches restricted to fetches whose data had landed at or before `cutoff_utc`."""
    landed = fetches.where(F.col("landed_at") <= F.lit(cutoff_utc))
    kept = records.join(for_records(landed.select("fetch_id")), "fetch_id", "left_semi")
    return kept, landed


def snapshot_as_of(records: DataFrame, fetches: DataFrame, cutoff_utc) -> DataFrame:
    """The snapshot as it stood at a UTC instant: only records landed by then take part."""
    kept, landed = landed_by(records, fetches, cutoff_utc)
    return shipment_snapshot(kept, landed)
