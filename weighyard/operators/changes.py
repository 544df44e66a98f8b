"""What changed between the landed versions of a shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighyard.operators.ingest import type_records
from weighyard.operators.snapshot import SETTLING, with_requested_at
from weighyard.schema import TYPED_FIELDS


def shipment_version_changes(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row for each version of a shipment and typed column that differs from the version before.

    A version is a distinct modified_at; rows sharing one are settled as in the snapshot, so repeats and late
    arrivals change nothing, and rows without a readable modified_at are one version, the first. Columns:
    shipment_no, modified_at, field, old_value, new_value (as text) and after_weighout, which tells edits
    made once the truck had left.
    """
    timed = with_requested_at(type_records(records.select(*TYPED_FIELDS, "fetch_id")), fetches)
    settled = timed.groupBy("shipment_no", "modified_at").agg(
        F.max(F.struct("requested_at", "fetch_id", *SETTLING)).alias("r"))
    versions = settled.select("shipment_no", "modified_at", "r.*")
    order = Window.partitionBy("shipment_no").orderBy(F.col("modified_at").asc_nulls_first())
    pairs = versions.withColumn("before", F.lag(F.struct(*SETTLING)).over(order)).where("before IS NOT NULL")
    changes = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.struct(
        F.lit(c).alias("field"), F.col(f"before.{c}").cast("string").alias("old_value"),
        F.col(c).cast("string").alias("new_value"))) for c in SETTLING])
    return pairs.select("shipment_no", "modified_at", F.explode(F.array_compact(changes)).alias("c"),
                        F.col("before.weighout_ts").isNotNull().alias("after_weighout")).select(
        "shipment_no", "modified_at", "c.field", "c.old_value", "c.new_value", "after_weighout")
