"""The stored shipment versions that snapshots are read from, kept current by adding changes.

They are one plain Parquet table that is only appended to: the newest incoming versions of the shipments a
batch touches, typed. The version rule picks one of them per shipment on reading.

All versions that share a shipment's greatest modified_at stay: which of them is current depends on when
their fetches were requested, and the fetch log may tell that later than the records land. Adding the same
records twice changes nothing, so a batch that was stopped halfway is simply added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighyard.operators.ingest import type_records
from weighyard.operators.snapshot import SETTLING, latest_shipments
from weighyard.schema import SHIPMENT_COLUMNS, SHIPMENT_SCHEMA, TYPED_FIELDS
from weighyard.sources import storage as store


def newest_versions(records: DataFrame) -> DataFrame:
    """The typed versions that may be their shipment's current one: those of the greatest modified_at (an
    unparsable one is lowest), one for each fetch.

    The rank comes first: Spark then drops older versions before any row moves, and the rows that are left move
    once, since both steps find a shipment's rows together."""
    typed = type_records(records.select(*TYPED_FIELDS, "fetch_id"))
    newest = Window.partitionBy("shipment_no").orderBy(F.col("modified_at").desc_nulls_last())
    kept = typed.withColumn("_rank", F.rank().over(newest)).where("_rank = 1")
    one = kept.groupBy("shipment_no", "modified_at", "fetch_id").agg(F.max(F.struct(*SETTLING)).alias("_v"))
    return one.select("shipment_no", "fetch_id", "modified_at", "_v.*").select(*SHIPMENT_COLUMNS)


def add_records(spark: SparkSession, root: str, records: DataFrame, applied: DataFrame | None = None) -> None:
    """Add incoming records, and after them the (fetch_id, rows) they were counted under."""
    newest_versions(records).write.mode("append").parquet(f"{root}/versions")
    if applied is not None:
        applied.write.mode("append").parquet(f"{root}/applied")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at `path`, empty before its first rows."""
    return spark.read.schema(schema).parquet(path) if store.path_exists(spark, path) else spark.createDataFrame([], schema)


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root}/versions", SHIPMENT_SCHEMA)


def applied_fetches(spark: SparkSession, root: str) -> DataFrame:
    """How many landed rows of each fetch the store has taken in: fetch_id, rows."""
    return _read(spark, f"{root}/applied", "fetch_id bigint, rows bigint").groupBy("fetch_id").agg(F.max("rows").alias("rows"))


def current_shipments(spark: SparkSession, root: str, fetches: DataFrame) -> DataFrame:
    """The typed current row of every stored shipment, with fetch times from the log as it is now."""
    return latest_shipments(stored_versions(spark, root), fetches)
