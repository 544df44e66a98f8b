"""Readers for the landed feed tables: shipment records, fetches, raw pages and the plant master.

Every reader checks the stored columns first, so a missing field fails by name instead of turning
silently into NULLs, then reads with the explicit schema so that codes such as '01' keep their
leading zeros and no type is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weighyard.schema import (
    FETCH_SCHEMA,
    PAGE_SCHEMA,
    PLANT_SCHEMA,
    RECORD_SCHEMA,
    require_columns,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read_checked(spark: SparkSession, path: str, schema, what: str) -> DataFrame:
    stored = spark.read.parquet(path).columns
    require_columns(stored, schema.fieldNames(), what)
    return spark.read.schema(schema).parquet(path)


def read_shipment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26 feed fields as text plus fetch_id, one row per landed record."""
    return _read_checked(spark, table_path(tables_dir, "shipment_records"), RECORD_SCHEMA, "shipment_records")


def read_shipment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits made after a weigh-out, in the same layout as the records."""
    return _read_checked(spark, table_path(tables_dir, "shipment_corrections"), RECORD_SCHEMA, "shipment_corrections")


def read_feed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_checked(spark, table_path(tables_dir, "feed_fetches"), FETCH_SCHEMA, "feed_fetches")


def read_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_checked(spark, table_path(tables_dir, "feed_pages"), PAGE_SCHEMA, "feed_pages")


def read_plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_checked(spark, table_path(tables_dir, "plants"), PLANT_SCHEMA, "plants")
