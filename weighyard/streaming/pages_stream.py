"""Parse raw response pages continuously as they land, with both quarantines.

Spark keeps the keys of the pages it has seen in the stream's state, partitioned by key, and the file sink
logs which files each batch committed. A page delivered twice, or read again after a stop, therefore yields
its records once, and a batch costs as much late in the stream's life as at its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weighyard.operators.pages import PAGE_KEY, page_records, parse_distinct_pages
from weighyard.schema import PAGE_SCHEMA
from weighyard.sources import storage as store
from weighyard.sources.feed import table_path
from weighyard.streaming.snapshot_stream import stream_path


def read_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Everything parsed so far; `weighyard.operators.pages` selects the records and quarantines from it."""
    none = parse_distinct_pages(spark.createDataFrame([], PAGE_SCHEMA))
    path = f"{root}/parsed"
    return spark.read.schema(none.schema).parquet(path) if store.path_exists(spark, path) else none


def run_pages_stream(spark: SparkSession, landing_path: str, root: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Start the stream from the page table at `landing_path`, a file or a folder of part files."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(stream_path(landing_path)).select(*PAGE_KEY, "body").dropDuplicates(PAGE_KEY)
    writer = parse_distinct_pages(pages).writeStream.format("parquet").option("path", f"{root}/parsed").option(
        "checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def feed_pages_stream(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Records parsed from streamed pages so far; quarantines sit beside them under the same root."""
    root = store.job_root(spark, "streams/feed_pages", tables_dir, workspace, layout=3)
    run_pages_stream(spark, table_path(tables_dir, "feed_pages"), root)
    return page_records(read_parsed(spark, root))
