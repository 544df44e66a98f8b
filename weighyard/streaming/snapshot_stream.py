"""Keep the shipment snapshot, and the tables built on it, current while records land.

Landed records are read with Structured Streaming, and each micro-batch adds its records to the stored
shipment versions (`foreachBatch`). Spark's checkpoint records which input has been consumed. A batch
replayed after a stop is added again, which changes nothing, and its followers are told again, so a table
that was not published before the stop is published then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weighyard.plans.versions import add_records
from weighyard.schema import RECORD_SCHEMA

OnUpdate = Callable[[], None]


def stream_path(path: str) -> str:
    """`path` as a pattern that matches it alone. A stream refuses a plain path that is a single file; a
    pattern works for a file, for a folder of part files, and for part files that land later."""
    return f"{path[:-1]}[{path[-1]}]"


def run_snapshot_stream(spark: SparkSession, landing_path: str, root: str, on_update: OnUpdate | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from the record table at `landing_path` into the store under `root`.

    `on_update` is called after each batch. With `available_now` the query processes everything landed so
    far and stops; otherwise it keeps running and the caller manages the returned StreamingQuery.
    """
    def add(batch: DataFrame, _: int) -> None:
        add_records(batch.sparkSession, root, batch)
        if on_update is not None:
            on_update()

    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(stream_path(landing_path)).writeStream.foreachBatch(add).option(
        "checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
