"""Live tables over the streamed snapshot: the status board, customer and packer tables and the
report, republished after every micro-batch.

A table is filed under its parameters and under the state of the snapshot it was built from, so runs with
other parameters do not meet, and a table missing after a stop is built by the next run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weighyard.functions.days import DEFAULT_AS_OF, DEFAULT_HISTORY
from weighyard.operators.customers import customer_dispatch
from weighyard.operators.departures import DEFAULT_LIMIT
from weighyard.operators.departures import trucks_overdue_inside as overdue
from weighyard.operators.packers import packer_output
from weighyard.operators.plants import plant_codes, plant_list
from weighyard.operators.status import status_board
from weighyard.plans.report import report_lines
from weighyard.plans.versions import current_shipments
from weighyard.sources import storage as store
from weighyard.sources.feed import read_feed_fetches, read_plants, table_path
from weighyard.streaming.snapshot_stream import run_snapshot_stream

Build = Callable[[DataFrame], DataFrame]


def live_table(spark: SparkSession, tables_dir: str, name: str, build: Build | None = None, parameters=(),
               workspace: str | None = None) -> DataFrame:
    """Stream landed records into a snapshot and republish `build(snapshot)` after each batch.

    Returns the table built from everything landed so far, or the snapshot itself when `build` is None.
    The fetch log is read anew for every table, as it may have grown since the records landed.
    """
    root = store.job_root(spark, f"streams/{name}", tables_dir, workspace, layout=5)
    published = f"{root}/published/{hashlib.sha1(repr(parameters).encode()).hexdigest()[:12]}"

    def snapshot() -> DataFrame:
        return current_shipments(spark, f"{root}/snapshot", read_feed_fetches(spark, tables_dir))

    def publish() -> None:
        store.publish(build(snapshot()), published)

    run_snapshot_stream(spark, table_path(tables_dir, "shipment_records"), f"{root}/snapshot",
                        on_update=publish if build is not None else None)
    if build is None:
        return snapshot()
    # Built once more from the current state: no batch may have run, or the log may have grown since.
    return spark.read.parquet(store.publish(build(snapshot()), published))


def shipment_snapshot_stream(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    return live_table(spark, tables_dir, "shipment_snapshot", workspace=workspace)


def dispatch_status_stream(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: int = DEFAULT_HISTORY,
                           workspace: str | None = None) -> DataFrame:
    codes = plant_codes(read_plants(spark, tables_dir), reported_only=False)
    return live_table(spark, tables_dir, "dispatch_status",
                      lambda snap: status_board(snap, as_of, history, codes, include_all=True),
                      (str(as_of), history, codes), workspace)


def customer_dispatch_stream(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                             history: int = DEFAULT_HISTORY, workspace: str | None = None) -> DataFrame:
    codes = plant_codes(read_plants(spark, tables_dir))
    return live_table(spark, tables_dir, "customer_dispatch",
                      lambda snap: customer_dispatch(snap, as_of, codes, history), (str(as_of), history, codes), workspace)


def packer_output_stream(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: int = DEFAULT_HISTORY,
                         workspace: str | None = None) -> DataFrame:
    codes = plant_codes(read_plants(spark, tables_dir))
    return live_table(spark, tables_dir, "packer_output",
                      lambda snap: packer_output(snap, as_of, codes, history), (str(as_of), history, codes), workspace)


def dispatch_report_stream(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: int = DEFAULT_HISTORY,
                           workspace: str | None = None) -> DataFrame:
    plants = plant_list(read_plants(spark, tables_dir))
    return live_table(spark, tables_dir, "dispatch_report",
                      lambda snap: report_lines(snap, plants, as_of, history), (str(as_of), history, plants), workspace)


def trucks_overdue_inside(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, limit: dt.timedelta = DEFAULT_LIMIT,
                          workspace: str | None = None) -> DataFrame:
    """Warnings for trucks inside longer than `limit`, kept current as records land.

    Every run judges all trucks at its `as_of`, so a warning appears once the limit has passed although no
    record of the truck came, and goes when a newer version refutes it.
    """
    return live_table(spark, tables_dir, "trucks_overdue_inside", lambda snap: overdue(snap, as_of, limit),
                      (str(as_of), limit), workspace)
