"""Jobs that land tables: typed records, parsed pages and the shipment snapshot, including the
incremental merge that keeps the snapshot current fetch by fetch.

But for the merge, which appends to one table, each write goes to a new folder under the workspace;
a commit marker written after the data makes it visible. A run that stops halfway leaves an uncommitted folder that readers ignore, and
the next run redoes that work, so nothing is lost or applied twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weighyard.functions.days import utc_instant
from weighyard.operators import known_history
from weighyard.operators.filters import PLANNED_ON
from weighyard.operators.ingest import malformed_fields, type_records
from weighyard.operators.ordering import number_rows
from weighyard.operators.pages import (
    ingest_pages,
    page_quarantine,
    page_records,
    parse_pages,
    record_quarantine,
    response_records,
)
from weighyard.operators.snapshot import shipment_snapshot, snapshot_as_of
from weighyard.plans import versions
from weighyard.schema import FEED_FIELDS, RECORD_COLUMNS, RECORD_SCHEMA, SHIPMENT_COLUMNS, SHIPMENT_SCHEMA
from weighyard.sources import storage as store
from weighyard.sources.feed import read_feed_fetches, read_feed_pages, read_shipment_records, table_path

COMMIT_MARKER = "_COMMITTED"
DEFAULT_CUTOFF_UTC = dt.datetime(2024, 3, 10, 9, 0, 0, tzinfo=dt.timezone.utc)


def committed_batches(spark: SparkSession, root: str, prefix: str = "batch") -> list[str]:
    names = [n for n in store.list_children(spark, root) if n.startswith(prefix + "=")]
    return [f"{root}/{n}" for n in names if store.path_exists(spark, f"{root}/{n}/{COMMIT_MARKER}")]


def _commit(spark: SparkSession, folder: str, note: str = "") -> None:
    store.write_text_file(spark, f"{folder}/{COMMIT_MARKER}", note)


# --- typed records, incrementally by fetch --------------------------------------------------------

def ingest_records(records: DataFrame, root: str) -> DataFrame:
    """Type the records of fetches not yet ingested whole under `root`, in one pass over them.

    A fetch may land in several files with a run between them. Each batch therefore lists its fetches with
    their numbers of rows, and a fetch whose number has changed since is ingested again as a whole; readers
    take each fetch from its newest batch. A row with malformed values is stored with the record as delivered
    beside its typed columns, so the quarantine is a selection from the same table. Returns the typed rows of
    all fetches under `root`.
    """
    spark = records.sparkSession
    done = committed_batches(spark, root)
    new = records.select(*RECORD_COLUMNS)
    if done:
        ingested = _batch_fetches(spark, done).groupBy("fetch_id").agg(F.max_by("rows", "batch").alias("rows"))
        whole = _rows_by_fetch(records).join(ingested, ["fetch_id", "rows"], "left_semi")
        new = new.join(whole, "fetch_id", "left_anti").select(*RECORD_COLUMNS)
    name = store.new_version_name("batch")
    batch = f"{root}/{name}"
    # Each value is parsed once: what is malformed shows in the typed columns.
    typed = type_records(new, {f: F.col(f) for f in FEED_FIELDS}).withColumn("malformed_fields", malformed_fields(typed=True))
    typed.select(*SHIPMENT_COLUMNS, "malformed_fields",
                 F.when(F.size("malformed_fields") > 0, F.struct(*RECORD_COLUMNS)).alias("delivered"),
                 F.lit(name).alias("batch")).write.mode("errorifexists").parquet(f"{batch}/typed")
    _rows_by_fetch(spark.read.parquet(f"{batch}/typed")).withColumn("batch", F.lit(name)).write.parquet(f"{batch}/fetches")
    _commit(spark, batch)
    return read_typed(spark, root)


def _rows_by_fetch(records: DataFrame) -> DataFrame:
    return records.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))


def _batch_fetches(spark: SparkSession, batches: list[str]) -> DataFrame:
    """The fetches of each batch: fetch_id, rows, batch."""
    return spark.read.parquet(*[f"{b}/fetches" for b in batches])


def _ingested(spark: SparkSession, batches: list[str]) -> DataFrame:
    """The stored rows of the batches, each fetch from the newest batch that holds it."""
    typed = spark.read.parquet(*[f"{b}/typed" for b in batches])
    if len(batches) == 1:
        return typed
    replaced = _batch_fetches(spark, batches).groupBy(F.col("fetch_id").alias("old_fetch")).agg(
        F.collect_set("batch").alias("held"), F.max("batch").alias("newest")).select(
        "old_fetch", F.explode(F.array_remove("held", F.col("newest"))).alias("old_batch"))
    return typed.join(replaced, F.col("fetch_id").eqNullSafe(F.col("old_fetch")) & (F.col("batch") == F.col("old_batch")),
                      "left_anti")


def read_typed(spark: SparkSession, root: str) -> DataFrame:
    batches = committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], SHIPMENT_SCHEMA)
    return _ingested(spark, batches).select(*SHIPMENT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The ingested records with a malformed value, as delivered, with the names of those fields."""
    return _ingested(spark, committed_batches(spark, root)).where("delivered IS NOT NULL").select(
        "delivered.*", "malformed_fields")


def shipment_records_ingest(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Typed shipment records, one per landed row, ingesting only fetches that are new or have grown."""
    root = store.job_root(spark, "shipment_records_typed", tables_dir, workspace, layout=3)
    return ingest_records(read_shipment_records(spark, tables_dir), root)


def shipment_records_quarantine(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The landed records that typed ingest set aside, as delivered, with the names of their
    malformed fields (stamps first, then quantities), after ingesting any fetches that are new or have grown."""
    root = store.job_root(spark, "shipment_records_typed", tables_dir, workspace, layout=3)
    ingest_records(read_shipment_records(spark, tables_dir), root)
    return read_quarantine(spark, root)


# --- raw pages --------------------------------------------------------------------------------------

def write_page_ingest(pages: DataFrame, root: str) -> DataFrame:
    """Parse pages once into a committed table; records and both quarantines are selections from it."""
    folder = f"{root}/{store.new_version_name('batch')}"
    parse_pages(pages).write.mode("errorifexists").parquet(f"{folder}/parsed")
    _commit(pages.sparkSession, folder)
    return pages.sparkSession.read.parquet(f"{folder}/parsed")


def _ingested_pages(spark: SparkSession, tables_dir: str, workspace: str | None) -> DataFrame:
    root = store.job_root(spark, "feed_pages_ingest", tables_dir, workspace, layout=2)
    return write_page_ingest(read_feed_pages(spark, tables_dir), root)


def feed_pages_ingest(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Shipment records parsed from raw pages (26 text fields, keyed by fetch, page and position)."""
    return page_records(_ingested_pages(spark, tables_dir, workspace))


def feed_pages_rejected(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Pages the page ingest rejected: fetch_id, page_no, the reason and the body as delivered."""
    return page_quarantine(_ingested_pages(spark, tables_dir, workspace))


def feed_records_incomplete(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Records of readable pages that lack feed fields: their key, the missing names and the record text."""
    return record_quarantine(_ingested_pages(spark, tables_dir, workspace))


# --- whole responses landed as files ----------------------------------------------------------------

def ingest_response_files(spark: SparkSession, files_dir: str, workspace: str | None = None) -> DataFrame:
    """Load landed JSON responses into one published table of shipment records.

    `files_dir` holds one file for each response, in a folder `fetch_id=N`. A response that lacks a feed
    field or is no array of objects fails the job by name, and nothing is published.
    """
    responses = spark.read.text(files_dir, wholetext=True).select(
        F.col("fetch_id").cast("bigint").alias("fetch_id"), F.col("value").alias("body"))
    root = store.job_root(spark, "shipment_files", files_dir, workspace)
    return spark.read.schema(RECORD_SCHEMA).parquet(store.publish(response_records(responses), root))


# --- snapshots --------------------------------------------------------------------------------------

def _published(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    return spark.read.schema(SHIPMENT_SCHEMA).parquet(store.publish(df, root))


def stored_snapshot(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The current row per shipment from the stored snapshot table, which is written anew only if the landed
    records or the fetch log have changed since.

    The table is laid out by the day a truck was planned for (`planned_on`), so a board that looks back a
    few days opens the files of those days alone, and no landed record.
    """
    root = store.job_root(spark, "shipment_snapshot", tables_dir, workspace, layout=3)
    state = store.files_state(spark, *(table_path(tables_dir, t) for t in ("shipment_records", "feed_fetches")))
    stored = [v for v in store.committed_versions(spark, root) if v.startswith(f"v={state}-")]
    path = f"{root}/{stored[-1] if stored else f'v={state}-{uuid.uuid4().hex[:8]}'}"
    if not stored:
        snap = shipment_snapshot(read_shipment_records(spark, tables_dir), read_feed_fetches(spark, tables_dir))
        by_day = snap.withColumn(PLANNED_ON, F.to_date("planning_ts")).hint("rebalance", F.col(PLANNED_ON))
        by_day.write.partitionBy(PLANNED_ON).parquet(path)
    return spark.read.schema(T.StructType([*SHIPMENT_SCHEMA.fields, T.StructField(PLANNED_ON, T.DateType())])).parquet(path)


def shipment_snapshot_job(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The current row per shipment, kept as the stored snapshot table."""
    return stored_snapshot(spark, tables_dir, workspace).select(*SHIPMENT_COLUMNS)


def shipment_snapshot_as_of(spark: SparkSession, tables_dir: str, cutoff_utc=DEFAULT_CUTOFF_UTC) -> DataFrame:
    """The snapshot at a past UTC instant, from records whose fetch had landed by then."""
    return snapshot_as_of(read_shipment_records(spark, tables_dir), read_feed_fetches(spark, tables_dir),
                          utc_instant(cutoff_utc))


def shipment_history(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Every state in which each shipment was known, and from when until when, written as a table that answers
    for any past moment."""
    history = known_history.shipment_history(read_shipment_records(spark, tables_dir), read_feed_fetches(spark, tables_dir))
    return spark.read.parquet(store.publish(history, store.job_root(spark, "shipment_history", tables_dir, workspace)))


def page_candidates(parsed: DataFrame) -> DataFrame:
    """Records parsed from pages in the landed-record layout (26 fields plus fetch_id)."""
    return parsed.select(*RECORD_COLUMNS)


def shipment_snapshot_all_sources(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """One current row per shipment over flattened records and records parsed from raw pages."""
    fetches = read_feed_fetches(spark, tables_dir)
    parsed, _, _ = ingest_pages(read_feed_pages(spark, tables_dir))
    candidates = read_shipment_records(spark, tables_dir).select(*RECORD_COLUMNS).unionByName(
        page_candidates(parsed))
    return _published(spark, shipment_snapshot(candidates, fetches), store.job_root(spark, "shipment_snapshot_all_sources", tables_dir, workspace))


# --- incremental merge -------------------------------------------------------------------------------

def pending_fetches(records: DataFrame, fetches: DataFrame, root: str) -> DataFrame:
    """The fetches whose landed rows the store has not taken in, or not all of them: fetch_id, rows,
    requested_at. Rows are counted by fetch from one column, so a fetch that lands late, in several files,
    or without an entry in the log is found like any other."""
    landed = records.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))
    new = landed.join(versions.applied_fetches(records.sparkSession, root), ["fetch_id", "rows"], "left_anti")
    return new.join(fetches.select("fetch_id", "requested_at"), "fetch_id", "left")


def merge_fetches(records: DataFrame, fetches: DataFrame, root: str, batch_size: int | None = None,
                  max_batches: int | None = None) -> DataFrame:
    """Take in the pending fetches and return the current snapshot.

    All of them are taken in with one scan. With a `batch_size` they go in batches of so many, in order of
    requested_at then fetch_id, those missing from the log last; each costs a scan, and a stopped run has kept the
    batches before. A batch is stored with the fetches it applied, so the next run resumes where this one was.
    """
    spark = records.sparkSession
    store.ensure_checkpoint_dir(spark)
    pending = pending_fetches(records, fetches, root).checkpoint()
    if batch_size is None:
        batches = [pending] if pending.limit(1).count() else []
    else:
        numbered = number_rows(pending, [F.col("requested_at").asc_nulls_last(), "fetch_id"], name="_n", start=0)
        batches = [numbered.where(F.floor(F.col("_n") / batch_size) == i) for i in range(-(-pending.count() // batch_size))]
    for batch in batches[:max_batches]:
        versions.add_records(spark, root, records.join(batch.select("fetch_id"), "fetch_id", "left_semi"),
                             batch.select("fetch_id", "rows"))
    return versions.current_shipments(spark, root, fetches)


def shipment_snapshot_merge(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                            batch_size: int | None = None) -> DataFrame:
    """The snapshot kept current by merging the records of the fetches that have landed since the last run."""
    root = store.job_root(spark, "shipment_snapshot_merge", tables_dir, workspace, layout=5)
    return merge_fetches(read_shipment_records(spark, tables_dir), read_feed_fetches(spark, tables_dir), root,
                         batch_size)
