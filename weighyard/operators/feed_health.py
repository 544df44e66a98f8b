"""Health of the feed: repeated rows, malformed values, late versions and fetch coverage per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighyard.functions.days import PLANT_UTC_OFFSET, plant_date, whole_seconds_between
from weighyard.operators.ingest import quantity_malformed_any, stamp_malformed_any, type_records
from weighyard.operators.snapshot import with_requested_at
from weighyard.schema import RECORD_COLUMNS
from weighyard.sources.storage import ensure_checkpoint_dir


#: So many row hashes (8 bytes each) are sent to the rows at most; more are joined by moving the rows.
MOST_SENT = 4_000_000


def row_digest() -> Column:
    """SHA-256 of a landed row: equal for rows identical in every column, NULL equal to NULL. The lengths come
    first, so no two different rows give the same text."""
    texts = [F.col(c).cast("string") for c in RECORD_COLUMNS]
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(t).cast("string"), F.lit("-")) for t in texts])
    return F.unhex(F.sha2(F.concat_ws("", lengths, F.lit(":"), *texts), 256))


def duplicate_rows(records: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """Landed rows occurring two or more times, identical in every column, with their copies.

    Rows are wide and few are repeated. So their hashes are counted first, and only rows whose hash occurs again
    are moved and compared in full.
    """
    hashed = records.select(*RECORD_COLUMNS, F.xxhash64(*RECORD_COLUMNS).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    ensure_checkpoint_dir(records.sparkSession)
    again = again.checkpoint()
    candidates = hashed.join(F.broadcast(again) if again.count() <= most_sent else again, "_hash", "left_semi")
    return candidates.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")


def feed_quality_by_fetch(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per fetch that landed records: rows, repeats, malformed stamps and quantities, missing keys.

    All but the repeats are counted where the rows are read; for the repeats, a digest of each row moves.
    """
    missing_key = (
        F.col("tedlr_plant").isNull() | F.col("tedlr_division").isNull()
        | F.col("tedlr_customer_name").isNull() | F.col("tedlr_material_description").isNull()
    )
    rows = F.count(F.lit(1))
    per_fetch = records.groupBy("fetch_id").agg(
        rows.alias("n_rows"),
        (rows - F.count_distinct(row_digest())).alias("repeated_rows"),
        F.count_if(stamp_malformed_any()).alias("malformed_stamp_rows"),
        F.count_if(quantity_malformed_any()).alias("malformed_qty_rows"),
        F.count_if(missing_key).alias("missing_key_rows"),
    )
    landed = fetches.where(F.col("landing") == "records").select("fetch_id", "requested_at")
    counts = ["n_rows", "repeated_rows", "malformed_stamp_rows", "malformed_qty_rows", "missing_key_rows"]
    return landed.join(per_fetch, "fetch_id", "left").select(
        "fetch_id", "requested_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def late_rows(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Versions that landed after a newer version of the same shipment had landed.

    Records are first reduced to distinct (shipment, fetch, modified_at) versions, map-side and
    then in one shuffle, so a window partition holds one row per version a fetch delivered, not
    one per landed record. The window compares each version with those of strictly earlier
    fetches; no join back is needed.
    """
    typed = type_records(records).select("shipment_no", "fetch_id", "modified_at") \
        .where(F.col("modified_at").isNotNull())
    typed = with_requested_at(typed, fetches)
    versions = typed.where(F.col("requested_at").isNotNull()).distinct()
    earlier = (
        Window.partitionBy("shipment_no").orderBy(F.unix_micros("requested_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.withColumn("newer_modified_at", F.max("modified_at").over(earlier))
        .where(F.col("newer_modified_at") > F.col("modified_at"))
        .select("shipment_no", "fetch_id", "modified_at", "newer_modified_at")
    )


def feed_coverage_by_day(fetches: DataFrame, records: DataFrame, pages: DataFrame,
                         offset=PLANT_UTC_OFFSET) -> DataFrame:
    """Per plant-time day of shipment fetches: fetches made and failed, rows landed, worst landing delay."""
    shipment_fetches = fetches.where(F.col("record_type") == "S").select(
        "fetch_id", plant_date("requested_at", offset).alias("day"), "http_status",
        whole_seconds_between("requested_at", "landed_at").alias("lag_s"))
    record_rows = records.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("record_rows"))
    page_rows = pages.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("page_rows"))
    joined = shipment_fetches.join(record_rows, "fetch_id", "left").join(page_rows, "fetch_id", "left")
    ok = F.col("http_status") == 200
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~ok).alias("failed_fetches"),
        F.coalesce(F.sum("record_rows"), F.lit(0)).cast("bigint").alias("record_rows"),
        F.coalesce(F.sum("page_rows"), F.lit(0)).cast("bigint").alias("page_rows"),
        F.max(F.when(ok, F.col("lag_s"))).alias("max_landing_lag_s"),
    )


def fetch_reconciliation(fetches: DataFrame, records: DataFrame, corrections: DataFrame, pages: DataFrame) -> DataFrame:
    """Every fetch that is logged or delivered something, with the rows that landed under it and what is odd.

    finding: 'unlogged' if the log lacks the fetch; 'misfiled' if rows landed by another way than the log
    says; 'empty' if the log announces data and none landed; NULL if all agrees. Each table is counted by
    fetch before the counts meet.
    """
    counted = [df.groupBy("fetch_id").agg(F.count(F.lit(1)).alias(name)) for df, name in (
        (records, "record_rows"), (corrections, "correction_rows"), (pages, "page_rows"))]
    joined = fetches.select("fetch_id", "landing", F.lit(True).alias("_logged"))
    for counts in counted:
        joined = joined.join(counts, "fetch_id", "full")
    names = ["record_rows", "correction_rows", "page_rows"]
    rows = joined.select("fetch_id", "landing", "_logged", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    flat, paged = (F.col("record_rows") + F.col("correction_rows")) > 0, F.col("page_rows") > 0
    as_records, as_pages = F.col("landing").eqNullSafe("records"), F.col("landing").eqNullSafe("pages")
    finding = (F.when(F.col("_logged").isNull(), "unlogged")
               .when((flat & ~as_records) | (paged & ~as_pages), "misfiled")
               .when((as_records & ~flat) | (as_pages & ~paged), "empty"))
    return rows.select("fetch_id", "landing", *names, finding.alias("finding"))
