"""Typing of landed shipment records, and the quarantine of records with malformed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighyard.functions.numbers import parse_quantity, quantity_is_absent, quantity_is_malformed
from weighyard.functions.stamps import parse_record_time, parse_stamp, stamp_is_absent, stamp_is_malformed
from weighyard.schema import (
    QUANTITY_COLUMNS,
    RECORD_TIME_COLUMNS,
    SHIPMENT_COLUMNS,
    STAMP_COLUMNS,
    TEXT_COLUMNS,
    TYPED_FIELDS,
    require_columns,
)


def typed_columns(strict_stamps: bool = False) -> dict[str, Column]:
    """Expressions turning the feed fields into the typed shipment columns, in output order."""
    exprs: dict[str, Column] = {}
    for name in SHIPMENT_COLUMNS:
        if name == "fetch_id":
            exprs[name] = F.col("fetch_id").cast("bigint")
        elif name in TEXT_COLUMNS:
            exprs[name] = F.col(TEXT_COLUMNS[name])
        elif name in QUANTITY_COLUMNS:
            exprs[name] = parse_quantity(QUANTITY_COLUMNS[name])
        elif name in STAMP_COLUMNS:
            exprs[name] = parse_stamp(*STAMP_COLUMNS[name], strict=strict_stamps)
        else:
            exprs[name] = parse_record_time(RECORD_TIME_COLUMNS[name])
    return exprs


def type_records(records: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One typed row per landed record. Malformed stamps and quantities become NULL; text is kept as delivered.

    Only the feed fields the typed row is made from are needed, plus fetch_id. `extra` adds named
    expressions over the feed fields after the typed columns.
    """
    require_columns(records.columns, TYPED_FIELDS + ["fetch_id"], "shipment records")
    exprs = {**typed_columns(), **(extra or {})}
    return records.select(*[expr.alias(name) for name, expr in exprs.items()])


def malformed_fields(typed: bool = False) -> Column:
    """Names of the feed fields whose text is malformed, as an array (empty if none). A malformed stamp
    names both its date and its time field, since they only mean something together.

    With `typed`, the rows hold the typed columns beside the feed fields: a value that is there but has a NULL
    column is malformed, and nothing is parsed again.
    """
    stamps = {parts: ~stamp_is_absent(*parts) & F.col(name).isNull() if typed else stamp_is_malformed(*parts)
              for name, parts in STAMP_COLUMNS.items()}
    quantities = {field: ~quantity_is_absent(field) & F.col(name).isNull() if typed else quantity_is_malformed(field)
                  for name, field in QUANTITY_COLUMNS.items()}
    checks = [F.when(bad, F.lit(part)) for parts, bad in stamps.items() for part in parts]
    checks += [F.when(bad, F.lit(field)) for field, bad in quantities.items()]
    named = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return F.when(F.coalesce(*checks).isNotNull(), named).otherwise(F.array().cast("array<string>"))


def stamp_malformed_any() -> Column:
    return F.greatest(*[stamp_is_malformed(*parts) for parts in STAMP_COLUMNS.values()])


def quantity_malformed_any() -> Column:
    return F.greatest(*[quantity_is_malformed(field) for field in QUANTITY_COLUMNS.values()])
