"""Quantities as delivered by the feed: text with up to three decimals, sometimes dirty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighyard.schema import QTY_TYPE, SUM_TYPE

# A well-formed quantity: optional minus sign, digits, optionally a point and one to three digits. White space
# may surround it.
QUANTITY_PATTERN = r"^[ \t\n\x0b\f\r]*-?[0-9]+(\.[0-9]{1,3})?[ \t\n\x0b\f\r]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(text) -> Column:
    return F.btrim(_col(text), F.lit(" \t\n\x0b\f\r"))


def parse_quantity(text) -> Column:
    """Text to decimal(18,3). Surrounding white space is ignored; '' and malformed text give NULL."""
    c = _col(text)
    return F.when(c.rlike(QUANTITY_PATTERN), c.try_cast(QTY_TYPE))


def quantity_is_absent(text) -> Column:
    """True where the text is NULL or blank."""
    return _col(text).isNull() | (_stripped(text) == "")


def quantity_is_malformed(text) -> Column:
    """True where the text is present, not blank, and not a well-formed quantity."""
    return ~quantity_is_absent(text) & parse_quantity(text).isNull()


def null_to_zero(c, data_type=SUM_TYPE) -> Column:
    """Fill a missing sum (an outer-join gap or a sum over no values) with 0."""
    return F.coalesce(_col(c), F.lit(0).cast(data_type))


def sum_or_zero(c) -> Column:
    """Sum that ignores NULLs and gives 0 where there is nothing to add."""
    return null_to_zero(F.sum(_col(c)))


def to_whole(c, strict: bool = True, what: str = "quantity") -> Column:
    """Lossless cast to BIGINT; a fractional value raises an error when `strict`, else stays decimal."""
    col = _col(c)
    if not strict:
        return col
    return F.when(
        col != F.floor(col),
        F.raise_error(F.concat(F.lit(f"fractional {what}: "), col.cast("string"))),
    ).otherwise(col.cast("bigint")).cast("bigint")
