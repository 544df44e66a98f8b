"""Display rules of report cells: trimmed text, plain numbers, blanks for NULL and zero, escaped markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def escape_markup(c) -> Column:
    """Escape &, < and > for HTML, ampersand first."""
    out = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def number_text(c) -> Column:
    """A number as plain text without trailing fractional zeros: 43.000 -> 43, 39.750 -> 39.75."""
    s = _col(c).cast("string")
    return F.regexp_replace(s, r"(\.[0-9]*[1-9])0+$|\.0+$", "$1")


def blank_null(c) -> Column:
    """NULL shown as ''."""
    return F.coalesce(_col(c), F.lit(""))


def blank_zero(c) -> Column:
    """A number shown as text, with NULL and 0 shown as ''."""
    col = _col(c)
    return F.when(col.isNull() | (col == 0), F.lit("")).otherwise(number_text(col))


def number_cell(c, blank_zeros: bool = True) -> Column:
    """A numeric report cell."""
    return blank_zero(c) if blank_zeros else blank_null(number_text(c))


def text_cell(c) -> Column:
    """A text report cell: trimmed, escaped, NULL as ''."""
    return blank_null(escape_markup(trim_text(c)))
