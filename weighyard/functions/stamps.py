"""Weighbridge stamps: a `yyyyMMdd` date field and an `HHmmss` time field, read as one local time.

All parsing is built-in Spark expressions, so it stays inside whole-stage code generation. The
result type is TIMESTAMP_NTZ: plant clocks carry no zone, and a zone-free parse cannot be moved
by a daylight-saving rule of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed stamp is exactly fourteen digits: yyyyMMddHHmmss.
STAMP_PATTERN = r"(?s)^(?:([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})|.*)\z"
# Record creation and change times are written as yyyy-MM-dd HH:mm:ss.
RECORD_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_is_absent(date, time) -> Column:
    """True where the stamp means "not yet": either part NULL, or both parts empty."""
    d, t = _col(date), _col(time)
    return d.isNull() | t.isNull() | ((d == "") & (t == ""))


def _parsed(date, time) -> Column:
    # Text of another form loses all its characters and so gives NULL. One short expression a stamp keeps the
    # generated code of a whole record small enough for the JVM to compile.
    text = F.regexp_replace(F.concat(_col(date), _col(time)), STAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return text.try_cast("timestamp_ntz")


def stamp_is_malformed(date, time) -> Column:
    """True where a present stamp is not fourteen digits forming a real calendar time."""
    return F.coalesce(~stamp_is_absent(date, time) & _parsed(date, time).isNull(), F.lit(False))


def parse_stamp(date, time, strict: bool = False) -> Column:
    """Concatenate date and time text and parse it as a zone-free timestamp.

    An absent stamp is NULL. A malformed one is NULL too, unless `strict`, in which case
    evaluating it raises an error that quotes the offending text.
    """
    parsed = F.when(~stamp_is_absent(date, time), _parsed(date, time))
    if not strict:
        return parsed
    text = F.concat(_col(date), _col(time))
    return F.when(
        stamp_is_malformed(date, time),
        F.raise_error(F.concat(F.lit("malformed stamp: '"), text, F.lit("'"))),
    ).otherwise(parsed).cast("timestamp_ntz")


def parse_record_time(text) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`; anything else, or an impossible time, gives NULL."""
    c = _col(text)
    return F.when(c.rlike(RECORD_TIME_PATTERN), c.try_cast("timestamp_ntz"))
