"""Timezone-naive date and time expressions, independent of the session time zone and DST."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmap.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
HOURS_PER_DAY = 24
DAY = HOURS_PER_DAY * HOUR

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"\A{_DATE}\z"
DATETIME_PATTERN = rf"\A{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp_ntz(text: ColumnOrName = "datetime") -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp_utc(text: ColumnOrName = "datetime") -> Column:
    """Like ``parse_timestamp_ntz``, but parse as a UTC ``timestamp``, the type watermarks require."""
    text = as_column(text)
    return F.when(
        text.rlike(DATETIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_epoch_seconds(text: ColumnOrName = "datetime") -> Column:
    """Like ``parse_timestamp_ntz``, but return Unix epoch seconds."""
    return F.unix_seconds(parse_timestamp_utc(text))


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, dropping fractional seconds."""
    epoch_days = F.unix_date(as_column(ts).cast("date")).cast("bigint")
    return epoch_days * DAY + F.hour(ts) * HOUR + F.minute(ts) * MINUTE + F.second(ts)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + as_column(seconds) * interval(1)


def slot(seconds: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket (e.g. hour or day) containing ``seconds``."""
    return F.floor(as_column(seconds) / bucket_seconds)


def interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")
