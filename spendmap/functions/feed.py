"""The wire format of the feed: ``product,price,datetime,category,client_ip``, never quoted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmap.functions import money
from spendmap.functions.columns import ColumnOrName
from spendmap.schemas import PURCHASE_FIELDS

SEPARATOR = ","

# Matches the date used as a line's partition key.
DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def split_line(line: ColumnOrName = "line") -> Column:
    """Split a line into fields, preserving whitespace and empty fields."""
    return F.split(line, SEPARATOR)


def get_field(fields: ColumnOrName, name: str) -> Column:
    """Return a typed field of a split line, or null for a missing field or an invalid price."""
    raw_value = F.get(fields, PURCHASE_FIELDS.index(name))
    return money.parse_price(raw_value) if name == "price" else raw_value


def extract_event_date(line: ColumnOrName = "line") -> Column:
    """Extract the first ``dddd-dd-dd`` match in a line without validating it; null if none."""
    return F.regexp_substr(line, F.lit(DAY_PATTERN))


def format_line() -> Column:
    """Serialize the purchase columns as a line. Nulls become empty fields to preserve positions."""
    fields = [
        money.format_price(name) if name == "price" else name
        for name in PURCHASE_FIELDS
    ]
    return F.concat_ws(SEPARATOR, *[F.coalesce(field, F.lit("")) for field in fields])
