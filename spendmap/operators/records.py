"""Batch and streaming conversions between raw feed lines, flat purchases and nested purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions import feed, ipv4, times
from spendmap.operators.derived import with_required_column
from spendmap.schemas import PURCHASE_FIELDS

STATUS_OK = "ok"


def parse_purchases(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the ``line`` column with the five typed purchase fields.

    Missing fields and unparseable prices become null. With ``strict`` they fail the job instead,
    even if the affected columns are not used downstream.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    parsed = _with_fields(lines)
    if strict:
        is_complete = F.col("client_ip").isNotNull() & F.col("price").isNotNull()
        error_message = F.concat(F.lit("Short line or unreadable price: "), "line")
        parsed = parsed.filter(F.assert_true(is_complete, error_message).isNull())
    return parsed.select(*passthrough_cols, *PURCHASE_FIELDS)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and a ``status`` column: ``ok`` or the first validation error."""
    status = (
        F.when(F.col("client_ip").isNull(), "short")
        .when(F.col("product") == "", "no_product")
        .when(F.col("price").isNull(), "bad_price")
        .when(times.parse_timestamp_ntz().isNull(), "bad_datetime")
        .when(F.col("category") == "", "no_category")
        .when(~ipv4.is_address("client_ip"), "bad_ip")
        .otherwise(STATUS_OK)
    )
    return _with_fields(lines).withColumn("status", status)


def format_purchases(purchases: DataFrame) -> DataFrame:
    """Replace the five purchase fields with a ``line`` column serialized in the feed format."""
    return purchases.withColumn("line", feed.format_line()).drop(*PURCHASE_FIELDS)


def nest_purchases(purchases: DataFrame) -> DataFrame:
    """Convert to the nested schema, where a struct of name and category identifies a product."""
    product = F.struct(F.col("product").alias("name"), "category")
    return purchases.select(
        product.alias("product"), "price", F.col("datetime").alias("date"), "client_ip"
    )


def flatten_purchases(nested: DataFrame) -> DataFrame:
    """Convert nested purchases to the flat schema; the inverse of ``nest_purchases``."""
    return nested.select(
        "product.name", "price", "date", "product.category", "client_ip"
    ).toDF(*PURCHASE_FIELDS)


def with_event_day(lines: DataFrame) -> DataFrame:
    """Add ``dt``, the event date used for partitioning; null if the line has no date."""
    return lines.withColumn("dt", feed.extract_event_date())


def with_event_date_parts(lines: DataFrame) -> DataFrame:
    """Add ``dt`` and the string partition columns ``year``, ``month`` and ``day``."""

    def extract_date_part(start: int, length: int) -> Column:
        return F.substring("dt", start, length)

    date_parts = {
        "year": extract_date_part(1, 4),
        "month": extract_date_part(6, 2),
        "day": extract_date_part(9, 2),
    }
    return with_event_day(lines).withColumns(date_parts)


def with_ip_number(df: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add ``ip_num``, the numeric form of ``ip_col``; null for malformed addresses."""
    return df.withColumn("ip_num", ipv4.ip_to_long(ip_col))


def with_epoch_seconds(purchases: DataFrame) -> DataFrame:
    """Add ``seconds``, the Unix time of ``datetime``, dropping rows with an invalid timestamp."""
    return with_required_column(purchases, "seconds", times.parse_epoch_seconds())


def filter_identified_clients(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a missing or placeholder IP address."""
    return purchases.filter(ipv4.is_client_ip())


def filter_identified_products(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a null category or product."""
    return purchases.filter(
        F.col("category").isNotNull() & F.col("product").isNotNull()
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    typed_fields = {name: feed.get_field("_fields", name) for name in PURCHASE_FIELDS}
    return (
        lines.withColumn("_fields", feed.split_line())
        .withColumns(typed_fields)
        .drop("_fields")
    )
