"""Data cleaning for the unquoted, free-text feed: shifted fields and category spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import feed
from spendmap.operators import records, reports
from spendmap.operators.derived import with_derived_column
from spendmap.schemas import PURCHASE_FIELDS

# Captures the shortest line prefix that is followed by one field (the price) and a timestamp.
_NAME_BEFORE_PRICE_AND_TIME = r"(?s)\A(.*?),[^,]*+,\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,"


def repair_shifted_lines(lines: DataFrame) -> DataFrame:
    """Recover purchases from lines whose only error is an unescaped comma in the product name.

    The comma shifts all later fields, so the timestamp is used as an anchor: the field before it
    is the price, and everything before that is the name. Lines with any other error are dropped.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    shifted_lines = lines.filter(F.size(feed.split_line()) > len(PURCHASE_FIELDS))
    with_name = with_derived_column(
        shifted_lines, "name", F.regexp_extract("line", _NAME_BEFORE_PRICE_AND_TIME, 1)
    )
    after_name = F.substr("line", F.length("name") + 1)
    realigned = with_name.filter(F.col("name").contains(feed.SEPARATOR)).withColumn(
        "line",
        F.concat(F.replace("name", F.lit(feed.SEPARATOR), F.lit(" ")), after_name),
    )
    valid_lines = records.validate_lines(realigned).filter(
        F.col("status") == records.STATUS_OK
    )
    return valid_lines.withColumn("product", F.col("name")).select(
        *passthrough_cols, *PURCHASE_FIELDS
    )


def find_category_variants(purchases: DataFrame) -> DataFrame:
    """Return each category spelling variant with its most frequent spelling as ``usual``.

    Spellings match if they differ only in case, surrounding spaces or Unicode normalization.
    Reports count them separately, so ``cnt`` is how much each variant undercounts ``usual``.
    """
    match_key = F.collate(F.trim("category"), "UNICODE_CI")
    counts = reports.count_by_category(purchases).withColumn("likeness", match_key)
    most_frequent = F.min(F.struct(-F.col("cnt"), "category"))["category"]
    canonical_spellings = counts.groupBy("likeness").agg(most_frequent.alias("usual"))
    return (
        counts.join(canonical_spellings, "likeness")
        .filter(F.col("category") != F.col("usual"))
        .select("category", "usual", "cnt")
    )
