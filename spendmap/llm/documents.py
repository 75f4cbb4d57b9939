"""Helpers for joining operator results back to their source documents.

Operators work on a few narrow columns and join their results back once. In between, the caller's
columns are nested in one struct so that their names cannot collide with an operator's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id:bigint,content:bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_valid_utf8_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full ``text``, replacing invalid UTF-8 that Python cannot read."""
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return documents.select(F.col("doc_id").cast("bigint"), text)


def document_key(*extra_columns: Column) -> Column:
    """Build a non-null join key that distinguishes different rows with the same ``doc_id``."""
    content_hash = F.xxhash64(text_or_empty(), *extra_columns).alias("content")
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), content_hash).alias(
        "key"
    )


def nest_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct."""
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def unnest_rows(rows: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Restore the original columns. A non-null ``new_text`` updates ``text`` and ``n_chars``."""
    row_schema = rows.schema["row"].dataType
    columns = {name: F.col("row")[name] for name in row_schema.names}
    if new_text is not None:
        columns["text"] = F.coalesce(new_text, columns["text"])
        if "n_chars" in columns:
            length = F.length(new_text).cast(row_schema["n_chars"].dataType)
            columns["n_chars"] = F.coalesce(length, columns["n_chars"])
    return rows.select(*(column.alias(name) for name, column in columns.items()))
