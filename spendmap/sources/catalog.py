"""Helpers for creating catalog databases and quoting identifiers and literals in DDL."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The partition name that Spark uses for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_identifier(name: str) -> str:
    """Quote a table or database name, optionally qualified, for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or ``NULL`` for ``None``."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a catalog database if it does not exist."""
    location_clause = f" LOCATION {quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}{location_clause}"
    )
