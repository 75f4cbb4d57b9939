"""Read and write reports as headerless CSV files that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendmap.operators.dimension_lines import BYTE_ORDER_MARK
from spendmap.sources.catalog import quote_identifier
from spendmap.sources.files import Files

# Escape quotes by doubling them, as other CSV tools expect, and preserve spaces and line breaks.
_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Readers strip a byte-order mark (BOM) at the start of a file. The writer quotes a first field
# that starts with its comment character, so using the BOM as that character preserves it.
_WRITE_OPTIONS = _OPTIONS | {"comment": BYTE_ORDER_MARK}

# Nulls are written as empty fields and empty strings as "". Spark's reader only distinguishes
# them if nullValue is non-empty, so it is set to a sentinel that never appears in the data.
_READ_OPTIONS = _OPTIONS | {"nullValue": "\uffffnull\uffff", "multiLine": "true"}


def write_folder(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV to a folder that must be new, empty or contain only an earlier report."""
    Files(df.sparkSession, folder).require_only(folder, "part-")
    df.write.options(**_WRITE_OPTIONS).csv(folder, mode="overwrite")


def read_folder(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read a CSV folder with an explicit schema, failing on any malformed record."""
    return spark.read.options(**_READ_OPTIONS).csv(folder, schema, mode="FAILFAST")


def rebuild_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Write ``df`` to ``location``, drop and recreate the catalog table there, and return it."""
    spark = df.sparkSession
    write_folder(df, location)
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(table)}")
    return spark.catalog.createTable(table, location, "csv", df.schema, **_READ_OPTIONS)
