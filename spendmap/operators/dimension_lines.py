"""Clean and parse the raw lines of the block and location files.

There are two parsing modes. The typed tables parse the files as standard CSV. The country name
lookup splits each line on commas and treats quotes as literal characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendmap.operators.derived import with_derived_column
from spendmap.session import as_struct

FIELDS_PER_LINE = 6
BYTE_ORDER_MARK = "\ufeff"

_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def get_first_line(lines: DataFrame) -> str | None:
    """Return the ``line`` with the smallest ``line_no``."""
    return lines.agg(F.min_by("line", "line_no")).collect()[0][0]


def drop_header_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Remove every line equal to the header, since concatenated files repeat it."""
    return lines.filter(~F.col("line").eqNullSafe(header))


def split_complete_lines(
    lines: DataFrame, field_count: int = FIELDS_PER_LINE
) -> DataFrame:
    """Trim and split lines into ``fields``, keeping those with exactly ``field_count`` fields.

    Trailing empty fields are not counted, so a line whose last value is blank is incomplete.
    """
    trimmed = F.regexp_replace(
        F.btrim("line", F.lit(_SPACE_AND_CONTROLS)), r"(?<!,),+\z", ""
    )
    split_lines = with_derived_column(lines, "fields", F.split(trimmed, ","))
    return split_lines.filter(F.size("fields") == field_count)


def parse_block_labels(lines: DataFrame, header: str | None) -> DataFrame:
    """Parse complete block lines into string columns ``geoname_id`` and ``label`` (the CIDR)."""
    return _parse_labels(lines, header, id_field=1, label_field=0)


def parse_location_labels(lines: DataFrame, header: str | None) -> DataFrame:
    """Parse complete location lines into string columns ``geoname_id`` and ``label`` (the name)."""
    return _parse_labels(lines, header, id_field=0, label_field=FIELDS_PER_LINE - 1)


def join_block_locations(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Join block and location labels on ``geoname_id``, returning ``network`` and ``country``.

    If an id has several names, a lookup can only return the smallest. Deduplicating before the
    join prevents row fan-out on heavily duplicated ids.
    """
    country_names = locations.groupBy("geoname_id").agg(F.min("label").alias("country"))
    return blocks.join(country_names, "geoname_id").select(
        F.col("label").alias("network"), "country"
    )


def parse_csv_lines(
    lines: DataFrame, header: str | None, schema: str | StructType
) -> DataFrame:
    """Parse lines as CSV records of string and integer fields, skipping headers and blank lines.

    Empty, missing and malformed fields become null, and extra fields are ignored.
    """
    struct_type = as_struct(schema)
    header_without_bom = (header or "").removeprefix(BYTE_ORDER_MARK)
    is_header = F.col("line").isin(
        header_without_bom, BYTE_ORDER_MARK + header_without_bom
    )
    string_schema = ", ".join(f"`{name}` string" for name in struct_type.names)
    record = F.from_csv("line", string_schema, {"escape": '"'})
    return (
        lines.filter(~is_header & (F.trim("line") != ""))
        .select(record.alias("record"))
        .select(
            *[_cast_field(F.col("record")[field.name], field) for field in struct_type]
        )
    )


def _parse_labels(
    lines: DataFrame, header: str | None, id_field: int, label_field: int
) -> DataFrame:
    label_cols = {
        "geoname_id": F.get("fields", id_field),
        "label": F.get("fields", label_field),
    }
    complete_lines = split_complete_lines(drop_header_lines(lines, header))
    return complete_lines.withColumns(label_cols).drop("line", "fields")


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return raw_value.alias(field.name)
    return F.when(
        raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast(field.dataType)
    ).alias(field.name)
