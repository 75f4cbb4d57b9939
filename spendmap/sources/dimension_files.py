"""Read the vendor's block and location CSV files, and read and write the derived IP range file.

Each dataset is either a single file or a directory of part files ordered by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap import schemas
from spendmap.operators import blocks, dimension_lines, ranking
from spendmap.operators.dimension_lines import BYTE_ORDER_MARK
from spendmap.session import create_empty_df
from spendmap.sources.files import Files
from spendmap.sources.line_files import is_first_in_partition


def restore_file(numbered_lines_df: DataFrame, output_dir: str) -> None:
    """Write archived ``line`` values back out as text, ordered by ``line_no``."""
    numbered_lines_df.orderBy("line_no").select("line").write.text(output_dir)


def read_raw(spark: SparkSession, path: str) -> tuple[DataFrame, str | None]:
    """Return all lines of a file in a ``line`` column, along with the header text.

    Lines are split on LF and one trailing CR is stripped. Any other CRs are preserved, as is a
    byte-order mark (BOM) at the start of the file.
    """
    fs = Files(spark, path)
    part_paths = [part.path for part in fs.parts(path) if part.size]
    if not part_paths:
        return create_empty_df(spark, "line string"), None
    bom_paths = [
        part for part in part_paths if fs.starts_with(part, BYTE_ORDER_MARK.encode())
    ]
    non_bom_paths = [part for part in part_paths if part not in bom_paths]

    def read_parts(paths: list[str]) -> DataFrame:
        """Read lines, restoring the leading BOM Spark strips. Pass BOM files one at a time."""
        is_first_line = is_first_in_partition() & (
            F.col("_metadata.file_block_start") == 0
        )
        text_df = spark.read.text(paths, lineSep="\n").withColumn(
            "opens_file", is_first_line
        )
        bom = F.when(
            F.col("opens_file") & F.lit(paths[0] in bom_paths), BYTE_ORDER_MARK
        )
        line = F.concat_ws("", bom, F.regexp_replace("value", r"\r\z", ""))
        return text_df.select(line.alias("line"))

    path_groups = [[part] for part in bom_paths] + [non_bom_paths] * bool(non_bom_paths)
    header = next((row.line for row in read_parts(part_paths[:1]).take(1)), None)
    return reduce(DataFrame.union, map(read_parts, path_groups)), header


def read_networks(spark: SparkSession, path: str) -> DataFrame:
    """Read the block file as typed rows without validating the ``network`` column."""
    return dimension_lines.parse_csv_lines(*read_raw(spark, path), schemas.NETWORKS)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read the location file as typed rows, keeping unnamed locations and duplicate IDs."""
    return dimension_lines.parse_csv_lines(*read_raw(spark, path), schemas.COUNTRIES)


def read_named_networks(
    spark: SparkSession, blocks_path: str, locations_path: str
) -> DataFrame:
    """Join the raw block and location files into ``network`` and ``country`` for the name rule."""
    return dimension_lines.join_block_locations(
        dimension_lines.parse_block_labels(*read_raw(spark, blocks_path)),
        dimension_lines.parse_location_labels(*read_raw(spark, locations_path)),
    )


def write_range_file(ranges_df: DataFrame, output_dir: str) -> None:
    """Write globally sorted ranges as CSV to a new directory, with a header in each part file."""
    blocks.sort_ranges(ranges_df).write.csv(output_dir, header=True)


def read_range_file(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read the bounds and IDs from a range file; ``numbered`` adds the row number as ``pos``.

    Fields are trimmed. A missing file raises ``FileNotFoundError``; a malformed row fails the job.
    """
    if not Files(spark, path).exists(path):
        raise FileNotFoundError(f"There is no range file at {path}; export one first.")
    columns = ["low_num", "high_num", "geoname_id"]
    ranges_df = spark.read.csv(
        path,
        schemas.IP_RANGES,
        header=True,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        mode="FAILFAST",
    )
    if not numbered:
        return ranges_df.select(*columns)
    with_metadata_df = ranges_df.select(
        *columns,
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_as"),
    )
    sort_keys = ["file_name", "file_block_start", "read_as"]
    return ranking.with_global_row_number(with_metadata_df, sort_keys).select(
        "pos", *columns
    )
