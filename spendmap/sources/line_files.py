"""Read and write raw lines as SequenceFiles or plain text."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmap.operators.dimension_lines import BYTE_ORDER_MARK
from spendmap.session import create_empty_df
from spendmap.sources.files import FileEntry, Files

# Small files are coalesced by count rather than size, so use extra tasks to reduce skew.
BYTES_PER_TASK = 128 * 1024 * 1024
TASKS_PER_CORE = 4

_LINES_SCHEMA = "path string, line string"
_IDS_PER_PARTITION = 1 << 33
_MAPREDUCE = "org.apache.hadoop.mapreduce.lib"


class LineFormat(Protocol):
    """Interface for file formats that store a column of lines losslessly."""

    suffix: str

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write partition ``n`` of the ``line`` column as part file ``n`` in a new directory."""

    def scan(
        self, spark: SparkSession, paths: Sequence[str], total_bytes: int
    ) -> DataFrame:
        """Read ``path`` and ``line`` from files or globs whose combined size is ``total_bytes``."""


class TextFiles:
    """LF-delimited UTF-8 text files."""

    suffix = ".txt"

    def write(self, df: DataFrame, output_dir: str) -> None:
        df.select(_escape_leading_bom(is_first_in_partition())).write.text(
            output_dir, lineSep="\n"
        )

    def write_rolled(
        self, dated_df: DataFrame, output_dir: str, lines_per_file: int
    ) -> str:
        """Write ``dt=<day>`` partitions, rolling files at ``lines_per_file``; return their glob.

        A line starting with a byte-order mark (BOM) needs escaping if it is first in its file.
        Such lines are rare, so any that occur are prefixed with a space and deferred to a second
        pass.
        """

        def write_pass(df: DataFrame, pass_name: str) -> None:
            writer = df.write.option("maxRecordsPerFile", lines_per_file)
            writer.partitionBy("held", "dt").text(
                f"{output_dir}/{pass_name}", lineSep="\n"
            )

        spark = dated_df.sparkSession
        has_bom = F.col("line").startswith(BYTE_ORDER_MARK).eqNullSafe(True)
        line = F.concat_ws("", F.when(has_bom, " "), "line")
        write_pass(
            dated_df.select(has_bom.alias("held"), "dt", line).hint("rebalance", "dt"),
            "first",
        )
        if Files(spark, output_dir).exists(
            deferred_dir := f"{output_dir}/first/held=true"
        ):
            bom_df = spark.read.schema("value string, dt string").text(
                deferred_dir, lineSep="\n"
            )
            row_index = (
                F.row_number().over(Window.partitionBy("dt").orderBy("value")) - 1
            )
            bom_df = bom_df.select(
                "dt", F.substr("value", F.lit(2)).alias("line"), row_index.alias("n")
            )
            line = _escape_leading_bom(F.col("n") % lines_per_file == 0)
            write_pass(bom_df.select(F.lit(False).alias("held"), "dt", line), "second")
        return f"{output_dir}/*/held=false/dt=*/part-*"

    def scan(
        self, spark: SparkSession, paths: Sequence[str], total_bytes: int
    ) -> DataFrame:
        text_df = spark.read.text(list(paths), lineSep="\n")
        return text_df.select("_metadata.file_path", "value").toDF("path", "line")


class SequenceFiles:
    """Hadoop key-value files with the line as a ``Text`` value. Keys of any type are ignored.

    Spark has no DataFrame source for them, so this is the library's only use of RDDs.
    """

    suffix = ".seq"

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write lines using Spark's JVM ``saveAsSequenceFile``, with every key set to 0."""
        jvm = df.sparkSession._jvm
        spark_pkg = jvm.org.apache.spark
        class_tags = jvm.scala.reflect.ClassTag
        encoders = spark_pkg.sql.Encoders
        writables = spark_pkg.WritableFactory
        pairs_jdf = df.select(
            F.lit(0).cast("bigint"), F.coalesce("line", F.lit(""))
        )._jdf
        dataset = getattr(pairs_jdf, "as")(
            encoders.tuple(encoders.LONG(), encoders.STRING())
        )
        spark_pkg.rdd.RDD.rddToSequenceFileRDDFunctions(
            dataset.rdd(),
            class_tags.Long(),
            class_tags.AnyRef(),
            writables.longWritableFactory(),
            writables.stringWritableFactory(),
        ).saveAsSequenceFile(output_dir, jvm.scala.Option.empty())

    def scan(
        self, spark: SparkSession, paths: Sequence[str], total_bytes: int
    ) -> DataFrame:
        """Read lines through Spark's Java API to avoid serializing them to Python workers.

        As a JavaBean, ``Text`` exposes a ``bytes`` buffer whose first ``length`` bytes are valid.
        """
        load_class = spark._jvm.java.lang.Class.forName
        text_class = load_class("org.apache.hadoop.io.Text")
        pair_rdd = spark._jsc.newAPIHadoopFile(
            ",".join(paths),
            load_class(f"{_MAPREDUCE}.input.SequenceFileInputFormat"),
            load_class("org.apache.hadoop.io.Writable"),
            text_class,
            spark._jsc.hadoopConfiguration(),
        )
        values_df = DataFrame(
            spark._jsparkSession.createDataFrame(pair_rdd.values(), text_class), spark
        )
        lines_df = values_df.select(
            F.input_file_name().alias("path"),
            F.substring("bytes", 1, F.col("length")).cast("string").alias("line"),
        )
        min_partitions = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        return lines_df.coalesce(
            max(min_partitions, math.ceil(total_bytes / BYTES_PER_TASK))
        )


TEXT = TextFiles()
SEQUENCE = SequenceFiles()
FORMATS: dict[str, LineFormat] = {"sequence": SEQUENCE, "text": TEXT}


def read_pattern(
    spark: SparkSession,
    pattern: str,
    line_format: LineFormat = SEQUENCE,
    required: bool = False,
) -> DataFrame:
    """Read ``path`` and ``line`` from the files matching a glob, without opening any others."""
    total_bytes = Files(spark, pattern).estimate_size(pattern)
    if total_bytes is not None:
        return line_format.scan(spark, [pattern], total_bytes)
    if required:
        raise FileNotFoundError(f"No file matches {pattern}.")
    return create_empty_df(spark, _LINES_SCHEMA)


def read_files(
    spark: SparkSession, files: Sequence[FileEntry], line_format: LineFormat
) -> DataFrame:
    """Read ``path`` and ``line`` from the given files only."""
    if not files:
        return create_empty_df(spark, _LINES_SCHEMA)
    return line_format.scan(
        spark, [file.path for file in files], sum(file.size for file in files)
    )


def is_first_in_partition() -> Column:
    """Return a boolean column that is true for the first row of each partition."""
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0


def _escape_leading_bom(is_first_line: Column) -> Column:
    """Double a BOM at the start of a text file, because readers strip the first one."""
    line = F.col("line")
    extra_bom = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    return F.concat_ws("", extra_bom, line).alias("line")
