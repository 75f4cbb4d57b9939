"""Split the feed into valid, typed purchases and quarantined lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.functions import times
from spendmap.operators import records
from spendmap.sources.files import Files

_VALID_SCHEMA = (
    "line_no bigint, product string, price double, purchased_at timestamp_ntz, "
    "category string, client_ip string"
)
_QUARANTINE_SCHEMA = "line_no bigint, line string, status string"


@dataclass(frozen=True)
class ValidatedFeed:
    """Purchase and quarantine tables, written in one pass so each line is in exactly one."""

    spark: SparkSession
    folder: str

    def replace(self, lines: DataFrame) -> None:
        """Validate numbered feed lines and overwrite both tables with the results."""
        is_valid = F.col("status") == records.STATUS_OK
        validated_df = records.validate_lines(lines).withColumn(
            "purchased_at", times.parse_timestamp_ntz()
        )
        purchase_columns = ["product", "price", "purchased_at", "category", "client_ip"]
        routed_df = validated_df.select(
            "line_no",
            *[F.when(is_valid, F.col(name)).alias(name) for name in purchase_columns],
            *[
                F.when(~is_valid, F.col(name)).alias(name)
                for name in ("line", "status")
            ],
            F.when(is_valid, "purchases").otherwise("quarantine").alias("output"),
        )
        Files(self.spark, self.folder).require_only(self.folder, "output=")
        writer = routed_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.folder, mode="overwrite", partitionBy="output")

    def purchases(self) -> DataFrame:
        """Return the valid lines as typed purchase records."""
        return self._read("purchases", _VALID_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the raw invalid lines, each with its first validation error as ``status``."""
        return self._read("quarantine", _QUARANTINE_SCHEMA)

    def statuses(self) -> DataFrame:
        """Return ``line_no`` and ``status`` for all lines across both tables."""
        valid_df = self.purchases().select(
            "line_no", F.lit(records.STATUS_OK).alias("status")
        )
        return valid_df.union(self.quarantined().select("line_no", "status"))

    def _read(self, output: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, output string").parquet(self.folder)
        return df.filter(F.col("output") == output).drop("output")
