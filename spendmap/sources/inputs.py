"""Parquet input tables for the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendmap import schemas


@dataclass(frozen=True)
class Inputs:
    """Typed access to ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def purchases(self) -> DataFrame:
        """Typed purchase records. There is no ID, and duplicates count as separate purchases."""
        return self._read("purchases", schemas.PURCHASES)

    @property
    def purchase_lines(self) -> DataFrame:
        """The archived raw feed, with line numbers and arrival times."""
        return self._read("purchase_lines", schemas.FEED)

    @property
    def landed_lines(self) -> DataFrame:
        """Raw lines stored by a collector, each with its partition date."""
        return self._read("landed_lines", schemas.LANDED_LINES)

    @property
    def networks(self) -> DataFrame:
        """The loaded IP address blocks, which may be duplicated, nested or malformed."""
        return self._read("networks", schemas.NETWORKS)

    @property
    def network_lines(self) -> DataFrame:
        """The numbered lines of a raw block file."""
        return self._read("network_lines", schemas.NUMBERED_LINES)

    @property
    def network_releases(self) -> DataFrame:
        """Dated releases of the IP address blocks, each a full snapshot."""
        return self._read("network_releases", schemas.NETWORK_RELEASES)

    @property
    def countries(self) -> DataFrame:
        """The loaded locations, one row per ID."""
        return self._read("countries", schemas.COUNTRIES)

    @property
    def country_lines(self) -> DataFrame:
        """The numbered lines of a raw location file."""
        return self._read("country_lines", schemas.NUMBERED_LINES)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
