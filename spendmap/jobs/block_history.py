"""Persisted history of each CIDR block's geo ID over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.operators.releases import (
    update_validity_periods,
    list_release_dates,
    get_release,
)
from spendmap.session import materialize
from spendmap.sources.ledger import TransactionalStore

_HISTORY_SCHEMA = "network string, valid_from date, valid_to date, geo_id bigint"


class BlockHistory:
    """An SCD Type 2 table. Each merge appends closed periods and rewrites only the open ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ledger = TransactionalStore(spark, folder)

    def merge(self, release: DataFrame, release_date: date) -> None:
        """Merge a full block snapshot effective from ``release_date``; no-op if already merged."""
        version = int(f"{release_date:%Y%m%d}")
        if self._ledger.has(version):
            return
        if (self._ledger.last_step() or 0) > version:
            raise ValueError(
                f"The release of {release_date} is older than the last one merged."
            )
        periods = materialize(
            update_validity_periods(
                self._ledger.snapshot(_HISTORY_SCHEMA), release, release_date
            )
        )
        is_open = F.col("valid_to").isNull()
        self._ledger.commit(
            version, log=periods.filter(~is_open), snapshot=periods.filter(is_open)
        )

    def catch_up(self, releases: DataFrame) -> None:
        """Merge all pending releases, oldest first."""
        for release_date in list_release_dates(releases):
            self.merge(get_release(releases, release_date), release_date)

    def read(self) -> DataFrame:
        """Return all validity periods. ``valid_to`` is exclusive, and null for open periods."""
        version = self._ledger.last_step()
        return self._ledger.log(_HISTORY_SCHEMA, version).union(
            self._ledger.snapshot(_HISTORY_SCHEMA, version)
        )
