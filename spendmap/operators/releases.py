"""Diffs, as-of lookups and history tracking for dated releases of the block list."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4
from spendmap.operators import blocks
from spendmap.operators.block_index import BlockIndex
from spendmap.operators.geolocation import UNKNOWN_GEO_ID
from spendmap.operators.joins import Dimension, fits_broadcast
from spendmap.schemas import FLAG_FIELDS, GEO_ID_FIELDS
from spendmap.session import create_local_df


def list_release_dates(releases: DataFrame) -> list[date]:
    """Return all release dates in ascending order. There is at most one per calendar day."""
    return sorted(
        row[0] for row in releases.select("release_date").distinct().collect()
    )


def get_latest_release(releases: DataFrame) -> DataFrame:
    """Return the latest release as a block table."""
    latest_date = releases.agg(F.max("release_date")).collect()[0][0]
    return get_release(releases, latest_date)


def get_release(releases: DataFrame, release_date: date | None) -> DataFrame:
    """Return the release for ``release_date`` as a block table."""
    return releases.filter(F.col("release_date") == F.lit(release_date)).drop(
        "release_date"
    )


def with_effective_release(
    df: DataFrame, as_of_date: Column, dates: Sequence[date]
) -> DataFrame:
    """Add ``release_date``, the latest of the ascending ``dates`` on or before ``as_of_date``.

    The as-of join runs as a hash lookup in a calendar table with one row per day between releases.
    """
    if not dates:
        return df.withColumn("release_date", F.lit(None).cast("date"))
    periods = [(start, (end - start).days) for start, end in pairwise(dates)] + [
        (dates[-1], 1)
    ]
    period_end = F.date_add("release_date", F.col("days") - 1)
    calendar = create_local_df(
        df.sparkSession, periods, "release_date date, days int"
    ).select(
        F.explode(F.sequence("release_date", period_end)).alias("_day"), "release_date"
    )
    latest_date = F.lit(dates[-1])
    keyed = df.withColumn(
        "_day", F.when(as_of_date > latest_date, latest_date).otherwise(as_of_date)
    )
    return (
        Dimension(calendar, ["_day"], fits_broadcast(calendar))
        .attach(keyed)
        .drop("_day")
    )


class ReleaseLocator:
    """Point-in-time geo id lookup, where each release is effective from its date until the next.

    All releases share one index, with each offset into its own copy of the address space.
    """

    def __init__(
        self, releases: DataFrame, dates: Sequence[date] | None = None
    ) -> None:
        self.dates = list_release_dates(releases) if dates is None else list(dates)
        geolocated_blocks = blocks.get_geolocated_blocks(
            releases.filter(F.col("release_date").isin(self.dates))
        )
        offset_blocks = geolocated_blocks.withColumn(
            "low_num", _offset_address_by_release(F.col("low_num"))
        )
        self._index = BlockIndex.build(offset_blocks, "geo_id")

    def locate(self, df: DataFrame, as_of_date: Column) -> DataFrame:
        """Add the ``release_date`` effective on ``as_of_date`` and that release's ``geo_id``."""
        with_release = with_effective_release(df, as_of_date, self.dates)
        lookup_key = _offset_address_by_release(ipv4.ip_to_long("client_ip"))
        return self._index.attach(with_release, lookup_key, "geo_id").fillna(
            UNKNOWN_GEO_ID, ["geo_id"]
        )


def _offset_address_by_release(ip_num: Column) -> Column:
    return F.unix_date("release_date").cast("bigint") * ipv4.ADDRESS_COUNT + ip_num


def diff_releases(releases: DataFrame) -> DataFrame:
    """Return the networks ``added``, ``removed`` or ``changed`` between consecutive releases.

    Each row is used in two comparisons, once as the later side and once as the earlier side.
    Grouping both sides together compares a network's row sets without a self-join or collect_list.
    """
    side_rows = [
        (release_date, later, release_date == later)
        for earlier, later in pairwise(list_release_dates(releases))
        for release_date in (earlier, later)
    ]
    sides = create_local_df(
        releases.sparkSession,
        side_rows,
        "release_date date, compared date, is_later boolean",
    )
    row_versions = (
        releases.join(
            sides.hint("broadcast" if fits_broadcast(sides) else "merge"),
            "release_date",
        )
        .groupBy("compared", "network", *GEO_ID_FIELDS, *FLAG_FIELDS)
        .agg(
            F.bool_or(~F.col("is_later")).alias("before"),
            F.bool_or("is_later").alias("after"),
        )
    )
    in_earlier = F.col("before")
    in_later = F.col("after")
    change_type = (
        F.when(~F.bool_or(in_earlier), "added")
        .when(~F.bool_or(in_later), "removed")
        .when(F.bool_or(in_earlier != in_later), "changed")
    )
    return (
        row_versions.groupBy(F.col("compared").alias("release_date"), "network")
        .agg(
            change_type.alias("change"),
            F.min(F.when(in_earlier, blocks.coalesce_geo_id())).alias("old_geo_id"),
            F.min(F.when(in_later, blocks.coalesce_geo_id())).alias("new_geo_id"),
        )
        .filter(F.col("change").isNotNull())
    )


def update_validity_periods(
    open_periods: DataFrame, release: DataFrame, release_date: date
) -> DataFrame:
    """Apply a release to the open periods of a block history (SCD Type 2) as of ``release_date``.

    A period is closed with a ``valid_to`` if its network was removed or its geo id changed. New
    and changed networks open a new period, and all other periods stay open.
    """
    incoming = release.groupBy("network").agg(
        F.min(blocks.coalesce_geo_id()).alias("new_id"), F.count("*").alias("listings")
    )
    was_open = F.col("valid_from").isNotNull()
    in_release = F.col("listings").isNotNull()
    is_unchanged = was_open & in_release & F.col("geo_id").eqNullSafe(F.col("new_id"))

    def build_period(start: Column, end: Column, geo_id_col: str) -> Column:
        return F.struct(
            start.alias("valid_from"),
            end.alias("valid_to"),
            F.col(geo_id_col).alias("geo_id"),
        )

    existing_period = F.when(
        was_open,
        build_period(
            F.col("valid_from"), F.when(~is_unchanged, F.lit(release_date)), "geo_id"
        ),
    )
    new_period = F.when(
        in_release & ~is_unchanged,
        build_period(F.lit(release_date), F.lit(None).cast("date"), "new_id"),
    )
    return (
        open_periods.join(incoming, "network", "full")
        .select(
            "network", F.explode(F.array(existing_period, new_period)).alias("period")
        )
        .filter(F.col("period").isNotNull())
        .select("network", "period.*")
    )
