"""Helpers for building small inputs and comparing results."""

import ipaddress
import math
from collections import Counter
from datetime import datetime, timedelta

import duckdb

from spendmap import schemas
from spendmap.session import create_local_df
from tests.awkward import TABLE_SCHEMAS

NOON = datetime(2017, 10, 2, 12)


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding doubles to 13 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.13g}")
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(value) if isinstance(value, tuple) else value


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def get_physical_plan(df, capsys):
    """Return a DataFrame's physical plan as text."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def purchase(client="1.0.0.5", product="pen", category="office", price=1.0, after=0):
    """Build a purchase row timestamped ``after`` seconds past ``NOON``."""
    timestamp = NOON + timedelta(seconds=after)
    return (
        product,
        price,
        f"{timestamp:%Y-%m-%d %H:%M:%S}",
        category,
        client,
        f"{timestamp:%Y-%m-%d}",
    )


def line(**fields):
    """Format ``purchase(**fields)`` as a CSV feed line."""
    return ",".join(map(str, purchase(**fields)[:5]))


def create_purchases_df(spark, rows):
    return create_local_df(spark, list(rows), schemas.PURCHASES)


def create_networks_df(spark, blocks):
    """Create a networks DataFrame from ``(network, geoname_id)`` pairs."""
    rows = [(network, geo_id, None, None, 0, 0) for network, geo_id in blocks]
    return create_local_df(spark, rows, schemas.NETWORKS)


def create_countries_df(spark, names_by_id):
    """Create a countries DataFrame from a mapping of geo IDs to names."""
    rows = [
        (geo_id, "en", "EU", "Europe", None, name)
        for geo_id, name in names_by_id.items()
    ]
    return create_local_df(spark, rows, schemas.COUNTRIES)


def create_single_column_df(spark, values, schema="line string"):
    return create_local_df(spark, [(value,) for value in values], schema)


def evaluate_expression(spark, expression, values, schema="value string"):
    """Evaluate an expression over column ``value`` and return the result for each input value."""
    return [
        row[0]
        for row in create_single_column_df(spark, values, schema)
        .select(expression)
        .collect()
    ]


def dotted(number):
    return str(ipaddress.IPv4Address(number))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash at a chosen point."""


def inject_crash(
    monkeypatch, target, method_name, when=lambda *args: True, after=False
):
    """Patch a method to crash on calls matching ``when``, either before or ``after`` it runs."""
    original = getattr(target, method_name)

    def crash_wrapper(self, *args, **kwargs):
        if not when(*args):
            return original(self, *args, **kwargs)
        if after:
            original(self, *args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target, method_name, crash_wrapper)
