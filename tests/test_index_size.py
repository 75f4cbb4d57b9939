"""Test that index size is bounded by the block count and job results match the reference SQL."""

from datetime import date

import pytest

from spendmap.operators.block_index import BlockIndex
from spendmap.plans import all_jobs
from spendmap.plans.sql import build_job_sql
from tests import awkward
from tests.support import to_multiset, dotted, connect_duckdb, purchase

JOBS = [
    "range_join_country",
    "geo_lookup_coverage",
    "aggregate_cidr_blocks",
    "flatten_ip_ranges",
    "uncovered_address_ranges",
    "spend_by_country",
    "top_countries_by_name",
    "restate_spend_for_release",
    "proxy_satellite_spend",
    "top_networks_by_country",
]

BLOCKS = 2048
MAX_CELLS = 4096


@pytest.fixture(scope="module")
def half_blocks_dir(spark, tmp_path_factory):
    """Synthetic tables with the lower /25 of many /24 blocks and client IPs at their boundaries."""
    block_starts = [(1 << 24) + 256 * n for n in range(BLOCKS)]
    networks = [
        (f"{dotted(start)}/25", n % 7 if n % 64 else None, None, None, n % 2, n % 3 % 2)
        for n, start in enumerate(block_starts)
    ]
    client_ips = [
        start + host
        for start in block_starts[::5]
        for host in (0, 1, 15, 16, 126, 127, 128)
    ]
    tables = {
        "networks": networks,
        "network_releases": [(date(2017, 10, 3), *row) for row in networks[100:]],
        "countries": [(n, "en", "EU", "Europe", None, f"Land {n}") for n in range(6)],
        "purchases": [
            purchase(dotted(ip_num), price=ip_num % 97 + 0.5) for ip_num in client_ips
        ],
    }
    return awkward.write_tables(tmp_path_factory.mktemp("half_blocks"), tables)


@pytest.fixture
def probed_rows(monkeypatch):
    """Record the index row count for each BlockIndex.attach call in the test."""
    original_attach = BlockIndex.attach
    row_counts = []

    def spy_attach(index, *args, **kwargs):
        row_counts.append(index.cells.rows.count())
        return original_attach(index, *args, **kwargs)

    monkeypatch.setattr(BlockIndex, "attach", spy_attach)
    return row_counts


@pytest.mark.parametrize("job", JOBS)
def test_index_size_is_bounded_by_block_count(spark, half_blocks_dir, probed_rows, job):
    result_df = all_jobs()[job](spark, half_blocks_dir)
    assert to_multiset(result_df) == to_multiset(
        connect_duckdb(half_blocks_dir).execute(build_job_sql(job)).fetchall()
    )
    assert max(probed_rows) <= BLOCKS + MAX_CELLS


def test_coverage_job_indexes_geolocated_blocks_only_once(
    spark, half_blocks_dir, probed_rows
):
    rows = all_jobs()["geo_lookup_coverage"](spark, half_blocks_dir).collect()
    assert {row.outcome for row in rows} == {
        "named",
        "no_block",
        "no_geo_id",
        "unknown_location",
    }
    assert sum(probed_rows) == BLOCKS
