"""Test that jobs join a large block index level by level and still match the reference SQL."""

import pytest

from spendmap.operators import block_index
from spendmap.operators.block_index import BlockIndex
from spendmap.plans import all_jobs
from spendmap.plans.sql import build_job_sql
from tests.support import to_multiset, connect_duckdb

JOBS = [
    "compare_country_rules",
    "range_join_country",
    "geo_lookup_coverage",
    "aggregate_cidr_blocks",
    "uncovered_address_ranges",
    "top_countries_by_name",
    "restate_spend_for_release",
    "top_networks_by_country",
    "flatten_ip_ranges",
    "spend_by_country",
    "proxy_satellite_spend",
]


@pytest.mark.parametrize("job", JOBS)
def test_lookup_joins_each_index_cell_once(spark, awkward_dir, monkeypatch, job):
    original_attach = BlockIndex.attach
    original_levels = BlockIndex.levels
    indexed_counts = []
    joined_counts = []

    def spy_attach(index, *args, **kwargs):
        indexed_counts.append(index.cells.rows.count())
        return original_attach(index, *args, **kwargs)

    def spy_levels(index):
        joined_counts.extend(
            cells_df.count() for _, cells_df, hint in original_levels(index) if hint
        )
        return original_levels(index)

    monkeypatch.setattr(block_index, "SHARED_BROADCAST_BYTES", 0)
    monkeypatch.setattr(BlockIndex, "attach", spy_attach)
    monkeypatch.setattr(BlockIndex, "levels", spy_levels)
    result_df = all_jobs()[job](spark, awkward_dir)
    assert to_multiset(result_df) == to_multiset(
        connect_duckdb(awkward_dir).execute(build_job_sql(job)).fetchall()
    )
    assert sum(joined_counts) == sum(indexed_counts) > 0
