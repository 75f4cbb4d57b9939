"""Test sharding against a best-fit-decreasing reference that packs one group at a time."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendmap.llm import sharding
from spendmap.llm.__main__ import main
from spendmap.llm.balanced_tree import BalancedTree
from tests.llm.support import (
    create_df,
    sort_rows,
    many_examples,
    generate_text,
    with_clashing_columns,
)

SIZES = st.lists(st.integers(1, 25), max_size=60)


def compute_expected_shard_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]:
            loads[max(candidates, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return dict(enumerate(loads))


def get_shard_loads(manifest):
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


@many_examples
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 50)), max_size=200))
def test_tree_matches_sorted_list_behavior(operations):
    tree, keys = BalancedTree(), []
    for n, (is_insert, value) in enumerate(operations):
        if is_insert:
            tree.add((value, n))
            keys.append((value, n))
        else:
            expected = min((key for key in keys if key[0] >= value), default=None)
            assert tree.pop_at_least((value,)) == expected
            keys = [key for key in keys if key != expected]


def test_tree_stays_balanced():
    tree = BalancedTree()
    for n in range(4000):
        tree.add((n,))
    for _ in range(3000):
        tree.pop_at_least((500,))
    assert tree.height <= 1.45 * math.log2(1002)


@many_examples
@given(SIZES, st.integers(1, 60), st.integers(1, 8))
def test_best_fit_ranges_match_per_group_packing(sizes, capacity, num_shards):
    histogram = sorted(Counter(sizes).items(), reverse=True)
    loads = Counter()
    for shard_range in sharding.best_fit_ranges(histogram, capacity):
        loads[shard_range.shard] += shard_range.group_size * (
            shard_range.end - shard_range.first
        )
    assert loads == compute_expected_shard_loads(sizes, capacity)
    assert (
        len(
            compute_expected_shard_loads(
                sizes, sharding.find_min_capacity(histogram, num_shards)
            )
        )
        <= num_shards
    )


@pytest.mark.usefixtures("either_join")
def test_assigns_and_writes_edge_case_rows_and_skewed_group(spark, tmp_path):
    rows = [(n, generate_text(n % 150, n % 150 % 40)) for n in range(200)]
    rows += [(n, "the same") for n in range(200, 400)] + [
        (400, None),
        (401, generate_text(0, 50_000)),
    ]
    rows += [(None, "no id"), rows[5], rows[5]]
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[text or ""] += len((text or "").encode()) + 8

    documents = with_clashing_columns(create_df(spark, rows), "size", "slot", "shard")
    manifest = sharding.assign_shards(documents, capacity=3000)
    assert get_shard_loads(manifest.collect()) == compute_expected_shard_loads(
        group_sizes.values(), 3000
    )

    sharding.write_shards(documents, manifest, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_rows(row[:2] for row in written_rows) == sort_rows(rows)
    assert len({(row.text or "", row.shard) for row in written_rows}) == len(
        group_sizes
    )


def test_sample_data_is_balanced_across_all_shards(spark, sample_dir, tmp_path):
    main(["shard_manifest", sample_dir, str(tmp_path / "manifest")])
    loads = get_shard_loads(spark.read.parquet(str(tmp_path / "manifest")).collect())
    assert sorted(loads) == list(range(24))
    assert max(loads.values()) < 1.01 * min(loads.values())


def test_assign_shards_handles_empty_input_and_requires_capacity_or_shard_count(spark):
    assert sharding.assign_shards(create_df(spark, []), shards=3).collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(create_df(spark, []))
