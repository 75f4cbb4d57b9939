"""Test the range join and the reports built on it against a linear scan of all blocks."""

import ipaddress
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from spendmap import sql_functions
from spendmap.operators import (
    address_space,
    block_audit,
    blocks,
    geolocation,
    releases,
    reports,
)
from spendmap.operators.block_index import LEVELS, BlockIndex
from spendmap.operators.joins import BROADCAST_LIMIT_SETTING
from spendmap.session import create_local_df, using_settings
from spendmap.sources.files import unique_name
from spendmap.streaming.feeds import read_text_stream
from tests.support import (
    to_multiset,
    create_single_column_df,
    create_countries_df,
    dotted,
    create_networks_df,
    get_physical_plan,
    purchase,
    create_purchases_df,
)


@pytest.fixture(scope="module")
def tangled_blocks():
    """Nested, duplicate and conflicting CIDR blocks (/4 to /32) clustered around a few addresses."""
    rng = random.Random(3)
    base_addresses = [0, 0x0A010203, 0x7FFFFFFF, 0xC0000200, 0xFFFFFFFF]
    return [
        (
            f"{dotted(rng.choice(base_addresses) ^ rng.getrandbits(34 - prefix_len))}/{prefix_len}",
            rng.randint(1, 4),
        )
        for prefix_len in [*range(4, 33)] * 8
    ]


@pytest.fixture(scope="module")
def edge_addresses(tangled_blocks):
    bounds = {bound for low, high, _ in spans(tangled_blocks) for bound in (low, high)}
    return sorted(
        {(bound + offset) % 2**32 for bound in bounds for offset in range(-2, 3)}
    )


def spans(cidr_blocks):
    parsed = [
        (ipaddress.ip_network(cidr, strict=False), label) for cidr, label in cidr_blocks
    ]
    return [(int(block[0]), int(block[-1]), label) for block, label in parsed]


def lookup_by_linear_scan(ranges, address, margin=0, default=0):
    matches = [
        (high - low, label)
        for low, high, label in ranges
        if low + margin <= address <= high - margin
    ]
    return min(matches, default=(0, default))[1]


def create_client_ips_df(spark, ip_nums):
    return create_single_column_df(
        spark, [dotted(ip_num) for ip_num in ip_nums], "client_ip string"
    )


def test_geo_id_lookup_includes_block_bounds_and_defaults_to_zero(spark):
    locator = geolocation.build_geo_id_locator(
        create_networks_df(spark, [("1.0.0.0/24", 2077456)])
    )
    expected = [
        ("1.0.0.5", 2077456),
        ("1.0.0.0", 2077456),
        ("1.0.0.255", 2077456),
        ("0.0.0.0", 0),
    ]
    expected += [("1.0.1.0", 0), ("junk", 0), (None, 0)]
    ips_df = create_single_column_df(
        spark, [address for address, _ in expected], "client_ip string"
    )
    assert to_multiset(locator.locate(ips_df)) == to_multiset(expected)


def test_geo_id_lookup_uses_longest_prefix_match(
    spark, either_join, tangled_blocks, edge_addresses
):
    networks_df = create_networks_df(spark, tangled_blocks)
    ranges = spans(tangled_blocks)
    addresses = edge_addresses + [0x0A010203] * 1000
    expected = to_multiset(
        (dotted(address), lookup_by_linear_scan(ranges, address))
        for address in addresses
    )
    block_locator = geolocation.build_geo_id_locator(networks_df)
    range_locator = address_space.build_range_locator(blocks.ip_ranges(networks_df))
    assert block_locator.index.cells.is_small == (either_join == "broadcast")
    assert (
        to_multiset(block_locator.locate(create_client_ips_df(spark, addresses)))
        == expected
    )
    assert (
        to_multiset(range_locator.locate(create_client_ips_df(spark, addresses)))
        == expected
    )


def test_country_lookup_falls_back_to_enclosing_block_at_bounds(
    spark, either_join, tangled_blocks, edge_addresses
):
    country_blocks = [
        (cidr, f"land {label}") for cidr, label in [*tangled_blocks, ("0.0.0.0/0", 9)]
    ]
    blocks_df = create_local_df(spark, country_blocks, "network string, country string")
    locator = geolocation.build_country_locator(blocks_df)
    ranges = spans(country_blocks)
    expected = [
        (dotted(address), lookup_by_linear_scan(ranges, address, 1, ""))
        for address in edge_addresses
    ]
    assert to_multiset(
        locator.locate(create_client_ips_df(spark, edge_addresses))
    ) == to_multiset(expected)


def test_geo_id_lookup_supports_streaming_input(spark, either_join, tmp_path):
    (tmp_path / "addresses.txt").write_text("1.0.0.5\njunk\n")
    locator = geolocation.build_geo_id_locator(
        create_networks_df(spark, [("1.0.0.0/24", 7)])
    )
    located_df = locator.locate(
        read_text_stream(spark, str(tmp_path)).toDF("client_ip")
    )
    writer = located_df.writeStream.format("memory").queryName(
        f"located_by_{either_join}"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert dict(spark.table(f"located_by_{either_join}").collect()) == {
        "1.0.0.5": 7,
        "junk": 0,
    }


def test_streaming_lookup_shuffles_only_levels_above_broadcast_limit(
    spark, tmp_path, capsys
):
    (tmp_path / "addresses.txt").write_text("1.0.7.5\n2.0.0.1\n3.0.0.1\n")
    networks_df = create_networks_df(
        spark, [("2.0.0.0/16", 2), *((f"1.0.{n}.0/24", 1) for n in range(200))]
    )
    with using_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        locator = geolocation.build_geo_id_locator(networks_df)
        located_df = locator.locate(
            read_text_stream(spark, str(tmp_path)).toDF("client_ip")
        )
    writer = located_df.writeStream.format("memory").queryName("located_by_level")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("Join") == 2 and plan.count("SortMergeJoin") == 1
    assert to_multiset(spark.table(query.name)) == to_multiset(
        [("1.0.7.5", 1), ("2.0.0.1", 2), ("3.0.0.1", 0)]
    )


def test_effective_release_resolves_for_batch_and_streaming_with_either_join(
    spark, either_join, tmp_path
):
    release_dates = [date(1970, 1, 1), date(2017, 10, 3)]
    expected = {
        "1969-12-31": None,
        "2017-10-02": release_dates[0],
        "2030-01-01": release_dates[1],
        "junk": None,
    }
    (tmp_path / "days.txt").write_text("".join(f"{day}\n" for day in expected))

    def with_release(lines_df):
        day = F.col("line").try_cast("date")
        return releases.with_effective_release(
            lines_df.toDF("line"), day, release_dates
        )

    assert dict(with_release(spark.read.text(str(tmp_path))).collect()) == expected
    writer = with_release(read_text_stream(spark, str(tmp_path))).writeStream.trigger(
        availableNow=True
    )
    writer.format("memory").queryName(
        f"dated_by_{either_join}"
    ).start().awaitTermination()
    assert dict(spark.table(f"dated_by_{either_join}").collect()) == expected


def test_range_locator_supports_non_cidr_ranges(spark):
    ranges = [(3, 3, 1), (4, 1000, 2), (1002, 2**31 + 5, 3)]
    ranges_df = create_local_df(
        spark, ranges, "low_num bigint, high_num bigint, geoname_id bigint"
    )
    addresses = [*range(1100), 2**31 + 5, 2**31 + 6]
    located_df = address_space.build_range_locator(ranges_df).locate(
        create_client_ips_df(spark, addresses)
    )
    assert to_multiset(located_df) == to_multiset(
        (dotted(address), lookup_by_linear_scan(ranges, address))
        for address in addresses
    )


def test_geo_id_lookup_uses_broadcast_hash_joins_without_shuffle(sample, capsys):
    located_df = (
        geolocation.build_geo_id_locator(sample.networks)
        .locate(sample.purchases)
        .select("geo_id")
    )
    located_df.collect()
    plan = get_physical_plan(located_df, capsys).partition("Initial Plan")[0]
    assert plan.count("+- BroadcastExchange") == 1
    assert "ReadSchema: struct<client_ip:string>" in plan
    for unwanted in ("NestedLoop", "Cartesian", "Python", "hashpartitioning"):
        assert unwanted not in plan


@pytest.mark.parametrize("hosts_only", [False, True])
def test_large_index_broadcasts_each_level_separately(
    spark, monkeypatch, capsys, tangled_blocks, edge_addresses, hosts_only
):
    monkeypatch.setattr("spendmap.operators.block_index.SHARED_BROADCAST_BYTES", 0)
    blocks_df = blocks.get_geolocated_blocks(create_networks_df(spark, tangled_blocks))
    index = BlockIndex.build(blocks_df, "geo_id", hosts_only)
    ranges = spans(tangled_blocks)
    result_df = index.attach(
        create_single_column_df(spark, edge_addresses, "ip_num bigint"),
        "ip_num",
        "geo_id",
    )
    assert to_multiset(result_df) == to_multiset(
        (n, lookup_by_linear_scan(ranges, n, int(hosts_only), None))
        for n in edge_addresses
    )
    plan = get_physical_plan(result_df, capsys).partition("Initial Plan")[0]
    assert plan.count("+- BroadcastExchange") == plan.count("Join") == len(LEVELS)
    assert "ReusedExchange" not in plan and "hashpartitioning" not in plan


def test_country_reports_by_id_and_by_name_apply_different_rules(spark):
    cidr_blocks = [
        ("1.0.0.0/24", 1),
        ("2.0.0.0/24", 2),
        ("3.0.0.0/31", 3),
        ("4.0.0.0/24", 99),
    ]
    networks_df = create_networks_df(spark, cidr_blocks)
    countries_df = create_countries_df(spark, {1: "Alba", 2: "Alba", 3: "Tiny"})
    prices = {
        "1.0.0.5": 1,
        "1.0.0.0": 2,
        "2.0.0.5": 4,
        "3.0.0.1": 8,
        "4.0.0.5": 16,
        "0.0.0.0": 32,
    }
    purchases_df = create_purchases_df(
        spark, [purchase(ip, price=float(p)) for ip, p in prices.items()]
    )
    geo_id_locator = geolocation.build_geo_id_locator(networks_df)
    country_locator = geolocation.build_country_locator(
        blocks.join_country_names(networks_df, countries_df)
    )

    spend_by_id_df = reports.top_countries(purchases_df, geo_id_locator, countries_df)
    assert to_multiset(spend_by_id_df) == to_multiset(
        [("Alba", 3.0), ("Alba", 4.0), ("Tiny", 8.0)]
    )
    assert reports.top_countries(
        purchases_df, geo_id_locator, countries_df, k=2
    ).collect() == [("Tiny", 8.0)]
    spend_by_name_df = reports.top_countries_by_name(purchases_df, country_locator)
    assert spend_by_name_df.collect() == [("", 58.0), ("Alba", 5.0)]


def test_ip_functions_are_callable_from_sql(spark):
    for _ in range(2):
        sql_functions.register_ip_functions(spark)
    row = spark.sql(
        "SELECT lowIp('10.1.2.3/8'), highIp('10.1.2.3/8'), lowIp('junk'), highIp(NULL), "
        "ipToNum('200.0.0.1'), ipToLong(highIp('0.0.0.0/0')), ipToNum('')"
    ).first()
    assert row == ("10.0.0.0", "10.255.255.255", "", None, 3355443201, 4294967295, None)


def test_sql_lookup_uses_equi_joins_and_reflects_updated_blocks(
    spark, either_join, capsys
):
    ips_df = create_single_column_df(
        spark, ["1.0.0.5", "1.0.0.200", "junk", None], "ip string"
    )
    for inner_id in (2, 3):
        cidr_blocks = [("1.0.0.0/8", 1), ("1.0.0.0/25", inner_id)]
        sql_functions.register_ip_to_geo(create_networks_df(spark, cidr_blocks))
        result_df = spark.sql("SELECT ip, ipToGeo(ip) FROM {rows}", rows=ips_df)
        assert dict(result_df.collect()) == {
            "1.0.0.5": inner_id,
            "1.0.0.200": 1,
            "junk": 0,
            None: 0,
        }
    assert not {"BroadcastNestedLoopJoin", "ArrowEvalPython"} & set(
        get_physical_plan(result_df, capsys).split()
    )


def test_flattened_ranges_are_maximal_and_preserve_lookups(
    spark, tangled_blocks, edge_addresses
):
    flattened = sorted(
        address_space.flatten_ranges(
            create_networks_df(spark, tangled_blocks)
        ).collect()
    )
    ranges = spans(tangled_blocks)
    assert all(
        lookup_by_linear_scan(flattened, address)
        == lookup_by_linear_scan(ranges, address)
        for address in edge_addresses
    )
    for previous, current in zip(flattened, flattened[1:], strict=False):
        assert previous.high_num < current.low_num
        assert (
            previous.high_num + 1 < current.low_num or previous.geo_id != current.geo_id
        )


def test_block_aggregation_is_minimal_and_idempotent(spark, tangled_blocks):
    networks_df = create_networks_df(spark, tangled_blocks)
    expected = to_multiset(
        (str(block), geo_id, block.num_addresses)
        for low, high, geo_id in address_space.flatten_ranges(networks_df).collect()
        for block in ipaddress.summarize_address_range(
            *map(ipaddress.IPv4Address, (low, high))
        )
    )
    assert to_multiset(address_space.aggregate_blocks(networks_df)) == expected
    aggregated_df = create_networks_df(spark, [row[:2] for row in expected])
    assert to_multiset(address_space.aggregate_blocks(aggregated_df)) == expected


def test_address_space_halves_merge_with_no_uncovered_ranges(spark):
    halves_df = create_networks_df(spark, [("0.0.0.0/1", 1), ("128.0.0.0/1", 1)])
    assert address_space.aggregate_blocks(halves_df).collect() == [
        ("0.0.0.0/0", 1, 2**32)
    ]
    assert address_space.find_uncovered_ranges(
        create_purchases_df(spark, [purchase()]), halves_df
    ).isEmpty()


def test_empty_networks_leave_entire_address_space_uncovered(spark):
    gaps_df = address_space.find_uncovered_ranges(
        create_purchases_df(spark, [purchase()]), create_networks_df(spark, [])
    )
    assert gaps_df.collect() == [(0, 2**32 - 1, 1, 1, 1.0)]


def test_strict_overlap_check_accepts_adjacent_and_rejects_nested_blocks(
    spark, either_join
):
    adjacent_blocks = [("1.0.0.0/25", 1), ("1.0.0.128/25", 2)]
    assert block_audit.find_overlaps(
        create_networks_df(spark, adjacent_blocks), strict=True
    ).isEmpty()
    with pytest.raises(
        block_audit.OverlappingBlocksError, match="1.0.0.0/25 overlaps 1.0.0.4/30"
    ):
        block_audit.find_overlaps(
            create_networks_df(spark, [*adjacent_blocks, ("1.0.0.5/30", 1)]),
            strict=True,
        )


def test_sql_lookup_shuffles_only_levels_above_broadcast_limit(spark, sample, capsys):
    single_ip_blocks = [(f"3.0.0.{host}/32", 3) for host in range(200)]
    networks_df = create_networks_df(
        spark, [("1.0.0.0/16", 1), ("2.0.0.0/20", 2), *single_ip_blocks]
    )
    broadcast_settings = {
        BROADCAST_LIMIT_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(spark, broadcast_settings):
        sql_functions.register_ip_to_geo(networks_df)
        plan = get_physical_plan(
            spark.sql("SELECT ipToGeo(client_ip) FROM {p}", p=sample.purchases), capsys
        )
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


def test_installed_functions_work_across_sessions_and_reflect_updated_blocks(
    spark, tmp_path
):
    other_session = spark.newSession()
    database = f"shop_{unique_name()}"
    for geo_id in (1, 2):
        sql_functions.install(
            create_networks_df(spark, [("1.0.0.0/24", geo_id)]), database, str(tmp_path)
        )
        calls = [
            "ipToGeo('1.0.0.255')",
            "ipToGeo('1.0.1.0')",
            "ipToLong('0.0.1.0')",
            "lowIp('x')",
        ]
        result_df = other_session.sql(
            "SELECT " + ", ".join(f"{database}.{call}" for call in calls)
        )
        assert result_df.collect() == [(geo_id, 0, 256, "")]
