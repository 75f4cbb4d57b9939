"""Test column expressions against Python's ipaddress, decimal and datetime modules."""

import ipaddress
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from spendmap.functions import feed, ipv4, money, times
from spendmap.operators import blocks
from tests.support import create_single_column_df, dotted, evaluate_expression

ip_addresses = st.integers(0, 2**32 - 1)
batches = settings(max_examples=5, deadline=None, database=None)


@batches
@given(st.lists(ip_addresses, min_size=50))
def test_ip_conversion_round_trips(spark, ip_nums):
    ips = [dotted(ip_num) for ip_num in ip_nums]
    assert evaluate_expression(spark, ipv4.ip_to_long("value"), ips) == ip_nums
    assert (
        evaluate_expression(spark, ipv4.long_to_ip("value"), ip_nums, "value bigint")
        == ips
    )


def test_ip_to_long_parses_padded_octets_and_rejects_out_of_range(spark):
    octets = [f"{value:0{width}d}" for width in (1, 2, 3) for value in range(10**width)]
    actual = evaluate_expression(
        spark, ipv4.ip_to_long("value"), [f"0.0.0.{octet}" for octet in octets]
    )
    assert actual == [int(octet) if int(octet) < 256 else None for octet in octets]


def test_ip_to_long_returns_null_for_malformed_ips(spark):
    ips = [
        None,
        "",
        "1.2",
        "1.2.3.4.5",
        "::1",
        "1.2.3.4 ",
        "1.2.3.4\n",
        "1.2.3.-4",
        "1.2.3.0004",
    ]
    assert set(evaluate_expression(spark, ipv4.ip_to_long("value"), ips)) == {None}


@batches
@given(st.lists(st.tuples(ip_addresses, st.integers(0, 32)), min_size=50))
def test_cidr_bounds_match_standard_library(spark, ip_prefix_pairs):
    cidrs = [f"{dotted(ip_num)}/{prefix_len}" for ip_num, prefix_len in ip_prefix_pairs]
    for row in blocks.with_cidr_bounds(
        create_single_column_df(spark, cidrs, "network string")
    ).collect():
        block = ipaddress.ip_network(row.network, strict=False)
        low, high = block[0], block[-1]
        host_bounds = (int(low) + 1, int(high) - 1) if block.prefixlen <= 30 else (0, 0)
        assert row[1:] == (str(low), str(high), int(low), int(high), *host_bounds)


def test_cidr_bounds_are_empty_for_invalid_input_and_null_for_null_input(spark):
    cidrs = ["network", "1.0.0.0", "1.0.0.0/33", "300.0.0.0/8", "1.0.0.0/0024", None]
    rows = blocks.with_cidr_bounds(
        create_single_column_df(spark, cidrs, "network string")
    ).collect()
    assert [row[1:] for row in rows] == [("", "", None, None, None, None)] * 5 + [
        (None,) * 6
    ]


def test_to_cents_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    prices = [0.125, -0.125, 1.005, 2.675, 0.0, 999_999_999_999.99, 1e12 + 0.25, 9e15]
    prices += [
        rng.randrange(-(10**e), 10**e) / d
        for e in range(1, 15)
        for d in (100, 1000) * 20
    ]
    expected = [
        int((Decimal(repr(price)) * 100).quantize(0, ROUND_HALF_UP)) for price in prices
    ]
    assert (
        evaluate_expression(spark, money.to_cents("value"), prices, "value double")
        == expected
    )


def test_sum_spend_skips_unrepresentable_prices(spark):
    invalid = [None, math.nan, math.inf, -math.inf, 1e16]
    assert evaluate_expression(
        spark, money.sum_spend("value"), invalid, "value double"
    ) == [None]
    assert evaluate_expression(
        spark, money.sum_spend("value"), [*invalid, 0.1, 0.2], "value double"
    ) == [0.3]


def test_sum_spend_supports_totals_beyond_bigint_range(spark):
    assert evaluate_expression(
        spark, money.sum_spend("value"), [9e15] * 1000, "value double"
    ) == [9e18]


def test_parse_price_accepts_only_plain_finite_numbers(spark):
    valid = {"5": 5.0, " -5.25 ": -5.25, "+.5": 0.5, "5.": 5.0, "1.5E2": 150.0}
    invalid = ["", "NaN", "inf", "$5.00", "5d", "0x1p3", "1e999", "1.2.3", "\t5", None]
    actual = evaluate_expression(spark, money.parse_price("value"), [*valid, *invalid])
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_format_price_uses_two_decimal_places(spark):
    prices = [0.125, -0.125, 1.005, 1234567.0, 1e20, -0.0, math.nan, math.inf, None]
    expected = [
        "0.13",
        "-0.13",
        "1.01",
        "1234567.00",
        f"{10**20}.00",
        "0.00",
        None,
        None,
        None,
    ]
    assert (
        evaluate_expression(spark, money.format_price("value"), prices, "value double")
        == expected
    )


def test_timestamps_round_trip_across_dst_transitions(spark):
    timestamps = ["2017-03-12 02:30:00", "2017-11-05 01:30:00", "1969-12-31 23:59:59"]
    timestamps += ["0001-01-02 00:00:00", "9999-12-31 23:59:59"]
    parsed = times.parse_timestamp_ntz("value")
    for epoch_seconds in (
        times.parse_epoch_seconds("value"),
        times.to_epoch_seconds(parsed),
    ):
        actual = evaluate_expression(
            spark, times.from_epoch_seconds(epoch_seconds), timestamps
        )
        assert actual == [datetime.fromisoformat(timestamp) for timestamp in timestamps]


def test_invalid_or_malformed_timestamps_and_dates_parse_to_null(spark):
    invalid = [
        "2017-09-31 00:00:00",
        "2017-10-01 24:00:00",
        "2017-10-01T10:00:00",
        "2017-10-01",
        "",
    ]
    invalid += [
        "2017-10-01 10:00:00 ",
        "2017-10-01 10:00:60",
        "0000-01-01 00:00:00",
        None,
    ]
    assert set(
        evaluate_expression(spark, times.parse_timestamp_ntz("value"), invalid)
    ) == {None}
    assert set(
        evaluate_expression(spark, times.parse_epoch_seconds("value"), invalid)
    ) == {None}
    days = ["2016-02-29", "2017-02-29", "2017-1-1"]
    assert evaluate_expression(spark, times.parse_date("value"), days) == [
        date(2016, 2, 29),
        None,
        None,
    ]


def test_extract_event_date_returns_first_date_pattern_match(spark):
    lines = [
        "pen 2018-01-01,1,2017-10-02 10:00:00",
        "x12017-13-451",
        "2017-1-01",
        "２017-10-02",
        "",
    ]
    actual = evaluate_expression(spark, feed.extract_event_date("value"), lines)
    assert actual == ["2018-01-01", "2017-13-45", None, None, None]
