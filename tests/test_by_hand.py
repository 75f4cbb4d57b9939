"""Test the built-in jobs on small synthetic boundary cases against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from spendmap.plans import all_jobs
from tests import awkward
from tests.support import NOON, to_multiset, line, purchase

HOUR, DAY = 3600, 86_400
TODAY = "2017-10-02"
OCTOBER = {day: date(2017, 10, day) for day in range(1, 6)}

NETWORKS = [
    ("1.0.0.0/16", 1, None, None, 0, 1),
    ("1.0.0.0/24", 2, None, None, 0, 1),
    ("1.0.0.7/24", 3, None, None, 1, 0),
    ("2.0.0.0/31", None, 3, 1, 0, 0),
    ("3.0.0.0/8", None, None, None, 0, None),
    ("4.0.0.0/8", 99, None, None, 0, 0),
]
COUNTRIES = [
    (1, "en", "EU", "Europe", "AL", "Alba"),
    (2, "en", "EU", "Europe", "BO", "Bora"),
    (3, "en", "AS", "Asia", None, None),
]
# Covers the last IP of the /24 (ID 2), the next IP (ID 1), registered ID 3 and an unmatched IP.
GEOLOCATED_PURCHASES = [
    purchase("1.0.0.255", price=1.005),
    purchase("1.0.1.0", price=2.0),
    purchase("001.0.1.0", price=None, category="toys"),
    purchase("2.0.0.1", price=None),
    purchase("9.9.9.9", price=4.0, category=None),
]


def release(day, network, geo_id, proxy=0):
    return OCTOBER[day], network, geo_id, None, None, proxy, 0


RELEASES = [
    *(
        release(2, "1.0.0.0/24", 5),
        release(2, "2.0.0.0/8", 6),
        release(2, "same", None),
    ),
    *(
        release(3, "1.0.0.0/24", 5),
        release(3, "1.0.0.0/24", 5, 1),
        release(3, "9.0.0.0/8", 7),
    ),
    *(release(3, "same", None), release(3, "same", None)),
]
BLOCK_LINES = list(
    enumerate(["h,h,h,h,h,h", " a,,3,4,5,6,, \t", "h,h,h,h,h,h", "b,2,3,4,5,"], 5)
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, purchases=GEOLOCATED_PURCHASES, **tables):
        input_tables = {
            "purchases": purchases,
            "networks": NETWORKS,
            "countries": COUNTRIES,
        } | tables
        return to_multiset(
            all_jobs()[job_name](spark, awkward.write_tables(tmp_path, input_tables))
        )

    return run_job


def test_rollup_distinguishes_unmatched_rows_from_grand_total(run):
    assert run("geo_spend_rollup") == to_multiset(
        [
            ("country", "Europe", 1, "Alba", 2, 2.0),
            ("country", "Europe", 2, "Bora", 1, 1.01),
            ("country", "Asia", 3, None, 1, None),
            ("country", None, 0, None, 1, 4.0),
            ("continent", "Europe", None, None, 3, 3.01),
            ("continent", "Asia", None, None, 1, None),
            ("continent", None, None, None, 1, 4.0),
            ("total", None, None, None, 5, 7.01),
        ]
    )


def test_top_products_are_limited_to_ten_per_country(run):
    rows = [purchase(None, name) for name in "abcdefghijkk"] + [
        purchase(None, None)
    ] * 3
    expected = [
        (0, "office", name, 1 + (name == "k"), rank)
        for rank, name in enumerate("kabcdefghi", 1)
    ]
    assert run("top_products_by_country", rows) == to_multiset(expected)


def test_category_mix_excludes_null_categories(run):
    assert run("category_mix_by_country") == to_multiset(
        [
            (1, "office", 1, 0.5, 2 / 3),
            (1, "toys", 1, 0.5, 2.0),
            (2, "office", 1, 1.0, 4 / 3),
            (3, "office", 1, 1.0, 4 / 3),
        ]
    )


def test_top_networks_count_distinct_ips_by_numeric_value(run):
    assert run("top_networks_by_country") == to_multiset(
        [
            (1, "1.0.0.0/16", 2, 1, 2.0, 1),
            (2, "1.0.0.0/24", 1, 1, 1.01, 1),
            (3, "2.0.0.0/31", 1, 1, None, 1),
        ]
    )


def test_any_proxy_flag_on_longest_prefix_match_overrides_satellite(run):
    totals = [
        ("proxy", 1, 1.01),
        ("satellite", 2, 2.0),
        ("plain", 1, None),
        ("unmatched", 1, 4.0),
    ]
    assert run("proxy_satellite_spend") == to_multiset(
        (TODAY, *total) for total in totals
    )


def test_geo_lookup_coverage_reports_every_outcome(run):
    outcomes = {
        "": "missing",
        "0.0.0.0": "placeholder",
        "1.0.0.256": "malformed",
        "2.0.0.2": "no_block",
        "3.255.255.255": "no_geo_id",
        "4.0.0.0": "unknown_location",
        "2.0.0.1": "unnamed_location",
        "1.0.0.0": "named",
    }
    actual = run("geo_lookup_coverage", list(map(purchase, outcomes)))
    assert actual == to_multiset(
        (TODAY, outcome, 1, 1.0) for outcome in outcomes.values()
    )


def test_country_rules_disagree_on_last_address_of_block(run):
    assert run("compare_country_rules") == to_multiset(
        [
            (2, "Alba", False, 1, 1.01),
            (1, "Alba", True, 2, 2.0),
            (3, "", True, 1, None),
            (0, "", True, 1, 4.0),
        ]
    )


def test_spend_is_restated_using_only_latest_release(run):
    expected = [(2, 5, 1, 1.01), (1, 0, 2, 2.0), (3, 0, 1, None), (0, 7, 1, 4.0)]
    assert run("restate_spend_for_release", network_releases=RELEASES) == to_multiset(
        expected
    )


def test_as_of_join_applies_release_from_midnight_until_next_release(run):
    expected = [
        (*purchase("2.0.0.1", after=-DAY // 2 - 1), None, 0),
        (*purchase("2.0.0.1", after=-DAY // 2), OCTOBER[2], 6),
        (*purchase("2.0.0.1", after=DAY // 2 - 1), OCTOBER[2], 6),
        (*purchase("2.0.0.1", after=DAY // 2), OCTOBER[3], 0),
    ]
    rows = [row[:6] for row in expected]
    assert run("range_join_as_of", rows, network_releases=RELEASES) == to_multiset(
        expected
    )


def test_network_audit_reports_every_issue_type(run):
    assert run(
        "audit_networks", networks=NETWORKS + [("1.0.0.0/33", 1, 1, 1, 0, 0)] * 2
    ) == to_multiset(
        [
            ("1.0.0.7/24", "host_bits", 1),
            ("3.0.0.0/8", "no_geo_id", 1),
            ("3.0.0.0/8", "bad_flag", 1),
            ("4.0.0.0/8", "unknown_geo_id", 1),
            ("1.0.0.0/33", "malformed", 2),
            ("1.0.0.0/33", "repeated", 2),
        ]
    )


def test_release_diff_detects_flag_changes_and_ignores_duplicates(run):
    changes = [
        ("1.0.0.0/24", "changed", 5, 5),
        ("2.0.0.0/8", "removed", 6, None),
        ("9.0.0.0/8", "added", None, 7),
    ]
    actual = run("diff_network_releases", network_releases=RELEASES)
    assert actual == to_multiset((OCTOBER[3], *change) for change in changes)


def test_smallest_block_with_usable_hosts_has_four_addresses(run):
    blocks = [
        ("0.0.0.4/30", 2),
        ("0.0.0.5/30", 1),
        ("0.0.0.0/31", 1),
        ("0.0.0.0/24", 3),
    ]
    actual = run(
        "build_country_ranges", networks=[(*block, 1, 1, 0, 0) for block in blocks]
    )
    assert actual == to_multiset(
        [(1, "0.0.0.5/30", 5, 6, "Alba"), (2, "0.0.0.4/30", 5, 6, "Bora")]
    )


def test_geo_id_resolves_to_first_non_null_location_id(run):
    blocks = [
        ("a", 1, 2, 3),
        ("b", None, 2, 3),
        ("c", None, None, 3),
        ("d", None, None, None),
    ]
    actual = run("resolve_geo_id", networks=[(*block, 0, 0) for block in blocks])
    assert actual == to_multiset([("a", 1), ("b", 2), ("c", 3)])


def test_tied_products_get_distinct_ranks_and_cumulative_shares(run):
    rows = [purchase(product=name) for name in ["z", "z", "a", "B", None]]
    expected = [("z", 2, 2.0, 1, 0.5), ("B", 1, 1.0, 2, 0.75), ("a", 1, 1.0, 3, 1.0)]
    assert run("rank_products_in_category", rows) == to_multiset(
        ("office", *row) for row in expected
    )


def test_previous_rank_can_exceed_ten_but_only_uses_previous_day(run):
    rows = [purchase(category=name) for name in "abcdefghijk"]
    rows += [purchase(category="k", after=days * DAY) for days in (1, 3)]
    first_day = [
        (TODAY, name, 1, rank, None) for rank, name in enumerate("abcdefghij", 1)
    ]
    later_days = [("2017-10-03", "k", 1, 1, 11), ("2017-10-05", "k", 1, 1, None)]
    assert run("daily_top_categories", rows) == to_multiset(first_day + later_days)


def test_trailing_window_covers_exactly_24_hours(run):
    def make_expected_row(hour):
        has_purchase = hour in (12, 47)
        start = datetime(2017, 10, 2) + timedelta(hours=hour)
        return (
            start,
            int(has_purchase),
            1.0 if has_purchase else None,
            int(12 <= hour < 36 or hour == 47),
        )

    rows = [purchase(after=HOUR - 1), purchase(after=35 * HOUR)]
    assert run("hourly_purchase_trend", rows) == to_multiset(
        map(make_expected_row, range(48))
    )


def test_spike_requires_ten_purchases_and_more_than_four_times_the_mean(run):
    rows = [purchase(category="spike", after=-DAY - 1)] * 99
    for name, previous_count, current_count in (
        ("spike", 59, 10),
        ("level", 60, 10),
        ("few", 0, 9),
    ):
        rows += [purchase(category=name, after=-DAY)] * previous_count + [
            purchase(category=name)
        ] * current_count
    previous_noon = NOON - timedelta(days=1)
    assert run("category_demand_spikes", rows) == to_multiset(
        [
            ("spike", previous_noon - timedelta(hours=1), 99, 0),
            ("spike", previous_noon, 59, 99),
            ("level", previous_noon, 60, 0),
            ("spike", NOON, 10, 59),
        ]
    )


def test_outliers_lie_strictly_outside_iqr_bounds_and_require_twenty_prices(run):
    prices = [6.99, 7.0, *[10.0] * 8, *[11.0] * 8, 14.004, 14.005]
    rows = [purchase(price=price) for price in prices]
    rows += [purchase(product="rare", price=price) for price in prices[1:]]
    outliers = [(*purchase(price=price), 10.0, 11.0) for price in (6.99, 14.005)]
    assert run("price_outliers", rows) == to_multiset(outliers)


def test_duplicates_must_match_on_every_column(run):
    rows = (
        [purchase()] * 3
        + [purchase(after=1)]
        + [purchase(category=None, price=None)] * 2
    )
    expected = [(TODAY, "office", 4, 2, 2.0), (TODAY, None, 2, 1, None)]
    assert run("repeated_purchase_audit", rows) == to_multiset(expected)


def test_feed_latency_rounds_down_and_treats_midnight_as_next_day(run):
    delays = [-0.5, 0.9, DAY // 2 - 1, DAY // 2]
    feed = [
        (n, NOON + timedelta(seconds=delay), line()) for n, delay in enumerate(delays)
    ]
    expected = (OCTOBER[2], 4, 1, 1, 0, DAY // 2, DAY // 2)
    assert run("feed_lateness", purchase_lines=feed) == to_multiset([expected])


def test_midnight_report_excludes_lines_received_at_midnight(spark, tmp_path):
    arrivals = [("early", DAY // 2 - 1), ("late", DAY // 2), ("late", DAY)]
    feed = [
        (n, NOON + timedelta(seconds=delay), line(category=category))
        for n, (category, delay) in enumerate(arrivals)
    ]
    data_dir = awkward.write_tables(tmp_path, {"purchase_lines": feed})
    result_df = all_jobs()["midnight_top_categories"](spark, data_dir)
    ranks_df = result_df.select(
        "category", "cnt", "pos", "midnight_cnt", "midnight_pos"
    )
    assert to_multiset(ranks_df) == to_multiset(
        [("late", 2, 1, 0, None), ("early", 1, 2, 1, 1)]
    )


def test_client_profiles_count_purchases_without_valid_timestamp_or_category(run):
    invalid_timestamp_row = ("pen", None, "2017-09-31 10:00:00", None, "", None)
    rows = [
        purchase(category="b"),
        purchase(category="a", after=DAY // 2),
        invalid_timestamp_row,
    ]
    assert run("client_profiles", [*rows, purchase("0.0.0.0")]) == to_multiset(
        [
            ("1.0.0.5", 2, 2.0, NOON, datetime(2017, 10, 3), 2, "a"),
            ("", 1, None, None, None, 0, None),
        ]
    )


def test_retention_skips_days_without_purchases(run):
    visits = [("a", 0), ("a", 0), ("b", 0), ("a", 2), ("c", 2), ("0.0.0.0", 1)]
    assert run(
        "client_retention",
        [purchase(client, after=day * DAY) for client, day in visits],
    ) == to_multiset(
        [(OCTOBER[2], 0, 2, 1.0), (OCTOBER[2], 2, 1, 0.5), (OCTOBER[4], 0, 1, 1.0)]
    )


def test_product_family_links_require_three_transitions_each_within_30_minutes(run):
    transitions = [("ab", 1800)] * 3 + [("bc", 1), ("cb", 1), ("cb", 1)]
    transitions += [("cd", 1801)] * 3 + [("ce", 1)] * 2
    rows = [
        purchase(f"client {n}", name, after=position * gap)
        for n, (names, gap) in enumerate(transitions)
        for position, name in enumerate(names)
    ]
    assert run("product_families", rows) == to_multiset(
        ("office", n, "office", "a", 3) for n in "abc"
    )
