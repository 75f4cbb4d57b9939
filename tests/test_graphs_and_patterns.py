"""Test graph, basket and subnet mining against plain Python reference implementations."""

import ipaddress
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import pytest

from spendmap.operators import baskets, clients, graphs, product_paths, subnets
from spendmap.session import create_local_df
from tests.support import to_multiset, dotted, purchase, create_purchases_df


@pytest.fixture(scope="module")
def shopping():
    """Skewed purchases: one gateway client has about half the rows, many with tied timestamps."""
    rng = random.Random(4)
    rows = [
        purchase(
            client=rng.choice(["gateway", f"client {rng.randrange(60)}"]),
            product=f"item {int(rng.expovariate(0.2))}",
            category=rng.choice(["toys", "", "茶"]),
            after=300 * rng.randrange(400) + rng.randrange(2),
        )
        for _ in range(1500)
    ]
    return rows + rows[:50] + [purchase("loner", "unsold again")]


@pytest.fixture
def purchases(spark, shopping):
    invalid_rows = [
        purchase("0.0.0.0"),
        purchase(None),
        purchase(product=None),
        purchase(category=None),
    ]
    invalid_date_row = ("pen", 1.0, "2017-09-31 00:00:00", "office", "gateway", None)
    return create_purchases_df(spark, [*shopping, *invalid_rows, invalid_date_row])


def test_page_rank_matches_power_iteration(purchases, shopping, either_join):
    paths = defaultdict(list)
    transitions = defaultdict(Counter)
    for product, _, timestamp, category, client, _ in shopping:
        paths[client].append((datetime.fromisoformat(timestamp), (category, product)))
    for path in paths.values():
        for (start, src), (end, dst) in pairwise(sorted(path)):
            if src != dst and (end - start).total_seconds() <= 1800:
                transitions[src][dst] += 1
    items = {item for path in paths.values() for _, item in path}
    scores = dict.fromkeys(items, 1 / len(items))
    iterations = 20 if either_join == "broadcast" else 3
    for _ in range(iterations):
        contributions = Counter()
        for item, score in scores.items():
            targets = transitions.get(item) or Counter(items)
            for target, weight in targets.items():
                contributions[target] += score * weight / targets.total()
        scores = {
            item: 0.15 / len(items) + 0.85 * contributions[item] for item in items
        }

    actual = {
        row[:2]: row.score
        for row in product_paths.compute_product_page_rank(
            purchases, iterations
        ).collect()
    }
    assert actual == pytest.approx(scores, rel=1e-10)
    assert sum(actual.values()) == pytest.approx(1)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, either_join):
    rng = random.Random(5)
    num_nodes = 600 if either_join == "broadcast" else 24
    nodes = rng.sample(range(1, 10 * num_nodes), num_nodes)
    chain = nodes[: num_nodes // 2]
    star = nodes[num_nodes // 2 : -4]
    cycle = nodes[-4:]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        *pairwise(cycle * 2),
    ]
    result_df = graphs.connected_components(
        create_local_df(spark, edges, "src bigint, dst bigint")
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


@pytest.mark.parametrize("cells_per_band", [1, 300, baskets.CELLS_PER_BAND])
def test_pair_counts_are_independent_of_band_size(purchases, shopping, cells_per_band):
    basket_items = defaultdict(set)
    for product, _, _, category, client, day in shopping:
        basket_items[client, day].add((category, product))
    item_counts = Counter(item for items in basket_items.values() for item in items)
    pair_counts = Counter(
        pair
        for items in basket_items.values()
        for pair in combinations(sorted(items), 2)
    )
    expected = [
        (*a, *b, count, count * len(basket_items) / (item_counts[a] * item_counts[b]))
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    assert len(expected) > 100
    assert to_multiset(
        baskets.find_frequent_pairs(purchases, cells_per_band=cells_per_band)
    ) == to_multiset(expected)


def test_heavy_hitter_subnets_match_exhaustive_prefix_scan(spark):
    rng = random.Random(6)
    ip_nums = [0x0A010203] * 700 + [2**32 - 1] * 15
    ip_nums += [
        0x0A010203 ^ rng.getrandbits(rng.choice([4, 12, 20, 32])) for _ in range(2000)
    ]
    remaining, expected = list(ip_nums), []
    for prefix_len in range(32, -1, -1):
        shift = 32 - prefix_len
        for prefix, residual_count in Counter(
            ip_num >> shift for ip_num in remaining
        ).items():
            if residual_count * 200 >= len(ip_nums):
                total_count = sum(ip_num >> shift == prefix for ip_num in ip_nums)
                expected.append(
                    (
                        str(ipaddress.IPv4Network((prefix << shift, prefix_len))),
                        total_count,
                        residual_count,
                    )
                )
                remaining = [
                    ip_num for ip_num in remaining if ip_num >> shift != prefix
                ]

    addresses = [*map(dotted, ip_nums), *["0.0.0.0", "junk", None] * 100]
    result_df = subnets.find_heavy_hitter_subnets(
        create_purchases_df(spark, map(purchase, addresses))
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_gap_of_exactly_30_minutes_continues_session(spark):
    offset_seconds = [1799, 3599, 5399, 7200, 7200]
    sessions_df = clients.sessionize(
        create_purchases_df(spark, [purchase(after=s) for s in offset_seconds])
    )
    assert [row.cnt for row in sessions_df.orderBy("session_start").collect()] == [3, 2]


def test_oversized_basket_is_counted_without_pair_explosion(spark, monkeypatch):
    """Each pair occurs in four small baskets and needs the oversized one to reach a support of five."""
    products = [f"{i:04d}" for i in range(6000)]
    rows = [
        purchase(f"{n // 2} {k}", product)
        for n, product in enumerate(products)
        for k in range(4)
    ]
    rows += [purchase("gateway", product) for product in products]
    pair_count_dfs = []
    original_count_pairs = baskets._count_pairs

    def spy_count_pairs(*args):
        pair_count_dfs.append(original_count_pairs(*args))
        return pair_count_dfs[-1]

    monkeypatch.setattr(baskets, "_count_pairs", spy_count_pairs)
    result_df = baskets.find_frequent_pairs(
        create_purchases_df(spark, rows), one_in=10_000
    )
    expected = [
        (first, second, 5) for first, second in zip(products[::2], products[1::2])
    ]
    assert to_multiset(
        result_df.select("product_a", "product_b", "baskets")
    ) == to_multiset(expected)
    assert pair_count_dfs[0].count() == 3000
