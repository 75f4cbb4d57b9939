"""Test that baskets need one shuffle of narrow rows and early product pruning changes no pairs."""

import re

import pytest

from spendmap.operators import baskets, joins
from spendmap.session import materialize
from tests.support import to_multiset, get_physical_plan, purchase, create_purchases_df


def make_purchases(clients, *products):
    return [purchase(f"client {n}", product) for n in clients for product in products]


def collect_product_pairs(spark, rows, **options):
    pairs_df = baskets.find_frequent_pairs(create_purchases_df(spark, rows), **options)
    return to_multiset(pairs_df.select("product_a", "product_b", "baskets", "lift"))


def test_client_ips_are_shuffled_once_without_product_names(spark, monkeypatch, capsys):
    plans = []

    def spy_materialize(df):
        plans.append(get_physical_plan(df, capsys))
        return materialize(df)

    for module in (baskets, joins):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    assert collect_product_pairs(
        spark, make_purchases(range(5), "ink", "pen")
    ) == to_multiset([("ink", "pen", 5, 1.0)])
    (shuffle,) = re.findall(r"Exchange hashpartitioning\(client_ip.*", "".join(plans))
    assert "product" not in shuffle


def test_basket_count_includes_rare_products_but_excludes_duplicates_and_nulls(
    spark, either_join
):
    rows = (
        make_purchases(range(5), "ink", "pen") * 2
        + make_purchases(range(4), "clip") * 9
    )
    rows += [purchase(f"other {n}", f"rare {n}") for n in range(4)] + [
        purchase("", "", "")
    ]
    rows += [
        purchase(None),
        purchase("0.0.0.0"),
        purchase(product=None),
        purchase(category=None),
    ]
    rows += [(*purchase()[:-1], None)]
    assert collect_product_pairs(spark, rows) == to_multiset([("ink", "pen", 5, 2.0)])


@pytest.mark.parametrize("estimate", [0, 10**9])
def test_inaccurate_basket_count_estimate_does_not_drop_pairs(
    spark, monkeypatch, estimate
):
    monkeypatch.setattr(baskets, "_estimate_baskets", lambda purchases: estimate)
    rows = make_purchases(range(7), "ink", "pen") + make_purchases(
        range(7, 13), "clip", "pin"
    )
    assert collect_product_pairs(spark, rows, one_in=2) == to_multiset(
        [("ink", "pen", 7, 13 / 7)]
    )


def test_returns_no_pairs_without_valid_purchases(spark):
    assert collect_product_pairs(spark, [purchase(None)]) == to_multiset([])
