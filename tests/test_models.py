"""Tests that the models outperform simple baselines on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendmap.models import anomalies, demand, proxies, recommendations, segments
from spendmap.models.categories import CategoryModel
from spendmap.models.training import ConvergenceCriteria
from spendmap.operators import records
from spendmap.plans import learning
from spendmap.session import create_local_df
from tests.support import (
    to_multiset,
    dotted,
    create_networks_df,
    purchase,
    create_purchases_df,
)


@pytest.fixture(scope="module")
def history(sample):
    return sample.purchases.collect()


@pytest.fixture(scope="module")
def later(sample):
    return records.parse_purchases(sample.purchase_lines).collect()


def group_products_by_client(purchases):
    products_by_client = defaultdict(set)
    for product, _, _, category, client, _ in purchases:
        if client not in (None, "0.0.0.0") and category and product:
            products_by_client[client].add((category, product))
    return products_by_client


def test_category_model_outperforms_name_only_baseline(
    spark, sample_dir, history, later
):
    category_counts = defaultdict(Counter)
    for row in history:
        if row.category:
            category_counts[row.product][row.category] += 1
    top_category = {
        name: counts.most_common(1)[0][0] for name, counts in category_counts.items()
    }
    predicted = dict(learning.predict_missing_category(spark, sample_dir).collect())
    assert len(predicted) == len(later)
    assert set(predicted.values()) <= {row.category for row in history if row.category}

    labeled = [row for row in later if row.category]
    baseline = np.mean(
        [top_category.get(row.product) == row.category for row in labeled]
    )
    assert (
        np.mean([predicted[row.line_no] == row.category for row in labeled])
        > baseline + 0.1
    )


def test_saved_category_model_applies_fallbacks_in_order(spark, tmp_path, either_join):
    training = (
        [("pen", "office", 2.0)] * 3
        + [("pen", "gifts", 90.0)]
        + [("ball", "toys", 9.0)] * 5
    )
    training += [("pen", "", 90.0)] * 9 + [(None, "odd", math.nan)]
    rows = [
        purchase(product=name, category=category, price=price, after=second)
        for second, (name, category, price) in enumerate(training * 1000)
    ]
    CategoryModel.train(create_purchases_df(spark, rows)).save(str(tmp_path / "model"))
    expected = [
        ("pen", 88.0, "gifts"),
        ("pen", 9.0, "office"),
        ("pen", None, "office"),
        ("new", 91.0, "gifts"),
        ("new", -1.0, "toys"),
        (None, None, "toys"),
    ]
    input_df = create_local_df(
        spark, [row[:2] for row in expected], "product string, price double"
    )
    assert to_multiset(
        CategoryModel.load(spark, str(tmp_path / "model")).predict(input_df)
    ) == to_multiset(expected)


def test_category_model_ignores_uninformative_prices(spark, tmp_path):
    rng = random.Random(8)
    rows = [
        purchase(
            product=f"item {i % 100}", category=category, price=rng.uniform(1, 100)
        )
        for i, category in enumerate(["toys"] * 2000 + ["bath"] * 1000)
    ]
    purchases_df = create_purchases_df(spark, rows)
    trained_model = CategoryModel.train(purchases_df)
    trained_model.save(str(tmp_path / "model"))
    for model in (trained_model, CategoryModel.load(spark, str(tmp_path / "model"))):
        assert {
            row.predicted_category for row in model.predict(purchases_df).collect()
        } == {"toys"}


def test_forecast_outperforms_flat_baseline_without_data_leakage(sample, history):
    forecast = demand.forecast_demand(sample.purchases, date(2017, 10, 8)).collect()
    training_df = sample.purchases.where("datetime < '2017-10-08'")
    assert to_multiset(
        demand.forecast_demand(training_df, date(2017, 10, 8))
    ) == to_multiset(forecast)
    assert len(forecast) == 240

    timestamped_rows = [row for row in history if len(row.datetime or "") == 19]
    hourly_counts = Counter(
        (row.category, row.datetime[:13]) for row in timestamped_rows
    )
    recent_rows = [
        row for row in timestamped_rows if "2017-10-01" <= row.datetime < "2017-10-08"
    ]
    last_week_counts = Counter(row.category for row in recent_rows)
    model_error = baseline_error = 0
    for category, hour, predicted in forecast:
        actual = hourly_counts[category, f"{hour:%Y-%m-%d %H}"]
        model_error += (actual - predicted) ** 2
        baseline_error += (actual - last_week_counts[category] / 168) ** 2
    assert model_error < 0.6 * baseline_error


def test_segments_explain_variance_in_category_shares(spark, sample_dir, sample):
    purchases_pdf = sample.purchases.where(
        "client_ip != '0.0.0.0' AND category != ''"
    ).toPandas()
    counts = pd.crosstab(purchases_pdf.client_ip, purchases_pdf.category)
    counts = counts[counts.sum(axis=1) >= 5]
    shares = counts.div(counts.sum(axis=1), axis=0)
    labels = pd.Series(dict(learning.segment_clients(spark, sample_dir).collect()))
    assert set(labels.index) == set(shares.index)
    assert set(labels) == set(range(8))
    inertia = (
        ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )
    assert inertia <= 0.7 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_recommendations_outperform_best_seller_baseline(
    spark, sample_dir, history, later
):
    products_by_client = group_products_by_client(history)
    buyer_counts = Counter(
        item for items in products_by_client.values() for item in items
    )
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    future_purchases = {(row.client_ip, (row.category, row.product)) for row in later}
    baseline_hits = sum(
        (client, item) in future_purchases
        for client, owned in products_by_client.items()
        for item in [
            item for item in best_sellers[: len(owned) + 10] if item not in owned
        ][:10]
    )
    recommended = learning.recommend_products(spark, sample_dir).collect()
    assert Counter(row.client_ip for row in recommended) == dict.fromkeys(
        products_by_client, 10
    )
    assert all(
        row.hit == ((row.client_ip, row[2:4]) in future_purchases)
        for row in recommended
    )
    assert sum(row.hit for row in recommended) >= 1.5 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, history, either_join):
    rows = history[:1500]
    all_products = sorted(set().union(*group_products_by_client(rows).values()))
    rows += [
        purchase("gateway", product, category) for category, product in all_products[3:]
    ]
    products_by_client = group_products_by_client(rows)
    buyer_counts = Counter(
        item for items in products_by_client.values() for item in items
    )
    category_totals = Counter(category for category, _ in buyer_counts.elements())
    total = buyer_counts.total()

    expected = []
    for client, owned in products_by_client.items():
        affinity = Counter(category for category, _ in owned)
        scores = {
            item: affinity[item[0]] * (count / category_totals[item[0]])
            + 3.0 * (count / total)
            for item, count in buyer_counts.items()
            if item not in owned
        }
        top_items = sorted((-score, item) for item, score in scores.items())[:10]
        expected += [
            (client, rank, *item) for rank, (_, item) in enumerate(top_items, 1)
        ]
    assert to_multiset(
        recommendations.recommend(create_purchases_df(spark, rows))
    ) == to_multiset(expected)


def test_proxy_scores_rank_held_out_ips_without_label_leakage(sample):
    scored = (
        proxies.score_proxies(sample.purchases, sample.networks)
        .toPandas()
        .set_index("ip_num")
    )
    assert scored.score.between(0, 1).all()
    assert (scored.held_out == (scored.index % 5 == 0)).all()
    held_out = scored[scored.held_out]
    positives = held_out.is_proxy.sum()
    negatives = (~held_out.is_proxy).sum()
    u_statistic = (
        held_out.score.rank()[held_out.is_proxy].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) > 0.85

    host_blocks_df = create_networks_df(
        sample.spark, [(f"{dotted(ip_num)}/32", 1) for ip_num in held_out.index]
    )
    relabeled_df = sample.networks.union(
        host_blocks_df.withColumn("is_anonymous_proxy", F.lit(1))
    )
    rescored = (
        proxies.score_proxies(sample.purchases, relabeled_df)
        .toPandas()
        .set_index("ip_num")
    )
    assert rescored.is_proxy[rescored.held_out].all()
    assert (rescored.score - scored.score).abs().max() < 1e-6


def test_flags_injected_bots_with_few_false_positives(spark, sample, history):
    # Synthetic anomalies: a bot that buys every second and a client testing stolen cards.
    bot_rows = [purchase("9.9.9.1", price=40.0, after=second) for second in range(50)]
    card_testing_rows = [
        purchase("9.9.9.2", price=0.01, after=600 * i) for i in range(6)
    ]
    purchases_df = sample.purchases.union(
        create_purchases_df(spark, bot_rows + card_testing_rows)
    )
    flagged = anomalies.flag_unusual_clients(purchases_df, sample.networks).collect()
    reasons = {row.client_ip: row.reason for row in flagged}
    assert (reasons["9.9.9.1"], reasons["9.9.9.2"]) == ("speed", "low_prices")
    assert len(flagged) < 0.02 * len({row.client_ip for row in history})


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (learning.predict_missing_category, "predicted_category"),
        (learning.forecast_category_demand, "forecast"),
        (learning.segment_clients, "segment"),
        (learning.recommend_products, "product"),
        (learning.score_proxy_clients, "score"),
        (learning.flag_unusual_clients, "score"),
    ],
)
def test_models_return_non_null_predictions_on_dirty_data(
    spark, awkward_dir, job, answer
):
    predictions = job(spark, awkward_dir).toPandas()[answer]
    assert len(predictions) > 0
    assert predictions.notna().all()


def test_segmentation_separates_clients_differing_only_in_rare_categories(spark):
    rows = [purchase(f"once {n}", category=f"common {n % 100}") for n in range(2000)]
    rows += [purchase(f"client {n}", category=f"rare {n}") for n in range(12)] * 5
    segments_df = segments.segment_clients(
        create_purchases_df(spark, rows), segments=12
    )
    assert len({row.segment for row in segments_df.collect()}) == 12


def test_training_raises_if_not_converged_within_max_iterations(sample):
    with pytest.raises(RuntimeError, match="converge"):
        segments.segment_clients(
            sample.purchases, until=ConvergenceCriteria(1e-4, max_iterations=2)
        )


def test_daily_seasonality_uses_full_history_weighted_by_volume(spark):
    seconds_per_day = 86_400
    rows = [purchase(after=-lag * seconds_per_day) for lag in range(40, 50)] * 20
    rows += [
        purchase(after=-lag * seconds_per_day + 3600) for lag in (0, *range(1000, 1100))
    ]
    forecast_df = demand.forecast_demand(
        create_purchases_df(spark, rows), date(2017, 10, 3)
    )
    assert [
        row.hour_start.hour for row in forecast_df.where("forecast > 0").collect()
    ] == [12]
