"""Models outperform their baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.models import (
    categories,
    forecast,
    queries,
    recommendations,
    returns,
    segments,
)
from starforge.sources.extracts import open_extracts
from starforge.sources.naming import headers, with_warehouse_names
from starforge.sources.sql import HEADERS
from starforge.star.sql import FACTS
from tests.support import assert_matches_sql, to_multiset, fetch_sql_rows, create_df

DAILY_REVENUE_SCHEMA = "store_id string, tdate date, revenue decimal(19,2)"
MONDAY = date(2023, 3, 6)

# Reference SQL for each model's query, excluding its prediction column.
KNOWN_COLUMNS = {
    (
        queries.forecast_store_revenue,
        "forecast_revenue",
    ): f"""
        WITH daily AS (
            SELECT store_id, tdate, sum(revenue)::DECIMAL(19, 2) AS revenue
            FROM {FACTS} GROUP BY ALL),
        days AS (
            SELECT store_id, unnest(range(28))::INT AS ahead FROM daily
            WHERE tdate < DATE '2023-03-01' GROUP BY store_id)
        SELECT d.store_id, DATE '2023-03-01' + ahead AS full_date,
            coalesce(a.revenue, 0) AS actual_revenue, coalesce(b.revenue, 0) AS baseline_revenue
        FROM days d
        LEFT JOIN daily a ON a.store_id = d.store_id AND a.tdate = DATE '2023-03-01' + ahead
        LEFT JOIN daily b ON b.store_id = d.store_id AND b.tdate = DATE '2023-02-22' + ahead % 7""",
    (
        queries.predict_customer_return,
        "return_score",
    ): f"""
        SELECT customerid AS customer_id, count(*) FILTER (age >= 0) AS past_transactions,
            (min(age) FILTER (age >= 0))::INT AS recency_days,
            bool_or(tdate BETWEEN DATE '2023-01-01' AND DATE '2023-03-31') AS came_back
        FROM (SELECT *, DATE '2022-12-31' - tdate AS age FROM {HEADERS})
        SEMI JOIN retail_customer USING (customerid) GROUP BY ALL HAVING past_transactions > 0""",
    (queries.segment_customers, "segment_no"): f"""
        SELECT customer_id, (DATE '2023-03-31' - max(tdate))::INT AS recency_days,
            count(DISTINCT tid) AS num_transactions, sum(revenue)::DECIMAL(19, 2) AS revenue
        FROM {FACTS} WHERE tdate <= DATE '2023-03-31' GROUP BY ALL""",
    (
        queries.suggest_product_categories,
        "suggested_category_id",
    ): """
        SELECT productid AS product_id, 'Rental' AS product_type, c.categoryid AS known_category_id
        FROM rentalproducts LEFT JOIN category c USING (categoryid)
        UNION ALL
        SELECT productid, 'Sales', NULL FROM product ANTI JOIN category USING (categoryid)""",
}


@pytest.mark.parametrize("query, learned", KNOWN_COLUMNS)
def test_model_returns_a_prediction_for_every_expected_row(
    spark, awkward_dir, query, learned
):
    result_df = query(spark, awkward_dir)
    assert_matches_sql(
        result_df, KNOWN_COLUMNS[query, learned], awkward_dir, open_columns=[learned]
    )
    assert result_df.dropna(subset=learned).count() == result_df.count()


def test_forecast_outperforms_seasonal_naive_and_zero_baselines(spark, medium_dir):
    rows = queries.forecast_store_revenue(spark, medium_dir).collect()
    actual, baseline, predicted = np.array([row[2:] for row in rows], dtype=float).T
    assert predicted.min() >= 0
    model_error, *baseline_errors = (
        ((actual - estimate) ** 2).sum() for estimate in (predicted, baseline, 0)
    )
    assert model_error < min(baseline_errors)


def test_forecast_follows_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def expected_revenue(scale, day):
        return scale * (300 if day.weekday() == 5 else 100)

    store_scales = {"small": 1, "large": 4}
    past_days = [MONDAY - timedelta(days=offset) for offset in range(1, 500)]
    revenue = {
        (store, day): expected_revenue(scale, day)
        for store, scale in store_scales.items()
        for day in past_days
    }
    revenue["small", past_days[1]] = revenue["small", MONDAY] = revenue[
        "unborn", MONDAY
    ] = 9_000_000
    daily_df = create_df(
        spark,
        DAILY_REVENUE_SCHEMA,
        [(*key, Decimal(amount)) for key, amount in revenue.items()],
    )
    rows = forecast.forecast(daily_df, MONDAY, days=14).collect()
    assert len(rows) == 28
    for store, day, predicted in rows:
        assert predicted == pytest.approx(expected_revenue(store_scales[store], day))


def test_return_scores_rank_returning_customers_higher_without_leakage(
    spark, medium_dir, tmp_path
):
    scores_df = queries.predict_customer_return(spark, medium_dir)
    customers_pdf = scores_df.toPandas()
    returned_scores = customers_pdf.return_score[customers_pdf.came_back].to_numpy()[
        :, None
    ]
    churned_scores = customers_pdf.return_score[~customers_pdf.came_back].to_numpy()
    assert customers_pdf.return_score.between(0, 1).all()
    assert (returned_scores > churned_scores).mean() + (
        returned_scores == churned_scores
    ).mean() / 2 >= 0.8

    sources = open_extracts(spark, medium_dir)
    cutoff_date = date(2022, 12, 31)
    history_df = headers(sources).where(F.col("tdate") <= cutoff_date)
    visits_df = returns.count_daily_transactions(
        history_df, with_warehouse_names(sources["retail_customer"])
    )
    returns.train(visits_df, cutoff_date, str(tmp_path / "model"))
    history_only_scores_df = returns.score(
        visits_df, cutoff_date, str(tmp_path / "model")
    )
    assert to_multiset(history_only_scores_df.drop("came_back")) == to_multiset(
        scores_df.drop("came_back")
    )


def test_return_score_defaults_to_half_without_training_history(shop, tmp_path):
    sources = shop.sources()
    cutoff_date = date(2013, 1, 3)
    visits_df = returns.count_daily_transactions(
        headers(sources), with_warehouse_names(sources["retail_customer"])
    )
    returns.train(visits_df, cutoff_date, str(tmp_path / "model"))
    scores_df = returns.score(visits_df, cutoff_date, str(tmp_path / "model"))
    assert to_multiset(scores_df.select("return_score")) == {(0.5,): 2}


def test_segments_have_low_variance_and_are_numbered_by_revenue(spark, medium_dir):
    customers_pdf = queries.segment_customers(spark, medium_dir).toPandas()
    features = np.log1p(
        customers_pdf[list(segments.RFM_COLUMNS)].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    by_segment = features.groupby(customers_pdf.segment_no)
    within_cluster_sse = (
        ((features - by_segment.transform("mean")) ** 2).to_numpy().sum()
    )
    assert within_cluster_sse <= 0.35 * (features**2).to_numpy().sum()
    assert list(by_segment.revenue.mean().sort_values(ascending=False).index) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_segmentation_handles_identical_customers_and_empty_input(spark):
    schema = "recency_days int, num_transactions long, revenue decimal(19,2)"
    rfm_df = create_df(spark, schema, [(0, 1, Decimal(-5))] * 3)
    assert to_multiset(segments.assign_segments(rfm_df).select("segment_no")) == {
        (1,): 3
    }
    assert segments.assign_segments(rfm_df.limit(0)).isEmpty()


def test_recommendations_exclude_past_purchases_and_outperform_popularity(
    spark, medium_dir
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    purchases_sql = """
        SELECT customerid, productid, tdate FROM soldvia JOIN salestransaction USING (tid)
        SEMI JOIN product USING (productid) SEMI JOIN retail_customer USING (customerid)
        WHERE noofitems > 0 AND tdate IS NOT NULL"""
    for customer, product, tdate in fetch_sql_rows(medium_dir, purchases_sql):
        (train_purchases if tdate.year < 2023 else holdout_purchases)[customer].add(
            product
        )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = defaultdict(set)
    for row in queries.recommend_products(spark, medium_dir).collect():
        recommended[row.customer_id].add(row.product_id)

    assert recommended.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        eligible = [product for product in by_popularity if product not in purchased]
        assert len(recommended[customer].intersection(eligible)) == len(eligible[:10])
        hits += bool(holdout_purchases[customer] & recommended[customer])
        baseline_hits += bool(holdout_purchases[customer].intersection(eligible[:10]))
    assert hits > baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    category_by_product = {
        f"P{number:02}": rng.choice([None, "", "overall", "K"]) for number in range(40)
    }
    purchases = {
        f"C{size}": set(rng.sample(sorted(category_by_product), size))
        for size in [*range(1, 25), 38, 40]
    }
    rows = [
        (customer, product, category_by_product[product])
        for customer in purchases
        for product in purchases[customer]
    ]
    buyer_counts, category_counts = (
        Counter(row[index] for row in rows) for index in (1, 2)
    )

    def score(customer, product):
        affinity = sum(
            category_by_product[item] == category_by_product[product]
            for item in purchases[customer]
        )
        weight = affinity / category_counts[
            category_by_product[product]
        ] + recommendations.SMOOTHING / len(rows)
        return weight * buyer_counts[product]

    expected = []
    for customer in purchases:
        candidates = sorted(category_by_product.keys() - purchases[customer])
        top_products = sorted(candidates, key=partial(score, customer), reverse=True)[
            :5
        ]
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]
    purchases_df = create_df(
        spark, "customer_id string, product_id string, category_id string", rows
    )
    assert to_multiset(recommendations.recommend(purchases_df, top=5)) == to_multiset(
        expected
    )


def test_category_suggestions_reach_90_percent_accuracy_on_rentals(spark, medium_dir):
    rows = queries.suggest_product_categories(spark, medium_dir).dropna().collect()
    assert (
        np.mean([row.known_category_id == row.suggested_category_id for row in rows])
        >= 0.9
    )


def test_category_suggestions_ignore_case_and_default_to_most_common_category(spark):
    training_rows = [
        ("Air Boot", "FW"),
        ("Max Boot", "FW"),
        ("Air Tent", "TN"),
        (None, "TN"),
        ("", "TN"),
    ]
    names = ["  AIR BOOT ", "air boot", "Kite", "", None]
    suggestions_df = categories.suggest_categories(
        create_df(spark, "id int, product_name string", enumerate(names)),
        ["id"],
        create_df(spark, "product_name string, category_id string", training_rows),
    )
    assert to_multiset(suggestions_df) == to_multiset(
        enumerate(["FW", "FW", "TN", "TN", "TN"])
    )
