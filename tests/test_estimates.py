"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import pytest

from starforge.reports import estimates, queries
from starforge.sources.sql import HEADER_ROWS
from starforge.star.sql import FACTS, IN_CALENDAR
from tests.support import fetch_sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_are_within_five_percent_and_active_days_are_exact(
    spark, source_dir
):
    exact_sql = f"""
        SELECT ['store_month', 'store', 'month', 'total'][grouping(storeid, month) + 1],
            coalesce(storeid, 'ALL'), coalesce(month, 'ALL'),
            count(DISTINCT tdate), count(DISTINCT customerid)
        FROM (SELECT *, strftime(tdate, '%Y%m') AS month FROM {HEADER_ROWS})
        WHERE customerid IS NOT NULL AND storeid IS NOT NULL AND {IN_CALENDAR}
        GROUP BY CUBE (storeid, month)"""
    approx_rows = queries.approx_distinct_customers(spark, source_dir).collect()
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(fetch_sql_rows(source_dir, exact_sql)), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row.approx_customers == pytest.approx(
            exact_row[4], rel=0.05, abs=2
        )


def test_merged_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    transactions_df = spark.range(400_000).selectExpr(
        "CAST(id DIV 2 AS STRING) AS customer_id",
        "CAST(id % 3 AS STRING) AS store_id",
        "DATE '2022-01-31' + CAST(id % 2 AS INT) AS tdate",
    )
    sketches_df = estimates.customer_sketches(transactions_df)
    assert max(len(row.customers) for row in sketches_df.collect()) < 20_000
    total_row = (
        estimates.estimate_distinct_customers(sketches_df)
        .filter("grain = 'total'")
        .first()
    )
    assert (total_row.active_days, total_row.approx_customers) == (
        2,
        pytest.approx(200_000, rel=0.03),
    )


def assert_within_one_percent_of_rank(row, values):
    assert row.num_transactions == len(values)
    for name, quantile in estimates.PERCENTILES.items():
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (quantile + 0.01) * len(
            values
        )
        assert sum(value <= row[name] for value in values) >= (quantile - 0.01) * len(
            values
        )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    grouped_values_sql = f"""
        SELECT store_id, month_year, list(value) FROM (
            SELECT store_id, month_year, tdate, tid, sum(revenue) AS value
            FROM {FACTS} GROUP BY ALL)
        GROUP BY ALL"""
    rows = queries.approx_transaction_quantiles(spark, source_dir).collect()
    for row, (*group_key, values) in zip(
        sorted(rows),
        sorted(fetch_sql_rows(source_dir, grouped_values_sql)),
        strict=True,
    ):
        assert list(row[:2]) == group_key
        assert_within_one_percent_of_rank(row, values)


def test_percentiles_stay_accurate_for_group_much_larger_than_sketch(spark):
    facts_df = spark.range(-20_000, 80_000).selectExpr(
        "'A1' AS store_id",
        "DATE '2022-01-01' AS tdate",
        "id AS tid",
        "id * 100 AS cents",
    )
    (row,) = estimates.transaction_percentiles(facts_df).collect()
    assert_within_one_percent_of_rank(row, list(range(-20_000, 80_000)))
