"""Every query that can be expressed in SQL exactly matches its reference SQL result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starforge.plans import queries as plans
from starforge.plans import sql as plans_sql
from starforge.quality import queries as quality
from starforge.sources import queries as sources
from starforge.star import queries as star
from starforge.star import sql as star_sql
from tests.support import assert_matches_sql

# These queries also return a surrogate key, whose values are excluded from the SQL comparison.
SURROGATE_KEY_QUERIES = {
    star.dim_product: (star_sql.PRODUCT_DIMENSION, "product_key"),
    star.dim_store: (star_sql.STORE_DIMENSION, "store_key"),
    star.dim_customer: (star_sql.CUSTOMER_DIMENSION, "customer_key"),
    star.dim_category: (star_sql.CATEGORY_DIMENSION, "category_key"),
    plans.backfill_product_history: (star_sql.PRODUCT_HISTORY, "product_key"),
}
PER_RUN_KEY_QUERIES = {
    plans.refresh_new_products: (plans_sql.APPENDED_PRODUCTS, "product_key"),
    plans.refresh_product_history: (plans_sql.REFRESHED_PRODUCT_HISTORY, "product_key"),
    plans.refresh_customer_history: (
        plans_sql.REFRESHED_CUSTOMER_HISTORY,
        "customer_key",
    ),
    plans.upsert_product_dimension: (plans_sql.UPSERTED_PRODUCTS, "product_key"),
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started(request, spark, source_dir):
    """Submit the selected tests' queries concurrently, since small data leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests]
    selected_queries = dict.fromkeys(case["query"] for case in cases if "query" in case)
    with ThreadPoolExecutor(5) as pool:
        yield {
            query: pool.submit(query, spark, source_dir) for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SURROGATE_KEY_QUERIES | PER_RUN_KEY_QUERIES)
def test_query_matches_sql_and_has_valid_surrogate_keys(started, source_dir, query):
    sql, key_column = (SURROGATE_KEY_QUERIES | PER_RUN_KEY_QUERIES)[query]
    result_df = started[query].result()
    assert_matches_sql(result_df, sql, source_dir, open_columns=[key_column])

    rows = sorted(result_df.collect(), key=lambda row: row[key_column])
    assert rows[0][key_column] > 0
    assert len({row[key_column] for row in rows}) == len(rows)
    if query in PER_RUN_KEY_QUERIES:
        run_dates = [row.valid_from for row in rows]
        assert run_dates == sorted(run_dates)


def test_price_table_uses_product_dimension_keys(spark, source_dir):
    prices_df = star.dim_product_price(spark, source_dir)
    assert_matches_sql(
        prices_df, star_sql.PRICE_TABLE, source_dir, open_columns=["product_key"]
    )
    join_keys = ["product_id", "product_type", "product_key"]
    assert prices_df.join(
        star.dim_product(spark, source_dir), join_keys, "left_anti"
    ).isEmpty()


def test_months_are_listed_in_date_order(spark, source_dir):
    months = quality.calendar_month_coverage(spark, source_dir).collect()
    labels = [
        f"{year}{month:02d}" for year in range(2013, 2024) for month in range(1, 13)
    ]
    assert [(row.month_no, row.month_year) for row in months] == list(
        enumerate(labels, start=1)
    )
