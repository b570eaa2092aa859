"""Tests for bulk loads of line items against a product catalogue too large to broadcast."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from starforge.operators.favourites import select_hot_members
from starforge.operators.joins import get_source_bytes
from starforge.operators.spans import point_in_time_join
from starforge.plans import fact_loads
from starforge.plans.line_records import Review
from starforge.plans.queries import build_temp_warehouse, build_temp_dimension_warehouse
from starforge.plans.warehouse import FACTS, Warehouse
from starforge.session import materialize
from starforge.sources.naming import (
    LINE_COLUMNS,
    deduplicate_headers,
    drop_rare_duplicate_headers,
)
from starforge.sources.tables import MicroBatch, Table
from starforge.star.dimensions import PRODUCTS
from starforge.star.facts import build_source_facts, extract_source_members
from tests.shop import Shop, end_of_day, noon
from tests.support import to_multiset, capture_row_metrics, get_executed_plan, settings

SALE_COUNT = 40_000
LINE_COUNT = 4 * SALE_COUNT
PRODUCT_COUNT = 8000


@pytest.fixture(scope="module")
def chain(spark):
    """Generate ten days of retail chain sales, skewed so 11 products make up 90% of line items."""

    def build_sale_exprs(id_expr):
        date_expr = (
            f"date_add(DATE '2013-01-01', CAST({id_expr} * 10 DIV {SALE_COUNT} AS INT))"
        )
        return [
            f"concat('S', lpad({id_expr}, 5, '0'), sha2(string({id_expr}), 256)) AS tid",
            f"CAST({date_expr} AS TIMESTAMP_NTZ) AS posted_at",
        ]

    product_expr = f"if(id % 10 = 0, id DIV 10 % {PRODUCT_COUNT}, id % 11)"
    tables = {
        "product": spark.range(PRODUCT_COUNT, numPartitions=1).selectExpr(
            "md5(string(id)) AS productid",
            "'Pot' AS productname",
            "CAST(id % 7 + 1 AS DECIMAL(7, 2)) AS productprice",
            "'V1' AS vendorid",
            "'FW' AS categoryid",
        ),
        "salestransaction": spark.range(SALE_COUNT, numPartitions=2).selectExpr(
            *build_sale_exprs("id"),
            "'C1' AS customerid",
            "'A1' AS storeid",
            "to_date(posted_at) AS tdate",
        ),
        "soldvia": spark.range(LINE_COUNT, numPartitions=2).selectExpr(
            *build_sale_exprs("(id DIV 4)"),
            f"md5(string({product_expr})) AS productid",
            "2 AS noofitems",
        ),
    }
    materialized_tables = {name: materialize(df) for name, df in tables.items()}
    return Shop(spark).sources().only("Sales").replacing(materialized_tables)


@pytest.fixture(scope="module")
def loaded(chain):
    return build_temp_warehouse(chain)


@pytest.fixture
def cost_of(spark, tmp_path):
    """Return a function that runs a job and returns its result and metrics.

    The default broadcast threshold is smaller than the product table.
    """
    run_ids = count()

    def measure_job(job, broadcast_threshold="20k"):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            with capture_row_metrics(
                spark, tmp_path / f"events-{next(run_ids)}"
            ) as metrics:
                result = job()
        return result, metrics

    return measure_job


def test_rerun_does_not_broadcast_loaded_transactions(chain, loaded, cost_of):
    def count_loaded_lines():
        matched_df = fact_loads.match_reviewed_lines(
            Review.of(chain, loaded), chain, loaded
        )
        return matched_df.selectExpr("sum(if(is_loaded, copies, 0))").first()[0]

    loaded_count, metrics = cost_of(count_loaded_lines, broadcast_threshold="1m")
    assert loaded_count == LINE_COUNT and metrics["broadcast"] < SALE_COUNT // 2


def digest(df):
    return df.agg(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first()


def test_point_in_time_join_avoids_shuffle_for_hot_keys(spark, chain, cost_of):
    lines_df = chain["soldvia"].selectExpr(
        "if(tid < 'S00002', NULL, productid) AS productid", "to_date(posted_at) AS day"
    )
    versions_df = chain["product"].selectExpr(
        "productid", "explode(sequence(0, 8)) AS version"
    )
    intervals_df = versions_df.selectExpr(
        "*",
        "if(version > 0, date_add(DATE '2013-01-01', version), NULL) AS since",
        "if(version < 8, date_add(DATE '2013-01-02', version), NULL) AS until",
    )
    hot_members_df, _ = cost_of(
        lambda: select_hot_members(intervals_df, lines_df, ["productid"])
    )
    assert set(
        to_multiset(hot_members_df.groupBy("productid").count().select("count"))
    ) == {(9,)}
    assert hot_members_df.count() < 320

    def compute_join_digest(*join_args):
        return digest(
            point_in_time_join(
                lines_df, intervals_df, ["productid"], "day", True, *join_args
            )
        )

    expected, baseline_metrics = cost_of(compute_join_digest)
    result, metrics = cost_of(lambda: compute_join_digest(hot_members_df))
    assert (
        result == expected
        and metrics["shuffled"] < baseline_metrics["shuffled"] - 0.8 * LINE_COUNT
    )


def assert_facts_match_source(warehouse, sources):
    published_df = warehouse.read_back(warehouse.published(FACTS).read())
    assert digest(published_df) == digest(
        build_source_facts(sources).select(*published_df.columns)
    )


def test_initial_load_shuffles_hot_key_lines_once(chain, cost_of):
    warehouse = build_temp_dimension_warehouse(chain, end_of_day("2013-01-01"))
    _, metrics = cost_of(
        lambda: fact_loads.refresh_facts(chain, warehouse, end_of_day("2013-01-10"))
    )
    assert_facts_match_source(warehouse, chain)
    assert metrics["shuffled"] < 2.5 * LINE_COUNT


def test_read_back_avoids_shuffle_for_hot_keys(loaded, cost_of):
    facts_df = loaded.published(FACTS).read()
    result, metrics = cost_of(lambda: digest(loaded.read_back(facts_df)))
    assert (
        result == digest(loaded.read_back(facts_df))
        and metrics["shuffled"] < LINE_COUNT // 4
    )


def test_initial_load_filters_out_only_ineligible_lines(spark, shop):
    shop.sell("T8", "2013-02-01", ("X1", 1))
    late_line = ("X1", "T3", 1, noon("2013-02-01"))
    early_line = ("X1", "T9", 1, noon("2013-01-01"))
    shop.tables["soldvia"] += [late_line, early_line]
    warehouse = shop.warehouse(with_facts=False)
    run_time = end_of_day("2013-01-02")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _, review = fact_loads.find_increment(shop.sources(), warehouse, run_time, 3)
    expected_counts = {("T1",): 1, ("T2",): 2, ("T3",): 2, ("T4",): 1, ("T9",): 1}
    assert to_multiset(review.lines.select("tid")) == expected_counts


def test_header_deduplication_shuffles_full_rows_only_for_likely_duplicates(
    spark, cost_of
):
    ids_df = spark.range(101_000, numPartitions=2).selectExpr("id % 100000 AS number")
    headers_df = materialize(
        ids_df.selectExpr(
            "concat('T', nullif(number, 0)) AS tid",
            "'Sales' AS product_type",
            "md5(string(number)) AS customer_id",
            "'A1' AS store_id",
            "DATE '2013-01-01' AS tdate",
        )
    )
    expected, baseline_metrics = cost_of(
        lambda: digest(deduplicate_headers(headers_df))
    )
    result, metrics = cost_of(lambda: digest(drop_rare_duplicate_headers(headers_df)))
    assert result == expected and result[0] == 100_000
    assert metrics["shuffled_bytes"] < baseline_metrics["shuffled_bytes"] / 2


def test_small_store_dimension_is_joined_after_header_shuffle(chain, cost_of):
    plan, _ = cost_of(
        lambda: get_executed_plan(
            fact_loads.match_all_lines(chain, extract_source_members(chain))
        )
    )
    assert plan.index("Join [store_id#") < plan.index("Join [tid#")


def test_review_prunes_staged_columns_not_needed_for_comparison(chain, loaded):
    tids_df = chain["salestransaction"].filter("tdate = DATE '2013-01-01'")
    staged_df = Review.of(chain, loaded, tids_df).staged
    assert staged_df.columns == [*LINE_COLUMNS, "reason", "entries"]
    assert staged_df.count() == LINE_COUNT // 10


def test_repeated_transaction_values_are_stored_compactly(spark, tmp_path):
    facts_df = spark.range(60_000, numPartitions=1).selectExpr(
        "1L AS calendar_key",
        "1L AS store_key",
        "pmod(xxhash64(id DIV 3), 1000000) AS customer_key",
        "1L AS product_key",
        "concat('T', id DIV 3) AS tid",
        "'Sales' AS revenue_type",
        "1 AS units_sold",
        "CAST(1 AS DECIMAL(9, 2)) AS revenue",
    )
    fact_table = Warehouse.temporary(spark).published(FACTS)
    baseline_table = Table(spark, str(tmp_path), partition=fact_table.partition)
    for table in (fact_table, baseline_table):
        table.replace(facts_df)
    assert digest(fact_table.read()) == digest(facts_df)
    assert get_source_bytes(fact_table.read()) < 0.8 * get_source_bytes(
        baseline_table.read()
    )


def test_dimensions_are_stored_compactly(spark, loaded, tmp_path):
    products_df = loaded.published(PRODUCTS).read()
    baseline_path = str(tmp_path / "plain")
    products_df.write.parquet(baseline_path)
    assert get_source_bytes(products_df) < 0.8 * get_source_bytes(
        spark.read.parquet(baseline_path)
    )
