"""Test the physical plan properties that jobs need to scale on a cluster."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from starforge.models.recommendations import get_purchases
from starforge.operators.joins import broadcast_if_small
from starforge.plans.fact_loads import match_reviewed_lines
from starforge.plans.line_records import Review
from starforge.plans.queries import build_temp_warehouse
from starforge.plans.warehouse import FACTS
from starforge.reports import queries as reports
from starforge.session import materialize
from starforge.sources.extracts import open_extracts
from starforge.sources.listings import sale_line_details
from starforge.sources.naming import TRANSACTION_ID_COLUMNS, headers, lines
from starforge.star import queries as star
from starforge.star.aggregates import STORE_AND_DATE, build_full_snapshot
from starforge.star.dimensions import extract_product_members
from starforge.star.facts import extract_priced_lines, build_source_facts
from starforge.streaming.intake import LineMatcher
from tests.shop import Shop
from tests.support import get_executed_plan, settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "query",
    [
        star.dim_customer,
        star.dim_product_price,
        star.find_unseen_names,
        star.backfill_price_history,
        star.fact_revenue,
        reports.local_revenue_as_of,
        reports.revenue_rollup,
        reports.top_products_by_category,
        reports.rent_then_buy,
        reports.rentals_out_per_day,
        reports.store_revenue_trend,
        reports.reprice_revenue_as_of,
    ],
)
def test_plan_avoids_broadcast_cartesian_single_partition_and_python(
    spark, small_dir, query
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(query(spark, small_dir))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_joined_dimension_is_broadcast_only_below_threshold(spark, small_dir):
    members_df = extract_product_members(open_extracts(spark, small_dir))
    assert broadcast_if_small(members_df) is not members_df
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert broadcast_if_small(members_df) is members_df


def test_full_snapshot_scans_each_table_once_and_prunes_name_columns(spark, small_dir):
    plan = get_executed_plan(
        build_full_snapshot(
            build_source_facts(open_extracts(spark, small_dir)), STORE_AND_DATE
        )
    )
    assert plan.count("FileScan") == 11
    assert not re.findall("LeftOuter|productname|customername|vendorname", plan)


def test_watermark_filter_is_pushed_down_to_header_scan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(star.extract_new_sales(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(tdate,2022-12-31\)", plan)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return sources where one product, tid, customer and store each have a third of the rows."""

    def build_skewed_key(prefix: str, salt: int) -> str:
        suffix_expr = (
            f"if(pmod(hash(id, {salt}), 3) = 0, 0, pmod(hash(id, -{salt}), 30000))"
        )
        return f"concat('{prefix}', {suffix_expr})"

    ids_df = spark.range(30_000, numPartitions=8)
    line_ids_df = spark.range(90_000, numPartitions=8)
    posted_at = "TIMESTAMP_NTZ '2013-01-01' AS posted_at"
    tables = {
        "product": ids_df.selectExpr(
            "concat('P', id) AS productid",
            "'Pot' AS productname",
            "CAST(1 AS DECIMAL(7, 2)) AS productprice",
            "'V1' AS vendorid",
            "'FW' AS categoryid",
        ),
        "retail_customer": ids_df.selectExpr(
            "concat('C', id) AS customerid",
            "'Kim' AS customername",
            "'1' AS customerzip",
        ),
        "store": ids_df.selectExpr(
            "concat('S', id) AS storeid", "'1' AS storezip", "'W' AS regionid"
        ),
        "salestransaction": ids_df.selectExpr(
            "concat('T', id) AS tid",
            f"{build_skewed_key('C', 1)} AS customerid",
            f"{build_skewed_key('S', 2)} AS storeid",
            "DATE '2013-01-01' AS tdate",
            posted_at,
        ),
        "soldvia": line_ids_df.selectExpr(
            f"{build_skewed_key('P', 3)} AS productid",
            f"{build_skewed_key('T', 4)} AS tid",
            "CAST(id AS INT) AS noofitems",
            posted_at,
        ),
    }
    materialized_tables = {name: materialize(df) for name, df in tables.items()}
    return Shop(spark).sources().replacing(materialized_tables)


def get_skew_join_keys(spark, build_df):
    """Execute `build_df()` and return the first key of each join that AQE splits for skew."""
    skew_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST_SETTINGS | skew_settings):
        df = build_df()
        checksum_df = df.agg(F.bit_xor(F.xxhash64(*df.columns)))
        assert checksum_df.collect() != [(None,)]
    return set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(checksum_df))
    )


@pytest.mark.parametrize(
    "job, keys",
    [
        (build_source_facts, {"product_id", "tid", "customer_id", "store_id"}),
        (extract_priced_lines, {"product_id", "tid"}),
        (sale_line_details, {"productid", "tid"}),
        (partial(get_purchases, today=date(2013, 1, 1)), {"tid"}),
    ],
)
def test_source_joins_split_skewed_partitions(spark, skewed, job, keys):
    assert get_skew_join_keys(spark, lambda: job(skewed)) >= keys


def test_warehouse_joins_split_skewed_partitions(spark, skewed):
    # AQE splits a skewed partition by map task output, so the fact table needs several files.
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10000"}):
        warehouse = build_temp_warehouse(skewed)
    facts_df = warehouse.published(FACTS).read()
    review = Review.of(skewed, warehouse)
    assert facts_df.agg(F.sum("units_sold")).collect() == [(sum(range(90_000)),)]
    read_back_keys = get_skew_join_keys(spark, lambda: warehouse.read_back(facts_df))
    assert read_back_keys >= {"product_key", "customer_key", "store_key"}
    review_keys = get_skew_join_keys(
        spark, lambda: match_reviewed_lines(review, skewed, warehouse)
    )
    assert review_keys >= {"product_id", "tid", "customer_id", "store_id"}


def test_line_pricing_join_splits_skewed_product_partition(spark, skewed, tmp_path):
    job = LineMatcher(skewed, str(tmp_path))
    matched_df = lines(skewed).join(headers(skewed), TRANSACTION_ID_COLUMNS)
    assert "product_id" in get_skew_join_keys(spark, lambda: job.priced(matched_df))
