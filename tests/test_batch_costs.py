"""Tests that shuffle and write volumes scale with batch size, regardless of stored data size."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.operators import sieves
from starforge.plans import dimension_loads, fact_loads
from starforge.plans.warehouse import FACTS
from starforge.sources.edits import as_of
from starforge.sources.tables import MicroBatch
from starforge.star.dimensions import PRODUCTS
from tests.shop import end_of_day, noon
from tests.support import to_multiset, capture_row_metrics, settings

# Shuffling or rewriting all stored rows, or a whole dimension, processes at least this many rows.
STORED_ROW_COUNT = 2000
MAX_PROCESSED_ROWS = STORED_ROW_COUNT // 4


@pytest.fixture
def big_shop(shop):
    """Extend the shop with many customers and products, each with one December sale."""
    for i in range(STORED_ROW_COUNT):
        shop.tables["retail_customer"].append((f"K{i}", "Kim", "10555"))
        shop.tables["product"].append((f"P{i}", "Pot", Decimal(101), "V1", "TN"))
        sale_date = date(2013, 12, 1) + timedelta(days=i * 20 // STORED_ROW_COUNT)
        shop.sell(f"U{i:05d}", str(sale_date), (f"P{i}", 1), customer=f"K{i}")
    shop.sell("U50000", "2013-12-28", ("X1", 1))
    return shop


@pytest.fixture
def cost_of(spark, tmp_path):
    """Return a function that runs a job with auto-broadcast disabled and returns its metrics."""

    def measure_job(job, *args):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            with capture_row_metrics(spark, tmp_path / "events") as metrics:
                job(*args)
        return metrics

    return measure_job


def test_range_and_bloom_filters_keep_all_target_ids_with_few_false_positives(spark):
    ids_df = spark.range(200_000).select(
        "id", F.format_string("T'%06d", "id").alias("tid")
    )
    is_target = "id IN (7, 90001) OR id >= 180000"
    range_filtered_df = ids_df.filter(
        sieves.build_id_range_predicate(ids_df.filter(is_target), "tid")
    )
    bloom_filtered_df = sieves.bloom_filter(ids_df, ids_df.filter(is_target), ["tid"])
    for filtered_df in (range_filtered_df, bloom_filtered_df):
        target_count, total_count = filtered_df.selectExpr(
            f"count_if({is_target})", "count(*)"
        ).first()
        assert target_count == 20_002 and total_count < target_count + 100
    assert sieves.build_id_filter(ids_df.limit(0), "tid")(ids_df).isEmpty()


def test_nightly_load_stays_incremental_with_very_old_and_post_dated_tids(
    big_shop, cost_of
):
    warehouse = big_shop.warehouse(with_facts=False)
    fact_loads.refresh_facts(big_shop.sources(), warehouse, end_of_day("2013-12-28"))
    big_shop.sell("A", "2013-12-29", ("X1", 1))
    big_shop.sell("Z", "2014-03-01", ("P7", 1), posted="2013-12-29")
    metrics = cost_of(
        fact_loads.refresh_facts,
        big_shop.sources(),
        warehouse,
        end_of_day("2013-12-29"),
    )
    assert (
        metrics["shuffled"] < MAX_PROCESSED_ROWS
        and metrics["written"] < MAX_PROCESSED_ROWS
    )
    new_facts_df = warehouse.published(FACTS).read(batches=["2"])
    assert to_multiset(new_facts_df.select("tid")) == to_multiset([("A",), ("Z",)])


def test_expiring_version_does_not_rewrite_existing_files(big_shop, cost_of):
    warehouse = big_shop.warehouse(with_facts=False)
    tables = (warehouse.staged_versions(PRODUCTS), warehouse.published(PRODUCTS))

    def rename_product(name, run_date):
        big_shop.edit(noon(run_date), "product", "X1", name, Decimal(50), "V1", "FW")
        dimension_loads.refresh_history(
            as_of(big_shop.sources()), warehouse, end_of_day(run_date)
        )

    rename_product("Clog", "2013-12-29")
    files_before = [set(table.read().inputFiles()) for table in tables]
    snapshot_row_count = STORED_ROW_COUNT + 4
    assert cost_of(rename_product, "Mule", "2013-12-30")[
        "written"
    ] == snapshot_row_count + 2 * len(tables)
    assert all(
        files < set(table.read().inputFiles())
        for files, table in zip(files_before, tables)
    )
