"""Large batches keep broadcast sizes bounded and minimize shuffles."""

import re
import threading
from functools import partial
from itertools import count

import pytest
from pyspark.sql import functions as F

from starforge.operators import sieves
from starforge.operators.mutations import upsert
from starforge.operators.spans import point_in_time_join
from starforge.plans import fact_loads
from starforge.plans.warehouse import FACTS
from starforge.session import materialize
from starforge.sources.tables import MicroBatch, Table
from starforge.sources.upserts import UpsertTable
from starforge.star.dimensions import PRODUCTS, build_current_prices, with_prices
from starforge.star.facts import build_source_facts
from starforge.streaming.totals import ExpensiveTransactions
from tests.shop import end_of_day, noon
from tests.support import to_multiset, capture_row_metrics, get_executed_plan, settings

LINE_COUNT = 4000


@pytest.fixture
def busy_shop(shop):
    """Return the shop with 20 extra sales totalling `LINE_COUNT` distinct lines."""
    for n in range(20):
        shop.sell(
            f"U{n}", "2013-01-02", *(("X3", units) for units in range(LINE_COUNT // 20))
        )
    return shop


@pytest.fixture
def cost_of(spark, tmp_path):
    """Run a job with a given broadcast threshold and return its result and metrics."""
    run_ids = count()

    def run(job, limit="-1"):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
            with capture_row_metrics(
                spark, tmp_path / f"events-{next(run_ids)}"
            ) as metrics:
                result = job()
        return result, metrics

    return run


def test_large_bloom_filter_broadcasts_few_rows(spark, cost_of):
    ids_df = spark.range(1_200_000)
    filtered_df = sieves.bloom_filter(ids_df, ids_df.filter("id % 2 = 0"), ["id"])
    (match_count, total_count), metrics = cost_of(
        filtered_df.selectExpr("sum(1 - id % 2)", "count(*)").first
    )
    assert match_count == 600_000 and total_count < 606_000
    assert 0 < metrics["broadcast"] < 70_000


def test_large_upsert_does_not_broadcast_keys(spark, cost_of, tmp_path):
    text_exprs = (f"md5(string(id + {n})) AS text_{n}" for n in range(8))
    df = materialize(spark.range(2000).selectExpr("id", *text_exprs))
    table = UpsertTable(spark, str(tmp_path / "table"), df.schema, ["id"])
    for batch_id in ("1", "2"):
        table.upsert(df, batch_id)
    for count_rows in (
        lambda: upsert(df, df, ["id"]).count(),
        lambda: table.read().count(),
    ):
        row_count, metrics = cost_of(count_rows, limit="200k")
        assert row_count == 2000 and metrics["broadcast"] == 0


def test_large_upsert_does_not_broadcast_highly_compressible_keys(spark, cost_of):
    df = materialize(spark.range(400_000))
    row_count, metrics = cost_of(lambda: upsert(df, df, ["id"]).count(), limit="10m")
    assert row_count == 400_000 and metrics["broadcast"] == 0


def test_large_catalogue_prices_are_not_broadcast(spark, shop, cost_of):
    catalogue_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS productid",
        "'Pot' AS productname",
        "CAST(1 AS DECIMAL(7, 2)) AS productprice",
        "'V1' AS vendorid",
        "'FW' AS categoryid",
    )
    sources = shop.sources().replacing({"product": materialize(catalogue_df)})
    products_df = materialize(PRODUCTS.build(sources))
    for build_prices in (
        partial(build_current_prices, sources, products_df),
        partial(with_prices, products_df, sources),
    ):
        row_count, metrics = cost_of(
            lambda build_prices=build_prices: build_prices().count(), limit="500k"
        )
        assert row_count > 20_000 and metrics["broadcast"] == 0


def test_batch_facts_do_not_shuffle_lines_outside_the_batch(busy_shop, cost_of):
    batch = busy_shop.sources().batch_where(F.col("posted_at") < noon("2013-01-02"))
    tids, metrics = cost_of(
        lambda: to_multiset(build_source_facts(batch).select("tid"))
    )
    assert tids == {("T1",): 1, ("T2",): 2, ("T4",): 1}
    assert metrics["shuffled"] < LINE_COUNT // 4


def test_upsert_table_read_shuffles_only_updated_partitions(spark, cost_of, tmp_path):
    df = spark.range(LINE_COUNT).selectExpr("id", "1 AS amount")
    partition_expr = F.expr("if(id < 10, 'low', 'high')")
    table = UpsertTable(
        spark, str(tmp_path / "table"), df.schema, ["id"], partition_expr
    )
    table.upsert(df, "1")
    table.upsert(spark.range(1).selectExpr("id", "5 AS amount"), "2")
    amounts, metrics = cost_of(lambda: to_multiset(table.read().select("amount")))
    assert amounts == {(1,): LINE_COUNT - 1, (5,): 1}
    assert metrics["shuffled"] < 20


def test_initial_load_shuffles_lines_for_only_two_joins(busy_shop, cost_of):
    warehouse = busy_shop.warehouse(with_facts=False)
    sources = busy_shop.sources()
    run_time = end_of_day("2013-01-03")
    _, metrics = cost_of(
        lambda: fact_loads.stage_new_transactions(sources, warehouse, run_time)
    )
    assert warehouse.staged_facts().count() == LINE_COUNT + 6
    assert metrics["shuffled"] < 2.5 * LINE_COUNT


def test_new_cheap_transactions_are_not_written_to_expensive_table(
    shop, cost_of, tmp_path
):
    for n in range(LINE_COUNT):
        shop.sell(f"U{n}", "2013-01-02", ("X3", 1))
    job = ExpensiveTransactions(shop.sources(), str(tmp_path / "tables"))
    _, metrics = cost_of(
        lambda: job.apply(job.select(job.sources), MicroBatch("feed", 0))
    )
    assert to_multiset(job.table.read().select("tid")) == to_multiset(
        [("T2",), ("T3",)]
    )
    assert metrics["written"] < LINE_COUNT + 20


def test_point_in_time_join_does_not_buffer_hot_key_rows(spark, cost_of):
    skewed_df = spark.range(1_000_000).selectExpr(
        "if(id % 10 = 0, id % 1000, 7) AS member"
    )
    members_df = spark.range(1000).selectExpr("id AS member", "id % 2 AS price")
    total, metrics = cost_of(
        lambda: point_in_time_join(skewed_df, members_df, ["member"], "day")
        .agg(F.sum("price"))
        .first()[0]
    )
    assert total == 900_000
    assert metrics["task_memory"] < 10_000_000


def test_prefilter_is_skipped_when_batch_is_larger_than_dimension(spark, cost_of):
    members_df = spark.range(1000)
    batch_df = spark.range(500_000).selectExpr("id % 1000 AS id")
    row_count, metrics = cost_of(
        lambda: sieves.for_batch(members_df, batch_df, ["id"]).count()
    )
    assert row_count == 1000 and metrics["broadcast"] == 0


def test_lines_join_headers_and_dimensions_without_sorting(spark, shop):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(build_source_facts(shop.sources()))
    assert not re.findall(r"Sort \[(tid|product_id|customer_id)#", plan)
