"""Tasks do not buffer more rows than necessary during large nightly loads."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from starforge.operators import sieves
from starforge.plans import fact_loads
from starforge.plans.line_records import Review, quarantined_lines
from starforge.session import materialize
from starforge.star.dimensions import CUSTOMERS
from tests.shop import end_of_day, noon
from tests.support import to_multiset, capture_row_metrics, settings

ROW_COUNT = 250_000


@pytest.fixture
def memory_of(spark, tmp_path):
    """Execute `build_df()` with auto-broadcast disabled; return its rows and peak task memory."""
    run_ids = count()

    def run(build_df):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            with capture_row_metrics(
                spark, tmp_path / f"events-{next(run_ids)}"
            ) as metrics:
                rows = to_multiset(build_df())
        return rows, metrics["task_memory"]

    return run


@pytest.fixture
def no_batch_is_tiny(monkeypatch):
    monkeypatch.setattr(sieves, "TINY_BYTES", 0)


@pytest.mark.usefixtures("no_batch_is_tiny")
def test_new_transaction_lines_are_counted_without_buffering(spark, shop, memory_of):
    warehouse = shop.warehouse()
    shop.sell("T6", "2013-01-04")
    new_lines_df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "'X3'", "'T6'", "CAST(id AS INT)", "TIMESTAMP_NTZ '2013-01-04 12:00:00'"
    )
    sale_lines_df = materialize(shop.sources()["soldvia"].union(new_lines_df))
    sources = shop.sources().replacing({"soldvia": sale_lines_df})

    def count_by_load_status():
        matched_df = fact_loads.match_reviewed_lines(
            Review.of(sources, warehouse), sources, warehouse
        )
        return matched_df.groupBy("is_loaded").sum("copies", "facts")

    rows, peak_memory = memory_of(count_by_load_status)
    assert rows == to_multiset([(True, 6, 6), (False, ROW_COUNT, 0)])
    assert peak_memory < 15_000_000


@pytest.mark.usefixtures("no_batch_is_tiny")
def test_duplicate_and_invalid_new_lines_are_each_processed_exactly_once(shop):
    warehouse = shop.warehouse()
    # Synthetic data: a resent header and duplicate lines with null or empty values.
    for _ in range(2):
        shop.sell("T6", "2013-01-04", ("X1", 1), (None, 1), ("X1", None))
        shop.tables["soldvia"] += [
            ("X1", tid, 1, noon("2013-01-04")) for tid in (None, "", "T1")
        ]
    sources = shop.sources()
    for _ in range(2):
        increment = fact_loads.Increment(None, Review.of(sources, warehouse))
        batch_id = fact_loads.stage_increment(
            sources, warehouse, end_of_day("2013-01-04"), increment
        )
    assert warehouse.staged_lines.read(batches=[batch_id]).isEmpty()
    assert to_multiset(warehouse.staged_facts(["2"]).select("tid", "revenue")) == {
        ("T6", 50): 2
    }
    reasons = [("T6", "no_product"), ("T6", "bad_revenue"), ("T1", "late_line")]
    reasons += [(None, "no_header"), ("", "no_header")]
    assert to_multiset(
        quarantined_lines(warehouse).select("tid", "reason")
    ) == to_multiset(2 * reasons)


def test_read_back_does_not_buffer_facts_for_skewed_customer_key(
    spark, shop, memory_of
):
    warehouse = shop.warehouse(with_facts=False)
    customer_key = (
        warehouse.published(CUSTOMERS)
        .read()
        .filter("customer_id = 'C1'")
        .first()
        .customer_key
    )
    facts_df = spark.range(4 * ROW_COUNT, numPartitions=2).selectExpr(
        "id AS units_sold",
        f"CASE id WHEN 0 THEN NULL WHEN 1 THEN -1L ELSE {customer_key} END customer_key",
    )

    def aggregate_by_customer():
        enriched_df = warehouse.read_back(facts_df, "customer_id", "units_sold")
        return enriched_df.groupBy("customer_id").agg(F.count("*"), F.min("units_sold"))

    # By default, AQE doesn't convert a sort-merge join to a shuffled hash join at runtime.
    with settings(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"}
    ):
        rows, peak_memory = memory_of(aggregate_by_customer)
    assert rows == to_multiset([("C1", 4 * ROW_COUNT - 2, 2)])
    assert peak_memory < 15_000_000
