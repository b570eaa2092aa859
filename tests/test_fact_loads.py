"""Tests for initial fact loads, nightly incremental loads, and load recovery."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.errors import ValidationError
from starforge.plans import dimension_loads, fact_loads
from starforge.plans.line_records import quarantined_lines
from starforge.plans.publishing import PublishCandidate, overwrite_published_tables
from starforge.plans.warehouse import CALENDAR, FACTS, PRICES, Warehouse
from starforge.sources.naming import headers, lines
from starforge.star.calendar import Calendar
from starforge.star.dimensions import CUSTOMERS, DIMENSIONS
from starforge.star.facts import enrich_lines, extract_priced_lines
from tests.shop import INITIAL_LOAD_TIME, day, end_of_day, noon
from tests.support import to_multiset

INITIAL_FACTS = to_multiset(
    [
        ("T1", Decimal("100.00")),
        ("T2", Decimal("100.00")),
        ("T2", Decimal("0.01")),
        ("T3", Decimal("300.00")),
        ("T4", Decimal("40.00")),
        ("T5", Decimal("90.00")),
    ]
)


def published(warehouse, *columns):
    return to_multiset(warehouse.read_back(warehouse.published(FACTS).read(), *columns))


def get_new_facts(warehouse):
    """Assert that all six initial facts are present and return (tid, revenue) for the rest."""
    facts = published(warehouse, "tid", "revenue")
    assert facts >= INITIAL_FACTS
    return facts - INITIAL_FACTS


def quarantined(warehouse):
    return to_multiset(quarantined_lines(warehouse).select("tid", "reason"))


def reopen_warehouse(warehouse):
    return Warehouse(
        warehouse.spark, warehouse.staging_folder, warehouse.published_folder
    )


def test_initial_load_publishes_star_schema_and_is_idempotent(shop):
    warehouse = shop.warehouse()
    tables = [
        warehouse.published(table) for table in (CALENDAR, *DIMENSIONS, PRICES, FACTS)
    ]
    initial_contents = [to_multiset(table.read()) for table in tables]
    assert [rows.total() for rows in initial_contents] == [4000, 4, 2, 2, 5, 6]
    assert not get_new_facts(warehouse)
    audit_df = warehouse.staged_facts().select("loaded", "loaded_at")
    assert to_multiset(audit_df) == {(True, end_of_day("2012-12-24")): 6}

    fact_loads.load_warehouse(shop.sources(), warehouse, INITIAL_LOAD_TIME)
    assert [to_multiset(table.read()) for table in tables] == initial_contents


def test_warehouse_persists_calendar(spark, shop, tmp_path):
    calendar = Calendar(day("2013-01-02"), days=1)
    warehouse = Warehouse(
        spark, f"{tmp_path}/staging", f"{tmp_path}/published", calendar
    )
    with pytest.raises(FileNotFoundError):
        reopen_warehouse(warehouse)
    fact_loads.load_warehouse(shop.sources(), warehouse, INITIAL_LOAD_TIME)
    assert reopen_warehouse(warehouse).calendar == calendar
    assert published(warehouse, "tid", "calendar_key") == to_multiset([("T3", 1)])


def test_facts_with_invalid_foreign_keys_are_not_published(shop):
    warehouse = shop.warehouse()
    orphaned_df = warehouse.staged_facts().withColumn("store_key", F.lit(-1))
    with pytest.raises(ValidationError, match="fact_revenue.store_key"):
        overwrite_published_tables(warehouse, [PublishCandidate(FACTS, orphaned_df)])
    assert published(warehouse, "store_id").total() == 6


def test_dimension_reload_is_rejected_when_facts_exist(shop):
    with pytest.raises(ValidationError):
        dimension_loads.load_dimensions(
            shop.sources(), shop.warehouse(), INITIAL_LOAD_TIME
        )


def test_rental_units_sets_units_sold_for_rentals(shop):
    rentals_df = extract_priced_lines(shop.sources(), rental_units=1).filter(
        "product_type = 'Rental'"
    )
    assert to_multiset(rentals_df.select("units_sold")) == {(1,): 2}


def test_same_day_refreshes_load_each_transaction_exactly_once(shop):
    warehouse = shop.warehouse()
    shop.sell("T6", "2013-01-04", ("X1", 1), ("X1", 1))
    fact_loads.refresh_facts(shop.sources(), warehouse, noon("2013-01-04"))
    shop.rent("T6", "2013-01-04", ("X1", "D", 3), ("X1", "W", 6))
    shop.sell("T7", "2013-01-04", ("X2", 1), posted="2013-01-05")
    for _ in range(2):
        fact_loads.refresh_facts(shop.sources(), warehouse, end_of_day("2013-01-04"))
        assert get_new_facts(warehouse) == to_multiset(
            [("T6", 50), ("T6", 50), ("T6", 30), ("T6", 270)]
        )


def test_refresh_quarantines_each_invalid_line_once(shop):
    warehouse = shop.warehouse()
    shop.tables["soldvia"].append(("X1", "R1", 1, noon("2013-01-04")))
    shop.rent("R2", "2013-01-04", ("X1", "d", 1))
    shop.sell("R3", "2013-01-04", ("x1", 1))
    shop.sell("R4", "2013-01-04", ("X1", 1), customer=None)
    shop.sell("R5", "2013-01-04", ("X1", 1), store="A9")
    shop.sell("R6", None, ("X1", 1), posted="2013-01-04")
    shop.sell("R7", "1970-01-01", ("X1", 1), posted="2013-01-04")
    shop.sell("R8", "2013-01-04", ("X2", 100_000), ("X2", 99_999))
    for run_date in ("2013-01-04", "2013-01-05"):
        fact_loads.refresh_facts(shop.sources(), warehouse, end_of_day(run_date))
    assert get_new_facts(warehouse) == to_multiset([("R8", 9_999_900)])
    assert [reason for _, reason in sorted(quarantined(warehouse).elements())] == [
        "no_header",
        "bad_rental_type",
        "no_product",
        "no_customer",
        "no_store",
        "no_date",
        "no_date",
        "bad_revenue",
    ]


def test_refresh_reuses_rental_units_from_initial_load(spark, shop):
    warehouse = Warehouse.temporary(spark, rental_units=1)
    fact_loads.load_warehouse(shop.sources(), warehouse, INITIAL_LOAD_TIME)
    shop.rent("T6", "2013-01-04", ("X1", "W", 5))
    fact_loads.refresh_facts(
        shop.sources(), reopen_warehouse(warehouse), end_of_day("2013-01-04")
    )
    assert published(warehouse, "product_type", "units_sold")[("Rental", 1)] == 3


def test_batch_with_orphaned_facts_stays_pending_until_dimension_is_published(shop):
    warehouse = shop.warehouse()
    run_time = end_of_day("2013-01-04")
    shop.tables["retail_customer"].append(("C3", "Cy", None))
    shop.sell("T6", "2013-01-04", ("X1", 1), customer="C3")
    sources = shop.sources()
    dimension_loads.stage_versions(
        warehouse, CUSTOMERS, CUSTOMERS.members(sources), run_time
    )
    staged_members = fact_loads.read_staged_members(sources, warehouse)
    enriched_df = enrich_lines(
        lines(sources).filter("tid = 'T6'"), headers(sources), staged_members
    )
    fact_loads.stage_lines(warehouse, enriched_df, run_time, "retry")
    with pytest.raises(ValidationError, match="fact_revenue.customer_key"):
        fact_loads.finish_load(warehouse)
    assert (
        warehouse.published(FACTS).read().count() == 6
        and warehouse.staged_lines.pending
    )

    dimension_loads.publish_versions(warehouse, CUSTOMERS)
    fact_loads.finish_load(warehouse)
    assert get_new_facts(warehouse) == to_multiset([("T6", 50)])
