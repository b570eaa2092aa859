"""Tests for new dimension members, SCD Type 2 versioning, and recovery from interrupted runs."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.errors import ValidationError
from starforge.operators.versions import FIRST_DAY, OPEN_END
from starforge.plans import dimension_loads, views
from starforge.plans.warehouse import CATEGORIES
from starforge.sources.edits import as_of
from starforge.sources.tables import Table
from starforge.star.dimensions import PRODUCTS
from tests.shop import day, end_of_day, noon
from tests.support import to_multiset, create_df

PRICE = Decimal("50.00")


@pytest.fixture
def warehouse(shop):
    return shop.warehouse(with_facts=False)


def refresh(shop, warehouse, run_time):
    dimension_loads.refresh_history(
        as_of(shop.sources(), run_time), warehouse, run_time
    )


def stage_rename(shop, warehouse):
    run_time = end_of_day("2013-02-01")
    shop.edit(noon("2013-02-01"), "product", "X1", "Clog", PRICE, "V1", "FW")
    snapshot_df = dimension_loads.take_snapshot(
        as_of(shop.sources()), warehouse, PRODUCTS
    )
    dimension_loads.stage_versions(warehouse, PRODUCTS, snapshot_df, run_time)


def history(warehouse, product_id="X1", product_type="Sales"):
    return [
        (row.product_name, row.valid_from, row.valid_until, row.status)
        for row in warehouse.published(PRODUCTS).read().orderBy("product_key").collect()
        if (row.product_id, row.product_type) == (product_id, product_type)
    ]


def test_rename_and_revert_each_create_version_for_edited_product_type_only(
    shop, warehouse
):
    shop.edit(noon("2013-02-01"), "product", "X1", "Clog", PRICE, "V1", "FW")
    shop.edit(noon("2013-03-01"), "product", "X1", "Boot", PRICE, "V1", "FW")
    # The last two runs check idempotency by replaying the latest run date and an earlier one.
    for run_date in ("2013-02-01", "2013-03-01", "2013-03-01", "2013-02-01"):
        refresh(shop, warehouse, end_of_day(run_date))
    assert history(warehouse) == [
        ("Boot", FIRST_DAY, day("2013-01-31"), "N"),
        ("Clog", day("2013-02-01"), day("2013-02-28"), "N"),
        ("Boot", day("2013-03-01"), OPEN_END, "C"),
    ]
    assert history(warehouse, "X1", "Rental") == [("Yurt", FIRST_DAY, OPEN_END, "C")]


def test_same_day_changes_leave_one_current_version(shop, warehouse):
    for name, run_time in (
        ("Clog", noon("2013-02-01")),
        (None, end_of_day("2013-02-01")),
    ):
        shop.edit(run_time, "product", "X1", name, PRICE, "V1", "FW")
        refresh(shop, warehouse, run_time)
    assert history(warehouse)[1:] == [
        ("Clog", day("2013-02-01"), day("2013-01-31"), "N"),
        (None, day("2013-02-01"), OPEN_END, "C"),
    ]


def test_vendor_rename_creates_product_versions_but_price_change_does_not(
    shop, warehouse
):
    shop.edit(noon("2013-02-01"), "vendor", "V2", "Australis")
    shop.edit(noon("2013-02-01"), "product", "X1", "Boot", Decimal("60.00"), "V1", "FW")
    refresh(shop, warehouse, end_of_day("2013-02-01"))
    new_versions_df = warehouse.published(PRODUCTS).read().filter("version_no = 2")
    assert to_multiset(new_versions_df.select("product_name")) == to_multiset(
        [("Tent",), ("Peg",), ("Yurt",)]
    )


def test_new_members_are_appended_without_rewriting_existing_files(shop, warehouse):
    published_table = warehouse.published(PRODUCTS)
    before_df = published_table.read()
    shop.edit(noon("2013-02-01"), "product", "X1", "Clog", PRICE, "V1", "FW")
    shop.edit(
        noon("2013-02-01"), "rentalproducts", "X2", "Canoe", "V1", "TN", PRICE, PRICE
    )
    for _ in range(2):
        dimension_loads.append_new_members(
            as_of(shop.sources()), warehouse, end_of_day("2013-02-01")
        )
    assert published_table.read().exceptAll(before_df).first().product_name == "Canoe"
    assert published_table.read().count() == 5
    assert set(before_df.inputFiles()) < set(published_table.read().inputFiles())


def test_run_interrupted_before_publish_resumes_with_same_surrogate_keys(
    shop, warehouse
):
    staging_table = warehouse.staged_versions(PRODUCTS)
    stage_rename(shop, warehouse)
    staged_df = staging_table.read()
    pending_df = staged_df.filter("NOT loaded").select("product_name", "loaded_at")
    assert to_multiset(pending_df) == to_multiset(
        [("Boot", end_of_day("2013-02-01")), ("Clog", end_of_day("2013-02-01"))]
    )
    assert history(warehouse) == [("Boot", FIRST_DAY, OPEN_END, "C")]

    refresh(shop, warehouse, end_of_day("2013-02-01"))
    assert to_multiset(warehouse.published(PRODUCTS).read()) == to_multiset(
        staged_df.select(*PRODUCTS.schema.names)
    )
    assert staging_table.read().filter("NOT loaded").isEmpty()


@pytest.mark.parametrize(
    "damage, problem",
    [
        ({"product_key": 1}, "key pending twice"),
        ({"status": "C"}, "history of dim_product"),
    ],
)
def test_invalid_batch_is_not_published(shop, warehouse, damage, problem):
    staging_table = warehouse.staged_versions(PRODUCTS)
    stage_rename(shop, warehouse)
    pending_df = staging_table.read(batches=staging_table.pending).drop("loaded")
    invalid_df = pending_df.withColumns(
        {name: F.lit(value) for name, value in damage.items()}
    )
    staging_table.commit(staging_table.write(invalid_df), batches=staging_table.pending)
    with pytest.raises(ValidationError, match=problem):
        dimension_loads.publish_versions(warehouse, PRODUCTS)
    assert history(warehouse) == [("Boot", FIRST_DAY, OPEN_END, "C")]


def test_multi_version_view_can_be_queried_replaced_and_dropped(spark, shop, warehouse):
    def recreate_and_query_view():
        views.create_views(warehouse)
        products_df = spark.table(views.MULTI_VERSION_VIEW)
        return to_multiset(
            products_df.select("product_id", "pending_versions", "needs_expiry")
        )

    stage_rename(shop, warehouse)
    assert recreate_and_query_view() == to_multiset([("X1", 1, True)])
    dimension_loads.publish_versions(warehouse, PRODUCTS)
    assert recreate_and_query_view() == to_multiset([("X1", 0, False)])
    assert spark.catalog.dropTempView(views.MULTI_VERSION_VIEW)


def test_category_rename_updates_row_in_place_and_preserves_key(shop, warehouse):
    dimension_loads.refresh_categories(warehouse)
    before_df = warehouse.published(CATEGORIES).read()
    shop.edit(noon("2013-02-01"), "category", "TN", "Shelters")
    refresh(shop, warehouse, end_of_day("2013-02-01"))
    dimension_loads.refresh_categories(warehouse)
    assert to_multiset(warehouse.published(CATEGORIES).read()) == to_multiset(
        before_df.replace("Tents", "Shelters")
    )


def test_key_registry_resumes_from_persisted_state(spark, tmp_path):
    schema = create_df(spark, "id string, key bigint, batch_no int", []).schema
    for batch_no, ids in [(1, "db"), (2, "abca"), (2, "z"), (3, "abcd")]:
        incoming_df = create_df(spark, "id string", [(member_id,) for member_id in ids])
        dimension_loads.register_keys(
            Table(spark, str(tmp_path), schema), incoming_df, "key", batch_no
        )
    expected = [("b", 1, 1), ("d", 2, 1), ("a", 3, 2), ("c", 4, 2)]
    assert to_multiset(Table(spark, str(tmp_path)).read()) == to_multiset(expected)
