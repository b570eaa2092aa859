"""End-to-end CLI tests, from landing extracts to querying the warehouse."""

import shlex
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starforge import cli
from starforge.errors import ValidationError
from starforge.sources.landing import LandingZone
from tests.shop import noon
from tests.support import to_multiset, write_extracts


def run(command_line: str) -> None:
    cli.main(shlex.split(command_line))


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command} --help")
    assert f"usage: starforge {command}" in capsys.readouterr().out


def test_warehouse_lifecycle_end_to_end(spark, shop, tmp_path):
    warehouse_args = f"--staging {tmp_path}/staging --warehouse {tmp_path}/published"
    source_args = f"--source {write_extracts(tmp_path, shop.tables)}"
    run(f"land {source_args} --landing {tmp_path}/zone")
    run(
        f"load --source {tmp_path}/zone --landed {warehouse_args} --run-time 2013-01-03T23:59:59"
    )

    shop.edit(noon("2013-01-04"), "product", "X4", "Lamp", Decimal(7), "V1", "TN")
    shop.sell("T6", "2013-01-04", ("X4", 1))
    write_extracts(tmp_path, shop.tables)
    nightly_args = f"{source_args} {warehouse_args} --run-time 2013-01-04T23:59:59"
    snapshot_args = "--aggregates full_daily_snapshot --featured-category Tents"
    run(f"nightly {nightly_args} --catch-up {snapshot_args}")
    run(f"refresh-dimensions --new-only {nightly_args}")
    for command in (
        "refresh-prices",
        "refresh-facts --only Sales",
        "backfill",
        "retry",
    ):
        run(f"{command} {nightly_args}")
    run(f"late-lines {nightly_args} --rental-units 1")
    run(f"extend-calendar 2024-01-01 {nightly_args}")
    run(f"quarantine {warehouse_args}")
    run(f"compact {warehouse_args}")
    run(f"reload-month 201301 {nightly_args}")
    run(f"refresh-aggregates {warehouse_args} {snapshot_args}")

    totals_sql = (
        "SELECT sum(total_revenue), sum(category_revenue) FROM full_daily_snapshot"
    )
    run(f"sql '{totals_sql}' {warehouse_args} --output {tmp_path}/totals")
    total_revenue, category_revenue = spark.read.parquet(f"{tmp_path}/totals").first()
    assert (total_revenue, category_revenue) == (Decimal("637.01"), Decimal("537.01"))
    run(f"reconcile {nightly_args} --output {tmp_path}/counts")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/counts").select("dropped_rows")
    ) == {(0,): 5}
    run(f"export {warehouse_args} --export {tmp_path}/export")
    assert spark.read.parquet(f"{tmp_path}/export/price").count() == 6


def test_correct_and_enter_commands_update_and_insert_landing_rows(
    spark, shop, tmp_path
):
    zone = LandingZone(spark, f"{tmp_path}/zone")
    landing_args = f"--landing {tmp_path}/zone"
    zone.table("product").replace(shop.sources()["product"])
    correction_command = f"correct product {landing_args} --where \"vendorid = 'V2'\""
    run(
        f"{correction_command} --set productprice 'productprice * 2' --output {tmp_path}/matched"
    )
    with pytest.raises(PySparkException, match="does not fit"):
        run(f"{correction_command} --set productprice 1000000")
    with pytest.raises(ValidationError, match="ids of product"):
        run(f"{correction_command} --set productid vendorid")
    row_args = "--row X4 Lamp 7 V1 TN --row X1 Taken 1 V1 TN --row X5 Rope cheap V1 TN"
    run(f"enter product {landing_args} {row_args} --output {tmp_path}/refused")

    matched_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("matched", "refused")
    )
    assert to_multiset(matched_df.select("productid")) == to_multiset(
        [("X2",), ("X3",)]
    )
    assert dict(rejected_df.select("productid", "bad_columns").collect()) == {
        "X1": "productid",
        "X5": "productprice",
    }
    prices = dict(
        zone.table("product").read().select("productid", "productprice").collect()
    )
    assert prices == {"X1": 50, "X2": 200, "X3": Decimal("0.02"), "X4": 7}
