"""Tests for full and incremental builds of aggregates and snapshots, and fact table maintenance."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from starforge.plans.warehouse import FACTS
from starforge.sources.tables import Table
from starforge.star import aggregates
from starforge.star.aggregates import STORE_AND_DATE, SnapshotRules
from starforge.star.facts import build_source_facts
from tests.shop import day
from tests.support import create_df


def test_full_snapshot_aggregates_by_store_and_date(shop):
    # The expensive_over threshold is exclusive: T2 (100.01) counts, but T1 (100.00) does not.
    snapshot_df = aggregates.build_full_snapshot(
        build_source_facts(shop.sources()), STORE_AND_DATE
    )
    assert sorted(snapshot_df.collect()) == [
        (
            "A1",
            day("2013-01-01"),
            Decimal("240.01"),
            3,
            Decimal("80.003333"),
            2,
            100,
            140,
            1,
        ),
        ("A2", day("2013-01-02"), 300, 1, 300, 0, 0, 0, 1),
        ("A2", day("2013-01-03"), 90, 1, 90, 0, 0, 90, 0),
    ]


def test_full_snapshot_applies_custom_rules(shop):
    rules = SnapshotRules(
        "Tents", expensive_over=Decimal("39.995"), zip_prefix_length=3
    )
    snapshot_df = aggregates.build_full_snapshot(
        build_source_facts(shop.sources()), STORE_AND_DATE, rules
    )
    assert min(snapshot_df.collect())[5:] == (2, Decimal("140.01"), 0, 3)


@pytest.mark.parametrize("sign", [1, -1])
def test_average_revenue_rounds_half_away_from_zero(spark, sign):
    rows = [("A", str(i), sign * (i == 0)) for i in range(32)]
    facts_df = create_df(spark, "store string, tid string, cents long", rows)
    snapshot_df = aggregates.build_basic_snapshot(facts_df, ["store"])
    assert snapshot_df.first().avg_revenue_per_transaction == sign * Decimal("0.000313")


@pytest.fixture
def fragmented(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition=F.col("month"))
    for batch_id in "abcd":
        rows = [("01", Decimal(1))] * 50 + [("02", Decimal(2))] * (batch_id == "a")
        table.append(
            create_df(spark, "month string, revenue decimal(9,2)", rows), batch_id
        )
    return table
