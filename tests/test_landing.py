"""Tests for landing zone ingestion from Parquet, delimited text and manual entry."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starforge.errors import SchemaMismatch
from starforge.sources import listings, manual, text
from starforge.sources.landing import LandingZone, land_extracts
from starforge.sources.schemas import SCHEMAS
from tests.shop import noon
from tests.support import to_multiset, create_df, write_extracts


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "zone"))


def test_landing_deduplicates_headers_but_not_lines_and_records_quarantine_reasons(
    shop, zone, tmp_path
):
    shop.sell("T1", "2013-01-01", ("X1", 2))
    shop.sell("T6", None, ("X1", None), posted="2013-01-04")
    land_extracts(write_extracts(tmp_path, shop.tables), zone)
    counts_by_table = {
        name: counts for name, *counts in land_extracts(str(tmp_path), zone).collect()
    }
    assert (counts_by_table["salestransaction"], counts_by_table["soldvia"]) == (
        [5, 1, 1, 3],
        [6, 0, 1, 5],
    )
    assert zone.quarantine("salestransaction").read().first().reason == "null_tdate"
    assert zone.quarantine("soldvia").read().first().reason == "null_noofitems"
    assert (
        listings.sale_line_details(zone.sources())
        .filter("product_name = 'Boot'")
        .count()
        == 2
    )


@pytest.mark.parametrize(
    "columns, problem",
    [
        ({"vendorid": ["V1"]}, "is missing"),
        ({"vendorid": [1], "vendorname": ["A"]}, "is bigint"),
    ],
)
def test_schema_mismatch_aborts_landing(shop, zone, tmp_path, columns, problem):
    write_extracts(tmp_path, shop.tables)
    pq.write_table(pa.table(columns), tmp_path / "vendor.parquet")
    with pytest.raises(SchemaMismatch, match=problem):
        land_extracts(str(tmp_path), zone)
    assert zone.table("store").partitions == []


def test_text_round_trip_preserves_arbitrary_strings(spark, zone, tmp_path):
    # Generate names from characters that commonly break delimited text parsing.
    rng = random.Random(2)
    tokens = [*'",\\\n\r \t#aé🌲\0', "\r\n", "\\N", "null"]
    names = [None, "", "x" * 50_000, *tokens]
    names += ["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)]
    rows = [(name or "id", name, Decimal("-0.50"), "", name) for name in names]
    text.export_text(create_df(spark, SCHEMAS["product"], rows), str(tmp_path / "text"))
    text.import_text(str(tmp_path / "text"), zone, "product")
    assert to_multiset(zone.table("product").read()) == to_multiset(rows)


def test_text_round_trip_preserves_dates_and_microseconds(spark, zone, tmp_path):
    rows = [
        ("T1", None, "", date(1970, 1, 1), datetime(2022, 3, 13, 2, 30, 0, 1)),
        ("T2", "C", "S", None, datetime(2032, 12, 31, 23, 59, 59, 999_999)),
    ]
    text.export_text(
        create_df(spark, SCHEMAS["salestransaction"], rows), str(tmp_path / "text")
    )
    text.import_text(str(tmp_path / "text"), zone, "salestransaction")
    assert to_multiset(zone.table("salestransaction").read()) == to_multiset(rows)


def test_corrupt_records_are_preserved_as_raw_text(zone, tmp_path):
    # Synthetic corrupt records: non-numeric quantity, invalid date, too few and too many fields.
    timestamp = "2013-01-01 12:00:00"
    malformed_lines = [
        f"X,T,many,{timestamp}",
        "X,T,1,2013-02-30 12:00:00",
        "X,T",
        f"X,T,1,{timestamp},more",
    ]
    (tmp_path / "lines.csv").write_text(
        "\n".join([f"X,T,,{timestamp}", *malformed_lines, ""])
    )
    text.import_text(str(tmp_path / "lines.csv"), zone, "soldvia")
    assert to_multiset(zone.table("soldvia").read()) == to_multiset(
        [("X", "T", None, noon("2013-01-01"))]
    )
    corrupt_records = text.corrupt_records_table(zone, "soldvia").read().collect()
    assert sorted(row.raw_text for row in corrupt_records) == sorted(malformed_lines)


def test_manual_entry_casts_rows_appends_once_and_reports_invalid_columns(shop, zone):
    table = zone.table("soldvia")
    table.replace(shop.sources()["soldvia"])
    files_before = set(table.read().inputFiles())
    # Synthetic entries; the last one deliberately has a non-numeric quantity.
    entries = [
        ("X9", "T9", "4", "2013-01-05 12:00:00"),
        {"tid": "T9", "productid": "X9"},
        {"tid": "T9", "productid": "X8", "noofitems": "four"},
    ]
    entries_df = manual.create_text_rows(shop.spark, SCHEMAS["soldvia"].names, entries)
    assert [
        manual.append_text_rows(entries_df, zone, "soldvia", "monday") for _ in range(2)
    ] == [1, 1]

    per_product_df = listings.lines_per_product(zone.sources()).filter(
        "product_id > 'X3'"
    )
    assert to_multiset(per_product_df) == to_multiset(
        [("X9", 2, 4, noon("2013-01-05"))]
    )
    rejected_df = manual.rejected_rows_table(zone, "soldvia").read()
    assert to_multiset(rejected_df) == to_multiset(
        [("X8", "T9", "four", None, "noofitems")]
    )
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize("entry", [("X9",), {"product": "X9"}])
def test_manual_entry_with_wrong_columns_raises_schema_mismatch(spark, entry):
    with pytest.raises(SchemaMismatch):
        manual.create_text_rows(spark, ["productid", "tid"], [entry])
