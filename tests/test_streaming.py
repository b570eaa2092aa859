"""Streaming results are independent of batch boundaries, arrival order and restarts."""

from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
from starforge.operators.constraints import audit_history
from starforge.plans.warehouse import FACTS
from starforge.sources import tables
from starforge.star.aggregates import build_basic_snapshot
from starforge.star.facts import READABLE_FACT_COLUMNS
from starforge.streaming import intake
from tests.support import to_multiset


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


def test_header_ingestion_compacts_table_and_still_deduplicates(
    shop, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITES_PER_PARTITION", 2)
    job = intake.HeaderIngestion(shop.sources(), folder)
    for batch_id in range(5):
        shop.sell(f"N{batch_id}", "2013-01-09")
        new_headers_df = job.land(
            job.select(shop.sources()), tables.MicroBatch("feed", batch_id)
        )
    assert to_multiset(new_headers_df.select("tid")) == to_multiset([("N4",)])
    assert job.table.read().count() == 10
    contents = job.table.contents
    assert (len(contents.slices), contents.batches, contents.streams) == (
        3,
        {},
        {"feed": 4},
    )
    assert job.table.has_applied(tables.MicroBatch("feed", 0))
