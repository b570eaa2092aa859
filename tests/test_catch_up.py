"""Tests that a catch-up load matches the missed nightly loads and scans history only once."""

from starforge.plans.line_records import Review
from starforge.session import materialize
from tests.support import to_multiset, create_df, capture_row_metrics, settings

HISTORICAL_LINE_COUNT = 20_000


def test_review_scans_headers_once(spark, shop, tmp_path):
    warehouse = shop.warehouse()
    for i in range(2000):
        shop.sell(f"S{i}", "2013-01-01")
    headers_df = materialize(shop.sources()["salestransaction"].coalesce(1))
    sources = shop.sources().replacing({"salestransaction": headers_df})
    with capture_row_metrics(spark, tmp_path / "events") as metrics:
        review = Review.of(
            sources, warehouse, create_df(spark, "tid STRING", [("T2",)])
        )
    assert to_multiset(review.staged.select("tid")) == {("T2",): 2}
    assert metrics["read"] < 1.5 * headers_df.count()
