"""Synthetic shop dataset, small enough to verify by hand: six fact rows totalling 630.01."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from starforge.plans.dimension_loads import load_dimensions
from starforge.plans.fact_loads import load_warehouse
from starforge.plans.warehouse import Warehouse
from starforge.sources.edits import EDITED_COLUMNS
from starforge.sources.extracts import Sources
from starforge.sources.schemas import EDIT_LOG, SCHEMAS
from tests.support import create_df


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def noon(iso_date: str) -> datetime:
    return datetime.fromisoformat(f"{iso_date} 12:00:00")


def end_of_day(iso_date: str) -> datetime:
    return datetime.fromisoformat(f"{iso_date} 23:59:59")


INITIAL_LOAD_TIME = end_of_day("2013-01-03")


class Shop:
    """Test data builder that holds each source table as a list of rows tests can append to."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.tables: dict[str, list[tuple]] = {name: [] for name in SCHEMAS} | {
            "store_region": [("W", "West")],
            "store": [("A1", "10001", "W"), ("A2", "20002", "W")],
            "retail_customer": [("C1", "Ada", "10555"), ("C2", "Bo", "20777")],
            "vendor": [("V1", "Acme"), ("V2", "Borealis")],
            "category": [("FW", "Footwear"), ("TN", "Tents")],
            "product": [
                ("X1", "Boot", Decimal("50.00"), "V1", "FW"),
                ("X2", "Tent", Decimal("100.00"), "V2", "TN"),
                ("X3", "Peg", Decimal("0.01"), "V2", "TN"),
            ],
            # The rental product Yurt has the same ID as the sales product Boot.
            "rentalproducts": [
                ("X1", "Yurt", "V2", "TN", Decimal("10.00"), Decimal("45.00"))
            ],
        }
        self.sell("T1", "2013-01-01", ("X1", 2))
        self.sell("T2", "2013-01-01", ("X2", 1), ("X3", 1), customer="C2")
        self.sell("T3", "2013-01-02", ("X2", 3), store="A2")
        self.rent("T4", "2013-01-01", ("X1", "D", 4))
        self.rent("T5", "2013-01-03", ("X1", "W", 2), customer="C2", store="A2")

    def sell(
        self, tid: str, tdate: str | None, *lines: tuple, **header_fields: str
    ) -> None:
        """Add a sales transaction with (product, quantity) line items."""
        self._trade("salestransaction", "soldvia", tid, tdate, lines, **header_fields)

    def rent(
        self, tid: str, tdate: str | None, *lines: tuple, **header_fields: str
    ) -> None:
        """Add a rental transaction with (product, rental type, duration) line items."""
        self._trade("rentaltransaction", "rentvia", tid, tdate, lines, **header_fields)

    def edit(self, edited_at: datetime, table: str, member_id: str, *values) -> None:
        """Append a master record's new values, given in table column order, to the edit log."""
        edit_log = self.tables[EDIT_LOG]
        entry = dict(zip(EDITED_COLUMNS[table].values(), values, strict=True))
        entry.update(
            editid=len(edit_log),
            edited_at=edited_at,
            sourcetable=table,
            sourceid=member_id,
        )
        edit_log.append(tuple(entry.get(name) for name in SCHEMAS[EDIT_LOG].names))

    def sources(self) -> Sources:
        """Return a snapshot of the current source tables."""
        tables = {name: list(rows) for name, rows in self.tables.items()}
        return Sources(
            self.spark, lambda name: create_df(self.spark, SCHEMAS[name], tables[name])
        )

    def warehouse(self, with_facts: bool = True) -> Warehouse:
        """Create a temporary warehouse and load it from the current source tables."""
        warehouse = Warehouse.temporary(self.spark)
        load = load_warehouse if with_facts else load_dimensions
        load(self.sources(), warehouse, INITIAL_LOAD_TIME)
        return warehouse

    def _trade(
        self,
        headers,
        line_table,
        tid,
        tdate,
        lines,
        customer="C1",
        store="A1",
        posted=None,
    ):
        posted_at = noon(posted or tdate)
        self.tables[headers].append(
            (tid, customer, store, tdate and day(tdate), posted_at)
        )
        self.tables[line_table] += [
            (product, tid, *rest, posted_at) for product, *rest in lines
        ]
