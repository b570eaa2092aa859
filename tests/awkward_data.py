"""Synthetic source extracts with a high density of edge cases.

Values are sampled from short lists of boundary and near-identical values to make collisions
frequent. The data satisfies only the source system's guarantees: master ids are unique, ids and
posting timestamps are non-null, and headers or edits that share an id are exact duplicates.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

from starforge.sources.edits import EDITED_COLUMNS
from tests.support import write_extracts

# The last two values sort differently in code point order and UTF-16 order.
PRODUCTS = [
    "",
    "p1",
    "P1",
    "P1 ",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    "P,7",
    "Ａ",
    "\U0001f332",
]
CUSTOMERS = ["", "c1", *(f"C{number}" for number in range(12)), "Ａ", "\U0001f332"]
STORES = ["", "S1", "S2", "S3", "ALL"]
VENDORS = ["V1", "V2", "V3"]
CATEGORIES = ["", "K1", "K2", "K3"]
REGIONS = ["R1", "R2"]

NAMES = [
    None,
    "",
    " ",
    "Boot",
    "boot",
    "Boot ",
    "Footwear",
    "Footwear",
    'a,"b"\\\r\n',
    "🌲" * 26,
]
ZIPS = [None, "", "1", "10", "10001", "10002", " 1000", "20001", "1000123"]
PRICES = ["0.01", "0.50", "10.00", "25.00", "50.00", "100.00"]
EDGE_CASE_PRICES = [None, "0.00", "-5.00", "99999.99"]
EDGE_CASE_QUANTITIES = [None, 0, -1, -3, 100, 100_000, 2**31 - 1, -(2**31)]
INVALID_RENTAL_TYPES = [None, "", "d", "W ", "M"]
CALENDAR_BOUNDARY_DATES = ["2012-12-31", "2013-01-01", "2023-12-14", "2023-12-15"]
EDGE_CASE_DATES = [None, "1970-01-01", *CALENDAR_BOUNDARY_DATES, "2032-01-01"]
HIGH_VOLUME_DATES = [
    "2021-12-31",
    "2022-12-01",
    "2022-12-31",
    "2023-03-01",
    "2023-03-26",
    "2023-03-30",
]
EDGE_CASE_EDIT_DATES = ["2012-06-01", "2013-01-01", "2031-01-01"]
TIMES = [time.min, time(2, 30), time(12), time(23, 59, 59), time.max]
LAG_DAYS = [0, 0, 0, 0, 1, 2, 3, 4, 40, -1, -20]
LINE_DELAY_SECONDS = [0, 0, 1, -7200, 86_400, 86_401, -86_400, -86_401]


class _Generator(random.Random):
    def usually(self, common_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.08 else common_values)

    def member(self, known_ids: list) -> str | None:
        """Sample a known id, or occasionally a null, unknown or edit-only id."""
        return self.usually(known_ids, [None, "UNKNOWN", "ADDED", "ADDED"])

    def price(self) -> Decimal | None:
        price_str = self.choice(PRICES * 3 + EDGE_CASE_PRICES)
        return price_str and Decimal(price_str)

    def busy_day(self) -> date:
        offset_days = self.choice([0, self.randint(-4, 4), 7 * self.randint(-6, 0)])
        return date.fromisoformat(self.choice(HIGH_VOLUME_DATES)) + timedelta(
            days=offset_days
        )

    def header(self, tid: str) -> tuple:
        tdate = self.busy_day()
        posted_date = tdate + timedelta(days=self.choice(LAG_DAYS))
        tdate = self.usually(
            [tdate], [text and date.fromisoformat(text) for text in EDGE_CASE_DATES]
        )
        posted_at = datetime.combine(posted_date, self.choice(TIMES))
        return (tid, self.member(CUSTOMERS), self.member(STORES), tdate, posted_at)

    def lines(self, headers: list[tuple], is_rental: bool) -> list[tuple]:
        return [
            (
                self.usually(PRODUCTS, ["UNKNOWN", "ADDED"]),
                self.usually([tid], [tid, tid, f"{tid}-lost"]),
                *(
                    [self.usually(["D", "W"], INVALID_RENTAL_TYPES)]
                    if is_rental
                    else []
                ),
                self.usually([1, 1, 2, 4], EDGE_CASE_QUANTITIES),
                posted_at + timedelta(seconds=self.choice(LINE_DELAY_SECONDS)),
            )
            for tid, *_, posted_at in headers
            for _ in range(self.choice([0, 1, 1, 2, 3, 8]))
        ]

    def edit(self, edit_id: int) -> tuple:
        table = self.usually([*EDITED_COLUMNS, "product"], ["Product", "store_region"])
        ids = dict(
            retail_customer=CUSTOMERS, store=STORES, vendor=VENDORS, category=CATEGORIES
        )
        edit_date = self.usually(
            [self.busy_day()], list(map(date.fromisoformat, EDGE_CASE_EDIT_DATES))
        )
        return (
            edit_id,
            datetime.combine(edit_date, self.choice(TIMES)),
            table,
            self.choice([*ids.get(table, PRODUCTS)[:-1], "ADDED"]),
            self.choice(NAMES),
            self.price(),
            self.price(),
            self.member(VENDORS),
            self.member(CATEGORIES),
            self.choice(ZIPS),
            self.member(REGIONS),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))


def write(output_dir: Path, seed: int) -> str:
    """Write the extracts for the given seed and return the output directory."""
    rng = _Generator(seed)
    sales = [rng.header(f"T{number}") for number in range(700)]
    # Rentals reuse sales tids, with a new header, an identical one, or a resampled customer.
    rentals = [
        rng.choice(
            [
                rng.header(tid),
                (tid, customer, *rest),
                (tid, rng.member(CUSTOMERS), *rest),
            ]
        )
        for tid, customer, *rest in sales[:250]
    ]

    def sample_foreign_keys() -> tuple:
        return rng.member(VENDORS), rng.member(CATEGORIES)

    def assign_names(ids: list[str]) -> list[tuple]:
        return [(member_id, rng.choice(NAMES)) for member_id in [*ids, "UNUSED"]]

    tables = {
        "store_region": assign_names(REGIONS),
        "store": [
            (store, rng.choice(ZIPS), rng.member(REGIONS))
            for store, _ in assign_names(STORES)
        ],
        "category": [
            ("K1", "Footwear"),
            *assign_names([key for key in CATEGORIES if key != "K1"]),
        ],
        "vendor": assign_names(VENDORS),
        "retail_customer": [
            (*row, rng.choice(ZIPS)) for row in assign_names(CUSTOMERS)
        ],
        "product": [
            (*row, rng.price(), *sample_foreign_keys())
            for row in assign_names(PRODUCTS)
        ],
        "rentalproducts": [
            (*row, *sample_foreign_keys(), rng.price(), rng.price())
            for row in assign_names(PRODUCTS)
        ],
        "salestransaction": rng.with_copies(sales),
        "rentaltransaction": rng.with_copies(rentals),
        "soldvia": rng.with_copies(rng.lines(sales, is_rental=False)),
        "rentvia": rng.with_copies(rng.lines(rentals, is_rental=True)),
        "master_edits": rng.with_copies(
            [rng.edit(edit_id) for edit_id in range(-20, 140)]
        ),
    }
    return write_extracts(output_dir, tables)
