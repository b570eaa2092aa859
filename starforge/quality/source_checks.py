"""Data quality checks on the extracts for constraints the operational database doesn't enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.money import fits_revenue_type
from starforge.operators.constraints import find_orphan_keys
from starforge.operators.mutations import union_all
from starforge.sources.extracts import Sources
from starforge.sources.naming import catalogue, lines
from starforge.sources.schemas import LINES, RENTAL, SALES
from starforge.star.calendar import DEFAULT_CALENDAR, Calendar
from starforge.star.facts import price_lines

# The candidate key (one or two columns) of each source feed.
CANDIDATE_KEYS = {
    "salestransaction": ["tid"],
    "rentaltransaction": ["tid"],
    "soldvia": ["tid", "productid"],
    "rentvia": ["tid", "productid"],
    "master_edits": ["editid"],
}

# Foreign keys as (child table, column, parent table). The column has the same name in both tables.
CALENDAR = "calendar"
FOREIGN_KEYS = [
    ("store", "regionid", "store_region"),
    ("product", "vendorid", "vendor"),
    ("product", "categoryid", "category"),
    ("rentalproducts", "vendorid", "vendor"),
    ("rentalproducts", "categoryid", "category"),
    ("salestransaction", "customerid", "retail_customer"),
    ("salestransaction", "storeid", "store"),
    ("salestransaction", "tdate", CALENDAR),
    ("rentaltransaction", "customerid", "retail_customer"),
    ("rentaltransaction", "storeid", "store"),
    ("rentaltransaction", "tdate", CALENDAR),
    ("soldvia", "tid", "salestransaction"),
    ("soldvia", "productid", "product"),
    ("rentvia", "tid", "rentaltransaction"),
    ("rentvia", "productid", "rentalproducts"),
]

# Maximum string lengths that a warehouse with fixed-width columns would allow.
MAX_LENGTHS = {
    "product": {"productname": 25},
    "rentalproducts": {"productname": 25},
    "vendor": {"vendorname": 25},
    "category": {"categoryname": 25},
    "store_region": {"regionname": 15},
    "retail_customer": {"customername": 15, "customerzip": 5},
    "store": {"storezip": 5},
    "salestransaction": {"tid": 8},
    "rentaltransaction": {"tid": 8},
}

QUANTITY_COLUMNS = {SALES: "noofitems", RENTAL: "duration"}

NOT_NULL_COLUMNS = {
    "product": ["productname"],
    "rentalproducts": ["productname"],
    "vendor": ["vendorname"],
    "category": ["categoryname"],
    "store_region": ["regionname"],
    "retail_customer": ["customername", "customerzip"],
    "store": ["storezip"],
    "soldvia": ["noofitems"],
    "rentvia": ["duration"],
}

# Master tables whose rows are expected to be referenced by transactions.
TRANSACTION_MASTER_TABLES = ("retail_customer", "store", "product", "rentalproducts")


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Return keys that occur in multiple rows. A `distinct_rows` of 1 means exact duplicates."""

    def find_duplicates(table: str, key_columns: list[str]) -> DataFrame:
        first, second, *_ = [
            *(F.col(name).cast("string") for name in key_columns),
            F.lit(""),
        ]
        row_counts = sources[table].groupBy(*sources[table].columns).count()
        return (
            row_counts.groupBy(*key_columns)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .filter(F.col("row_count") > 1)
            .select(
                F.lit(table).alias("table_name"),
                first.alias("first_key"),
                second.alias("second_key"),
                "row_count",
                "distinct_rows",
            )
        )

    return union_all(
        find_duplicates(table, columns) for table, columns in CANDIDATE_KEYS.items()
    )


def missing_parents(
    sources: Sources, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each foreign key value that has no parent row, with its orphan row count."""
    calendar_dates = calendar.table(sources.spark).withColumnRenamed(
        "full_date", "tdate"
    )
    tables = sources.replacing({CALENDAR: calendar_dates})
    return union_all(
        find_orphan_keys(tables[child], column, tables[parent]).select(
            F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
            "orphan_rows",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def find_unreferenced_members(sources: Sources) -> DataFrame:
    """Return the customers, stores and products not referenced by any header or line."""

    def find_unreferenced(table: str) -> DataFrame:
        references = [
            (child, column) for child, column, parent in FOREIGN_KEYS if parent == table
        ]
        keys = union_all(
            sources[child].select(column) for child, column in references
        ).distinct()
        unreferenced = (
            sources[table].join(keys, keys.columns, "left_anti").select(*keys.columns)
        )
        return unreferenced.select(F.lit(table), "*").toDF("table_name", "member_id")

    return union_all(find_unreferenced(table) for table in TRANSACTION_MASTER_TABLES)


def count_rule_violations(sources: Sources) -> DataFrame:
    """Count the rows checked and the violations for each not-null, length and revenue rule."""
    counts = []
    for table in {**MAX_LENGTHS, **NOT_NULL_COLUMNS}:
        null_rules = {
            (name, "not_null"): F.col(name).isNull()
            for name in NOT_NULL_COLUMNS.get(table, [])
        }
        length_rules = {
            (name, "max_length"): F.length(name) > limit
            for name, limit in MAX_LENGTHS.get(table, {}).items()
        }
        counts.append(
            _count_violations(sources[table], table, null_rules | length_rules)
        )
    for product_type, quantity_column in QUANTITY_COLUMNS.items():
        channel_sources = sources.only(product_type)
        priced_lines = price_lines(lines(channel_sources), catalogue(channel_sources))
        range_rules = {(quantity_column, "revenue_range"): ~fits_revenue_type("cents")}
        counts.append(_count_violations(priced_lines, LINES[product_type], range_rules))
    return union_all(counts)


def _count_violations(
    df: DataFrame, table: str, rules: dict[tuple[str, str], Column]
) -> DataFrame:
    """Count violations of all of a table's rules in a single scan, returning one row per rule."""
    findings = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_violation).alias("violations"),
        )
        for (column, rule), is_violation in rules.items()
    ]
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))
