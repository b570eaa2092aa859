"""What the checks return, as DuckDB SQL over the extracts. Tests compare the two."""

from starforge.plans.sql import NIGHTLY_FACTS
from starforge.sources.sql import HEADER_ROWS, HEADERS, LINES, catalogue
from starforge.star.sql import (
    FACTS,
    IN_CALENDAR,
    UNIT_PRICE,
    priced_lines,
    products_at,
    stores_at,
)

_CALENDAR = (
    "(SELECT DATE '2013-01-01' + day_no::INT AS tdate FROM range(4000) days(day_no))"
)


def _duplicate_keys(table: str, first: str, second: str = "''") -> str:
    return f"""
        SELECT '{table}' AS table_name, {first}::VARCHAR AS first_key, {second} AS second_key,
            count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
        FROM {table} whole_row GROUP BY ALL HAVING count(*) > 1"""


DUPLICATE_KEYS = " UNION ALL ".join(
    [
        _duplicate_keys("salestransaction", "tid"),
        _duplicate_keys("rentaltransaction", "tid"),
        _duplicate_keys("soldvia", "tid", "productid"),
        _duplicate_keys("rentvia", "tid", "productid"),
        _duplicate_keys("master_edits", "editid"),
    ]
)


def _orphan_keys(table: str, **parents: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
            {column}::VARCHAR AS missing_value, count(*) AS orphan_rows
        FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY ALL"""
        for column, parent in parents.items()
    )


ORPHAN_KEYS = " UNION ALL ".join(
    [
        _orphan_keys("store", regionid="store_region"),
        _orphan_keys("product", vendorid="vendor", categoryid="category"),
        _orphan_keys("rentalproducts", vendorid="vendor", categoryid="category"),
        _orphan_keys("salestransaction", customerid="retail_customer", storeid="store"),
        _orphan_keys(
            "rentaltransaction", customerid="retail_customer", storeid="store"
        ),
        _orphan_keys("salestransaction", tdate=_CALENDAR),
        _orphan_keys("rentaltransaction", tdate=_CALENDAR),
        _orphan_keys("soldvia", tid="salestransaction", productid="product"),
        _orphan_keys("rentvia", tid="rentaltransaction", productid="rentalproducts"),
    ]
)


def _rule(table: str, column: str, rule: str, broken: str, rows: str = "") -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
            count(*) AS rows_checked, count(*) FILTER ({broken}) AS violations
        FROM {rows or table}"""


def _not_null(table: str, column: str) -> str:
    return _rule(table, column, "not_null", f"{column} IS NULL")


def _max_length(table: str, column: str, limit: int) -> str:
    return _rule(table, column, "max_length", f"length({column}) > {limit}")


def _text_rules(table: str, column: str, limit: int) -> str:
    return f"{_not_null(table, column)} UNION ALL {_max_length(table, column, limit)}"


def _quantity_rules(table: str, column: str) -> str:
    priced = f"""{LINES} LEFT JOIN {catalogue()} USING (productid, product_type)
        WHERE source_table = '{table}'"""
    broken = f"revenue_type IS NOT NULL AND abs(quantity::DECIMAL(20, 0) * {UNIT_PRICE}) >= 1e7"
    in_range = _rule(table, column, "revenue_range", broken, priced)
    return f"{_not_null(table, column)} UNION ALL {in_range}"


RULE_VIOLATIONS = " UNION ALL ".join(
    [
        _text_rules("product", "productname", 25),
        _text_rules("rentalproducts", "productname", 25),
        _text_rules("vendor", "vendorname", 25),
        _text_rules("category", "categoryname", 25),
        _text_rules("store_region", "regionname", 15),
        _text_rules("retail_customer", "customername", 15),
        _text_rules("retail_customer", "customerzip", 5),
        _text_rules("store", "storezip", 5),
        _max_length("salestransaction", "tid", 8),
        _max_length("rentaltransaction", "tid", 8),
        _quantity_rules("soldvia", "noofitems"),
        _quantity_rules("rentvia", "duration"),
    ]
)

UNREFERENCED_MEMBERS = f"""
    SELECT 'retail_customer' AS table_name, customerid AS member_id
    FROM retail_customer ANTI JOIN {HEADER_ROWS} USING (customerid)
    UNION ALL SELECT 'store', storeid FROM store ANTI JOIN {HEADER_ROWS} USING (storeid)
    UNION ALL SELECT 'product', productid FROM product ANTI JOIN soldvia USING (productid)
    UNION ALL
    SELECT 'rentalproducts', productid FROM rentalproducts ANTI JOIN rentvia USING (productid)
"""

ARRIVAL_LAGS = f"""
    SELECT source_table, posted_at::DATE AS posted_date, count(*) AS transactions,
        count(*) FILTER (days = 0) AS on_time,
        count(*) FILTER (days BETWEEN 1 AND 3) AS within_lookback,
        count(*) FILTER (days > 3) AS beyond_lookback, count(*) FILTER (days < 0) AS future_dated,
        count(*) FILTER (tdate IS NULL) AS undated, max(days)::INT AS max_lag_days,
        count(DISTINCT storeid) FILTER (days > 3) AS late_stores
    FROM (SELECT *, posted_at::DATE - tdate AS days FROM {HEADERS}) GROUP BY ALL
"""

MONTH_COVERAGE = f"""
    SELECT strftime(tdate, '%Y%m') AS month_year,
        (row_number() OVER (ORDER BY month_year))::INT AS month_no,
        count(DISTINCT tdate)::INT AS calendar_days, count(tid) AS transactions,
        (count(DISTINCT tdate) FILTER (tid IS NOT NULL))::INT AS active_days
    FROM {_CALENDAR} LEFT JOIN {HEADERS} USING (tdate) GROUP BY month_year
"""

REJECTED_LINES = f"""
    SELECT line.source_table, line.tid, line.productid AS product_id, quantity, tdate,
        header.storeid AS store_id, header.customerid AS customer_id,
        CASE WHEN header.tid IS NULL THEN 'no_header'
            WHEN revenue_type IS NULL THEN 'bad_rental_type'
            WHEN member.product_id IS NULL THEN 'no_product'
            WHEN customer.customerid IS NULL THEN 'no_customer'
            WHEN site.store_id IS NULL THEN 'no_store'
            WHEN ({IN_CALENDAR}) IS NOT TRUE THEN 'no_date'
            WHEN (abs(quantity::DECIMAL(20, 0) * {UNIT_PRICE}) < 10000000) IS NOT TRUE
                THEN 'bad_revenue' END AS reason
    FROM {LINES} line
    LEFT JOIN {HEADERS} header ON header.tid = line.tid AND header.product_type = line.product_type
    LEFT JOIN {products_at()} member
        ON member.product_id = line.productid AND member.product_type = line.product_type
    LEFT JOIN {catalogue()} priced
        ON priced.productid = line.productid AND priced.product_type = line.product_type
    LEFT JOIN retail_customer customer ON customer.customerid = header.customerid
    LEFT JOIN {stores_at()} site ON site.store_id = header.storeid
    WHERE reason IS NOT NULL
"""

LAYER_COUNTS = f"""
    WITH facts AS {FACTS}
    SELECT entity, source_rows, loaded AS staging_rows, loaded AS warehouse_rows,
        source_rows - loaded AS dropped_rows
    FROM (VALUES
        ('sales_lines', (SELECT count(*) FROM soldvia),
            (SELECT count(*) FROM facts WHERE product_type = 'Sales')),
        ('rental_lines', (SELECT count(*) FROM rentvia),
            (SELECT count(*) FROM facts WHERE product_type = 'Rental')),
        ('products', (SELECT count(*) FROM {catalogue()}), (SELECT count(*) FROM {products_at()})),
        ('stores', (SELECT count(*) FROM store), (SELECT count(*) FROM {stores_at()})),
        ('customers', (SELECT count(*) FROM retail_customer),
            (SELECT count(*) FROM retail_customer))
    ) counts(entity, source_rows, loaded)
"""

DAILY_RECONCILIATION = f"""
    WITH offered AS (
        SELECT tdate, sum(revenue)::DECIMAL(28, 2) AS source_revenue FROM {priced_lines()}
        WHERE {IN_CALENDAR} AND revenue IS NOT NULL GROUP BY tdate),
    loaded AS (SELECT tdate, sum(revenue)::DECIMAL(19, 2) AS revenue FROM {FACTS} GROUP BY tdate)
    SELECT tdate, source_revenue,
        (source_revenue - coalesce(revenue, 0))::DECIMAL(28, 2) AS rejected_revenue,
        coalesce(revenue, 0) AS fact_revenue, fact_revenue AS aggregate_revenue,
        fact_revenue AS snapshot_revenue, true AS is_balanced
    FROM offered LEFT JOIN loaded USING (tdate)
"""

NIGHTLY_LOAD_STATUS = f"""
    SELECT tdate, revenue_type, count(*) AS staged_facts, count(*) AS published_facts,
        0::BIGINT AS pending_facts, sum(revenue)::DECIMAL(19, 2) AS revenue,
        count(DISTINCT (product_id, version_no)) AS product_versions
    FROM ({NIGHTLY_FACTS}) GROUP BY tdate, revenue_type
"""
