"""What this package's queries return, as DuckDB SQL over the extracts. Tests compare the two.

Surrogate keys are left out, since their values carry no meaning.
"""

from starforge.sources.sql import (
    ALL_EDITS,
    CATALOGUE_END_OF_DAY_STATES,
    HEADERS,
    LINES,
    UNEDITED,
    catalogue,
    catalogue_at,
    end_of_day_states,
    master_at,
)

IN_CALENDAR = "tdate BETWEEN DATE '2013-01-01' AND DATE '2023-12-14'"
CURRENT_VALIDITY_COLUMNS = (
    "DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status"
)
READABLE_FACT_COLUMNS = (
    "tid, revenue_type, tdate, store_id, customer_id, product_id, units_sold, revenue"
)
PRODUCT_ATTRIBUTES = "product_name, vendor_id, vendor_name, category_id, category_name"
PRODUCT_NAMES = "product_name, vendor_name, category_name"
UNIT_PRICE = "CASE revenue_type WHEN 'Rental, Weekly' THEN weekly_price ELSE price END"


def products_at(moment: str = UNEDITED) -> str:
    """A subquery of the products whose vendor and category exist at a moment."""
    return f"""(
        SELECT productid AS product_id, product_type, productname AS product_name,
            vendorid AS vendor_id, vendorname AS vendor_name,
            categoryid AS category_id, categoryname AS category_name
        FROM {catalogue_at(moment)}
        JOIN {master_at("vendor", moment)} USING (vendorid)
        JOIN {master_at("category", moment)} USING (categoryid))"""


def customers_at(moment: str = UNEDITED) -> str:
    """A subquery of the customers at a moment."""
    return f"""(
        SELECT customerid AS customer_id, customername AS customer_name,
            customerzip AS customer_zip
        FROM {master_at("retail_customer", moment)})"""


def stores_at(moment: str = UNEDITED) -> str:
    """A subquery of the stores whose region exists at a moment."""
    return f"""(
        SELECT storeid AS store_id, storezip AS store_zip, regionid AS region_id,
            regionname AS region_name
        FROM {master_at("store", moment)} JOIN store_region USING (regionid))"""


def priced_lines(prices_at: str = UNEDITED, lines: str = LINES) -> str:
    """A subquery of the lines that have a header, a catalogue row and a known revenue type."""
    return f"""(
        SELECT tid, revenue_type, tdate, storeid AS store_id, customerid AS customer_id,
            productid AS product_id, product_type, posted_at, line_posted_at, quantity, units_sold,
            {UNIT_PRICE} AS unit_price,
            (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(18, 2) AS revenue
        FROM {lines}
        JOIN {HEADERS} USING (tid, product_type)
        JOIN {catalogue_at(prices_at)} USING (productid, product_type)
        WHERE revenue_type IS NOT NULL)"""


def facts(
    priced: str = priced_lines(),
    products: str = products_at(),
    members_at: str = UNEDITED,
) -> str:
    """A subquery of the priced lines that give a fact, with the attributes of their members."""
    return f"""(
        SELECT * REPLACE (TRY_CAST(revenue AS DECIMAL(9, 2)) AS revenue),
            strftime(tdate, '%Y%m') AS month_year
        FROM {priced} line
        JOIN {products} USING (product_id, product_type)
        JOIN {customers_at(members_at)} USING (customer_id)
        JOIN {stores_at(members_at)} USING (store_id)
        WHERE {IN_CALENDAR} AND abs(line.revenue) < 10000000)"""


FACTS = facts()


def versions(states: str, member: str, tracked: str) -> str:
    """A subquery of the versions that a member's states, one per `day`, give."""
    return f"""(
        SELECT * EXCLUDE (day), (row_number() OVER in_order)::INT AS version_no,
            CASE day WHEN DATE '0001-01-01' THEN DATE '2013-01-01' ELSE day END AS valid_from,
            coalesce(lead(day) OVER in_order - 1, DATE '2030-01-01') AS valid_until,
            CASE WHEN lead(day) OVER in_order IS NULL THEN 'C' ELSE 'N' END AS status
        FROM (
            SELECT * FROM {states}
            QUALIFY [{tracked}] IS DISTINCT FROM
                lag([{tracked}]) OVER (PARTITION BY {member} ORDER BY day))
        WINDOW in_order AS (PARTITION BY {member} ORDER BY day))"""


PRODUCT_DIMENSION = f"SELECT *, {CURRENT_VALIDITY_COLUMNS} FROM {products_at()}"
CUSTOMER_DIMENSION = f"SELECT *, {CURRENT_VALIDITY_COLUMNS} FROM {customers_at()}"
STORE_DIMENSION = f"SELECT *, {CURRENT_VALIDITY_COLUMNS} FROM {stores_at()}"

CATEGORY_DIMENSION = f"""
    WITH newer AS (SELECT DISTINCT category_id, category_name FROM {products_at(ALL_EDITS)})
    SELECT * FROM newer
    UNION
    SELECT category_id, category_name FROM {products_at()} ANTI JOIN newer USING (category_id)
"""


def unpivot_prices(products: str) -> str:
    """A subquery with one row for each kind of price that a catalogue row has, null or not."""
    return f"""(
        SELECT * EXCLUDE (price), productid AS product_id,
            unnest(CASE product_type WHEN 'Sales' THEN ['Unit Sales Price']
                ELSE ['Daily Rental Price', 'Weekly Rental Price'] END) AS price_type,
            unnest(CASE product_type WHEN 'Sales' THEN [price]
                ELSE [price, weekly_price] END) AS price
        FROM {products})"""


PRICE_TABLE = f"""
    SELECT product_id, product_type, price_type, price, {CURRENT_VALIDITY_COLUMNS}
    FROM {unpivot_prices(catalogue())} SEMI JOIN {products_at()} USING (product_id, product_type)
    WHERE price IS NOT NULL
"""

_PRICE_STATES = f"""(
    SELECT product_id, product_type, price_type, price, day
    FROM {unpivot_prices(CATALOGUE_END_OF_DAY_STATES)})"""

PRICE_HISTORY = f"""
    SELECT product_id, product_type, price_type,
        (row_number() OVER (
            PARTITION BY product_id, product_type, price_type ORDER BY version_no
        ))::INT AS period_no,
        price, valid_from, valid_until, status
    FROM {versions(_PRICE_STATES, "product_id, product_type, price_type", "price")}
    WHERE price IS NOT NULL
"""

_STORE_STATES = f"""(
    SELECT storeid AS store_id, storezip AS store_zip, regionid AS region_id,
        regionname AS region_name, day
    FROM {end_of_day_states("store")} JOIN store_region USING (regionid))"""

STORE_HISTORY = f"""
    SELECT store_id, version_no, store_zip, region_id, region_name, valid_from, valid_until, status
    FROM {versions(_STORE_STATES, "store_id", "store_zip, region_id")}
"""

# A product is looked at on each day on which it, or any vendor or category it ever had, is edited.
_PRODUCT_STATES = f"""(
    WITH p AS {CATALOGUE_END_OF_DAY_STATES}, v AS {end_of_day_states("vendor")}, c AS {end_of_day_states("category")},
    nights AS (
        SELECT productid, product_type, day FROM p
        UNION SELECT productid, product_type, v.day FROM p JOIN v USING (vendorid)
        UNION SELECT productid, product_type, c.day FROM p JOIN c USING (categoryid))
    SELECT n.productid AS product_id, n.product_type, p.productname AS product_name,
        v.vendorid AS vendor_id, v.vendorname AS vendor_name,
        c.categoryid AS category_id, c.categoryname AS category_name, n.day
    FROM nights n
    JOIN p ON n.productid = p.productid AND n.product_type = p.product_type
        AND n.day BETWEEN p.day AND p.last_day
    JOIN v ON p.vendorid = v.vendorid AND n.day BETWEEN v.day AND v.last_day
    JOIN c ON p.categoryid = c.categoryid AND n.day BETWEEN c.day AND c.last_day)"""

PRODUCT_HISTORY = f"""
    SELECT product_id, product_type, version_no, {PRODUCT_ATTRIBUTES},
        valid_from, valid_until, status
    FROM {versions(_PRODUCT_STATES, "product_id, product_type", PRODUCT_NAMES)}
"""

PRODUCT_CHANGES = f"""
    SELECT product_id, product_type,
        CASE WHEN o.product_id IS NULL THEN 'new' WHEN n.product_id IS NULL THEN 'missing'
            ELSE 'changed' END AS change_type,
        o.product_name AS old_product_name, n.product_name AS new_product_name,
        o.vendor_name AS old_vendor_name, n.vendor_name AS new_vendor_name,
        o.category_name AS old_category_name, n.category_name AS new_category_name
    FROM {products_at()} o FULL JOIN {products_at(ALL_EDITS)} n USING (product_id, product_type)
    WHERE change_type <> 'changed' OR o.product_name IS DISTINCT FROM n.product_name
        OR o.vendor_name IS DISTINCT FROM n.vendor_name
        OR o.category_name IS DISTINCT FROM n.category_name
"""


def _unseen(name: str) -> str:
    return f"""n.{name} IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM known WHERE known.{name} = n.{name}) AS {name}_unseen"""


UNSEEN_NAMES = f"""
    WITH known AS {products_at()}
    SELECT * FROM (
        SELECT product_id, product_type, {PRODUCT_NAMES},
            {_unseen("product_name")}, {_unseen("vendor_name")}, {_unseen("category_name")}
        FROM {products_at(ALL_EDITS)} n)
    WHERE product_name_unseen OR vendor_name_unseen OR category_name_unseen
"""

REVENUE_LINES = f"SELECT {READABLE_FACT_COLUMNS} FROM {priced_lines()}"
SALE_LINES = f"{REVENUE_LINES} WHERE revenue_type = 'Sales'"
DAILY_RENTAL_LINES = f"{REVENUE_LINES} WHERE revenue_type = 'Rental, Daily'"
WEEKLY_RENTAL_LINES = f"{REVENUE_LINES} WHERE revenue_type = 'Rental, Weekly'"


def _incremental_lines(product_type: str, header_table: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT {READABLE_FACT_COLUMNS},
                (SELECT max(posted_at)::DATE FROM {header_table}
                    WHERE posted_at < TIMESTAMP '2023-01-01') AS mark_date
            FROM {priced_lines()} WHERE product_type = '{product_type}')
        WHERE tdate > coalesce(mark_date, DATE '-infinity')"""


NEW_SALES = _incremental_lines("Sales", "salestransaction")

NEW_RENTALS = f"""
    {_incremental_lines("Rental", "rentaltransaction")}
        AND customer_id IN (SELECT customerid FROM retail_customer)
        AND store_id IN (SELECT storeid FROM store)
"""

POINT_IN_TIME_FACTS = f"""
    WITH history AS (
        SELECT *, CASE version_no WHEN 1 THEN DATE '0001-01-01' ELSE valid_from END AS answers_from
        FROM ({PRODUCT_HISTORY})),
    versioned AS (SELECT DISTINCT product_id, product_type FROM history)
    SELECT tid, revenue_type, tdate, store_id, customer_id, f.product_id, units_sold, revenue,
        version_no, {PRODUCT_NAMES}
    FROM {facts(priced_lines(ALL_EDITS), "versioned")} f
    ASOF JOIN history h
        ON f.product_id = h.product_id AND f.product_type = h.product_type
        AND f.tdate >= h.answers_from
"""


def _version_as_of_tdate(history: str, *member: str) -> str:
    same_member = " AND ".join(f"h.{name} = line.{name}" for name in member)
    return f"""(SELECT max(version_no) FROM {history} h
        WHERE {same_member} AND (version_no = 1 OR valid_from <= tdate))"""


FACTS_AS_OF_TDATE = f"""
    WITH products AS MATERIALIZED ({PRODUCT_HISTORY}), stores AS MATERIALIZED ({STORE_HISTORY}),
    customers AS MATERIALIZED (
        SELECT *, id AS customer_id
        FROM {versions(end_of_day_states("retail_customer"), "id", "customername, customerzip")}),
    prices AS MATERIALIZED (
        SELECT *, day = min(day) OVER (PARTITION BY productid, product_type) AS is_first
        FROM {CATALOGUE_END_OF_DAY_STATES}),
    line AS (
        SELECT tid, revenue_type, tdate, storeid AS store_id, customerid AS customer_id,
            productid AS product_id, product_type, units_sold,
            quantity::DECIMAL(20, 0) * {UNIT_PRICE} AS revenue
        FROM {LINES} JOIN {HEADERS} USING (tid, product_type)
        JOIN prices USING (productid, product_type)
        WHERE (is_first OR day <= tdate) AND tdate <= last_day)
    SELECT * REPLACE (revenue::DECIMAL(9, 2) AS revenue) FROM (
        SELECT {READABLE_FACT_COLUMNS},
            {_version_as_of_tdate("products", "product_id", "product_type")} AS product_version,
            {_version_as_of_tdate("customers", "customer_id")} AS customer_version,
            {_version_as_of_tdate("stores", "store_id")} AS store_version
        FROM line WHERE revenue_type IS NOT NULL AND {IN_CALENDAR} AND abs(revenue) < 10000000)
    WHERE product_version + customer_version + store_version IS NOT NULL
"""

DAILY_FEATURED_TOTALS = f"""
    SELECT store_id, tdate, sum(units_sold)::BIGINT AS category_units,
        sum(revenue)::DECIMAL(19, 2) AS category_revenue
    FROM {FACTS} WHERE category_name = 'Footwear' GROUP BY ALL
"""

DAILY_LOCAL_REVENUE = f"""
    SELECT store_id, tdate, sum(revenue)::DECIMAL(19, 2) AS local_revenue
    FROM {FACTS} WHERE left(customer_zip, 2) = left(store_zip, 2) GROUP BY ALL
"""

DAILY_EXPENSIVE_COUNTS = f"""
    SELECT store_id, tdate, count(*) AS expensive_transactions
    FROM (SELECT store_id, tdate, tid FROM {FACTS} GROUP BY ALL HAVING sum(revenue) > 100)
    GROUP BY ALL
"""

DAILY_LINE_COUNTS = f"""
    SELECT store_id, tdate, sum(revenue)::DECIMAL(19, 2) AS total_revenue, count(*) AS num_lines
    FROM {FACTS} GROUP BY ALL
"""
