"""DuckDB reference queries over the extracts, used by tests to verify the exact reports."""

from starforge.sources.sql import (
    ALL_EDITS,
    CATALOGUE_END_OF_DAY_STATES,
    HEADERS,
    catalogue_at,
    end_of_day_states,
)
from starforge.star.sql import FACTS, IN_CALENDAR

REVENUE_ROLLUP = f"""
    SELECT CASE grouping(f.month_year, f.region_id, f.store_id)
            WHEN 0 THEN 'store' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
        coalesce(f.month_year, 'ALL') AS month_year, coalesce(f.region_id, 'ALL') AS region_id,
        coalesce(f.store_id, 'ALL') AS store_id,
        sum(units_sold)::BIGINT AS units_sold, sum(revenue)::DECIMAL(19, 2) AS revenue,
        count(DISTINCT (f.store_id, tdate, tid)) AS num_transactions,
        count(DISTINCT customer_id) AS customers
    FROM {FACTS} f GROUP BY ROLLUP (f.month_year, f.region_id, f.store_id) HAVING count(*) > 0
"""


def _revenue_where(condition: str) -> str:
    return f"coalesce(sum(revenue) FILTER ({condition}), 0)::DECIMAL(19, 2)"


REVENUE_TYPE_MIX = f"""
    SELECT *, CASE WHEN total_revenue > 0
        THEN (daily_rental_revenue + weekly_rental_revenue)::DOUBLE / total_revenue::DOUBLE
        END AS rental_share
    FROM (
        SELECT month_year, region_id, category_id,
            {_revenue_where("revenue_type = 'Sales'")} AS sales_revenue,
            {_revenue_where("revenue_type = 'Rental, Daily'")} AS daily_rental_revenue,
            {_revenue_where("revenue_type = 'Rental, Weekly'")} AS weekly_rental_revenue,
            {_revenue_where("true")} AS total_revenue
        FROM {FACTS} GROUP BY ALL)
"""

VENDOR_MONTHLY_TREND = f"""
    WITH months AS (
        SELECT vendor_id, month_year, vendor_name, sum(revenue)::DECIMAL(19, 2) AS revenue,
            count(DISTINCT (product_id, product_type)) AS products,
            date_trunc('month', tdate) AS month
        FROM {FACTS} GROUP BY ALL)
    SELECT m.* EXCLUDE (month), a.revenue AS previous_month_revenue,
        b.revenue AS previous_year_revenue
    FROM months m
    LEFT JOIN months a ON a.vendor_id = m.vendor_id AND a.month = m.month - INTERVAL 1 MONTH
    LEFT JOIN months b ON b.vendor_id = m.vendor_id AND b.month = m.month - INTERVAL 1 YEAR
"""

TOP_PRODUCTS = f"""
    SELECT month_year, category_id,
        (row_number() OVER (PARTITION BY month_year, category_id
            ORDER BY revenue DESC, product_id, product_type))::INT AS rank_no,
        product_id, product_type, product_name, units_sold, revenue
    FROM (
        SELECT month_year, category_id, product_id, product_type, product_name,
            sum(units_sold)::BIGINT AS units_sold, sum(revenue)::DECIMAL(19, 2) AS revenue
        FROM {FACTS} GROUP BY ALL)
    QUALIFY rank_no <= 10
"""

_DAILY_REVENUE = f"""(
    SELECT store_id, tdate, sum(revenue)::DECIMAL(19, 2) AS total_revenue
    FROM {FACTS} GROUP BY ALL)"""

STORE_TREND = f"""
    WITH daily AS {_DAILY_REVENUE},
    days AS (
        SELECT store_id,
            unnest(generate_series(min(tdate), max(tdate), INTERVAL 1 DAY))::DATE AS tdate
        FROM daily GROUP BY store_id)
    SELECT store_id, tdate AS full_date, coalesce(total_revenue, 0) AS revenue,
        total_revenue IS NOT NULL AS had_facts,
        coalesce(sum(total_revenue) OVER (
            PARTITION BY store_id, date_trunc('month', tdate) ORDER BY tdate), 0)::DECIMAL(19, 2)
            AS month_to_date_revenue,
        coalesce(sum(total_revenue) OVER (PARTITION BY store_id ORDER BY tdate
            RANGE INTERVAL 6 DAYS PRECEDING), 0)::DECIMAL(19, 2) AS trailing_week_revenue
    FROM days LEFT JOIN daily USING (store_id, tdate)
"""

OUTLIER_DAYS = f"""
    WITH daily AS (
        SELECT *, dayofweek(tdate) AS weekday, (total_revenue * 100)::BIGINT AS cents
        FROM {_DAILY_REVENUE}),
    centres AS (
        SELECT store_id, weekday, median(cents) AS centre FROM daily
        GROUP BY ALL HAVING count(*) >= 8),
    spreads AS (
        SELECT store_id, weekday, centre, median(abs(cents - centre)) AS spread
        FROM daily JOIN centres USING (store_id, weekday) GROUP BY ALL)
    SELECT store_id, tdate, total_revenue, centre / 100 AS median_revenue,
        spread / 100 AS median_deviation
    FROM daily JOIN spreads USING (store_id, weekday)
    WHERE spread > 0 AND abs(cents - centre) > 5 * spread
"""

OUTSTANDING_RENTALS = f"""
    WITH rentals AS (
        SELECT store_id, category_id, tdate,
            quantity::BIGINT * CASE revenue_type WHEN 'Rental, Weekly' THEN 7 ELSE 1 END AS days
        FROM {FACTS} WHERE product_type = 'Rental' AND quantity > 0),
    item_days AS (
        SELECT *, unnest(range(least(days, DATE '2023-12-15' - tdate))) AS day_no FROM rentals)
    SELECT store_id, category_id, tdate + day_no::INT AS full_date, count(*) AS items_out,
        count(*) FILTER (day_no = 0) AS items_started,
        count(*) FILTER (day_no = days - 1) AS items_due
    FROM item_days GROUP BY ALL
"""

VALUE_PROFILES = f"""
    WITH facts AS {FACTS},
    main_stores AS (
        SELECT customer_id, store_id AS main_store_id FROM facts GROUP BY customer_id, store_id
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY sum(revenue) DESC, store_id) = 1),
    totals AS (
        SELECT customer_id, min(tdate) AS first_date, max(tdate) AS last_date,
            count(DISTINCT (store_id, tdate, tid)) AS num_transactions,
            sum(revenue)::DECIMAL(19, 2) AS revenue,
            {_revenue_where("product_type = 'Rental'")} AS rental_revenue
        FROM facts GROUP BY customer_id)
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY revenue DESC) - 1) // count(*) OVER ())::INT
        AS revenue_decile
    FROM totals JOIN main_stores USING (customer_id)
"""

COHORT_RETENTION = f"""
    WITH active AS (
        SELECT customerid, date_trunc('month', tdate) AS month,
            count(DISTINCT product_type) AS sides
        FROM {HEADERS} JOIN retail_customer USING (customerid) WHERE {IN_CALENDAR} GROUP BY ALL),
    cohorts AS (
        SELECT customerid, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS size
        FROM active GROUP BY customerid)
    SELECT strftime(cohort, '%Y%m') AS cohort_month,
        date_diff('month', cohort, month)::INT AS months_since, count(*) AS active_customers,
        count(*) FILTER (sides = 2) AS both_channels, max(size) AS cohort_size,
        count(*) / max(size) AS retention
    FROM active JOIN cohorts USING (customerid) GROUP BY ALL
"""

RENTAL_CONVERSIONS = f"""
    WITH facts AS {FACTS},
    purchases AS (SELECT * FROM facts WHERE product_type = 'Sales' AND quantity > 0),
    waits AS (
        SELECT r.category_id, r.month_year, p.tdate - r.tdate AS wait
        FROM facts r ASOF LEFT JOIN purchases p
            ON p.customer_id = r.customer_id AND p.category_id = r.category_id AND r.tdate < p.tdate
        WHERE r.product_type = 'Rental')
    SELECT category_id, month_year, count(*) AS rentals, count(*) FILTER (wait <= 30) AS converted,
        avg(wait) FILTER (wait <= 30) AS mean_days
    FROM waits GROUP BY ALL
"""

_FACTS_WITH_PRODUCT_AS_OF = f"""
    {FACTS} f JOIN {CATALOGUE_END_OF_DAY_STATES} dated
        ON dated.productid = f.product_id AND dated.product_type = f.product_type
        AND f.tdate BETWEEN dated.day AND dated.last_day"""

CATEGORY_RESTATEMENTS = f"""
    SELECT month_year, coalesce(dated.categoryid, '') AS category_then,
        coalesce(today.categoryid, '') AS category_now,
        count(*) AS facts, sum(revenue)::DECIMAL(19, 2) AS revenue
    FROM {_FACTS_WITH_PRODUCT_AS_OF}
    JOIN {catalogue_at(ALL_EDITS)} today
        ON today.productid = f.product_id AND today.product_type = f.product_type
    GROUP BY ALL
"""

REPRICED_REVENUE = f"""
    SELECT product_id, product_type, count(*) AS facts,
        sum(revenue)::DECIMAL(19, 2) AS loaded_revenue,
        sum(coalesce(quantity::DECIMAL(20, 0) * dated_price, revenue))::DECIMAL(28, 2)
            AS dated_revenue,
        count(*) FILTER (dated_price <> unit_price) AS repriced_facts
    FROM (
        SELECT f.*, CASE revenue_type WHEN 'Rental, Weekly' THEN dated.weekly_price
            ELSE dated.price END AS dated_price
        FROM {_FACTS_WITH_PRODUCT_AS_OF})
    GROUP BY ALL
"""

POINT_IN_TIME_LOCAL_REVENUE = f"""
    SELECT store_id, tdate, {_revenue_where("true")} AS total_revenue,
        {_revenue_where("left(c.customerzip, 2) = left(s.storezip, 2)")} AS local_revenue,
        {_revenue_where("left(customer_zip, 2) = left(store_zip, 2)")} AS unedited_local_revenue
    FROM {FACTS} f
    JOIN {end_of_day_states("retail_customer")} c
        ON c.id = f.customer_id AND f.tdate BETWEEN c.day AND c.last_day
    JOIN {end_of_day_states("store")} s ON s.id = f.store_id AND f.tdate BETWEEN s.day AND s.last_day
    GROUP BY ALL
"""

BEST_SELLERS = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, productid))::INT AS rank_no,
        productid AS product_id, count(*) AS approx_lines,
        (sum(count(*)) OVER ())::BIGINT AS total_lines
    FROM soldvia GROUP BY productid QUALIFY rank_no <= 20
"""

_BASKET_ITEMS = (
    "items AS (SELECT DISTINCT tid, productid FROM soldvia WHERE noofitems > 0)"
)

PRODUCT_PAIRS = f"""
    WITH {_BASKET_ITEMS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY productid) AS baskets FROM items),
    pairs AS (
        SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS pair_baskets,
            a.baskets AS baskets_a, b.baskets AS baskets_b
        FROM counted a JOIN counted b ON a.tid = b.tid AND a.productid < b.productid
        GROUP BY ALL HAVING count(*) >= 3)
    SELECT *, pair_baskets / baskets_a AS confidence_ab, pair_baskets / baskets_b AS confidence_ba,
        pair_baskets * (SELECT count(DISTINCT tid) FROM items) / (baskets_a * baskets_b) AS lift
    FROM pairs
"""


def _extend_itemsets(itemsets_cte: str) -> str:
    return f"""(
        SELECT tid, list_append(ids, productid) AS ids FROM {itemsets_cte} JOIN items USING (tid)
        WHERE productid > {itemsets_cte}.ids[-1]
        QUALIFY count(*) OVER (PARTITION BY {itemsets_cte}.ids, productid) >= (FROM needed))"""


PRODUCT_SETS = f"""
    WITH {_BASKET_ITEMS},
    needed AS (SELECT greatest(5, count(DISTINCT tid) / 50000) FROM items),
    ones AS (SELECT tid, [productid] AS ids FROM items),
    twos AS {_extend_itemsets("ones")},
    threes AS {_extend_itemsets("twos")},
    fours AS {_extend_itemsets("threes")}
    SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
    FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY ids
"""

AFFINITY_GROUPS = f"""
    WITH RECURSIVE
    strong AS MATERIALIZED (
        SELECT * FROM ({PRODUCT_PAIRS}) WHERE pair_baskets * 20 >= greatest(baskets_a, baskets_b)),
    edges AS MATERIALIZED (
        SELECT product_a AS product_id, product_b AS neighbour FROM strong
        UNION ALL SELECT product_b, product_a FROM strong),
    reach AS (
        SELECT DISTINCT productid AS product_id, productid AS origin
        FROM soldvia WHERE noofitems > 0
        UNION
        SELECT neighbour, origin FROM reach JOIN edges USING (product_id) WHERE origin < neighbour),
    grouped AS (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY product_id)
    SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
        (SELECT count(*) FROM edges WHERE edges.product_id = grouped.product_id) AS links
    FROM grouped
"""
