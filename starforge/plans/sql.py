"""DuckDB reference queries over the extracts, which tests compare with the default dry runs.

Surrogate keys with arbitrary values are omitted.
"""

from collections.abc import Callable, Sequence

from starforge.sources.sql import ALL_EDITS, LINES, UNEDITED, catalogue_at
from starforge.star.sql import (
    FACTS,
    IN_CALENDAR,
    PRODUCT_ATTRIBUTES,
    PRODUCT_NAMES,
    READABLE_FACT_COLUMNS,
    unpivot_prices,
    customers_at,
    facts,
    priced_lines,
    products_at,
    stores_at,
    versions,
)

_RUN_DATES = ("2022-12-31", "2023-03-30", "2023-03-31")
_CATCH_UP_DATES = tuple(f"2023-03-{day}" for day in range(26, 32))
_PRODUCT = "product_id, product_type"

PUBLISHED_STAR = f"""
    SELECT {READABLE_FACT_COLUMNS}, (tdate - DATE '2012-12-31')::BIGINT AS calendar_key,
        region_name, product_type, category_name
    FROM {FACTS}
"""


def _nightly_states(members_at: Callable[..., str], run_dates: Sequence[str]) -> str:
    nightly_snapshots = [
        f"SELECT *, DATE '{day}' FROM {members_at(f'{day} 23:59:59')}"
        for day in run_dates
    ]
    initial_snapshot = f"SELECT *, DATE '0001-01-01' AS day FROM {members_at()}"
    return f"({' UNION ALL '.join([initial_snapshot, *nightly_snapshots])})"


_PRODUCT_VERSIONS = versions(
    _nightly_states(products_at, _RUN_DATES), _PRODUCT, PRODUCT_NAMES
)

REFRESHED_PRODUCT_HISTORY = f"""
    SELECT {_PRODUCT}, version_no, {PRODUCT_ATTRIBUTES}, valid_from, valid_until, status
    FROM {_PRODUCT_VERSIONS}
"""

APPENDED_PRODUCTS = f"""
    SELECT {_PRODUCT}, {PRODUCT_ATTRIBUTES}, valid_from, DATE '2030-01-01' AS valid_until,
        'C' AS status
    FROM {_PRODUCT_VERSIONS} WHERE version_no = 1
"""

_CUSTOMER_VERSIONS = versions(
    _nightly_states(customers_at, _RUN_DATES),
    "customer_id",
    "customer_name, customer_zip",
)
_STORE_VERSIONS = versions(
    _nightly_states(stores_at, _RUN_DATES), "store_id", "store_zip, region_id"
)

REFRESHED_CUSTOMER_HISTORY = f"""
    SELECT customer_id, version_no, customer_name, customer_zip, valid_from, valid_until, status
    FROM {_CUSTOMER_VERSIONS}
"""


def _prices_at(moment: str = UNEDITED) -> str:
    return f"(SELECT {_PRODUCT}, price_type, price FROM {unpivot_prices(catalogue_at(moment))})"


_PRICE_STATES = f"""(
    SELECT p.*, max(v.version_no) AS product_version
    FROM {_nightly_states(_prices_at, _RUN_DATES)} p JOIN {_PRODUCT_VERSIONS} v USING ({_PRODUCT})
    WHERE v.valid_from <= greatest(p.day, DATE '2013-01-01') GROUP BY ALL)"""

REFRESHED_PRICES = f"""
    SELECT {_PRODUCT}, price_type, product_version AS version_no, price,
        valid_from, valid_until, status
    FROM {versions(_PRICE_STATES, f"{_PRODUCT}, price_type", "product_version, price")}
    WHERE price IS NOT NULL
"""

_BEFORE_AND_AFTER_EDITS = f"""(
    SELECT *, DATE '0001-01-01' AS day FROM {products_at()}
    UNION ALL SELECT *, DATE '2023-03-31' FROM {products_at(ALL_EDITS)})"""

UPSERTED_PRODUCTS = f"""
    SELECT {_PRODUCT}, {PRODUCT_ATTRIBUTES}, valid_from, valid_until, status,
        CASE WHEN valid_from = DATE '2023-03-31' THEN 'inserted'
            WHEN status = 'N' THEN 'replaced' ELSE 'kept' END AS outcome
    FROM {versions(_BEFORE_AND_AFTER_EDITS, _PRODUCT, PRODUCT_NAMES)}
"""

CONSECUTIVE_CUSTOMER_KEYS = """
    SELECT customer_id, row_number() OVER (ORDER BY batch_no, customer_id) AS customer_key, batch_no
    FROM (
        SELECT customerid AS customer_id, 1 AS batch_no FROM retail_customer
        UNION ALL
        SELECT sourceid, CASE WHEN min(edited_at) < TIMESTAMP '2023-01-01' THEN 2 ELSE 3 END
        FROM master_edits ANTI JOIN retail_customer ON sourceid = customerid
        WHERE sourcetable = 'retail_customer' GROUP BY sourceid)
"""


def _incremental_loads(
    run_dates: Sequence[str],
    loadable_facts_on: Callable[[str], str],
    initial_query: str | None = None,
) -> str:
    """Build CTEs ending in `loaded` (the facts from all runs) and `marks` (each run's watermark)."""
    empty_query = f"SELECT *, NULL::DATE AS load_date FROM {loadable_facts_on(run_dates[0])} LIMIT 0"
    ctes = [f"after_0 AS ({initial_query or empty_query})"]
    for run, day in enumerate(run_dates, start=1):
        ctes.append(
            f"""
            mark_{run} AS MATERIALIZED (
                SELECT DATE '{day}' AS run_date, least(max(tdate), max(load_date)) - 3 AS mark_date
                FROM after_{run - 1}),
            after_{run} AS MATERIALIZED (
                SELECT * FROM after_{run - 1}
                UNION ALL
                SELECT *, DATE '{day}' FROM {loadable_facts_on(day)}
                ANTI JOIN after_{run - 1} USING (tid, product_type)
                WHERE posted_at <= TIMESTAMP '{day} 23:59:59'
                    AND tdate > (SELECT coalesce(mark_date, DATE '-infinity') FROM mark_{run}))"""
        )
    watermarks = " UNION ALL ".join(
        f"FROM mark_{run + 1}" for run in range(len(run_dates))
    )
    return f"{', '.join(ctes)}, loaded AS (FROM after_{len(run_dates)}), marks AS ({watermarks})"


REFRESHED_SALES_FACTS = f"""
    WITH sales AS MATERIALIZED (SELECT * FROM {FACTS} WHERE product_type = 'Sales'),
    {_incremental_loads(_RUN_DATES, lambda day: "sales")}
    SELECT {READABLE_FACT_COLUMNS}, load_date FROM loaded
"""

REFRESHED_REVENUE_FACTS = f"""
    WITH facts AS MATERIALIZED {FACTS}, {_incremental_loads(_RUN_DATES, lambda day: "facts")}
    SELECT {READABLE_FACT_COLUMNS}, load_date FROM loaded
"""

CATCH_UP_LOADS = f"""
    WITH facts AS MATERIALIZED {FACTS}, {_incremental_loads(_CATCH_UP_DATES, lambda day: "facts")}
    SELECT run_date, mark_date,
        count(DISTINCT (tid, product_type)) FILTER (tid IS NOT NULL) AS transactions_added,
        count(tid) AS facts_added, coalesce(sum(revenue), 0)::DECIMAL(19, 2) AS revenue_added,
        (sum(count(tid)) OVER (ORDER BY run_date))::BIGINT AS total_facts
    FROM marks LEFT JOIN loaded ON load_date = run_date
    GROUP BY run_date, mark_date
"""


def _with_effective_from(history: str) -> str:
    return f"""MATERIALIZED (
        SELECT *, CASE version_no WHEN 1 THEN DATE '0001-01-01' ELSE valid_from END AS answers_from
        FROM {history})"""


def _versions_known_on(history: str, day: str) -> str:
    return f"(SELECT * FROM {history} WHERE valid_from <= DATE '{day}')"


def _versioned_facts(day: str) -> str:
    products = f"(SELECT DISTINCT {_PRODUCT} FROM {_versions_known_on('history', day)})"
    return f"""(
        SELECT f.*, v.version_no, v.product_name, v.category_id, v.category_name
        FROM {facts(priced_lines(f"{day} 23:59:59"), products)} f
        ASOF JOIN {_versions_known_on("history", day)} v
            ON f.product_id = v.product_id AND f.product_type = v.product_type
            AND f.tdate >= v.answers_from)"""


_HISTORY = f"history AS {_with_effective_from(_PRODUCT_VERSIONS)}"
_NIGHTS = f"{_HISTORY}, {_incremental_loads(_RUN_DATES, _versioned_facts)}"

NIGHTLY_FACTS = f"""
    WITH {_NIGHTS} SELECT {READABLE_FACT_COLUMNS}, load_date, version_no, product_name FROM loaded
"""


def _facts_with_all_versions(day: str) -> str:
    return f"""(
        SELECT f.* REPLACE (
                TRY_CAST(revenue AS DECIMAL(9, 2)) AS revenue,
                if(revenue_type = 'Sales', units_sold, 1) AS units_sold),
            p.version_no AS product_version_no, c.version_no AS customer_version_no,
            s.version_no AS store_version_no, product_name, customer_zip, region_name
        FROM {priced_lines(f"{day} 23:59:59")} f
        ASOF JOIN {_versions_known_on("products", day)} p ON f.product_id = p.product_id
            AND f.product_type = p.product_type AND f.tdate >= p.answers_from
        ASOF JOIN {_versions_known_on("customers", day)} c
            ON f.customer_id = c.customer_id AND f.tdate >= c.answers_from
        ASOF JOIN {_versions_known_on("stores", day)} s ON f.store_id = s.store_id AND f.tdate >= s.answers_from
        WHERE {IN_CALENDAR} AND abs(f.revenue) < 10000000)"""


WHOLE_STAR_FACTS = f"""
    WITH products AS {_with_effective_from(_PRODUCT_VERSIONS)}, customers AS {_with_effective_from(_CUSTOMER_VERSIONS)},
    stores AS {_with_effective_from(_STORE_VERSIONS)},
    {_incremental_loads(_RUN_DATES, _facts_with_all_versions)}
    SELECT {READABLE_FACT_COLUMNS}, load_date, product_version_no, customer_version_no, store_version_no,
        product_name, customer_zip, region_name
    FROM loaded
"""

EXPORT_SUMMARY = f"""
    WITH {_NIGHTS}
    SELECT 'calendar' AS table_name, 'ALL' AS month_year, 4000::BIGINT AS row_count,
        NULL::BIGINT AS current_rows, NULL::DECIMAL(19, 2) AS revenue
    UNION ALL SELECT 'store', 'ALL', count(*), count(*), NULL FROM {stores_at()}
    UNION ALL SELECT 'customer', 'ALL', count(*), count(*), NULL FROM {customers_at()}
    UNION ALL SELECT 'product', 'ALL', count(*), count(*) FILTER (status = 'C'), NULL FROM history
    UNION ALL SELECT 'price', 'ALL', count(*), count(*) FILTER (status = 'C'), NULL
    FROM ({REFRESHED_PRICES})
    UNION ALL
    SELECT unnest(['fact', 'snapshot']), month_year,
        unnest([count(*), count(DISTINCT (store_id, tdate))]), NULL, sum(revenue)::DECIMAL(19, 2)
    FROM loaded GROUP BY month_year
"""

CATEGORY_TOTALS = f"""
    SELECT tdate, customer_id, store_id, category_id, sum(units_sold)::BIGINT AS units_sold,
        sum(revenue)::DECIMAL(19, 2) AS revenue
    FROM {FACTS} GROUP BY ALL
"""

CATEGORY_REVENUE_BY_TYPE = f"""
    SELECT tdate, customer_id, store_id, category_id, revenue_type,
        sum(revenue)::DECIMAL(19, 2) AS revenue
    FROM {FACTS} GROUP BY ALL
"""

MERGED_CATEGORY_TOTALS = f"""
    SELECT tdate, customer_id, store_id, category_id, sum(units_sold)::BIGINT AS units_sold,
        sum(revenue)::DECIMAL(19, 2) AS revenue,
        max(CASE WHEN posted_at < TIMESTAMP '2023-01-01' THEN 1
            WHEN posted_at < TIMESTAMP '2023-03-31' THEN 2 ELSE 3 END) AS last_batch_no
    FROM {FACTS} GROUP BY ALL
"""

# Compute the average in integer millionths, because DuckDB divides decimals in floating point.
_BASIC_MEASURES = """
    sum(revenue)::DECIMAL(19, 2) AS total_revenue, count(DISTINCT tid) AS num_transactions,
    (sign(sum(revenue))
        * ((abs(sum(revenue) * 100)::HUGEINT * 20000 + count(DISTINCT tid))
            // (2 * count(DISTINCT tid)))::DECIMAL(30, 0)
        * 0.000001)::DECIMAL(23, 6) AS avg_revenue_per_transaction"""

_EXTRA_MEASURES = """
    coalesce(sum(units_sold) FILTER (category_name = 'Footwear'), 0)::BIGINT AS category_units,
    coalesce(sum(revenue) FILTER (category_name = 'Footwear'), 0)::DECIMAL(19, 2)
        AS category_revenue,
    coalesce(sum(revenue) FILTER (left(customer_zip, 2) = left(store_zip, 2)), 0)::DECIMAL(19, 2)
        AS local_revenue,
    count(DISTINCT tid) FILTER (transaction_total > 100) AS expensive_transactions"""

_FACTS_WITH_TRANSACTION_TOTAL = f"""(
    SELECT *, sum(revenue) OVER (PARTITION BY store_id, tdate, tid) AS transaction_total
    FROM {FACTS})"""

DAILY_SNAPSHOT = f"SELECT store_id, tdate, {_BASIC_MEASURES} FROM {FACTS} GROUP BY ALL"

FULL_DAILY_SNAPSHOT = f"""
    SELECT store_id, tdate, {_BASIC_MEASURES}, {_EXTRA_MEASURES}
    FROM {_FACTS_WITH_TRANSACTION_TOTAL} GROUP BY ALL
"""

REFRESHED_DAILY_SNAPSHOT = f"""
    SELECT store_id, tdate, {_BASIC_MEASURES},
        CASE WHEN min(posted_at) >= TIMESTAMP '2023-03-31' THEN 'inserted'
            WHEN max(posted_at) >= TIMESTAMP '2023-03-31' THEN 'updated' ELSE 'kept' END AS outcome
    FROM {FACTS} GROUP BY ALL
"""

PATCHED_DAILY_SNAPSHOT = f"""
    SELECT store_id, tdate,
        (sum(revenue) FILTER (posted_at < TIMESTAMP '2023-03-31'))::DECIMAL(19, 2) AS total_revenue,
        {_EXTRA_MEASURES}
    FROM {_FACTS_WITH_TRANSACTION_TOTAL} GROUP BY ALL HAVING total_revenue IS NOT NULL
"""

_AFTER_RELOAD = f"""
    WITH {_incremental_loads(_RUN_DATES[:2], _versioned_facts)}
    SELECT * FROM loaded WHERE month_year <> '202212'
    UNION ALL
    SELECT *, DATE '2023-03-30' FROM {_versioned_facts("2023-03-30")}
    WHERE month_year = '202212' AND posted_at <= TIMESTAMP '2023-03-30 23:59:59'"""

MAINTAINED_AGGREGATES = f"""
    WITH {_HISTORY}, reloaded AS MATERIALIZED ({_AFTER_RELOAD}),
    {_incremental_loads(_RUN_DATES[2:], _versioned_facts, "FROM reloaded")},
    snapshots AS (
        SELECT tdate, store_id, 'ALL' AS customer_id, 'ALL' AS category_id, 'ALL' AS revenue_type,
            {_BASIC_MEASURES}, {_EXTRA_MEASURES}
        FROM (
            SELECT *, sum(revenue) OVER (PARTITION BY store_id, tdate, tid) AS transaction_total
            FROM loaded)
        GROUP BY tdate, store_id)
    SELECT 'build_category_aggregate' AS aggregate_name, tdate, store_id, customer_id, category_id,
        'ALL' AS revenue_type, sum(units_sold)::BIGINT AS units_sold,
        sum(revenue)::DECIMAL(19, 2) AS revenue
    FROM loaded GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'build_category_revenue_by_type' AS aggregate_name, tdate, store_id, customer_id,
        category_id, revenue_type, sum(revenue)::DECIMAL(19, 2) AS revenue
    FROM loaded GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'daily_store_snapshot' AS aggregate_name,
        * EXCLUDE (category_units, category_revenue, local_revenue, expensive_transactions)
        RENAME (total_revenue AS revenue)
    FROM snapshots
    UNION ALL BY NAME
    SELECT 'full_daily_snapshot' AS aggregate_name, * RENAME (total_revenue AS revenue)
    FROM snapshots
"""

EXTENDED_CALENDAR = f"""
    SELECT full_date, calendar_key, month(full_date)::INT AS calendar_month,
        year(full_date)::INT AS calendar_year, strftime(full_date, '%Y%m') AS month_year,
        calendar_key > 4000 AS is_new, count(tid) AS facts,
        coalesce(sum(revenue), 0)::DECIMAL(19, 2) AS revenue
    FROM (
        SELECT range AS calendar_key, DATE '2012-12-31' + range::INT AS full_date
        FROM range(1, 8001))
    LEFT JOIN {FACTS.replace(IN_CALENDAR, "true")} ON tdate = full_date
    GROUP BY full_date, calendar_key
"""

_UNLOADED_LINES = f"""(
    SELECT * FROM {LINES} line ANTI JOIN {FACTS} fact
        ON line.tid = fact.tid AND line.productid = fact.product_id
        AND line.revenue_type = fact.revenue_type AND line.quantity = fact.quantity)"""

_RECOVERED = facts(
    priced_lines(ALL_EDITS, _UNLOADED_LINES), products_at(ALL_EDITS), ALL_EDITS
)

RECOVERED_FACTS = f"SELECT {READABLE_FACT_COLUMNS} FROM {_RECOVERED}"

ORPHAN_LINE_REPORT = f"""
    WITH recovered AS MATERIALIZED {_RECOVERED},
    missing AS (
        SELECT 'product' AS dimension, count(*) AS facts, count(DISTINCT ({_PRODUCT})) AS members
        FROM recovered ANTI JOIN {products_at()} USING ({_PRODUCT})
        UNION ALL SELECT 'customer', count(*), count(DISTINCT customer_id)
        FROM recovered ANTI JOIN {customers_at()} USING (customer_id)
        UNION ALL SELECT 'store', count(*), count(DISTINCT store_id)
        FROM recovered ANTI JOIN {stores_at()} USING (store_id)
        UNION ALL SELECT 'calendar', 0, 0),
    offers AS (
        SELECT range::INT AS offer_no, (SELECT if(sum(facts) > 0, 3, 2) FROM missing) AS accepted
        FROM range(1, 5))
    SELECT offer_no, dimension, if(offer_no = 2, missing.facts, 0) AS orphan_facts,
        if(offer_no = 2, members, 0) AS missing_members,
        CASE WHEN offer_no IN (1, accepted) THEN 'published'
            WHEN offer_no < accepted THEN 'refused' ELSE 'skipped' END AS outcome,
        if(offer_no < accepted, later.facts, 0) AS pending_facts,
        earlier.facts + later.facts - pending_facts AS warehouse_facts,
        (earlier.revenue + if(offer_no < accepted, 0, later.revenue))::DECIMAL(19, 2)
            AS warehouse_revenue
    FROM offers, missing,
        (SELECT count(*) AS facts, coalesce(sum(revenue), 0) AS revenue FROM {FACTS}) earlier,
        (SELECT count(*) AS facts, coalesce(sum(revenue), 0) AS revenue FROM recovered) later
"""

RELOADED_MONTH = f"""
    SELECT month_year, store_id,
        count(*) FILTER (is_before) AS facts_before,
        coalesce(sum(revenue) FILTER (is_before), 0)::DECIMAL(19, 2) AS revenue_before,
        count(*) FILTER (is_after) AS facts_after,
        coalesce(sum(revenue) FILTER (is_after), 0)::DECIMAL(19, 2) AS revenue_after
    FROM (
        SELECT *, true AS is_before, month_year <> '202212' AS is_after FROM {FACTS}
        UNION ALL
        SELECT *, false, true FROM {facts(priced_lines("2022-12-31 23:59:59.999999"))}
        WHERE month_year = '202212')
    GROUP BY ALL
"""
