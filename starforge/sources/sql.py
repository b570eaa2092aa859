"""Reference DuckDB SQL over the extracts. Tests compare it with this package's query results."""

from starforge.sources.edits import id_column

# Projections that map edit log rows to each master table's columns.
_EDITED_ROW = {
    "product": "sourceid AS productid, newname AS productname, newprice AS productprice,"
    " newvendorid AS vendorid, newcategoryid AS categoryid",
    "rentalproducts": "sourceid AS productid, newname AS productname, newvendorid AS vendorid,"
    " newcategoryid AS categoryid, newprice AS productpricedaily,"
    " newweeklyprice AS productpriceweekly",
    "retail_customer": "sourceid AS customerid, newname AS customername, newzip AS customerzip",
    "vendor": "sourceid AS vendorid, newname AS vendorname",
    "category": "sourceid AS categoryid, newname AS categoryname",
    "store": "sourceid AS storeid, newzip AS storezip, newregionid AS regionid",
}

UNEDITED = "-infinity"
ALL_EDITS = "infinity"


def master_with_edits(table: str) -> str:
    """Return SQL that unions a master table and its edits, with `id`, `edited_at` and `editid`."""
    return f"""(
        SELECT *, {id_column(table)} AS id, TIMESTAMP '{UNEDITED}' AS edited_at FROM {table}
        UNION ALL BY NAME
        SELECT {_EDITED_ROW[table]}, sourceid AS id, edited_at, editid
        FROM master_edits WHERE sourcetable = '{table}')"""


def master_at(table: str, as_of: str = UNEDITED) -> str:
    """Return SQL for a master table as of a timestamp."""
    if as_of == UNEDITED:
        return table
    return f"""(
        SELECT * FROM {master_with_edits(table)} WHERE edited_at <= TIMESTAMP '{as_of}'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, editid DESC) = 1)"""


def end_of_day_states(table: str) -> str:
    """Return SQL for each id's original row and latest edit per `day`, valid through `last_day`."""
    return f"""(
        SELECT *, coalesce(lead(day) OVER (PARTITION BY id ORDER BY day) - 1, DATE '9999-12-31')
            AS last_day
        FROM (
            SELECT *, if(editid IS NULL, DATE '0001-01-01', edited_at::DATE) AS day
            FROM {master_with_edits(table)}
            QUALIFY row_number() OVER (
                PARTITION BY id, edited_at::DATE ORDER BY edited_at DESC, editid DESC) = 1))"""


def catalogue(sales: str = "product", rentals: str = "rentalproducts") -> str:
    """Return SQL that unions both catalogues, with `product_type`, `price` and `weekly_price`."""
    return f"""(
        SELECT *, 'Sales' AS product_type, productprice AS price FROM {sales}
        UNION ALL BY NAME
        SELECT *, 'Rental' AS product_type, productpricedaily AS price,
            productpriceweekly AS weekly_price
        FROM {rentals})"""


def catalogue_at(as_of: str = UNEDITED) -> str:
    """Return SQL for both catalogues as of a timestamp."""
    return catalogue(master_at("product", as_of), master_at("rentalproducts", as_of))


CATALOGUE_END_OF_DAY_STATES = catalogue(
    end_of_day_states("product"), end_of_day_states("rentalproducts")
)

HEADER_ROWS = """(
    SELECT *, 'Sales' AS product_type, 'salestransaction' AS source_table FROM salestransaction
    UNION ALL
    SELECT *, 'Rental', 'rentaltransaction' FROM rentaltransaction)"""

HEADERS = f"(SELECT DISTINCT * FROM {HEADER_ROWS})"

LINES = """(
    SELECT tid, productid, 'Sales' AS product_type, 'soldvia' AS source_table,
        'Sales' AS revenue_type, noofitems AS quantity, noofitems AS units_sold,
        posted_at AS line_posted_at
    FROM soldvia
    UNION ALL
    SELECT tid, productid, 'Rental', 'rentvia',
        CASE rentaltype WHEN 'D' THEN 'Rental, Daily' WHEN 'W' THEN 'Rental, Weekly' END,
        duration, 0, posted_at
    FROM rentvia)"""


def _landing_counts(table: str, required_columns: str, projection: str = "*") -> str:
    all_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in required_columns.split()
    )
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
            (SELECT count(*) FROM {table}) - count(*) AS repeats,
            count(*) FILTER (NOT ({all_not_null})) AS quarantined,
            count(*) FILTER ({all_not_null}) AS landed
        FROM (SELECT {projection} FROM {table})"""


LANDING_COUNTS = " UNION ALL ".join(
    [
        _landing_counts("store_region", "regionid"),
        _landing_counts("store", "storeid regionid"),
        _landing_counts("category", "categoryid"),
        _landing_counts("vendor", "vendorid"),
        _landing_counts("retail_customer", "customerid"),
        _landing_counts("product", "productid vendorid categoryid"),
        _landing_counts("rentalproducts", "productid vendorid categoryid"),
        _landing_counts(
            "salestransaction", "tid customerid storeid tdate", "DISTINCT *"
        ),
        _landing_counts(
            "rentaltransaction", "tid customerid storeid tdate", "DISTINCT *"
        ),
        _landing_counts("soldvia", "productid tid noofitems"),
        _landing_counts("rentvia", "productid tid rentaltype duration"),
    ]
)

EDITED_CATALOGUES = f"""
    SELECT productid AS product_id, product_type, edited.productname AS product_name,
        edited.vendorid AS vendor_id, edited.categoryid AS category_id,
        edited.price, edited.weekly_price, edited.editid AS last_editid,
        CASE WHEN original.product_type IS NULL THEN 'inserted'
            WHEN edited.editid IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
    FROM {catalogue_at(ALL_EDITS)} edited
    LEFT JOIN {catalogue()} original USING (productid, product_type)
"""
