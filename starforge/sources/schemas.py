"""Schema definitions for the operational database extracts."""

from pyspark.sql.types import DataType, StructType

from starforge.functions.types import (
    BIGINT,
    DATE,
    INT,
    PRICE,
    TEXT,
    TIMESTAMP,
    nullable_fields,
)


def _extract_schema(**columns: DataType) -> StructType:
    return StructType(nullable_fields(**columns))


_HEADER = _extract_schema(
    tid=TEXT, customerid=TEXT, storeid=TEXT, tdate=DATE, posted_at=TIMESTAMP
)

# The first column of each master table is its primary key.
SCHEMAS = {
    "store_region": _extract_schema(regionid=TEXT, regionname=TEXT),
    "store": _extract_schema(storeid=TEXT, storezip=TEXT, regionid=TEXT),
    "category": _extract_schema(categoryid=TEXT, categoryname=TEXT),
    "vendor": _extract_schema(vendorid=TEXT, vendorname=TEXT),
    "retail_customer": _extract_schema(
        customerid=TEXT, customername=TEXT, customerzip=TEXT
    ),
    "product": _extract_schema(
        productid=TEXT,
        productname=TEXT,
        productprice=PRICE,
        vendorid=TEXT,
        categoryid=TEXT,
    ),
    "rentalproducts": _extract_schema(
        productid=TEXT,
        productname=TEXT,
        vendorid=TEXT,
        categoryid=TEXT,
        productpricedaily=PRICE,
        productpriceweekly=PRICE,
    ),
    "salestransaction": _HEADER,
    "rentaltransaction": _HEADER,
    "soldvia": _extract_schema(
        productid=TEXT, tid=TEXT, noofitems=INT, posted_at=TIMESTAMP
    ),
    "rentvia": _extract_schema(
        productid=TEXT, tid=TEXT, rentaltype=TEXT, duration=INT, posted_at=TIMESTAMP
    ),
    "master_edits": _extract_schema(
        editid=BIGINT,
        edited_at=TIMESTAMP,
        sourcetable=TEXT,
        sourceid=TEXT,
        newname=TEXT,
        newprice=PRICE,
        newweeklyprice=PRICE,
        newvendorid=TEXT,
        newcategoryid=TEXT,
        newzip=TEXT,
        newregionid=TEXT,
    ),
}

EDIT_LOG = "master_edits"

# The two lines of business, identified by product type. Each has catalogue, header and line tables.
SALES = "Sales"
RENTAL = "Rental"
CATALOGUES = {SALES: "product", RENTAL: "rentalproducts"}
HEADERS = {SALES: "salestransaction", RENTAL: "rentaltransaction"}
LINES = {SALES: "soldvia", RENTAL: "rentvia"}

# The primary key column of each master table.
MASTER_IDS = {
    name: schema.names[0]
    for name, schema in SCHEMAS.items()
    if name not in (*HEADERS.values(), *LINES.values(), EDIT_LOG)
}
