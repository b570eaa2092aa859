"""The product, customer, store and category dimensions, and the price table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.types import (
    BIGINT,
    DATE,
    INT,
    PRICE,
    TEXT,
    nullable_fields,
    required_fields,
)
from starforge.operators.joins import shuffle_if_large
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.mutations import get_latest_records, update_from
from starforge.operators.spans import unbound_first_span, intersect_spans
from starforge.operators.versions import (
    VALIDITY_COLUMNS,
    build_history,
    create_initial_versions,
)
from starforge.sources.edits import with_daily_history
from starforge.sources.extracts import Sources
from starforge.sources.naming import PRODUCT_ID_COLUMNS, catalogue, with_warehouse_names
from starforge.sources.schemas import RENTAL, SALES

_VALIDITY_FIELDS = required_fields(valid_from=DATE, valid_until=DATE, status=TEXT)

CATEGORY_SCHEMA = StructType(
    required_fields(category_id=TEXT, category_key=BIGINT)
    + nullable_fields(category_name=TEXT)
)
# A price can change twice in a day, so the key includes the load that inserted the row.
PRICE_KEY = ["product_key", "price_type", "load_no"]
PRICE_SCHEMA = StructType(
    required_fields(product_key=BIGINT, price_type=TEXT, load_no=INT, price=PRICE)
    + _VALIDITY_FIELDS
)

# Maps each price type to its product type and source column in the catalogue.
PRICE_TYPES = {
    "Unit Sales Price": (SALES, "price"),
    "Daily Rental Price": (RENTAL, "price"),
    "Weekly Rental Price": (RENTAL, "weekly_price"),
}


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension. A change to a `tracked` attribute creates a new version."""

    name: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    source_rows: Callable[[Sources], DataFrame]

    @property
    def schema(self) -> StructType:
        """The schema of the published table."""
        return StructType(
            required_fields(
                **dict.fromkeys(self.natural_key, TEXT),
                version_no=INT,
                **{self.key: BIGINT}
            )
            + nullable_fields(**dict.fromkeys(self.attributes, TEXT))
            + _VALIDITY_FIELDS
        )

    def members(self, sources: Sources) -> DataFrame:
        """Select natural keys and attributes from the sources, with validity spans if present."""
        source_df = self.source_rows(sources)
        columns = (*self.natural_key, *self.attributes, "since", "until")
        return source_df.select(
            *(name for name in columns if name in source_df.columns)
        )

    def build(self, sources: Sources) -> DataFrame:
        """Build the initial load: one current version per member, with a surrogate key."""
        keyed_df = assign_surrogate_keys(
            self.members(sources), self.key, self.natural_key
        )
        return create_initial_versions(keyed_df).select(*self.schema.names)

    def history(self, sources: Sources) -> DataFrame:
        """Rebuild the version history from the edit log, without surrogate keys.

        The result matches nightly refreshes without replaying them. A member can only change when
        one of its source rows changes, so the validity spans of those rows are intersected once.
        """
        versions = build_history(
            self.members(with_daily_history(sources)), self.natural_key, self.tracked
        )
        return versions.select(
            *self.natural_key, "version_no", *self.attributes, *VALIDITY_COLUMNS
        )


def extract_product_members(sources: Sources) -> DataFrame:
    """Inner join both catalogues to vendors and categories, keeping all names and prices."""
    with_vendor_df = intersect_spans(
        catalogue(sources), with_warehouse_names(sources["vendor"]), ["vendor_id"]
    )
    return intersect_spans(
        with_vendor_df, with_warehouse_names(sources["category"]), ["category_id"]
    )


def extract_customer_members(sources: Sources) -> DataFrame:
    """Return all customers with warehouse column names."""
    return with_warehouse_names(sources["retail_customer"])


def extract_store_members(sources: Sources) -> DataFrame:
    """Inner join stores to regions to add the region name."""
    return with_warehouse_names(sources["store"]).join(
        with_warehouse_names(sources["store_region"]), "region_id"
    )


PRODUCTS = Dimension(
    name="dim_product",
    key="product_key",
    natural_key=tuple(PRODUCT_ID_COLUMNS),
    attributes=(
        "product_name",
        "vendor_id",
        "vendor_name",
        "category_id",
        "category_name",
    ),
    tracked=("product_name", "vendor_name", "category_name"),
    source_rows=extract_product_members,
)
CUSTOMERS = Dimension(
    name="dim_customer",
    key="customer_key",
    natural_key=("customer_id",),
    attributes=("customer_name", "customer_zip"),
    tracked=("customer_name", "customer_zip"),
    source_rows=extract_customer_members,
)
STORES = Dimension(
    name="dim_store",
    key="store_key",
    natural_key=("store_id",),
    attributes=("store_zip", "region_id", "region_name"),
    tracked=("store_zip", "region_id"),
    source_rows=extract_store_members,
)
DIMENSIONS = (PRODUCTS, CUSTOMERS, STORES)


def build_category_dimension(
    products: DataFrame, newest_by: Sequence[str], existing_df: DataFrame | None = None
) -> DataFrame:
    """Build one row per category in the product dimension, with a surrogate key and latest name.

    Categories are deduplicated by id alone, so a rename can't cause fan-out in joins with facts.
    Categories in `existing_df` keep their surrogate keys.
    """
    categories = products.select("category_id", "category_name", *newest_by)
    latest_df = get_latest_records(categories, ["category_id"], newest_by).drop(
        *newest_by
    )
    keyed_df = assign_surrogate_keys(
        latest_df, "category_key", ["category_id"], existing_df
    )
    if existing_df is not None:
        keyed_df = update_from(
            keyed_df, existing_df.select("category_id", "category_key"), ["category_id"]
        )
    return keyed_df.select(*CATEGORY_SCHEMA.names)


def with_prices(products: DataFrame, sources: Sources) -> DataFrame:
    """Join products to the source catalogues to add `price` and `weekly_price`."""
    return products.join(
        shuffle_if_large(_get_catalogue_prices(sources)), PRODUCT_ID_COLUMNS
    )


def with_effective_dated_prices(products: DataFrame, sources: Sources) -> DataFrame:
    """Split product validity spans at each change in the edit log and add the effective prices.

    A product's earliest prices also apply to all dates before the edit that inserted it.
    """
    return intersect_spans(
        products,
        unbound_first_span(
            _get_catalogue_prices(with_daily_history(sources)), PRODUCT_ID_COLUMNS
        ),
        PRODUCT_ID_COLUMNS,
    )


def build_current_prices(sources: Sources, products: DataFrame) -> DataFrame:
    """Build one current row per product key and price type, excluding null prices."""
    prices = _unpivot_prices(catalogue(sources)).filter(F.col("price").isNotNull())
    product_keys = shuffle_if_large(products.select(*PRODUCT_ID_COLUMNS, "product_key"))
    keyed_df = create_initial_versions(prices.join(product_keys, PRODUCT_ID_COLUMNS))
    return keyed_df.select(
        *PRODUCT_ID_COLUMNS, "price_type", "product_key", "price", *VALIDITY_COLUMNS
    )


def build_price_history(sources: Sources) -> DataFrame:
    """Build each price's validity periods from the edit log. A null price leaves a gap."""
    key_columns = [*PRODUCT_ID_COLUMNS, "price_type"]
    periods = build_history(
        _unpivot_prices(catalogue(with_daily_history(sources))), key_columns, ["price"]
    )
    period_no = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy("version_no")
    )
    return periods.filter(F.col("price").isNotNull()).select(
        *key_columns, period_no.alias("period_no"), "price", *VALIDITY_COLUMNS
    )


def _get_catalogue_prices(sources: Sources) -> DataFrame:
    return catalogue(sources).drop("product_name", "vendor_id", "category_id")


def _unpivot_prices(products: DataFrame) -> DataFrame:
    price_structs = [
        F.struct(
            F.lit(price_type).alias("name"),
            F.lit(product_type).alias("owner"),
            F.col(price_col).alias("price"),
        )
        for price_type, (product_type, price_col) in PRICE_TYPES.items()
    ]
    return (
        products.withColumn("kind", F.explode(F.array(*price_structs)))
        .filter(F.col("kind.owner") == F.col("product_type"))
        .withColumns({"price_type": F.col("kind.name"), "price": F.col("kind.price")})
        .drop("kind", "weekly_price")
    )
