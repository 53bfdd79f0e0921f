"""Denormalized extracts for tools that cannot join a star schema themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import fiscal_year, is_weekend
from tillhouse.model.dimensions import CUSTOMER, PRODUCT, STORE
from tillhouse.model.feeds import LOAD
from tillhouse.plans.calendar import SALE_DATE
from tillhouse.plans.facts import MemberColumns, Members, enrich

_EXTRACT_COLUMNS = {
    CUSTOMER: {"loyalty_tier": "loyalty_tier", "customer_city": "city"},
    PRODUCT: {"product_name": "product_name", "category": "category", "mrp": "mrp"},
    STORE: {"store_name": "store_name", "region": "region"},
}
_ENRICHMENT_COLUMNS = {
    CUSTOMER: {"loyalty_tier": "loyalty_tier"},
    PRODUCT: {"category": "category", "mrp": "mrp"},
    STORE: {"region": "region"},
}


def build_star_extract(
    lines: DataFrame, members: Members, skew_like: DataFrame | None = None
) -> DataFrame:
    """Return one row per sales line, with attributes of the members it matched at load time."""
    sale_date = F.col(SALE_DATE)
    enriched_df = enrich(
        lines, members, _EXTRACT_COLUMNS, known_by=F.col(LOAD), skew_like=skew_like
    )
    return enriched_df.select(
        "sales_id",
        sale_date.alias("full_date"),
        fiscal_year(sale_date).alias("fiscal_year"),
        is_weekend(sale_date).alias("is_weekend"),
        *_member_columns(_EXTRACT_COLUMNS),
        "quantity",
        "net_amount",
        "order_status",
    )


def enriched_sales(
    lines: DataFrame, members: Members, skew_like: DataFrame | None = None
) -> DataFrame:
    """Enrich each sales line with dimension attributes as of its sale date. Supports streaming."""
    enriched_df = enrich(lines, members, _ENRICHMENT_COLUMNS, skew_like=skew_like)
    return enriched_df.select(
        "sales_id", LOAD, SALE_DATE, *_member_columns(_ENRICHMENT_COLUMNS), "net_amount"
    )


def _member_columns(columns: MemberColumns) -> list[str]:
    return [
        name for dim, aliases in columns.items() for name in (dim.natural_key, *aliases)
    ]
