"""List price and tax rate change history, and an audit of sales against those prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, percent
from tillhouse.model.feeds import LOAD, PRODUCTS
from tillhouse.operators.scd import PREVIOUS, detect_changes
from tillhouse.plans.calendar import SALE_DATE

PRICE_COLUMNS = ("mrp", "tax_pct")
PRICE_TOLERANCE = 1


def audit_list_prices(sales_lines: DataFrame) -> DataFrame:
    """Return sales lines whose gross or tax amount is off by more than `PRICE_TOLERANCE`.

    The input must include each product's `mrp` and `tax_pct`, which give the expected amounts.
    """
    gross = F.col("gross_amount")
    tax = F.col("tax_amount")
    expected_gross = (F.col("quantity") * F.col("mrp")).cast(TOTAL_TYPE)
    expected_tax = ((gross - F.col("discount_amount")) * F.col("tax_pct") / 100).cast(
        TOTAL_TYPE
    )
    max_deviation = F.greatest(F.abs(gross - expected_gross), F.abs(tax - expected_tax))
    return sales_lines.filter(max_deviation > PRICE_TOLERANCE).select(
        "sales_id",
        "product_code",
        SALE_DATE,
        "quantity",
        *PRICE_COLUMNS,
        gross,
        expected_gross.alias("expected_gross"),
        tax,
        expected_tax.alias("expected_tax"),
    )


def price_changes(products: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Return price and tax rate changes between each product's consecutive deduplicated rows."""
    changes = detect_changes(products, PRODUCTS.key, PRICE_COLUMNS, LOAD, baseline)
    previous, price = F.col(PREVIOUS), F.col("mrp")
    return changes.filter(previous.isNotNull()).select(
        PRODUCTS.key,
        LOAD,
        previous["mrp"].alias("old_mrp"),
        price.alias("new_mrp"),
        previous["tax_pct"].alias("old_tax_pct"),
        F.col("tax_pct").alias("new_tax_pct"),
        percent(price - previous["mrp"], previous["mrp"], "decimal(18,2)").alias(
            "mrp_change_pct"
        ),
    )
