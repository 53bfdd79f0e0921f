"""Plausibility checks on raw values. Most rows that fail them still pass staging validation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.forms import (
    DMY,
    ISO,
    SDEC,
    TIMESTAMP,
    UDEC,
    to_comparable_number,
)
from tillhouse.functions.text import first_matching_label, is_non_empty, matches
from tillhouse.model.feeds import LOAD
from tillhouse.operators.frames import explode_labelled_rows
from tillhouse.operators.skew import lookup_join

# Plausibility limits: trading area bounds in degrees, maximum tax rate in percent, maximum age
# in years, tolerance between the reported and calculated net amounts, and valid email format.
LATITUDES = (6, 38)
LONGITUDES = (68, 98)
MAX_TAX_PCT = 50
MAX_AGE_YEARS = 100
NET_TOLERANCE = 1
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

CHECK_NAME = "check_name"


def store_value_checks(stores: DataFrame, as_of: date) -> DataFrame:
    """Return stores with malformed or out-of-range coordinates, or that open after `as_of`."""

    def is_invalid_coordinate(col_name: str, bounds: tuple[int, int]) -> Column:
        return ~SDEC.holds(F.col(col_name)) | ~to_comparable_number(
            F.col(col_name)
        ).between(*bounds)

    checks = {
        "coordinates": is_invalid_coordinate("latitude", LATITUDES)
        | is_invalid_coordinate("longitude", LONGITUDES),
        "future_opening": ISO.read(F.col("opening_date"), "date") > as_of,
    }
    return _collect_check_failures(
        stores, checks, "store_id", "opening_date", "latitude", "longitude"
    )


def product_value_checks(products: DataFrame) -> DataFrame:
    """Return products with an invalid price or tax rate, or a price revision before launch."""
    price, tax = F.col("mrp"), F.col("tax_pct")
    launch_date = F.col("launch_date")
    revision_date = F.col("last_price_revision")
    checks = {
        "price": ~UDEC.holds(price) | (to_comparable_number(price) == 0),
        "tax_rate": ~UDEC.holds(tax) | (to_comparable_number(tax) > MAX_TAX_PCT),
        "revision_before_launch": ISO.read(revision_date, "date")
        < ISO.read(launch_date, "date"),
    }
    return _collect_check_failures(
        products, checks, "product_code", price, tax, launch_date, revision_date
    )


def customer_value_checks(customers: DataFrame, as_of: date) -> DataFrame:
    """Return customers born after `as_of` or over 100 years before it, or with an invalid email."""
    dob, email = F.col("dob"), F.col("email")
    min_dob = F.add_months(F.lit(as_of), -12 * MAX_AGE_YEARS)
    checks = {
        "implausible_dob": ~DMY.read(dob, "date").between(min_dob, as_of),
        "invalid_email": is_non_empty(email) & ~matches(email, EMAIL_PATTERN),
    }
    invalid_value = F.when(F.col(CHECK_NAME) == "invalid_email", email).otherwise(dob)
    return _collect_check_failures(
        customers, checks, "customer_id", invalid_value.alias("value")
    )


def net_amount_check(sales: DataFrame) -> DataFrame:
    """Return sales where net is not within tolerance of gross - discount + tax, at scale 10."""
    amount_cols = ("gross_amount", "discount_amount", "tax_amount", "net_amount")
    gross, discount, tax, net = (
        UDEC.read(F.col(name), "decimal(28,10)") for name in amount_cols
    )
    calculated_net = gross - discount + tax
    return sales.filter(F.abs(calculated_net - net) > NET_TOLERANCE).select(
        LOAD, "sales_id", *amount_cols, calculated_net.alias("calculated_net")
    )


def sale_before_opening(sales: DataFrame, stores: DataFrame, as_of: date) -> DataFrame:
    """Return raw sales of staged `stores` dated before the store opened or after `as_of`."""
    sale_date = F.col("sale_date")
    sales_with_date = sales.withColumn(
        "sale_date",
        TIMESTAMP.read(F.col("transaction_ts"), "timestamp_ntz").cast("date"),
    )
    failure_reason = first_matching_label(
        {
            "before_opening": sale_date < F.col("opening_date"),
            "future": sale_date > as_of,
        }
    )
    return (
        lookup_join(
            sales_with_date,
            stores.select("store_id", "opening_date"),
            ["store_id"],
            "inner",
        )
        .select(
            "sales_id",
            "transaction_ts",
            "store_id",
            "opening_date",
            failure_reason.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def _collect_check_failures(
    df: DataFrame, checks: Mapping[str, Column], *output_cols: Column | str
) -> DataFrame:
    """Return one row per input row and failed check. A check fails when its condition is true."""
    check_results = explode_labelled_rows(
        CHECK_NAME, {name: {"fails": condition} for name, condition in checks.items()}
    )
    return (
        df.select("*", check_results)
        .filter("fails")
        .select(CHECK_NAME, LOAD, *output_cols)
    )
