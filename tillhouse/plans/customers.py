"""Customer analysis: history, loyalty, retention and duplicate identities."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, year_month
from tillhouse.functions.money import percent, total
from tillhouse.functions.text import ascii_lower, is_non_empty, redact
from tillhouse.operators.components import connected_components
from tillhouse.operators.profiling import COLUMN_NAME, VALUE, cells
from tillhouse.operators.scd import IS_CURRENT, VALID_FROM, VALID_TO, is_valid_on
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.calendar import SALE_DATE
from tillhouse.runtime.scratch import Scratch

IDENTITY_COLUMNS = ("kyc_number", "email", "phone")


def mask_opted_out_history(versions_df: DataFrame) -> DataFrame:
    """Return all customer versions, masking email and phone for currently opted-out customers."""
    is_opted_out = F.col(IS_CURRENT) & F.col("gdpr_opt_out").eqNullSafe(True)
    is_masked = F.col("masked")
    return versions_df.withColumn(
        "masked", F.bool_or(is_opted_out).over(Window.partitionBy("customer_id"))
    ).select(
        "customer_id",
        VALID_FROM,
        VALID_TO,
        IS_CURRENT,
        "customer_name",
        "loyalty_tier",
        redact(F.col("email"), is_masked).alias("email"),
        redact(F.col("phone"), is_masked).alias("phone"),
        is_masked,
    )


def tier_migration(versions_df: DataFrame, start: date, end: date) -> DataFrame:
    """Count customers as of `end` by start and end tier; new customers have a null `from_tier`."""
    tier = F.col("loyalty_tier")
    valid_at_start = is_valid_on(F.lit(start))
    valid_at_end = is_valid_on(F.lit(end))
    customers_df = (
        versions_df.filter(valid_at_start | valid_at_end)
        .groupBy("customer_id")
        .agg(
            (~F.bool_or(valid_at_start)).alias("is_new"),
            F.max(F.when(valid_at_start, tier)).alias("from_tier"),
            F.max(F.when(valid_at_end, tier)).alias("to_tier"),
            F.bool_or(valid_at_end).alias("exists_at_end"),
        )
    )
    by_transition = customers_df.filter("exists_at_end").groupBy(
        "is_new", "from_tier", "to_tier"
    )
    return by_transition.agg(F.count("*").alias("num_customers"))


def cohort_retention(
    sales_lines_df: DataFrame, customer_ids_df: DataFrame
) -> DataFrame:
    """Compute retention and net revenue by first-purchase month and months since that purchase."""
    month, cohort = F.col("month"), F.col("cohort")
    activity_df = (
        sales_lines_df.groupBy(
            "customer_id", F.trunc(SALE_DATE, "month").alias("month")
        )
        .agg(total("net_amount").alias("net"))
        .join(customer_ids_df, "customer_id", "left_semi")
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer_id")))
        .groupBy(
            year_month(cohort).alias("cohort_month"),
            (month_index(month) - month_index(cohort)).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("net").alias("net_revenue"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
        "net_revenue",
    )


def build_identity_clusters(customers_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Cluster customers that are transitively linked by a shared KYC number, email or phone.

    Customers sharing a value are linked to the lowest customer ID among them rather than pairwise,
    so a placeholder phone number adds only one edge per customer.
    """
    customer_id = F.col("customer_id")
    customers_df = scratch.save(customers_df.select(customer_id, *IDENTITY_COLUMNS))
    identifiers_df = cells(customers_df, IDENTITY_COLUMNS, customer_id).filter(
        is_non_empty(F.col(VALUE))
    )
    shared_df = (
        identifiers_df.groupBy(COLUMN_NAME, VALUE)
        .agg(F.min(customer_id).alias("lowest"), F.max(customer_id).alias("highest"))
        .filter(F.col("lowest") != F.col("highest"))
    )
    edges_df = lookup_join(
        identifiers_df, scratch.save(shared_df), [COLUMN_NAME, VALUE], "inner"
    )
    clusters_df = connected_components(edges_df.select(customer_id, "lowest"), scratch)
    return (
        customers_df.select(customer_id)
        .distinct()
        .join(clusters_df, customer_id == F.col("node"), "left")
        .select(
            customer_id,
            F.coalesce("component", customer_id).alias("cluster_id"),
            F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
        )
    )


def find_fuzzy_matches(customers_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Find customer pairs with the same birth date and city, and names within edit distance 2."""
    name = F.col("customer_name")
    is_comparable = (
        F.col("dob").isNotNull() & is_non_empty(F.col("city")) & is_non_empty(name)
    )
    candidates_df = customers_df.filter(is_comparable).withColumn(
        "name", ascii_lower(name)
    )
    pairs_df = find_similar_pairs(
        candidates_df, "customer_id", "name", ["dob", "city"], scratch
    )
    return pairs_df.toDF("customer_a", "customer_b", "dob", "city", "name_distance")
