"""Redact the contact details of opted-out customers and report what remains unredacted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import REDACTED, is_non_empty, redact
from tillhouse.model.feeds import CUSTOMERS
from tillhouse.operators.skew import lookup_join

CONTACT_COLUMNS = ("email", "phone")
IS_ERASED = "is_erased"


def get_opted_out_ids(staged_customers: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest record has the GDPR opt-out flag set."""
    return staged_customers.filter("gdpr_opt_out").select(CUSTOMERS.key)


def redact_contacts(df: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Return all rows, with email and phone redacted for `customer_ids`, even where null.

    `customer_ids` must be distinct. `is_erased` flags the rows that were modified.
    """
    flagged_df = lookup_join(
        df, customer_ids.withColumn(IS_ERASED, F.lit(True)), [CUSTOMERS.key]
    )
    needs_redaction = F.col(IS_ERASED).isNotNull() & ~_is_redacted()
    redacted_cols = {
        name: redact(F.col(name), needs_redaction) for name in CONTACT_COLUMNS
    }
    return flagged_df.withColumns({IS_ERASED: needs_redaction, **redacted_cols})


def summarize_redactions(df: DataFrame) -> DataFrame:
    """Return one row counting redacted rows, redacted customers and distinct unredacted values."""

    def count_unredacted(name: str) -> Column:
        value = F.col(name)
        return F.count_distinct(
            F.when(is_non_empty(value) & (value != REDACTED), value)
        )

    return df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(_is_redacted()).alias("redacted_rows"),
        F.count_distinct(F.when(_is_redacted(), F.col(CUSTOMERS.key))).alias(
            "redacted_customers"
        ),
        *(
            count_unredacted(name).alias(f"distinct_{name}s")
            for name in CONTACT_COLUMNS
        ),
    )


def _is_redacted() -> Column:
    return F.col("email").eqNullSafe(REDACTED) & F.col("phone").eqNullSafe(REDACTED)
