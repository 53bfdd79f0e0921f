"""Operational reports on late-arriving data, outstanding rejected rows and failed loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import percent, total
from tillhouse.functions.text import first_matching_label
from tillhouse.model.feeds import LOAD, SALES
from tillhouse.model.tables import DQ_FLAG, SUCCESS
from tillhouse.operators.gate import REJECT_REASON
from tillhouse.operators.profiling import count_by_key
from tillhouse.plans.calendar import SALE_DATE
from tillhouse.plans.staging import typed_key
from tillhouse.plans.validation import feed_gate, is_initial

# Bands for the delay from sale date to batch date, each with its inclusive upper bound in days.
DELAY_BANDS = {
    "future_dated": -1,
    "within_day": 1,
    "within_week": 7,
    "within_month": 31,
    "within_year": 366,
}
OVERFLOW_DELAY_BAND = "over_a_year"


def flag_distribution(staged_sales: DataFrame) -> DataFrame:
    """Count staged sales by data quality flag: whether the return reason matches the status."""
    return count_by_key(staged_sales, DQ_FLAG)


def arrival_delays(lines: DataFrame) -> DataFrame:
    """Return line count, net amount and share of batch per daily batch and arrival delay band."""
    delay = F.datediff(LOAD, SALE_DATE)
    count = F.col("num_lines")
    band = first_matching_label(
        {name: delay <= max_days for name, max_days in DELAY_BANDS.items()}
    )
    band_totals = (
        lines.filter(~is_initial())
        .groupBy(LOAD, band.otherwise(OVERFLOW_DELAY_BAND).alias("delay"))
        .agg(F.count("*").alias("num_lines"), total("net_amount").alias("net_amount"))
    )
    batch_lines = F.sum(count).over(Window.partitionBy(LOAD))
    return band_totals.withColumn("pct_of_batch", percent(count, batch_lines))


def reject_recovery(raw_sales: DataFrame) -> DataFrame:
    """Count rejected sales rows by reason as recovered, outstanding or untraceable.

    A row is recovered if a valid row has the same id, and untraceable if it has no usable id.
    """
    sales_id = F.col("id")
    reason = F.col(REJECT_REASON)
    row_count = F.col("n")
    validation_counts = count_by_key(
        feed_gate(SALES).tag(raw_sales), typed_key(SALES).alias("id"), reason
    )
    is_staged = F.col("is_staged")
    conditions = {
        "recovered_rows": is_staged,
        "outstanding_rows": ~is_staged & sales_id.isNotNull(),
        "untraceable_rows": sales_id.isNull(),
    }
    has_valid_row = F.bool_or(reason.isNull()).over(Window.partitionBy(sales_id))
    return (
        validation_counts.withColumn("is_staged", has_valid_row)
        .filter(reason.isNotNull())
        .groupBy(reason)
        .agg(
            *(
                F.sum(F.when(cond, row_count).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def find_unloaded_days(attempts: DataFrame) -> DataFrame:
    """Find days in the batch log's date range with no successful load, and their last outcome."""
    day, attempted_date = F.col(LOAD), F.col("tried")
    outcome = F.struct("status", "error_message")
    next_attempted_date = F.lead(attempted_date).over(Window.orderBy(attempted_date))
    days = (
        attempts.groupBy(day.alias("tried"))
        .agg(
            F.count("*").alias("attempts"),
            F.max_by(outcome, F.struct("started_at", "batch_id")).alias("last"),
            F.bool_or(F.col("status") == SUCCESS).alias("loaded"),
        )
        .withColumn(
            "until", F.coalesce(F.date_sub(next_attempted_date, 1), attempted_date)
        )
        .withColumn(LOAD, F.explode(F.sequence(attempted_date, "until")))
    )
    return days.filter((day != attempted_date) | ~F.col("loaded")).select(
        day,
        F.when(day == attempted_date, F.col("attempts")).otherwise(0).alias("attempts"),
        F.when(day == attempted_date, F.col("last.status")).alias("last_status"),
        F.when(day == attempted_date, F.col("last.error_message")).alias("last_error"),
    )
