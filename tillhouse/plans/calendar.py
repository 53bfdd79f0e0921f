"""The calendar dimension and helpers for filtering sales to its date range.

A century is only 36,525 rows regardless of sales volume, so the calendar is always broadcast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, fiscal_year, is_weekend, year_month
from tillhouse.model.dimensions import CALENDAR_END, CALENDAR_START

SALE_DATE = "sale_date"

# Reports expect day and month names padded to the length of "Wednesday" and "September".
NAME_WIDTH = 9


def build_calendar(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    *,
    pad_names: bool = True,
) -> DataFrame:
    """Build one row per day from `start` to `end` inclusive. Weekdays run Monday=1 to Sunday=7."""
    day = F.col("full_date")

    def format_name(pattern: str) -> Column:
        text = F.date_format(day, pattern)
        return F.rpad(text, NAME_WIDTH, " ") if pad_names else text

    days_df = spark.range((end - start).days + 1, numPartitions=1)
    return days_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        F.dayofmonth(day).alias("day_of_month"),
        format_name("EEEE").alias("day_name"),
        (F.weekday(day) + 1).alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
        F.month(day).alias("month_num"),
        format_name("MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        fiscal_year(day).alias("fiscal_year"),
        year_month(day).alias("year_month"),
    )


def with_sale_date(sales_df: DataFrame) -> DataFrame:
    """Add `sale_date` to typed sales; it is null when the transaction timestamp is missing."""
    return sales_df.withColumn(SALE_DATE, F.col("transaction_ts").cast("date"))


def in_calendar(
    day: Column, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> Column:
    """Check whether `day` is within the inclusive calendar range. Returns null for null input."""
    return day.between(start, end)


def build_sales_lines(
    sales_df: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return typed sales within the calendar range, with `sale_date`, at the fact table's grain."""
    return with_sale_date(sales_df).filter(in_calendar(F.col(SALE_DATE), start, end))


def filter_sales_by_calendar(sales_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Filter sales like `build_sales_lines`, using the dates in a stored calendar of any range."""
    days_df = calendar_df.select(F.col("full_date").alias(SALE_DATE))
    return with_sale_date(sales_df).join(F.broadcast(days_df), SALE_DATE, "left_semi")


def with_calendar(df: DataFrame, calendar_df: DataFrame, *attributes: str) -> DataFrame:
    """Add calendar attributes by `date_key`."""
    return df.join(F.broadcast(calendar_df.select("date_key", *attributes)), "date_key")


def summarize_calendar_range(calendar_df: DataFrame) -> DataFrame:
    """Return one row with the date range, actual counts and the count expected without gaps."""
    first_date = F.min("full_date")
    last_date = F.max("full_date")
    return calendar_df.agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.count("*").alias("row_count"),
        F.count_distinct("full_date").alias("distinct_days"),
        (F.datediff(last_date, first_date) + 1).cast("bigint").alias("expected_count"),
    )


def get_calendar_day(calendar_df: DataFrame, day: date) -> DataFrame:
    """Return the calendar row for `day`, or an empty DataFrame if it is out of range."""
    return calendar_df.filter(F.col("full_date") == day)


def count_sales_per_day(sales_df: DataFrame) -> DataFrame:
    """Count sales per `full_date` as `staged_sales`; undated sales are grouped under null."""
    by_date = with_sale_date(sales_df).groupBy(F.col(SALE_DATE).alias("full_date"))
    return by_date.agg(F.count("*").alias("staged_sales"))


def find_missing_calendar_days(
    daily_counts_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return the rows from `count_sales_per_day` whose date is missing from the calendar."""
    return daily_counts_df.join(
        F.broadcast(calendar_df.select("full_date")), "full_date", "left_anti"
    )
