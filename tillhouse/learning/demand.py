"""Forecast the daily number of sales lines per store.

A single store's daily counts are too noisy to extrapolate, so the model pools all stores. The
forecast is the product of the chain's recent daily level, its day-of-week factor and the store's
share. The last two are estimated from the full history with exponentially decaying weights.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.calendar import SALE_DATE
from tillhouse.runtime.scratch import Scratch

LEVEL_WEEKS = 4
HALF_LIFE_WEEKS = 8


def forecast_store_demand(
    lines: DataFrame, store_ids: DataFrame, start: date, days: int, scratch: Scratch
) -> DataFrame:
    """Return forecast and actual line counts per store for `days` days from `start`.

    Only stores in `store_ids` with sales before `start` are included.
    """
    sale_date = F.col(SALE_DATE)
    actual = F.col("actual_lines")
    daily_counts = scratch.save(
        lines.groupBy("store_id", SALE_DATE)
        .agg(F.count("*").alias("actual_lines"))
        .join(store_ids, "store_id", "left_semi")
    )
    weeks_ago = F.floor((F.datediff(F.lit(start), sale_date) - 1) / 7)
    history = daily_counts.filter(sale_date < start).withColumns(
        {
            "weight": actual * F.pow(0.5, weeks_ago / HALF_LIFE_WEEKS),
            "recent": F.when(weeks_ago < LEVEL_WEEKS, actual).otherwise(0),
        }
    )
    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    forecast = (
        F.col("weight") * F.lit(_estimate_weekday_rates(history))[F.weekday(sale_date)]
    )
    return (
        history.groupBy("store_id")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(SALE_DATE, F.explode(horizon))
        .join(daily_counts, ["store_id", SALE_DATE], "left")
        .select(
            "store_id",
            SALE_DATE,
            F.coalesce(actual, F.lit(0)).alias("actual_lines"),
            forecast.alias("forecast_lines"),
        )
    )


def _estimate_weekday_rates(history: DataFrame) -> list[float]:
    """Return the expected line count per unit of store weight, for Monday through Sunday."""
    weekday_totals = (
        history.groupBy(F.weekday(SALE_DATE)).sum("weight", "recent").collect()
    )
    weights = {weekday: weight for weekday, weight, _ in weekday_totals}
    total_weight = sum(weights.values()) or 1.0
    lines_per_week = sum(recent for _, _, recent in weekday_totals) / LEVEL_WEEKS
    weekday_lines = (
        lines_per_week * weights.get(weekday, 0) / total_weight for weekday in range(7)
    )
    return [line_count / total_weight for line_count in weekday_lines]
