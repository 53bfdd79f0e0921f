"""Incrementally maintain aggregate tables from the sales staged since the last refresh."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.money import total
from tillhouse.model.feeds import LOAD, SALES
from tillhouse.model.tables import (
    MONTHLY_REFRESHES,
    MONTHLY_TOTALS,
    STAGING,
    STORE_REVENUE_ADDITIONS,
    Table,
)
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.frames import sum_by_key
from tillhouse.operators.merge import upsert
from tillhouse.plans.calendar import SALE_DATE, build_sales_lines
from tillhouse.plans.stores import daily_revenue
from tillhouse.sources.warehouse import Run, Tables

_MONTH = "year_month"


def refresh_monthly_totals(run: Run) -> None:
    """Merge newly staged sales into the monthly totals and log the changes per load and month."""
    lines = _read_unaggregated_lines(run, MONTHLY_TOTALS)
    current_totals = run.read(MONTHLY_TOTALS)
    updates = run.append(
        MONTHLY_REFRESHES, compute_monthly_updates(lines, current_totals)
    )
    latest = keep_first(updates, [_MONTH], [F.desc_nulls_last(LOAD)]).select(
        current_totals.columns
    )
    run.replace(MONTHLY_TOTALS, upsert(current_totals, latest, _MONTH))


def add_store_revenue(run: Run) -> None:
    """Append revenue deltas for only the stores and days that have newly staged sales."""
    lines = _read_unaggregated_lines(run, STORE_REVENUE_ADDITIONS)
    run.append(STORE_REVENUE_ADDITIONS, daily_revenue(lines))


def read_daily_store_revenue(tables: Tables) -> DataFrame:
    """Return the current totals per store and day."""
    return sum_by_key([tables.read(STORE_REVENUE_ADDITIONS)], "store_id", SALE_DATE)


def recompute_totals(run: Run) -> None:
    """Fully recompute the existing aggregate tables after staged sales have been removed."""
    lines = build_sales_lines(run.read(STAGING[SALES]))
    if run.has(MONTHLY_TOTALS):
        by_month = lines.groupBy(year_month(F.col(SALE_DATE)).alias(_MONTH))
        agg_exprs = F.count("*").alias("total_lines"), total("net_amount").alias(
            "total_net"
        )
        run.replace(MONTHLY_TOTALS, by_month.agg(*agg_exprs))
    if run.has(STORE_REVENUE_ADDITIONS):
        run.replace(STORE_REVENUE_ADDITIONS, daily_revenue(lines))


def compute_monthly_updates(
    new_lines: DataFrame, current_totals: DataFrame
) -> DataFrame:
    """Return the deltas, running totals and a restatement flag for each load and month."""
    deltas = new_lines.groupBy(LOAD, year_month(F.col(SALE_DATE)).alias(_MONTH)).agg(
        F.count("*").alias("added_lines"), total("net_amount").alias("added_net")
    )
    window = Window.partitionBy(_MONTH).orderBy(LOAD)
    running_totals = {
        f"total_{name}": F.coalesce(f"total_{name}", F.lit(0))
        + F.sum(f"added_{name}").over(window)
        for name in ("lines", "net")
    }
    return (
        deltas.join(current_totals, _MONTH, "left")
        .withColumns(running_totals)
        .withColumn("restated", F.col("total_lines") > F.col("added_lines"))
    )


def _read_unaggregated_lines(run: Run, totals_table: Table) -> DataFrame:
    """Read the sales lines not yet included in `totals_table`.

    The first refresh reads the full staging table, because a withdrawal replaces earlier appends.
    """
    if not run.has(totals_table):
        return build_sales_lines(run.read(STAGING[SALES]))
    return build_sales_lines(
        run.read_appended(STAGING[SALES], after_run=run.last_run(totals_table))
    )
