"""Register a warehouse's marts and tables as Spark SQL temporary views."""

from pyspark.sql import DataFrame

from tillhouse.jobs.audit import read_batch_log
from tillhouse.jobs.totals import read_daily_store_revenue
from tillhouse.model.dimensions import CUSTOMER, PRODUCT, STORE
from tillhouse.model.tables import ALL_TABLES, DIM_DATE, FACT
from tillhouse.plans import marts
from tillhouse.sources.star import read_dimensions
from tillhouse.sources.warehouse import Tables


def publish_views(tables: Tables, attempts: DataFrame | None = None) -> list[str]:
    """Register the six marts and the batch status as temporary views, and return their names.

    The views are not materialized. They refresh after each run that this process commits, and never
    expose data from an in-progress or failed run. To see another process's commits, reopen the
    warehouse and publish again. The status view shows `attempts`, which defaults to the audit log.
    """
    spark = tables.spark
    tables.follow(
        (spark, "marts"),
        lambda snapshot: _register_views(
            _build_marts(snapshot.through(spark), attempts)
        ),
    )
    return _register_views(_build_marts(tables, attempts))


def publish_tables(tables: Tables) -> list[str]:
    """Register a snapshot of each table and full dimension as a view, e.g. `dw_dim_customer`."""
    views = {table.name.replace("/", "_"): tables.read(table) for table in ALL_TABLES}
    views |= {f"dw_dim_{dim.name}": df for dim, df in read_dimensions(tables).items()}
    return _register_views(
        views | {"marts_daily_store_revenue": read_daily_store_revenue(tables)}
    )


def _build_marts(tables: Tables, attempts: DataFrame | None) -> dict[str, DataFrame]:
    facts = tables.read(FACT)
    dimensions = read_dimensions(tables)
    attempts = read_batch_log(tables) if attempts is None else attempts
    return {
        "vw_monthly_sales_summary": marts.monthly_sales_summary(
            facts, tables.read(DIM_DATE)
        ),
        "vw_store_performance": marts.store_performance(facts, dimensions[STORE]),
        "vw_product_performance": marts.product_performance(facts, dimensions[PRODUCT]),
        "vw_customer_summary": marts.customer_summary(facts, dimensions[CUSTOMER]),
        "vw_returns_analysis": marts.returns_analysis(facts, dimensions[PRODUCT]),
        "vw_channel_payment_mix": marts.channel_payment_mix(facts),
        "vw_etl_batch_status": marts.batch_status(attempts),
    }


def _register_views(views: dict[str, DataFrame]) -> list[str]:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
