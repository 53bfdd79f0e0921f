"""Train and apply the ML models on a directory of raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import demand, recommendations, return_risk, segments
from tillhouse.model.feeds import CUSTOMERS, PRODUCTS, SALES, STORES
from tillhouse.plans.calendar import build_sales_lines
from tillhouse.plans.history import FeedHistory
from tillhouse.plans.staging import kept_rows
from tillhouse.plans.validation import is_initial
from tillhouse.queries import RUN_DATE
from tillhouse.runtime.scratch import Scratch

FORECAST_START = RUN_DATE.replace(day=1)


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the initial extract and score the return risk of each settled daily sale."""
    return return_risk.score_daily_lines(
        FeedHistory(spark, data_dir).lines(), Scratch(spark)
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    history = FeedHistory(spark, data_dir)
    rfm_features = segments.compute_customer_rfm(
        history.lines(), history.known_keys(CUSTOMERS), as_of
    )
    return segments.segment_customers(rfm_features, Scratch(spark))


def store_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily line counts per store, training on sales before `start`."""
    history = FeedHistory(spark, data_dir)
    sales_lines = history.lines()
    store_ids = history.known_keys(STORES)
    return demand.forecast_store_demand(
        sales_lines, store_ids, start, days, Scratch(spark)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on sales in the initial extract."""
    history = FeedHistory(spark, data_dir)
    sales_lines = build_sales_lines(
        kept_rows(history.raw(SALES).filter(is_initial()), SALES)
    )
    customer_ids = history.known_keys(CUSTOMERS)
    products = history.latest(PRODUCTS)
    return recommendations.recommend(
        sales_lines, customer_ids, products, Scratch(spark)
    )
