"""Entry points that stream the sales table from a folder of raw feeds and return the output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.dimensions import DIMENSIONS
from tillhouse.model.feeds import SALES
from tillhouse.model.tables import SALES_FIELD_DEFECTS
from tillhouse.plans.history import FeedHistory
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.feeds import stream_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.rows import enrich_sales, monitor_defects


def stream_sales_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid sales row with its customer, product and store as of the sale date."""
    history = FeedHistory(spark, data_dir)
    scratch = Scratch(spark)
    dim_dfs = run_concurrently(
        spark, *(partial(scratch.save, history.members(dim)) for dim in DIMENSIONS)
    )
    members = dict(zip(DIMENSIONS, dim_dfs, strict=True))
    output_dir = scratch.path("enriched_sales")
    sales_stream = stream_feed(spark, data_dir, SALES)
    enrich_sales(
        sales_stream, members, history.raw(SALES), output_dir
    ).awaitTermination()
    return spark.read.parquet(output_dir)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank, malformed and unparseable values per typed sales column and load."""
    warehouse = Warehouse.temporary(spark)
    monitor_defects(stream_feed(spark, data_dir, SALES), warehouse).awaitTermination()
    return warehouse.read(SALES_FIELD_DEFECTS)
