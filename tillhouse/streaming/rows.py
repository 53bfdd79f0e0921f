"""Streaming queries over sales rows that may arrive out of order and in arbitrary batches."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.feeds import SALES
from tillhouse.model.tables import SALES_FIELD_DEFECTS
from tillhouse.plans.calendar import build_sales_lines
from tillhouse.plans.extracts import enriched_sales
from tillhouse.plans.facts import Members
from tillhouse.plans.profiling import count_field_defects
from tillhouse.plans.staging import get_valid_rows
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import AVAILABLE_NOW, Trigger
from tillhouse.streaming.sink import write_stream_to_warehouse


def enrich_sales(
    sales: DataFrame,
    dimensions: Members,
    historical_sales: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join valid sales in the calendar range to their dimensions and append to a Parquet table.

    The dimensions are static while the query runs. `historical_sales` is used to detect skewed join
    keys, in case a dimension is too large to broadcast.
    """
    sales_lines = build_sales_lines(get_valid_rows(sales, SALES))
    return (
        enriched_sales(sales_lines, dimensions, skew_like=historical_sales)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start(output_dir)
    )


def monitor_defects(
    sales: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain invalid value counts per load and typed column. The state is one row per load."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with warehouse.run(label) as run:
            run.replace(SALES_FIELD_DEFECTS, batch_df)

    counts = count_field_defects(sales, SALES)
    return write_stream_to_warehouse(
        counts, warehouse, "defects", process_batch, trigger, output_mode="complete"
    )
