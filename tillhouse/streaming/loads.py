"""Streaming queries over complete loads that arrive in chronological order.

Sales IDs must be retained indefinitely for deduplication and late sales are never dropped, so no
watermark could bound a state store. These queries keep their state in warehouse tables instead.
"""

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs import daily, steps
from tillhouse.jobs.totals import add_store_revenue
from tillhouse.model.feeds import PRODUCTS
from tillhouse.model.tables import PRICE_CHANGES, STAGING
from tillhouse.plans.pricing import price_changes
from tillhouse.sources.feeds import list_loads
from tillhouse.sources.landing import read_micro_batch_feeds
from tillhouse.sources.warehouse import Run, Warehouse
from tillhouse.streaming import AVAILABLE_NOW, Trigger
from tillhouse.streaming.sink import write_stream_to_warehouse


def update_warehouse(
    feed_stream: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Run the daily job on a stream of all feeds, applying each micro-batch's loads in date order.

    If a load fails, earlier loads stay committed and a restart resumes from the failed load.
    Prefer `stream_landing_folders` as the source: a row stream caches each micro-batch in full.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        feeds = read_micro_batch_feeds(warehouse.spark, batch_df)
        labels = {load: f"{label}-{load or 'initial'}" for load in list_loads(feeds)}
        pending = takewhile(
            lambda load: not warehouse.has_run(labels[load]), reversed(labels)
        )
        daily.process_backlog(
            warehouse, daily.Backlog(feeds, labels=labels), list(pending)
        )

    return write_stream_to_warehouse(
        feed_stream, warehouse, "batches", process_batch, trigger
    )


def stage_sales(
    sales: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stage sales, dropping duplicate IDs however late they arrive, and quarantine invalid rows."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with warehouse.run(label) as run:
            steps.stage_sales(run, batch_df)

    return write_stream_to_warehouse(sales, warehouse, "sales", process_batch, trigger)


def aggregate_store_revenue(
    sales: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain daily totals per store. A late sale updates the totals for its sale date."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with warehouse.run(label) as run:
            steps.append_new_sales(run, batch_df)
            add_store_revenue(run)

    return write_stream_to_warehouse(
        sales, warehouse, "store_revenue", process_batch, trigger
    )


def track_price_changes(
    products: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stage products, and append an event whenever a list price or tax rate changes."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with warehouse.run(label) as run:
            previous_df = run.read(STAGING[PRODUCTS])
            steps.stage_master(
                run,
                PRODUCTS,
                batch_df,
                partial(_append_price_changes, run, previous_df),
            )

    return write_stream_to_warehouse(
        products, warehouse, "prices", process_batch, trigger
    )


def _append_price_changes(run: Run, before: DataFrame, kept: DataFrame) -> None:
    run.append(PRICE_CHANGES, price_changes(kept, before))
