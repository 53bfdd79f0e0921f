"""Warehouse corrections: repeat and late-arriving deliveries, batch rollback and PII erasure."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sum_or_zero
from tillhouse.jobs import checks, daily, steps
from tillhouse.jobs.arrivals import process_arrivals
from tillhouse.jobs.audit import read_batch_log, read_progress
from tillhouse.jobs.erasure import count_contacts_by_layer, erase_opted_out
from tillhouse.jobs.withdrawal import withdraw_batch
from tillhouse.model.dimensions import CUSTOMER, DIMENSIONS
from tillhouse.model.feeds import CUSTOMERS, LOAD
from tillhouse.model.tables import BATCH_COUNTERS, CURRENT_MEMBERS, FACT
from tillhouse.operators.frames import union_all
from tillhouse.operators.scd import IS_CURRENT, VALID_FROM, VALID_TO
from tillhouse.plans.batches import diff_facts
from tillhouse.plans.facts import VERSION_COLUMNS, VERSION_NAMES, join_dimensions
from tillhouse.sources.arrivals import DELIVERY_ID, Arrival, read_arrivals
from tillhouse.sources.feeds import (
    filter_daily_batches,
    list_loads,
    read_feed,
    read_feeds,
)
from tillhouse.sources.star import read_dimension, read_dimensions
from tillhouse.sources.warehouse import Tables, Warehouse


def out_of_order_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply extra deliveries in arrival order; return their audit rows with running fact totals."""
    warehouse = _build_full_warehouse(spark, data_dir)
    agg_exprs = F.count("*").alias("rows"), sum_or_zero("net_amount").alias("net")
    baseline = warehouse.read(FACT).agg(F.struct(*agg_exprs)).scalar()
    delivery_totals = (
        _apply_arrivals_and_get_facts(warehouse, read_arrivals(spark, data_dir))
        .groupBy(DELIVERY_ID)
        .agg(*agg_exprs)
    )
    running_totals = {
        name: baseline[name]
        + F.coalesce(F.sum(name).over(Window.orderBy("batch_id")), F.lit(0))
        for name in ("rows", "net")
    }
    return (
        read_batch_log(warehouse)
        .withColumn(DELIVERY_ID, Arrival.id_in(F.col("receipt")))
        .filter(F.col(DELIVERY_ID).isNotNull())
        .join(delivery_totals, DELIVERY_ID, "left")
        .select(
            *(DELIVERY_ID, LOAD, "is_late", "conflicts", "status", *BATCH_COUNTERS),
            running_totals["rows"].alias("fact_rows"),
            running_totals["net"].cast(TOTAL_TYPE).alias("fact_net"),
        )
    )


def late_sales_only_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late deliveries with no master data; return their facts and dimension versions."""
    warehouse = _build_full_warehouse(spark, data_dir)
    progress = read_progress(warehouse)
    late_sales_arrivals = (
        arrival
        for arrival in read_arrivals(spark, data_dir)
        if progress.is_late(arrival.batch_date) and not arrival.has_masters
    )
    facts = _apply_arrivals_and_get_facts(warehouse, late_sales_arrivals)
    return join_dimensions(facts, read_dimensions(warehouse), VERSION_COLUMNS).select(
        *(
            "sales_id",
            DELIVERY_ID,
            LOAD,
            "date_key",
            *(dimension.key for dimension in DIMENSIONS),
        ),
        *(*VERSION_NAMES, "quantity", "net_amount", "payment_mode", "order_status"),
    )


def same_day_second_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the in-order deliveries and return all customer versions with their fact counts.

    A version superseded on its start date is retained with an empty validity interval: existing
    facts still reference it, but new facts do not. Surrogate keys increase monotonically, so a
    version's key identifies the delivery that created it.
    """
    warehouse = _build_full_warehouse(spark, data_dir)
    surrogate_key = F.col(CUSTOMER.key)
    in_order_arrivals = _skip_out_of_order_arrivals(
        read_arrivals(spark, data_dir), read_progress(warehouse).latest
    )
    source_delivery_id = F.lit(None).cast("bigint")
    max_key = _get_max_customer_key(warehouse)
    for arrival in process_arrivals(warehouse, in_order_arrivals):
        source_delivery_id = F.when(
            surrogate_key > max_key, arrival.delivery_id
        ).otherwise(source_delivery_id)
        max_key = _get_max_customer_key(warehouse)
    checks.verify_dimension(warehouse, CUSTOMER)

    version_window = Window.partitionBy(CUSTOMER.natural_key).orderBy(surrogate_key)
    return (
        read_dimension(warehouse, CUSTOMER)
        .join(warehouse.read(FACT).groupBy(surrogate_key).count(), CUSTOMER.key, "left")
        .select(
            surrogate_key,
            CUSTOMER.natural_key,
            F.row_number().over(version_window).alias("version_no"),
            source_delivery_id.alias(DELIVERY_ID),
            *(*CUSTOMER.attributes, VALID_FROM, VALID_TO, IS_CURRENT),
            (F.col(VALID_TO) < F.col(VALID_FROM)).alias("is_empty"),
            F.coalesce("count", F.lit(0)).alias("num_facts"),
        )
    )


def batch_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the earliest daily batch and return the facts that are removed, added or changed.

    A rollback preserves the facts and keys of the initial load, so only daily facts can differ.
    """

    def read_daily_facts(tables: Tables) -> DataFrame:
        facts = tables.read(FACT).filter(F.col(LOAD).isNotNull())
        return join_dimensions(facts, read_dimensions(tables), VERSION_COLUMNS)

    old_warehouse = new_warehouse = _build_full_warehouse(spark, data_dir)
    if batch_dates := read_progress(old_warehouse).applied - {None}:
        new_warehouse = withdraw_batch(spark, old_warehouse.root, min(batch_dates))
    return diff_facts(read_daily_facts(old_warehouse), read_daily_facts(new_warehouse))


def opt_out_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customers, erase opted-out emails and phones, and count the remaining contacts.

    Returns one row per layer: raw, staging, rejects and dimension. The warehouse is temporary, so
    the files containing the original values are deleted as well.
    """
    warehouse = Warehouse.temporary(spark)
    with warehouse.run() as run:
        steps.load_master(run, CUSTOMER, read_feed(spark, data_dir, CUSTOMERS))
    if undeleted_paths := erase_opted_out(warehouse):
        raise OSError(f"Could not remove {undeleted_paths}")
    return count_contacts_by_layer(warehouse)


def _build_full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    feeds = read_feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    daily.apply_batches(
        warehouse, feeds, [None, *list_loads(filter_daily_batches(feeds))]
    )
    return warehouse


def _apply_arrivals_and_get_facts(
    warehouse: Warehouse, arrivals: Iterable[Arrival]
) -> DataFrame:
    """Apply the deliveries and return the appended facts, tagged with their delivery ID."""

    def read_appended_facts(after_run: int, delivery_id: int | None) -> DataFrame:
        facts = warehouse.read_appended(FACT, after_run=after_run)
        return facts.withColumn(DELIVERY_ID, F.lit(delivery_id).cast("bigint"))

    last_run = warehouse.last_run(FACT)
    appended_facts = [read_appended_facts(last_run, None)]
    for arrival in process_arrivals(warehouse, arrivals):
        appended_facts.append(read_appended_facts(last_run, arrival.delivery_id))
        last_run = warehouse.last_run(FACT)
    return union_all(appended_facts)


def _skip_out_of_order_arrivals(
    arrivals: Iterable[Arrival], high_watermark: date | None
) -> Iterable[Arrival]:
    for arrival in arrivals:
        if high_watermark is None or arrival.batch_date >= high_watermark:
            high_watermark = arrival.batch_date
            yield arrival


def _get_max_customer_key(tables: Tables) -> int:
    return tables.read(CURRENT_MEMBERS[CUSTOMER]).agg(F.max(CUSTOMER.key)).first()[0]
