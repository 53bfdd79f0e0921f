"""Roll back a batch delivered in error, even after later batches have been applied.

A single run restores the tables to the day before the batch and replays the later batches from the
raw tables. The raw tables retain the withdrawn rows as an audit trail of what was delivered.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.jobs import audit, checks, steps
from tillhouse.jobs.totals import recompute_totals
from tillhouse.model.dimensions import DIMENSIONS, Dimension
from tillhouse.model.feeds import LOAD, SALES, BatchDate, load_order
from tillhouse.model.tables import (
    BATCH_EVENTS,
    CLOSED_VERSIONS,
    CURRENT_MEMBERS,
    FACT,
    LAST_BATCH_DATE,
    RAW,
    REJECTS,
    SALES_IDS,
    STAGING,
    SUCCESS,
    WITHDRAWN,
)
from tillhouse.operators.key_filter import prefilter_by_keys
from tillhouse.operators.merge import build_bitmap_blocks
from tillhouse.operators.scd import IS_CURRENT, OPEN_END_DATE, VALID_TO
from tillhouse.plans import dimensions, staging
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.feeds import is_in_loads
from tillhouse.sources.star import read_dimension
from tillhouse.sources.warehouse import SNAPSHOT, Run, Tables, Warehouse


def withdraw_batch(
    spark: SparkSession, warehouse_dir: str, batch_date: date
) -> Warehouse:
    """Rebuild the staging, reject, dimension and fact tables as if the batch had never been loaded.

    Earlier loads keep their facts and keys. The date stays recorded as applied, so catch-up runs
    do not reprocess it. Loads that were only landed in the raw tables stay unapplied.

    Raises ValueError if the batch was never applied or is already withdrawn, or if the other
    batches cannot be replayed because one arrived late or twice, or a raw table was replaced.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    remains = is_in_loads(_get_remaining_loads(warehouse, batch_date))
    is_earlier = ~(F.col(LOAD) >= date_literal(batch_date)).eqNullSafe(True)
    attempt = audit.started(
        audit.read_progress(warehouse).last_batch_id + 1, batch_date
    )
    audit.commit_event(warehouse, attempt)
    with audit.attempted_run(warehouse, attempt) as run:
        master_tasks = (
            partial(_rebuild_master, run, dim, remains, is_earlier)
            for dim in DIMENSIONS
        )
        run_concurrently(
            spark, partial(_rebuild_sales, run, remains, is_earlier), *master_tasks
        )
        steps.append_facts(run)
        run.replace(FACT, run.before.read(FACT).filter(is_earlier))
        checks.verify_batch(run)
        recompute_totals(run)
        audit.record(run, [audit.build_end_event(attempt, WITHDRAWN, {})])
    return warehouse


def _get_remaining_loads(tables: Tables, batch_date: date) -> list[BatchDate]:
    """Validate the withdrawal against the batch log and return the applied loads that remain."""
    error_free_log = audit.read_batch_log(tables).filter(
        F.col("error_message").isNull()
    )
    attempts = error_free_log.orderBy("batch_id").select("status", LOAD).collect()
    withdrawn = [load for status, load in attempts if status == WITHDRAWN]
    applied = [load for status, load in attempts if status == SUCCESS]
    if batch_date not in applied or batch_date in withdrawn:
        raise ValueError(f"The warehouse holds no batch of {batch_date}")
    other_loads = [load for load in applied if load != batch_date]
    if other_loads != sorted(set(other_loads), key=load_order):
        raise ValueError(
            "Batches that came late or twice cannot be replayed as they arrived"
        )
    if _count_loads_since_raw_reload(tables) < len(applied):
        raise ValueError(
            "A raw table has been replaced, so the applied loads cannot be replayed"
        )
    return [load for load in other_loads if load not in withdrawn]


def _count_loads_since_raw_reload(tables: Tables) -> int:
    """Count the loads applied in or after the last run that replaced a raw table."""
    parts = (part for table in RAW.values() for part in tables.parts(table))
    reload_run_id = max(
        (part.run_id for part in parts if part.kind == SNAPSHOT), default=1
    )
    events = tables.read_appended(BATCH_EVENTS, after_run=reload_run_id - 1)
    return events.filter(
        (F.col("status") == SUCCESS) & F.col("error_message").isNull()
    ).count()


def _rebuild_sales(run: Run, remains: Column, is_earlier: Column) -> None:
    staged = run.replace(
        STAGING[SALES], run.before.read(STAGING[SALES]).filter(is_earlier)
    )
    run.replace(SALES_IDS, build_bitmap_blocks(staged, SALES.key))
    run.replace(REJECTS[SALES], run.before.read(REJECTS[SALES]).filter(is_earlier))
    steps.stage_sales(run, run.read(RAW[SALES]).filter(remains & ~is_earlier))


def _rebuild_master(
    run: Run, dimension: Dimension, remains: Column, is_earlier: Column
) -> None:
    feed = dimension.feed
    kept = run.scratch.save(
        staging.kept_rows(run.read(RAW[feed]).filter(remains), feed)
    )
    run.replace(
        STAGING[feed],
        staging.get_latest_master_records(kept, feed).withColumnRenamed(
            LOAD, LAST_BATCH_DATE
        ),
    )
    run.replace(REJECTS[feed], run.before.read(REJECTS[feed]).filter(remains))
    members = read_dimension(run.before, dimension).filter(is_earlier)
    if not dimension.keeps_history:
        latest = run.scratch.save(dimensions.latest_members(kept, dimension))
        merged = dimensions.upsert_members(members, latest, dimension)
        run.replace(CURRENT_MEMBERS[dimension], merged)
        return

    history = run.before.read(CLOSED_VERSIONS[dimension]).filter(is_earlier)
    history = run.scratch.save(_reopen_latest_versions(history, members, dimension))
    is_current = F.col(IS_CURRENT)
    current = members.unionByName(history).filter(is_current)
    replay_rows = kept.filter(~is_earlier)
    affected = prefilter_by_keys(current, replay_rows, dimension.natural_key)
    new_versions = run.scratch.save(
        dimensions.rank_new_versions(replay_rows, dimension, affected)
    )
    merged = dimensions.merge_versions(current, new_versions, dimension)
    run.replace(CURRENT_MEMBERS[dimension], merged.filter(is_current))
    run.replace(
        CLOSED_VERSIONS[dimension], history.unionByName(merged).filter(~is_current)
    )


def _reopen_latest_versions(
    closed: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return `closed`, reopening each row that is the latest in `versions` for its natural key."""
    latest_keys = versions.groupBy(dimension.natural_key).agg(
        F.max(dimension.key).alias("_last")
    )
    is_latest = F.col(dimension.key) == F.col("_last")
    valid_to = F.when(is_latest, F.lit(OPEN_END_DATE)).otherwise(F.col(VALID_TO))
    updates = {IS_CURRENT: is_latest, VALID_TO: valid_to}
    return (
        closed.join(latest_keys, dimension.natural_key)
        .withColumns(updates)
        .drop("_last")
    )
