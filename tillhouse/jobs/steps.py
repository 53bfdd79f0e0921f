"""ETL steps that load raw rows into the star schema within a single warehouse run.

Each step accepts rows from any number of loads and produces the same result as applying those
loads sequentially. A backlog therefore takes one pass over the stored tables, not one per batch.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.model.dimensions import DIMENSIONS, Dimension
from tillhouse.model.feeds import LOAD, SALES, Feed, BatchDate
from tillhouse.model.tables import (
    CLOSED_VERSIONS,
    CURRENT_MEMBERS,
    DIM_DATE,
    FACT,
    INITIAL_SALES_REJECTS,
    LAST_BATCH_DATE,
    RAW,
    REJECTS,
    SALES_IDS,
    STAGING,
)
from tillhouse.operators.merge import build_bitmap_blocks, known_keys
from tillhouse.operators.scd import IS_CURRENT, close_versions
from tillhouse.plans import dimensions, staging
from tillhouse.plans.calendar import build_calendar, filter_sales_by_calendar
from tillhouse.plans.facts import build_label_codebook, resolve_keys
from tillhouse.plans.validation import is_initial
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.feeds import RawFeeds
from tillhouse.sources.star import read_dimensions
from tillhouse.sources.warehouse import Run


def update_warehouse(
    run: Run, feeds: RawFeeds, latest_applied: date | None = None
) -> None:
    """Stage all four feeds and merge the dimensions, then append the facts.

    For late-arriving loads, `latest_applied` is the latest batch date already in the warehouse.
    """

    def stage_and_merge(dimension: Dimension) -> None:
        feed = dimension.feed
        merge_fn = partial(merge_dimension, run, dimension)
        stage_master(
            run, feed, feeds[feed], merge_fn, is_late=latest_applied is not None
        )

    master_tasks = (partial(stage_and_merge, dimension) for dimension in DIMENSIONS)
    sales_task = partial(stage_sales, run, feeds[SALES])
    run_concurrently(
        run.spark, sales_task, *master_tasks, partial(ensure_calendar, run)
    )
    append_facts(run, latest_applied)


def update_star_only(run: Run, feeds: RawFeeds) -> None:
    """Build the same star schema more cheaply by skipping the reject and master staging tables."""

    def merge(dimension: Dimension) -> None:
        merge_dimension(
            run,
            dimension,
            _get_new_clean_rows(run, dimension.feed, feeds[dimension.feed]),
        )

    master_tasks = (partial(merge, dimension) for dimension in DIMENSIONS)
    sales_task = partial(append_new_sales, run, feeds[SALES])
    run_concurrently(
        run.spark, sales_task, *master_tasks, partial(ensure_calendar, run)
    )
    append_facts(run)


def load_master(run: Run, dimension: Dimension, raw: DataFrame) -> None:
    """Load a single master feed into its raw, reject, staging and dimension tables."""
    feed = dimension.feed
    merge_fn = partial(merge_dimension, run, dimension)
    stage_task = partial(stage_master, run, feed, raw, merge_fn)
    run_concurrently(run.spark, stage_task, partial(land_raw, run, {feed: raw}))


def land_raw(run: Run, feeds: RawFeeds) -> None:
    """Append rows to the raw tables unmodified, partitioned by batch date."""
    run_concurrently(
        run.spark,
        *(partial(run.append, RAW[feed], rows) for feed, rows in feeds.items()),
    )


def stage_feed(run: Run, feed: Feed, raw: DataFrame) -> None:
    """Stage a feed's accepted rows and quarantine invalid ones. Bad rows never fail this step."""
    if feed is SALES:
        stage_sales(run, raw)
    else:
        stage_master(run, feed, raw)


def stage_sales(run: Run, raw: DataFrame) -> None:
    """Append sales with new IDs in a single write and quarantine invalid rows."""
    table = STAGING[SALES]
    screened = staging.screen(raw, SALES, run.scratch, _find_resent_ids(run, raw))
    rows = staging.cast_and_preserve_raw(screened, SALES, "set_aside")
    excluded = run.append_except(table, rows, "set_aside")
    run_concurrently(
        run.spark,
        partial(quarantine, run, SALES, excluded),
        lambda: run.report(
            "sales_rows_appended", _count_rows_per_load(run.appended(table))
        ),
    )


def stage_master(
    run: Run,
    feed: Feed,
    raw: DataFrame,
    *consumers: Callable[[DataFrame], object],
    is_late: bool = False,
) -> None:
    """Upsert a master feed's accepted rows, pass them to each consumer and quarantine the rejects.

    A late-arriving row counts as accepted, but is skipped if a newer load contained the same key.
    """
    screened = run.scratch.save(staging.screen(raw, feed, run.scratch))
    fresh = kept = staging.staged_rows(screened, feed)
    if is_late:
        fresh = staging.filter_superseded_rows(
            kept, run.read(STAGING[feed], wanted=kept), feed
        )
    run_concurrently(
        run.spark,
        *(partial(consumer, fresh) for consumer in consumers),
        partial(_upsert_staged, run, feed, kept, fresh),
        partial(quarantine, run, feed, screened),
    )


def quarantine(run: Run, feed: Feed, screened: DataFrame) -> None:
    """Append the rejected rows in `screened` to the feed's reject table."""
    rows_by_table = {REJECTS[feed]: screened}
    if feed is SALES:
        rows_by_table = {
            INITIAL_SALES_REJECTS: screened.filter(is_initial()),
            REJECTS[SALES]: screened.filter(~is_initial()),
        }
    loaded_at = F.lit(run.started_at.isoformat())
    for table, rows in rows_by_table.items():
        run.append(
            table,
            staging.get_rejected_rows(rows, table).withColumn("loaded_at", loaded_at),
        )


def append_new_sales(run: Run, raw: DataFrame) -> None:
    """Stage accepted sales with new IDs, discarding the rejects."""
    run.append(
        STAGING[SALES], _get_new_clean_rows(run, SALES, raw, _find_resent_ids(run, raw))
    )


def merge_dimension(run: Run, dimension: Dimension, kept: DataFrame) -> None:
    """Merge accepted master rows into a dimension, seeding a new one with its unknown member."""
    if dimension.keeps_history:
        _merge_versions(run, dimension, kept)
    else:
        latest = run.scratch.save(dimensions.latest_members(kept, dimension))
        merged = dimensions.upsert_members(
            _read_current_members(run, dimension), latest, dimension
        )
        run.replace(CURRENT_MEMBERS[dimension], merged)


def ensure_calendar(run: Run) -> None:
    """Create the default date dimension if it does not exist."""
    if not run.has(DIM_DATE):
        run.replace(DIM_DATE, build_calendar(run.spark))


def append_facts(run: Run, latest_applied: date | None = None) -> None:
    """Resolve surrogate keys and append the sales staged since the last fact write. Idempotent.

    Dimensions are looked up as of each sale's load. Late-arriving batches use `latest_applied`
    instead, because the dimensions have already advanced to that date.
    """
    staged = run.read_appended(STAGING[SALES], after_run=run.last_run(FACT))
    as_of = (
        F.greatest(LOAD, date_literal(latest_applied))
        if latest_applied
        else F.col(LOAD)
    )
    members = read_dimensions(run)
    codebook = build_label_codebook(staged, members)
    lines = codebook.encode(filter_sales_by_calendar(staged, run.read(DIM_DATE)))
    facts = codebook.decode(
        resolve_keys(lines, members, known_by=as_of, skew_like=staged)
    )
    run.report("fact_rows_appended", _count_rows_per_load(run.append(FACT, facts)))


def _get_new_clean_rows(
    run: Run, feed: Feed, raw: DataFrame, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Return accepted rows not in `existing_keys`. Only duplicate candidates are shuffled."""
    candidates, unique_rows = staging.split_duplicate_candidates(
        raw, feed, run.scratch, existing_keys
    )
    kept = staging.kept_rows(candidates, feed)
    if existing_keys is not None:
        kept = kept.join(existing_keys, feed.key, "left_anti")
    return (
        kept
        if unique_rows is None
        else staging.get_valid_rows(unique_rows, feed).unionByName(kept)
    )


def _read_current_members(run: Run, dimension: Dimension) -> DataFrame:
    table = CURRENT_MEMBERS[dimension]
    return (
        run.read(table)
        if run.has(table)
        else dimensions.build_unknown_member(run.spark, dimension)
    )


def _merge_versions(run: Run, dimension: Dimension, kept: DataFrame) -> None:
    """Apply an SCD Type 2 merge, writing the current and history tables only if they change."""
    is_new = not run.has(CURRENT_MEMBERS[dimension])
    current = _read_current_members(run, dimension)
    affected = current if is_new else run.read(CURRENT_MEMBERS[dimension], wanted=kept)
    previous = None if is_new else affected
    new_versions = run.scratch.save(
        dimensions.rank_new_versions(kept, dimension, previous)
    )
    counts = (
        new_versions.groupBy(LOAD)
        .agg(F.count_if(dimensions.REPLACES), F.count("*"))
        .collect()
    )
    closed_counts = {load: num_closed for load, num_closed, _ in counts}
    inserted_counts = {load: num_inserted for load, _, num_inserted in counts}

    keyed = dimensions.assign_version_keys(
        current, new_versions, dimension, loads=len(inserted_counts)
    )
    is_current, writes = F.col(IS_CURRENT), []
    if inserted_counts or is_new:
        added = current.unionByName(keyed) if is_new else keyed
        writes.append(
            partial(run.upsert, CURRENT_MEMBERS[dimension], added.filter(is_current))
        )
    if any(closed_counts.values()):
        merged = close_versions(
            affected, new_versions, dimension.natural_key
        ).unionByName(keyed)
        writes.append(
            partial(run.append, CLOSED_VERSIONS[dimension], merged.filter(~is_current))
        )
    run_concurrently(run.spark, *writes)
    run.report(f"dim_{dimension.name}_closed", closed_counts)
    run.report(f"dim_{dimension.name}_inserted", inserted_counts)


def _find_resent_ids(run: Run, raw_sales: DataFrame) -> DataFrame | None:
    """Return incoming IDs already staged, materialized so Spark can decide whether to broadcast.

    IDs staged since the last lookup are added to the bitmap first. Older sales are not rescanned.
    """
    if not run.has(STAGING[SALES]):
        return None
    unindexed = run.read_appended(STAGING[SALES], after_run=run.last_run(SALES_IDS) - 1)
    run.append(SALES_IDS, build_bitmap_blocks(unindexed, SALES.key))
    incoming_ids = raw_sales.select(staging.typed_key(SALES).alias(SALES.key))
    return run.scratch.save(
        known_keys(incoming_ids, run.read(SALES_IDS), SALES.key, run.scratch)
    )


def _upsert_staged(run: Run, feed: Feed, kept: DataFrame, fresh: DataFrame) -> None:
    counts = _count_rows_per_load(kept)
    if counts:
        latest = staging.get_latest_master_records(
            fresh, feed, counts
        ).withColumnRenamed(LOAD, LAST_BATCH_DATE)
        run.upsert(STAGING[feed], latest)
    run.report(f"{feed.entity}_rows_upserted", counts)


def _count_rows_per_load(rows: DataFrame) -> Mapping[BatchDate, int]:
    return dict(rows.groupBy(LOAD).count().collect())
