"""Apply daily batches to a warehouse atomically and in date order, with audit logging."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

from pyspark.sql import functions as F

from tillhouse.jobs import audit, checks, steps
from tillhouse.jobs.audit import Event, LoadProgress, read_progress
from tillhouse.model.dimensions import HISTORY_DIMENSIONS
from tillhouse.model.feeds import LOAD, BatchDate, load_order
from tillhouse.model.tables import CURRENT_MEMBERS, FAILED, RAW, SUCCESS
from tillhouse.plans.batches import late_batch_verdicts
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import Scratch
from tillhouse.sources.feeds import (
    RawFeeds,
    is_in_loads,
    list_loads,
    filter_by_loads,
    count_rows_per_load,
)
from tillhouse.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

# Batches applied per pass. Higher values mean fewer table scans; lower ones lose less work on a crash.
BATCHES_PER_RUN = 31


class LateBatchError(RuntimeError):
    """Raised when a late batch would retroactively change customer or product history."""


@dataclass(frozen=True)
class Backlog:
    """Raw feeds to apply, with the source's tracking metadata.

    Each load's receipt is stored in the audit log. A run that applies or rejects loads takes the
    label of the last one, and `on_settled(run, loads, applied)` may add writes to that run.
    Loads in `without_files` have no valid files and are only logged.
    """

    feeds: RawFeeds
    receipts: Mapping[BatchDate, str] = field(default_factory=dict)
    labels: Mapping[BatchDate, str] = field(default_factory=dict)
    without_files: Collection[BatchDate] = ()
    on_settled: Callable[[Run, Sequence[BatchDate], bool], None] = (
        lambda run, loads, applied: None
    )


def catch_up(
    warehouse: Warehouse, feeds: RawFeeds, batches_per_run: int = BATCHES_PER_RUN
) -> list[BatchDate]:
    """Process the loads in `feeds` that contain new data, and return their batch dates.

    A load is reprocessed when its row count changes. If its date was already applied, the rows
    missing from the raw layer are treated as a redelivery.
    """
    progress = read_progress(warehouse)
    row_counts = count_rows_per_load(feeds)
    receipts = {load: f"{row_count} rows" for load, row_count in row_counts.items()}
    pending = [
        load for load in row_counts if (load, receipts[load]) not in progress.settled
    ]
    if already_applied := [load for load in pending if load in progress.applied]:
        raw_counts = count_rows_per_load(
            filter_by_loads(
                {feed: warehouse.read(RAW[feed]) for feed in feeds}, already_applied
            )
        )
        pending = [load for load in pending if row_counts[load] != raw_counts.get(load)]
    with Scratch(warehouse.spark) as scratch:
        if redelivered := [load for load in pending if load in already_applied]:
            feeds = {
                feed: scratch.save(
                    df.exceptAll(
                        warehouse.read(RAW[feed]).filter(is_in_loads(redelivered))
                    )
                )
                for feed, df in filter_by_loads(feeds, pending).items()
            }
            pending = list_loads(feeds)
        process_backlog(warehouse, Backlog(feeds, receipts), pending, batches_per_run)
    return pending


def process_backlog(
    warehouse: Warehouse,
    backlog: Backlog,
    loads: Sequence[BatchDate],
    batches_per_run: int = BATCHES_PER_RUN,
) -> None:
    """Apply loads oldest first. On failure, stop and leave the failed and later loads pending.

    A late load that would corrupt history is permanently rejected and does not block the others.
    """
    progress = read_progress(warehouse)
    sorted_loads = sorted(loads, key=load_order)
    late_groups = [(load,) for load in sorted_loads if progress.is_late(load)]
    for index, group in enumerate(
        [*late_groups, *batched(sorted_loads[len(late_groups) :], batches_per_run)]
    ):
        try:
            _apply(
                warehouse,
                backlog,
                group,
                read_progress(warehouse) if index else progress,
            )
        except LateBatchError as error:
            log.warning("%s", error)


def apply_batches(
    warehouse: Warehouse, feeds: RawFeeds, loads: Sequence[BatchDate]
) -> None:
    """Apply the given loads, oldest first. A previously seen load is treated as a new delivery.

    Unlike `process_backlog`, this raises LateBatchError when it rejects a load.
    """
    if loads:
        _apply(
            warehouse,
            Backlog(feeds),
            sorted(loads, key=load_order),
            read_progress(warehouse),
        )


def _apply(
    warehouse: Warehouse,
    backlog: Backlog,
    loads: Sequence[BatchDate],
    progress: LoadProgress,
) -> None:
    """Apply a group of loads, producing the same tables and attempts as applying them one by one.

    Only the first load's start event is committed up front. If a single pass over all loads
    succeeds, the other attempts are committed with it. Otherwise the pass is rolled back and the
    loads are applied individually, reusing the first attempt.
    """

    def build_start_event(index: int) -> Event:
        load = loads[index]
        details = {
            "receipt": backlog.receipts.get(load),
            "is_late": progress.is_late(load),
        }
        return audit.started(
            progress.last_batch_id + 1 + index, load, conflicts=0, **details
        )

    first_attempt = build_start_event(0)
    audit.commit_event(warehouse, first_attempt)
    if len(loads) > 1 and not first_attempt["is_late"]:
        attempts = [first_attempt, *map(build_start_event, range(1, len(loads)))]
        try:
            with warehouse.run(backlog.labels.get(loads[-1], "")) as run:
                _update_layers(run, backlog, attempts, progress)
            return
        except Exception:
            log.exception(
                "A pass over %d batches failed; applying them one by one", len(loads)
            )

    _apply_single_load(warehouse, backlog, first_attempt, progress)
    for load in loads[1:]:
        _apply(warehouse, backlog, [load], read_progress(warehouse))


def _apply_single_load(
    warehouse: Warehouse, backlog: Backlog, attempt: Event, progress: LoadProgress
) -> None:
    load = attempt[LOAD]
    with audit.attempted_run(warehouse, attempt, backlog.labels.get(load, "")) as run:
        rejection_event = (
            _check_late_batch(run, backlog, attempt) if attempt["is_late"] else None
        )
        if rejection_event:
            backlog.on_settled(run, [load], False)
            audit.record(run, [rejection_event])
        else:
            _update_layers(run, backlog, [attempt], progress)
    if rejection_event:
        raise LateBatchError(rejection_event["error_message"])


def _update_layers(
    run: Run, backlog: Backlog, attempts: Sequence[Event], progress: LoadProgress
) -> None:
    """Write every layer for the attempts' loads, validate the result, and log success events."""
    loads = [attempt[LOAD] for attempt in attempts]
    if set(loads) - set(backlog.without_files):
        feeds = filter_by_loads(backlog.feeds, loads)
        is_late = attempts[0]["is_late"]
        run_concurrently(
            run.spark,
            partial(
                steps.update_warehouse, run, feeds, progress.latest if is_late else None
            ),
            partial(steps.land_raw, run, feeds),
        )
        checks.verify_batch(run)
    backlog.on_settled(run, loads, True)

    def build_completion_event(attempt: Event) -> Event:
        if attempt[LOAD] in backlog.without_files:
            return audit.build_end_event(attempt, SUCCESS, {}, audit.NO_VALID_FILES)
        return audit.build_success_event(attempt, run.counters)

    end_events = [
        build_completion_event(attempt) | {"batches_in_pass": len(attempts)}
        for attempt in attempts
    ]
    audit.record(run, [*attempts[1:], *end_events])


def _check_late_batch(run: Run, backlog: Backlog, attempt: Event) -> Event | None:
    """Return a `FAILED` event if a late batch would create SCD Type 2 versions, otherwise None."""
    late_feeds = filter_by_loads(backlog.feeds, [attempt[LOAD]])
    current_members = {
        dim: run.read(CURRENT_MEMBERS[dim], wanted=late_feeds[dim.feed])
        for dim in HISTORY_DIMENSIONS
    }
    validation_results = late_batch_verdicts(late_feeds, current_members)
    failure = validation_results.filter(F.col("status") == FAILED).first()
    if failure is None:
        return None
    conflicts = sum(failure[f"{dim.name}_conflicts"] for dim in current_members)
    return audit.build_end_event(
        attempt | {"conflicts": conflicts}, FAILED, {}, failure.error_message
    )
