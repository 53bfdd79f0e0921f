"""Audit log with one row per batch attempt, including failed attempts."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import LOAD, BatchDate
from tillhouse.model.tables import (
    BATCH_COUNTERS,
    BATCH_EVENTS,
    FAILED,
    RUNNING,
    SUCCESS,
)
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.frames import create_local_df
from tillhouse.sources.warehouse import Run, Tables, Warehouse, utc_now

NO_VALID_FILES = "No valid files found"

Event = dict[str, Any]
Counters = Mapping[str, Mapping[BatchDate, int]]


@dataclass(frozen=True)
class LoadProgress:
    """The load state of a warehouse.

    `applied` holds the dates of the batches whose rows are in the warehouse. A delivery with a
    receipt is `settled`, and no longer pending, once it has been applied or rejected.
    """

    applied: frozenset[BatchDate] = frozenset()
    last_batch_id: int = 0
    settled: frozenset[tuple[BatchDate, str]] = frozenset()

    @property
    def latest(self) -> date | None:
        """The date of the latest applied daily batch."""
        return max(self.applied - {None}, default=None)

    def is_late(self, batch_date: BatchDate) -> bool:
        """Return whether applying the batch now would be out of order."""
        if batch_date is None:
            return bool(self.applied)
        return self.latest is not None and batch_date < self.latest


def read_batch_log(tables: Tables) -> DataFrame:
    """Return the latest event for each attempt. Unfinished attempts remain `RUNNING`."""
    return keep_first(
        tables.read(BATCH_EVENTS), ["batch_id"], [F.desc_nulls_last("finished_at")]
    )


def read_progress(tables: Tables) -> LoadProgress:
    """Derive load progress from the audit log, collecting one row per batch date."""
    if not tables.has(BATCH_EVENTS):
        return LoadProgress()
    succeeded = F.col("status") == SUCCESS
    settled_receipt = F.when(succeeded | (F.col("conflicts") > 0), F.col("receipt"))
    load_summaries = (
        tables.read(BATCH_EVENTS)
        .groupBy(LOAD)
        .agg(
            F.bool_or(succeeded & F.col("error_message").isNull()).alias("applied"),
            F.max("batch_id").alias("batch_id"),
            F.collect_set(settled_receipt).alias("receipts"),
        )
        .collect()
    )
    return LoadProgress(
        frozenset(row[LOAD] for row in load_summaries if row.applied),
        max((row.batch_id for row in load_summaries), default=0),
        frozenset(
            (row[LOAD], receipt) for row in load_summaries for receipt in row.receipts
        ),
    )


def started(batch_id: int, batch_date: BatchDate, **details: Any) -> Event:
    """Build an attempt's start event with the current timestamp."""
    return {
        "batch_id": batch_id,
        LOAD: batch_date,
        "started_at": utc_now(),
        "status": RUNNING,
        **details,
    }


def build_end_event(
    attempt: Event, status: str, counters: Counters, message: str | None = None
) -> Event:
    """Build an attempt's end event with the counters for its batch date."""
    counts = {
        name: per_load.get(attempt[LOAD], 0) for name, per_load in counters.items()
    }
    return (
        attempt
        | counts
        | {"status": status, "finished_at": utc_now(), "error_message": message}
    )


def build_success_event(attempt: Event, counters: Counters) -> Event:
    """Build the end event for a successful attempt. Counters of no-op steps default to 0."""
    return build_end_event(
        attempt, SUCCESS, {name: counters.get(name, {}) for name in BATCH_COUNTERS}
    )


def record(run: Run, events: Sequence[Event]) -> None:
    """Append audit events that commit atomically with the run's data."""
    run.append(BATCH_EVENTS, create_local_df(run.spark, events, BATCH_EVENTS.schema))


def commit_event(warehouse: Warehouse, event: Event) -> None:
    """Commit an event immediately so that it survives any later failure."""
    with warehouse.run() as audit_run:
        record(audit_run, [event])


@contextmanager
def attempted_run(
    warehouse: Warehouse, attempt: Event, label: str = ""
) -> Iterator[Run]:
    """Open a run for an already logged attempt, and mark the attempt `FAILED` if the run raises."""
    counters: Counters = {}
    try:
        with warehouse.run(label) as run:
            counters = run.counters
            yield run
    except Exception as error:
        commit_event(warehouse, build_end_event(attempt, FAILED, counters, str(error)))
        raise
