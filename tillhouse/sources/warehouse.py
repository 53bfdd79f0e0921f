"""A warehouse of plain Parquet tables with atomic multi-table commits.

    <root>/<layer>/<table>/part=00000007-snapshot/   full snapshot as of run 7
    <root>/<layer>/<table>/part=00000009-append/     rows appended by run 9
    <root>/<layer>/<table>/part=00000009-upsert/     or, for a keyed table, rows upserted by run 9
    <root>/_runs/00000009.started
    <root>/_runs/00000009.done                       commit marker, created last

A run writes only new folders, and readers skip the folders of uncommitted runs. A failed run
therefore needs no rollback, and no query plan reads a path that is being overwritten. The warehouse
supports one writer at a time and any number of readers.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.feeds import BatchDate, load_order
from tillhouse.model.tables import Table
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.key_filter import prefilter_by_keys
from tillhouse.operators.merge import upsert
from tillhouse.runtime.files import (
    create_folder,
    create_marker,
    list_names,
    resolve_hadoop_path,
)
from tillhouse.runtime.scratch import Scratch
from tillhouse.runtime.session import setting
from tillhouse.runtime.sizes import estimate_size_bytes

log = logging.getLogger(__name__)

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"

# Upserts are merged on read, which costs a join. Rewrite the table instead if it is small enough
# for a single task, or once its upserts reach this fraction of its size.
SMALL_TABLE_BYTES = 8 * 1024 * 1024
MAX_UPSERT_SHARE = 0.2

# Concurrent file writers let a task write up to this many partitions without sorting first.
OPEN_FILES_PER_TASK = 16

# Low-cardinality columns fit a small dictionary page. IDs and amounts overflow it early and fall
# back to plain encoding, which avoids expensive dictionary lookups.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.dictionary.page.size": str(64 * 1024),
}

_KEPT = "kept"
_KEPT_ROWS = f"{_KEPT}=true"
_OTHER_ROWS = f"{_KEPT}=false"

# Maps each topic to a warehouse root and the listener to call after each commit there.
_listeners: dict[object, tuple[str, Callable[["Tables"], None]]] = {}


class ConcurrentRunError(RuntimeError):
    """Raised when another writer commits after the current run has read the warehouse."""


class TableWrite(NamedTuple):
    """A table part: the output of one run for one table."""

    run_id: int
    kind: str

    @classmethod
    def of_folder(cls, name: str) -> Self:
        """Parse a part from its folder name."""
        run_id, kind = name.removeprefix("part=").split("-")
        return cls(int(run_id), kind)

    @property
    def folder(self) -> str:
        """The part's folder name within the table folder."""
        return f"part={self.run_id:08d}-{self.kind}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime for audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


class Tables:
    """A view of the tables pinned to a fixed set of runs, so that all reads are consistent."""

    def __init__(self, spark: SparkSession, root: str, run_ids: Set[int]) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._run_ids = run_ids

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return bool(self.parts(table))

    def read(self, table: Table, wanted: DataFrame | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        If `wanted` is given, prefilter the scan by its keys. Some non-matching rows may remain.
        """
        base_parts, upsert_parts = self._parts_by_role(table)
        df = self._read_parts(table, base_parts)
        if wanted is not None:
            df = prefilter_by_keys(df, wanted, table.key)
        if not upsert_parts:
            return df
        latest_df = keep_first(
            self._read_parts(table, upsert_parts, "part"), [table.key], [F.desc("part")]
        )
        return upsert(df, latest_df.drop("part"), table.key).selectExpr(*table.columns)

    def read_appended(self, table: Table, after_run: int) -> DataFrame:
        """Read the rows appended after run `after_run`, without scanning older parts."""
        new_parts = [part for part in self._all_parts(table) if part.run_id > after_run]
        return self._read_parts(
            table, [part for part in new_parts if part.kind == APPEND]
        )

    def parts(self, table: Table) -> list[TableWrite]:
        """Return the table's active parts: its latest snapshot and all subsequent writes."""
        parts = self._all_parts(table)
        snapshot_run_id = max(
            (part.run_id for part in parts if part.kind == SNAPSHOT), default=0
        )
        return [part for part in parts if part.run_id >= snapshot_run_id]

    def last_run(self, table: Table) -> int:
        """Return the ID of the last run that wrote to the table, or 0 if there is none."""
        return max((part.run_id for part in self.parts(table)), default=0)

    def unused_folders(self, table: Table) -> list[str]:
        """List folders of superseded parts and failed runs, for a retention policy to expire."""
        active_parts = set(self.parts(table))
        latest_run_id = max(self._run_ids, default=0)
        unused_parts = (
            part for part in self._listed(table) if part not in active_parts
        )
        return [
            self._path(table, part)
            for part in unused_parts
            if part.run_id < latest_run_id
        ]

    def through(self, spark: SparkSession) -> "Tables":
        """Return a view pinned to the same runs that reads with the given Spark session."""
        return Tables(spark, self.root, self._run_ids)

    def follow(self, topic: object, listener: Callable[["Tables"], None]) -> None:
        """Call `listener` after each commit this process makes to this root, from any instance.

        Replaces the topic's previous listener, even if it was registered for a different root.
        """
        _listeners[topic] = self.root, listener

    def _parts_by_role(self, table: Table) -> tuple[list[TableWrite], list[TableWrite]]:
        parts = self.parts(table)
        upsert_parts = [part for part in parts if part.kind == UPSERT]
        return [part for part in parts if part.kind != UPSERT], upsert_parts

    def _listed(self, table: Table) -> list[TableWrite]:
        names = list_names(self.spark, self._folder(table))
        return sorted(
            TableWrite.of_folder(name) for name in names if name.startswith("part=")
        )

    def _all_parts(self, table: Table) -> list[TableWrite]:
        return [part for part in self._listed(table) if part.run_id in self._run_ids]

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _path(self, table: Table, part: TableWrite) -> str:
        return f"{self._folder(table)}/{part.folder}"

    def _rows_path(self, table: Table, part: TableWrite) -> str:
        path = self._path(table, part)
        return f"{path}/{_KEPT_ROWS}" if table.sets_aside else path

    def _read_parts(
        self, table: Table, parts: Sequence[TableWrite], *extra_cols: str
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self._folder(table)
        )
        df = reader.parquet(*(self._rows_path(table, part) for part in parts))
        return df.selectExpr(*table.columns, *extra_cols)


class Run(Tables):
    """An atomic transaction that reads its own writes; `before` is the view prior to the run."""

    def __init__(self, before: Tables, run_id: int, scratch: Scratch) -> None:
        super().__init__(before.spark, before.root, before._run_ids | {run_id})
        self.before = before.through(before.spark)
        self.run_id = run_id
        self.scratch = scratch
        self.started_at = utc_now()
        self.counters: dict[str, Mapping[BatchDate, int]] = {}

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        return self._write(table, df, APPEND, "append")

    def append_except(self, table: Table, df: DataFrame, reject_col: str) -> DataFrame:
        """Append rows where the `reject_col` struct is null; return its fields for the other rows.

        A single partitioned write stores both groups, so `df` is neither recomputed nor cached.
        `df` must match the table's column types. The table must have `sets_aside` enabled and
        receive no other append in this run.
        """
        path = self._path(table, TableWrite(self.run_id, APPEND))
        writer = df.withColumn(_KEPT, F.col(reject_col).isNull()).write.options(
            **_COMPRESSION_OPTIONS
        )
        writer.partitionBy(_KEPT).parquet(path)
        for folder in (_KEPT_ROWS, _OTHER_ROWS):
            create_folder(self.spark, f"{path}/{folder}")
        rejected_df = self.spark.read.schema(df.select(reject_col).schema).parquet(
            f"{path}/{_OTHER_ROWS}"
        )
        return rejected_df.select(f"{reject_col}.*")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, at most once per run, and return the rows as stored."""
        return self._write(table, df, SNAPSHOT, "errorifexists")

    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Upsert full rows with unique keys. This must be the table's only write in this run."""
        base_bytes, upsert_bytes = (
            estimate_size_bytes(self._read_parts(table, parts)) if parts else 0
            for parts in self._parts_by_role(table)
        )
        if (
            base_bytes <= SMALL_TABLE_BYTES
            or upsert_bytes >= MAX_UPSERT_SHARE * base_bytes
        ):
            self.replace(table, upsert(self.read(table), changes, table.key))
        else:
            self._write(table, changes, UPSERT, "errorifexists")

    def appended(self, table: Table) -> DataFrame:
        """Return the rows this run has appended to a table."""
        return self.read_appended(table, after_run=self.run_id - 1)

    def report(self, counter: str, counts_by_load: Mapping[BatchDate, int]) -> None:
        """Record and log a step's row count for each load."""
        self.counters[counter] = counts_by_load
        for load in sorted(counts_by_load, key=load_order):
            log.info(
                "%s: %s = %d", load or "initial load", counter, counts_by_load[load]
            )

    def _write(self, table: Table, df: DataFrame, kind: str, mode: str) -> DataFrame:
        part = TableWrite(self.run_id, kind)
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
        )
        if table.sort_by:
            # Partition columns need no sorting, and a low-cardinality leading sort key is slow.
            df = df.sortWithinPartitions(*table.sort_by)
        writer = df.write.mode(mode).options(**_COMPRESSION_OPTIONS)
        writer.partitionBy(*table.partition_by).parquet(self._rows_path(table, part))
        return self._read_parts(table, [part])


class Warehouse(Tables):
    """A warehouse as of the time it was opened, or of the latest run on this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, frozenset())
        self._run_ids = frozenset(self._done_runs())

    @staticmethod
    def temporary(spark: SparkSession) -> "TemporaryWarehouse":
        """Create an empty warehouse in the shared folder for the lifetime of the application."""
        return TemporaryWarehouse(spark)

    def give_up_unused(self, table: Table) -> list[str]:
        """Return all of the table's unused folders, leaving deletion to their owner."""
        return self.unused_folders(table)

    def has_run(self, label: str) -> bool:
        """Return whether a run with this label committed. Used to skip replayed micro-batches."""
        return label in self._done_runs().values()

    @contextmanager
    def run(self, label: str = "") -> Iterator[Run]:
        """Start a run and commit its writes if the block exits without an error."""
        self._run_ids = committed_ids = frozenset(self._done_runs())
        run_id = (
            max((int(name.split(".")[0]) for name in self._markers()), default=0) + 1
        )
        marker = f"{self.root}/_runs/{run_id:08d}"
        create_marker(self.spark, f"{marker}.started")
        max_writers_conf = "spark.sql.maxConcurrentOutputFileWriters", str(
            OPEN_FILES_PER_TASK
        )
        scratch = Scratch(self.spark, options=_COMPRESSION_OPTIONS)
        with scratch, setting(self.spark, *max_writers_conf):
            yield Run(self, run_id, scratch)
        if self._done_runs().keys() != committed_ids:
            raise ConcurrentRunError(
                f"{self.root} changed during run {run_id}; open it again"
            )
        create_marker(
            self.spark, f"{marker}.{label}.done" if label else f"{marker}.done"
        )
        self._run_ids = committed_ids | {run_id}
        self._tell_followers()

    def _tell_followers(self) -> None:
        """Notify listeners. Errors are only logged, because the run has already committed."""
        for listener in [
            listener for root, listener in _listeners.values() if root == self.root
        ]:
            try:
                listener(self)
            except Exception:
                log.exception("A follower of %s failed", self.root)

    def _markers(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, f"{self.root}/_runs")
            if name[0].isdigit()
        ]

    def _done_runs(self) -> dict[int, str]:
        commits = (
            name.removesuffix(".done")
            for name in self._markers()
            if name.endswith(".done")
        )
        return {
            int(run_id): label
            for run_id, _, label in (name.partition(".") for name in commits)
        }


class TemporaryWarehouse(Warehouse):
    """A warehouse that creates its own folder, and is therefore the only kind that deletes data."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, Scratch(spark).path("warehouse"))

    def give_up_unused(self, table: Table) -> list[str]:
        """Delete the table's unused folders, invalidating any DataFrames read from them."""
        for folder in self.unused_folders(table):
            fs, path = resolve_hadoop_path(self.spark, folder)
            fs.delete(path, True)
        return self.unused_folders(table)
