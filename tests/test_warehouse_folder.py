"""Test that runs commit atomically and scratch folders delete only their own files."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.rows import bag, make_df, collect_tuples
from tillhouse.model.tables import Table
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import Scratch, get_shared_folder
from tillhouse.sources.warehouse import ConcurrentRunError, Tables, Warehouse

NUMBERS_TABLE = Table("demo/numbers", {"n": "bigint"})


def make_numbers_df(spark, *values):
    return make_df(spark, "n bigint", [(value,) for value in values])


def read_numbers(tables: Tables) -> list[int]:
    return sorted(n for (n,) in collect_tuples(tables.read(NUMBERS_TABLE)))


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(NUMBERS_TABLE).dtypes == [("n", "bigint")]
    assert read_numbers(warehouse) == []


def test_read_returns_latest_snapshot_and_later_appends(spark, warehouse):
    for write_method, value in (
        ("append", 1),
        ("replace", 2),
        ("append", 3),
        ("append", 4),
    ):
        with warehouse.run() as run:
            getattr(run, write_method)(NUMBERS_TABLE, make_numbers_df(spark, value))
    assert read_numbers(warehouse) == [2, 3, 4]
    assert collect_tuples(warehouse.read_appended(NUMBERS_TABLE, after_run=3)) == [(4,)]
    (unused_folder,) = warehouse.unused_folders(NUMBERS_TABLE)
    assert Path(unused_folder).name == "part=00000001-append"


@pytest.mark.usefixtures("as_if_large")
def test_large_table_upserts_write_deltas_until_compaction(spark, warehouse):
    table = Table("demo/prices", {"price": "bigint", "item": "bigint"}, key="item")
    expected = {}
    upserts = [
        ({item: item for item in range(5000)}, ["snapshot"]),
        ({1: 10, -1: 7}, ["snapshot", "upsert"]),
        ({1: None, 2: 20}, ["snapshot", "upsert", "upsert"]),
        (
            {item: -item for item in range(2, 3000)},
            ["snapshot", "upsert", "upsert", "upsert"],
        ),
        ({3: 30}, ["snapshot"]),
    ]
    for prices, expected_kinds in upserts:
        with warehouse.run() as run:
            run.upsert(
                table, make_df(spark, "item bigint, price bigint", prices.items())
            )
        expected |= prices
        assert [part.kind for part in warehouse.parts(table)] == expected_kinds
        assert bag(warehouse.read(table)) == Counter(zip(expected.values(), expected))


def test_single_row_upsert_does_not_rewrite_10mb_table(spark, warehouse):
    table = Table("demo/notes", {"item": "bigint", "note": "binary"}, key="item")
    for row_count in (160_000, 1):
        notes = spark.range(row_count).selectExpr(
            "id AS item", "unhex(sha2(string(id), 512)) AS note"
        )
        with warehouse.run() as run:
            run.upsert(table, notes)
    assert [part.kind for part in warehouse.parts(table)] == ["snapshot", "upsert"]


def test_uncommitted_writes_are_visible_only_within_run(spark, warehouse):
    with warehouse.run("first") as run:
        run.append(NUMBERS_TABLE, make_numbers_df(spark, 1))
        reader = Warehouse(spark, warehouse.root)
        assert (
            read_numbers(run),
            read_numbers(reader),
            warehouse.has_run("first"),
        ) == ([1], [], False)
    assert read_numbers(reader) == []
    assert read_numbers(Warehouse(spark, warehouse.root)) == [1]
    assert warehouse.has_run("first")


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(spark, warehouse):
    table = Table("demo/dealt", {"id": "bigint", "pile": "int"}, partition_by=("pile",))
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with warehouse.run() as run:
        assert int(spark.conf.get(max_writers_key)) > 1
        run.append(
            table, spark.range(80, numPartitions=1).selectExpr("id", "id % 20 AS pile")
        )
    assert spark.conf.get(max_writers_key) == "0"
    assert bag(warehouse.read(table)) == Counter(
        (row_id, row_id % 20) for row_id in range(80)
    )


def test_failed_run_writes_are_not_visible(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.run() as run:
        run.replace(NUMBERS_TABLE, make_numbers_df(spark, 1))
        raise ZeroDivisionError
    with warehouse.run() as run:
        run.append(NUMBERS_TABLE, make_numbers_df(spark, 2))
    assert read_numbers(warehouse) == [2]


def test_run_fails_if_concurrent_writer_commits_first(spark, warehouse):
    with pytest.raises(ConcurrentRunError), warehouse.run() as stale_run:
        stale_run.append(NUMBERS_TABLE, make_numbers_df(spark, 1))
        with Warehouse(spark, warehouse.root).run() as concurrent_run:
            concurrent_run.append(NUMBERS_TABLE, make_numbers_df(spark, 2))
    assert read_numbers(Warehouse(spark, warehouse.root)) == [2]


@pytest.mark.parametrize("values", [(1, -2, 3), (1,), (-2,), ()])
def test_append_except_excludes_and_returns_flagged_rows(spark, warehouse, values):
    df = make_numbers_df(spark, *values).withColumn(
        "aside", F.when(F.col("n") < 0, F.struct("n"))
    )
    table = replace(NUMBERS_TABLE, sets_aside=True)
    with warehouse.run() as run:
        assert collect_tuples(run.append_except(table, df, "aside")) == [
            (n,) for n in values if n < 0
        ]
    with warehouse.run() as run:
        run.append(table, make_numbers_df(spark, 9))
    assert sorted(collect_tuples(warehouse.read(table))) == [
        (n,) for n in (*values, 9) if n > 0
    ]


def test_listener_is_notified_on_commit_and_cannot_fail_it(spark, warehouse):
    snapshots = []
    warehouse.follow(
        "test", lambda tables: snapshots.append(read_numbers(tables)) or 1 / 0
    )
    with pytest.raises(OSError), warehouse.run() as run:
        run.append(NUMBERS_TABLE, make_numbers_df(spark, 1))
        raise OSError
    with Warehouse(spark, warehouse.root).run() as run:
        run.append(NUMBERS_TABLE, make_numbers_df(spark, 2))
    assert snapshots == [[2]]


def test_scratch_cleanup_removes_only_its_own_folder(spark, tmp_path):
    (tmp_path / "other").touch()
    with Scratch(spark, parent=str(tmp_path)) as scratch:
        assert collect_tuples(scratch.save(make_numbers_df(spark, 1))) == [(1,)]
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
