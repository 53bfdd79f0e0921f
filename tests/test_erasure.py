"""Test erasure of contact details (PII) from a persisted warehouse. All customers are synthetic."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.rows import bag, collect_tuples
from tests.support.small_shop import BATCH_DATE, customer, make_raw_feeds
from tillhouse.jobs import erasure, steps
from tillhouse.jobs.erasure import LAYERS, count_contacts_by_layer, erase_opted_out
from tillhouse.model.dimensions import CUSTOMER
from tillhouse.model.feeds import CUSTOMERS
from tillhouse.model.tables import ERASURES, REJECTS
from tillhouse.sources.warehouse import Tables, Warehouse

# In the batch, C1 opts out (with a duplicate and an invalid row) and C2 opts back in. c1 is distinct from C1.
LOADS = {
    None: [
        customer(1, "C1", "BRONZE"),
        customer(2, "C2", "GOLD", opt_out="Y"),
        customer(3, "c1", "GOLD"),
    ],
    BATCH_DATE: [
        *[customer(1, "C1", "BRONZE", opt_out="Y")] * 2,
        customer(1, "C1", "BRONZE", dob="never").replace("c1@example.com", ""),
        customer(2, "C2", "GOLD"),
        customer(4, "", "GOLD", opt_out="Y"),
    ],
}
TABLES = [table for layer in LAYERS.values() for table in layer]


def load(warehouse: Warehouse) -> Warehouse:
    for batch_date, records in LOADS.items():
        raw_df = make_raw_feeds(warehouse.spark, {batch_date: {CUSTOMERS: records}})[
            CUSTOMERS
        ]
        with warehouse.run() as run:
            steps.load_master(run, CUSTOMER, raw_df)
    return warehouse


def snapshot_tables(tables: Tables, redacting: str = "") -> list[Counter]:
    redactions = {"email": "REDACTED", "phone": "REDACTED"}
    return [
        Counter(
            tuple(
                (
                    row.asDict() | (redactions if row.customer_id == redacting else {})
                ).values()
            )
            for row in tables.read(table).collect()
        )
        for table in TABLES
    ]


def find_files_with_pii(root: str) -> list[str]:
    return [
        str(file)
        for file in Path(root.removeprefix("file:")).rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
        if row.get("customer_id") == "C1" and row["phone"] != "REDACTED"
    ]


@pytest.fixture(scope="module")
def loaded_root(spark, tmp_path_factory) -> str:
    return load(Warehouse(spark, str(tmp_path_factory.mktemp("customers")))).root


@pytest.fixture
def shop(spark, loaded_root, tmp_path) -> Warehouse:
    return Warehouse(spark, str(shutil.copytree(loaded_root, tmp_path / "shop")))


@pytest.mark.usefixtures("as_if_large")
def test_erasure_redacts_only_opted_out_contacts_and_is_idempotent(shop):
    expected = snapshot_tables(shop, redacting="C1")
    for _ in range(2):
        erase_opted_out(shop)
        assert snapshot_tables(shop) == expected
    expected_counts = {"raw": 4, "staging": 1, "rejects": 2, "dimension": 2}
    erasure_log = bag(shop.read(ERASURES), "layer", "rows_erased")
    assert erasure_log == Counter(
        [*expected_counts.items(), *((layer, 0) for layer in expected_counts)]
    )


def test_erasure_in_user_supplied_directory_lists_stale_files_without_deleting(shop):
    paths_before = set(Path(shop.root).rglob("*"))
    stale_paths = tuple(erase_opted_out(shop))
    assert paths_before <= set(Path(shop.root).rglob("*"))
    pii_files = find_files_with_pii(shop.root)
    assert pii_files and all(file.startswith(stale_paths) for file in pii_files)


def test_failed_erasure_commits_nothing_and_retry_removes_all_copies(
    spark, monkeypatch
):
    warehouse = load(Warehouse.temporary(spark))
    erase = erasure._erase
    before = snapshot_tables(warehouse)
    expected = snapshot_tables(warehouse, redacting="C1")

    def fail_on_rejects_table(run, table, ids):
        if table is REJECTS[CUSTOMERS]:
            raise OSError
        return erase(run, table, ids)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "_erase", fail_on_rejects_table)
        erase_opted_out(warehouse)
    assert snapshot_tables(Warehouse(spark, warehouse.root)) == before
    assert find_files_with_pii(warehouse.root)
    assert erase_opted_out(warehouse) == find_files_with_pii(warehouse.root) == []
    assert snapshot_tables(warehouse) == expected


@pytest.mark.usefixtures("as_if_large")
def test_erasure_removes_values_superseded_by_upsert(spark):
    warehouse = Warehouse.temporary(spark)
    unredacted = customer(1, "C1", "GOLD", opt_out="Y")
    for record in (
        unredacted,
        unredacted.replace("c1@example.com,-555-0100", "REDACTED,REDACTED"),
    ):
        raw_df = make_raw_feeds(spark, {BATCH_DATE: {CUSTOMERS: [record]}})[CUSTOMERS]
        with warehouse.run() as run:
            steps.stage_master(run, CUSTOMERS, raw_df)
    assert find_files_with_pii(warehouse.root)
    assert erase_opted_out(warehouse) == find_files_with_pii(warehouse.root) == []


def test_empty_warehouse_has_nothing_to_erase(warehouse):
    assert erase_opted_out(warehouse) == []
    assert collect_tuples(count_contacts_by_layer(warehouse)) == [
        (layer, 0, 0, 0, 0, 0) for layer in LAYERS
    ]
