"""Test how the daily job handles backlogs, failures, redeliveries and late-arriving batches."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.expected import assert_matches_sql
from tests.support.rows import bag, make_df, collect_tuples
from tests.support.small_shop import (
    BATCH_RECORDS,
    BATCH_DATE,
    INITIAL_RECORDS,
    KETTLE_AMOUNTS,
    Records,
    customer,
    make_raw_feeds,
    make_sale,
    write_csv_files,
)
from tillhouse.cli import main
from tillhouse.jobs import daily, steps
from tillhouse.jobs.audit import read_batch_log
from tillhouse.jobs.checks import BatchValidationError
from tillhouse.jobs.incoming import apply_deliveries, land_deliveries, process_incoming
from tillhouse.jobs.publish import publish_views
from tillhouse.model.dimensions import CUSTOMER, DIMENSIONS, PRODUCT, STORE
from tillhouse.model.feeds import CUSTOMERS, LOAD, SALES, STORES
from tillhouse.model.tables import (
    ALL_TABLES,
    BATCH_COUNTERS,
    BATCH_EVENTS,
    CLOSED_VERSIONS,
    CURRENT_MEMBERS,
    FACT,
    FILE_FAULTS,
    FILE_LEDGER,
    MONTHLY_TOTALS,
    RAW,
    REJECTS,
    STAGING,
)
from tillhouse.queries.sql import build_expected_sql
from tillhouse.sources.deliveries import Deliveries, read_delivery_tables
from tillhouse.sources.feeds import list_loads, filter_by_loads, read_feeds
from tillhouse.sources.landing import write_to_landing, stream_landing_rows
from tillhouse.sources.star import read_dimension
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.loads import update_warehouse

APRIL_5, APRIL_11, APRIL_12, APRIL_13 = (date(2024, 4, day) for day in (5, 11, 12, 13))


@pytest.fixture(scope="module")
def loaded_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded") / "warehouse"
    daily.catch_up(
        Warehouse(spark, str(root)),
        make_raw_feeds(spark, {None: INITIAL_RECORDS, BATCH_DATE: BATCH_RECORDS}),
    )
    return root


@pytest.fixture
def shop(spark, loaded_root, tmp_path) -> Warehouse:
    """Return an isolated copy of the small shop warehouse with its first batch applied."""
    return Warehouse(spark, str(shutil.copytree(loaded_root, tmp_path / "shop")))


def apply_records(shop: Warehouse, batch_date: date, records) -> None:
    daily.apply_batches(
        shop, make_raw_feeds(shop.spark, {batch_date: records}), [batch_date]
    )


def make_single_sale_batch(sales_id: int) -> Records:
    return {
        SALES: [
            make_sale(sales_id, "2024-04-11 10:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)
        ]
    }


def get_committed_parts(shop: Warehouse) -> dict:
    reopened = Warehouse(shop.spark, shop.root)
    return {
        table.name: reopened.parts(table)
        for table in ALL_TABLES
        if table is not BATCH_EVENTS
    }


def attempts(shop: Warehouse, *columns: str) -> list[tuple]:
    """Return the logged batch attempts, excluding the two from fixture setup."""
    return collect_tuples(
        read_batch_log(shop).filter("batch_id > 2").orderBy("batch_id"), *columns
    )


def get_sale_loyalty_tier(shop: Warehouse, sales_id: int) -> list[tuple]:
    facts_df = shop.read(FACT).filter(F.col("sales_id") == sales_id)
    return collect_tuples(
        facts_df.join(read_dimension(shop, CUSTOMER), CUSTOMER.key), "loyalty_tier"
    )


def test_one_batch_per_run_matches_reference_sql(spark, warehouse, messy_dir):
    feeds = read_feeds(spark, messy_dir)
    assert len(daily.catch_up(warehouse, feeds, batches_per_run=1)) == 5
    assert daily.catch_up(warehouse, feeds) == []

    publish_views(warehouse)
    results = {
        "backlog_catch_up": read_batch_log(warehouse).filter(F.col(LOAD).isNotNull()),
        "stage_customer_upsert": warehouse.read(STAGING[CUSTOMERS]),
        "stage_sales_append": warehouse.read(STAGING[SALES]),
        "sales_quarantine": warehouse.read(REJECTS[SALES]),
        "dim_customer_scd2_merge": read_dimension(warehouse, CUSTOMER),
        "dim_product_scd2_merge": read_dimension(warehouse, PRODUCT),
        "dim_store_scd1_merge": read_dimension(warehouse, STORE),
        "customer_summary": spark.table("vw_customer_summary"),
        "product_performance": spark.table("vw_product_performance"),
        "store_performance": spark.table("vw_store_performance"),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, messy_dir, build_expected_sql(name))
    for dimension in DIMENSIONS:
        keys = collect_tuples(
            read_dimension(warehouse, dimension).orderBy(LOAD, dimension.key),
            dimension.key,
        )
        assert [key for (key,) in keys] == [-1, *range(1, len(keys))]


def test_failed_batch_is_logged_commits_nothing_and_stays_pending(
    spark, shop, monkeypatch
):
    records = {
        CUSTOMERS: [customer(9, "C1", "PLATINUM")],
        SALES: [make_sale(20, "2024-04-11 10:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)],
    }
    feeds = make_raw_feeds(spark, {APRIL_11: records})
    parts_before = get_committed_parts(shop)

    def raise_disk_full(*_args):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(steps, "append_facts", raise_disk_full)
        daily.catch_up(shop, feeds)
    assert get_committed_parts(shop) == parts_before

    reopened = Warehouse(spark, shop.root)
    assert daily.catch_up(reopened, feeds) == [APRIL_11]
    log_columns = (
        "status",
        "dim_customer_closed",
        "fact_rows_appended",
        "error_message",
    )
    assert attempts(reopened, *log_columns) == [
        ("FAILED", 1, None, "disk full"),
        ("SUCCESS", 1, 1, None),
    ]
    assert get_sale_loyalty_tier(reopened, 20) == [("PLATINUM",)]


@pytest.mark.parametrize("batches_per_run", [1, 2, 31, "stream"])
def test_backlog_stops_at_failing_batch_and_marks_only_that_batch_failed(
    spark, shop, tmp_path, monkeypatch, batches_per_run
):
    feeds = make_raw_feeds(
        spark,
        {
            day: make_single_sale_batch(day.day)
            for day in (APRIL_13, APRIL_12, APRIL_11)
        },
    )
    write_to_landing(spark, feeds, landing_dir := str(tmp_path / "landing"), "all")
    land_raw = steps.land_raw

    def process_backlog() -> None:
        if batches_per_run == "stream":
            update_warehouse(
                stream_landing_rows(spark, landing_dir), shop
            ).awaitTermination()
        else:
            daily.catch_up(shop, feeds, batches_per_run)

    def fail_on_second_batch(run, raw_feeds):
        if APRIL_12 in list_loads(raw_feeds):
            raise OSError("unreadable")
        land_raw(run, raw_feeds)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="unreadable"):
        patch.setattr(steps, "land_raw", fail_on_second_batch)
        process_backlog()
    initial_attempts = [(APRIL_11, "SUCCESS"), (APRIL_12, "FAILED")]
    assert attempts(shop, LOAD, "status") == initial_attempts

    process_backlog()
    resumed_attempts = [(APRIL_12, "SUCCESS"), (APRIL_13, "SUCCESS")]
    assert attempts(shop, LOAD, "status") == initial_attempts + resumed_attempts


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.union(df), "duplicate_facts = 1, net_difference = 118.00"),
        (lambda df: df.withColumn("product_key", F.lit(99)), "dangling_facts = 1"),
        (lambda df: df.withColumn("sales_id", F.lit(None)), "null_keys = 1"),
        (lambda df: df.withColumn("sales_id", F.lit(7)), "ids_already_stored = 1"),
    ],
)
def test_batch_failing_validation_is_not_published(
    shop, monkeypatch, damage, complaint
):
    resolve_keys = steps.resolve_keys
    parts_before = get_committed_parts(shop)
    monkeypatch.setattr(
        steps,
        "resolve_keys",
        lambda *args, **kwargs: damage(resolve_keys(*args, **kwargs)),
    )
    with pytest.raises(BatchValidationError):
        apply_records(shop, APRIL_11, make_single_sale_batch(20))
    assert get_committed_parts(shop) == parts_before
    assert attempts(shop, "status", "error_message") == [
        ("FAILED", f"The batch was not published: {complaint}")
    ]


def test_batch_does_not_read_existing_fact_files(shop):
    for file in Path(shop.root, FACT.name).rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    apply_records(shop, APRIL_11, make_single_sale_batch(20))
    assert attempts(shop, "status", "fact_rows_appended") == [("SUCCESS", 1)]


def test_new_rows_for_processed_date_are_treated_as_redelivery(spark, shop):
    extended_batch = {
        **BATCH_RECORDS,
        SALES: [*BATCH_RECORDS[SALES], *make_single_sale_batch(20)[SALES]],
    }
    feeds = make_raw_feeds(spark, {None: INITIAL_RECORDS, BATCH_DATE: extended_batch})
    assert [daily.catch_up(shop, feeds) for _ in range(2)] == [[BATCH_DATE], []]
    assert attempts(shop, *BATCH_COUNTERS) == [(0, 0, 0, 1, 0, 0, 0, 0, 1)]


def test_refused_folder_is_logged_once_and_does_not_block_others(spark, shop, tmp_path):
    for day in (APRIL_5, APRIL_11):
        write_csv_files(
            tmp_path / f"incoming/{day}", {CUSTOMERS: [customer(9, "C1", "BRONZE")]}
        )
    for _ in range(2):
        shop = process_incoming(spark, str(tmp_path / "incoming"), shop.root)
    assert attempts(shop, LOAD, "status") == [
        (APRIL_5, "FAILED"),
        (APRIL_11, "SUCCESS"),
    ]
    assert bag(shop.read(FILE_LEDGER), "outcome") == {
        ("refused",): 1,
        ("processed",): 1,
    }


def test_late_store_row_overwrites_only_older_rows(shop):
    closed_stores = [
        line.rpartition(",")[0] + ",CLOSED" for line in INITIAL_RECORDS[STORES]
    ]
    apply_records(shop, APRIL_5, {STORES: closed_stores})
    staged_df = shop.read(STAGING[STORES]).select(
        "store_id", "store_status", "last_batch_date"
    )
    assert sorted(collect_tuples(staged_df)) == [
        ("ST1", "CLOSED", APRIL_5),
        ("ST2", "ACTIVE", BATCH_DATE),
    ]
    dimension_df = read_dimension(shop, STORE).filter("store_key > 0")
    assert bag(dimension_df, "store_id", "store_status") == bag(
        staged_df, "store_id", "store_status"
    )


def test_malformed_records_mark_file_as_junk_despite_balanced_quotes(spark, shop):
    # Synthetic records, deliberately malformed.
    suffixes = ['"cut off', "", 'screen 15"', ""]
    records = [
        (i, 1, make_single_sale_batch(20 + i)[SALES][0] + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    file_row = (
        1,
        str(APRIL_11),
        SALES.file_name,
        datetime(2024, 4, 11),
        ",".join(SALES.columns),
    )
    columns_ddl = (
        "folder string, file_name string, modified_at timestamp_ntz, header_text string"
    )
    deliveries = Deliveries(
        make_df(spark, f"file_id bigint, {columns_ddl}", [file_row]),
        make_df(spark, "record_id bigint, file_id bigint, record_text string", records),
    )
    apply_deliveries(shop, deliveries)
    assert collect_tuples(shop.read(FILE_LEDGER), "outcome", "rows_loaded") == [
        ("junk", 0)
    ]
    assert collect_tuples(shop.read(FILE_FAULTS), "fault", "record_no") == [
        ("broken_record", 1)
    ]
    assert attempts(shop, "error_message") == [("No valid files found",)]


def test_withdrawing_batch_is_equivalent_to_never_loading_it(spark, shop, warehouse):
    resent_records = {
        CUSTOMERS: BATCH_RECORDS[CUSTOMERS][:1],
        SALES: BATCH_RECORDS[SALES][1:3] * 2,
    }
    daily.catch_up(
        warehouse,
        make_raw_feeds(spark, {None: INITIAL_RECORDS, APRIL_11: resent_records}),
    )
    feeds = make_raw_feeds(
        spark,
        {None: INITIAL_RECORDS, BATCH_DATE: BATCH_RECORDS, APRIL_11: resent_records},
    )
    daily.catch_up(shop, feeds)
    for target in (warehouse, shop):
        main(["refresh-totals", target.root])

    main(["withdraw", shop.root, str(BATCH_DATE)])
    assert daily.catch_up(Warehouse(spark, shop.root), feeds) == []
    for target in (warehouse, shop):
        apply_records(
            Warehouse(spark, target.root), APRIL_12, {SALES: BATCH_RECORDS[SALES]}
        )
        main(["refresh-totals", target.root])
    expected, actual = (Warehouse(spark, target.root) for target in (warehouse, shop))
    layers = [STAGING, REJECTS, CURRENT_MEMBERS, CLOSED_VERSIONS]
    for table in (
        *(table for layer in layers for table in layer.values()),
        FACT,
        MONTHLY_TOTALS,
    ):
        rows = [
            bag(target.read(table).drop("loaded_at")) for target in (expected, actual)
        ]
        assert rows[0] == rows[1], table.name
    with pytest.raises(ValueError, match="holds no batch"):
        main(["withdraw", shop.root, str(BATCH_DATE)])


def test_redelivery_is_idempotent(shop):
    tables = [
        *STAGING.values(),
        *CURRENT_MEMBERS.values(),
        *CLOSED_VERSIONS.values(),
        FACT,
    ]
    rows_before = [bag(shop.read(table)) for table in tables]
    apply_records(shop, BATCH_DATE, BATCH_RECORDS)
    assert [bag(shop.read(table)) for table in tables] == rows_before
    assert attempts(shop, *BATCH_COUNTERS) == [(1, 2, 2, 0, 0, 0, 0, 0, 0)]


def test_second_same_day_change_leaves_version_with_empty_validity_range(shop):
    new_sale = make_sale(20, "2024-04-10 18:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)
    apply_records(
        shop,
        BATCH_DATE,
        {CUSTOMERS: [customer(9, "C1", "PLATINUM")], SALES: [new_sale]},
    )
    empty_range_df = read_dimension(shop, CUSTOMER).filter("valid_to < valid_from")
    assert collect_tuples(empty_range_df, "customer_id", "loyalty_tier") == [
        ("C1", "GOLD")
    ]
    assert get_sale_loyalty_tier(shop, 20) == [("PLATINUM",)]


def test_late_batch_that_would_change_history_is_refused(shop):
    parts_before = get_committed_parts(shop)
    with pytest.raises(daily.LateBatchError, match="later date"):
        apply_records(shop, APRIL_5, {CUSTOMERS: [customer(9, "C1", "BRONZE")]})
    assert get_committed_parts(shop) == parts_before
    assert attempts(shop, LOAD, "status") == [(APRIL_5, "FAILED")]


def test_non_conflicting_late_batch_resolves_keys_against_full_history(shop):
    sales = [
        make_sale(20 + day, f"2024-04-{day:02} 10:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)
        for day in (4, 10)
    ]
    apply_records(
        shop, APRIL_5, {CUSTOMERS: [customer(99, "C1", "GOLD")], SALES: sales}
    )
    assert (get_sale_loyalty_tier(shop, 24), get_sale_loyalty_tier(shop, 30)) == (
        [("SILVER",)],
        [("GOLD",)],
    )


@pytest.mark.parametrize("command", ["catch-up", "stream"])
def test_cli_loads_parquet_batches(spark, shop, tmp_path, capsys, command):
    records = {
        SALES: [make_sale(20, "2024-04-11 10:00:00", "C9,SKU1,ST1", KETTLE_AMOUNTS)]
    }
    feeds = make_raw_feeds(spark, {APRIL_11: records})
    source_dir = str(tmp_path / "source")
    if command == "stream":
        write_to_landing(spark, feeds, source_dir, "only")
    else:
        for feed, df in feeds.items():
            df.write.parquet(f"{source_dir}/{feed.name}.parquet")
    main([command, shop.root, source_dir])
    assert "|3|2024-04-11|SUCCESS|" in capsys.readouterr().out.replace(" ", "")
    main(["growth", shop.root])
    assert "|2024-04-11|3|6|4|8|803.30|4|" in capsys.readouterr().out.replace(" ", "")


def test_land_deliveries_is_idempotent(spark, warehouse, messy_dir):
    for _ in range(2):
        land_deliveries(warehouse, read_delivery_tables(spark, messy_dir))
    ledger_df = warehouse.read(FILE_LEDGER)
    raw_sales_df = warehouse.read(RAW[SALES])
    assert_matches_sql(
        ledger_df, messy_dir, build_expected_sql("file_disposition_ledger")
    )
    assert_matches_sql(raw_sales_df, messy_dir, build_expected_sql("raw_batch_append"))


@pytest.mark.usefixtures("as_if_large")
def test_incremental_upserts_of_large_master_tables_match_reference_sql(
    spark, messy_dir, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_UPSERT_SHARE", 100)
    feeds = read_feeds(spark, messy_dir, [CUSTOMERS])
    for batch_date in list_loads(feeds):
        with warehouse.run() as run:
            steps.load_master(
                run, CUSTOMER, filter_by_loads(feeds, [batch_date])[CUSTOMERS]
            )
    for table in (STAGING[CUSTOMERS], CURRENT_MEMBERS[CUSTOMER]):
        base_part, *upsert_parts = warehouse.parts(table)
        assert base_part.run_id == 1 and len(upsert_parts) > 1
    staged_df = warehouse.read(STAGING[CUSTOMERS])
    dimension_df = read_dimension(warehouse, CUSTOMER)
    assert_matches_sql(
        staged_df, messy_dir, build_expected_sql("stage_customer_upsert")
    )
    assert_matches_sql(
        dimension_df, messy_dir, build_expected_sql("dim_customer_scd2_merge")
    )
    assert set(bag(dimension_df, CUSTOMER.key).values()) == {1}


@pytest.mark.usefixtures("as_if_large")
def test_single_customer_change_writes_one_row_referenced_by_new_sales(spark, shop):
    records = {
        CUSTOMERS: [customer(9, "C1", "PLATINUM")],
        SALES: [make_sale(50, "2024-04-11 12:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)],
    }
    daily.apply_batches(shop, make_raw_feeds(spark, {APRIL_11: records}), [APRIL_11])
    for table in (STAGING[CUSTOMERS], CURRENT_MEMBERS[CUSTOMER]):
        written_df = spark.read.parquet(
            f"{shop.root}/{table.name}/{shop.parts(table)[-1].folder}"
        )
        assert collect_tuples(written_df, "customer_id", "loyalty_tier") == [
            ("C1", "PLATINUM")
        ]
    new_fact_df = shop.read(FACT).filter("sales_id = 50")
    assert collect_tuples(new_fact_df, CUSTOMER.key) == collect_tuples(
        written_df, CUSTOMER.key
    )
