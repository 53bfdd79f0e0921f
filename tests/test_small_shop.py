"""End-to-end CLI tests from CSV files to the marts, checked against hand-calculated results."""

import shutil
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.rows import bag, collect_tuples
from tests.support.small_shop import (
    BATCH_RECORDS,
    BATCH_DATE,
    INITIAL_RECORDS,
    KETTLE_AMOUNTS,
    make_sale,
    write_csv_files,
)
from tillhouse.cli import main
from tillhouse.jobs import checks, steps
from tillhouse.jobs.incoming import build_delivery_report, process_incoming
from tillhouse.jobs.publish import publish_tables, publish_views
from tillhouse.jobs.totals import refresh_monthly_totals
from tillhouse.model.dimensions import CUSTOMER, STORE
from tillhouse.model.feeds import CUSTOMERS, FEEDS, SALES, STORES
from tillhouse.model.tables import (
    CURRENT_MEMBERS,
    DIM_DATE,
    FACT,
    FILE_LEDGER,
    MONTHLY_REFRESHES,
    MONTHLY_TOTALS,
    RAW,
    REJECTS,
    STAGING,
)
from tillhouse.plans.calendar import count_sales_per_day
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a directory with extracts, deliveries, and a warehouse loaded from both."""
    root = tmp_path_factory.mktemp("shop")
    write_csv_files(root / "extracts", INITIAL_RECORDS)
    write_csv_files(root / "incoming/2024-04-10", BATCH_RECORDS)
    write_csv_files(root / "incoming/resend", {SALES: BATCH_RECORDS[SALES]})
    # Synthetic deliveries that are deliberately malformed.
    malformed_dir = root / "incoming/2024-04-11"
    write_csv_files(malformed_dir, {SALES: [*BATCH_RECORDS[SALES], '11,"cut off']})
    (malformed_dir / STORES.file_name).touch()
    (malformed_dir / CUSTOMERS.file_name).write_bytes(b"\xff\xfe not UTF-8")
    (malformed_dir / "product_master.csv").write_text("product_code;mrp\n")
    (malformed_dir / "notes.csv").write_text("note\n")
    (malformed_dir / "readme.txt").touch()

    main(["initial-load", str(root / "warehouse"), str(root / "extracts")])
    main(["daily", str(root / "warehouse"), str(root / "incoming")])
    return root


@pytest.fixture(scope="module")
def shop(spark, folder) -> Warehouse:
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    publish_views(warehouse)
    publish_tables(warehouse)
    return warehouse


@pytest.fixture
def copy(spark, folder, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(shutil.copytree(folder / "warehouse", tmp_path / "copy"))
    )


def query_as_strings(warehouse: Warehouse, statement: str) -> list[str]:
    return [
        " ".join(str(value).strip() for value in row)
        for row in warehouse.spark.sql(statement).collect()
    ]


def test_delivery_report_has_metrics_for_each_folder(shop):
    assert collect_tuples(build_delivery_report(shop)) == [
        (
            BATCH_DATE,
            "SUCCESS",
            4,
            0,
            1,
            2,
            2,
            3,
            1,
            2,
            1,
            1,
            3,
            Decimal("300.30"),
            None,
        ),
        (date(2024, 4, 11), "SUCCESS", 0, 5, *[None] * 10, "No valid files found"),
    ]


def test_invalid_files_are_marked_junk_and_not_loaded(shop):
    assert bag(
        shop.read(FILE_LEDGER).filter("outcome = 'junk'"), "file_name", "reason"
    ) == Counter(
        [
            ("sales_transaction.csv", "bad_folder"),
            ("sales_transaction.csv", "load_failed"),
            ("store_information.csv", "unreadable"),
            ("customer_management_system.csv", "unreadable"),
            ("product_master.csv", "column_mismatch"),
            ("notes.csv", "unknown_file"),
        ]
    )
    assert bag(shop.read(RAW[SALES]), "batch_date") == {(None,): 6, (BATCH_DATE,): 5}


def test_invalid_rows_are_quarantined_with_reason_and_timestamp(shop):
    rejects = {feed.entity: shop.read(REJECTS[feed]).collect() for feed in FEEDS}
    assert all(row.loaded_at for rows in rejects.values() for row in rows)
    reasons = {
        name: sorted(row.reject_reason for row in rows)
        for name, rows in rejects.items()
    }
    assert reasons == {
        "store": ["invalid_date_or_coordinates"],
        "product": [],
        "customer": [
            "duplicate_customer_id",
            "duplicate_customer_id_in_batch",
            "invalid_date_or_sk",
            "reserved_key",
        ],
        "sales": [
            "invalid_numeric_or_date_field",
            "invalid_tax_or_net_amount",
            "missing_required_value",
        ],
    }


def test_customer_history(shop):
    columns = "customer_id, loyalty_tier, valid_from, valid_to, customer_key > 3"
    assert query_as_strings(
        shop, f"SELECT {columns} FROM dw_dim_customer ORDER BY 1, 3"
    ) == [
        "C1 SILVER 2023-01-01 2024-04-09 False",
        "C1 GOLD 2024-04-10 9999-12-31 True",
        "C2 GOLD 2023-01-01 9999-12-31 False",
        "C3 None 2023-01-01 9999-12-31 False",
        "C4 SILVER 2024-04-10 9999-12-31 True",
        "UNKNOWN None 1900-01-01 9999-12-31 False",
    ]


def test_facts_reference_dimension_versions_as_of_sale_date(shop):
    statement = """
        SELECT sales_id, customer_id, loyalty_tier, mrp, store_status, return_reason_dq_flag
        FROM dw_fact_sales JOIN dw_dim_customer USING (customer_key)
            JOIN dw_dim_product USING (product_key) JOIN dw_dim_store USING (store_key)
        ORDER BY sales_id
    """
    assert query_as_strings(shop, statement) == [
        "1 C1 SILVER 100.00 ACTIVE OK",
        "2 C2 GOLD None ACTIVE INCONSISTENT",
        "3 C2 GOLD 50.00 ACTIVE INCONSISTENT",
        "4 UNKNOWN None 100.00 None OK",
        "7 C1 SILVER 100.00 ACTIVE OK",
        "8 C1 GOLD 110.00 ACTIVE OK",
        "9 UNKNOWN None 50.00 ACTIVE OK",
    ]


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "SELECT * FROM vw_monthly_sales_summary",
            [
                "2024 3 March 2 3 200.00 10.00 22.50 212.50 106.25",
                "2024 4 April 5 5 410.00 0.00 60.80 472.80 94.56",
            ],
        ),
        (
            "SELECT * EXCEPT (region, city, state) FROM vw_store_performance",
            [
                "ST1 Harbour ACTIVE 3 3 365.80 121.93",
                "ST2 Lakeside ACTIVE 3 4 199.50 66.50",
            ],
        ),
        (
            "SELECT * EXCEPT (category, subcategory, brand) FROM vw_product_performance",
            [
                "SKU1 Kettle ACTIVE 4 4 485.80 121.45",
                "SKU2 Lamp ACTIVE 2 2 105.00 52.50",
            ],
        ),
        (
            """SELECT customer_id, phone, num_transactions, lifetime_value, last_purchase_date
            FROM vw_customer_summary ORDER BY 1""",
            [
                "C1 5550100 1 129.80 2024-04-10",
                "C2 REDACTED 2 147.00 2024-04-01",
                "C3 5550100 0 0.00 None",
                "C4 5550100 0 0.00 None",
            ],
        ),
        (
            "SELECT * FROM vw_returns_analysis ORDER BY total_value",
            [
                "None Unknown Product RETURNED None 1 94.50",
                "Home Kettle CANCELLED LATE 1 120.00",
            ],
        ),
        (
            "SELECT * FROM vw_channel_payment_mix ORDER BY payment_mode",
            [
                "STORE CARD 3 365.80 42.86",
                "STORE CASH 1 120.00 14.29",
                "STORE UPI 3 199.50 42.86",
            ],
        ),
        (
            "SELECT batch_date, status, duration_seconds > 0 FROM vw_etl_batch_status",
            ["2024-04-11 SUCCESS True", "2024-04-10 SUCCESS True", "None SUCCESS True"],
        ),
    ],
)
def test_views(shop, statement, expected):
    assert query_as_strings(shop, statement) == expected


@pytest.mark.parametrize("incoming", ["incoming", "missing"])
def test_nothing_is_written_when_nothing_is_pending(spark, folder, incoming):
    paths_before = sorted((folder / "warehouse").rglob("*"))
    process_incoming(spark, str(folder / incoming), str(folder / "warehouse"))
    assert sorted((folder / "warehouse").rglob("*")) == paths_before


def test_folder_with_only_unknown_files_is_marked_processed(spark, copy, tmp_path):
    batch_dir = tmp_path / "incoming/2024-05-01"
    batch_dir.mkdir(parents=True)
    (batch_dir / "notes.csv").touch()
    report = build_delivery_report(
        process_incoming(spark, str(batch_dir.parent), copy.root)
    )
    assert collect_tuples(report, "files_junk", "error_message")[-1] == (
        1,
        "No valid files found",
    )


def test_folder_with_mistyped_year_loads_as_late_batch(spark, copy, tmp_path):
    late_sale = make_sale(30, "2024-04-09 12:00:00", "C1,SKU1,ST1", KETTLE_AMOUNTS)
    write_csv_files(tmp_path / "incoming/0224-04-12", {SALES: [late_sale]})
    report = build_delivery_report(
        process_incoming(spark, str(tmp_path / "incoming"), copy.root)
    )
    assert collect_tuples(report, "batch_date", "net_appended")[0] == (
        date(224, 4, 12),
        Decimal(118),
    )


def test_second_initial_load_is_rejected(folder):
    with pytest.raises(FileExistsError):
        main(["initial-load", str(folder / "warehouse"), str(folder / "extracts")])


def test_fact_load_and_totals_refresh_are_idempotent(copy):
    for _ in range(2):
        with copy.run() as run:
            steps.append_facts(run)
            refresh_monthly_totals(run)
    assert copy.read(FACT).count() == 7
    assert copy.read(MONTHLY_REFRESHES).count() == 3
    assert sorted(collect_tuples(copy.read(MONTHLY_TOTALS))) == [
        ("2024-03", 2, Decimal("212.50")),
        ("2024-04", 5, Decimal("472.80")),
    ]


def test_reload_raw_overwrites_all_landed_rows(spark, folder, copy):
    main(["reload-raw", copy.root, str(folder / "extracts")])
    assert bag(Warehouse(spark, copy.root).read(RAW[SALES]), "batch_date") == {
        (None,): 6
    }


@pytest.mark.parametrize(
    ("command", "arguments", "printed"),
    [
        ("check", [], "385.00"),
        ("status", [], "685.30"),
        ("sql", ["SELECT sum(net_amount) FROM staging_sales_transaction"], "685.30"),
        ("deliveries", [], "300.30"),
        ("faults", [], "cut off"),
        ("gaps", [], "last_status"),
        ("refresh-totals", [], "472.80"),
        ("rebuild-facts", [], "dimension"),
        ("unused-folders", [], "dw/dim_customer_current/part="),
    ],
)
def test_commands_print_their_result(copy, capsys, command, arguments, printed):
    main([command, copy.root, *arguments])
    assert printed in capsys.readouterr().out


def test_output_option_writes_full_result(spark, shop, tmp_path):
    output_dir = str(tmp_path / "result")
    statement = "SELECT -sales_id FROM dw_fact_sales"
    main(["--rows", "1", "--output", output_dir, "sql", shop.root, statement])
    assert spark.read.parquet(output_dir).count() == 7


def test_profile_detects_seeded_data_quality_issues(spark, shop, tmp_path):
    main(["--as-of", "2024-04-10", "profile", shop.root, str(tmp_path)])
    expected_issues = {
        ("store_value_checks", "store_id"): {"ST2"},
        ("product_value_checks", "product_code"): {"SKU2"},
        ("net_amount_check", "sales_id"): {"4"},
        ("sale_before_opening", "sales_id"): {"2"},
        ("orphan_counts", "orphan_stores"): {1},
    }
    for (report, column), expected in expected_issues.items():
        report_df = spark.read.parquet(str(tmp_path / report))
        assert {row[column] for row in report_df.collect()} == expected


def doubled(rows):
    return rows.union(rows)


@pytest.mark.parametrize(
    ("table", "damage", "check", "complaint"),
    [
        (
            CURRENT_MEMBERS[CUSTOMER],
            doubled,
            lambda run: checks.verify_dimension(run, CUSTOMER),
            "current rows",
        ),
        (
            CURRENT_MEMBERS[STORE],
            lambda rows: rows.filter("store_id <> 'ST1'"),
            lambda run: checks.verify_dimension(run, STORE, run.read(STAGING[STORES])),
            "2 members instead of 3",
        ),
        (
            CURRENT_MEMBERS[STORE],
            lambda rows: rows.filter("store_id <> 'ST1'"),
            lambda run: checks.verify_constraints(
                checks.find_constraint_violations(run)
            ),
            "'store_fk': 3",
        ),
        (
            STAGING[STORES],
            doubled,
            lambda run: checks.verify_staging(run, STORES, run.read(RAW[STORES])),
            "only 2 keys",
        ),
        (
            STAGING[STORES],
            lambda rows: rows.limit(1),
            lambda run: checks.verify_staging(run, STORES, run.read(RAW[STORES])),
            "not the 4 raw ones",
        ),
        (
            FACT,
            lambda rows: rows.withColumn("net_amount", F.lit(1)),
            lambda run: checks.verify_facts(run.read(STAGING[SALES]), run.read(FACT)),
            "7 facts worth 7.00 for 7 sales worth 685.30",
        ),
        (
            DIM_DATE,
            lambda rows: rows.filter("date_key <> 20000229"),
            lambda run: checks.verify_calendar(
                run, count_sales_per_day(run.read(STAGING[SALES])), BATCH_DATE
            ),
            "24105 rows for 24106 days",
        ),
    ],
)
def test_failed_check_prevents_commit_of_corrupt_data(
    copy, table, damage, check, complaint
):
    parts_before = copy.parts(table)
    with pytest.raises(checks.CheckFailedError, match=complaint), copy.run() as run:
        run.replace(table, damage(run.read(table)))
        check(run)
    assert Warehouse(copy.spark, copy.root).parts(table) == parts_before
