"""Test every deterministic entry point against an independent reference SQL query."""

import inspect
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support.by_hand import replay_deliveries
from tests.support.expected import (
    assert_has_declared_columns,
    assert_matches_sql,
    connect,
)
from tests.support.rows import bag, get_physical_plan, collect_tuples
from tillhouse import queries
from tillhouse.model.dimensions import DIMENSIONS, UNKNOWN_ID
from tillhouse.model.feeds import FEEDS, SALES
from tillhouse.plans.facts import VERSION_NAMES
from tillhouse.plans.profiling import compute_sales_metrics, build_profile_reports
from tillhouse.queries import marts, sql
from tillhouse.sources.feeds import filter_by_loads, read_feeds

MODULES = [
    import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in iter_modules(queries.__path__)
]
ENTRY_POINTS = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ != sql.__name__
    and not name.startswith("_")
}
SQL_QUERY_NAMES = sorted(
    {
        file.name.removesuffix(".sql")
        for file in files(sql).iterdir()
        if file.name.endswith(".sql")
    }
    - {"shared_relations"}
)
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

ResultGetter = Callable[[str], DataFrame]


@pytest.fixture(scope="module")
def written_plans() -> dict[str, list[str]]:
    """Map each executed entry point to the physical plans of its Parquet writes."""
    return defaultdict(list)


@pytest.fixture(scope="module")
def result(spark, messy_dir, written_plans) -> ResultGetter:
    """Return a getter for entry point results on the messy tables. Each job runs once per module."""
    results = {}
    write_parquet = DataFrameWriter.parquet

    def get_result(name: str) -> DataFrame:
        def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
            written_plans[name].append(
                writer._df._jdf.queryExecution().sparkPlan().toString()
            )
            write_parquet(writer, path)

        if name not in results:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
                results[name] = ENTRY_POINTS[name](spark, messy_dir)
        return results[name]

    return get_result


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_reference_sql_on_messy_tables(result, messy_dir, name):
    assert_matches_sql(result(name), messy_dir, sql.build_expected_sql(name))


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_has_declared_columns_and_no_slow_operators(result, written_plans, name):
    assert_has_declared_columns(result(name), name)
    plans = "".join([get_physical_plan(result(name)), *written_plans[name]])
    assert not [operator for operator in SLOW_OPERATORS if operator in plans]


def test_out_of_order_delivery_outcomes_match_reference_replay(result, messy_dir):
    expected = replay_deliveries(messy_dir, lambda is_late, has_masters: True)
    assert sorted(collect_tuples(result("out_of_order_catch_up"))) == sorted(
        expected.attempts
    )
    assert {row[2:5:2] for row in expected.attempts} == {
        (False, "SUCCESS"),
        (True, "SUCCESS"),
        (True, "FAILED"),
    }


def test_late_sales_use_dimension_versions_as_of_sale_date(result, messy_dir):
    expected = replay_deliveries(
        messy_dir, lambda is_late, has_masters: is_late and not has_masters
    )
    actual = bag(
        result("late_sales_only_batch"), "sales_id", "delivery_id", *VERSION_NAMES
    )
    assert actual and actual == Counter(
        fact for fact in expected.facts if fact[1] is not None
    )


def test_versions_superseded_on_same_day_keep_their_facts(result, messy_dir):
    expected = replay_deliveries(messy_dir, lambda is_late, has_masters: not is_late)
    actual_df = result("same_day_second_change")
    columns = (
        "customer_id",
        "version_no",
        "delivery_id",
        "valid_from",
        "valid_to",
        "num_facts",
    )
    assert bag(actual_df.where("customer_key > 0"), *columns) == Counter(
        (
            key,
            version_no,
            version.delivery_id,
            version.valid_from,
            version.valid_to,
            version.facts,
        )
        for key, versions in expected.versions["customer"].items()
        for version_no, version in enumerate(versions, 1)
    )
    assert actual_df.where("is_empty AND delivery_id IS NOT NULL").count() > 0
    assert actual_df.agg(F.sum("num_facts")).first()[0] == len(expected.facts)


def test_views_reflect_new_batches_without_republishing(result):
    live_metrics = {
        (phase, view): metrics
        for phase, view, *metrics in collect_tuples(result("live_mart_views"))
    }
    phases = ("initial", "backlog", "latest")
    assert [live_metrics[phase, "vw_etl_batch_status"][0] for phase in phases] == [
        0,
        3,
        4,
    ]
    line_counts = [live_metrics[phase, "vw_channel_payment_mix"][1] for phase in phases]
    fact_counts = collect_tuples(
        result("fact_reconciliation").orderBy("batch_date"), "fact_rows"
    )
    assert line_counts == [
        sum(count for (count,) in fact_counts[:num_loads]) for num_loads in (1, 4, 5)
    ]
    for view, *metrics in collect_tuples(
        result("marts_publish").where("total_lines IS NOT NULL")
    ):
        assert live_metrics["latest", view] == metrics


@pytest.mark.parametrize(
    "name",
    [
        "backlog_catch_up",
        "mart_top_rows",
        "customer_summary",
        "raw_batch_append",
        "basket_affinity",
    ],
)
@pytest.mark.usefixtures("compiled")
def test_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        ENTRY_POINTS[name](spark, sample_dir), sample_dir, sql.build_expected_sql(name)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "stage_sales_append",
        "sales_quarantine",
        "customer_quarantine",
        "resent_sales_conflicts",
        "fact_sales_initial",
        "fact_rekey_backfill",
        "star_sales_extract",
        "stream_sales_enrichment",
        "load_quality_scorecard",
        "raw_batch_append",
    ],
)
def test_matches_reference_sql_with_salted_keys_and_no_broadcasts(
    spark, messy_dir, name
):
    assert_matches_sql(
        ENTRY_POINTS[name](spark, messy_dir), messy_dir, sql.build_expected_sql(name)
    )


def test_profile_index_lists_each_stored_report_and_feed(result, messy_dir):
    index = collect_tuples(result("raw_profile_report"))
    assert len(index) == 23
    assert {name for kind, name, _ in index if kind == "feed"} == {
        feed.name for feed in FEEDS
    }
    for kind, name, row_count in index:
        query = (
            sql.build_expected_sql(name)
            if kind == "report"
            else f"SELECT * FROM {name}"
        )
        assert row_count == len(connect(messy_dir).sql(query).fetchall()), name


def test_profile_reports_from_single_sales_pass_match_reference_sql(spark, messy_dir):
    feeds = read_feeds(spark, messy_dir)
    for name, report_df in build_profile_reports(
        feeds, compute_sales_metrics(feeds[SALES])
    ).items():
        assert_has_declared_columns(report_df, name)
        assert_matches_sql(report_df, messy_dir, sql.build_expected_sql(name))


def test_published_views_match_marts(spark, messy_dir):
    published_df = ENTRY_POINTS["marts_publish"](spark, messy_dir)
    totals = {view: metrics for view, *metrics in collect_tuples(published_df)}
    assert totals.pop("vw_etl_batch_status") == [12, None, None]
    assert len(totals) == 6
    for view in totals:
        assert_matches_sql(
            spark.table(view),
            messy_dir,
            sql.build_expected_sql(view.removeprefix("vw_")),
        )
    _, total_lines, total_value = totals["vw_monthly_sales_summary"]
    assert totals["vw_channel_payment_mix"][1:] == [total_lines, total_value]
    assert all(
        0 < metrics[1] <= total_lines and metrics[2] <= total_value
        for metrics in totals.values()
    )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_fact_keys_map_one_to_one_to_dimension_members(result, dimension):
    version_col = (
        f"{dimension.name}_valid_from" if dimension.keeps_history else F.lit(None)
    )
    key_mappings = set(
        collect_tuples(
            result("fact_sales_incremental"),
            dimension.key,
            dimension.natural_key,
            version_col,
        )
    )
    assert (
        len(key_mappings)
        == len({row[0] for row in key_mappings})
        == len({row[1:] for row in key_mappings})
    )
    assert all(
        key == -1 if natural_key == UNKNOWN_ID else key > 0
        for key, natural_key, _ in key_mappings
    )


def test_batch_ids_increase_with_batch_date(result):
    batch_ids = [
        batch_id
        for _, batch_id in sorted(
            collect_tuples(result("backlog_catch_up"), "batch_date", "batch_id")
        )
    ]
    assert batch_ids == sorted(set(batch_ids))


def test_only_refused_late_batches_have_error_message(result):
    outcomes = collect_tuples(result("late_batch_guard"), "status", "error_message")
    assert outcomes
    assert all(
        (status == "FAILED") == ("later date" in (message or ""))
        for status, message in outcomes
    )


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("monthly_sales_summary", ["year", "month_num"], False),
        ("store_performance", ["total_net_revenue"], True),
        ("product_performance", ["total_net_revenue"], True),
        ("returns_analysis", ["num_orders"], True),
        ("channel_payment_mix", ["num_transactions"], True),
        ("batch_status_report", ["batch_date", "started_at"], True),
    ],
)
def test_reports_are_sorted(result, name, columns, descending):
    sort_keys = [[row[column] for column in columns] for row in result(name).collect()]
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_profile_scan_prunes_unused_columns(result):
    assert "ReadSchema: struct<phone:string>" in get_physical_plan(
        result("phone_quality")
    )


def test_batch_date_filter_is_pushed_down_to_scan(spark, messy_dir):
    (batch_df,) = filter_by_loads(
        read_feeds(spark, messy_dir, [SALES]), [date(2025, 7, 7)]
    ).values()
    assert "EqualTo(batch_date,2025-07-07)" in get_physical_plan(batch_df)


def test_sales_are_partially_deduplicated_before_single_wide_shuffle(spark, messy_dir):
    plan = get_physical_plan(marts.monthly_sales_summary(spark, messy_dir))
    assert plan.count("hashpartitioning(_key") == 1
    assert "row_number(), 1, Partial" in plan
