"""Test that streaming matches batch across restarts, input splits and replayed micro-batches."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.expected import assert_matches_sql
from tests.support.messy_feeds import BATCH_DATES
from tests.support.rows import bag
from tillhouse.jobs.audit import read_batch_log
from tillhouse.jobs.totals import read_daily_store_revenue
from tillhouse.model.dimensions import DIMENSIONS
from tillhouse.model.feeds import FEEDS, LOAD, PRODUCTS, SALES
from tillhouse.model.tables import (
    FACT,
    PRICE_CHANGES,
    REJECTS,
    SALES_FIELD_DEFECTS,
    STAGING,
    STORE_REVENUE_ADDITIONS,
)
from tillhouse.plans.history import FeedHistory
from tillhouse.plans.pricing import price_changes
from tillhouse.plans.reconciliation import fact_reconciliation
from tillhouse.plans.stores import daily_revenue
from tillhouse.queries.sql import build_expected_sql
from tillhouse.sources.feeds import is_in_loads, filter_by_loads, read_feeds
from tillhouse.sources.landing import (
    write_to_landing,
    select_feed_rows,
    stream_landing_rows,
)
from tillhouse.streaming import loads, rows

OLDEST_FIRST = ([None, BATCH_DATES[0]], BATCH_DATES[1:])
NEWEST_FIRST = OLDEST_FIRST[::-1]


@pytest.fixture
def replay(spark, messy_dir, tmp_path):
    """Run a stream once per load group, then rerun it as if it crashed before its last commit."""

    def run(feeds, start_query, load_groups=OLDEST_FIRST):
        landing_dir = str(tmp_path / "landing")
        raw_feeds = read_feeds(spark, messy_dir, feeds)

        def process_available():
            landing_df = stream_landing_rows(spark, landing_dir)
            start_query(
                landing_df if len(feeds) > 1 else select_feed_rows(landing_df, *feeds)
            ).awaitTermination()

        for index, load_group in enumerate(load_groups):
            write_to_landing(
                spark, filter_by_loads(raw_feeds, load_group), landing_dir, str(index)
            )
            process_available()
        (last_commit,) = tmp_path.rglob(f"commits/{len(load_groups) - 1}")
        delete_commit(last_commit)
        process_available()
        assert last_commit.exists()

    return run


def delete_commit(commit: Path) -> None:
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def test_warehouse_stream(replay, warehouse, messy_dir):
    replay(FEEDS, lambda landing_df: loads.update_warehouse(landing_df, warehouse))
    batch_log = read_batch_log(warehouse).filter(F.col(LOAD).isNotNull())
    assert_matches_sql(batch_log, messy_dir, build_expected_sql("backlog_catch_up"))
    reconciled = fact_reconciliation(
        warehouse.read(STAGING[SALES]), warehouse.read(FACT)
    )
    assert_matches_sql(reconciled, messy_dir, build_expected_sql("fact_reconciliation"))


def test_sales_staging_stream(replay, warehouse, messy_dir):
    replay([SALES], lambda sales: loads.stage_sales(sales, warehouse))
    assert_matches_sql(
        warehouse.read(STAGING[SALES]),
        messy_dir,
        build_expected_sql("stage_sales_append"),
    )
    assert_matches_sql(
        warehouse.read(REJECTS[SALES]),
        messy_dir,
        build_expected_sql("sales_quarantine"),
    )


def test_store_revenue_stream(spark, replay, warehouse, messy_dir):
    replay([SALES], lambda sales: loads.aggregate_store_revenue(sales, warehouse))
    expected = bag(daily_revenue(FeedHistory(spark, messy_dir).lines()))
    assert expected
    assert bag(read_daily_store_revenue(warehouse)) == expected
    later_lines = (
        FeedHistory(spark, messy_dir).lines().filter(is_in_loads(OLDEST_FIRST[1]))
    )
    appended_revenue = warehouse.read_appended(STORE_REVENUE_ADDITIONS, after_run=1)
    assert bag(appended_revenue) == bag(daily_revenue(later_lines))


def test_price_stream(spark, replay, warehouse, messy_dir):
    single_load_groups = [[load] for load in (None, *BATCH_DATES)]
    replay(
        [PRODUCTS],
        lambda products: loads.track_price_changes(products, warehouse),
        single_load_groups,
    )
    expected = bag(price_changes(FeedHistory(spark, messy_dir).kept(PRODUCTS)))
    assert expected
    assert bag(warehouse.read(PRICE_CHANGES)) == expected


def test_defect_stream_handles_out_of_order_loads(replay, warehouse, messy_dir):
    replay([SALES], lambda sales: rows.monitor_defects(sales, warehouse), NEWEST_FIRST)
    counts = warehouse.read(SALES_FIELD_DEFECTS)
    assert_matches_sql(counts, messy_dir, build_expected_sql("stream_reject_monitor"))


def test_enrichment_stream_handles_out_of_order_loads(
    spark, replay, scratch, messy_dir, tmp_path
):
    history = FeedHistory(spark, messy_dir)
    output_dir = str(tmp_path / "enriched")
    members = {
        dimension: scratch.save(history.members(dimension)) for dimension in DIMENSIONS
    }
    historical_sales = history.raw(SALES)
    replay(
        [SALES],
        lambda sales: rows.enrich_sales(sales, members, historical_sales, output_dir),
        NEWEST_FIRST,
    )
    enriched = spark.read.parquet(output_dir)
    assert_matches_sql(
        enriched, messy_dir, build_expected_sql("stream_sales_enrichment")
    )
