"""Tests that landing-zone file drops are read in place, with the stream used only for discovery."""

from tests.support.rows import bag
from tests.support.small_shop import (
    BATCH_RECORDS,
    BATCH_DATE,
    INITIAL_RECORDS,
    make_raw_feeds,
)
from tillhouse.model.feeds import FEEDS, SALES
from tillhouse.sources.landing import (
    write_to_landing,
    read_micro_batch_feeds,
    stream_landing_folders,
)


def test_each_drop_is_read_once_and_from_its_own_files(spark, tmp_path):
    landing_dir = str(tmp_path / "landing zone")
    micro_batches = []
    for drop_name, loads in {
        "01": {None: INITIAL_RECORDS},
        "02": {BATCH_DATE: {SALES: BATCH_RECORDS[SALES]}},
    }.items():
        raw_feeds = make_raw_feeds(spark, loads)
        write_to_landing(spark, raw_feeds, landing_dir, drop_name)
        (
            stream_landing_folders(spark, landing_dir)
            .writeStream.foreachBatch(
                lambda batch_df, _: micro_batches.append(
                    read_micro_batch_feeds(spark, batch_df)
                )
            )
            .option("checkpointLocation", str(tmp_path / "checkpoint"))
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        assert [bag(micro_batches[-1][feed]) for feed in FEEDS] == [
            bag(raw_feeds[feed]) for feed in FEEDS
        ]
        (input_file,) = micro_batches[-1][SALES].inputFiles()
        assert f"drop={drop_name}/feed={SALES.name}" in input_file
    assert len(micro_batches) == 2
