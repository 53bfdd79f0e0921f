"""A streaming sink that writes each micro-batch to a warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import Trigger


def write_stream_to_warehouse(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch(batch_df, label)` for each micro-batch whose label has no committed run.

    Spark replays a micro-batch if the query stops between the warehouse commit and the checkpoint.
    The label makes the replay idempotent. If `process_batch` uses multiple runs, it must derive
    their labels from this one and skip committed runs itself. The checkpoint is stored in the
    warehouse folder to keep it with the data.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        if warehouse.has_run(label):
            # A stateful query must still consume the whole batch, or its state is not committed.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            process_batch(batch_df.persist(), label)
        finally:
            batch_df.unpersist()

    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
