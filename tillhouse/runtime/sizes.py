"""Optimizer size estimates, used to choose between a simple plan and a scalable one."""

from pyspark.sql import DataFrame


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (conservative after a join) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
