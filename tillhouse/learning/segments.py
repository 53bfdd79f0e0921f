"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.plans.calendar import SALE_DATE
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import Scratch

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# Try several seeds: k-means can converge to a poor local optimum, such as a single-outlier cluster.
SEEDS = (1, 2, 3)


def compute_customer_rfm(
    lines: DataFrame, customer_ids: DataFrame, as_of: date
) -> DataFrame:
    """Compute RFM metrics for each known customer with sales on or before `as_of`."""
    return (
        lines.filter(F.col(SALE_DATE) <= as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(SALE_DATE)).alias("recency_days"),
            F.count("*").alias("frequency"),
            total("net_amount").alias("monetary"),
        )
        .join(customer_ids, "customer_id", "left_semi")
    )


def segment_customers(
    rfm: DataFrame, scratch: Scratch, num_segments: int = 5
) -> DataFrame:
    """Add a `segment` using k-means on standardized log RFM values. Segment 0 spends the least."""
    rfm = scratch.save(rfm)
    if rfm.isEmpty():
        return rfm.withColumn("segment", F.lit(0))

    log_rfm = rfm.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, RFM_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_rfm).transform(log_rfm)
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row")
        for seed in SEEDS
    )
    models = run_concurrently(
        rfm.sparkSession, *(partial(kmeans.fit, scaled) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    cluster_spend = [
        center[RFM_COLUMNS.index("monetary")] for center in best_model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return best_model.transform(scaled).select(*rfm.columns, segment.alias("segment"))
