"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` in a two-column edge list with its component's lowest node id and size.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. The first
    iteration ranks by id, which collapses a star centred on its lowest node in one step. Each later
    one ranks by a new hash, so even a chain of consecutive ids shrinks by a constant factor per
    iteration.
    """
    edges_df = scratch.save(edges_df.toDF("a", "b"))
    label_dfs: list[DataFrame] = []
    while not label_dfs or not edges_df.isEmpty():
        label_dfs.append(scratch.save(_choose_labels(edges_df, seed=len(label_dfs))))
        edges_df = scratch.save(_contract_edges(edges_df, label_dfs[-1]))

    labels_df = label_dfs.pop()
    for previous_df in reversed(label_dfs):
        joined_df = lookup_join(
            previous_df, labels_df.toDF("label", "final"), ["label"]
        )
        labels_df = joined_df.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    labels_df = scratch.save(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labels_df, components_df, ["label"]).drop("label")


def _choose_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))

    min_endpoint = F.least(build_sort_key("a"), build_sort_key("b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("label"))


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    joined_df = edges_df
    for side in ("a", "b"):
        joined_df = lookup_join(
            joined_df, labels_df.toDF(side, f"new_{side}"), [side], skew_like=edges_df
        )
    return (
        joined_df.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
