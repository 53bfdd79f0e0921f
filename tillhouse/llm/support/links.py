"""Cluster near-duplicates using the links found by a tiled similarity join.

A tile compares two blocks of bounded size. Instead of emitting the matching pairs, it emits one
row per linked node, with its link count and the smallest node id reachable within the tile. These
spanning edges always go through distributed connected components, however few there are.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import Scratch

TILE_SUMMARY_SCHEMA = "node long, root long, links long"


def summarize_tile(
    ids: tuple[np.ndarray, np.ndarray],
    copy_counts: tuple[np.ndarray, np.ndarray],
    adjacency: np.ndarray,
) -> pa.RecordBatch:
    """Return each linked node's root within the tile and link count, weighted by `copy_counts`."""
    nodes, codes = np.unique(np.concatenate(ids), return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    roots = _label_components(len(nodes), codes[rows], codes[len(ids[0]) + columns])
    link_counts = np.bincount(
        codes, np.concatenate([adjacency @ copy_counts[1], copy_counts[0] @ adjacency])
    )
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links].astype(np.int64),
        }
    )


def assign_components(
    members_df: DataFrame, summaries_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add `n_links` and `component_id` to rows that each belong to a `node` with `copies` rows."""
    summaries_df = scratch.save(summaries_df)
    edges_df = summaries_df.filter(F.col("node") != F.col("root")).select(
        "node", "root"
    )
    nodes_df = scratch.save(
        summaries_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges_df, scratch).drop("component_size"), "node")
    )
    return (
        lookup_join(members_df, nodes_df, ["node"])
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .withColumn("component_id", F.coalesce("component", "node"))
        .drop("node", "copies", "links", "component")
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node index with the smallest in its component, by hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
