"""Near-duplicate detection for embeddings, using an inverted multi-index with exact verification.

Identical vectors are first collapsed into one node. Each node is indexed and shuffled to the cells
it probes. Within a cell, query nodes ("visitors") are compared with the nodes indexed there
("residents") in tiles of bounded size, so a skewed cell is split across as many tasks as needed.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.multi_index import MultiIndex, unit_rows
from tillhouse.llm.support.arrays import to_list_array, to_matrix
from tillhouse.llm.support.frames import (
    bounded_sample,
    hash_partition_id,
    is_finite_vector,
    deduplicate_by_id,
)
from tillhouse.llm.support.links import (
    TILE_SUMMARY_SCHEMA,
    assign_components,
    summarize_tile,
)
from tillhouse.llm.support.workers import Batches, map_batches, map_groups
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import Scratch

# Caps the index training sample at 16 MB, e.g. 32,768 vectors of 64 dimensions.
SAMPLE_COMPONENTS = 1 << 21
NODES_PER_CELL = 64
NODES_PER_BLOCK = 1024

_SAMPLE_PER_CODEWORD = 16
_ROWS_PER_STEP = 1024
_log = logging.getLogger(__name__)


def deduplicate_vectors(
    vectors_df: DataFrame,
    threshold: float,
    *,
    within: str | None = None,
    target_recall: float = 0.97,
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per vector.

    Two vectors are linked if the index makes them a candidate pair and their double-precision
    cosine similarity is at least `threshold`, so there are no false positives. Recall is about
    `target_recall` at the threshold and higher for more similar pairs. `component_id` is the lowest
    id in the connected component, and that vector is flagged as `kept`. The index is fitted on a
    sample of at most `sample_components` scalar values.

    Vectors are compared only if they have the same dimension and, when `within` is set, the same
    value in that column. A vector gets no links if that value is null, or if the vector is null,
    empty, all zeros or has a null or non-finite element. Otherwise, identical vectors are always
    linked. Rows with a null id are dropped, duplicate ids keep the row that sorts first, and empty
    input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    scratch = Scratch(vectors_df.sparkSession)
    vector = F.col("embedding")
    label = F.lit(0) if within is None else F.col(within)
    df = vectors_df.select("vec_id", vector, label.alias("label"))
    df = scratch.save(deduplicate_by_id(df, "vec_id"))
    is_valid = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    nodes_df = scratch.save(
        df.filter(is_valid & F.col("label").isNotNull())
        .groupBy("label", vector)
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("space", F.struct("label", F.size(vector).alias("width")))
    )

    duplicates_df = nodes_df.filter(F.col("copies") > 1).drop("space")
    members_df = lookup_join(df, duplicates_df, ["label", "embedding"]).select(
        "vec_id",
        F.coalesce("node", "vec_id").alias("node"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
    if nodes_df.isEmpty():
        summaries_df = create_empty_df(vectors_df.sparkSession, TILE_SUMMARY_SCHEMA)
    else:
        indexed_df = scratch.save(
            _build_index(nodes_df, threshold, target_recall, sample_components)
        )
        summaries_df = _compare_in_cells(indexed_df, threshold, scratch)
    components_df = assign_components(scratch.save(members_df), summaries_df, scratch)
    return components_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _build_index(
    nodes_df: DataFrame, threshold: float, target_recall: float, sample_components: int
) -> DataFrame:
    """Fit an index sized for the largest `space` group and add the `cells` each node probes."""
    space_counts_df = nodes_df.groupBy("space").count()
    max_nodes, max_dim = space_counts_df.agg(
        F.max("count"), F.max("space.width")
    ).first()
    sample_size = max(sample_components // max_dim, 4 * _SAMPLE_PER_CODEWORD)
    sample = bounded_sample(nodes_df, sample_size, "node").select("embedding").toArrow()
    sample = unit_rows(to_matrix(sample["embedding"].combine_chunks(), max_dim))
    num_codewords = min(
        math.isqrt(max_nodes // NODES_PER_CELL), len(sample) // _SAMPLE_PER_CODEWORD
    )
    index = MultiIndex.fit(
        sample, min(num_codewords + 2, len(sample)), threshold, target_recall
    )
    _log.info(
        "Each vector visits %d cells, for a recall of %.3f", index.visits, index.recall
    )

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                chunk = batch.slice(start, _ROWS_PER_STEP)
                cells = index.visited_cells(
                    unit_rows(to_matrix(chunk["embedding"], max_dim))
                )
                offsets = np.arange(len(chunk) + 1) * index.visits
                yield chunk.append_column(
                    "cells", to_list_array(cells.ravel().astype(np.int32), offsets)
                )

    nodes_df = nodes_df.drop("label")
    return map_batches(
        nodes_df, assign_cells, f"{nodes_df.schema.toDDL()}, cells array<int>"
    )


def _compare_in_cells(
    indexed_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    cell_keys = ["space", "cell"]
    probes_df = indexed_df.select("*", F.posexplode("cells").alias("step", "cell"))
    skewed_cells_df = scratch.save(
        probes_df.groupBy(*cell_keys)
        .agg(
            F.ceil(F.count("*") / NODES_PER_BLOCK).alias("visitor_blocks"),
            F.ceil(F.count_if(F.col("step") == 0) / NODES_PER_BLOCK).alias(
                "resident_blocks"
            ),
        )
        .filter(F.col("visitor_blocks") > 1)
    )

    def assign_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
        block_counts = {
            side: F.greatest(f"{side}_blocks", F.lit(1)) for side in (role, other_role)
        }
        return lookup_join(df, skewed_cells_df, cell_keys).select(
            *indexed_df.columns,
            "cell",
            F.lit(role == "resident").alias("is_resident"),
            hash_partition_id(block_counts[role], "node").alias(f"{role}_block"),
            F.explode(F.sequence(F.lit(0), block_counts[other_role] - 1)).alias(
                f"{other_role}_block"
            ),
        )

    candidates_df = assign_tiles(
        indexed_df.withColumn("cell", F.col("cells")[0]), "resident", "visitor"
    )
    tiles_df = candidates_df.unionByName(assign_tiles(probes_df, "visitor", "resident"))
    tile_keys = [*cell_keys, "visitor_block", "resident_block"]
    return map_groups(
        tiles_df, tile_keys, partial(_verify_candidates, threshold), TILE_SUMMARY_SCHEMA
    )


def _verify_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Link a tile's query and candidate nodes by exact cosine similarity and summarise the links.

    If two nodes probe each other's cells, the link counts only where the lower id is the query.
    """
    sides = [
        tile.filter(pc.invert(tile["is_resident"])),
        tile.filter(tile["is_resident"]),
    ]

    def to_matrices(column: str) -> list[np.ndarray]:
        return [
            to_matrix(side[column].combine_chunks(), len(tile[column][0]))
            for side in sides
        ]

    ids, copies = (
        tuple(side[name].to_numpy() for side in sides) for name in ("node", "copies")
    )
    queries, candidates = map(unit_rows, to_matrices("embedding"))
    is_linked = queries @ candidates.T >= threshold
    if is_linked.any():
        query_cells, candidate_cells = to_matrices("cells")
        is_mutual = np.zeros_like(is_linked)
        for cells in candidate_cells.T:
            is_mutual |= query_cells[:, :1] == cells
        is_linked &= ~is_mutual | (ids[0][:, None] < ids[1])
    return pa.table(summarize_tile(ids, copies, is_linked))
