"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Deduplication: documents with identical shingle sets are collapsed into a single node.
2. Prefix filtering: each sketch is split into signatures, per size band. Signatures are counted
   across the corpus, and each node keeps only as many of its rarest as the pigeonhole principle
   requires. Boilerplate shared by many documents therefore generates no candidates, and nodes
   without a near-duplicate are filtered out.
3. Blocking: the remaining nodes are bucketed by one of their signatures into bounded-size blocks,
   which are joined on their signatures. Each matching pair of blocks is a tile. Dense clusters of
   similar texts are packed into full blocks, since a block is shuffled once for each of its tiles.
4. Verification: each tile prunes pairs by sketch Hamming distance and verifies the rest.

There are no false negatives. Shingles are identified by 64-bit hashes. Texts are scanned four times
but never shuffled, and shingles are shuffled only for the nodes that reach step 3.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.parity_sketch import (
    ShingleSets,
    SimilarityConfig,
    find_similar_pairs,
)
from tillhouse.llm.support.arrays import lengths_to_offsets, to_binary_array
from tillhouse.llm.support.frames import (
    broadcast_if_small,
    hash_partition_id,
    eager_shuffle_cleanup,
    small_arrow_batches,
)
from tillhouse.llm.support.links import (
    TILE_SUMMARY_SCHEMA,
    assign_components,
    summarize_tile,
)
from tillhouse.llm.support.texts import select_id_and_text, iter_text_blocks
from tillhouse.llm.support.workers import Batches, map_batches
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import Scratch

NODES_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 1 << 18
# A bucket with at least this many nodes absorbs buckets that share a signature, one hop per pass.
DENSE_BUCKET_NODES = 32
BUCKET_MERGE_PASSES = 2

# Distinguishes the texts of rows with duplicate ids.
_TEXT_HASH_EXPR = "hash(text)"


def cluster_by_jaccard(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `n_links` and `component_id`.

    `n_links` counts the other documents at or above the similarity threshold, and `component_id`
    is the lowest id in the document's connected component. The full text is split into words on
    ASCII whitespace, with A to Z lowercased. A text with too few words becomes a single shingle.
    A null text, or one with no words, has no shingles and no links.

    Rows with a null id are dropped. Rows with the same id are treated as one document, with one of
    their texts chosen by hash. Empty input returns an empty DataFrame.
    """
    clusters = _compute_clusters(docs, similarity, Scratch(docs.sparkSession))
    return clusters.select("doc_id", "n_shingles", "n_links", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each `cluster_by_jaccard` cluster, with all its columns.

    At most one row is kept per id. Rows with a null id belong to no cluster and are all kept.
    """
    scratch = Scratch(docs.sparkSession)
    clusters = _compute_clusters(docs, similarity, scratch)
    clusters = clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    affected = clusters.filter(~F.col("kept") | (F.col("rows") > 1))
    affected = scratch.save(affected.select("doc_id", "version", "kept"))

    rows = docs.select(
        "doc_id", F.expr(_TEXT_HASH_EXPR).alias("version"), F.struct("*").alias("row")
    )
    unaffected = rows.join(broadcast_if_small(affected), "doc_id", "left_anti")
    retained_keys = broadcast_if_small(affected.filter("kept"))
    duplicate_rows = rows.join(retained_keys, ["doc_id", "version"], "left_semi")
    return unaffected.unionByName(duplicate_rows.dropDuplicates(["doc_id"])).select(
        "row.*"
    )


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    texts = select_id_and_text(docs, F.expr(_TEXT_HASH_EXPR).alias("version")).filter(
        "doc_id IS NOT NULL"
    )
    with eager_shuffle_cleanup(docs.sparkSession), small_arrow_batches(
        docs.sparkSession
    ):
        members = scratch.save(_group_identical_sets(texts, similarity, scratch))
        nodes = members.filter(F.col("doc_id") == F.col("node"))
        prefixes = scratch.save(_select_prefixes(texts, nodes, similarity, scratch))
        buckets = _merge_buckets(
            scratch.save(_assign_buckets(prefixes, nodes)), prefixes, scratch
        )
        placed = scratch.save(_assign_blocks(buckets))
        tiles = scratch.save(_tiles(prefixes, placed))
        tile_blocks = tiles.select(
            F.explode(F.array("left", "right")).alias("block")
        ).distinct()
        candidates = scratch.save(placed.join(tile_blocks, "block", "left_semi"))
        blocks = scratch.save(_blocks(texts, candidates, similarity))
        block_pairs = tiles.join(blocks.toDF("left", "left_nodes"), "left").join(
            blocks.toDF("right", "right_nodes"), "right"
        )
        summaries = map_batches(
            block_pairs, partial(_verify_candidates, similarity), TILE_SUMMARY_SCHEMA
        )
        return assign_components(members, summaries, scratch)


def _group_identical_sets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Tag each document with the lowest id (`node`) and count (`copies`) for its shingle set."""

    def compute_digests(batches: Batches) -> Batches:
        for rows, block in iter_text_blocks(batches):
            sets = ShingleSets.of(block, similarity.words)
            digests = map(
                xxhash.xxh3_128_digest, np.split(sets.hashes, sets.offsets[1:-1])
            )
            rows = rows.drop_columns("text").append_column(
                "n_shingles", pa.array(sets.sizes)
            )
            yield rows.append_column("digest", pa.array(digests, pa.binary()))

    doc_digests = scratch.save(
        map_batches(
            texts,
            compute_digests,
            "doc_id long, version int, n_shingles long, digest binary",
        )
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("version", "n_shingles", "digest")).alias("set"),
            F.count("*"),
        )
        .toDF("doc_id", "set", "rows")
        .select("doc_id", "set.*", "rows")
    )
    duplicate_sets = scratch.save(
        doc_digests.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    defaults = {
        "node": F.coalesce("node", "doc_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return (
        lookup_join(doc_digests, duplicate_sets, ["digest"])
        .withColumns(defaults)
        .drop("digest")
    )


def _select_prefixes(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return each node's rarest signatures with their `frequency`, omitting any that occur once."""

    def emit_signatures(batches: Batches) -> Batches:
        for _, block in iter_text_blocks(batches):
            signatures = ShingleSets.of(block, similarity.words).signatures(similarity)
            yield pa.record_batch({"signature": signatures.signature})

    def emit_doc_signatures(batches: Batches) -> Batches:
        for rows, block in iter_text_blocks(batches):
            signatures = (
                ShingleSets.of(block, similarity.words).signatures(similarity)._asdict()
            )
            keys = rows.drop_columns("text").take(signatures.pop("owner"))
            yield pa.record_batch(
                {**dict(zip(keys.column_names, keys.columns)), **signatures}
            )

    shared_signatures = scratch.save(
        map_batches(texts.select("text"), emit_signatures, "signature long")
        .groupBy("signature")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    schema = "doc_id long, version int, band long, spare long, signature long"
    frequency_window = Window.partitionBy("doc_id", "version", "band").orderBy(
        F.desc("frequency"), "signature"
    )
    # A semi join with the nodes would be pushed down and shuffle every signature a second time.
    return (
        map_batches(texts, emit_doc_signatures, schema)
        .join(shared_signatures, "signature")
        .join(nodes.select("doc_id", "version"), ["doc_id", "version"])
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .filter(F.col("rank") > F.col("spare"))
        .select("doc_id", "signature", "frequency")
    )


def _assign_buckets(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign a bucket (`home`) to each node that has a signature to join on.

    The bucket key is one of the node's signatures, chosen by a frequency-weighted MinHash.
    Near-duplicates therefore tend to share a bucket, so each node is shuffled to few tiles.
    """
    priority = F.log((F.shiftrightunsigned("signature", 11) + 1) / 2.0**53) / F.col(
        "frequency"
    )
    return (
        prefixes.groupBy("doc_id")
        .agg(F.max(F.struct(priority, "signature"))["signature"].alias("home"))
        .join(nodes, "doc_id")
    )


def _merge_buckets(
    buckets: DataFrame, prefixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge each bucket into the largest dense bucket it shares a signature with, if any.

    Heavily edited copies of a text each hash to their own bucket. Without merging, the whole dense
    bucket would be shuffled to each of them. Bucketing only affects where a pair is compared, not
    whether it is.
    """
    for _ in range(BUCKET_MERGE_PASSES):
        dense_buckets = scratch.save(
            buckets.groupBy("home").count().filter(F.col("count") >= DENSE_BUCKET_NODES)
        )
        if dense_buckets.isEmpty():
            break
        dense_nodes = buckets.join(broadcast_if_small(dense_buckets), "home")
        dense_nodes = dense_nodes.select(
            "doc_id", F.struct("count", "home").alias("crowd")
        )
        largest = F.max("crowd").alias("crowd")
        targets = scratch.save(
            prefixes.join(broadcast_if_small(dense_nodes), "doc_id")
            .groupBy("signature")
            .agg(largest)
        )
        targets_by_doc = prefixes.join(
            broadcast_if_small(targets), "signature"
        ).groupBy("doc_id")
        merges = (
            targets_by_doc.agg(largest)
            .join(buckets, "doc_id")
            .groupBy("home")
            .agg(largest)
        )
        merged = lookup_join(buckets, merges, ["home"])
        merged = merged.withColumn("home", F.coalesce("crowd.home", "home"))
        buckets = scratch.save(merged.drop("crowd"))
    return buckets


def _assign_blocks(buckets: DataFrame) -> DataFrame:
    """Assign each node a `block` based on its bucket, salting oversized buckets to split them."""
    load = F.greatest(
        F.count("*") / NODES_PER_BLOCK, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    oversized = (
        buckets.groupBy("home")
        .agg(F.ceil(load).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    block = F.xxhash64(
        "home", hash_partition_id(F.coalesce("parts", F.lit(1)), "doc_id")
    )
    return lookup_join(buckets, oversized, ["home"]).select(
        "doc_id", "version", "copies", block.alias("block")
    )


def _tiles(prefixes: DataFrame, placed: DataFrame) -> DataFrame:
    """Return the distinct block pairs in which two nodes share a signature."""
    block_signatures = (
        prefixes.join(placed, "doc_id").groupBy("signature", "block").count()
    )
    left, right = F.col("left"), F.col("right")
    return (
        block_signatures.toDF("signature", "left", "holders")
        .join(block_signatures.toDF("signature", "right", "right_holders"), "signature")
        .filter(
            (left < right) | (left == right) & (F.least("holders", "right_holders") > 1)
        )
        .select(left, right)
        .distinct()
    )


def _blocks(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per block, with the shingles of its nodes."""

    def compute_shingles(batches: Batches) -> Batches:
        for rows, block in iter_text_blocks(batches):
            shingles = to_binary_array(*ShingleSets.of(block, similarity.words))
            yield rows.drop_columns("text").append_column("shingles", shingles)

    candidate_texts = texts.join(broadcast_if_small(candidates), ["doc_id", "version"])
    candidate_texts = candidate_texts.select("block", "doc_id", "copies", "text")
    return (
        map_batches(
            candidate_texts,
            compute_shingles,
            "block long, doc_id long, copies long, shingles binary",
        )
        .dropDuplicates(["doc_id"])
        .groupBy("block")
        .agg(F.collect_list(F.struct("doc_id", "copies", "shingles")).alias("nodes"))
    )


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        summaries = []
        tiles = zip(
            batch["left"], batch["right"], batch["left_nodes"], batch["right_nodes"]
        )
        for left, right, *nodes in tiles:
            ids, copies, sets = zip(*(_unpack_block(side.values) for side in nodes))
            pair_mask = (ids[0][:, None] < ids[1]) | (left != right)
            summaries.append(
                summarize_tile(
                    ids, copies, find_similar_pairs(*sets, pair_mask, similarity)
                )
            )
        yield pa.concat_batches(summaries)


def _unpack_block(nodes: pa.StructArray) -> tuple[np.ndarray, np.ndarray, ShingleSets]:
    ids, copies, shingles = nodes.flatten()
    sets = [np.frombuffer(content, np.uint64) for content in shingles.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(hashes) for hashes in sets]))
    return ids.to_numpy(), copies.to_numpy(), ShingleSets(np.concatenate(sets), offsets)
