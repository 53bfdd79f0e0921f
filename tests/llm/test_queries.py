"""Test the corpus queries and pipeline on the sample tables."""

import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    library_ids,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.support.expected import assert_matches_sql, connect
from tests.support.rows import bag, collect_tuples
from tillhouse.llm import expected_sql, queries
from tillhouse.llm.parity_sketch import SimilarityConfig

pytestmark = pytest.mark.usefixtures("compiled")

SCHEMAS = {
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.vector_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.token_file_contents: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.text_duplicates: (
        "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint"
    ),
    queries.packing_layout: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    ),
    queries.document_languages: (
        "doc_id bigint, held_out boolean, lang_pred string, score double, n_spans int"
    ),
    queries.perplexities: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, perplexity double"
    ),
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, "
        "first_position double"
    ),
}


@pytest.fixture(scope="module")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def result(spark, data_dir):
    def run_query(query):
        df = query(spark, data_dir)
        assert ", ".join(map(" ".join, df.dtypes)) == SCHEMAS[query]
        return df

    return run_query


@pytest.fixture
def table(spark, data_dir):
    return lambda name: queries.read_table(spark, data_dir, name)


def share(df, condition) -> float:
    return df.agg(F.avg(condition.cast("int"))).first()[0]


def test_nearest_vectors(result, data_dir):
    assert_matches_sql(
        result(queries.nearest_vectors), data_dir, expected_sql.NEAREST_VECTORS_SQL
    )


def test_text_duplicates(result, data_dir):
    assert_matches_sql(
        result(queries.text_duplicates), data_dir, expected_sql.TEXT_DUPLICATES_SQL
    )


def test_vector_duplicates(result, data_dir):
    expected = connect(data_dir).sql("""
        SELECT a.vec_id, count(*) - 1
        FROM embeddings a JOIN embeddings b USING (label)
        WHERE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.93
        GROUP BY a.vec_id
    """)
    actual = result(queries.vector_duplicates)
    assert bag(actual, "vec_id", "n_links") == Counter(expected.fetchall())


def test_perplexities_beat_unigram_baseline_on_held_out_texts(result, data_dir):
    actual = sorted(result(queries.perplexities).collect())
    expected = sorted(connect(data_dir).sql(expected_sql.UNIGRAM_SCORES_SQL).fetchall())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
    assert all(row.score < 0 for row in actual)


def test_token_counts_and_files(result, table):
    expected_counts = []
    expected_contents = []
    start = 0
    for doc_id, text in sorted(collect_tuples(table("documents"), "doc_id", "text")):
        ids = library_ids(queries.BYTE_TOKENIZER, text)
        serialized = b"".join(token_id.to_bytes(4, "little") for token_id in (*ids, 2))
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        expected_contents.append((doc_id, start, len(ids) + 1, zlib.crc32(serialized)))
        start += len(ids) + 1
    assert sorted(collect_tuples(result(queries.token_counts))) == expected_counts
    assert (
        sorted(collect_tuples(result(queries.token_file_contents))) == expected_contents
    )


def test_packing_has_low_padding_overhead(result):
    sequence_lengths = (
        result(queries.packing_layout)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("used"))
    )
    max_length, mean_length = sequence_lengths.agg(F.max("used"), F.avg("used")).first()
    assert max_length <= 4096 and mean_length > 0.98 * 4096


def test_quality_accuracy_on_held_out_documents(result, table):
    predictions = (
        result(queries.quality_scores)
        .filter("held_out")
        .join(table("labels"), "doc_id")
    )
    assert share(predictions, F.col("predicted") == F.col("quality")) >= 0.97


def test_language_accuracy_on_held_out_documents(result, table):
    predictions = (
        result(queries.document_languages)
        .filter("held_out")
        .join(table("documents"), "doc_id")
    )
    assert share(predictions, F.col("lang_pred") == F.col("lang")) >= 0.98


def test_source_mix_meets_targets(result, table):
    mix_df = result(queries.source_mix).join(table("documents"), "doc_id")
    source_stats = (
        mix_df.groupBy("source", "target").agg(F.sum("taken"), F.max("size")).collect()
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for _, target, sampled_size, max_size in source_stats
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        mix_df.agg(F.sum("size")).first()[0]
    )


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, data_dir, table, scratch
):
    edge_case_rows = [(*row, "en", None, None) for row in EDGE_CASE_ROWS]
    edge_case_df = documents(
        spark, edge_case_rows, "lang string, source string, n_chars bigint"
    )
    docs = with_conflicting_columns(table("documents")).unionByName(edge_case_df)
    stage_dfs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == stage_dfs["input"].dtypes
        stage_dfs[name] = docs = scratch.save(stage(spark, docs, data_dir))

    labeled_df = table("labels").join(stage_dfs["quality"], "doc_id", "left")
    assert (
        share(labeled_df, F.col("text").isNotNull() == (F.col("quality") == 1)) >= 0.99
    )
    assert (
        share(stage_dfs["language"], F.coalesce("text", F.lit("")).rlike(r"\p{L}")) == 1
    )
    assert stage_dfs["language"].count() >= 0.99 * stage_dfs["quality"].count()

    has_id = "doc_id IS NOT NULL"
    clusters = brute_force_jaccard_clusters(
        collect_tuples(stage_dfs["language"].filter(has_id), "doc_id", "text"),
        SimilarityConfig(),
    )
    deduped_ids = bag(stage_dfs["near_duplicates"].filter(has_id), "doc_id")
    assert deduped_ids == {(component_id,): 1 for *_, component_id in clusters} and len(
        deduped_ids
    ) < len(clusters)

    sampled_ids = bag(stage_dfs["mixing"].filter(has_id), "doc_id")
    assert (
        sampled_ids.keys() < deduped_ids.keys() and 1 < max(sampled_ids.values()) <= 3
    )
    assert (
        bag(stage_dfs["packing"].filter(has_id).filter("start = 0"), "doc_id")
        == sampled_ids
    )


def test_pipeline_runs_on_empty_tables(spark, table, tmp_path):
    for name in ("documents", "labels"):
        table(name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
