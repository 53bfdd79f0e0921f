"""Test that retries are idempotent when a task fails after producing all its rows and files."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.rows import bag
from tillhouse.llm.jaccard_join import cluster_by_jaccard
from tillhouse.llm.kneser_ney import KneserNeyModel
from tillhouse.llm.packing import chunk_documents, pack_chunks
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.support.encoder import get_tokenizer_path
from tillhouse.llm.token_files import read_token_files, write_token_files


def token_files(docs: DataFrame, folder: str) -> DataFrame:
    write_token_files(docs, folder, get_tokenizer_path(BYTE_TOKENIZER), end_id=2)
    return read_token_files(docs.sparkSession, folder)


def perplexities(docs: DataFrame, folder: str) -> DataFrame:
    return KneserNeyModel.train(docs, folder, order=2).score(docs)


def packing(docs: DataFrame, _folder: str) -> DataFrame:
    chunks = chunk_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), max_length=64, end_id=2
    )
    return pack_chunks(chunks, max_length=64)


def near_duplicates(docs: DataFrame, _folder: str) -> DataFrame:
    return cluster_by_jaccard(docs)


@pytest.mark.parametrize("job", [token_files, perplexities, packing, near_duplicates])
def test_task_retries_are_idempotent(spark, scratch, tmp_path, monkeypatch, job):
    rows = [
        (i, f"{generate_text(random.Random(i % 7), 60)} {i % 3}") for i in range(30)
    ]
    docs = scratch.save(documents(spark, [*rows, *EDGE_CASE_ROWS]))
    expected = bag(job(docs, str(tmp_path / "first")))
    original_map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df: DataFrame, func, schema: str) -> DataFrame:
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "lost").touch()
                raise OSError("A loss that is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    assert bag(job(docs, str(tmp_path / "second"))) == expected
    assert expected and (tmp_path / "lost").exists()
