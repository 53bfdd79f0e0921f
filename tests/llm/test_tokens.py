"""Test token counts, token files and packing against the tokenizer library's full-text output."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    library_ids,
    generate_long_text,
    generate_text,
)
from tests.support.rows import bag, make_df, settings, collect_tuples
from tillhouse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_patterns,
)
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.support.encoder import get_tokenizer_path
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)

RNG = random.Random(1)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (3 * i, generate_text(RNG, RNG.randrange(60)))
        for i in RNG.sample(range(300), 150)
    ),
]
LONG_ROW = (1, generate_long_text())

expected_ids = cache(library_ids)


@pytest.mark.parametrize("common", [0, 100, 10**6])
def test_token_counts_are_independent_of_broadcast_size(spark, common):
    rows = [*ROWS, LONG_ROW]
    counts_df = count_tokens(
        documents(spark, rows),
        get_tokenizer_path(BYTE_TOKENIZER),
        common_pre_tokens=common,
    )
    assert bag(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(expected_ids(BYTE_TOKENIZER, text)))
        for doc_id, text in rows
    )


def test_token_files_round_trip_ids_in_order(spark, tmp_path):
    rows = [*ROWS, LONG_ROW]
    output_dir = str(tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, rows),
            output_dir,
            get_tokenizer_path(BYTE_TOKENIZER),
            end_id=2,
        )
    # Simulate a partial file left by a failed task.
    (tmp_path / "000001-lost.tokens").write_bytes(b"half a file")

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert read_manifest(spark, output_dir).count() > 3
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert actual == Counter(
        (doc_id, *expected_ids(BYTE_TOKENIZER, text), 2) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(str(tmp_path / "000001-lost.tokens"))


def test_small_vocabulary_is_bit_packed_and_supports_random_access(spark, tmp_path):
    letters = "abcdefghijklmnopqrst"
    tokenizer = Tokenizer(
        models.WordLevel({letter: i for i, letter in enumerate(letters)}, "a")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(tokenizer_path := str(tmp_path / "small.json"))
    rng = random.Random(2)
    output_dir = str(tmp_path / "corpus")
    ids_by_doc = [rng.choices(range(20), k=rng.randrange(50)) for _ in range(40)]
    rows = [
        (2 * i, " ".join(letters[token_id] for token_id in ids))
        for i, ids in enumerate(ids_by_doc)
    ]
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_path, end_id=20, block_ids=16
    )

    all_ids = [token_id for ids in ids_by_doc for token_id in (*ids, 20)]
    ((file_name,),) = collect_tuples(read_manifest(spark, output_dir), "file")
    with TokenFile(f"{output_dir}/{file_name}") as token_file:
        assert token_file.bits == 5
        assert token_file.document(14).tolist() == [*ids_by_doc[7], 20]
        for _ in range(300):
            start, stop = sorted(rng.choices(range(len(all_ids) + 1), k=2))
            assert token_file.ids(start, stop).tolist() == all_ids[start:stop]
        with pytest.raises(KeyError):
            token_file.document(15)
        with pytest.raises(IndexError):
            token_file.ids(0, len(all_ids) + 1)


@pytest.mark.parametrize(
    ("rows", "limit"), [(ROWS, 96), ([LONG_ROW], 4096)], ids=["odd", "long"]
)
def test_each_token_is_packed_exactly_once(spark, rows, limit):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    chunks_df = chunk_documents(
        documents(spark, rows), tokenizer_path, max_length=limit, end_id=2
    )
    packed_df = pack_chunks(chunks_df, max_length=limit)
    sequences_df = assemble_sequences(packed_df, max_length=limit, pad_id=7)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    offsets = defaultdict(lambda: [0])
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == offsets[chunk.sequence_id][-1]
        offsets[chunk.sequence_id].append(chunk.offset + chunk.length)
        ids = sequences[chunk.sequence_id].ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids] += 1
    tokenized_docs = [
        (doc_id, [*expected_ids(WORD_TOKENIZER, text), 2]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + limit])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), limit)
    )
    for sequence_id, (*boundaries, used_length) in offsets.items():
        assert sequences[sequence_id].boundaries == boundaries
        padding = 0 if used_length.bit_count() == 1 else limit - used_length
        assert sequences[sequence_id].ids[used_length:] == [7] * padding
    assert sum(len(ids) for _, ids in tokenized_docs) > 0.95 * limit * len(sequences)


def test_patterns_follow_shortest_pack_first():
    patterns = plan_patterns({7: 2, 6: 3, 3: 4, 2: 7}, max_length=10)
    assert [(pattern.runs, pattern.packs) for pattern in patterns] == [
        (((7, 1), (3, 1)), 1),
        (((2, 5),), 1),
        (((7, 1), (2, 1)), 1),
        (((6, 1), (3, 1)), 3),
        (((2, 1),), 1),
    ]


def test_pattern_count_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    patterns = plan_patterns(histogram, 512)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 512
        )
        packed_counts.update(
            {length: repeats * pattern.packs for length, repeats in pattern.runs}
        )
    assert (packed_counts, len(patterns) <= 1024) == (histogram, True)


def test_packing_equal_length_chunks_is_independent_of_partitioning(spark):
    rows = [(i, 5, "clash", "clash", "clash") for i in range(90)]
    schema = "doc_id int, length int, before string, piece string, offset string"
    baseline_df, repartitioned_df = (
        pack_chunks(make_df(spark, schema, rows, partitions), max_length=16)
        for partitions in (1, 7)
    )
    assert bag(baseline_df, "sequence_id", "offset") == {
        (i // 3, i % 3 * 5): 1 for i in range(90)
    }
    assert bag(baseline_df, "before", "piece") == {("clash", "clash"): 90}
    assert bag(baseline_df) == bag(repartitioned_df)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        plan_patterns({length: 1}, 16)


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    assert collect_tuples(count_tokens(empty_df, tokenizer_path)) == []
    write_token_files(empty_df, str(tmp_path), tokenizer_path, end_id=2)
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []
    packed_df = pack_chunks(
        chunk_documents(empty_df, tokenizer_path, max_length=8, end_id=2), max_length=8
    )
    assert collect_tuples(assemble_sequences(packed_df, max_length=8, pad_id=0)) == []
