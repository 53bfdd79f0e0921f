"""Test the byte-level helpers against plain Python and the `tokenizers` library."""

import json
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from tests.llm.corpus import library_ids, tokenizer
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.support import task_files
from tillhouse.llm.support.arrays import mix64
from tillhouse.llm.support.bit_packing import pack_bits, unpack_bits
from tillhouse.llm.support.encoder import Encoder, get_tokenizer_path
from tillhouse.llm.support.hash_index import HashIndex
from tillhouse.llm.support.texts import Texts, iter_text_blocks

# Synthetic text fragments that exercise the boundaries between tokenizer rules.
TEXT_FRAGMENTS = [
    *"asZ1'!.,<|=\n\t\r\0\x1c\x85\xa0 ٣é̸́İΣ中。😀",
    *[" ", "  ", "'s", "'ll", "re", "<|endoftext|>", "<|startoftext|>", "long" * 20],
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_bytes(), words=16, ids=200)


def split_by_offsets(values, offsets) -> list[list]:
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_match_regex_split_and_map_one_to_one_to_hashes(texts):
    words = Texts.of(pa.array(texts)).ascii_lower().words()
    actual = words.strings().to_pylist()
    lowercased = (text.encode().lower().decode() for text in texts)
    assert split_by_offsets(actual, words.offsets) == [
        re.findall(r"[^ \t-\r]+", text) for text in lowercased
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_pre_tokens_match_reference_tokenizer(texts):
    texts = [text.replace("endoftext", "") for text in texts]
    pre_tokens = forgetful_encoder(BYTE_TOKENIZER).pre_tokens(Texts.of(pa.array(texts)))
    pre_tokenize = tokenizer(BYTE_TOKENIZER).pre_tokenizer.pre_tokenize_str
    expected = [
        [text[start:stop] for _, (start, stop) in pre_tokenize(text)] for text in texts
    ]
    assert (
        split_by_offsets(pre_tokens.strings().to_pylist(), pre_tokens.offsets)
        == expected
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_token_ids_match_reference_tokenizer_regardless_of_cache_state(name, texts):
    encoded = forgetful_encoder(name).encode(Texts.of(pa.array(texts)), end_id=2)
    assert split_by_offsets(*encoded) == [
        [*library_ids(name, text), 2] for text in texts
    ]


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["one,two\nthree", "", "one,two\nthree"]
    custom_tokenizer = Tokenizer.from_str(json.dumps(config))
    encoded = Encoder(custom_tokenizer.to_str().encode(), words=16).encode(
        Texts.of(pa.array(texts)), 0
    )
    assert split_by_offsets(*encoded) == [
        [*custom_tokenizer.encode(text).ids, 0] for text in texts
    ]


def test_blocks_are_size_limited_but_never_split_a_text():
    batch = pa.record_batch({"text": ["ab", "", "cd", "e" * 9, "f"]})
    blocks = [
        texts.whole().strings().to_pylist() for _, texts in iter_text_blocks([batch], 4)
    ]
    assert blocks == [["ab", "", "cd"], ["e" * 9], ["f"]]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_dense_and_round_trips(bits):
    for count in (0, 1, 8, 29):
        values = np.random.default_rng(bits).integers(
            1 << bits, size=count, dtype=np.uint32
        )
        packed_int = sum(int(value) << bits * i for i, value in enumerate(values))
        assert pack_bits(values, bits) == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert (
            unpack_bits(pack_bits(values, bits), bits, count).tolist()
            == values.tolist()
        )


def test_bit_packing_rejects_overflow_and_short_buffers():
    with pytest.raises(ValueError, match="do not fit"):
        pack_bits(np.array([8]), 3)
    with pytest.raises(ValueError, match="cannot hold"):
        unpack_bits(b"\0", 3, 3)


@pytest.mark.parametrize("stored_as", [np.uint64, np.uint32])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_index_finds_only_indexed_keys(size, stored_as):
    indexed_keys = np.sort(mix64(np.arange(size)))
    missing_keys = mix64(np.arange(size, size + 500))
    positions = HashIndex.of_sorted(indexed_keys, stored_as).find(
        np.concatenate([indexed_keys, missing_keys])
    )
    assert positions.tolist() == [*range(size), *[-1] * 500]


def test_remote_arrays_are_fetched_once_per_version(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_resolve = task_files._resolve
    monkeypatch.setattr(
        task_files,
        "_resolve",
        lambda path: original_resolve(path) if path[0] == "/" else (remote_fs, path),
    )
    monkeypatch.setattr(
        task_files.SparkFiles, "getRootDirectory", lambda: f"{tmp_path}/fetched"
    )
    task_files.save_arrays("remote/arrays", {"values": np.arange(5, dtype=np.uint16)})
    for _ in range(2):
        mapped = task_files.mmap_arrays("remote/arrays")["values"]
        assert (mapped.tolist(), mapped.flags.owndata) == ([0, 1, 2, 3, 4], False)
    assert len(list((tmp_path / "fetched").iterdir())) == 1
    task_files.save_arrays("remote/arrays", {"values": np.arange(50, dtype=np.uint16)})
    assert task_files.mmap_arrays("remote/arrays")["values"].tolist() == list(range(50))
