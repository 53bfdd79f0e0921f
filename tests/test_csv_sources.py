"""Test that CSV files round-trip exactly regardless of input splits. Edge-case data is synthetic."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.messy_feeds import EDGE_CASE_STRINGS, format_csv_line
from tests.support.rows import (
    bag,
    make_df,
    settings,
    count_shuffled_rows,
    collect_tuples,
)
from tillhouse.model.feeds import STORES
from tillhouse.sources import csv_records, extracts

HEADER = format_csv_line(STORES.columns[::-1]).encode()
RECORD = b"a,b,c,d,e,f,g,h,i,j,k"


def generate_edge_case_rows(count: int) -> list[tuple]:
    rng = random.Random(5)

    def random_value() -> str | None:
        return rng.choice(
            [
                *EDGE_CASE_STRINGS,
                "".join(rng.choices('a",\n\r\0 \\', k=rng.randrange(6))),
            ]
        )

    rows = [tuple(random_value() for _ in STORES.columns) for _ in range(count)]
    return [*rows, rows[0], (None,) * len(STORES.columns), ('\0"', *rows[0][1:])]


def read_record_texts(spark, scratch, path) -> list[str]:
    records = sorted(
        collect_tuples(
            csv_records.read_records(spark, [str(path)], scratch),
            "line_no",
            "record_text",
        )
    )
    line_counts = (text.count("\n") + 1 for _, text in records[:-1])
    assert [line_no for line_no, _ in records] == list(
        accumulate(line_counts, initial=0)
    )
    return [text for _, text in records]


@pytest.fixture
def split_after(spark, scratch, monkeypatch):
    """Return a setter for the CSV split size in bytes. Intermediate Parquet files are unaffected."""
    read_lines = csv_records._read_lines

    def set_split_size(split_bytes: int) -> None:
        def read_in_splits(*args):
            with settings(
                spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
            ):
                return scratch.save(read_lines(*args))

        monkeypatch.setattr(csv_records, "_read_lines", read_in_splits)

    return set_split_size


@pytest.fixture(params=[17, 10**6], ids=["many splits", "one split"])
def load(request, spark, scratch, tmp_path, split_after):
    """Return a function that parses the given bytes as the stores extract."""
    split_after(request.param)

    def load_extract(content: bytes) -> list[tuple]:
        (tmp_path / STORES.file_name).write_bytes(content)
        extract_df = extracts.read_extract(spark, STORES, str(tmp_path), scratch)
        return sorted(collect_tuples(extract_df, *STORES.columns))

    return load_extract


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\n", 61), ("\r\n", 97), ("\n", 10**6)]
)
def test_records_round_trip_across_split_sizes(
    spark, scratch, tmp_path, split_after, line_end, split_bytes
):
    records = [format_csv_line(row) for row in generate_edge_case_rows(25)]
    records += [
        "",
        'plain 5" quote',
        'ends in a quote"',
        format_csv_line(["many\n" * 60]),
        "last",
    ]
    path = tmp_path / "file.csv"
    path.write_bytes(("\N{BOM}" + line_end.join(records)).encode())
    split_after(split_bytes)
    assert read_record_texts(spark, scratch, path) == records


@pytest.mark.parametrize("chunk_bits", [0, 1, 3])
def test_records_round_trip_across_chunk_sizes(
    spark, scratch, tmp_path, monkeypatch, chunk_bits
):
    monkeypatch.setattr(csv_records, "CHUNK_BITS", chunk_bits)
    records = [format_csv_line(row) for row in generate_edge_case_rows(200)]
    path = tmp_path / "file.csv"
    path.write_bytes("\n".join(records).encode())
    assert read_record_texts(spark, scratch, path) == records


def test_long_multiline_record_is_preserved_and_unterminated_record_is_truncated(
    spark, scratch, tmp_path
):
    path = tmp_path / "file.csv"
    long_record = format_csv_line(["more,rows\n" * 50_000])
    path.write_text(
        f'header\n{long_record}\n"a\nb"\n"never closed\n' + "more,rows\n" * 50_000
    )
    assert read_record_texts(spark, scratch, path) == [
        "header",
        long_record,
        '"a\nb"',
        '"never closed',
    ]


def test_extract_round_trips_with_empty_strings_as_null(spark, scratch, tmp_path):
    rows = generate_edge_case_rows(300)
    extracts.write_extract(
        make_df(spark, STORES.text_schema, rows, 3), STORES, str(tmp_path)
    )
    extract_df = extracts.read_extract(spark, STORES, str(tmp_path), scratch)
    assert bag(extract_df) == Counter(
        (*(value or None for value in row), None) for row in rows
    )


def test_extract_maps_columns_by_position_and_pads_short_records(load):
    actual = load(b"\r\n".join([HEADER, RECORD, b"", b'"two\r\nlines",short', b""]))
    assert actual == [tuple("abcdefghijk"), ("two\r\nlines", "short", *[None] * 9)]


@pytest.mark.parametrize(
    ("content", "line"),
    [
        (b"\r".join([HEADER, RECORD, RECORD]), 1),
        (b"too,short\n" + RECORD, 1),
        (HEADER + b'\n"Joe"s shop,b', 2),
        (HEADER + b"\nCaf\xe9,b", 2),
        (HEADER + b'\n"a\nb"\n' + RECORD + b",l", 4),
    ],
    ids=["carriage returns", "short header", "early quote", "not UTF-8", "long record"],
)
def test_malformed_extract_raises_with_line_number(load, content, line):
    with pytest.raises(
        (Py4JJavaError, PySparkException), match=f"record in line {line} of .*csv"
    ):
        load(content)


def test_zero_byte_extract_is_not_treated_as_empty_table(load):
    assert load(HEADER) == []
    with pytest.raises(FileNotFoundError):
        load(b"")


def test_single_line_records_are_not_shuffled(spark, scratch, tmp_path):
    (tmp_path / STORES.file_name).write_bytes(b"\n".join([HEADER, *[b'"a,b",c'] * 500]))
    extract_df = extracts.read_extract(spark, STORES, str(tmp_path), scratch)
    assert (len(extract_df.collect()), count_shuffled_rows(extract_df)) == (500, 0)
