"""Run Arrow UDFs on executors that may not have this package installed."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.support.texts import (
    BLOCK_BYTES,
    Texts,
    sanitize_text,
    iter_text_blocks,
)
from tillhouse.runtime.files import resolve_hadoop_path
from tillhouse.runtime.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parents[2]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of Arrow batches."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller must bound the group size."""
    _ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[Texts], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to a text column one block at a time, producing one value per text."""
    _ship_package(spark)

    @F.arrow_udf(result_type)
    def apply_to_blocks(strings: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": strings})], block_bytes)
        return pa.concat_arrays([func(texts) for _, texts in blocks])

    return apply_to_blocks(sanitize_text(text))


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per context, unless it was loaded from an archive."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    filesystem, zip_path = resolve_hadoop_path(
        spark, Scratch(spark).path(f"tillhouse-{uuid.uuid4().hex}.zip")
    )
    stream = filesystem.create(zip_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(filesystem.makeQualified(zip_path).toString())
    _shipped_contexts.add(spark.sparkContext)
