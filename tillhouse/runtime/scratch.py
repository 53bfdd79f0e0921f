"""Materialize intermediate tables in shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique temporary folder under the shared folder, or another `parent` executors can access.

    It is deleted on exit from a `with` block, or otherwise when the application stops. A result
    that reads from it lazily must therefore be built outside such a block. Tables are written with
    the given Parquet `options`.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._options = options or {}
        self._root = (
            f"{parent or get_shared_folder(spark)}/tillhouse-{uuid.uuid4().hex}"
        )
        self._system, self._location = resolve_hadoop_path(spark, self._root)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def path(self, name: str) -> str:
        """Return the path of `name` within this folder without creating it."""
        return f"{self._root}/{name}"

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating lineage and making its size known."""
        path = self.path(uuid.uuid4().hex)
        df.write.options(**self._options).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
