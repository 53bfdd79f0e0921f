"""File operations using the Hadoop FileSystem API, so any path Spark can read is supported."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class FileEntry:
    """A file or subfolder in a folder listing. `modified_at` is in UTC."""

    path: str
    is_folder: bool
    size: int
    modified_at: datetime

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_file_statuses(spark: SparkSession, path: str) -> list[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder is missing."""
    return [status.getPath().getName() for status in _list_file_statuses(spark, folder)]


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's entries, or a single file. Return an empty list if `path` is missing."""
    return [
        FileEntry(
            path=status.getPath().toString(),
            is_folder=status.isDirectory(),
            size=status.getLen(),
            modified_at=_EPOCH + timedelta(milliseconds=status.getModificationTime()),
        )
        for status in _list_file_statuses(spark, path)
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, raising `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")
