"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

_SINK_METADATA_DIR = "_spark_metadata"
_COMPACT_INTERVAL = 10


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that every process resolves it identically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file, raising ``OSError`` if the target exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"could not move {path} to {target}")


def is_data(name: str) -> bool:
    """Return whether Spark treats this name as a data file rather than a hidden or metadata file."""
    return not name.startswith(("_", "."))


def write_sink_manifest(
    spark: SparkSession, table_dir: str, partition_dir: str
) -> OwnFolder:
    """Write a manifest that restricts Spark reads of ``table_dir`` to the files in ``partition_dir``.

    Spark readers honor the streaming file sink's metadata log. Every tenth log entry is a compacted, complete
    file listing, so adding one switches all readers over atomically. Returns the new log entry.
    """
    fs, hadoop_path = _get_fs_and_path(spark, partition_dir)
    file_statuses = [
        {
            "path": status.getPath().toUri().toString(),
            "size": status.getLen(),
            "isDir": False,
            "modificationTime": status.getModificationTime(),
            "blockReplication": status.getReplication(),
            "blockSize": status.getBlockSize(),
            "action": "add",
        }
        for status in fs.listStatus(hadoop_path)
        if is_data(status.getPath().getName())
    ]
    log_dir = f"{table_dir}/{_SINK_METADATA_DIR}"
    last_id = max(
        (
            int(name.partition(".")[0])
            for name in list_folder(spark, log_dir)
            if is_data(name)
        ),
        default=-1,
    )
    temp_path = f"{log_dir}/.{uuid.uuid4().hex}"
    write_bytes(
        spark, temp_path, "\n".join(["v1", *map(json.dumps, file_statuses)]).encode()
    )
    manifest = OwnFolder(
        spark,
        f"{log_dir}/{last_id + _COMPACT_INTERVAL - (last_id + 1) % _COMPACT_INTERVAL}.compact",
    )
    move(spark, temp_path, manifest.path)
    return manifest


class OwnFolder:
    """A file or directory created by the current run. These are the only paths the library can delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if exists(spark, path):
            raise FileExistsError(path)
        self._spark = spark
        self.path = path

    def remove(self) -> None:
        """Delete the path recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
