"""Small-file I/O and directory listings for any Hadoop-compatible file system."""

import json
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's full path and its size in bytes."""

    path: str
    size: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths differently."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether a table has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the target contains anything but table files, to guard against mistyped paths."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    _, table_files_glob = _get_filesystem_and_path(spark, f"{path}/{{part-,_,.}}*")
    if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(table_files_glob) or []):
        raise FileExistsError(f"{path} is not a table's folder, so it is not replaced.")


def matching(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files that match a glob pattern, sorted by path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    files = [status for status in fs.globStatus(hadoop_path) or [] if status.isFile()]
    return sorted(
        FileInfo(status.getPath().toString(), status.getLen()) for status in files
    )


def delete(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller just wrote."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, or return ``None`` if it is missing or truncated."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def add_manifest(spark: SparkSession, directory: str, content: dict) -> None:
    """Write the next manifest version. If interrupted, the previous version remains current."""
    version = max(_list_manifests(spark, directory), default=0) + 1
    write_json(spark, f"{directory}/manifest-{version}.json", content)


def read_manifest(spark: SparkSession, directory: str) -> dict | None:
    """Return the latest complete manifest in a directory, or ``None`` if there is none."""
    newest_first = sorted(_list_manifests(spark, directory).items(), reverse=True)
    return next(
        filter(None, (read_json(spark, path) for _, path in newest_first)), None
    )


def _list_manifests(spark: SparkSession, directory: str) -> dict[int, str]:
    paths = (file.path for file in matching(spark, f"{directory}/manifest-*.json"))
    return {int(path.removesuffix(".json").rpartition("-")[2]): path for path in paths}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
