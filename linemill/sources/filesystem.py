"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from fnmatch import fnmatchcase

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_PATH_DELIMITER = "\0"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker, which Spark writes last."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    # Each Py4J call is a round trip to the JVM, so fetch all paths as one delimited string.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString(_PATH_DELIMITER)
    )
    return [
        child.rpartition("/")[2] for child in joined.split(_PATH_DELIMITER) if child
    ]


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths matching the glob `pattern`."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a file written by `write_small_file`, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to `path` in a single write call."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def remove_data_files(spark: SparkSession, output_path: str) -> int:
    """Delete all entries except `_SUCCESS` from a directory this run wrote; return the count."""
    fs, hadoop_path = _resolve_path(spark, output_path)
    children = (child.getPath() for child in fs.listStatus(hadoop_path))
    data_paths = [child for child in children if child.getName() != SUCCESS_MARKER]
    return sum(fs.delete(child, True) for child in data_paths)


def overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths or globs can match the same path, or one can contain the other."""
    segment_pairs = zip(
        _split_qualified_path(spark, path_a), _split_qualified_path(spark, path_b)
    )
    return all(
        a == b or fnmatchcase(a, b) or fnmatchcase(b, a) for a, b in segment_pairs
    )


def _split_qualified_path(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/").split("/")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
