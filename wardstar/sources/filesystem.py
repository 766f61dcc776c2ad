"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from wardstar.errors import MissingInputError

SUCCESS_MARKER = "_SUCCESS"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme for `path`, such as "file", "hdfs" or "s3a"."""
    fs, _ = get_fs_and_path(spark, path)
    return fs.getUri().getScheme()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory. The path must exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `MissingInputError` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"input not found: {path}")
    return path


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory `path` has the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def entries(spark: SparkSession, directory: str) -> list[str]:
    """List the paths in a directory, sorted. Given a file, list only that file."""
    fs, hadoop_path = get_fs_and_path(spark, require_path(spark, directory))
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def as_pattern(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it can't be partially written."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def get_path_version(spark: SparkSession, path: str) -> str:
    """Return a version string that changes when the file or directory at `path` is rewritten."""
    fs, hadoop_path = get_fs_and_path(spark, require_path(spark, path))
    summary = fs.getContentSummary(hadoop_path)
    # Object store directories have no modification time, so use the success marker's.
    if is_write_complete(spark, path):
        _, hadoop_path = get_fs_and_path(spark, f"{path}/{SUCCESS_MARKER}")
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
