"""File utilities for any Hadoop-compatible file system."""

import json
import re
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of the file at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


class FileStatus(NamedTuple):
    """A file's modification time in epoch microseconds, size in bytes and fully qualified path."""

    micros: int
    length: int
    path: str


def status(spark: SparkSession, uri: str) -> FileStatus:
    """Return the metadata of the file at ``uri``."""
    fs, hadoop_path = get_fs_and_path(spark, unquote(uri))
    file_status = fs.getFileStatus(hadoop_path)
    return FileStatus(
        file_status.getModificationTime() * 1000, file_status.getLen(), unquote(uri)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_hidden_uris(spark: SparkSession, directory: str) -> list[str]:
    """List the files in ``directory`` and its immediate subdirectories whose names start with a dot or an underscore."""
    uris = []
    for pattern in ("[._]*", "*/[._]*"):
        fs, glob_path = get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
        uris += [
            entry.getPath().toUri().toString()
            for entry in fs.globStatus(glob_path) or ()
            if entry.isFile()
        ]
    return uris


def list_input_uris(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched as a single string to avoid one JVM round trip per file."""
    input_files = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    )
    return input_files.mkString(" ").split()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def count_children(spark: SparkSession, path: str) -> int:
    """Count the entries that :func:`list_children` would return, without fetching their names."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file. Return None if it is missing or malformed, e.g. after a partial write."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
