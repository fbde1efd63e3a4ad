"""Filesystem utilities for what Spark's readers and writers don't cover: marker files, folders and binary files.

Marker and folder operations use the Hadoop FileSystem API. File listing and code in Python tasks use Arrow filesystems.
"""

from __future__ import annotations

import posixpath
import re
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def _get_hadoop_filesystem(spark: SparkSession, path: str):
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves consistently on every node."""
    fs, fs_path = _get_hadoop_filesystem(spark, path)
    return fs.makeQualified(fs_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = _get_hadoop_filesystem(spark, path)
    return fs.exists(fs_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of the file at a percent-encoded URI."""
    fs, fs_path = _get_hadoop_filesystem(spark, urllib.parse.unquote(uri))
    return fs.getFileStatus(fs_path).getLen()


def existing_paths(spark: SparkSession, folder: str, names: Iterable[str]) -> list[str]:
    """Return the path of each entry in ``names`` that exists in ``folder``."""
    fs, fs_path = _get_hadoop_filesystem(spark, folder)
    return [
        f"{folder}/{name}" for name in names if fs.exists(fs_path.suffix(f"/{name}"))
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, fs_path = _get_hadoop_filesystem(spark, path)
    fs.mkdirs(fs_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only that folder is deleted when the application exits."""
    fs, fs_path = _get_hadoop_filesystem(
        spark, f"{parent}/skyledger-{uuid.uuid4().hex}"
    )
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return fs.makeQualified(fs_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent``. Only that folder is deleted when the context exits."""
    fs, fs_path = _get_hadoop_filesystem(spark, f"{parent}/work-{uuid.uuid4().hex}")
    fs.mkdirs(fs_path)
    try:
        yield fs.makeQualified(fs_path).toString()
    finally:
        fs.delete(fs_path, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    fs, fs_path = _get_hadoop_filesystem(spark, path)
    stream = fs.create(fs_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning '' if it does not exist."""
    fs, fs_path = _get_hadoop_filesystem(spark, path)
    if not fs.exists(fs_path):
        return ""
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


class FileVersion(NamedTuple):
    """A file's qualified path, size and modification time, captured when it was listed."""

    path: str
    length: int
    modified_ns: int

    def is_current(self) -> bool:
        """Return whether the file still exists with the same size and modification time."""
        fs, fs_path = _get_arrow_filesystem(self.path)
        info = fs.get_file_info(fs_path)
        return (info.size, info.mtime_ns) == (self.length, self.modified_ns)


def _iter_files(path: str, recursive: bool) -> Iterator[FileVersion]:
    fs, fs_path = _get_arrow_filesystem(path)
    if (info := fs.get_file_info(fs_path)).is_file:
        yield FileVersion(path, info.size, info.mtime_ns)
        return
    for info in fs.get_file_info(FileSelector(fs_path, allow_not_found=True)):
        if info.is_file:
            yield FileVersion(f"{path}/{info.base_name}", info.size, info.mtime_ns)
        elif recursive or "=" in info.base_name:
            yield from _iter_files(f"{path}/{info.base_name}", recursive)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Expand a glob to qualified paths. A pattern that exists as a literal path matches only that path."""
    fs, fs_path = _get_hadoop_filesystem(spark, pattern)
    if fs.exists(fs_path):
        return [fs.makeQualified(fs_path).toString()]
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(fs_path)
    )
    # Fetch all paths as one string to avoid a Py4J round trip per path.
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
        if paths
        else []
    )


def list_files(
    spark: SparkSession, path: str, suffix: str, recursive: bool = False
) -> list[FileVersion]:
    """List the files ending in ``suffix`` at a file path, folder or glob.

    Searches ``name=value`` partition folders, or all subfolders if ``recursive`` is set. Unlike a Spark scan, this
    includes empty files and files whose names start with '_' or '.'.
    """
    files = (
        file
        for match in matching_paths(spark, path)
        for file in _iter_files(match, recursive)
    )
    return sorted(file for file in files if file.path.endswith(suffix))


def file_table(spark: SparkSession, files: Iterable[FileVersion]) -> DataFrame:
    """Create a DataFrame of file metadata with a single struct column, ``file``."""
    struct_type = pa.struct(
        {"path": pa.string(), "length": pa.int64(), "modified_ns": pa.int64()}
    )
    return spark.createDataFrame(pa.table({"file": pa.array(files, struct_type)}))


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a qualified path for random-access reads."""
    fs, fs_path = _get_arrow_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to the qualified ``path`` once complete, making task retries safe."""
    fs, fs_path = _get_arrow_filesystem(path)
    folder = posixpath.dirname(fs_path)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def export_files(files_df: DataFrame, folder: str) -> None:
    """Write each row (name, content) as a file in ``folder``, from the executors.

    Names may contain only letters, digits, '_', '-' and one extension; derive them from IDs or hashes, not raw data.
    """
    output_path = qualify_path(files_df.sparkSession, folder)
    make_folder(files_df.sparkSession, output_path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                if not re.fullmatch(r"[\w-]+\.\w+", name):
                    raise ValueError(f"{name!r} is not a plain file name")
                with publish_file(f"{output_path}/{name}") as stream:
                    stream.write(content.as_py() or b"")
            yield batch.select(["name"])

    written_df = files_df.select("name", col("content").cast("binary")).mapInArrow(
        write_batches, "name string"
    )
    written_df.write.format("noop").mode("append").save()
