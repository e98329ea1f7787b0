"""Direct file I/O from tasks, for formats that Spark has no writer for.

Paths may be on any file system that both Spark and PyArrow support: shared mounts, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tillbook.filesystem import list_child_names, resolve_hadoop_path, qualify_path

_LOCAL_SCHEME = "file:"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith((_LOCAL_SCHEME, "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            _LOCAL_SCHEME
        ).lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified path. Raise if the folder is not empty."""
    if list_child_names(spark, folder):
        raise ValueError(f"Refusing to write into {folder}: it is not empty")
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def part_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current partition that is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def publishing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that tasks can be retried safely."""
    filesystem, folder_path = _resolve_filesystem(folder)
    temp_path = f"{folder_path}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder_path}/{name}")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading; local files are memory-mapped."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)
