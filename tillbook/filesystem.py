"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path without a trailing slash, suitable for comparison."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def require_disjoint_paths(spark: SparkSession, **paths: str) -> None:
    """Raise if any two paths are equal or nested, since overwriting one would delete the other."""
    folders = {name: qualify_path(spark, path) + "/" for name, path in paths.items()}
    for outer, outer_folder in folders.items():
        for inner, inner_folder in folders.items():
            if inner != outer and inner_folder.startswith(outer_folder):
                raise ValueError(
                    f"{inner} ({paths[inner]}) lies within {outer} ({paths[outer]})"
                )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files and folders whose names start with `_` or `.`."""
    filesystem, _ = resolve_hadoop_path(spark, folder)
    hidden_paths = []
    while filesystem.globStatus(resolve_hadoop_path(spark, f"{folder}/*")[1]):
        statuses = filesystem.globStatus(
            resolve_hadoop_path(spark, f"{folder}/[_.]*")[1]
        )
        hidden_paths += [status.getPath().toString() for status in statuses]
        folder += "/[^_.]*"
    return hidden_paths


def require_safe_to_overwrite(spark: SparkSession, folder: str, prefix: str) -> None:
    """Raise if a folder contains anything other than previous output, identified by `prefix`.

    Unexpected content usually means a misconfigured path. Marker and checksum files are ignored.
    """
    names = list_child_names(spark, folder)
    unexpected = [name for name in names if not name.startswith((prefix, "_", "."))]
    if unexpected:
        raise ValueError(
            f"Refusing to replace {folder}: {min(unexpected)} is not this job's output"
        )


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a single file without starting a Spark job."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write progress metadata as a single line of JSON."""
    write_small_file(spark, path, json.dumps(content).encode())


def read_json_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read metadata written by `write_note`. Return None if the file is missing or truncated."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
