"""Parquet snapshot tables that can be safely overwritten with data derived from themselves.

Overwriting a directory while reading it loses data, as does an interrupted write. A snapshot
table therefore writes each version alongside the current one and commits it by writing a small
manifest last. Versions rotate through a few subdirectories, which bounds storage and lets
readers of the previous version finish. Assumes a single writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.filesystem import qualify_path, read_json_metadata, write_note
from tillbook.sinks.buckets import BucketSpec
from tillbook.workspace import create_scratch_path

_NUM_VERSION_SLOTS = 3
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored under `path` whose contents are replaced atomically.

    If `buckets` is set, versions are bucketed so that joins on the bucket key do not shuffle them.
    """

    spark: SparkSession
    path: str
    buckets: BucketSpec | None = None

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot_{version % _NUM_VERSION_SLOTS}"

    def _manifests(self) -> list[dict[str, Any]]:
        paths = (
            f"{self._folder(slot)}/{_MANIFEST_FILE}"
            for slot in range(_NUM_VERSION_SLOTS)
        )
        return [
            manifest
            for path in paths
            if (manifest := read_json_metadata(self.spark, path))
        ]

    def _current(self) -> dict[str, Any]:
        manifests = self._manifests()
        if not manifests:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return max(manifests, key=lambda manifest: manifest["version"])

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return bool(self._manifests())

    def location(self) -> str:
        """Return the path of the current version's Parquet directory."""
        return qualify_path(self.spark, self._folder(self._current()["version"]))

    def deliveries(self) -> list[str]:
        """Return the delivery IDs recorded in the current manifest."""
        return self._current()["deliveries"] if self.exists() else []

    def read(self) -> DataFrame:
        """Read the current version."""
        manifest = self._current()
        schema = StructType.fromJson(manifest["schema"])
        version_dir = self._folder(manifest["version"])
        if bucket_args := manifest.get("buckets"):
            return BucketSpec(*bucket_args).read(self.spark, version_dir, schema)
        return self.spark.read.schema(schema).parquet(version_dir)

    def replace(self, rows: DataFrame, deliveries: Sequence[str] = ()) -> None:
        """Replace the table's contents with `rows`, which may be derived from `read()`.

        `deliveries` lists the delivery IDs included in the rows. They are committed atomically
        with the data, so a delivery is never merged without being recorded, or vice versa.
        """
        version = 1 + max(
            (manifest["version"] for manifest in self._manifests()), default=0
        )
        version_dir = self._folder(version)
        if self.buckets:
            self.buckets.write(rows, version_dir)
        else:
            rows.write.mode("overwrite").parquet(version_dir)
        manifest = {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "deliveries": list(deliveries),
            "buckets": self.buckets,
        }
        write_note(self.spark, f"{version_dir}/{_MANIFEST_FILE}", manifest)


def create_scratch_table(spark: SparkSession, label: str) -> SnapshotTable:
    """Create a snapshot table at a new scratch path."""
    return SnapshotTable(spark, create_scratch_path(spark, label))
