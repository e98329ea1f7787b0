"""Merge-on-read keyed tables that grow with the feed and are too large to rewrite per delivery.

Each delivery is written alongside the base table, so write cost depends only on the delivery's
size. Reads merge pending deliveries into the matching base rows. The table is bucketed by key, so
only those rows are shuffled. Compaction persists the result once enough data is pending.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import list_child_names, read_json_metadata, write_note
from tillbook.operators.merge import merge_by_key
from tillbook.session import get_parallelism
from tillbook.sinks.buckets import BucketSpec
from tillbook.sinks.snapshots import SnapshotTable

_DELIVERY_METADATA_FILE = "_delivery.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table under `path` that ingests each delivery atomically and exactly once.

    Attributes:
        key: the non-null merge key column used to match rows across deliveries.
        combine: reduces rows by key; the result must not depend on how they were batched.
        max_waiting: the number of pending deliveries between compaction checks.
        rewrite_share: the ratio of pending rows to base rows at which a check triggers
            compaction, which bounds write amplification.
    """

    spark: SparkSession
    path: str
    key: str
    combine: Callable[[DataFrame], DataFrame]
    max_waiting: int = 32
    rewrite_share: float = 0.1

    @property
    def _merged(self) -> SnapshotTable:
        bucket_spec = BucketSpec(self.key, get_parallelism(self.spark))
        return SnapshotTable(self.spark, f"{self.path}/merged", bucket_spec)

    def _combine_by_bucket(self, df: DataFrame) -> DataFrame:
        return self.combine(df).repartition(get_parallelism(self.spark), self.key)

    def _waiting(self) -> dict[str, str]:
        """Return the paths of committed deliveries that are not yet compacted, keyed by id."""
        pending_root = f"{self.path}/waiting"
        merged_ids = set(self._merged.deliveries())
        paths = (
            f"{pending_root}/{name}"
            for name in list_child_names(self.spark, pending_root)
        )
        metadata_by_path = {
            path: read_json_metadata(self.spark, f"{path}/{_DELIVERY_METADATA_FILE}")
            for path in paths
        }
        committed = {
            metadata["id"]: path
            for path, metadata in metadata_by_path.items()
            if metadata
        }
        return {id_: path for id_, path in committed.items() if id_ not in merged_ids}

    def deliveries(self) -> list[str]:
        """Return the ids of all ingested deliveries, both compacted and pending."""
        return [*self._merged.deliveries(), *self._waiting()]

    def read(self) -> DataFrame:
        """Read the base table merged with any pending deliveries."""
        base_df = self._merged.read()
        pending_paths = self._waiting().values()
        if not pending_paths:
            return base_df
        pending_df = self.spark.read.schema(base_df.schema).parquet(*pending_paths)
        return merge_by_key(base_df, pending_df, self.key, self._combine_by_bucket)

    def add(self, df: DataFrame, delivery_id: str) -> None:
        """Upsert a delivery's rows. This is a no-op if `delivery_id` was already ingested."""
        if delivery_id in self.deliveries():
            return
        if not self._merged.exists():
            self._merged.replace(self._combine_by_bucket(df), [delivery_id])
            return
        sequence_number = len(self._waiting()) + 1
        delivery_path = f"{self.path}/waiting/{sequence_number}"
        self.combine(df).write.mode("overwrite").parquet(delivery_path)
        write_note(
            self.spark,
            f"{delivery_path}/{_DELIVERY_METADATA_FILE}",
            {"id": delivery_id},
        )
        if sequence_number % self.max_waiting == 0 and self._is_worth_rewriting():
            self.compact()

    def _is_worth_rewriting(self) -> bool:
        pending_df = self.spark.read.parquet(*self._waiting().values())
        return pending_df.count() >= self.rewrite_share * self._merged.read().count()

    def compact(self) -> str:
        """Merge pending deliveries into the base table and return its plain Parquet location."""
        if self._waiting():
            self._merged.replace(self.read(), self.deliveries())
        return self._merged.location()
