"""Table size estimation, and the thresholds for broadcasting tables and splitting groups."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    UserDefinedType,
)

BROADCAST_LIMIT_SETTING = "spark.tillbook.broadcast_bytes"
GROUP_LIMIT_SETTING = "spark.tillbook.group_rows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_GROUP_ROWS = 250_000
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count at which a group is processed by one task without splitting."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_ROWS)))


@dataclass(frozen=True)
class MeasuredTable:
    """A DataFrame with its row count, uncompressed size and any extra metrics in `figures`."""

    rows: DataFrame
    row_count: int
    size_bytes: int
    figures: dict[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        conf = self.rows.sparkSession.conf
        limit = conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        return self.size_bytes <= int(limit)


def _variable_length_bytes(column: StructField) -> Column | None:
    """Estimate the bytes a value uses beyond its fixed slot; return None for fixed-width types."""
    value = F.col(column.name)
    data_type = column.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(value)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, IntegralType
    ):
        return (F.array_size(value).cast("bigint") + 2) * _FIELD_BYTES
    if isinstance(data_type, (ArrayType, MapType, StructType, UserDefinedType)):
        # A nested value serializes to at least two JSON characters per in-memory slot.
        return F.octet_length(F.to_json(F.struct(value))).cast("bigint") * (
            _FIELD_BYTES // 2
        )
    return None


def build_size_aggregates(df: DataFrame) -> list[Column]:
    """Build the `row_count` and `size_bytes` aggregate expressions for a DataFrame."""
    size = F.count(F.lit(1)) * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))
    for length in map(_variable_length_bytes, df.schema):
        if length is not None:
            size += F.coalesce(F.sum(length), F.lit(0))
    return [F.count(F.lit(1)).alias("row_count"), size.alias("size_bytes")]


def measure_table(table: DataFrame | MeasuredTable) -> MeasuredTable:
    """Scan a table to compute its row count and size, unless it is already measured.

    For a table that is expensive to compute, use `workspace.materialize_with_metrics`.
    """
    if isinstance(table, MeasuredTable):
        return table
    return MeasuredTable(table, *table.agg(*build_size_aggregates(table)).first())
