"""Running totals over groups of any size.

A window function processes each group in a single task. To avoid that, large groups are first
range-partitioned into slices using sampled boundaries. The window runs within each slice, and the
totals of the preceding slices are joined in from a small table. Rows are shuffled once, and the
sample affects only partition balance, never the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import with_pushdown_barrier
from tillbook.operators.joins import equi_join
from tillbook.session import get_parallelism
from tillbook.sizing import MeasuredTable, get_group_row_limit, measure_table
from tillbook.workspace import materialize_with_metrics

_BOUNDARIES_PER_TASK = 16
# Maximum sample size, which bounds the size of every table broadcast in this module.
_MAX_BOUNDARIES = 100_000
_BOUNDARIES_PER_NODE = 128

# A group with fewer sampled rows than this takes up at most a small fraction of one task.
_LARGE_GROUP_MIN_SAMPLES = 4


def _sample_boundaries(
    rows: DataFrame, group: str, key: Column, row_count: int
) -> MeasuredTable:
    """Sample distinct boundary keys (`_cut`) per large group, ranked by a zero-based `_index`."""
    spark = rows.sparkSession
    group_window = Window.partitionBy(group)
    fraction = (
        min(_BOUNDARIES_PER_TASK * get_parallelism(spark), _MAX_BOUNDARIES, row_count)
        / row_count
    )
    boundaries = (
        rows.select(group, key.alias("_cut"))
        .sample(fraction, seed=0)
        .withColumn("_hits", F.count("*").over(group_window))
        .filter(
            F.col("_hits")
            >= max(_LARGE_GROUP_MIN_SAMPLES, get_group_row_limit(spark) * fraction)
        )
        .distinct()
        .withColumn("_index", F.row_number().over(group_window.orderBy("_cut")) - 1)
    )
    return materialize_with_metrics(boundaries, "cuts")


def _descend_boundary_tree(
    rows: DataFrame, group: str, boundaries: DataFrame, stride: int
) -> DataFrame:
    """Advance `_index` in steps of `stride` to the last boundary <= `_key`; add it as `_cut`."""
    index, offset = F.col("_index"), F.col("_at")
    nodes = (
        boundaries.filter(index % stride == 0)
        .groupBy(
            group, (index - index % (stride * _BOUNDARIES_PER_NODE)).alias("_index")
        )
        .agg(F.sort_array(F.collect_list("_cut")).alias("_node"))
    )
    rows = equi_join(
        rows, F.broadcast(nodes), [group, "_index"], "left", nulls_match=True
    )
    rows = rows.withColumn("_at", F.when(F.col("_node").isNotNull(), 0))
    # Unroll the binary search so that it stays within whole-stage codegen.
    for power in reversed(range((_BOUNDARIES_PER_NODE - 1).bit_length())):
        can_advance = F.get("_node", offset + 2**power) <= F.col("_key")
        rows = rows.withColumn(
            "_at", F.when(can_advance, offset + 2**power).otherwise(offset)
        )
    result_cols = {"_index": index + offset * stride, "_cut": F.get("_node", offset)}
    return rows.withColumns(result_cols).drop("_node", "_at")


def _assign_range_partitions(
    rows: DataFrame, group: str, key: Column, boundaries: MeasuredTable
) -> DataFrame:
    """Add each row's `_slice` by searching the boundary tree; null if its group has no boundaries.

    Even slices lie between two boundaries. Odd slices hold the rows equal to a boundary, so a hot
    key, which is all but certain to be sampled, gets a slice of its own.
    """
    strides = [1]
    while strides[-1] * _BOUNDARIES_PER_NODE < boundaries.row_count:
        strides.append(strides[-1] * _BOUNDARIES_PER_NODE)
    indexed = rows.withColumns({"_key": key, "_index": F.lit(0)})
    for stride in reversed(strides):
        indexed = _descend_boundary_tree(indexed, group, boundaries.rows, stride)
    key, boundary = F.col("_key"), F.col("_cut")
    slice_offset = F.when(key > boundary, 2).when(key < boundary, 0).otherwise(1)
    # If inlined into a pushed-down filter, this expression would triple in size per search step.
    slice_id = with_pushdown_barrier(2 * F.col("_index") + slice_offset)
    return indexed.select(*rows.columns, slice_id.alias("_slice"))


class RangePartitionedGroups:
    """Groups sorted by `order_by` (ascending, nulls first), with large ones split into slices.

    `rows` is read several times, so materialize it if it is expensive to compute. Passing
    `row_count`, or a slight overestimate, saves one of those passes.

    Attributes:
        has_slices: whether any group is large enough to be range-partitioned.
        is_sliced: whether a row of `running_totals` belongs to a range-partitioned group.
        window: partitions the result of `running_totals` by group and slice without a shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: str,
        order_by: Sequence[str],
        row_count: int | None = None,
    ):
        self._rows = rows
        self._group = group
        self._order = list(order_by)
        # The `_part` hash comes first because it sorts much faster than ids with a common prefix.
        self.window = Window.partitionBy("_part", group)
        self.has_slices = False
        self.is_sliced = F.lit(False)

        row_count = rows.count() if row_count is None else row_count
        if row_count <= get_group_row_limit(rows.sparkSession):
            return
        boundaries = _sample_boundaries(rows, group, F.struct(*order_by), row_count)
        if boundaries.row_count:
            self._rows = _assign_range_partitions(
                rows, group, F.struct(*order_by), boundaries
            )
            self.window = Window.partitionBy("_part", group, "_slice")
            self.has_slices = True
            self.is_sliced = F.col("_slice").isNotNull()

    def sliced_rows(self) -> DataFrame:
        """Return the rows of the range-partitioned groups."""
        return self._rows.filter(self.is_sliced)

    def running_totals(self, measures: Mapping[str, Column]) -> DataFrame:
        """Add `running_<name>` and `group_<name>` for each measure. Measures must not be null.

        The running total covers the group up to the current row, including ties; the group total
        covers the whole group.
        """
        running_frame = self.window.orderBy(*self._order)
        full_frame = running_frame.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        if not self.has_slices:
            frames = {"running": running_frame, "group": full_frame}
            return self._rows.withColumn("_part", F.hash(self._group)).withColumns(
                {
                    f"{prefix}_{name}": F.sum(measure).over(frame)
                    for name, measure in measures.items()
                    for prefix, frame in frames.items()
                }
            )

        # Rows tied on a boundary use only the slice totals, so they need not be co-located.
        is_tied = F.col("_slice") % 2 == 1
        salt = F.when(is_tied, F.spark_partition_id())
        rows = self._rows.withColumn("_part", F.hash(self._group, "_slice", salt))
        local_totals, global_totals = {}, {}
        for name, measure in measures.items():
            running_col = f"running_{name}"
            total_col = f"group_{name}"
            local_totals[running_col] = F.when(is_tied, 0).otherwise(
                F.sum(measure).over(running_frame)
            )
            local_totals[total_col] = F.sum(measure).over(full_frame)
            global_totals[running_col] = F.col(running_col) + F.coalesce(
                f"_carried_{name}", F.lit(0)
            )
            global_totals[total_col] = F.coalesce(f"_whole_{name}", total_col)

        # Safe to broadcast: there are at most two slices per boundary plus one per large group.
        slices = F.broadcast(self._slice_totals(measures))
        join_keys = [self._group, "_slice"]
        joined = equi_join(
            rows.withColumns(local_totals), slices, join_keys, "left", nulls_match=True
        )
        return joined.withColumns(global_totals).drop(
            *set(slices.columns) - set(join_keys)
        )

    def _slice_totals(self, measures: Mapping[str, Column]) -> DataFrame:
        """Compute the running-total offset and the group total for each slice of a large group."""
        slice_sums = (
            self.sliced_rows()
            .groupBy(self._group, "_slice")
            .agg(
                *[
                    F.sum(measure).alias(f"_own_{name}")
                    for name, measure in measures.items()
                ]
            )
        )
        group_window = Window.partitionBy(self._group)
        totals = []
        for name in measures:
            slice_sum = F.col(f"_own_{name}")
            counted_by_window = F.when(F.col("_slice") % 2 == 0, slice_sum).otherwise(0)
            offset = (
                F.sum(slice_sum).over(group_window.orderBy("_slice"))
                - counted_by_window
            )
            totals.append(offset.alias(f"_carried_{name}"))
            totals.append(F.sum(slice_sum).over(group_window).alias(f"_whole_{name}"))
        return slice_sums.select(self._group, "_slice", *totals)


def add_row_numbers(
    table: DataFrame | MeasuredTable, order_by: Sequence[str], group: str | None = None
) -> DataFrame:
    """Add a one-based `position`, globally or within each group. `order_by` must have no ties."""
    table = measure_table(table)
    # Always 0, but not a literal, which would make Spark plan a nested loop join.
    rows = table.rows.withColumn("_all", F.hash(*order_by) % 1)
    groups = RangePartitionedGroups(rows, group or "_all", order_by, table.row_count)
    numbered = groups.running_totals({"rows": F.lit(1)})
    return numbered.select(*table.rows.columns, F.col("running_rows").alias("position"))
