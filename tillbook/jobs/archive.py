"""Archive a folder of raw files as a table of lines for the raw file audits."""

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from tillbook.filesystem import require_disjoint_paths, require_safe_to_overwrite
from tillbook.operators.joins import lookup_join
from tillbook.sources.raw_json import read_lines
from tillbook.workspace import materialize, materialize_with_metrics

_BLOCK_KEY = ("source_file", "block_start")


def archive_lines(spark: SparkSession, raw_path: str, lines_path: str) -> None:
    """Overwrite `lines_path` with each raw line and its source file, line number and landing time.

    Large files are read in parallel, one block per task. Each task numbers its own lines, then
    per-block offsets are joined from a small table, so the lines are never sorted or collected.
    """
    require_disjoint_paths(spark, raw_path=raw_path, lines_path=lines_path)
    require_safe_to_overwrite(spark, lines_path, "part-")
    indexed = read_lines(spark, raw_path).withColumn(
        "counter", F.monotonically_increasing_id()
    )
    lines = materialize(indexed, "lines")

    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("lines"), F.max("counter").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block_start")
    )
    offsets = blocks.select(*_BLOCK_KEY, (last_line_no - F.col("last")).alias("shift"))
    line_no = (F.col("counter") + F.col("shift")).alias("line_no")
    numbered = lookup_join(
        lines, materialize_with_metrics(offsets, "shifts"), _BLOCK_KEY
    ).select("source_file", line_no, "line_text", "landed_at")
    numbered.write.mode("overwrite").parquet(lines_path)
