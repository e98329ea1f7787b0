"""Replay archived feeds to rebuild the output of a file-based or streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import unsorted_writes
from tillbook.sources.raw_json import read_lines, stream_lines
from tillbook.workspace import create_scratch_path

REPLAY_BATCHES = 3


def _get_batch_size(count: int, num_batches: int) -> int:
    return max(1, math.ceil(count / num_batches))


def restore_raw_folder(lines: DataFrame) -> str:
    """Write archived lines back to JSON Lines files, partitioned by top-level source directory.

    Large files are split so that no single task writes a whole one. Returns the output directory.
    """
    raw_path = create_scratch_path(lines.sparkSession, "raw")
    source_dir = F.concat(F.lit("/"), F.regexp_extract("source_file", "^([^/]*)/", 1))
    with unsorted_writes(lines.sparkSession):
        lines.select("line_text", source_dir.alias("folder")).write.partitionBy(
            "folder"
        ).text(raw_path)
    return raw_path


def replay_raw_files(lines: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay archived lines as a JSON Lines file stream in roughly `num_batches` micro-batches."""
    spark = lines.sparkSession
    raw_path = create_scratch_path(spark, "raw")
    lines_per_file = _get_batch_size(lines.count(), num_batches)
    lines.select("line_text").write.option("maxRecordsPerFile", lines_per_file).text(
        raw_path
    )
    file_count = len(read_lines(spark, raw_path).inputFiles())
    return stream_lines(spark, raw_path, _get_batch_size(file_count, num_batches))


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet directory as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table as a stream in roughly `num_batches` micro-batches.

    Micro-batches consist of whole files. The table is read in place if it has enough files;
    otherwise it is first copied into smaller ones.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        path = create_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", _get_batch_size(df.count(), num_batches)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return stream_table(
        spark, path, schema, _get_batch_size(len(df.inputFiles()), num_batches)
    )
