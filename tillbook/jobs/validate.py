"""Validate a completed run by inspecting its output files in the curated folder."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.money import sum_totals
from tillbook.sinks.curated_folder import PARTITION_PREFIX, batched_listing
from tillbook.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_FILE_STATS_SCHEMA = (
    "path string, length bigint, problem string, "
    "figures array<struct<total_amount:double,transaction_count:bigint>>"
)


class SchemaMismatch(ValueError):
    """Raised when stored files do not match the curated schema."""


@dataclass(frozen=True)
class InspectionResult:
    """Per-file statistics for a curated folder: partition date, path, size, row count and sums."""

    files: DataFrame
    file_count: int
    is_empty: bool

    def partitions(self) -> DataFrame:
        """Aggregate the file statistics by partition."""
        return self.files.groupBy("transaction_date").agg(
            F.sum("curated_rows").alias("curated_rows"),
            sum_totals().cast("double").alias("total_amount"),
            F.sum("transaction_count").alias("transaction_count"),
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
        )


def _read_file_stats(spark: SparkSession, curated_path: str) -> DataFrame:
    """Return each data file's measures, or its validation error in `problem`.

    Curated files are small, so each one is read fully into memory.
    """
    curated_schema, stats_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (schemas.CURATED, _FILE_STATS_SCHEMA)
    )
    # The date is a partition column, so it is stored in directory names rather than in the files.
    expected_types = {
        field.name: str(field.type)
        for field in curated_schema
        if field.type != pa.date32()
    }

    def inspect_file(path: str, content: bytes) -> dict:
        if not path.split("/")[-2].startswith(PARTITION_PREFIX):
            return {"problem": "lies outside a day's folder"}
        try:
            table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        except (pa.ArrowInvalid, OSError):
            return {"problem": "is not Parquet"}
        actual_types = {
            field.name: str(field.type).removeprefix("large_") for field in table.schema
        }
        if actual_types != expected_types:
            return {"problem": f"holds {actual_types}, expected {expected_types}"}
        return {
            "figures": table.select(["total_amount", "transaction_count"]).to_pylist()
        }

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [
                file | inspect_file(file["path"], file["content"])
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(files, stats_schema)

    with batched_listing(spark):
        files_df = spark.read.format("binaryFile").load(
            curated_path, recursiveFileLookup=True
        )
    return files_df.select("path", "length", "content").mapInArrow(
        inspect_batches, _FILE_STATS_SCHEMA
    )


def inspect_folder(spark: SparkSession, curated_path: str) -> InspectionResult:
    """Validate each data file's schema and return file statistics. Warn if the output is empty."""
    partition_date = F.regexp_extract(
        "path", f"{PARTITION_PREFIX}([^/]*)/[^/]*$", 1
    ).try_cast("date")
    file_stats_df = (
        _read_file_stats(spark, curated_path)
        .select("path", "length", "problem", F.explode_outer("figures").alias("row"))
        .groupBy(
            partition_date.alias("transaction_date"),
            F.col("path").alias("file_path"),
            F.col("length").alias("size_bytes"),
            "problem",
        )
        .agg(
            F.count("row").alias("curated_rows"),
            sum_totals("row.total_amount").cast("double").alias("total_amount"),
            F.sum("row.transaction_count").alias("transaction_count"),
        )
    )
    listing = materialize_with_metrics(
        file_stats_df,
        "files",
        curated_rows=F.sum("curated_rows"),
        faulty=F.count("problem"),
        first_fault=F.min(F.concat("file_path", F.lit(" "), "problem")),
    )
    if listing.figures["faulty"]:
        raise SchemaMismatch(
            "Faulty files: {faulty}. {first_fault}".format(**listing.figures)
        )
    is_empty = not listing.figures["curated_rows"]
    log.info("Data files in %s: %d", curated_path, listing.row_count)
    if is_empty:
        log.warning("The curated output in %s is empty", curated_path)
    return InspectionResult(listing.rows.drop("problem"), listing.row_count, is_empty)
