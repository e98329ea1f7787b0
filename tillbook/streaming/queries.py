"""Streaming jobs exposed as named queries: each replays a dataset's feed and returns the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.sinks.curated_folder import read_curated_folder
from tillbook.sinks.feed_by_day import read_feed_by_day
from tillbook.sinks.snapshots import create_scratch_table
from tillbook.sources.dataset import Dataset
from tillbook.sources.replay import replay_raw_files, replay_table
from tillbook.streaming import records, refunds, sessions, totals
from tillbook.streaming.runner import StreamRun, await_queries
from tillbook.workspace import create_scratch_path


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(create_scratch_path(spark, "progress"))


def _replay_transactions(dataset: Dataset) -> DataFrame:
    return replay_table(
        dataset.spark, dataset.path_of("raw_transactions"), schemas.RAW_TRANSACTIONS
    )


def stream_curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the curated output as raw JSON Lines files arrive."""
    dataset = Dataset(spark, data_dir)
    path = create_scratch_path(spark, "curated")
    lines = replay_raw_files(dataset.lines)
    await_queries(
        totals.start_curation(lines, dataset.dimension, path, _create_stream_run(spark))
    )
    return read_curated_folder(spark, path)


def stream_closed_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each day's category totals after a week, routing late rows to a separate output."""
    table = create_scratch_table(spark, "totals")
    late_rows_path = create_scratch_path(spark, "diverted")
    transactions = _replay_transactions(Dataset(spark, data_dir))
    await_queries(
        *totals.start_closed_days(
            transactions, table, late_rows_path, _create_stream_run(spark)
        )
    )
    return table.read()


def stream_sliding_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain trailing seven-day sales per category as transactions arrive."""
    dataset = Dataset(spark, data_dir)
    table = create_scratch_table(spark, "weeks")
    transactions = _replay_transactions(dataset)
    await_queries(
        totals.start_sliding_sales(
            transactions, dataset.dimension, table, _create_stream_run(spark)
        )
    )
    return table.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming raw lines and alert on days when too many would be dropped."""
    dataset = Dataset(spark, data_dir)
    table = create_scratch_table(spark, "health")
    lines = replay_table(spark, dataset.path_of("raw_lines"), schemas.RAW_LINES)
    await_queries(
        totals.start_feed_health(
            lines, dataset.dimension, table, _create_stream_run(spark)
        )
    )
    return table.read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming purchases, starting a new session after over a week of inactivity."""
    transactions = _replay_transactions(Dataset(spark, data_dir))
    table = sessions.session_table(spark, create_scratch_path(spark, "sessions"))
    await_queries(
        sessions.start_sessions(transactions, table, _create_stream_run(spark))
    )
    return table.read().withColumn("total_amount", F.col("total_amount").cast("double"))


def stream_ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming JSON Lines files to typed Parquet records, processing each file once."""
    lines = replay_raw_files(Dataset(spark, data_dir).lines)
    path = create_scratch_path(spark, "feed")
    await_queries(
        *records.start_ingest(
            lines,
            path,
            create_scratch_path(spark, "malformed"),
            _create_stream_run(spark),
        )
    )
    return read_feed_by_day(spark, path).select(*schemas.RECORD_FIELDS)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction records that are delivered more than once."""
    deduplicated_df = records.deduplicate_transactions(
        _replay_transactions(Dataset(spark, data_dir))
    )
    path = create_scratch_path(spark, "passed")
    await_queries(_create_stream_run(spark).append_to_folder(deduplicated_df, path))
    return spark.read.schema(deduplicated_df.schema).parquet(path)


def stream_refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming refunds to candidate purchases, regardless of arrival order."""
    transactions = _replay_transactions(Dataset(spark, data_dir))
    path = create_scratch_path(spark, "matches")
    await_queries(
        refunds.start_refund_matching(transactions, path, _create_stream_run(spark))
    )
    return spark.read.parquet(path).drop("batch")
