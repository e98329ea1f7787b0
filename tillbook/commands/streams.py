"""Commands that stream from a landing folder.

Without a trigger `interval`, they process all available files and then stop.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.sources.dimension import DEFAULT_SCHEMA, read_dimension
from tillbook.sources.raw_json import stream_lines
from tillbook.sources.replay import stream_table
from tillbook.streaming import records, refunds, sessions, totals
from tillbook.streaming.runner import StreamRun, await_queries

_FILES_PER_BATCH = 10_000


def _read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Read the transaction feed as a stream, whether unpartitioned or partitioned by date."""
    return stream_table(spark, path, schemas.FEED_BY_DAY, files_per_batch).drop(
        "transaction_date"
    )


def stream_ingest(
    spark: SparkSession,
    raw_path: str,
    transactions_path: str,
    malformed_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> None:
    """Parse raw JSON Lines files as they arrive and append the records to the transaction feed."""
    lines_df = stream_lines(spark, raw_path, files_per_batch)
    stream_run = StreamRun(checkpoint_path, interval)
    await_queries(
        *records.start_ingest(lines_df, transactions_path, malformed_path, stream_run)
    )


def stream_curate(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    checkpoint_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
    interval: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> None:
    """Incrementally update the curated folder as raw JSON Lines files arrive."""
    dimension_df = read_dimension(spark, dimension_database, dimension_schema)
    lines_df = stream_lines(spark, raw_path, files_per_batch)
    stream_run = StreamRun(checkpoint_path, interval)
    await_queries(
        totals.start_curation(lines_df, dimension_df, curated_path, stream_run)
    )


def stream_feed_health(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    checkpoint_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
    alert_share: float = 0.05,
    interval: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> None:
    """Maintain a table of the daily fraction of raw lines that curation would drop."""
    dimension_df = read_dimension(spark, dimension_database, dimension_schema)
    lines_df = stream_lines(spark, raw_path, files_per_batch)
    table = SnapshotTable(spark, table_path)
    stream_run = StreamRun(checkpoint_path, interval)
    await_queries(
        totals.start_feed_health(lines_df, dimension_df, table, stream_run, alert_share)
    )


def stream_sliding_sales(
    spark: SparkSession,
    transactions_path: str,
    table_path: str,
    checkpoint_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
    window_days: int = 7,
    interval: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> None:
    """Maintain a table of sales by category over a sliding window of `window_days` days."""
    dimension_df = read_dimension(spark, dimension_database, dimension_schema)
    feed_df = _read_feed_stream(spark, transactions_path, files_per_batch)
    table = SnapshotTable(spark, table_path)
    stream_run = StreamRun(checkpoint_path, interval)
    await_queries(
        totals.start_sliding_sales(
            feed_df, dimension_df, table, stream_run, window_days
        )
    )


def stream_closed_days(
    spark: SparkSession,
    transactions_path: str,
    table_path: str,
    diverted_path: str,
    checkpoint_path: str,
    open_days: int = 7,
    interval: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> None:
    """Maintain daily totals with `open_days` days of allowed lateness, quarantining later rows."""
    feed_df = _read_feed_stream(spark, transactions_path, files_per_batch)
    table = SnapshotTable(spark, table_path)
    stream_run = StreamRun(checkpoint_path, interval)
    await_queries(
        *totals.start_closed_days(feed_df, table, diverted_path, stream_run, open_days)
    )


def stream_sessions(
    spark: SparkSession,
    transactions_path: str,
    table_path: str,
    checkpoint_path: str,
    max_gap_days: int = sessions.MAX_GAP_DAYS,
    interval: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> None:
    """Maintain a table of activity sessions for each customer."""
    feed_df = _read_feed_stream(spark, transactions_path, files_per_batch)
    table = sessions.session_table(spark, table_path, max_gap_days)
    await_queries(
        sessions.start_sessions(feed_df, table, StreamRun(checkpoint_path, interval))
    )


def stream_drop_resends(
    spark: SparkSession,
    transactions_path: str,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> None:
    """Deduplicate incoming transactions and append them to the output folder."""
    feed_df = _read_feed_stream(spark, transactions_path, files_per_batch)
    stream_run = StreamRun(checkpoint_path, interval)
    await_queries(
        stream_run.append_to_folder(
            records.deduplicate_transactions(feed_df), output_path
        )
    )


def stream_refunds(
    spark: SparkSession,
    transactions_path: str,
    output_path: str,
    checkpoint_path: str,
    max_days: int = 30,
    interval: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> None:
    """Match refunds to candidate purchases and append the matches to the output folder."""
    feed_df = _read_feed_stream(spark, transactions_path, files_per_batch)
    stream_run = StreamRun(checkpoint_path, interval)
    await_queries(
        refunds.start_refund_matching(feed_df, output_path, stream_run, max_days)
    )
