"""Record-level streaming: raw line ingestion and transaction deduplication."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.filesystem import require_safe_to_overwrite
from tillbook.functions.days import parse_day
from tillbook.schemas import RECORD_FIELDS
from tillbook.sinks.curated_folder import PARTITION_PREFIX
from tillbook.sources.raw_json import parse_lines
from tillbook.streaming.runner import StreamRun

log = logging.getLogger(__name__)


def start_ingest(
    lines: DataFrame, transactions_path: str, malformed_path: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append parsed lines to the date-partitioned transaction feed, to avoid reparsing JSON later.

    Malformed lines are counted and quarantined with their raw text in `malformed_path`. `broken`
    lines are excluded from the feed; the rest are included with the mistyped field set to null.
    """
    require_safe_to_overwrite(lines.sparkSession, transactions_path, PARTITION_PREFIX)
    require_safe_to_overwrite(lines.sparkSession, malformed_path, "batch=")

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{malformed_path}/batch={batch_id}"
        batch_df.write.mode("overwrite").parquet(path)
        count = batch_df.sparkSession.read.schema(batch_df.schema).parquet(path).count()
        log.info("Malformed lines in batch %d: %d", batch_id, count)

    parsed_df = parse_lines(lines)
    lineage_columns = ["source_file", "landed_at"]
    transactions = (
        parsed_df.filter(~F.col("broken"))
        .select(
            *RECORD_FIELDS,
            *lineage_columns,
            parse_day("date").alias("transaction_date"),
        )
        .hint("rebalance", "transaction_date")
    )
    malformed_df = parsed_df.filter("malformed").select(
        *lineage_columns, "line_text", "broken"
    )
    return [
        run.append_to_folder(transactions, transactions_path, "transaction_date"),
        run.part("malformed").for_each_batch(
            malformed_df, "append", quarantine_batch, malformed_path
        ),
    ]


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle.

    Streaming deduplication has no partial aggregation, so a hot key would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Drop exact duplicates of records with an ID, keeping corrections and all rows without an ID.

    There is no watermark, so late duplicates are dropped too and state grows with the number of
    distinct records. `StreamRun.append_to_folder` stores it in RocksDB, partitioned by key across
    all executors.
    """
    records = transactions.select(*RECORD_FIELDS)
    has_id = F.col("transaction_id").isNotNull()
    # The state store compares keys as bytes, so normalize signed zeros and NaN bit patterns.
    normalized_amount = F.nanvl(F.col("amount") + 0.0, F.lit(float("nan")))
    dedup_keys = [
        "same_amount" if field == "amount" else field for field in RECORD_FIELDS
    ]
    deduplicated_df = (
        _deduplicate_locally(records.filter(has_id))
        .withColumn("same_amount", normalized_amount)
        .dropDuplicates(dedup_keys)
    )
    return deduplicated_df.drop("same_amount").unionByName(records.filter(~has_id))
