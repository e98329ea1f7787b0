"""Streaming jobs that maintain running totals.

Their state is one row per day and category, regardless of transaction volume. No watermark is
therefore needed, and late-arriving rows are always counted. Each micro-batch derives its output
from the complete state, so replaying a batch after a restart is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.filesystem import read_json_metadata, write_note
from tillbook.functions.days import landed_day
from tillbook.functions.money import safe_divide, sum_money
from tillbook.operators.curation import (
    select_category_names,
    aggregate_daily_totals,
    get_known_category_ids,
    join_category_names,
)
from tillbook.operators.typed_rows import parse_transactions
from tillbook.sinks.curated_folder import is_in_days, overwrite_day_partitions
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.sources.raw_json import parse_lines
from tillbook.streaming.runner import StreamRun

_LINE_COUNTS_FILE = "_lines_written.json"


def _overwrite_changed_days(
    totals: DataFrame, dimension: DataFrame, curated_path: str
) -> None:
    """Overwrite the day partitions whose line count differs from that recorded at the last write."""
    spark = totals.sparkSession
    metadata_path = f"{curated_path}/{_LINE_COUNTS_FILE}"
    line_counts: dict[date | None, int] = dict(
        totals.groupBy("transaction_date").sum("lines").collect()
    )
    previous_counts = read_json_metadata(spark, metadata_path) or {}
    changed_days = {
        day
        for day, count in line_counts.items()
        if previous_counts.get(str(day)) != count
    }
    curated = join_category_names(
        totals.filter(is_in_days(changed_days)), select_category_names(dimension)
    )
    overwrite_day_partitions(curated, curated_path, changed_days)
    write_note(
        spark, metadata_path, {str(day): count for day, count in line_counts.items()}
    )


def start_curation(
    lines: DataFrame, dimension: DataFrame, curated_path: str, run: StreamRun
) -> StreamingQuery:
    """Update the curated folder as raw lines arrive, overwriting only affected day partitions."""
    dimension = run.own_copy(dimension, "dimension")

    def write_batch(totals: DataFrame, _batch_id: int) -> None:
        totals.persist()
        try:
            _overwrite_changed_days(totals, dimension, curated_path)
        finally:
            totals.unpersist()

    totals = aggregate_daily_totals(parse_lines(lines), F.count("*").alias("lines"))
    return run.for_each_batch(totals, "complete", write_batch, adds_to=curated_path)


def start_closed_days(
    transactions: DataFrame,
    table: SnapshotTable,
    quarantine_path: str,
    run: StreamRun,
    allowed_lateness_days: int = 7,
) -> list[StreamingQuery]:
    """Maintain daily category totals that are finalized `allowed_lateness_days` after their date.

    Lateness is based on each row's ingestion time rather than a watermark, which one incorrectly
    dated row could advance past every open day. Late rows are counted but excluded from the
    totals. Late and undated rows are appended to `quarantine_path` with a `reason` column.
    """
    is_dated = F.col("transaction_date").isNotNull()
    is_late = F.datediff(landed_day(), "transaction_date") > allowed_lateness_days
    parsed = parse_transactions(transactions)
    totals = (
        parsed.filter(is_dated)
        .groupBy("transaction_date", "category_id")
        .agg(
            sum_money(F.when(~is_late, F.col("cents")))
            .cast("double")
            .alias("total_amount"),
            F.count(F.when(~is_late, F.col("transaction_id"))).alias(
                "transaction_count"
            ),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    quarantined = parsed.filter(~is_dated | is_late).select(
        *transactions.columns,
        F.when(is_dated, "late").otherwise("undated").alias("reason"),
    )
    return [
        run.part("totals").for_each_batch(
            totals, "complete", lambda df, _: table.replace(df)
        ),
        run.part("diverted").append_to_folder(quarantined, quarantine_path),
    ]


def start_sliding_sales(
    transactions: DataFrame,
    dimension: DataFrame,
    table: SnapshotTable,
    run: StreamRun,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain sales per category name over sliding windows that advance by one day.

    Windows are rolled up from daily totals, so a transaction is aggregated once, not once for
    each window that it falls in.
    """
    dimension = run.own_copy(dimension, "dimension")
    window_starts = F.sequence(
        F.date_sub("transaction_date", window_days - 1), "transaction_date"
    )
    window_end = F.date_add("first_day", window_days - 1).alias("last_day")

    def write_batch(totals: DataFrame, _batch_id: int) -> None:
        table.replace(
            totals.join(select_category_names(dimension), "category_id")
            .withColumn("first_day", F.explode(window_starts))
            .groupBy("first_day", window_end, "category_name")
            .agg(
                F.sum("total_amount").cast("double").alias("total_sales"),
                F.sum("transaction_count").alias("total_transactions"),
            )
        )

    return run.for_each_batch(
        aggregate_daily_totals(transactions), "complete", write_batch
    )


def start_feed_health(
    lines: DataFrame,
    dimension: DataFrame,
    table: SnapshotTable,
    run: StreamRun,
    alert_threshold: float = 0.05,
) -> StreamingQuery:
    """Track the fraction of lines curation would drop per ingestion date, with an `alert` flag."""
    dimension = run.own_copy(dimension, "dimension")
    known_categories = get_known_category_ids(dimension).withColumn(
        "is_known", F.lit(True)
    )
    count = F.col("count")
    is_malformed = F.col("broken")
    is_unmatched = ~is_malformed & F.col("is_known").isNull()
    drop_rate = safe_divide(
        F.col("broken_lines") + F.col("unmatched_lines"), "line_count"
    )

    def write_batch(counts: DataFrame, _batch_id: int) -> None:
        table.replace(
            counts.join(known_categories, "category_id", "left")
            .groupBy("landed_date")
            .agg(
                F.sum(count).alias("line_count"),
                F.sum(F.when(is_malformed, count).otherwise(0)).alias("broken_lines"),
                F.sum(F.when(is_unmatched, count).otherwise(0)).alias(
                    "unmatched_lines"
                ),
            )
            .withColumns(
                {"lost_share": drop_rate, "alert": drop_rate > alert_threshold}
            )
        )

    counts = parse_lines(lines).groupBy(
        landed_day().alias("landed_date"), "category_id", is_malformed
    )
    return run.for_each_batch(counts.count(), "complete", write_batch)
