"""Check that streaming jobs recover from restarts without data loss or duplicates.

The restart tests land files in batches and restart the job for each one. Before the final restart
they delete the latest checkpoint commit to simulate a crash just after a micro-batch is written.
"""

import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import to_arrow_table
from tests.helpers import assert_rows, make_categories_df, list_parquet_files, make_sale
from tillbook import schemas
from tillbook.session import overriding
from tillbook.sinks.curated_folder import read_curated_folder
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.sources.raw_json import stream_lines
from tillbook.sources.replay import replay_table, stream_table
from tillbook.streaming import records, refunds, sessions, totals
from tillbook.streaming.runner import StreamRun, state_partitions, await_queries


def march(day):
    return date(2024, 3, day)


class StreamHarness:
    """Manage the landing folder, checkpoint and output locations of a streaming job under test."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.landing = root / "landing"
        self.landing.mkdir()
        self.run = StreamRun(str(root / "progress"))
        self.table = SnapshotTable(spark, str(root / "table"))
        self.output = str(root / "output")

    def take_back_last_commit(self):
        for commits_dir in (self.root / "progress").rglob("commits"):
            max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)).unlink()

    def deliver(
        self,
        batches,
        start_queries,
        table="raw_transactions",
        schema=schemas.RAW_TRANSACTIONS,
    ):
        for batch_number, rows in enumerate(batches, start=1):
            pq.write_table(
                to_arrow_table(table, rows), self.landing / f"{batch_number}.parquet"
            )
            if batch_number == len(batches):
                self.take_back_last_commit()
            await_queries(
                *start_queries(stream_table(self.spark, str(self.landing), schema, 1))
            )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def teas(spark):
    return make_categories_df(spark, (1, "Teas"))


def test_single_file_table_is_replayed_in_multiple_batches(spark, awkward_dir, feed):
    path = f"{awkward_dir}/raw_transactions.parquet"
    batch_sizes = []
    stream_df = replay_table(spark, path, schemas.RAW_TRANSACTIONS)
    await_queries(
        feed.run.for_each_batch(
            stream_df, "append", lambda df, _: batch_sizes.append(df.count())
        )
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == pq.read_metadata(path).num_rows


def test_curation_rewrites_only_affected_partitions(spark, feed, teas):
    def ingest_file(name, *days):
        sales = [{"amount": 0.1, "date": day, "category_id": 1} for day in days]
        (feed.landing / name).write_text("\n".join(map(json.dumps, sales)))
        lines_df = stream_lines(spark, str(feed.landing), 1)
        await_queries(totals.start_curation(lines_df, teas, feed.output, feed.run))

    ingest_file("first.json", "2024-03-01", "2024-03-02", "2024-03-02")
    files_before = list_parquet_files(feed.output)
    feed.take_back_last_commit()
    ingest_file("second.json", "2024-03-02", "never")

    curated_df = read_curated_folder(spark, feed.output).select(
        "transaction_date", "total_amount"
    )
    assert_rows(curated_df, [(march(1), 0.1), (march(2), 0.3), (None, 0.1)])
    (unchanged_file,) = files_before & list_parquet_files(feed.output)
    assert unchanged_file.startswith("transaction_date=2024-03-01")


def test_sentinel_dates_are_treated_as_regular_dates(spark, feed, teas):
    days = [date.min, date(1582, 10, 10), date.max]
    sales = [
        make_sale(str(amount), amount, day.isoformat())
        for day in days
        for amount in (5.0, -5.0)
    ]
    curated_path = str(feed.root / "curated")

    def start_queries(df):
        lines_df = df.select(
            F.to_json(F.struct(*schemas.RECORD_FIELDS)).alias("line_text")
        )
        return [
            totals.start_curation(
                lines_df, teas, curated_path, feed.run.part("curation")
            ),
            refunds.start_refund_matching(df, feed.output, feed.run),
        ]

    feed.deliver([sales[::2], sales[1::2]], start_queries)
    expected = [(day,) for day in days]
    assert_rows(
        read_curated_folder(spark, curated_path).select("transaction_date"), expected
    )
    assert_rows(spark.read.parquet(feed.output).select("refund_date"), expected)


def test_far_future_date_does_not_close_other_days(spark, feed):
    on_time_arrival = datetime(2024, 3, 8, 23, 59)
    late_arrival = datetime(2024, 3, 9)
    batches = [
        [
            make_sale("a", 1.0, "2099-12-31"),
            make_sale("b", 2.0, landed_at=late_arrival),
            make_sale("c", 4.0, ""),
        ],
        [make_sale("d", 8.0, landed_at=on_time_arrival)],
    ]
    feed.deliver(
        batches,
        lambda df: totals.start_closed_days(df, feed.table, feed.output, feed.run),
    )
    assert_rows(
        feed.table.read(),
        [(march(1), 1, 8.0, 1, 1), (date(2099, 12, 31), 1, 1.0, 1, 0)],
    )
    diverted_df = spark.read.parquet(feed.output).select("transaction_id", "reason")
    assert_rows(diverted_df, [("b", "late"), ("c", "undated")])


def test_late_row_updates_all_overlapping_windows(feed, teas):
    feed.deliver(
        [[make_sale("a", 1.0, "2024-03-03")], [make_sale("b", 2.0, "2024-03-02")]],
        lambda df: [
            totals.start_sliding_sales(df, teas, feed.table, feed.run, window_days=2)
        ],
    )
    windows_df = feed.table.read().select("first_day", "last_day", "total_sales")
    assert_rows(
        windows_df,
        [(march(n), march(n + 1), x) for n, x in [(1, 2.0), (2, 3.0), (3, 1.0)]],
    )


def test_feed_health_alerts_only_above_threshold(feed, teas):
    def make_lines(day, *texts):
        return [
            ("f", line_no, text, datetime(2024, 3, day))
            for line_no, text in enumerate(texts)
        ]

    # The line "{" is deliberately malformed JSON.
    valid_line = '{"category_id":1}'
    feed.deliver(
        [
            make_lines(1, "{", "") + make_lines(2, "{}"),
            make_lines(1, *[valid_line] * 19) + make_lines(2, valid_line),
        ],
        lambda df: [totals.start_feed_health(df, teas, feed.table, feed.run)],
        table="raw_lines",
        schema=schemas.RAW_LINES,
    )
    expected = [(march(1), 20, 1, 0, 0.05, False), (march(2), 2, 0, 1, 0.5, True)]
    assert_rows(feed.table.read(), expected)


@pytest.mark.parametrize("max_waiting", [1, 9])
def test_late_row_merges_two_sessions(spark, feed, max_waiting):
    table = replace(sessions.session_table(spark, feed.output), max_waiting=max_waiting)
    initial_sales = [
        make_sale("a", 1.0),
        make_sale("b", 2.0, "2024-03-15"),
        make_sale("c", None, "2024-03-23"),
    ]
    batches = [
        [*initial_sales, make_sale("d", 4.0, customer="bob")],
        [make_sale("e", 8.0, "2024-03-08")],
    ]
    batches.append([make_sale("f", 16.0, "2024-03-02")])
    feed.deliver(batches, lambda df: [sessions.start_sessions(df, table, feed.run)])
    expected = [
        ("ann", march(1), march(15), 4, Decimal("27.00")),
        ("ann", march(23), march(23), 1, None),
        ("bob", march(1), march(1), 1, Decimal("4.00")),
    ]
    assert_rows(table.read(), expected)


def test_deduplicates_across_restarts_and_keeps_corrections(spark, feed):
    first_batch = [
        make_sale("a", 1.0),
        make_sale("a", 1.0),
        make_sale(None, 2.0),
        make_sale("z", 0.0),
    ]
    feed.deliver(
        [
            first_batch,
            [
                make_sale("a", 1.0),
                make_sale("a", 1.001),
                make_sale(None, 2.0),
                make_sale("z", -0.0),
            ],
        ],
        lambda df: [
            feed.run.append_to_folder(records.deduplicate_transactions(df), feed.output)
        ],
    )
    deduplicated_df = spark.read.parquet(feed.output).select("transaction_id", "amount")
    assert_rows(
        deduplicated_df,
        [("a", 1.0), ("a", 1.001), (None, 2.0), (None, 2.0), ("z", 0.0)],
    )


def test_refund_matches_purchases_regardless_of_arrival_order(spark, feed):
    refund = make_sale("refund", -5.0, "2024-03-31")
    early_batch = [
        refund,
        make_sale("same day", 5.0, "2024-03-31"),
        make_sale("too old", 5.0, "2024-02-29"),
    ]
    late_batch = [
        refund,
        make_sale("oldest", 5.001),
        make_sale("next day", 5.0, "2024-04-01"),
        make_sale("other", 6.0),
    ]
    feed.deliver(
        [early_batch, late_batch],
        lambda df: [refunds.start_refund_matching(df, feed.output, feed.run)],
    )
    matched_df = spark.read.parquet(feed.output).select("purchase_id")
    assert_rows(matched_df, [("same day",), ("oldest",)])


def test_refund_lookback_spans_two_month_boundaries_and_ignores_duplicate_purchases(
    spark, feed
):
    purchase = make_sale("january", 5.0, "2023-01-31")
    batches = [
        [purchase],
        [make_sale("refund", -5.0, "2023-03-01")],
        [make_sale("undated", 5.0, None)],
    ]
    feed.deliver(
        [*batches, [purchase]],
        lambda df: [refunds.start_refund_matching(df, feed.output, feed.run)],
    )
    assert_rows(
        spark.read.parquet(feed.output).select("purchase_id", "batch"), [("january", 1)]
    )


def corrupt_part_files(folder):
    # Deliberately corrupted: opening one of these files would fail the job.
    for path in list(folder.rglob("part-*")) or pytest.fail(f"{folder} has no files"):
        path.write_text("not Parquet")


def test_refund_matching_prunes_ledger_partitions_and_emits_only_new_matches(
    spark, feed
):
    def ingest_file(name, *sales):
        pq.write_table(
            to_arrow_table("raw_transactions", sales), feed.landing / f"{name}.parquet"
        )
        stream_df = stream_table(spark, str(feed.landing), schemas.RAW_TRANSACTIONS, 1)
        await_queries(
            refunds.start_refund_matching(stream_df, feed.output, feed.run, max_days=5)
        )

    purchases = [make_sale(f"on {day}", 5.0, f"2024-03-{day}") for day in (14, 15, 21)]
    ingest_file("first", *purchases, make_sale("old", -5.0, "2024-03-16"))
    for day in (14, 21):
        corrupt_part_files(
            feed.root / f"progress/ledger/transaction_date=2024-03-{day}"
        )
    ingest_file("second", make_sale("new", -5.0, "2024-03-20"))
    matched_df = spark.read.parquet(feed.output).select(
        "refund_id", "purchase_id", "batch"
    )
    assert_rows(
        matched_df, [("old", "on 14", 0), ("old", "on 15", 0), ("new", "on 15", 1)]
    )


@pytest.mark.parametrize("job", ["sessions", "refunds", "curation", "resends"])
def test_new_checkpoint_is_rejected_for_existing_output(spark, feed, teas, job):
    pq.write_table(
        to_arrow_table("raw_transactions", [make_sale("a", 1.0)]),
        feed.landing / "1.parquet",
    )
    stream_df = stream_table(spark, str(feed.landing), schemas.RAW_TRANSACTIONS, 1)
    lines_df = stream_df.select(
        F.to_json(F.struct(*schemas.RECORD_FIELDS)).alias("line_text")
    )
    table = sessions.session_table(spark, feed.output)
    start_query = {
        "sessions": lambda run: sessions.start_sessions(stream_df, table, run),
        "refunds": lambda run: refunds.start_refund_matching(
            stream_df, feed.output, run
        ),
        "curation": lambda run: totals.start_curation(lines_df, teas, feed.output, run),
        "resends": lambda run: run.append_to_folder(
            records.deduplicate_transactions(stream_df), feed.output
        ),
    }[job]
    await_queries(start_query(feed.run))
    files = list_parquet_files(feed.output)
    with pytest.raises(ValueError, match="other saved progress"):
        start_query(StreamRun(str(feed.root / "new progress")))
    assert list_parquet_files(feed.output) == files


def test_running_stream_survives_dimension_reloads(spark, feed, teas):
    feed.table.replace(teas)
    lines_df = stream_lines(spark, str(feed.landing), 1)
    run = replace(feed.run, interval="0 seconds")
    query = totals.start_curation(lines_df, feed.table.read(), feed.output, run)
    try:
        for _ in range(3):
            feed.table.replace(teas)
        (feed.root / "a.json").write_text('{"amount":2,"category_id":1}')
        (feed.root / "a.json").rename(feed.landing / "a.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(read_curated_folder(spark, feed.output), [(None, 1, "Teas", 2.0, 0)])


def test_state_partitions_depend_on_config_not_core_count(spark, feed):
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset("spark.sql.shuffle.partitions")
    assert state_partitions(unconfigured_session) == 200

    pq.write_table(
        to_arrow_table("raw_transactions", [make_sale("a", 1.0)]),
        feed.landing / "1.parquet",
    )
    stream_df = stream_table(spark, str(feed.landing), schemas.RAW_TRANSACTIONS, 1)
    with overriding(spark, {"spark.tillbook.state_partitions": "5"}):
        await_queries(
            feed.run.append_to_folder(
                records.deduplicate_transactions(stream_df), feed.output
            )
        )
    assert len(list(feed.root.glob("progress/state/0/[0-9]*"))) == 5
