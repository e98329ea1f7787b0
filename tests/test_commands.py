"""Integration tests for CLI commands that consume each other's output."""

import inspect
import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import to_arrow_table
from tests.helpers import assert_rows, read_csv_rows, options, make_sale
from tillbook.cli import COMMANDS, main
from tillbook.schemas import RECORD_FIELDS
from tillbook.workspace import generate_unique_name

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)
SALES = [
    make_sale("a", 5.0),
    make_sale("a", 5.0),
    make_sale("refund", -5.0, "2024-03-02"),
    make_sale("unknown", 7.0, category=2, customer="bob"),
]
CURATED = [(1, "Teas", 10.0, 2, MARCH_1), (1, "Teas", -5.0, 1, MARCH_2)]


class Deployment:
    """Test deployment that runs CLI commands against its own directories and databases."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.settings = {
            "database": generate_unique_name("sales"),
            "dimension_database": root / "warehouse",
            "dimension_schema": generate_unique_name("public"),
            "loads_path": root / "categories.csv",
            "table": generate_unique_name("totals"),
        }
        dir_names = (
            "raw transactions delivery curated csv table output checkpoint malformed"
        )
        for name in dir_names.split():
            self.settings[f"{name}_path"] = root / name

    def run(self, command, exit_code=0, **overrides):
        accepted_params = inspect.signature(COMMANDS[command]).parameters
        defaults = {
            name: value
            for name, value in self.settings.items()
            if name in accepted_params
        }
        assert main([command, *options(**(defaults | overrides))]) == exit_code

    def load(self, *lines):
        self.settings["loads_path"].write_text(
            "\n".join(["id,name,description", *lines])
        )
        self.run("load-dimension")

    def read(self, subdir, *columns):
        return self.spark.read.parquet(str(self.root / subdir)).select(*columns or "*")

    def stored(self, *columns, kind="totals"):
        self.run("read-table", kind=kind)
        return self.read("output", *columns)

    def reported(self):
        return read_csv_rows(self.root / "csv")[1:]


@pytest.fixture
def site(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = [json.dumps(dict(zip(RECORD_FIELDS, row))) for row in SALES]
    (tmp_path / "raw" / "till.json").write_text("\n".join(lines))
    (tmp_path / "delivery").mkdir()
    pq.write_table(
        to_arrow_table("raw_transactions", SALES),
        tmp_path / "delivery" / "till.parquet",
    )
    deployment = Deployment(spark, tmp_path)
    deployment.load('1,Teas,"loose, ""green"""')
    return deployment


def test_delivery_is_curated_and_new_category_recovers_unmatched_sales(site):
    site.run("store-delivery", delivery_id="first")
    site.run("refresh")
    assert_rows(site.read("curated"), CURATED)
    site.run("quarantine")
    assert_rows(site.read("output/verdict=faulty", "reasons"), [("unknown_category",)])

    site.load("2,Mats,", "2,Rugs,")
    site.run("refresh-categories")
    assert_rows(site.read("curated"), [*CURATED, (2, "Rugs", 7.0, 1, MARCH_1)])


def test_duplicate_warehouse_load_is_detected_and_repaired(site):
    site.run("curate")
    for mode in ("upsert", "replace", "append"):
        site.run("load-warehouse", mode=mode)
    site.run("reconcile-warehouse")
    assert [row[-1] for row in site.reported()] == ["differs"] * 2
    site.run("repair-warehouse")
    site.run("reconcile-warehouse")
    assert site.reported() == []


def test_ingested_files_are_backfilled_and_reported_on(site):
    site.run("stream-ingest")
    site.run("backfill", first_day=MARCH_1, last_day=MARCH_2)
    site.run("publish")
    site.run("digest", first_day=MARCH_2, last_day=MARCH_2)
    assert_rows(site.stored("report_date", "change"), [(MARCH_2, -15.0)])
    site.run("dashboard")
    assert_rows(
        site.spark.table(site.settings["table"]).select("total_sales"), [(5.0,)] * 4
    )
    site.run("analyze")
    assert site.reported() == [["Teas", "2", "5.0", "0.0"]]


def test_archived_lines_are_parsed_and_audited(site):
    lines_path = site.root / "dataset" / "raw_lines.parquet"
    site.run("archive-lines", lines_path=lines_path)
    site.run("parse-lines", lines_path=lines_path, output_path=site.root / "parsed")
    assert_rows(site.read("parsed", *RECORD_FIELDS), [row[:5] for row in SALES])
    site.run("query", name="raw_file_inventory", data_dir=site.root / "dataset")
    assert_rows(site.read("output", "source_file", "line_count"), [("till.json", 4)])


def test_deliveries_are_merged_and_upserted(site):
    site.run("merge", delivery_id="first")
    assert_rows(site.stored("total_amount"), [(10.0,), (-5.0,)])
    site.settings["table_path"] = site.root / "latest"
    site.run(
        "upsert-transactions",
        delivery_id="first",
        unidentified_path=site.root / "aside",
    )
    latest_df = site.stored("transaction_id", "deliveries", kind="transactions")
    assert_rows(latest_df, [("a", 2), ("refund", 1), ("unknown", 1)])


def test_streaming_commands_process_raw_files(site):
    site.run("stream-curate")
    assert_rows(site.read("curated"), CURATED)
    site.run("stream-feed-health", checkpoint_path=site.root / "health")
    assert_rows(site.stored("lost_share", "alert"), [(0.25, True)])


def test_streaming_commands_process_typed_transactions(site):
    def run_stream(command, **overrides):
        stream_paths = {
            f"{name}_path": site.root / command / name
            for name in ("table", "checkpoint")
        }
        site.settings |= stream_paths | {"transactions_path": site.root / "delivery"}
        site.run(command, **overrides)

    run_stream("stream-sliding-sales", window_days=2)
    assert_rows(site.stored("total_sales"), [(10.0,), (5.0,), (-5.0,)])
    run_stream("stream-closed-days", open_days=91, diverted_path=site.root / "diverted")
    assert_rows(site.stored("late_rows"), [(2,), (1,), (0,)])
    run_stream("stream-sessions")
    assert_rows(
        site.stored("customer_id", "row_count", kind="sessions"),
        [("ann", 3), ("bob", 1)],
    )
    run_stream("stream-drop-resends", output_path=site.root / "once")
    assert site.read("once").count() == 3
    run_stream("stream-refunds", output_path=site.root / "matches")
    assert_rows(site.read("matches", "refund_id", "purchase_id"), [("refund", "a")])


def test_published_date_range_persists_across_catalog_reset_and_rebuild(site, capsys):
    def run_with_fresh_catalog(command, **overrides):
        site.spark.sql(f"DROP DATABASE IF EXISTS {site.settings['database']} CASCADE")
        site.run(command, **overrides)

    days = [date(2025, 3, day) for day in range(1, 31)]
    lines = [
        json.dumps({"amount": 1, "date": str(day), "category_id": 1}) for day in days
    ]
    site.run("curate")
    site.run("report", name="daily", exit_code=1)
    site.run("publish", first_day=MARCH_1, last_day=MARCH_2)
    run_with_fresh_catalog("move-range", first_day=days[0], last_day=days[-1])
    (site.root / "raw" / "later.json").write_text("\n".join(lines))
    site.run("curate")
    run_with_fresh_catalog("publish")

    capsys.readouterr()
    run_with_fresh_catalog("report", name="daily", csv_path="")
    assert capsys.readouterr().out.splitlines()[1:] == [
        f"{day}\t1.0\t0" for day in days
    ]
    run_with_fresh_catalog("sql", statement="SELECT count(*) FROM curated_transactions")
    assert site.reported() == [["30"]]
    run_with_fresh_catalog("dashboard")
    assert_rows(
        site.spark.table(site.settings["table"]).select("total_sales"), [(30.0,)] * 4
    )
    run_with_fresh_catalog("digest", first_day=days[1], last_day=days[1])
    site.run("move-range", first_day=MARCH_1, last_day=MARCH_2)
    site.run("digest", first_day=days[1], last_day=days[1], exit_code=1)
    assert_rows(site.stored("report_date", "daily_total"), [(days[1], 1.0)])
