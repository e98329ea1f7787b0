"""Tests that jobs that maintain persisted data are idempotent and recover from mid-run crashes."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    make_categories_df,
    columns,
    list_parquet_files,
    make_transactions_df,
    make_input_df,
    get_physical_plan,
    make_sale,
)
from tillbook.functions.days import DayRange
from tillbook.jobs import backfill, corrections, intake, reporting, warehouse
from tillbook.jobs.dimension import (
    create_dimension,
    create_load_from_rows,
    reload_dimension,
)
from tillbook.jobs.queries import load_category_dimension
from tillbook.operators.curation import curate
from tillbook.plans.reconciliation import compare_totals
from tillbook.sinks.catalog import (
    append_to_table,
    overwrite_table,
    create_scratch_database,
)
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.sources.dataset import Dataset
from tillbook.sources.dimension import read_dimension
from tillbook.workspace import generate_unique_name

MARCH_1, MARCH_2, MARCH_3 = (date(2024, 3, day) for day in (1, 2, 3))


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def run_with_crash_at(patch_target, job):
    with patch(patch_target, side_effect=SimulatedCrash), pytest.raises(SimulatedCrash):
        job()


@pytest.fixture
def teas(spark):
    return make_categories_df(spark, (1, "Teas"))


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(spark, f"{tmp_path}/table")


def test_latest_valid_load_replaces_all_rows_per_id(spark, awkward_dir):
    result_df = load_category_dimension(spark, awkward_dir)
    expected_reloaded = [
        (1, "Herbs", None),
        (5, "Later", None),
        (50, "\U0001f388" * 100, "d" * 255),
    ]
    reloaded_df = result_df.filter("reloaded AND year(created_at) > 2024")
    assert_rows(reloaded_df.select("id", "name", "description"), expected_reloaded)
    expected_unchanged = (
        Dataset(spark, awkward_dir).dimension.filter("id NOT IN (1, 5)").collect()
    )
    assert_rows(result_df.filter("NOT reloaded").drop("reloaded"), expected_unchanged)


def test_dimension_load_is_crash_safe_and_idempotent(spark, tmp_path):
    database = str(tmp_path)
    schema = generate_unique_name("public")
    create_dimension(
        spark, database, schema, make_categories_df(spark, (1, "Teas"), (2, "Rugs"))
    )
    load_df = create_load_from_rows(
        spark, [(2, "Mats", "woven"), (3, "x" * 101, None), (None, None, None)]
    )

    run_with_crash_at(
        "tillbook.sinks.snapshots.write_note",
        lambda: reload_dimension(load_df, database, schema),
    )
    assert_rows(
        read_dimension(spark, database, schema), [(1, "Teas", None), (2, "Rugs", None)]
    )
    for _ in range(2):
        reload_dimension(load_df, database, schema)
    expected = [(1, "Teas", None), (2, "Mats", "woven")]
    for source in (database, "spark_catalog"):
        assert_rows(read_dimension(spark, source, schema), expected)
    rejected_df = spark.read.parquet(f"{database}/{schema}/dim_category_rejected")
    assert_rows(
        rejected_df.select("reasons"),
        [("name_too_long",), ("missing_id,missing_name",)],
    )


def test_dimension_table_applies_column_default_and_enforces_length_limit(
    spark, tmp_path
):
    schema = generate_unique_name("public")
    dimension_table = create_dimension(spark, str(tmp_path), schema)
    insert_sql = f"INSERT INTO {schema}.dim_category (id, name) VALUES (1, :name)"
    spark.sql(insert_sql, {"name": "Teas"})
    assert dimension_table.read().first().created_at is not None
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(insert_sql, {"name": "x" * 101})


def test_rejects_sql_injection_in_schema_name(spark):
    # Simulate a malicious config value.
    with pytest.raises(ValueError, match="Not a valid schema"):
        read_dimension(spark, "jdbc:none", "public; DROP TABLE x")


def test_warehouse_upsert_is_crash_safe_and_idempotent(spark):
    table_name = f"{create_scratch_database(spark)}.totals"
    old_rows = [
        (None, 1, "Old", 1.0, 1),
        (MARCH_1, 1, "Old", 2.0, 1),
        (MARCH_1, 1, "Old", 2.0, 1),
    ]
    new_rows = [(None, 1, "Teas", 5.0, 2), (MARCH_2, 1, "Teas", 6.0, 3)]
    overwrite_table(make_input_df(spark, "warehouse_totals", old_rows), table_name)
    curated_df = make_input_df(spark, "warehouse_totals", new_rows)

    run_with_crash_at(
        "tillbook.sinks.catalog.point_table_at",
        lambda: warehouse.upsert_totals(curated_df, table_name),
    )
    assert_rows(spark.table(table_name), old_rows)
    for _ in range(2):
        warehouse.upsert_totals(curated_df, table_name)
    assert_rows(spark.table(table_name), old_rows[1:] + new_rows)

    run_with_crash_at(
        "tillbook.sinks.catalog.point_table_at",
        lambda: warehouse.deduplicate_table(spark, table_name),
    )
    assert spark.table(table_name).count() == 4
    warehouse.deduplicate_table(spark, table_name)
    assert_rows(spark.table(table_name), old_rows[2:] + new_rows)

    overwrite_table(curated_df, table_name)
    append_to_table(curated_df.select(*reversed(curated_df.columns)), table_name)
    assert_rows(spark.table(table_name), new_rows * 2)


def test_reconciliation_classifies_equal_differing_missing_and_extra_rows(spark):
    curated_rows = [(None, 1, "Teas", None, 1), (MARCH_1, 1, "Teas", 0.3, 2)]
    curated_rows += [(MARCH_2, 1, "Teas", 5.0, 1), (MARCH_3, 1, "Teas", 7.0, 1)]
    warehouse_rows = [
        curated_rows[0],
        (MARCH_1, 1, "Old", 0.1, 1),
        (MARCH_1, 1, "Teas", 0.2, 1),
    ]
    warehouse_rows += [curated_rows[2], curated_rows[2], (MARCH_3, 2, "Rugs", 1.0, 0)]
    comparison_df = compare_totals(
        *[
            make_input_df(spark, "warehouse_totals", rows)
            for rows in (curated_rows, warehouse_rows)
        ]
    )
    expected = [
        (None, 1, None, 1, None, 1, "equal"),
        (MARCH_1, 1, 0.3, 2, 0.3, 2, "equal"),
        (MARCH_2, 1, 5.0, 1, 10.0, 2, "differs"),
        (MARCH_3, 1, 7.0, 1, None, None, "missing"),
        (MARCH_3, 2, None, None, 1.0, 0, "extra"),
    ]
    assert_rows(comparison_df, expected)


def test_correction_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    table = corrections.transaction_table(spark, f"{tmp_path}/latest")
    newer_df = make_transactions_df(
        spark,
        make_sale("a", None, landed_at=datetime(2024, 9, 1)),
        make_sale(None, 7.0),
    )
    older_df = make_transactions_df(spark, make_sale("a", 1.0), make_sale("b", 2.0))
    for delivery_id, delivery_df in [
        ("2024/09", newer_df),
        ("2024/06", older_df),
        ("2024/09", newer_df),
    ]:
        corrections.upsert_transactions(
            table, delivery_id, delivery_df, f"{tmp_path}/aside"
        )
    latest_df = table.read().select("transaction_id", "amount", "deliveries")
    assert_rows(latest_df, [("a", None, 2), ("b", 2.0, 1)])
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside").select(
        "amount", "delivery"
    )
    assert_rows(quarantined_df, [(7.0, "2024/09")])


def test_keyed_table_compacts_periodically_and_is_crash_safe(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def add_delivery(number):
        table.add(columns(spark, key=[0, number], n=[1, 1]), f"delivery {number}")

    table = KeyedTable(spark, str(tmp_path), "key", sum_by_key, max_waiting=2)
    add_delivery(1)
    initial_files = list_parquet_files(tmp_path / "merged")
    run_with_crash_at("tillbook.sinks.keyed_table.write_note", lambda: add_delivery(2))
    assert_rows(table.read(), [(0, 1), (1, 1)])
    add_delivery(2)
    assert list_parquet_files(tmp_path / "merged") == initial_files

    run_with_crash_at("tillbook.sinks.snapshots.write_note", lambda: add_delivery(3))
    for number in (3, 4, 5, 2):
        add_delivery(number)
    expected = [(0, 5), *[(number, 1) for number in range(1, 6)]]
    assert_rows(table.read(), expected)
    assert_rows(spark.read.parquet(table.compact()), expected)


def test_backfill_skips_completed_months_and_overwrites_incomplete_months(
    spark, tmp_path, teas
):
    transactions_df = make_transactions_df(
        spark, *[make_sale("a", 1.0, f"2024-0{month}-15") for month in (1, 2, 3, 5)]
    )
    date_range = DayRange(date(2024, 1, 1), date(2024, 4, 30))
    original_write_note = backfill.write_note

    def crash_after_january(session, path, marker):
        if marker["first"] != "2024-01-01":
            raise SimulatedCrash
        original_write_note(session, path, marker)

    with patch.object(backfill, "write_note", crash_after_january), pytest.raises(
        SimulatedCrash
    ):
        backfill.backfill(transactions_df, teas, str(tmp_path), date_range)
    january_file, february_file = sorted(list_parquet_files(tmp_path))

    assert (
        backfill.backfill(transactions_df, teas, str(tmp_path), date_range)
        == date_range.months()[1:]
    )
    assert backfill.backfill(transactions_df, teas, str(tmp_path), date_range) == []
    assert january_file in list_parquet_files(
        tmp_path
    ) and february_file not in list_parquet_files(tmp_path)
    expected = [
        (date(2024, month, 1), 1, 1.0, 1, run)
        for month, run in [(1, 1), (2, 2), (3, 2)]
    ]
    assert_rows(backfill.backfill_status(spark, str(tmp_path)), expected)


def test_report_date_rerun_overwrites_only_its_digest(spark, table):
    def make_published_df(*totals):
        rows = [
            (day, 1, "Teas", x, 1)
            for day, x in zip((MARCH_1, MARCH_2, MARCH_3), totals)
        ]
        return make_input_df(spark, "warehouse_totals", rows)

    reporting.write_digests(
        make_published_df(1.0, 2.0, 4.0), table, DayRange(MARCH_1, MARCH_3)
    )
    reporting.write_digests(
        make_published_df(1.0, 9.0, 99.0), table, DayRange(MARCH_2, MARCH_2)
    )
    digests_df = table.read().select("report_date", "daily_total", "change")
    assert_rows(
        digests_df, [(MARCH_1, 1.0, None), (MARCH_2, 9.0, 8.0), (MARCH_3, 4.0, 2.0)]
    )


def test_quarantine_rerun_overwrites_both_outputs(spark, tmp_path, teas):
    refund = make_sale("a", -1.0, customer=None)
    invalid_sale = make_sale(None, 1e16, "soon", category=9)
    split = intake.quarantine_transactions(
        make_transactions_df(spark, refund, invalid_sale, invalid_sale),
        teas,
        str(tmp_path),
    )
    assert (split.sound_rows, split.faulty_rows) == (1, 2)
    assert_rows(
        split.faulty,
        [(*invalid_sale, "missing_id,bad_amount,bad_date,unknown_category")] * 2,
    )

    split = intake.quarantine_transactions(
        make_transactions_df(spark, refund), teas, str(tmp_path)
    )
    assert (split.sound_rows, split.faulty_rows) == (1, 0)
    assert_rows(split.sound.drop("reasons"), [refund])


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # The second and third lines are deliberately malformed.
    texts = ['{"amount":1}', '{"amount":"1"}', "<html>", " "]
    lines = [
        ("f", line_no, text, datetime(2024, 1, 1)) for line_no, text in enumerate(texts)
    ]
    split = intake.write_parsed_lines(
        make_input_df(spark, "raw_lines", lines), str(tmp_path)
    )
    assert (split.sound_rows, split.faulty_rows) == (1, 2)
    assert_rows(
        split.faulty.select("line_no", "line_text"), [(1, texts[1]), (2, texts[2])]
    )


def test_repeated_warehouse_upserts_retain_three_directories(spark, tmp_path):
    table_name = f"{create_scratch_database(spark)}.totals"
    make_input_df(spark, "warehouse_totals", []).write.saveAsTable(
        table_name, path=f"{tmp_path}/totals"
    )
    rows = [(MARCH_1, category_id, "Teas", 1.0, 1) for category_id in range(10)]
    for row in rows:
        warehouse.upsert_totals(
            make_input_df(spark, "warehouse_totals", [row]), table_name
        )
    assert_rows(spark.table(table_name), rows)
    assert len(list(tmp_path.iterdir())) == 3


def test_warehouse_updates_rewrite_only_affected_partitions(spark, tmp_path):
    table_name = f"{create_scratch_database(spark)}.totals"
    null_date_row = (None, 1, "Teas", 1.0, 1)
    old_rows = [
        null_date_row,
        null_date_row,
        (MARCH_1, 1, "Teas", 2.0, 1),
        (MARCH_2, 2, "Rugs", 3.0, 1),
    ]
    existing_df = make_input_df(spark, "warehouse_totals", old_rows)
    existing_df.write.partitionBy("transaction_date").saveAsTable(
        table_name, path=f"{tmp_path}/totals"
    )
    for amount in (4.0, 5.0, 6.0):
        new_rows = [(day, 1, "Teas", amount, 1) for day in (MARCH_2, MARCH_3)]
        warehouse.upsert_totals(
            make_input_df(spark, "warehouse_totals", new_rows), table_name
        )
    warehouse.deduplicate_table(spark, table_name)
    assert_rows(
        spark.table(table_name).select(*existing_df.columns), old_rows[1:] + new_rows
    )
    assert len(list(tmp_path.glob("*/transaction_date=2024-03-01"))) == 1


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_large_delivery_does_not_shuffle_stored_transactions(spark, tmp_path):
    table = corrections.transaction_table(spark, f"{tmp_path}/latest")
    for delivery_id in "12":
        delivery_df = make_transactions_df(
            spark, make_sale("a", 1.0), make_sale(delivery_id, 2.0)
        )
        corrections.upsert_transactions(
            table, delivery_id, delivery_df, f"{tmp_path}/aside"
        )
    *fragments_above_scans, _ = get_physical_plan(table.read()).split("Bucketed: true")
    assert len(fragments_above_scans) == 2
    assert not any(
        "Exchange" in fragment.rpartition("Join")[2]
        for fragment in fragments_above_scans
    )
