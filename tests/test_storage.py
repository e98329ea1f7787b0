"""Tests for snapshot tables, the curated folder, CSV export, publishing and validation."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward_data import EDGE_CASE_NAMES
from tests.helpers import (
    assert_rows,
    columns,
    read_csv_rows,
    list_parquet_files,
    make_input_df,
    get_physical_plan,
)
from tillbook.functions.days import DayRange
from tillbook.jobs.publish import publish
from tillbook.jobs.reporting import run_statement
from tillbook.jobs.validate import SchemaMismatch, inspect_folder
from tillbook.plans import sales
from tillbook.session import overriding
from tillbook.sinks.catalog import overwrite_table, create_scratch_database
from tillbook.sinks.csv_files import export_csv
from tillbook.sinks.curated_folder import (
    read_curated_folder,
    overwrite_day_partitions,
    overwrite_folder,
)
from tillbook.sinks.feed_by_day import write_delivery
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.workspace import (
    materialize,
    create_scratch_path,
    generate_unique_name,
    working_space,
)

DAYS = [
    None,
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
ROWS = [(day, 1, "Teas", 1.5, 2) for day in DAYS]


@pytest.fixture
def folder(spark, tmp_path):
    path = f"{tmp_path}/curated"
    overwrite_folder(make_input_df(spark, "warehouse_totals", ROWS), path)
    return path


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_scratch_path_uses_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert create_scratch_path(session, "x").startswith(
        "hdfs:///shared/tillbook/app/x_"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_path(mock_cluster_session({}), "x")


def test_working_space_cleans_up_only_its_own_resources(spark):
    existing_df = materialize(spark.range(1), "earlier")
    with pytest.raises(ZeroDivisionError), working_space():
        (file_uri,) = materialize(spark.range(1, numPartitions=1), "own").inputFiles()
        database = create_scratch_database(spark)
        raise ZeroDivisionError
    assert not Path(file_uri.removeprefix("file://")).parent.exists()
    assert not spark.catalog.databaseExists(database)
    assert_rows(existing_df, [(0,)])


def test_overridden_config_is_restored(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with overriding(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.tillbook.example": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("spark.tillbook.example", None) is None


def test_snapshot_table_self_overwrite_uses_bounded_storage(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(2))
    for _ in range(4):
        table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert_rows(table.read(), [(40,), (41,)])
    assert len(list(tmp_path.iterdir())) == 3


def test_uncommitted_snapshot_is_not_visible(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1), ["first"])
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            table.read().filter(F.raise_error("stopped").cast("boolean")), ["second"]
        )
    assert_rows(table.read(), [(0,)])

    table.replace(spark.range(5), ["second"])
    # Truncate the manifest to simulate a crash mid-write.
    (tmp_path / "slot_2" / "_manifest.json").write_text('{"version": 2, "sch')
    assert table.deliveries() == ["first"]
    assert_rows(table.read(), [(0,)])


def test_partition_overwrite_preserves_other_files_and_clears_days_without_rows(
    spark, folder
):
    files_before = list_parquet_files(folder)
    updated_row = (DAYS[2], 2, "Rugs", 9.0, 1)
    overwrite_day_partitions(
        make_input_df(spark, "warehouse_totals", [updated_row]), folder, [None, DAYS[2]]
    )
    assert_rows(read_curated_folder(spark, folder), [ROWS[1], updated_row, *ROWS[3:]])
    assert len(files_before & list_parquet_files(folder)) == 3


def test_skewed_feed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    date_col = F.when(F.col("id") % 1000 == 0, "2024-03-01").otherwise("2024-03-02")
    delivery_df = spark.range(20_000, numPartitions=4).withColumn("date", date_col)
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        write_delivery(delivery_df, "first", str(tmp_path))
    assert len(list_parquet_files(tmp_path / "transaction_date=2024-03-02")) == 4


def test_csv_round_trips_with_spark_and_python_readers(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, None, "name", "#", '"', '""', " ", "a\rb", "\\N", "\t"]
    df = columns(spark, name=names, amount=[12345678.91] * len(names))
    export_csv(spark.range(3), str(tmp_path))
    assert_rows(export_csv(df.repartition(2), str(tmp_path)), df.collect())

    actual = []
    for path in tmp_path.glob("part-*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            actual += [
                (row["name"], float(row["amount"])) for row in csv.DictReader(file)
            ]
    assert sorted(actual) == sorted((name or "", 12345678.91) for name in names)


def test_publish_exposes_only_date_range_and_preserves_files(spark, folder):
    files = list_parquet_files(folder)
    database = generate_unique_name("sales")
    publish(spark, folder, database)
    table = publish(spark, folder, database)
    assert_rows(sales.curated_rows(spark.sql(f"SELECT * FROM {table}")), ROWS[2:4])

    publish(spark, folder, database, DayRange(DAYS[3], DAYS[4]))
    assert_rows(sales.curated_rows(spark.table(table)), ROWS[3:])
    spark.sql(f"DROP TABLE {table}")
    assert list_parquet_files(folder) == files


def test_partition_written_after_publish_is_visible(spark, folder):
    table = publish(
        spark,
        folder,
        generate_unique_name("sales"),
        DayRange(DAYS[2], date(2024, 1, 3)),
    )
    new_row = (date(2024, 1, 2), 2, "Rugs", 9.0, 1)
    overwrite_folder(make_input_df(spark, "warehouse_totals", [new_row]), folder)
    assert_rows(sales.curated_rows(spark.table(table)), [new_row])


def test_daily_trend_prunes_earlier_partitions(spark, folder):
    table = publish(spark, folder, generate_unique_name("sales"))
    for path in Path(folder, "transaction_date=2024-01-01").glob("part-*"):
        # Deliberately corrupted: reading this file would fail the query.
        path.write_text("not Parquet")
    trend_df = sales.daily_trend(spark.table(table), since=date(2024, 6, 1))
    assert_rows(trend_df, [(DAYS[3], 1.5, 2)])
    assert "category_name" not in get_physical_plan(trend_df)


def test_run_statement_supports_double_quoted_identifiers(spark, folder):
    database = generate_unique_name("sales")
    publish(spark, folder, database)
    statement = f"""
        SELECT CAST(DATE_TRUNC('month', transaction_date) AS DATE) AS "month", SUM(total_amount)
        FROM "{database}"."curated_transactions"
        WHERE transaction_date >= DATE '2024-06-01'
        GROUP BY DATE_TRUNC('month', transaction_date)
    """
    assert_rows(run_statement(spark, statement, database), [(date(2024, 12, 1), 1.5)])
    assert spark.catalog.currentDatabase() == "default"


def test_publish_rejects_existing_managed_table(spark, folder):
    database = create_scratch_database(spark)
    overwrite_table(spark.range(1), f"{database}.curated_transactions")
    with pytest.raises(ValueError, match="not an external table"):
        publish(spark, folder, database)


def test_validation_lists_files_in_every_partition(spark, folder):
    inspection = inspect_folder(spark, folder)
    file_sizes = sorted(
        Path(folder, name).stat().st_size for name in list_parquet_files(folder)
    )
    assert inspection.file_count == 5
    assert (
        sorted(row.total_bytes for row in inspection.partitions().collect())
        == file_sizes
    )
    assert_rows(
        inspection.partitions().drop("total_bytes"),
        [(day, 1, 1.5, 2, 1) for day in DAYS],
    )


@pytest.mark.parametrize("rows", [[], ROWS[:1]], ids=["empty", "undated_only"])
def test_validation_handles_folder_without_dated_partitions(
    spark, tmp_path, rows, caplog
):
    overwrite_folder(make_input_df(spark, "warehouse_totals", rows), str(tmp_path))
    inspection = inspect_folder(spark, str(tmp_path))
    assert_rows(
        inspection.partitions().select("transaction_date"), [(None,)] * len(rows)
    )
    assert inspection.is_empty == (not rows) == ("is empty" in caplog.text)


def test_empty_published_partitions_have_no_files_and_are_flagged(spark, tmp_path):
    date_range = DayRange(DAYS[1], DAYS[2])
    publish(spark, str(tmp_path), generate_unique_name("sales"), date_range)
    overwrite_day_partitions(
        make_input_df(spark, "warehouse_totals", []), str(tmp_path), date_range
    )
    assert (
        not list_parquet_files(tmp_path)
        and inspect_folder(spark, str(tmp_path)).is_empty
    )


def test_validation_detects_file_with_unexpected_column(spark, folder):
    invalid_table = pa.table({"category_id": [1], "note": ["x"]})
    pq.write_table(
        invalid_table, f"{folder}/transaction_date=2025-01-01/part-stray.parquet"
    )
    with pytest.raises(SchemaMismatch, match="note"):
        inspect_folder(spark, folder)


@pytest.mark.parametrize(
    "values",
    [
        {"category_id": [1]},
        {
            "category_id": [1],
            "category_name": ["x"],
            "total_amount": [1],
            "transaction_count": [1],
        },
    ],
    ids=["missing_columns", "wrong_type"],
)
def test_validation_reports_path_of_file_with_schema_mismatch(spark, folder, values):
    pq.write_table(
        pa.table(values), f"{folder}/transaction_date=2025-01-01/part-odd.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="Faulty files: 1.*2025-01-01/part-odd.parquet"
    ):
        inspect_folder(spark, folder)


def test_validation_lists_zero_row_file(spark, folder):
    overwrite_day_partitions(
        make_input_df(spark, "warehouse_totals", []), folder, [DAYS[1]]
    )
    files_df = inspect_folder(spark, folder).files.select(
        "transaction_date", "curated_rows"
    )
    assert_rows(files_df, [(day, int(day != DAYS[1])) for day in DAYS])


def test_csv_writes_plain_decimals_without_precision_loss(spark, tmp_path):
    amounts = [
        12345678.91,
        -1e20,
        0.00001234,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    df = columns(spark, amount=amounts).coalesce(1)
    assert [row.amount for row in export_csv(df, str(tmp_path)).collect()] == amounts
    csv_values = [text for (text,) in read_csv_rows(tmp_path)]
    assert csv_values[1:4] == ["12345678.91", "-100000000000000000000.0", "0.00001234"]
