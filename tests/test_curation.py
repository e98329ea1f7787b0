"""Tests for the curation rules, physical plan and main job."""

import contextlib
import itertools
import json
import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_rows,
    make_categories_df,
    columns,
    list_parquet_files,
    make_transactions_df,
    get_physical_plan,
    make_sale,
)
from tillbook.functions.days import (
    DayRange,
    day_block,
    count_distinct_days_in_block,
    parse_day,
)
from tillbook.functions.money import cents_to_decimal, sum_money, to_cents
from tillbook.jobs.curate import curate_raw_folder
from tillbook.operators.curation import curate
from tillbook.session import overriding
from tillbook.settings import MissingSettingsError
from tillbook.sinks.curated_folder import read_curated_folder
from tillbook.sources.dataset import Dataset
from tillbook.sources.dimension import get_snapshot_table

MARCH_1 = date(2024, 3, 1)


def test_parse_day_accepts_only_valid_strict_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "2024-7-4",
        "2024-07",
        "20240704",
        " 2024-01-1",
        "2024-01-1 ",
        "",
    ]
    invalid += [
        "2024-01-1T",
        "2024-01-01\n",
        "2024-01-01T09:30",
        "0000-01-01",
        "+2024-1-01",
    ]
    invalid += [
        "-024-01-01",
        "2024-00-10",
        "2024-01-00",
        "2024-1--01",
        "２024-01-01",
        None,
    ]
    parsed_df = columns(spark, text=valid + invalid).select(
        "text", parse_day("text").cast("string")
    )
    assert_rows(parsed_df, [*zip(valid, valid), *[(text, None) for text in invalid]])


def test_parse_day_matches_python_on_two_character_mutations(spark):
    def validate_iso_date(text):
        with contextlib.suppress(ValueError):
            return text if date.fromisoformat(text).isoformat() == text else None

    texts = set()
    for positions in itertools.combinations(range(10), 2):
        for replacements in itertools.product(["", *"01-+ T\t\x7f\u00e9"], repeat=2):
            characters = dict(enumerate("2024-02-19")) | dict(
                zip(positions, replacements)
            )
            texts.add("".join(characters.values()))
    parsed_df = columns(spark, text=list(texts)).select(
        "text", parse_day("text").cast("string")
    )
    assert_rows(parsed_df, [(text, validate_iso_date(text)) for text in texts])


def test_rounding_to_cents_matches_decimal_arithmetic(spark):
    def round_to_cents(amount):
        if not abs(amount) < 1e16:
            return None
        return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rng = random.Random(6)
    amounts = [
        0.0,
        -0.0,
        0.1 + 0.2,
        1.005,
        -2.675,
        1e12,
        1e16,
        1e308,
        math.inf,
        math.nan,
    ]
    for _ in range(5000):
        amount = rng.uniform(-1, 1) * 10 ** rng.randrange(14)
        amounts.append(round(amount, rng.randrange(5)))
    rows = (
        columns(spark, amount=amounts)
        .select(cents_to_decimal(to_cents("amount")))
        .collect()
    )
    assert [row[0] for row in rows] == list(map(round_to_cents, amounts))


def test_sum_money_is_exact_across_magnitudes_and_signs(spark):
    rng = random.Random(9)
    cents = [
        rng.randrange(-(10**digits) + 1, 10**digits) for digits in [*range(1, 19)] * 20
    ]
    cents += [10**18 - 1] * 50
    total = columns(spark, cents=[*cents, None]).agg(sum_money()).first()[0]
    assert total == Decimal(sum(cents)) / 100


def test_distinct_days_are_counted_across_blocks_and_before_1970(spark):
    rng = random.Random(7)
    days = [date(1970, 1, 1) + timedelta(rng.randrange(-200, 200)) for _ in range(600)]
    blocks = columns(spark, day=[*days, None]).groupBy(day_block("day"))
    counts = blocks.agg(count_distinct_days_in_block("day").alias("days")).collect()
    assert sum(row.days for row in counts) == len(set(days))


def test_date_range_filter_is_pushed_down_to_file_scan(spark, small_dir):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(date,2024-12-31)" in get_physical_plan(
            Dataset(spark, small_dir).published
        )


def test_date_range_splits_into_months():
    months = DayRange(date(2023, 12, 30), MARCH_1).months()
    starts_and_lengths = [(month.first.day, len(month)) for month in months]
    assert starts_and_lengths == [(30, 2), (1, 31), (1, 29), (1, 1)]
    with pytest.raises(ValueError, match="after its end"):
        DayRange(MARCH_1, date(2024, 1, 1))


def test_totals_are_exact_and_count_non_null_ids(spark):
    transactions_df = make_transactions_df(
        spark,
        make_sale("a", 10.10),
        make_sale(None, 20.20),
        make_sale("b", None, category=2),
        make_sale("c", float("nan"), category=2),
        make_sale("d", 1.005, day=""),
        make_sale("e", -0.125, day="2024-13-45"),
        make_sale("f", 1e16, day=None),
        make_sale("unknown", 1.0, category=9),
        make_sale("missing", 1.0, category=None),
    )
    rows = curate(
        transactions_df, make_categories_df(spark, (1, "Teas"), (2, "Rugs"))
    ).collect()
    assert set(rows) == {
        (MARCH_1, 1, "Teas", 30.3, 1),
        (MARCH_1, 2, "Rugs", None, 2),
        (None, 1, "Teas", 0.88, 3),
    }


def test_totals_exceeding_int64_cents_do_not_overflow(spark):
    transactions_df = make_transactions_df(spark, *[make_sale("a", 9e15)] * 20)
    curated_df = curate(transactions_df, make_categories_df(spark, (1, "Teas")))
    assert curated_df.first().total_amount == 1.8e17


def test_duplicate_dimension_keys_fan_out_in_join(spark):
    dimension_df = make_categories_df(spark, (1, "Teas"), (1, "Teas"), (1, "Herbs"))
    curated_df = curate(make_transactions_df(spark, make_sale("a", 2.5)), dimension_df)
    assert_rows(
        curated_df, [(MARCH_1, 1, "Teas", 5.0, 2), (MARCH_1, 1, "Herbs", 2.5, 1)]
    )


def test_curation_prunes_columns_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(Dataset(spark, small_dir).curated)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    assert "IsNotNull(category_id)" in plan
    assert "customer_id" not in plan and "description" not in plan


def write_raw(path, *days):
    path.parent.mkdir(parents=True, exist_ok=True)
    sales = [
        {"transaction_id": "T", "amount": 2, "date": day, "category_id": 1}
        for day in days
    ]
    # The last line is deliberately truncated.
    path.write_text("\n".join([*map(json.dumps, sales), "", '{"amount":']))


@pytest.fixture
def paths(spark, tmp_path):
    get_snapshot_table(spark, f"{tmp_path}/db", "public").replace(
        make_categories_df(spark, (1, "Teas"))
    )
    return f"{tmp_path}/raw", f"{tmp_path}/curated", f"{tmp_path}/db"


def test_job_reports_row_counts_and_rerun_removes_stale_partitions(
    spark, tmp_path, paths, capsys
):
    write_raw(tmp_path / "raw" / "nested" / "a.json", "2024-01-01", "2024-01-02")
    metrics = curate_raw_folder(spark, *paths)
    assert (metrics.raw_rows, metrics.malformed_rows, metrics.dimension_rows) == (
        3,
        1,
        1,
    )
    assert "2024-01-02" in capsys.readouterr().out

    write_raw(tmp_path / "raw" / "nested" / "a.json", "2024-03-01")
    with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        curate_raw_folder(spark, *paths)
    assert_rows(read_curated_folder(spark, paths[1]), [(MARCH_1, 1, "Teas", 2.0, 1)])
    (file,) = list_parquet_files(paths[1])
    assert file.startswith("transaction_date=2024-03-01/")
    assert (
        pq.read_metadata(f"{paths[1]}/{file}").row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_error_lists_all_missing_settings(spark):
    with pytest.raises(MissingSettingsError) as exc_info:
        curate_raw_folder(spark, None, "/somewhere", " ")
    assert exc_info.value.names == ["raw_path", "dimension_database"]


def test_job_does_not_overwrite_input_or_unrelated_directory(spark, tmp_path, paths):
    raw_path, _, database = paths
    write_raw(tmp_path / "raw" / "a.json", "2024-01-01")
    with pytest.raises(ValueError, match="lies within"):
        curate_raw_folder(spark, raw_path, str(tmp_path), database)
    with pytest.raises(ValueError, match="Refusing to replace"):
        curate_raw_folder(spark, raw_path, database, database)
    assert get_snapshot_table(spark, database, "public").exists()
