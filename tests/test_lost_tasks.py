"""Tests that retrying a task that failed after producing output changes no results or counts."""

import pytest
from pyspark import TaskContext

from tests.helpers import assert_matches_sql
from tillbook.expected_sql import expected_statements
from tillbook.jobs.curate import curate_with_statement
from tillbook.operators.curation import enrich
from tillbook.plans.customers import compute_running_spend
from tillbook.sinks.curated_folder import read_curated_folder
from tillbook.sources.dataset import Dataset
from tillbook.workspace import materialize_with_metrics

STATEMENTS = expected_statements()


def fail_first_task_attempt(df):
    """Return the same rows, making each task that reads them fail at the end of its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.repartition(2, "source_file").mapInArrow(fail_once, df.schema)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_materialize_writes_and_counts_rows_once_on_retry(data):
    materialized = materialize_with_metrics(
        fail_first_task_attempt(data.transactions), "feed"
    )
    assert (
        materialized.row_count == materialized.rows.count() == data.transactions.count()
    )


def test_curation_counts_rows_once_on_retry(spark, data, tmp_path):
    run = curate_with_statement(
        fail_first_task_attempt(data.transactions), data.statement_pages, str(tmp_path)
    )
    assert run.raw_rows == data.transactions.count()
    expected_sql = STATEMENTS["curate_with_fetched_dimension"]
    assert_matches_sql(
        read_curated_folder(spark, str(tmp_path)), expected_sql, data.folder
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_salted_join_does_not_drop_or_duplicate_rows_on_retry(data):
    enriched_df = enrich(fail_first_task_attempt(data.transactions), data.dimension)
    assert_matches_sql(enriched_df, STATEMENTS["enrich_transactions"], data.folder)


@pytest.mark.usefixtures("tiny_groups")
def test_range_partitioned_running_totals_are_exact_on_retry(data):
    running_spend_df = compute_running_spend(fail_first_task_attempt(data.transactions))
    assert_matches_sql(
        running_spend_df, STATEMENTS["customer_running_spend"], data.folder
    )
