"""The main job: rebuild the curated folder from the raw feed and the category dimension."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import require_disjoint_paths
from tillbook.operators.curation import (
    aggregate_daily_totals,
    deduplicate_category_names,
    join_category_names,
    preview,
)
from tillbook.settings import require_settings
from tillbook.sinks.category_record import write_category_snapshot
from tillbook.sinks.curated_folder import overwrite_folder
from tillbook.sources.dimension import DEFAULT_SCHEMA, read_dimension
from tillbook.sources.raw_json import parse_lines, read_lines
from tillbook.sources.statements import get_latest_dimension
from tillbook.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationRun:
    """Input row counts and curated output of a curation run."""

    raw_rows: int
    malformed_rows: int
    dimension_rows: int
    curated: DataFrame


def _rebuild_curated_folder(
    transactions: DataFrame, dimension: DataFrame, curated_path: str
) -> CurationRun:
    # Materialize the dimension once, up front: it may be unavailable or change during the run.
    category_names = deduplicate_category_names(dimension)
    category_names = materialize_with_metrics(
        category_names, "names", total=F.sum("repeats")
    )
    # Aggregate counts with the totals to scan the feed once and avoid double counting on retries.
    count_exprs = [
        F.count("*").alias("raw_rows"),
        F.count_if("malformed").alias("malformed_rows"),
    ]
    totals = materialize_with_metrics(
        aggregate_daily_totals(transactions, *count_exprs),
        "totals",
        raw_rows=F.sum("raw_rows"),
        malformed_rows=F.sum("malformed_rows"),
    )
    run = CurationRun(
        raw_rows=totals.figures["raw_rows"] or 0,
        malformed_rows=totals.figures["malformed_rows"] or 0,
        dimension_rows=category_names.figures["total"] or 0,
        curated=join_category_names(totals.rows, category_names.rows),
    )
    log.info("Raw rows: %d, of which malformed: %d", run.raw_rows, run.malformed_rows)
    log.info("Dimension rows: %d", run.dimension_rows)
    overwrite_folder(run.curated, curated_path)
    write_category_snapshot(category_names.rows, curated_path)
    return run


def curate_raw_folder(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    dimension_database: str,
    dimension_schema: str = DEFAULT_SCHEMA,
) -> CurationRun:
    """Overwrite the curated folder with daily category totals from all raw JSON Lines files.

    Existing output is kept until the feed has been read in full. The job is stateless, so it is
    safe to rerun after a failure. On completion, it prints the first ten curated rows.
    """
    require_settings(
        raw_path=raw_path,
        curated_path=curated_path,
        dimension_database=dimension_database,
        dimension_schema=dimension_schema,
    )
    require_disjoint_paths(spark, raw_path=raw_path, curated_path=curated_path)
    dimension = read_dimension(spark, dimension_database, dimension_schema)
    run = _rebuild_curated_folder(
        parse_lines(read_lines(spark, raw_path)), dimension, curated_path
    )
    preview(run.curated).show(truncate=False)
    return run


def curate_with_statement(
    transactions: DataFrame, statement_pages: DataFrame, curated_path: str
) -> CurationRun:
    """Overwrite the curated folder, using the dimension from the latest fetched statement."""
    dimension = get_latest_dimension(statement_pages)
    return _rebuild_curated_folder(
        transactions.withColumn("malformed", F.lit(False)), dimension, curated_path
    )
