"""End-to-end pipeline: dimension load, curation, validation, publishing and reporting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import qualify_path, require_disjoint_paths
from tillbook.functions.days import DayRange
from tillbook.jobs.curate import curate_raw_folder
from tillbook.jobs.dimension import prepare_dimension
from tillbook.jobs.publish import publish
from tillbook.jobs.reporting import export_report
from tillbook.jobs.validate import inspect_folder
from tillbook.plans import sales
from tillbook.settings import require_settings
from tillbook.sources.dimension import DEFAULT_SCHEMA


@dataclass(frozen=True)
class RunSettings:
    """Input and output settings for a pipeline run.

    Attributes:
        raw_path: folder of JSON Lines files.
        loads_path: Parquet table of category loads, or a CSV file of categories.
        dimension_database: folder in which the category table is stored.
        curated_path: folder to overwrite with the curated rows.
        database: catalog database in which to publish the curated table.
        report_path: folder to overwrite with the CSV report.
        dimension_schema: schema of the category table.
        initial_dimension_path: Parquet table used to seed a new category table.
        published_days: optional new date range for the published table.
    """

    raw_path: str
    loads_path: str
    dimension_database: str
    curated_path: str
    database: str
    report_path: str
    dimension_schema: str = DEFAULT_SCHEMA
    initial_dimension_path: str | None = None
    published_days: DayRange | None = None

    def check(self, spark: SparkSession) -> None:
        """Validate the settings, raising an error for missing values or overlapping paths."""
        paths = {
            "raw_path": self.raw_path,
            "loads_path": self.loads_path,
            "dimension_database": self.dimension_database,
            "curated_path": self.curated_path,
            "report_path": self.report_path,
        }
        require_settings(
            **paths, database=self.database, dimension_schema=self.dimension_schema
        )
        require_disjoint_paths(spark, **paths)


def run_all(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Run every stage and return sales by category, stopping at the first failure.

    Each stage is idempotent, so an interrupted run can safely be restarted.
    """
    settings.check(spark)
    dimension_args = (
        qualify_path(spark, settings.dimension_database),
        settings.dimension_schema,
    )
    prepare_dimension(
        spark, *dimension_args, settings.initial_dimension_path, settings.loads_path
    )
    curate_raw_folder(spark, settings.raw_path, settings.curated_path, *dimension_args)
    inspect_folder(spark, settings.curated_path)
    table = publish(
        spark, settings.curated_path, settings.database, settings.published_days
    )
    report = export_report(spark, table, sales.sales_by_category, settings.report_path)
    return report.orderBy(*sales.sales_rank_order())
