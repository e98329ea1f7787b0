"""Create the category dimension table and upsert loads into it by id.

The table is stored in `<database folder>/<schema>/dim_category` and registered in the Spark
catalog as `<schema>.dim_category`, so it persists across sessions even if the catalog does not.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.category_loads import (
    MAX_DESCRIPTION_LENGTH,
    MAX_NAME_LENGTH,
    get_latest_valid_loads,
    get_rejected_loads,
)
from tillbook.operators.merge import upsert_by_key
from tillbook.sinks.catalog import (
    create_database,
    point_table_at,
    require_external_within,
)
from tillbook.sinks.snapshots import SnapshotTable
from tillbook.sources.dimension import (
    DEFAULT_SCHEMA,
    get_snapshot_table,
    get_qualified_table_name,
)

log = logging.getLogger(__name__)

_CATEGORY_SCHEMA = "id bigint, name string, description string"
_CREATE_TABLE_SQL = f"""
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) (
        id BIGINT NOT NULL,
        name VARCHAR({MAX_NAME_LENGTH}) NOT NULL,
        description VARCHAR({MAX_DESCRIPTION_LENGTH}),
        created_at TIMESTAMP_NTZ DEFAULT localtimestamp()
    ) USING PARQUET LOCATION :location
"""


def create_dimension(
    spark: SparkSession,
    database: str,
    schema: str = DEFAULT_SCHEMA,
    initial_rows: DataFrame | None = None,
) -> SnapshotTable:
    """Create the schema and table if missing. Only a new table is seeded with `initial_rows`."""
    table = get_snapshot_table(spark, database, schema)
    table_name = get_qualified_table_name(schema)
    if not table.exists():
        if initial_rows is None:
            initial_rows = spark.createDataFrame([], schemas.DIMENSION)
        table.replace(initial_rows.select("id", "name", "description", "created_at"))
    create_database(spark, schema, f"{database}/{schema}")
    spark.sql(_CREATE_TABLE_SQL, {"table": table_name, "location": table.location()})
    require_external_within(spark, table_name, table.path)
    point_table_at(spark, table_name, table.location())
    return table


def _with_load_metadata(categories: DataFrame) -> DataFrame:
    ordering_cols = {
        "load_no": F.lit(1).cast("bigint"),
        "row_no": F.monotonically_increasing_id(),
    }
    return categories.withColumns(ordering_cols).withColumn(
        "loaded_at", F.localtimestamp()
    )


def create_load_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int, str, str | None]]
) -> DataFrame:
    """One load, submitted now, of `(id, name, description)` rows that are written out in code."""
    return _with_load_metadata(spark.createDataFrame(rows, _CATEGORY_SCHEMA))


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of loads, or one load as a `.csv` file headed `id,name,description`."""
    if not path.endswith(".csv"):
        return spark.read.schema(schemas.CATEGORY_LOADS).parquet(path)
    strict_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    return _with_load_metadata(
        spark.read.csv(
            path, _CATEGORY_SCHEMA, escape='"', multiLine=True, **strict_options
        )
    )


def reload_dimension(
    loads: DataFrame, database: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Replace all rows for each loaded id with its latest valid load row and a new timestamp.

    Invalid rows are skipped; those from the latest run are saved with rejection reasons in the
    sibling folder `dim_category_rejected`. Returns the table's rows with a `reloaded` flag.
    """
    spark = loads.sparkSession
    table = create_dimension(spark, database, schema)
    rejected = get_rejected_loads(loads)
    rejected.write.mode("overwrite").parquet(f"{table.path}_rejected")
    log.info("Load rows set aside: %d", rejected.count())

    updates = get_latest_valid_loads(loads).withColumn("created_at", F.localtimestamp())
    table.replace(upsert_by_key(table.read(), updates, ["id"]))
    point_table_at(spark, get_qualified_table_name(schema), table.location())

    reloaded_ids = updates.select("id", F.lit(True).alias("reloaded"))
    return table.read().join(reloaded_ids, "id", "left").fillna({"reloaded": False})


def prepare_dimension(
    spark: SparkSession,
    database: str,
    schema: str = DEFAULT_SCHEMA,
    initial_path: str | None = None,
    loads_path: str | None = None,
) -> None:
    """Create the dimension table, optionally seeding it from Parquet, and apply any loads."""
    initial_rows = None
    if initial_path:
        initial_rows = spark.read.schema(schemas.DIMENSION).parquet(initial_path)
    create_dimension(spark, database, schema, initial_rows)
    if loads_path:
        reload_dimension(read_loads(spark, loads_path), database, schema)
