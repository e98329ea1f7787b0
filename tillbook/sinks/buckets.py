"""Parquet folders bucketed by a key.

Spark stores bucketing metadata only in the catalog, so reads and writes use an external table in a
scratch database. No persistent metastore is required.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.filesystem import qualify_path
from tillbook.sinks.catalog import create_scratch_database


class BucketSpec(NamedTuple):
    """A layout with `number` hash buckets on the `key` column."""

    key: str
    number: int

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite `path` with bucketed data. Each task writes one file per non-empty bucket."""
        spark = df.sparkSession
        writer = (
            df.write.format("parquet").mode("overwrite").bucketBy(self.number, self.key)
        )
        writer.saveAsTable(
            f"{create_scratch_database(spark)}.buckets", path=qualify_path(spark, path)
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder produced by `write` as a bucketed table."""
        table = f"{create_scratch_database(spark)}.buckets"
        ddl = f"""
            CREATE TABLE IDENTIFIER(:table) ({schema.toNullable().toDDL()}) USING PARQUET
            CLUSTERED BY (`{self.key}`) INTO {self.number} BUCKETS LOCATION :location
        """
        spark.sql(ddl, {"table": table, "location": qualify_path(spark, path)})
        return spark.table(table)
