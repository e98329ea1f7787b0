"""Handling of null and duplicate ids in operator inputs.

Rows with a null id are dropped, as results could not refer to them. Rows that share an id are
deduplicated to one document, page or vector: the row with the greatest value, with nulls lowest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.sizing import MeasuredTable


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one full row per non-null id. If there are no duplicates, only ids are shuffled."""
    df = df.filter(F.col(id_column).isNotNull())
    if (
        df.select(id_column)
        .groupBy(id_column)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return df
    row_structs = df.select(F.struct("*").alias("row"))
    row = F.col("row")
    max_row = F.max_by(row, F.struct(row[order_by], row.cast("string")))
    return (
        row_structs.groupBy(row[id_column])
        .agg(max_row.alias("chosen"))
        .select("chosen.*")
    )


def texts_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and `text`, deduplicated by id. A null text becomes an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(
        df.select(F.col(id_column).cast("bigint"), text), id_column
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, backtick-quoted to allow special characters in their names."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def exclude_documents(docs: DataFrame, doc_ids: DataFrame | MeasuredTable) -> DataFrame:
    """Deduplicate documents by id and drop those in `doc_ids`, leaving the columns unchanged."""
    return lookup_join(
        deduplicate_by_id(docs), doc_ids, ["doc_id"], "left_anti"
    ).select(quoted_columns(docs))
