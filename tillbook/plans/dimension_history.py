"""Version history and key quality checks for the category dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.days import month_of
from tillbook.operators.category_loads import get_latest_valid_loads
from tillbook.operators.curation import aggregate_daily_totals
from tillbook.operators.joins import choose_join_strategy
from tillbook.operators.running import add_row_numbers
from tillbook.sources.statements import decode_records
from tillbook.workspace import materialize_with_metrics


def audit_dimension_keys(dimension: DataFrame, transactions: DataFrame) -> DataFrame:
    """Report duplicate keys, normalized name collisions and join fan-out for each dimension ID."""
    normalized_name_window = Window.partitionBy(F.lower(F.trim("name")))
    key_stats = (
        dimension.withColumn(
            "clashes",
            F.min("id").over(normalized_name_window)
            < F.max("id").over(normalized_name_window),
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("dimension_rows"),
            F.count_distinct("name").alias("distinct_names"),
            F.max("clashes").alias("name_clash"),
        )
    )
    transaction_counts = transactions.groupBy(F.col("category_id").alias("id")).agg(
        F.count("*").alias("raw_rows")
    )
    return (
        key_stats.join(transaction_counts, "id", "left")
        .fillna({"raw_rows": 0})
        .withColumn("surplus_rows", F.col("raw_rows") * (F.col("dimension_rows") - 1))
    )


def build_version_history(loads: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each category. Unchanged reloads do not create a version."""
    history_window = Window.partitionBy("id").orderBy("loaded_at")
    tracked_cols = F.struct("name", "description")
    return (
        get_latest_valid_loads(loads, "loaded_at")
        .withColumn(
            "is_change",
            ~tracked_cols.eqNullSafe(F.lag(tracked_cols).over(history_window)),
        )
        .filter("is_change")
        .select(
            "id",
            F.row_number().over(history_window).alias("version"),
            "name",
            "description",
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(history_window).alias("valid_to"),
        )
    )


def compute_point_in_time_sales(
    transactions: DataFrame, dimension: DataFrame, loads: DataFrame
) -> DataFrame:
    """Compute monthly sales by the category name in effect on the transaction date.

    Daily totals and names are unioned into one timeline per category, and the latest name is
    forward-filled. The name from the dimension has a null date, so it sorts first.
    """
    initial_names = dimension.groupBy("id").agg(F.min("name").alias("name"))
    daily_loads = get_latest_valid_loads(
        loads, F.col("loaded_at").cast("date").alias("transaction_date")
    )
    names = daily_loads.unionByName(initial_names, allowMissingColumns=True).select(
        F.col("id").alias("category_id"), "transaction_date", "name"
    )
    daily_totals = aggregate_daily_totals(transactions).dropna(
        subset=["transaction_date", "category_id"]
    )

    timeline_window = Window.partitionBy("category_id").orderBy(
        F.asc_nulls_first("transaction_date"), F.asc_nulls_last("name")
    )
    return (
        daily_totals.unionByName(names, allowMissingColumns=True)
        .withColumn(
            "category_name", F.last("name", ignorenulls=True).over(timeline_window)
        )
        .dropna(subset=["transaction_count", "category_name"])
        .groupBy(
            month_of("transaction_date").alias("month"), "category_id", "category_name"
        )
        .agg(
            F.sum("total_amount").cast("double").alias("monthly_sales"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )


def diff_consecutive_fetches(pages: DataFrame) -> DataFrame:
    """Return the `(id, name)` pairs `added` or `removed` in each fetch since the previous one."""
    fetches = pages.groupBy("statement_id").agg(F.max("fetched_at").alias("fetched_at"))
    numbered = add_row_numbers(
        materialize_with_metrics(fetches, "fetches"), ["fetched_at", "statement_id"]
    )
    numbered = materialize_with_metrics(numbered.drop("fetched_at"), "order")
    fetch_order = numbered.rows
    join = choose_join_strategy(numbered)

    # Emit each pair for its own fetch and the next. A pair present on only one side has changed.
    records = decode_records(pages, numbers_as_text=False).dropna(subset="id")
    exploded = join(records, fetch_order, ["statement_id"]).withColumn(
        "age", F.explode(F.lit([0, 1]))
    )
    change_type = F.when(F.max("age") == 0, "added").when(F.min("age") == 1, "removed")
    changes = (
        exploded.groupBy(
            (F.col("position") + F.col("age")).alias("position"), "id", "name"
        )
        .agg(change_type.alias("change"))
        .dropna(subset="change")
    )
    previous_fetches = fetch_order.select(
        (F.col("position") + 1).alias("position"),
        F.col("statement_id").alias("previous_statement_id"),
    )
    changes_with_ids = join(
        join(changes, fetch_order, ["position"]), previous_fetches, ["position"]
    )
    return changes_with_ids.select(
        "statement_id", "id", "name", "change", "previous_statement_id"
    )
