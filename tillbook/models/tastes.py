"""Cluster customers by category mix and recommend categories based on the clusters.

Each category is a feature, and each customer is a sparse vector of category shares. Rows are
pre-aggregated by customer and category, so even the largest account has at most one entry per
feature.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.expressions import array_literal, prepend_hash_key
from tillbook.models import convergence
from tillbook.operators.curation import get_known_category_ids
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import add_row_numbers
from tillbook.operators.typed_rows import parse_transactions_until
from tillbook.sizing import MeasuredTable
from tillbook.workspace import materialize_with_metrics

_SEED = 7


def _index_categories(categories: DataFrame) -> MeasuredTable:
    """Assign a zero-based feature index (`axis`) to distinct categories, ordered by ID."""
    # Materialize a placeholder `axis` column so that the measured size includes it.
    table = materialize_with_metrics(categories.withColumn("axis", F.lit(0)), "axes")
    axis = (F.col("position") - 1).cast("int").alias("axis")
    return replace(
        table, rows=add_row_numbers(table, ["category_id"]).select("category_id", axis)
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark only has a function for dense vectors."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]


def _build_customer_profiles(
    df: DataFrame,
    category_index: MeasuredTable,
    min_rows: int,
    scale: Callable[[Column], Column],
) -> MeasuredTable:
    """Compute each customer's `row_count`, purchased category indices (`bought`) and `features`."""
    counts = df.groupBy("customer_id", "category_id").count()
    shares = F.transform(
        "entries.count", lambda count: scale(count / F.col("row_count"))
    )
    profiles = (
        lookup_join(counts, category_index, ["category_id"])
        .groupBy(prepend_hash_key("customer_id"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("entries"),
        )
        .filter(F.col("row_count") >= min_rows)
        .select(
            "customer_id",
            "row_count",
            F.col("entries.axis").alias("bought"),
            _sparse_vector(
                category_index.row_count, F.col("entries.axis"), shares
            ).alias("features"),
        )
    )
    return materialize_with_metrics(profiles, "profiles")


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    kmeans = KMeans(
        k=num_clusters, maxIter=convergence.MAX_ITERATIONS, tol=1e-3, seed=_SEED
    )
    model = kmeans.setPredictionCol("segment").fit(profiles)
    convergence.require_converged("clustering", model.summary.numIter)
    return model


def segment_customers(
    transactions: DataFrame, segments: int = 8, min_rows: int = 5
) -> DataFrame:
    """Assign a k-means `segment` to every customer with at least `min_rows` categorised rows."""
    df = transactions.select("customer_id", "category_id").dropna()
    category_index = _index_categories(df.select("category_id").distinct())
    profiles = _build_customer_profiles(
        df, category_index, min_rows, scale=lambda share: share
    )
    segmented = profiles.rows.withColumn("segment", F.lit(0))
    if profiles.row_count:
        segmented = _fit_kmeans(profiles.rows, segments).transform(profiles.rows)
    return segmented.select("customer_id", "row_count", "segment")


def recommend_categories(
    transactions: DataFrame,
    dimension: DataFrame,
    cutoff: date,
    count: int = 5,
    tastes: int = 12,
) -> DataFrame:
    """Recommend the top `count` unpurchased categories to each customer seen by `cutoff`.

    Customers are grouped into `tastes` clusters, and categories are ranked by popularity within
    each cluster. Clustering uses the square roots of the category shares so that a single
    category does not dominate.
    """
    history = parse_transactions_until(transactions, cutoff, "customer_id")
    sold = history.select("category_id").distinct()
    category_index = _index_categories(
        sold.join(get_known_category_ids(dimension), "category_id")
    )
    profiles = _build_customer_profiles(
        history, category_index, min_rows=1, scale=F.sqrt
    )

    rankings = []
    segmented = profiles.rows.withColumn("segment", F.lit(0))
    if profiles.row_count:
        model = _fit_kmeans(profiles.rows, tastes)
        rankings = np.argsort(
            -np.array(model.clusterCenters()), axis=1, kind="stable"
        ).tolist()
        segmented = model.transform(profiles.rows)

    ranking = F.get(array_literal(rankings, "array<int>"), F.col("segment"))
    candidates = F.slice(ranking, 1, F.size("bought") + count)
    top_k = F.slice(F.array_except(candidates, "bought"), 1, count)
    recommendations = segmented.select(
        "customer_id", F.posexplode(top_k).alias("index", "axis")
    )
    return lookup_join(recommendations, category_index, ["axis"]).select(
        "customer_id", (F.col("index") + 1).alias("position"), "category_id"
    )
