"""Sample labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.inputs import texts_by_id
from tillbook.workspace import materialize, working_space

_NUM_FOLDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    rows: int
    text_bytes: int


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate that selects a deterministic 20% holdout set for model evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % _NUM_FOLDS == 0


def collect_labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of full texts and labels whose rows and order do not depend on partitioning.

    Labelled documents are selected in id hash order, skipping any that exceed the remaining byte
    budget. Null and negative labels are ignored. If a document has multiple labels, the maximum
    is used.
    """
    texts_df = texts_by_id(docs_df)
    candidates_df = (
        labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label") >= 0)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
        .withColumn("turn", F.xxhash64("doc_id"))
        .orderBy("turn")
        .limit(limits.rows)
    )
    with working_space():
        sample_df = materialize(
            texts_df.join(F.broadcast(candidates_df), "doc_id"), "sample"
        )
        selected_keys, remaining_bytes = [], limits.text_bytes
        for sort_key, size in sorted(
            sample_df.select("turn", F.octet_length("text")).collect()
        ):
            if size <= remaining_bytes:
                selected_keys.append(sort_key)
                remaining_bytes -= size
        keys_table = pa.table({"turn": pa.array(selected_keys, pa.int64())})
        keys_df = F.broadcast(docs_df.sparkSession.createDataFrame(keys_table))
        table = sample_df.join(keys_df, "turn").toArrow().sort_by("turn")
    return table["text"].combine_chunks(), table["label"].to_numpy()
