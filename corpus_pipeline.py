"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory containing
the `labels` and `benchmark` tables. All but the last preserve the input schema, including extra
columns. Empty input produces empty output. Null and empty texts are scored by the classifier like
any other text and pass the later filters. From the second stage on, rows with a null id are dropped
and the rest are deduplicated by id (see `tillbook.llm.inputs`).
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import decontamination, near_dedup, packing, quality, substring_dedup
from tillbook.llm.corpus import VOCABULARY, Corpus
from tillbook.llm.tokens import get_tokenizer_path
from tillbook.session import create_session
from tillbook.workspace import (
    materialize_and_clean_up,
    generate_unique_name,
    working_space,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled subset of `docs` and drop low-quality documents."""
    model = quality.fit_quality(docs, Corpus(spark, sf_dir).training_labels)
    return quality.drop_low_quality(docs, model)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's earliest."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings found in an earlier document, dropping documents that lose every word.

    If the `n_chars` column is present, it is recomputed for modified texts.
    """
    report_col = generate_unique_name("repeats")
    deduped_df = substring_dedup.remove_duplicate_substrings(
        docs, window_words=13, report=report_col
    )
    n_removed = F.col(report_col)["n_removed"]
    n_words = F.col(report_col)["n_words"]
    is_unchanged = n_removed == 0
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(text_length)
        )
    return deduped_df.filter(is_unchanged | (n_removed < n_words)).drop(report_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    return decontamination.drop_contaminated(
        docs, Corpus(spark, sf_dir).table("benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into 2,048-token sequences, returning one row per document piece."""
    return packing.sequence_layout(docs, get_tokenizer_path(VOCABULARY), end_id=1)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its output as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_path", help="new folder for the layout of the sequences"
    )
    args = parser.parse_args()
    with working_space():
        run(create_session("corpus pipeline"), args.data_dir).write.parquet(
            args.output_path
        )


if __name__ == "__main__":
    main()
