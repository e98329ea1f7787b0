"""Queries that run each operator with standard settings on the full tables of a dataset directory.

If an operator's output is as large as the corpus, the query returns a digest of it instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    decontamination,
    licenses,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    token_files,
    top_k,
    toxicity,
    warc,
)
from tillbook.llm.corpus import VOCABULARY, Corpus
from tillbook.llm.inputs import texts_by_id
from tillbook.llm.tokens import get_tokenizer_path
from tillbook.llm.training import is_held_out
from tillbook.workspace import create_scratch_path


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and remaining text digest."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        Corpus(spark, data_dir).texts, window_words=13
    )
    text = F.coalesce("text", F.lit(""))
    single_spaced = F.trim(
        F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "repeats.n_words", "repeats.n_removed", digest)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by matching fixed phrases and notice templates."""
    return licenses.scan_licenses(Corpus(spark, data_dir).texts).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and return the record metadata read back from them."""
    archive_dir = create_scratch_path(spark, "warc")
    warc.write_archives(
        Corpus(spark, data_dir).table("pages"), archive_dir, min_revisit_bytes=0
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    pages = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir), [*payload_cols, "n_segments"]
    )
    return pages.select(
        "page_id", *payload_cols, "record_type", "refers_to", "n_segments", "problem"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and maximum containment."""
    corpus = Corpus(spark, data_dir)
    contamination = (
        decontamination.find_contamination(corpus.texts, corpus.table("benchmark"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    report = (
        texts_by_id(corpus.texts)
        .select("doc_id")
        .join(contamination, "doc_id", "left")
        .fillna(0)
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return report.select("doc_id", is_contaminated, "n_items", "containment")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its expected severity, from 0 to 3."""
    corpus = Corpus(spark, data_dir)
    model = toxicity.fit_flags(corpus.texts, corpus.training_labels)
    return toxicity.score_toxicity(corpus.texts, model).select(
        "doc_id",
        (F.col("grade") > 0).alias("toxic"),
        "toxicity",
        "severity",
        "grade",
        is_held_out().alias("held_out"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    token_dir = create_scratch_path(spark, "tokens")
    docs = Corpus(spark, data_dir).texts
    token_files.write_token_files(
        docs, token_dir, get_tokenizer_path(VOCABULARY), end_id=2
    )
    tokens = token_files.read_token_files(spark, token_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for every 20th embedding."""
    vector = top_k.quantize(F.col("embedding"), scale=64).alias("vector")
    vectors = Corpus(spark, data_dir).table("embeddings").select("vec_id", vector)
    return top_k.top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    docs = Corpus(spark, data_dir).texts
    return packing.sequence_layout(docs, get_tokenizer_path(VOCABULARY), end_id=1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    model = quality.fit_quality(corpus.texts, corpus.training_labels)
    scored = quality.score_quality(corpus.texts, model, threshold=0.3)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using word bigrams as shingles."""
    docs = Corpus(spark, data_dir).texts
    return near_dedup.near_duplicate_groups(docs, shingle_words=2, threshold=0.8)
