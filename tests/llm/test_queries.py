"""Test the queries and the pipeline on a supplied corpus, synthetic cases and empty tables."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, replace_random_words, random_text
from tillbook.discovery import public_functions
from tillbook.llm import expected_sql, queries
from tillbook.llm.corpus import Corpus
from tillbook.workspace import materialize

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES = public_functions(queries) | {"pipeline": corpus_pipeline.run}
QUERIES_WITH_EXPECTED_SQL = [
    name for name in QUERIES if hasattr(expected_sql, name.upper())
]


@pytest.fixture(scope="module")
def no_corpus_dir(tmp_path_factory, small_dir):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for filename in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_table(f"{small_dir}/{filename}")[:0], data_dir / filename
        )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.register(table, pq.read_table(f"{small_dir}/{table}.parquet"))
    expected = connection.sql(getattr(expected_sql, name.upper()))
    actual_df = QUERIES[name](spark, small_dir)
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, no_corpus_dir, name):
    assert QUERIES[name](spark, no_corpus_dir).collect() == []


def test_quality_scores_predict_held_out_labels(spark, medium_dir):
    labels_df = Corpus(spark, medium_dir).table("labels")
    rows = queries.quality_scores(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 50


def test_each_pipeline_stage_affects_only_its_target_documents(spark, tmp_path):
    def make_text(seed, n_words=150):
        return random_text(seed, n_words, vocabulary=10**5)

    clean = {n: make_text(n) for n in range(100)}
    low_quality = {n: make_text(n).replace(" ", "$$$ ") for n in range(100, 130)}
    passage = make_text("passage", 55)
    benchmark_item = make_text("item", 30)
    injected = {
        200: clean[1],
        201: replace_random_words(clean[2], 0, 1),
        202: f"{make_text(202)}\n{passage}",
        203: f"{make_text(203)}\n{passage}",
        204: f"{make_text(204)} {benchmark_item} {make_text(205)}",
        205: passage,
    }
    texts = [
        *(clean | low_quality | injected).items(),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    texts += [(None, "a"), (5, clean[5])]
    tables = {
        "documents": [
            {
                "score": "own",
                "doc_id": doc_id,
                "text": text,
                "n_chars": text and len(text) or 0,
            }
            for doc_id, text in texts
        ],
        "labels": [{"doc_id": n, "quality": int(n in clean)} for n in range(20, 120)],
        "benchmark": [{"item_id": 1, "text": benchmark_item}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    docs = input_df = Corpus(spark, str(tmp_path)).table("documents")
    remaining = clean | low_quality | injected
    expected_changes = [
        (low_quality, {}),
        ([200, 201], {}),
        ([205], {203: f"{make_text(203)}\n"}),
        ([204], {}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        remaining = {
            doc_id: text
            for doc_id, text in remaining.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert docs.dtypes == input_df.dtypes
        expected = [
            ("own", doc_id, text, len(text)) for doc_id, text in remaining.items()
        ]
        duplicate_rows = (
            [expected[5]] if stage is corpus_pipeline.keep_good_documents else []
        )
        assert_rows(docs.filter("doc_id < 300"), expected + duplicate_rows)

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    completeness_df = pieces_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert_rows(completeness_df, docs.select("doc_id", F.lit(True)).collect())
