"""Test that retrying tasks that fail after writing their files produces no duplicate output."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import assert_rows
from tests.llm.samples import make_documents_df, random_text
from tillbook.llm import tasks, token_files, warc
from tillbook.llm.corpus import VOCABULARY
from tillbook.llm.tokens import get_tokenizer_path

TEXTS = {n: random_text(n, 200) for n in range(30)}


def unreliable_map_batches(rows, transform, schema):
    def fail_first_attempt(batches):
        yield from transform(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return tasks.map_batches(rows, fail_first_attempt, schema)


def test_archive_writes_are_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "map_batches", unreliable_map_batches)
    pages_df = (
        make_documents_df(spark, TEXTS)
        .toDF("page_id", "html")
        .withColumn("url", F.lit(None))
    )
    warc.write_archives(pages_df, str(tmp_path), layout=warc.ArchiveLayout(3_000, 400))
    responses_df = warc.read_archives(spark, str(tmp_path)).filter(
        "record_type = 'response'"
    )
    assert_rows(
        responses_df.select("page_id", F.col("payload").cast("string")), TEXTS.items()
    )


def test_token_file_writes_are_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    def round_trip(output_dir):
        tokenizer_path = get_tokenizer_path(VOCABULARY)
        token_files.write_token_files(
            make_documents_df(spark, TEXTS), output_dir, tokenizer_path, 2, 2_000
        )
        return token_files.read_token_files(spark, output_dir)

    expected = round_trip(f"{tmp_path}/undisturbed").collect()
    monkeypatch.setattr(token_files, "map_batches", unreliable_map_batches)
    assert_rows(round_trip(f"{tmp_path}/disturbed"), expected)
