"""Substring deduplication matches a brute-force comparison of all word windows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    word_ngrams,
    assign_random_ids,
    split,
)
from tillbook.llm import arrays, substring_dedup
from tillbook.llm.substring_dedup import remove_duplicate_substrings

PASSAGE = random_text("passage", 60)
TEXTS = assign_random_ids(
    [
        f"{random_text(n, 20)}\n{PASSAGE}  {random_text(-n, n % 7)}"
        for n in range(1, 200)
    ]
    + [replace_random_words(PASSAGE, n, 2).replace(" ", "\t") for n in range(20)]
    + [random_text(n, 300, vocabulary=3) for n in range(5)]
    + [
        random_text("long", 30_000),
        random_text("long", 20_000),
        PASSAGE.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
)


def expected_removed_positions(texts, window_words):
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        windows = word_ngrams(split(texts[doc_id]), window_words)
        duplicate_starts = [pos for pos, window in enumerate(windows) if window in seen]
        removed[doc_id] = {
            pos + i for pos in duplicate_starts for i in range(window_words)
        }
        seen.update(windows)
    return removed


@pytest.mark.parametrize("width", [1, 5, 13, 50])
def test_removes_only_words_in_duplicate_windows(spark, width):
    expected = expected_removed_positions(TEXTS, width)
    rows = remove_duplicate_substrings(make_documents_df(spark, TEXTS), width).collect()
    assert sorted(row.doc_id for row in rows) == sorted(TEXTS)
    for doc_id, text, (n_words, n_removed, spans) in rows:
        words, removed = split(TEXTS[doc_id]), expected[doc_id]
        assert (n_words, n_removed) == (len(words), len(removed))
        assert [pos for start, end in spans for pos in range(start, end)] == sorted(
            removed
        )
        assert split(text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or text == TEXTS[doc_id]


def super_kmers(texts, hot_minimisers=()):
    batch = pa.record_batch(
        {"doc_id": list(texts), "text": pa.array(texts.values(), pa.string())}
    )
    return substring_dedup._extract_super_kmers(
        batch, 13, np.sort(np.array(hot_minimisers, np.uint64))
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_incremental_bucket_deduplication_is_exact(monkeypatch, hashes_collide):
    if hashes_collide:
        full_hash = arrays.SpanHasher.__call__
        monkeypatch.setattr(
            arrays.SpanHasher, "__call__", lambda *args: full_hash(*args) % 16
        )
    batches = [
        substring_dedup._pack_kmers(super_kmers({key: TEXTS[key]}), 1) for key in TEXTS
    ]
    actual = {doc_id: set() for doc_id in TEXTS}
    for spans in substring_dedup._find_bucket_duplicates(
        iter(batches), 13, settling_bytes=5_000
    ):
        for span in spans.to_pylist():
            actual[span["doc_id"]].update(range(span["start"], span["end"]))
    assert actual == expected_removed_positions(TEXTS, 13)


def test_super_kmers_limit_shuffle_amplification():
    text = random_text(0, 5_000, vocabulary=10**6)
    n_shuffled = sum(
        len(words.split()) for words in super_kmers({1: text})["words"].to_pylist()
    )
    assert n_shuffled < 3.5 * 5_000


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    texts = {
        n: f"{random_text(n, 15, 10**9)} {PASSAGE} {random_text(-n, 15, 10**8)}"
        for n in range(1, 3_000)
    }
    partitioning = substring_dedup._plan_partitioning(
        make_documents_df(spark, texts), 13
    )
    candidates, _ = substring_dedup._deduplicate_kmers(
        super_kmers(texts, partitioning.hot_minimisers)
    )
    assert (
        np.unique(candidates["route"], return_counts=True)[1].max()
        < len(candidates) / 10
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [(None, "a b c"), (2, "a b c"), (2, "a b c"), (3, "x\na b c\ny"), (4, None)]
    extra_columns = {
        "start": F.lit(1),
        "words": F.lit(2),
        "a.b": F.lit(3),
        "repeats": F.lit(4),
    }
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows).withColumns(extra_columns), window_words=3
    )
    assert_rows(
        result_df.select(
            "doc_id", "text", "start", "words", "`a.b`", "repeats.n_removed"
        ),
        [(2, "a b c", 1, 2, 3, 0), (3, "x\n\ny", 1, 2, 3, 3), (4, None, 1, 2, 3, 0)],
    )
