"""Test sketch-based contamination detection against a brute-force comparison of all pairs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    word_ngrams,
)
from tillbook.llm.decontamination import drop_contaminated, find_contamination

ITEMS = [
    random_text(f"item {size}", size, vocabulary=10**6)
    for size in (4, 5, 6, 9, 14, 37, 70, 400)
]


def shingles(text):
    return set(
        word_ngrams(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()), 5
        )
    )


def generate_overlapping_texts(item):
    words = item.split()
    midpoint = len(words) // 2
    yield item
    yield f"{random_text(1, 10_000)} ({item.upper().replace(' ', ', ')}) {random_text(2, 10_000)}"
    yield " ".join([*words[midpoint:], random_text(3, 500), *words[:midpoint]])
    for n_replacements in range(1, 1 + len(words) // 8):
        yield f"{replace_random_words(item, n_replacements, n_replacements)} {random_text(n_replacements, 50)}"
    for n_dropped in range(1, 5):
        yield " ".join(words[n_dropped:])


@pytest.mark.parametrize(
    ("percent", "is_large"), [(80, False), (50, True), (100, False)]
)
def test_find_contamination_matches_brute_force(spark, request, percent, is_large):
    if is_large:
        request.getfixturevalue("nothing_fits_broadcast")
    texts = [
        text for item in ITEMS for text in generate_overlapping_texts(item)
    ] + EDGE_CASE_TEXTS
    items = [
        *enumerate(ITEMS),
        (None, ITEMS[5]),
        (4, ITEMS[3]),
        (20, None),
        (21, "same " * 9),
    ]
    shingled_items = [(item_id, shingles(item)) for item_id, item in items]
    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(shared),
            len(shared) / len(item_shingles),
        )
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in shingled_items
        if (shared := item_shingles & doc_shingles)
        and 100 * len(shared) >= percent * len(item_shingles)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_documents_df(spark, items * 2, "item_id")
    assert_rows(
        find_contamination(docs, benchmark_df, threshold=percent / 100), expected
    )


def test_finds_all_benchmark_items_in_a_single_document(spark):
    items = [random_text(n, 12, vocabulary=10**9) for n in range(600)]
    docs = make_documents_df(spark, {1: "\n".join(items)})
    matches_df = find_contamination(
        docs, make_documents_df(spark, enumerate(items), "item_id")
    )
    assert_rows(matches_df.select("item_id"), [(item_id,) for item_id in range(600)])


@pytest.mark.parametrize(("items", "kept"), [({1: ITEMS[5]}, [2, 3]), ({}, [1, 2, 3])])
def test_handles_null_ids_duplicate_ids_and_column_name_conflicts(spark, items, kept):
    rows = [(None, "a"), (1, ITEMS[5]), (1, ITEMS[5]), (2, None), (3, ITEMS[6])]
    docs = make_documents_df(spark, rows).withColumns(
        {"item_id": F.lit(7), "items": F.lit(8)}
    )
    benchmark_df = make_documents_df(spark, items, "item_id").withColumn(
        "doc_id", F.lit(3)
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert_rows(clean_df.drop("text"), [(doc_id, 7, 8) for doc_id in kept])
