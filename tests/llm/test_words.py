"""Vectorized word splitting and hashing match processing each text individually."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_rows
from tests.llm.samples import make_documents_df, word_ngrams, split
from tillbook.llm.inputs import deduplicate_by_id, texts_by_id
from tillbook.llm.tasks import slice_texts
from tillbook.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("abAé😀\x00 \t\n\x0b\xa0", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans(), st.integers(1, 4))
def test_shingles_match_word_ngrams_and_hash_without_collisions(
    texts, fold_case, width
):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], fold_case=fold_case)
    _, starts, ends = words.shingles(width)
    expected = [
        b" ".join(ngram)
        for text in texts
        for ngram in word_ngrams(split(text, fold_case), width)
    ]
    assert words.span_strings(starts, ends).to_pylist() == expected
    hashes = words.span_hashes(starts, ends).tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_words_are_hashed_without_truncation():
    word = "abcdefgh" * 50
    variants = [
        word,
        word + "a",
        word[:-1] + "x",
        word[:200] + "x" + word[201:],
        word + "\0",
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 5_000, None, "b", "c" * 3_000, ""])
    assert slice_texts(texts, 2_000) == [
        slice(0, 1),
        slice(1, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    assert slice_texts(texts[:0]) == []


def test_drops_null_ids_and_deduplicates_by_id(spark):
    docs_df = make_documents_df(
        spark, [(None, "z"), (1, "a"), (1, "b"), (1, None), (2, None), (2, None)]
    )
    assert_rows(texts_by_id(docs_df), [(1, "b"), (2, "")])
    wide_df = docs_df.withColumns(
        {"row": F.create_map(F.lit(1), "text"), "count": F.lit(7)}
    )
    assert_rows(
        deduplicate_by_id(wide_df), [(1, "b", {1: "b"}, 7), (2, None, {1: None}, 7)]
    )
