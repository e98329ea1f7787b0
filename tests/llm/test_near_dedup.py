"""Test near-duplicate groups against a brute-force pairwise comparison of shingle sets."""

from itertools import combinations

import numpy as np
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
from tillbook.llm import arrays, hyperminhash, near_dedup
from tillbook.llm.near_dedup import drop_near_duplicates, near_duplicate_groups

ORIGINAL = random_text("original", 120)
TEMPLATE = random_text("template", 50)
CHAIN_WORDS = [f"link{n}" for n in range(400)]
TEXTS = assign_random_ids(
    [replace_random_words(ORIGINAL, n, n % 11) for n in range(150)]
    + [f"{TEMPLATE} {random_text(n, 5 + n % 12, vocabulary=10**9)}" for n in range(80)]
    + [" ".join(CHAIN_WORDS[start : start + 46]) for start in range(0, 300, 5)]
    + [random_text(n, 3 * n) for n in range(40)]
    + [ORIGINAL.upper(), "a b c d e", "a b c d e f", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    + [
        random_text("long", 20_000),
        replace_random_words(random_text("long", 20_000), 0, 100),
    ]
)


def expected_groups(texts, shingle_words, threshold_pct):
    words_by_id = {
        doc_id: split(text, fold_case=True) for doc_id, text in texts.items()
    }
    shingles = {
        key: set(word_ngrams(words, min(shingle_words, len(words)) or 1))
        for key, words in words_by_id.items()
    }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        shared = len(shingles[left_id] & shingles[right_id])
        if shared and 100 * shared >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - shared
        ):
            min_group, max_group = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                key: min_group if group_id == max_group else group_id
                for key, group_id in group_ids.items()
            }
    return [
        (key, len(shingles[key]), group_ids[key], group_ids[key] == key)
        for key in texts
    ]


@pytest.mark.parametrize(("width", "percent"), [(2, 80), (5, 60)])
def test_groups_are_connected_components_of_similar_pairs(spark, width, percent):
    groups_df = near_duplicate_groups(
        make_documents_df(spark, TEXTS), width, percent / 100
    )
    assert_rows(groups_df, expected_groups(TEXTS, width, percent))


def test_splitting_oversized_buckets_preserves_groups(spark, nothing_fits_broadcast):
    groups_df = near_duplicate_groups(
        make_documents_df(spark, TEXTS), 2, 0.8, block_shingles=2_000
    )
    assert_rows(groups_df, expected_groups(TEXTS, 2, 80))


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def make_page(prefix, n_suffix_words):
        return " ".join(
            [*CHAIN_WORDS[:81], *(f"{prefix}-{n}" for n in range(n_suffix_words))]
        )

    # Two pages are near duplicates if their non-template words total at most 20, or are shared.
    pages = [make_page(n, 11 + n % 15) for n in range(300)]
    texts = assign_random_ids(
        [*pages, make_page("short", 8), make_page(14, 26), make_page(7, 19)]
    )
    tile_row_counts = []
    original_links = near_dedup._ComponentFinder._links

    def spy_on_links(finder, members, tiles, side):
        tile_row_counts.append(members.select(F.explode(tiles)).count())
        return original_links(finder, members, tiles, side)

    monkeypatch.setattr(near_dedup._ComponentFinder, "_links", spy_on_links)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), 2, 0.8, block_shingles=2_000
    )
    assert_rows(groups_df, expected_groups(texts, 2, 80))
    assert groups_df.filter("NOT kept").count() == 42
    assert sum(tile_row_counts) < 4 * len(texts)


def test_handles_null_ids_duplicate_ids_and_column_name_conflicts(spark):
    rows = [
        (None, "a"),
        (5, ORIGINAL),
        (5, ORIGINAL),
        (7, ORIGINAL + " more"),
        (8, None),
        (9, ""),
    ]
    docs = make_documents_df(spark, rows).select(
        F.lit(False).alias("kept"), "text", "doc_id"
    )
    expected = [(False, ORIGINAL, 5), (False, None, 8), (False, "", 9)]
    assert_rows(drop_near_duplicates(docs), expected)


def sketch_pairs(n_pairs, set_size, shared):
    """Build sketches for pairs of sets with `set_size` elements each and `shared` in common."""
    elements = np.array([np.arange(set_size), np.arange(set_size) + set_size - shared])
    elements = elements + 2 * set_size * np.arange(n_pairs)[:, None, None]
    set_ids = np.repeat(np.arange(2 * n_pairs), set_size)
    return hyperminhash.build_sketches(
        set_ids, arrays.hash64(elements.ravel()), 2 * n_pairs
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 0b0001_1010000001 << 50 | 3
    larger_hash = 1 << 63 | 3
    registers = hyperminhash.build_sketches(
        np.array([0, 0]), np.array([larger_hash, min_hash], np.uint64), 1
    )
    assert registers[0, 3] == (3 + 1) << 10 | 0b1010000001
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [90, 9_000])
def test_jaccard_estimate_is_close_to_true_similarity(size):
    registers = sketch_pairs(1, size, shared=size * 8 // 9)
    estimate, _ = hyperminhash.estimate_jaccard(
        registers[0], registers[1:], size, np.array([size])
    )
    assert estimate[0] == pytest.approx(0.8, abs=0.06)


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    registers = sketch_pairs(1_500, 2_000, shared=0)
    mean_collisions = (
        ((registers[::2] == registers[1::2]) & (registers[::2] != 0)).sum(axis=1).mean()
    )
    expected = hyperminhash.expected_collisions(2_000, np.array([2_000]))
    assert mean_collisions == pytest.approx(expected[0], rel=0.2)


@pytest.mark.parametrize("size", [9, 90, 900])
def test_every_pair_at_threshold_shares_an_lsh_band(size):
    registers = sketch_pairs(500, size, shared=size * 8 // 9)
    keys = hyperminhash.band_keys(registers, hyperminhash.band_width(0.8))
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert not (keys[:-2] == keys[2:]).any()
