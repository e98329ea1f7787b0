"""Test that packing places each token exactly once and fills sequences close to capacity."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import assert_rows, columns
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    assign_random_ids,
)
from tillbook.llm import packing
from tillbook.llm.corpus import VOCABULARY
from tillbook.llm.cutting_stock import plan_bins, solve_relaxation
from tillbook.llm.tokens import TOKEN_DTYPE, get_tokenizer_path
from tillbook.session import overriding


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(0, 20) | st.integers(0, 10**11)))
def test_plan_meets_demand_exactly_within_bin_capacity(demand):
    packed_counts = Counter()
    for counts_by_size, n_bins in plan_bins(demand, 60):
        assert (
            n_bins > 0
            and 0 < sum(size * count for size, count in counts_by_size.items()) <= 60
        )
        packed_counts.update(
            {size: count * n_bins for size, count in counts_by_size.items()}
        )
    assert packed_counts == +Counter(demand)


def test_generated_patterns_outperform_first_fit_decreasing():
    # Classic worst case for first-fit decreasing, which uses 11/9 of the optimal bin count.
    demand = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert sum(pattern.bins for pattern in plan_bins(demand, 100)) == 9_000


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211.0, 395.0, 610.0, 97.0])
    patterns, bin_counts = solve_relaxation(sizes, demand, 100)
    assert bin_counts @ patterns == pytest.approx(
        demand
    ) and bin_counts.sum() == pytest.approx(452.25)


@pytest.mark.parametrize("capacity", [100, 2_048])
def test_documents_round_trip_through_packed_sequences(spark, capacity):
    texts = assign_random_ids(
        [random_text(n, n) for n in range(400)]
        + EDGE_CASE_TEXTS
        + ["a " * (capacity - 1)]
    )
    rows = [*texts.items(), *list(texts.items())[:3], (None, "no id")]
    tokenizer_path = get_tokenizer_path(VOCABULARY)
    docs = make_documents_df(spark, rows).withColumn("length", F.lit(0))
    pieces_df = packing.tokenize_and_split(docs, tokenizer_path, 1, capacity)
    pieces_df = pieces_df.withColumns(
        {name: F.lit(-1) for name in ("size", "rank", "offset")}
    )
    packed_df = packing.pack_pieces(pieces_df, capacity)
    sequences = packing.assemble_sequences(packed_df, 70_000, capacity).collect()

    actual = {}
    for _, n_tokens, pieces, token_bytes in sequences:
        token_ids, end_offset = np.frombuffer(token_bytes, TOKEN_DTYPE).tolist(), 0
        for offset, doc_id, start, length in pieces:
            assert offset == end_offset and (doc_id, start) not in actual
            actual[doc_id, start], end_offset = (
                token_ids[offset : offset + length],
                offset + length,
            )
        padding = 0 if end_offset.bit_count() == 1 else capacity - end_offset
        assert (
            n_tokens == end_offset <= capacity
            and token_ids[end_offset:] == [70_000] * padding
        )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {}
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected |= {
            (doc_id, i): token_ids[i : i + capacity]
            for i in range(0, len(token_ids), capacity)
        }
    assert actual == expected
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences) > 0.98 * capacity * len(sequences)


def test_layout_is_independent_of_partitioning_with_skewed_lengths(spark):
    lengths = [700 if n % 3 else 1 + n for n in range(900)]
    pieces_df = columns(spark, doc_id=range(900), start=[0] * 900, length=lengths)
    expected = packing.pack_pieces(pieces_df).collect()
    overrides = {
        "spark.tillbook.group_rows": "4",
        "spark.tillbook.broadcast_bytes": "-1",
    }
    with overriding(spark, overrides):
        assert_rows(packing.pack_pieces(pieces_df.repartition(5)), expected)


def test_power_of_two_lengths_are_not_padded(spark):
    lengths_df = columns(spark, n=[1, 3, 512, 513, 2_048]).select(
        packing.padded_length(F.col("n"))
    )
    assert_rows(lengths_df, [(1,), (2_048,), (512,), (2_048,), (2_048,)])
