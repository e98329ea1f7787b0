"""Token files match the tokenizer output for both bulk reads and random access."""

import numpy as np
import pyarrow as pa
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
from tillbook.llm import dac, files, token_files
from tillbook.llm.corpus import VOCABULARY
from tillbook.llm.token_files import TokenFile
from tillbook.llm.tokens import TOKEN_DTYPE, Encoder, get_tokenizer_path

TEXTS = assign_random_ids(
    [random_text(n, 7 * n) for n in range(60)] + ["<|endoftext|>It's"] + EDGE_CASE_TEXTS
)
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0'sStΣİé1.,J",
    "\u030c",
    "The",
    "'ll",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module", params=[VOCABULARY, "byte_bpe_50k.json"])
def both_ways(request):
    path = get_tokenizer_path(request.param)
    return Encoder(path, end_id=2), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(both_ways, texts):
    encoder, tokenizer = both_ways
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("count", [1, 63, 512, 513, 20_000])
def test_dac_decodes_arbitrary_positions_and_ranges(count):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    levels = dac.encode(values)
    positions = rng.permutation(count)
    assert (dac.decode_at(levels, positions) == values[positions]).all()
    for start, end in [(0, count), *np.sort(rng.integers(0, count + 1, (30, 2)))]:
        assert (
            dac.decode_range(levels, start, end - start).tolist()
            == values[start:end].tolist()
        )


def test_token_file_compresses_frequent_tokens_and_validates_bounds():
    ids = (49_000 - np.random.default_rng(0).zipf(1.3, 200_000) % 3_000).astype(
        TOKEN_DTYPE
    )
    content = token_files.serialize_token_file(np.array([7]), np.array([len(ids)]), ids)
    assert 8 * len(content) < 12 * len(ids)
    with pytest.raises(IndexError):
        TokenFile(content).tokens_at(np.array([len(ids)]))
    with pytest.raises(ValueError):
        TokenFile(content[:-100])


def test_corpus_round_trips_in_doc_id_order(spark, tmp_path, any_group_limit):
    tokenizer_path = get_tokenizer_path(VOCABULARY)
    output_dir = str(tmp_path)
    rows = [*TEXTS.items(), *list(TEXTS.items())[:3], (None, "no id")]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"start": F.lit(1), "file": F.lit(2)}
    )
    token_files.write_token_files(
        docs_df, output_dir, tokenizer_path, end_id=2, file_tokens=2_000
    )

    tokenizer, expected, tokens = Tokenizer.from_file(tokenizer_path), [], []
    for doc_id, text in sorted(TEXTS.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append(
            (doc_id, len(tokens), len(ids), np.array(ids, TOKEN_DTYPE).tobytes())
        )
        tokens += [(doc_id, token) for token in ids]
    assert_rows(token_files.read_token_files(spark, output_dir), expected)

    written_files = [
        TokenFile.open(str(file)) for file in sorted(tmp_path.glob("*.dac"))
    ]
    assert len(written_files) > 5
    assert np.concatenate([file.doc_ids for file in written_files]).tolist() == sorted(
        TEXTS
    )

    valid_positions = [*range(0, len(tokens) - 1, 37), len(tokens) - 1]
    positions_df = columns(spark, position=[*valid_positions, 0, None, -1, len(tokens)])
    assert_rows(
        token_files.look_up_tokens(positions_df, output_dir),
        [(pos, *tokens[pos]) for pos in valid_positions],
    )


def test_file_publishing_is_atomic_and_overwrites_on_retry(tmp_path):
    with pytest.raises(RuntimeError), files.publishing(
        str(tmp_path), "part.dac"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError("lost")
    assert not list(tmp_path.glob("*.dac"))
    for _ in range(2):
        with files.publishing(f"file:{tmp_path}", "part.dac") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.dac")] == [b"whole"]
