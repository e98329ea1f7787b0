"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm import arrays
from tillbook.llm.words import Words

# Columns named `ids` store token ids as raw bytes of this dtype; read them with `numpy.frombuffer`.
TOKEN_DTYPE = np.dtype("<u4")
ENCODING_BATCH_BYTES = 4 << 20

_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 64
_PROBE_TEXT = " It's a\t12\n3\v?!\f...\rStra\xdfe \n \u0301x 's, McDuff, e.g. The END. "
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the `$TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace; return the words and the offset of each text's first word."""
    words = Words(texts)
    return words.strings, words.offsets


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `Word.` into `word` and `.` to reduce cardinality, next to ASCII letters only."""
    words, bounds = _split_on_whitespace(texts)
    data, offsets = arrays.to_byte_buffer(words)
    multibyte_words = np.flatnonzero(np.diff(offsets) > 1)
    data = data.copy()
    first_pos = offsets[multibyte_words]
    last_pos = offsets[multibyte_words + 1] - 1
    data[
        first_pos[_IS_LETTER[data[first_pos]] & _IS_LETTER[data[first_pos + 1]]]
    ] |= ord("a") - ord("A")
    punctuation_pos = last_pos[
        np.isin(data[last_pos], list(b".,")) & _IS_LETTER[data[last_pos - 1]]
    ]
    split_offsets = np.sort(np.append(offsets, punctuation_pos), kind="stable")
    return arrays.to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, offsets[bounds]
    )


class Encoder:
    """Encodes texts without special tokens and appends `end_id`. Null texts are treated as empty.

    The tokenizer file is read on construction. Broadcast the encoder so that executors need no
    copy of the file and can reuse their word cache across tasks: if the tokenizer discards
    whitespace, a word's token ids are independent of context, so most words are encoded only once.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._remembered = pa.RecordBatch.from_pylist([], _WORD_IDS_SCHEMA)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splitter(self) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]] | None:
        """The most granular word splitter that preserves the probe text's token ids, if any."""
        for splitter in (_split_normalized_words, _split_on_whitespace):
            words, _ = splitter(pa.array([_PROBE_TEXT]))
            encoded_words = b"".join(map(self._encode_text, words.to_pylist()))
            if encoded_words == self._encode_text(_PROBE_TEXT.encode()):
                return splitter
        return None

    def _encode_text(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as short sentences for speed, then map tokens back to words by offset."""
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        word_starts = arrays.lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64) + 1
        )
        ids = array("q")
        token_starts = array("q")
        token_counts = []
        for batch_start in range(0, len(texts), _WORDS_PER_CALL):
            sentence = " ".join(texts[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(sentence, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.fromlist([start for start, _ in encoding.offsets])
            token_counts.append(len(encoding))
        token_starts = (
            np.repeat(word_starts[:-1:_WORDS_PER_CALL], token_counts) + token_starts
        )
        return arrays.to_binary_array(
            np.array(ids, TOKEN_DTYPE), np.searchsorted(token_starts, word_starts)
        )

    def _recall_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding and caching misses. `words` must be distinct."""
        while self._remembered.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._remembered = self._remembered[: len(self._remembered) // 2]
        word_indices = pc.index_in(self._remembered["word"], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = pc.indices_nonzero(
            word_indices.is_valid()
        )

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._remembered) + np.arange(
            len(new_words)
        )
        new_entries = pa.record_batch(
            [new_words, self._encode_words(new_words)], _WORD_IDS_SCHEMA
        )
        self._remembered = pa.concat_batches([self._remembered, new_entries])
        return self._remembered["ids"].take(cache_indices).cast(pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._splitter:
            words, bounds = self._splitter(texts)
            dict_encoded = words.dictionary_encode()
            token_chunks = self._recall_words(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        else:
            raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            token_chunks = pa.array(
                map(self._encode_text, raw_texts), pa.large_binary()
            )
            bounds = np.arange(len(texts) + 1)
        data, offsets = arrays.to_byte_buffer(token_chunks)
        offsets = offsets[bounds] // TOKEN_DTYPE.itemsize
        return (
            np.insert(data.view(TOKEN_DTYPE), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )
