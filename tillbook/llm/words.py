"""Vectorized tokenization of text batches, with words represented as UTF-8 byte offsets."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm import arrays

# Lookup tables indicating whether each byte value can be part of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_ASCII_PUNCTUATION = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)


class Spans(NamedTuple):
    """Half-open word index ranges `[starts, ends)`, with each span's text index in `owners`."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words.

    Attributes:
        data: Concatenated bytes of all texts, ASCII-lowercased if `fold_case` is set.
        text_offsets: Start offset of each text in `data`, followed by the final end offset.
        starts, ends: Start (inclusive) and end (exclusive) byte offsets of each word.
        offsets: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NOT_WHITE_SPACE,
        fold_case: bool = False,
    ):
        self.data, self.text_offsets = arrays.to_byte_buffer(
            pc.ascii_lower(texts) if fold_case else texts
        )
        in_word = np.frombuffer(
            b"\0" + self.data.tobytes().translate(word_bytes) + b"\0", bool
        )
        before = in_word[:-1]
        after = in_word[1:]
        self._inside = in_word[1:-1]
        is_edge = before != after
        is_edge[self.text_offsets] = True
        self.starts = np.flatnonzero(is_edge & after)
        self.ends = np.flatnonzero(is_edge & before)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as an Arrow binary array."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        return arrays.to_binary_array(self.data[self._inside], offsets)

    @cached_property
    def _eight_bytes_from(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def _hash_limbs(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        shift = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return arrays.hash64(self._eight_bytes_from[starts] << shift) + remaining.view(
            np.uint64
        )

    def hashes(self, leading_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or its first `leading_bytes`, in 8-byte limbs."""
        lengths = (self.ends - self.starts).clip(0, leading_bytes)
        hashes = self._hash_limbs(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        limbs = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, limbs)
        offsets = 8 * arrays.concat_ranges(np.ones_like(limbs), limbs)
        tail_hashes = self._hash_limbs(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, arrays.hash64(tail_hashes))
        return hashes

    @cached_property
    def span_hashes(self) -> arrays.SpanHasher:
        """A hasher that returns a 64-bit hash for each word range `[starts, ends)`."""
        return arrays.SpanHasher(self.hashes())

    def span_strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words of each span with single spaces."""
        lengths = ends - starts
        words = self.strings.take(arrays.concat_ranges(starts, lengths))
        spans = pa.LargeListArray.from_arrays(arrays.lengths_to_offsets(lengths), words)
        return pc.binary_join(spans, b" ")

    def shingles(self, width: int, whole_if_short: bool = False) -> Spans:
        """Return all shingles (n-grams) of `width` words in each text.

        If `whole_if_short` is set, a non-empty text with fewer words becomes a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, (self.counts > 0) & whole_if_short)
        starts = arrays.concat_ranges(self.offsets[:-1], counts)
        widths = np.repeat(np.minimum(self.counts, width), counts)
        return Spans(arrays.lengths_to_row_indices(counts), starts, starts + widths)


class ShingleSets:
    """The distinct shingles of each text, compared by exact content rather than by hash.

    Attributes:
        sizes: Number of distinct shingles in each text.
        common: Number of those that also occur in another text, an upper bound on any overlap.
    """

    def __init__(self, words: Words, shingles: Spans):
        encoded = words.span_strings(shingles.starts, shingles.ends).dictionary_encode()
        text_indices, self._members, _ = arrays.distinct_pairs(
            shingles.owners, encoded.indices.to_numpy()
        )
        self.sizes = np.bincount(text_indices, minlength=len(words.counts))
        is_common = np.bincount(self._members)[self._members] > 1
        self.common = np.bincount(text_indices[is_common], minlength=len(words.counts))
        self._offsets = arrays.lengths_to_offsets(self.sizes)
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def shared(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles text `query` shares with each candidate, which must be non-empty."""
        query_shingles = self._members[self._offsets[query] : self._offsets[query + 1]]
        sizes = self.sizes[candidates]
        self._marked[query_shingles] = True
        hits = self._marked[
            self._members[arrays.concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marked[query_shingles] = False
        return np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
