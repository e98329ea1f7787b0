"""Benchmark contamination detection using MinHash containment search and exact verification.

An item of ten shingles in a text of twenty thousand has a Jaccard similarity near zero, so the
search measures containment instead: an item's sketch is its k smallest shingle hashes, and each of
them is looked up in the document's hashes (Koslicki and Zabeti, "Improving MinHash via the
containment index", 2019).

Items are grouped into power-of-two size classes, as in LSH Ensemble (Zhu et al., 2016). Each class
has its own k, slightly above the number of missing shingles allowed for its largest item. Every
document that meets the threshold therefore matches enough of the sketch, so there are no false
negatives. Each class also has a ceiling, the largest hash in its sketches, and only document hashes
up to that ceiling are probed. The longer the items, the fewer hashes need probing.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import arrays
from tillbook.llm.inputs import texts_by_id, exclude_documents
from tillbook.llm.tasks import map_texts
from tillbook.llm.words import NOT_ASCII_PUNCTUATION, ShingleSets, Words
from tillbook.operators.joins import lookup_join
from tillbook.workspace import materialize, materialize_with_metrics

# A document must match at least this many of an item's min-hashes, which rules out chance matches.
_MIN_GUARANTEED_MATCHES = 3
_FILTER_WORDS_PER_HASH = 4
_MAX_FILTER_WORDS = 1 << 20
_ITEMS_PER_CHECK = 256

_SKETCH_SCHEMA = "item bigint, size_class int, needed int, minimum bigint"
_OVERLAP_SCHEMA = (
    "doc_id bigint, item_id bigint, item_shingles bigint, shared_shingles bigint"
)


class _SizeClassFilter(NamedTuple):
    """A single-hash Bloom filter of at most 8 MB over the item sketches of one size class."""

    size_class: int
    ceiling: int
    bits: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in one of the sketches."""
        indices = np.flatnonzero(hashes <= self.ceiling)
        probes = hashes[indices]
        return indices[
            self.bits[probes >> 6 & (len(self.bits) - 1)] >> (probes & 63) & 1 == 1
        ]


def _tokenize(texts: pa.Array) -> Words:
    return Words(texts, NOT_ASCII_PUNCTUATION, fold_case=True)


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = _tokenize(texts)
    text_indices, starts, ends = words.shingles(width)
    return text_indices, words.span_hashes(starts, ends).view(np.int64)


def _sketch_items(items: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per item and min-hash (`minimum`), with the number of matches `needed`."""

    def max_missing(size: int) -> int:
        return size - math.ceil(threshold * size)

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text_indices, hashes = _shingle_hashes(batch["text"], width)
        bounds = pairwise(np.searchsorted(text_indices, np.arange(len(batch) + 1)))
        for item, (start, end) in zip(batch["item"].to_pylist(), bounds):
            distinct_hashes = np.unique(hashes[start:end])
            size_class = (len(distinct_hashes) - 1).bit_length()
            min_hashes = distinct_hashes[
                : max_missing(2**size_class) + _MIN_GUARANTEED_MATCHES
            ]
            required_matches = len(min_hashes) - max_missing(len(distinct_hashes))
            yield pa.record_batch(
                {
                    "item": np.full(len(min_hashes), item, np.int64),
                    "size_class": np.full(len(min_hashes), size_class, np.int32),
                    "needed": np.full(len(min_hashes), required_matches, np.int32),
                    "minimum": min_hashes,
                }
            )

    return map_texts(
        items,
        lambda batch: [pa.concat_batches(list(sketch_batch(batch)))],
        _SKETCH_SCHEMA,
    )


def _build_bloom_filters(sketches: DataFrame) -> list[_SizeClassFilter]:
    class_stats = (
        sketches.groupBy("size_class").agg(F.count("*"), F.max("minimum")).collect()
    )
    filters = []
    for size_class, hash_count, max_hash in class_stats:
        word_count = min(
            1 << (hash_count * _FILTER_WORDS_PER_HASH).bit_length(), _MAX_FILTER_WORDS
        )
        nonzero_words = (
            sketches.filter(F.col("size_class") == size_class)
            .groupBy(
                F.shiftright("minimum", 6).bitwiseAND(word_count - 1).alias("word")
            )
            .agg(F.bit_or(F.expr("shiftleft(1L, int(minimum & 63))")).alias("bits"))
            .toArrow()
        )
        bits = np.zeros(word_count, np.int64)
        bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        filters.append(_SizeClassFilter(size_class, max_hash, bits))
    return filters


def _probe_bloom_filters(
    texts: DataFrame, filters: list[_SizeClassFilter], width: int
) -> DataFrame:
    """Return each document's distinct hashes that pass the Bloom filter of a `size_class`."""
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(filters)

    def probe_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text_indices, hashes = _shingle_hashes(batch["text"], width)
        for bloom_filter in broadcast_filters.value:
            hits = bloom_filter.may_hold(hashes)
            hits = hits[np.lexsort((hashes[hits], text_indices[hits]))]
            hits = hits[arrays.is_run_start(text_indices[hits], hashes[hits])]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices[hits]),
                    "size_class": np.full(len(hits), bloom_filter.size_class, np.int32),
                    "minimum": hashes[hits],
                }
            )

    return map_texts(
        texts, probe_batch, "doc_id bigint, size_class int, minimum bigint"
    )


def _count_shared_shingles(candidates: DataFrame, width: int) -> DataFrame:
    """Count the shingles each document shares with each of its `items`, comparing actual words."""

    def count_overlaps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(len(batch)):
            items = batch["items"][row].values
            words = _tokenize(
                pa.concat_arrays([items.field("text"), batch["text"][row : row + 1]])
            )
            shingle_sets = ShingleSets(words, words.shingles(width))
            yield pa.record_batch(
                {
                    "doc_id": pa.repeat(batch["doc_id"][row], len(items)),
                    "item_id": items.field("item_id"),
                    "item_shingles": shingle_sets.sizes[:-1],
                    "shared_shingles": shingle_sets.shared(
                        len(items), np.arange(len(items))
                    ),
                }
            )

    return map_texts(candidates, count_overlaps, _OVERLAP_SCHEMA)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Find the (document, benchmark item) pairs with a containment of at least `threshold`.

    Containment is the fraction of the item's shingles that occur in the document.

    `benchmark` has `item_id` and `text`. Shingles are runs of `shingle_words` words, compared
    ignoring ASCII case and punctuation, and may occur anywhere in the document. A null text or one
    with fewer words has no shingles and matches nothing, as such short items would match by chance.
    Each distinct row of `benchmark` is an item, even with a null id. Other columns are ignored;
    null and duplicate document ids are handled as described in `inputs`.

    Returns `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and `containment`.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    min_containment = Fraction(threshold).limit_denominator()
    texts = texts_by_id(docs)
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    items = items.distinct().withColumn("item", F.monotonically_increasing_id())
    items = materialize_with_metrics(items, "items")
    sketches = materialize_with_metrics(
        _sketch_items(items.rows, shingle_words, min_containment), "sketches"
    )

    # Materialize the hits; otherwise the join's hot-key detection would scan the texts twice.
    hits = materialize(
        _probe_bloom_filters(texts, _build_bloom_filters(sketches.rows), shingle_words),
        "hits",
    )
    candidates = (
        lookup_join(hits, sketches, ["size_class", "minimum"])
        .groupBy("doc_id", "item", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("item"))
    item_batches = (
        lookup_join(candidates, items, ["item"])
        .withColumn("check", F.ceil(row_number / _ITEMS_PER_CHECK))
        .groupBy("doc_id", "check")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )
    item_batches = materialize(item_batches, "candidates")
    candidate_docs = lookup_join(
        texts, item_batches.select("doc_id"), ["doc_id"], "left_semi"
    )
    overlap = F.col("shared_shingles")
    item_size = F.col("item_shingles")
    return (
        _count_shared_shingles(
            candidate_docs.join(item_batches, "doc_id"), shingle_words
        )
        .filter(
            overlap * min_containment.denominator
            >= item_size * min_containment.numerator
        )
        .withColumn("containment", overlap / item_size)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    contaminated_ids = (
        find_contamination(docs, benchmark, shingle_words, threshold)
        .select("doc_id")
        .distinct()
    )
    return exclude_documents(
        docs, materialize_with_metrics(contaminated_ids, "leaking")
    )
