"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimizer is the smallest hash of its word n-grams. Identical windows share a minimizer,
as do most adjacent windows. Each run of adjacent windows with the same minimizer (a super-k-mer)
is therefore shuffled to that minimizer's bucket as a single string, so a word is shuffled about
three times instead of once per window. Sorting a bucket's windows by their words then finds exact
duplicates. The technique comes from k-mer counting (Deorowicz et al., "KMC 2", 2015).

A passage shared by many documents would skew one bucket. Two measures prevent that:

* Super-k-mers are deduplicated locally, before and after the shuffle. Copies outside the earliest
  document are known duplicates and do not need to be sorted.
* Windows with a hot minimizer are partitioned by their own hash instead. Hot minimizers are found
  by sampling, which affects where a window is processed but never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm import arrays
from tillbook.llm.inputs import quoted_columns, deduplicate_by_id
from tillbook.llm.tasks import map_texts, release_memory_after, text_column, slice_texts
from tillbook.llm.words import Spans, Words
from tillbook.session import get_parallelism
from tillbook.workspace import materialize_with_metrics, generate_unique_name

_MINIMIZER_WORDS = 4
_SAMPLE_FRACTION = 0.02
_MAX_HOT_MINIMIZERS = 4_000_000
_PACKING_BYTES = 4 << 20

# A task holds one bucket, about 100 MB of strings, and sorts it one sub-bucket (`lane`) at a time.
_WINDOWS_PER_BUCKET = 4_000_000
_NUM_SUB_BUCKETS = 32
_DEDUP_BUFFER_BYTES = 128 << 20

_SPAN_COLUMNS = ["doc_id", "start", "end"]
_PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "places": pa.binary(), "words": pa.binary()}
)
_POSITION_BYTES = 32
_ZSTD_LEVEL = 5
_DEDUP_RESULT_TYPE = "struct<text:string,n_words:bigint,n_removed:bigint,spans:array<struct<start:int,end:int>>>"


@dataclass(frozen=True)
class _PartitionPlan:
    """The number of buckets, and the hot minimizers that are not used as partition keys."""

    buckets: int
    hot_minimisers: np.ndarray


def _compute_minimizers(words: Words, windows: Spans, window_words: int) -> np.ndarray:
    ngram_size = min(_MINIMIZER_WORDS, window_words)
    starts = np.arange(len(words.starts) - ngram_size + 1)
    min_hashes = words.span_hashes(starts, starts + ngram_size)
    num_covered = 1
    while (step := min(num_covered, window_words - ngram_size + 1 - num_covered)) > 0:
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return min_hashes[windows.starts]


def _plan_partitioning(texts: DataFrame, window_words: int) -> _PartitionPlan:
    def count_minimizers(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(batch["text"])
        window_minimizers = _compute_minimizers(
            words, words.shingles(window_words), window_words
        )
        minimizers, window_counts = np.unique(window_minimizers, return_counts=True)
        yield pa.record_batch(
            {"minimiser": minimizers.view(np.int64), "windows": window_counts}
        )

    sample_df = texts.sample(_SAMPLE_FRACTION, seed=0)
    counts = map_texts(sample_df, count_minimizers, "minimiser bigint, windows bigint")
    counts = materialize_with_metrics(counts, "minimisers", windows=F.sum("windows"))
    sampled_windows = counts.figures["windows"] or 0
    required_buckets = math.ceil(
        sampled_windows / _SAMPLE_FRACTION / _WINDOWS_PER_BUCKET
    )
    num_buckets = max(get_parallelism(texts.sparkSession), required_buckets)
    hot_keys_df = (
        counts.rows.groupBy("minimiser")
        .agg(F.sum("windows").alias("windows"))
        .where(
            F.col("windows")
            > sampled_windows / min(num_buckets * _NUM_SUB_BUCKETS, _MAX_HOT_MINIMIZERS)
        )
        .select("minimiser")
    )
    return _PartitionPlan(
        num_buckets,
        np.sort(hot_keys_df.toArrow()["minimiser"].to_numpy().view(np.uint64)),
    )


def _extract_super_kmers(
    batch: pa.RecordBatch, window_words: int, hot_minimizers: np.ndarray
) -> pa.RecordBatch:
    """Return the span and `words` of each run of windows with the same partition key (`route`)."""
    words = Words(batch["text"])
    windows = words.shingles(window_words)
    partition_keys = _compute_minimizers(words, windows, window_words)
    if len(hot_minimizers):
        nearest = hot_minimizers.take(
            np.searchsorted(hot_minimizers, partition_keys), mode="clip"
        )
        is_hot = nearest == partition_keys
        partition_keys[is_hot] = words.span_hashes(
            windows.starts[is_hot], windows.ends[is_hot]
        )
    is_kmer_start = arrays.is_run_start(windows.owners, partition_keys)
    row_indices = windows.owners[is_kmer_start]
    starts = windows.starts[is_kmer_start]
    ends = windows.ends[np.roll(is_kmer_start, -1)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": (starts - words.offsets[row_indices]).astype(np.int32),
            "end": (ends - words.offsets[row_indices]).astype(np.int32),
            "route": arrays.hash64(partition_keys[is_kmer_start]),
            "words": words.span_strings(starts, ends),
        }
    )


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Sort spans and merge adjacent or overlapping ones within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = np.cumsum(arrays.is_run_start(doc_ids)) << 32
    max_ends = np.maximum.accumulate(doc_offsets + ends) - doc_offsets
    is_start = arrays.is_run_start(doc_ids) | (starts > np.roll(max_ends, 1))
    bounds = starts[is_start].astype(np.int32), max_ends[np.roll(is_start, -1)].astype(
        np.int32
    )
    return pa.record_batch([doc_ids[is_start], *bounds], _SPAN_COLUMNS)


def _has_earlier_duplicate(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose group contains a smaller document id. Group ids start at 0."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _deduplicate_kmers(kmers: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Drop super-k-mers seen in an earlier document; return the rest and the dropped spans."""
    group_ids = kmers["words"].dictionary_encode().indices.to_numpy()
    is_duplicate = _has_earlier_duplicate(kmers["doc_id"].to_numpy(), group_ids)
    spans = _merge_spans(
        *(kmers[name].to_numpy()[is_duplicate] for name in _SPAN_COLUMNS)
    )
    return kmers.filter(~is_duplicate), spans


def _pack_kmers(kmers: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Pack super-k-mers into one compressed row per bucket. Known duplicates omit their words."""
    kmers, duplicates = _deduplicate_kmers(kmers)
    partition_keys = arrays.hash64(duplicates["doc_id"].to_numpy())
    empty_words = pa.repeat(b"", len(duplicates))
    duplicates = pa.record_batch(
        [*duplicates.columns, partition_keys, empty_words], kmers.schema
    )
    kmers = pa.concat_batches([kmers, duplicates])

    sub_bucket, bucket = np.divmod(
        kmers["route"].to_numpy() % (num_buckets * _NUM_SUB_BUCKETS), num_buckets
    )
    order = np.argsort(bucket, kind="stable")
    doc_ids, starts, ends = (kmers[name].to_numpy() for name in _SPAN_COLUMNS)
    # The integers compress best as byte planes: all first bytes, then all second bytes, and so on.
    positions = np.column_stack(
        [doc_ids, starts, ends - starts, sub_bucket.view(np.int64)]
    )
    byte_planes = positions[order].view(np.uint8).T
    lines = pc.binary_join_element_wise(kmers["words"].take(order), b"", b"\n")
    lines, offsets = arrays.to_byte_buffer(lines)

    bucket_ids, sizes = np.unique(bucket, return_counts=True)
    bounds = arrays.lengths_to_offsets(sizes)
    compress = zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
    return pa.record_batch(
        [
            bucket_ids.astype(np.int32),
            [
                compress(byte_planes[:, start:end].tobytes())
                for start, end in pairwise(bounds)
            ],
            [
                compress(lines[start : end - 1])
                for start, end in pairwise(offsets[bounds])
            ],
        ],
        _PACKED_SCHEMA,
    )


def _unpack_kmers(packed_batch: pa.RecordBatch) -> pa.RecordBatch:
    decompress = zstandard.ZstdDecompressor().decompress
    positions, lines = (
        map(decompress, packed_batch[name].to_pylist()) for name in ("places", "words")
    )
    byte_planes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(_POSITION_BYTES, -1)
            for buffer in positions
        ]
    )
    doc_ids, starts, lengths, sub_buckets = (
        np.ascontiguousarray(byte_planes.T).view(np.int64).T
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
            "lane": sub_buckets.astype(np.int8),
            "words": pc.split_pattern(
                pa.array(lines, pa.large_binary()), b"\n"
            ).flatten(),
        }
    )


def _find_duplicate_windows(kmers: pa.Table, window_words: int) -> pa.RecordBatch:
    """Return the spans of windows that also occur in `kmers` with a smaller document id."""
    words = Words(kmers["words"].combine_chunks())
    windows = words.shingles(window_words)
    # A window with a unique hash cannot be a duplicate, so most windows skip the sort by words.
    hashes = words.span_hashes(windows.starts, windows.ends)
    order = np.argsort(hashes)
    is_group_start = arrays.is_run_start(hashes[order])
    candidates = order[~(is_group_start & np.roll(is_group_start, -1))]
    row_indices = windows.owners[candidates]
    starts = windows.starts[candidates]

    candidate_rows = np.unique(row_indices)
    word_indices = arrays.concat_ranges(
        words.offsets[candidate_rows], words.counts[candidate_rows]
    )
    codes = np.zeros(len(words.starts), np.int32)
    codes[word_indices] = (
        words.strings.take(word_indices).dictionary_encode().indices.to_numpy()
    )
    window_keys = sliding_window_view(codes, window_words)[starts].view(
        f"V{codes.itemsize * window_words}"
    )
    _, group_ids = np.unique(window_keys.ravel(), return_inverse=True)

    doc_ids = kmers["doc_id"].to_numpy()[row_indices]
    is_duplicate = _has_earlier_duplicate(doc_ids, group_ids)
    positions = (
        kmers["start"].to_numpy()[row_indices] + starts - words.offsets[row_indices]
    )[is_duplicate]
    return _merge_spans(doc_ids[is_duplicate], positions, positions + window_words)


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
    window_words: int,
    settling_bytes: int = _DEDUP_BUFFER_BYTES,
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for packed_batch in batches:
        for row_slice in slice_texts(packed_batch["words"]):
            kmers = _unpack_kmers(packed_batch[row_slice])
            is_known_duplicate = pc.equal(pc.binary_length(kmers["words"]), 0)
            yield kmers.select(_SPAN_COLUMNS).filter(is_known_duplicate)
            buffer.append(kmers.filter(pc.invert(is_known_duplicate)))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes > settling_bytes:
                kmers, spans = _deduplicate_kmers(pa.concat_batches(buffer))
                yield spans
                buffer, buffered_bytes = [kmers], kmers.nbytes
                settling_bytes = max(settling_bytes, 2 * buffered_bytes)
    bucket = pa.Table.from_batches(buffer)
    for sub_bucket in bucket["lane"].unique():
        yield _find_duplicate_windows(
            bucket.filter(pc.equal(bucket["lane"], sub_bucket)), window_words
        )


def _find_duplicate_spans(texts: DataFrame, window_words: int) -> DataFrame:
    """Return word spans, possibly overlapping, that cover exactly the duplicate windows."""
    spark = texts.sparkSession
    broadcast_plan = spark.sparkContext.broadcast(
        _plan_partitioning(texts, window_words)
    )

    def extract_and_pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hot_keys = broadcast_plan.value.hot_minimisers
        slices = slice_texts(batch["text"])
        kmers = pa.concat_batches(
            [
                _extract_super_kmers(batch[row_slice], window_words, hot_keys)
                for row_slice in slices
            ]
        )
        yield _pack_kmers(kmers, broadcast_plan.value.buckets)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from release_memory_after(_find_bucket_duplicates(batches, window_words))

    return (
        map_texts(
            texts, extract_and_pack, from_arrow_schema(_PACKED_SCHEMA), _PACKING_BYTES
        )
        .repartitionById(get_parallelism(spark), "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, "doc_id bigint, start int, end int")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, flat_spans = Words(texts), spans.flatten()
    row_indices = arrays.lengths_to_row_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    merged = _merge_spans(
        row_indices,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )
    row_indices, starts, ends = (column.to_numpy() for column in merged.columns)
    byte_starts = words.starts[words.offsets[row_indices] + starts]
    byte_lengths = words.ends[words.offsets[row_indices] + ends - 1] - byte_starts

    bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    deduplicated_texts = arrays.to_binary_array(
        np.delete(words.data, arrays.concat_ranges(byte_starts, byte_lengths)),
        words.text_offsets - arrays.lengths_to_offsets(byte_lengths)[bounds],
    )
    fields = {
        "text": deduplicated_texts.view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(arrays.lengths_to_offsets(ends - starts)[bounds]),
        "spans": pa.ListArray.from_arrays(
            bounds, merged.drop_columns("doc_id").to_struct_array()
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def remove_duplicate_substrings(
    docs_df: DataFrame, window_words: int = 13, report: str = "repeats"
) -> DataFrame:
    """Remove from each `text` the windows that also occur in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and a window repeated only within one document is kept. Whitespace
    outside the removed spans is preserved, so a text without duplicates is returned unchanged,
    including null, empty and short texts. See `inputs` for handling of missing and duplicate ids.

    Returns all columns of `docs_df` and adds or replaces the struct column named by `report`:
    `n_words`, `n_removed`, and the removed `spans` as zero-based word ranges `[start, end)`.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    docs_df = deduplicate_by_id(docs_df)
    text = F.col("text").cast("string")
    temp_col = generate_unique_name("work")
    spans_df = (
        _find_duplicate_spans(
            docs_df.select(F.col("doc_id").cast("bigint"), text), window_words
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias(temp_col))
    )
    result = F.col(temp_col)
    dedup_expr = text_column(
        docs_df.sparkSession, _remove_spans, _DEDUP_RESULT_TYPE, text, result
    )
    output_cols = {
        "text": F.when(text.isNotNull(), result["text"]),
        report: result.dropFields("text"),
    }
    joined_df = docs_df.join(spans_df, "doc_id", "left").select(
        *quoted_columns(docs_df), temp_col
    )
    return (
        joined_df.withColumn(temp_col, dedup_expr)
        .withColumns(output_cols)
        .drop(temp_col)
    )
