"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is split only if it is longer than a sequence. Piece lengths are counted in at most 512
size classes, and `cutting_stock` turns that histogram into packing patterns. Pieces are then ranked
within each class and assigned to the patterns' slots by rank. Only the histogram and the patterns
are held on the driver, and neither grows with the corpus.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import arrays
from tillbook.llm.cutting_stock import Pattern, plan_bins
from tillbook.llm.inputs import texts_by_id
from tillbook.llm.tasks import map_texts
from tillbook.llm.tokens import ENCODING_BATCH_BYTES, TOKEN_DTYPE, Encoder
from tillbook.operators.joins import lookup_join
from tillbook.session import get_parallelism
from tillbook.sizing import get_group_row_limit
from tillbook.workspace import materialize, materialize_with_metrics

SEQUENCE_TOKENS = 2048

_SIZE_CLASSES = 512
_SLICES_PER_TASK = 8
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "copies", "first_sequence")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of at most `sequence_tokens`.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and
    `ids` as uint32. A null or empty text yields one piece containing only `end_id`. Other columns
    are ignored; missing and duplicate ids are handled as described in `inputs`.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path, end_id))

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, token_counts = encoder.value.encode(batch["text"])
        piece_counts = -(-token_counts // sequence_tokens)
        doc_indices = arrays.lengths_to_row_indices(piece_counts)
        starts = (
            arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
            * sequence_tokens
        )
        lengths = np.minimum(token_counts[doc_indices] - starts, sequence_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": arrays.to_binary_array(ids, arrays.lengths_to_offsets(lengths)),
            }
        )

    return map_texts(
        texts_by_id(docs), tokenize_batch, _PIECE_SCHEMA, ENCODING_BATCH_BYTES
    )


def _build_slot_table(plan: list[Pattern]) -> pa.Table:
    """List the rank range, pieces per sequence and first sequence id for each pattern and size."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in plan:
        for size, copies in pattern.copies.items():
            end_rank = next_rank[size] + copies * pattern.bins
            slots.append((size, next_rank[size], end_rank, copies, first_sequence))
            next_rank[size] = end_rank
        first_sequence += pattern.bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _rank_within_size_class(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add each piece's zero-based `rank` within its `size` class, ordered by `turn`.

    `turn` is a uniformly distributed hash, so equal ranges of it partition a class into slices of
    predictable size. Even a heavily skewed class, such as full-length pieces, is ranked in parallel.
    """
    spark = pieces.sparkSession
    target_rows = (
        sum(histogram.values()) // (get_parallelism(spark) * _SLICES_PER_TASK) + 1
    )
    slice_rows = min(target_rows, get_group_row_limit(spark))
    slice_counts = [
        histogram.get(size, 0) // slice_rows + 1 for size in range(_SIZE_CLASSES + 1)
    ]
    hash_prefix = F.shiftright("turn", 33) + 2**30
    sliced = pieces.withColumn(
        "slice", F.shiftright(hash_prefix * F.get(F.lit(slice_counts), "size"), 31)
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("slice")
    ) - F.col("count")
    counts = sliced.groupBy("size", "slice").count()
    offsets = materialize_with_metrics(
        counts.select("size", "slice", rank_offset.alias("before")), "slices"
    )
    slice_window = Window.partitionBy("size", "slice").orderBy(
        "turn", "piece.doc_id", "piece.start"
    )
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    return lookup_join(sliced, offsets, ["size", "slice"]).withColumn("rank", rank)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each piece's `sequence_id` and its `offset` in that sequence.

    `pieces` must have `doc_id`, `start` and `length`, as returned by `tokenize_and_split`. All its
    columns are preserved. Sequences are numbered from 0 and filled contiguously from offset 0.
    Pieces of the same size class are assigned in hash order, so the result does not depend on
    partitioning. Empty input yields no sequences; lengths outside 1 to `sequence_tokens` are
    rejected.
    """
    num_classes = min(_SIZE_CLASSES, sequence_tokens)
    size = F.ceil(F.coalesce("length", F.lit(0)) * num_classes / sequence_tokens).cast(
        "int"
    )
    sort_key = F.xxhash64("doc_id", "start")
    keyed = pieces.select(
        F.struct("*").alias("piece"), size.alias("size"), sort_key.alias("turn")
    )
    keyed = materialize(keyed, "pieces")
    histogram = dict(keyed.groupBy("size").count().collect())
    # Safe to broadcast: the slot count is bounded by the number of size classes for any corpus.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(plan_bins(histogram, num_classes))
        )
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("piece.length").over(sequence_window) - F.col("piece.length")
    assigned_piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    return (
        _rank_within_size_class(keyed, histogram)
        .join(slots, "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div copies")
        )
        .withColumn("offset", offset)
        .select(assigned_piece.withField("offset", F.col("offset")).alias("piece"))
        .select("piece.*")
    )


def sequence_layout(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's ids with checksum `ids_crc32`."""
    pieces = tokenize_and_split(docs, tokenizer_path, end_id, sequence_tokens)
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(pieces, sequence_tokens)


def padded_length(length: Column, sequence_tokens: int = SEQUENCE_TOKENS) -> Column:
    """Return the padded length: `length` if it is a power of two, otherwise `sequence_tokens`."""
    return F.when(F.bit_count(length) == 1, length).otherwise(sequence_tokens)


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate the output of `pack_pieces` into one row per sequence.

    Returns `sequence_id`, `n_tokens`, `pieces` and the padded `ids`. `pieces` lists each piece's
    `offset`, `doc_id`, `start` and `length`, from which attention masks can be derived.
    """
    layout = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length"))
    )
    pad_count = padded_length(F.col("n_tokens"), sequence_tokens) - F.col("n_tokens")
    pad_bytes = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_count.cast("int")
        )
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            layout.alias("pieces"),
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        )
        .withColumn("ids", F.concat("ids", pad_bytes))
    )
