"""Read and write a corpus as binary files of token ids, with random access to any token.

A folder contains `.dac` files, whose names sort in document id order, and a `manifest` Parquet
table with each file's offset in the corpus. The manifest is written last and readers discover
files only through it, so a folder is either complete or unreadable.

The file format is little-endian. The header contains the eight magic bytes `TOKENDAC` and the
number of entries in each section, as uint64. The sections follow, each padded to a multiple of
eight bytes:

1. document ids in ascending order (int64);
2. each document's token offset in the file, followed by the end offset of the last one (int64);
3. distinct token ids, most frequent first (uint32); a token's code is its index in this section;
4. for each level of the codes (see `dac`): chunks (uint8), bitmap (uint64), directory (uint32).
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import qualify_path
from tillbook.llm import arrays, dac, files
from tillbook.llm.inputs import texts_by_id
from tillbook.llm.tasks import map_batches, slice_texts
from tillbook.llm.tokens import ENCODING_BATCH_BYTES, TOKEN_DTYPE, Encoder
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import RangePartitionedGroups
from tillbook.session import get_parallelism
from tillbook.workspace import materialize_with_metrics

_MAGIC = b"TOKENDAC"
_SECTION_TYPES = ["<i8", "<i8", "<u4", *["u1", "<u8", "<u4"] * len(dac.CHUNK_BITS)]
_MANIFEST = (
    "file string, first_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"
)
_TOKENS_PER_READ = 1 << 20


def serialize_token_file(
    doc_ids: np.ndarray, token_counts: np.ndarray, ids: np.ndarray
) -> bytes:
    """Serialize documents to a token file, given their token counts and concatenated token ids."""
    frequencies = np.bincount(ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    token_to_code = np.zeros(len(frequencies), np.uint32)
    token_to_code[symbols] = np.arange(len(symbols))
    levels = itertools.chain.from_iterable(dac.encode(token_to_code[ids]))
    sections = [doc_ids, arrays.lengths_to_offsets(token_counts), symbols, *levels]
    buffers = [
        section.astype(dtype).tobytes()
        for section, dtype in zip(sections, _SECTION_TYPES)
    ]
    header = _MAGIC + np.array([len(section) for section in sections], "<u8").tobytes()
    return header + b"".join(buffer + bytes(-len(buffer) % 8) for buffer in buffers)


class TokenFile:
    """Zero-copy reader for a token file. Positions are token offsets from the start of the file.

    Attributes:
        doc_ids: Document ids in ascending order.
        offsets: Position of each document's first token, followed by the total token count.
    """

    def __init__(self, content: bytes | pa.Buffer):
        if bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("This is not a token file")
        lengths = np.frombuffer(content, "<u8", len(_SECTION_TYPES), len(_MAGIC))
        sections = []
        offset = len(_MAGIC) + lengths.nbytes
        for dtype, length in zip(_SECTION_TYPES, lengths.tolist()):
            sections.append(np.frombuffer(content, dtype, length, offset))
            offset += sections[-1].nbytes + -sections[-1].nbytes % 8
        self.doc_ids, self.offsets, self._symbols, *level_sections = sections
        self._levels = [
            dac.Level(*level_sections[i : i + 3])
            for i in range(0, len(level_sections), 3)
        ]

    @classmethod
    def open(cls, path: str) -> "TokenFile":
        """Memory-map a local file, or download a remote one."""
        with files.open_file(path) as file:
            return cls(file.read_buffer())

    def tokens_at(self, places: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions, in constant time per position."""
        if ((places < 0) | (places >= self.offsets[-1])).any():
            raise IndexError("A place lies outside the file")
        return self._symbols[dac.decode_at(self._levels, places)]

    def tokens_between(self, first: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[first, end)`."""
        if not 0 <= first <= end <= self.offsets[-1]:
            raise IndexError("The range lies outside the file")
        return self._symbols[dac.decode_range(self._levels, first, end - first)]


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, file_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Tokenize a task's batches and yield the `serialize_token_file` arguments for each file."""
    buffer = []
    for batch in batches:
        for row_slice in slice_texts(
            batch["text"], min(ENCODING_BATCH_BYTES, file_tokens)
        ):
            ids, token_counts = encoder.encode(batch["text"][row_slice])
            buffer.append(
                (batch["doc_id"][row_slice].to_numpy().copy(), token_counts, ids)
            )
            if sum(len(ids) for _, _, ids in buffer) >= file_tokens:
                chunk, buffer = [np.concatenate(column) for column in zip(*buffer)], []
                yield chunk
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenize each `text`, append `end_id`, and write to an empty folder in `doc_id` order.

    Files roll over soon after reaching `file_tokens` tokens, always at a document boundary. A null
    or empty text produces only `end_id`. Other columns are ignored; see `inputs` for handling of
    missing and duplicate ids. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(Encoder(tokenizer_path, end_id))
    folder = files.create_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_file_chunks(batches, broadcast_encoder.value, file_tokens)
        for file_index, (doc_ids, token_counts, ids) in enumerate(chunks):
            file_name = files.part_name(file_index, ".dac")
            with files.publishing(folder, file_name) as stream:
                stream.write(serialize_token_file(doc_ids, token_counts, ids))
            entry = {
                "first_doc_id": doc_ids[0],
                "n_docs": len(doc_ids),
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist(
                [{"folder": folder, "file": file_name, **entry}]
            )

    partitioned_df = texts_by_id(docs_df).repartitionByRange(
        get_parallelism(spark), "doc_id"
    )
    schema = "folder string, file string, first_doc_id bigint, n_docs bigint, n_tokens bigint"
    file_stats = map_batches(
        partitioned_df.sortWithinPartitions("doc_id"), write_partition, schema
    )
    file_stats = materialize_with_metrics(file_stats, "files")
    ordered_files = RangePartitionedGroups(
        file_stats.rows, "folder", ["first_doc_id"], file_stats.row_count
    )
    start = (F.col("running_tokens") - F.col("n_tokens")).alias("start")
    manifest_df = ordered_files.running_totals({"tokens": F.col("n_tokens")})
    manifest_df = manifest_df.select(
        "file", "first_doc_id", "n_docs", "n_tokens", start
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file: `file`, `first_doc_id`, `n_docs`, `n_tokens`, corpus offset `start`."""
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _read_document_batches(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        arrays.is_run_start(file.offsets[:-1] // _TOKENS_PER_READ)
    )
    for first, end in itertools.pairwise([*batch_starts, len(file.doc_ids)]):
        offsets = file.offsets[first : end + 1]
        ids = file.tokens_between(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[first:end],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(
                    ids.astype(TOKEN_DTYPE, copy=False), offsets - offsets[0]
                ),
            }
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, corpus offset `start`, `n_tokens` and uint32 `ids`."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_document_batches(
                TokenFile.open(f"{folder}/{entry['file']}"), entry["start"]
            )

    manifest_df = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_parallelism(spark))
    )
    return map_batches(
        manifest_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def look_up_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Return the `doc_id` and `token_id` at each distinct `position` within the corpus."""
    spark = positions_df.sparkSession
    folder = qualify_path(spark, folder)

    def look_up_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_offsets = batch["start"].to_numpy()
            positions = batch["position"].to_numpy()
            group_starts = np.flatnonzero(arrays.is_run_start(file_offsets))
            for first, end in itertools.pairwise([*group_starts, len(batch)]):
                file = TokenFile.open(f"{folder}/{batch['file'][first]}")
                local_positions = positions[first:end] - file_offsets[first]
                yield pa.record_batch(
                    {
                        "position": positions[first:end],
                        "doc_id": file.doc_ids[
                            np.searchsorted(file.offsets, local_positions, "right") - 1
                        ],
                        "token_id": file.tokens_at(local_positions).astype(np.int64),
                    }
                )

    # Fixed-size bins turn the range join between positions and files into an equi-join.
    bin_bits = _TOKENS_PER_READ.bit_length()
    position = F.col("position")
    start = F.col("start")
    last = F.expr("start + n_tokens - 1")
    bins = F.sequence(F.shiftright(start, bin_bits), F.shiftright(last, bin_bits))
    file_bins_df = read_manifest(spark, folder).withColumn("stretch", F.explode(bins))
    requested_df = positions_df.select(position.cast("bigint")).distinct()
    requested_df = requested_df.withColumn("stretch", F.shiftright(position, bin_bits))
    matched_df = lookup_join(requested_df, file_bins_df, ["stretch"]).filter(
        position.between(start, last)
    )
    matched_df = matched_df.select("file", "start", "position").repartition("file")
    schema = "position bigint, doc_id bigint, token_id bigint"
    return map_batches(
        matched_df.sortWithinPartitions("position"), look_up_positions, schema
    )
