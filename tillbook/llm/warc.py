"""Write web pages to WARC archives and read archives back into complete payloads.

Large records are split into segments, which may appear in any file and in any order. The reader
groups segments by origin record ID, sorts them by segment number and validates the declared total
length. Only segments are shuffled; unsegmented records are decoded directly from the file scan.
"""

import gzip
import io
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm import files, warc_records
from tillbook.llm.inputs import deduplicate_by_id
from tillbook.llm.tasks import SLICE_BYTES, map_batches, slice_texts
from tillbook.llm.warc_records import Malformed, parse_int_field
from tillbook.operators.joins import lookup_join
from tillbook.session import get_parallelism
from tillbook.sizing import MeasuredTable
from tillbook.workspace import materialize, materialize_with_metrics

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"

# Column name to WARC header field, for values that are copied verbatim.
_TEXT_FIELDS = {
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_DESCRIPTION = [
    ("file", pa.string()),
    ("page_id", pa.int64()),
    *((name, pa.string()) for name in _TEXT_FIELDS),
]
_HEAD = [("record_id", pa.string()), *_DESCRIPTION, ("problem", pa.string())]
_STORED = pa.schema(
    [*_HEAD, ("block", pa.binary()), ("segment", pa.int64()), ("total", pa.int64())]
)
_DECODED = pa.schema(
    [
        *_HEAD,
        ("n_segments", pa.int32()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
    ]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds in bytes for file rollover, record segmentation and HTTP chunking."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    gzip_level: int = 1


@dataclass(frozen=True)
class _ArchiveWriter:
    """Writes the pages of one Spark task to WARC files."""

    folder: str
    captured_at: str
    layout: ArchiveLayout

    def _record_id(self, *name: object) -> str:
        full_name = repr((self.folder, self.captured_at, *name))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, full_name).urn}>"

    def _record(self, kind: str, record_id: str, fields: dict, block: bytes) -> bytes:
        header = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.captured_at,
        }
        return warc_records.serialize_record(
            header | fields, block, self.layout.gzip_level
        )

    def _page_records(
        self, page_id: int, url: str | None, payload: bytes, original: int | None
    ) -> Iterator[bytes]:
        record_id = self._record_id(page_id)
        target = {
            "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=punctuation)
        }
        fields = target | {
            "X-Page-ID": page_id,
            "Content-Type": _HTTP_RESPONSE,
            "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(payload)}",
        }
        if original is not None:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = self._record_id(original)
            yield self._record(
                "revisit", record_id, fields, warc_records.build_http_headers()
            )
            return

        block = warc_records.build_http_headers() + warc_records.encode_chunked(
            payload, self.layout.chunk_bytes
        )
        size = self.layout.segment_bytes
        if len(block) > size:
            fields["WARC-Segment-Number"] = 1
        yield self._record("response", record_id, fields, block[:size])
        for number, offset in enumerate(range(size, len(block), size), start=2):
            fields = target | {
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": number,
            }
            if offset + size >= len(block):
                fields["WARC-Segment-Total-Length"] = len(block)
            segment_id = self._record_id(page_id, number)
            yield self._record(
                "continuation", segment_id, fields, block[offset : offset + size]
            )

    def _write_file(self, name: str, records: Iterator[bytes]) -> dict:
        fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        info = self._record(
            "warcinfo", self._record_id(name), fields, b"software: tillbook\r\n"
        )
        with files.publishing(self.folder, name) as stream:
            size, count = stream.write(info), 0
            for record in records:
                size, count = size + stream.write(record), count + 1
                if size >= self.layout.file_bytes:
                    break
        return {"file": name, "n_records": count, "file_bytes": size}

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        records = (record for page in pages for record in self._page_records(**page))
        for file_index, first_record in enumerate(records):
            name = files.part_name(file_index, ".warc.gz")
            file_stats = self._write_file(
                name, itertools.chain([first_record], records)
            )
            yield pa.RecordBatch.from_pylist([file_stats])


def _find_revisits(pages: DataFrame, min_bytes: int) -> MeasuredTable:
    """Find duplicate pages, with the largest `page_id` sharing their payload as `original`."""
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    digests = pages.where(F.octet_length("payload") >= min_bytes).select(
        "page_id", digest
    )
    digests = materialize(digests, "digests")
    originals = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    duplicates = lookup_join(
        digests, materialize_with_metrics(originals, "originals"), ["digest"]
    )
    duplicates = duplicates.where(F.col("page_id") != F.col("original")).drop("digest")
    return materialize_with_metrics(duplicates, "revisits")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive `pages` (`page_id`, `url`, `html`) in an empty folder and return a file manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: only the one with the largest `page_id` is stored, and
    the others become revisit records. A missing URL is written as `urn:page:<page_id>`, and
    characters that are invalid in a URI are percent-encoded. Other columns are ignored; see
    `inputs` for how null and duplicate IDs are handled. Empty input produces an empty folder.
    """
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    folder = files.create_output_folder(pages.sparkSession, folder)
    writer = _ArchiveWriter(folder, capture_time.strftime("%Y-%m-%dT%H:%M:%SZ"), layout)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    pages = lookup_join(
        pages, _find_revisits(pages, min_revisit_bytes), ["page_id"], "left"
    )
    manifest = map_batches(
        pages, writer.write, "file string, n_records bigint, file_bytes bigint"
    )
    return materialize(manifest, "archives")


def _read_archive_rows(path: str) -> Iterator[dict]:
    """Yield one row per record in a file. On corrupt data, yield an error row and stop."""
    with files.open_file(path) as file:
        is_compressed = file.size() > 0 and file.read_at(2, 0) == b"\x1f\x8b"
        stream = io.BufferedReader(file, SLICE_BYTES)
        try:
            for fields, block in warc_records.read_records(
                gzip.GzipFile(fileobj=stream) if is_compressed else stream
            ):
                yield {
                    name: fields.get(field) for name, field in _TEXT_FIELDS.items()
                } | {
                    "record_id": fields.get(
                        "warc-segment-origin-id", fields.get("warc-record-id")
                    ),
                    "file": path,
                    "page_id": parse_int_field(fields, "x-page-id"),
                    "block": block,
                    "segment": parse_int_field(fields, "warc-segment-number"),
                    "total": parse_int_field(fields, "warc-segment-total-length"),
                }
        except (Malformed, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": path, "problem": f"damaged archive: {error}"}


def _batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("block", b"")) + len(row["file"])
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _STORED)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _STORED)


def _scan_archives(paths: DataFrame, segments: bool) -> DataFrame:
    """Stream the files' segments if `segments` is true, otherwise their unsegmented records."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_paths = (
            unquote(path)
            for batch in batches
            for path in batch["file_path"].to_pylist()
        )
        rows = (
            row for file_path in file_paths for row in _read_archive_rows(file_path)
        )
        return _batch_rows(
            row for row in rows if (row.get("segment") is not None) == segments
        )

    return map_batches(paths, scan, from_arrow_schema(_STORED))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and concatenate them into one row per record."""
    metadata = F.struct(*(name for name, _ in _DESCRIPTION))
    count, total = F.col("n_segments"), F.col("total")
    problem = (
        F.when(
            (F.col("first") != 1) | (F.col("last") != count) | total.isNull(),
            "missing segment",
        )
        .when(F.col("length") != total, "wrong total length")
        .alias("problem")
    )
    reassembled_block = F.expr("listagg(block) WITHIN GROUP (ORDER BY segment)")
    return (
        segments.dropDuplicates(["record_id", "segment"])
        .groupBy("record_id")
        .agg(
            F.min_by(metadata, "segment").alias("description"),
            F.count("*").cast("int").alias("n_segments"),
            F.min("segment").alias("first"),
            F.max("segment").alias("last"),
            F.max_by("total", "segment").alias("total"),
            F.sum(F.octet_length("block")).alias("length"),
            reassembled_block.alias("block"),
        )
        .select("record_id", "description.*", problem, "n_segments", "block")
    )


def _decode_row(row: dict) -> dict:
    if row["problem"] or row["record_type"] == "revisit":
        return row
    is_http = (row["content_type"] or "").lower().startswith("application/http")
    try:
        payload = (
            warc_records.extract_http_payload(row["block"]) if is_http else row["block"]
        )
    except Malformed as error:
        return row | {"problem": str(error)}
    digest = warc_records.payload_digest(payload)
    algorithm, _, declared = (row["declared_digest"] or "").upper().partition(":")
    digest_mismatch = (
        algorithm == "SHA1" and len(declared) == len(digest) and declared != digest
    )
    problem = "payload differs from its digest" if digest_mismatch else None
    return row | {"payload": payload, "payload_digest": digest, "problem": problem}


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["block"]):
            decoded = [_decode_row(row) for row in batch[row_slice].to_pylist()]
            yield pa.RecordBatch.from_pylist(decoded, _DECODED)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in a folder, one row per record.

    `payload` is the record's full content without HTTP headers or chunked framing;
    `payload_digest` and `payload_bytes` are computed from it. Revisits have no payload; see
    `resolve_revisits`. Corrupt records neither fail the job nor get dropped: `problem` reports a
    missing segment, a wrong total length, invalid framing or a digest mismatch. The unreadable
    remainder of a file becomes one row with only `file` and `problem`. The other columns are
    `record_id`, `page_id`, `record_type`, `url`, `captured_at`, `content_type`,
    `refers_to_record`, `declared_digest` and `n_segments`.
    """
    archive_files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    paths = archive_files.select("_metadata.file_path").repartition(
        get_parallelism(spark)
    )
    unsegmented = (
        _scan_archives(paths, segments=False)
        .drop("segment", "total")
        .withColumn("n_segments", F.lit(1))
    )
    records = unsegmented.unionByName(
        _reassemble_segments(_scan_archives(paths, segments=True))
    )
    decoded = map_batches(records, _decode_batches, from_arrow_schema(_DECODED))
    return decoded.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return responses and revisits, filling each revisit's `columns` from its original response.

    `records` comes from `read_archives`. The result also has `page_id`, `url`, `record_type`,
    `problem` and, for revisits, the original's `page_id` as `refers_to`. A revisit with no
    matching response is flagged in `problem`.
    """
    base_cols = ["page_id", "url", "record_type"]
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    captures = captures.select(
        "record_id", "refers_to_record", "problem", *base_cols, *columns
    )
    captures = materialize(captures, "captures")
    responses = captures.where(F.col("record_type") == "response")
    revisits = captures.where(F.col("record_type") == "revisit").select(
        "refers_to_record", *base_cols
    )

    target_ids = materialize_with_metrics(
        revisits.select("refers_to_record").distinct(), "wanted"
    )
    response = F.struct(F.col("page_id").alias("refers_to"), "problem", *columns).alias(
        "response"
    )
    targets = responses.select(F.col("record_id").alias("refers_to_record"), response)
    targets = lookup_join(targets, target_ids, ["refers_to_record"], "left_semi")
    targets = materialize_with_metrics(
        targets.dropDuplicates(["refers_to_record"]), "targets"
    )
    problem = F.when(F.col("response").isNull(), "missing response").otherwise(
        F.col("problem")
    )
    resolved = (
        lookup_join(revisits, targets, ["refers_to_record"], "left")
        .select("*", "response.*")
        .withColumn("problem", problem)
    )
    combined = resolved.unionByName(responses, allowMissingColumns=True)
    return combined.select(*base_cols, "refers_to", "problem", *columns)
