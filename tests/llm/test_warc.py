"""Pages survive a round trip through archives, and foreign or damaged archives are understood."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows
from tests.llm.samples import random_text
from tillbook.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)

LONG_HTML = f"<p>{random_text(0, 3_000)} é😀</p>"
# Synthetic payload that mimics the surrounding HTTP chunk and WARC record framing.
FAKE_RECORD_BOUNDARY = "0\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    (1, "http://example.org/a", LONG_HTML),
    (9, "http://example.org/ b\r\nWARC-Type: x", LONG_HTML),
    (4, None, LONG_HTML),
    (2, "http://example.org/é", None),
    (3, "", ""),
    (-5, "http://example.org/c", FAKE_RECORD_BOUNDARY),
    (-5, "http://example.org/c", FAKE_RECORD_BOUNDARY),
    (None, "http://example.org/d", "no id"),
]
SMALL_ARCHIVE_LAYOUT = ArchiveLayout(
    file_bytes=2_000, segment_bytes=501, chunk_bytes=97
)


def pages(spark):
    table = pa.table(list(zip(*PAGES)), ["page_id", "url", "html"])
    return spark.createDataFrame(table).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )


def test_segmented_pages_round_trip(spark, tmp_path, nothing_fits_broadcast):
    archive_dir = str(tmp_path / "crawl 100%")
    written_df = write_archives(pages(spark), archive_dir, layout=SMALL_ARCHIVE_LAYOUT)
    assert written_df.count() > 5
    rows = resolve_revisits(
        read_archives(spark, archive_dir), ["payload", "payload_digest"]
    ).collect()

    assert {row.page_id: row.refers_to for row in rows} == {
        **{1: 9, 4: 9, 2: 3},
        **dict.fromkeys([9, 3, -5]),
    }
    html_by_id = {page_id: (text or "").encode() for page_id, _, text in PAGES}
    for row in rows:
        assert (row.payload, row.problem) == (html_by_id[row.page_id], None)
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        )
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    assert len(rows) == 6
    assert {"urn:page:4", "http://example.org/%C3%A9"} < {row.url for row in rows}


def test_write_skips_revisits_for_small_payloads_and_rejects_non_empty_dir(
    spark, tmp_path
):
    write_archives(pages(spark), str(tmp_path), min_revisit_bytes=1)
    revisits_df = read_archives(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert_rows(revisits_df.select("page_id"), [(1,), (4,)])
    with pytest.raises(ValueError, match="not empty"):
        write_archives(pages(spark), str(tmp_path))


def make_warc_record(kind, block, **fields):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items()
    ]
    lines += [f"warc-type:\r\n {kind}", "Content-Type: application/http"]
    header = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def make_segmented_records(record_id, block, total=None):
    last_segment_fields = {
        "Segment_Number": 3,
        "Segment_Total_Length": total or len(block),
    }
    return [
        make_warc_record("response", block[:20], Record_ID=record_id, Segment_Number=1),
        make_warc_record(
            "continuation", block[20:55], Segment_Origin_ID=record_id, Segment_Number=2
        ),
        make_warc_record(
            "continuation",
            block[55:],
            Segment_Origin_ID=record_id,
            **last_segment_fields,
        ),
    ]


def test_reads_third_party_records_and_flags_corruption(spark, tmp_path):
    # All of these records are synthetic, and several are deliberately corrupted.
    header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    chunked = (
        header + b"5;name=value\r\nhello\r\nB\r\n wide world\r\n0\r\nTrailer: x\r\n\r\n"
    )
    plain = b"HTTP/1.0 200 OK\r\n\r\n5\r\nplain"
    complete, gap, no_end = (
        make_segmented_records(name, chunked) for name in ("whole", "gap", "no end")
    )
    uncompressed_records = [
        complete[2],
        gap[0],
        complete[1],
        gap[2],
        *no_end[:2],
        *make_segmented_records("length", chunked, total=7),
    ]
    gzip_records = [
        complete[1],
        complete[0],
        make_warc_record("response", plain, Record_ID="plain"),
        make_warc_record(
            "response", header + b"9\r\nshort\r\n0\r\n\r\n", Record_ID="framing"
        ),
        make_warc_record(
            "response", plain, Record_ID="digest", Payload_Digest="sha1:" + "A" * 32
        ),
        make_warc_record("revisit", b"", Record_ID="orphan", Refers_To="absent"),
    ]
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "one.warc").write_bytes(b"".join(uncompressed_records))
    truncated = gzip.compress(make_warc_record("response", plain, Record_ID="lost"))[
        :30
    ]
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records)) + truncated
    )

    records_df = read_archives(spark, str(tmp_path))
    assert_rows(
        records_df.select("record_id", "payload", F.substring_index("problem", ":", 1)),
        [
            ("whole", b"hello wide world", None),
            ("plain", b"5\r\nplain", None),
            ("orphan", None, None),
            ("gap", None, "missing segment"),
            ("no end", None, "missing segment"),
            ("length", None, "wrong total length"),
            ("framing", None, "broken chunked framing"),
            ("digest", b"5\r\nplain", "payload differs from its digest"),
            (None, None, "damaged archive"),
        ],
    )
    orphans_df = resolve_revisits(records_df, ["payload"]).filter(
        "record_type = 'revisit'"
    )
    assert_rows(orphans_df.select("payload", "problem"), [(None, "missing response")])
