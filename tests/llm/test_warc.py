"""Test WARC round trips with the library's reader and plain Zstandard. All pages are synthetic."""

import io
import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from blotter.llm.duckdb_sql import ARCHIVED_PAGES
from blotter.llm.jobs import archived_pages
from blotter.llm.warc import read_archives, restore_pages, write_archives
from blotter.operators.bounded import create_local_df
from tests.llm.support import query_table, with_conflicting_columns
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_sample_archives_decompress_with_plain_zstandard(spark, sample_dir, tmp_path):
    folder = tmp_path / "archives"
    assert_rows(
        archived_pages(spark, sample_dir, str(folder)),
        query_table(sample_dir, "pages", ARCHIVED_PAGES),
    )
    (archive,) = (path.read_bytes() for path in folder.glob("*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    decompressor = zstandard.ZstdDecompressor(dictionary)

    records = read_archives(spark, str(folder)).orderBy("offset").collect()
    frames = [
        archive[record.offset : record.offset + record.length] for record in records
    ]
    decompressed = [decompressor.decompress(frame) for frame in frames]
    assert all(
        zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        for frame in frames
    )
    assert all(record.startswith(b"WARC/1.1\r\n") for record in decompressed)
    assert all(
        record.endswith(row.payload + b"\r\n\r\n")
        for record, row in zip(decompressed, records)
    )
    assert (
        decompressor.stream_reader(io.BytesIO(archive), read_across_frames=True)
        .read()
        .endswith(b"".join(decompressed))
    )
    assert sum(map(len, frames)) < 0.8 * sum(
        len(zstandard.compress(record, 6)) for record in decompressed
    )


def test_duplicates_become_revisits_of_lowest_id_and_pages_round_trip(
    spark, as_if_large, tmp_path
):
    rng = random.Random(1)
    htmls = {0: "é" * 50, 1: "x" * 99, 2: None}
    rows = [
        (n, f"http://example.org/{n}", htmls.get(n % 4, rng.randbytes(400).hex()))
        for n in range(403, 3, -1)
    ]
    write_archives(
        create_local_df(spark, rows, PAGES_SCHEMA).coalesce(2),
        f"{tmp_path}/odd [name]",
        archive_bytes=20_000,
    )
    records = read_archives(spark, f"{tmp_path}/odd [name]")
    expected = [
        (n, "revisit", 4) if n % 4 == 0 and n > 4 else (n, "response", None)
        for n, *_ in rows
    ]
    assert_rows(records.select("page_id", "record_type", "refers_to"), expected)
    assert records.select("archive").distinct().count() > 2
    assert_rows(restore_pages(records), [(n, url, html or "") for n, url, html in rows])


def test_archives_handle_edge_case_rows(spark, tmp_path):
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 5
    large_html = "<p>" * 1_000_000
    rows = [
        (1, "http://a/ b\r\nX: é", injected_html),
        (None, None, injected_html),
        (2, "u", large_html),
        (2, "u", large_html),
        (None, "", ""),
    ]
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    write_archives(
        with_conflicting_columns(create_local_df(spark, rows, PAGES_SCHEMA)),
        f"{tmp_path}/a",
        captured_at=captured_at,
    )
    records = read_archives(spark, f"{tmp_path}/a")
    assert_rows(
        records.filter("date = '2025-01-02T00:00:00Z'").select(
            "page_id", "url", "payload_bytes", "refers_to"
        ),
        [
            (1, "http://a/%20b%0D%0AX:%20%C3%A9", len(injected_html), None),
            (None, "about:blank", len(injected_html), 1),
            *[(2, "u", len(large_html), None)] * 2,
            (None, "", 0, None),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_writes_archives_with_too_few_pages_for_dictionary_training(
    spark, tmp_path, rows
):
    write_archives(create_local_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/a")
    assert read_archives(spark, f"{tmp_path}/a").count() == len(rows)


def test_rejects_overwrite_and_corrupted_archive(spark, tmp_path):
    pages = create_local_df(spark, [(1, "u", "some page")], PAGES_SCHEMA)
    write_archives(pages, f"{tmp_path}/a")
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages, f"{tmp_path}/a")
    # Deliberately corrupt the last record's checksum in a copy of the archive.
    corrupted = bytearray(next(tmp_path.glob("a/*.warc.zst")).read_bytes())
    corrupted[-10] ^= 1
    Path(tmp_path, "damaged.warc.zst").write_bytes(corrupted)
    with pytest.raises(Exception, match="checksum"):
        read_archives(spark, f"{tmp_path}/damaged.warc.zst").collect()


def build_streamed_archive():
    """Build a crawler-style archive: compressed dictionary, no frame content sizes, requests and empty revisits."""
    header = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:{}>\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n"
    template = (
        header
        + "WARC-Target-URI: http://example.org/\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    )
    blocks = {
        "request": "GET / HTTP/1.1\r\n\r\n",
        "response": "HTTP/1.1 200 OK\r\n\r\nhello",
        "revisit": "",
    }
    records = [
        template.format(record_type, n, len(block), block).encode()
        for n in range(40)
        for record_type, block in blocks.items()
    ]
    dictionary = zstandard.train_dictionary(1000, records)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    return (
        struct.pack("<II", 0x184D2A5D, len(compressed_dict))
        + compressed_dict
        + b"".join(map(compressor.compress, records))
    )


def test_reads_third_party_archive(spark, tmp_path):
    Path(tmp_path, "crawl.warc.zst").write_bytes(build_streamed_archive())
    result_df = read_archives(spark, str(tmp_path)).selectExpr(
        "record_type", "page_id", "payload_bytes", "string(payload)"
    )
    assert_rows(
        result_df, [("response", None, 5, "hello"), ("revisit", None, None, None)] * 40
    )


@pytest.mark.parametrize("end", [30, -2])
def test_truncated_archive_raises(spark, tmp_path, end):
    # Deliberately truncate the archive inside its dictionary or its last record.
    Path(tmp_path, "cut.warc.zst").write_bytes(build_streamed_archive()[:end])
    with pytest.raises(Exception, match="is cut off"):
        read_archives(spark, str(tmp_path)).collect()
