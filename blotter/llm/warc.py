"""Read and write WARC 1.1 web archives in the IIPC's Zstandard format (`.warc.zst`).

An archive starts with a skippable frame containing a dictionary trained on a sample of the records. Each record
is compressed as a separate frame, which allows random access while still exploiting content shared across pages.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.functions.text import column_named
from blotter.llm.batches import (
    SLICE_BYTES,
    Batches,
    batch_by_size,
    map_batches,
    slice_batches,
)
from blotter.operators.concurrency import run_in_parallel
from blotter.operators.joins import lookup_join
from blotter.scratch import stage
from blotter.sources.filesystem import Folder, escape_glob

EXTENSION = ".warc.zst"
# Magic numbers of skippable frames: one for the dictionary, and one that readers ignore.
DICTIONARY_FRAME = 0x184D2A5D
IGNORED_FRAME = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = """archive string, offset bigint, length bigint, record_type string, record_id string, date string,
    page_id bigint, url string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"""

_DICTIONARY_BYTES = 112_640
_SAMPLED_BYTES_PER_RECORD = 16 * 1024
_MIN_SAMPLES = 32


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_records: int = 1000,
    archive_bytes: int = 16 * 2**20,
    level: int = 6,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row into archives of about `archive_bytes`, in the new directory `path`.

    The payload is the UTF-8 encoded html, empty if null and never truncated. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the smallest page id becomes a response and the others become
    revisits of it. Null ids sort last, and all rows sharing the smallest id are responses. A null URL is written as
    `about:blank`, and characters not allowed in a URI are percent-encoded. Other columns are ignored. Empty input
    produces no records.

    The dictionary is trained on at most `dictionary_records` records. `captured_at` defaults to now.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalised = pages.select(
        coalesce(column_named(html).cast("string"), lit(""))
        .cast("binary")
        .alias("payload"),
        column_named(page_id).cast("long").alias("page_id"),
        coalesce(column_named(url).cast("string"), lit("about:blank"))
        .cast("binary")
        .alias("url"),
    ).selectExpr(
        "*", "length(payload) AS payload_bytes", "unhex(sha2(payload, 256)) AS digest"
    )

    original = F.min(
        F.struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    ).alias("original")
    payload_stats = stage(
        normalised.groupBy("digest", "payload_bytes").agg(
            original, count("*").alias("n")
        ),
        n=F.sum("n"),
    )
    duplicates = payload_stats.frame.where(
        (col("n") > 1) & (col("payload_bytes") >= min_revisit_bytes)
    )
    records = (
        lookup_join(
            normalised, duplicates.select("digest", "original"), ["digest"], "left"
        )
        .withColumn(
            "original", expr("if(original.page_id <=> page_id, NULL, original)")
        )
        .withColumn("payload", expr("if(original IS NULL, payload, X'')"))
        .select(*normalised.columns, "original")
    )
    dictionary = _build_dictionary(
        normalised, payload_stats.measures["n"] or 0, dictionary_records, date
    )

    def build_archives(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        page_rows = (
            page for batch in slice_batches(batches) for page in batch.to_pylist()
        )
        frames = (
            compressor.compress(_build_page_record(date, **page)) for page in page_rows
        )
        for group in batch_by_size(frames, len, archive_bytes):
            header_frames = [
                _build_skippable_frame(DICTIONARY_FRAME, dictionary),
                compressor.compress(_build_warcinfo_record(date, group[0])),
            ]
            # Spark's text sink appends a newline to each value, so end with a skippable frame that absorbs it.
            trailer = _build_skippable_frame(IGNORED_FRAME, b"\n")[:-1]
            yield pa.record_batch(
                {"archive": [b"".join([*header_frames, *group, trailer])]}
            )

    # Spark commits the files on any supported file system, so failed or retried tasks leave no partial output.
    archives = map_batches(records, build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
        path
    )
    folder = Folder(pages.sparkSession, path)
    part_files = folder.names_descending("part-*.txt")
    run_in_parallel(
        pages.sparkSession,
        lambda name: folder.rename(name, name.removesuffix(".txt") + EXTENSION),
        part_files,
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives in a directory as one row per response or revisit, with schema `RECORD_COLUMNS`.

    `offset` and `length` locate the record's frame. A response's size and digest are computed from its payload.
    A revisit has a null payload, and reports the size and digest of the original.

    Archives from other writers are supported, with a plain or compressed dictionary or none. Missing fields,
    such as the page id, are null. A corrupt or truncated frame fails the job.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def parse_archives(batches: Batches) -> Batches:
        for batch in batches:
            for archive_path, content in zip(*batch.columns):
                records = _read_records(
                    archive_path.as_py(), memoryview(content.as_buffer())
                )
                for group in batch_by_size(
                    records,
                    lambda row: len(row["payload"] or b"") + row["length"],
                    SLICE_BYTES,
                ):
                    yield pa.RecordBatch.from_pylist(group, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(escape_glob(path))
    )
    return map_batches(files.select("path", "content"), parse_archives, RECORD_COLUMNS)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return page_id, url and html for each row of `read_archives`, resolving revisits to their response's html."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    revisits = stage(revisits.select("page_id", "url", "payload_digest")).frame
    referenced = lookup_join(
        responses,
        revisits.select("payload_digest").distinct(),
        ["payload_digest"],
        "semi",
    )
    payloads = referenced.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    page_dfs = [responses, lookup_join(revisits, payloads, ["payload_digest"], "left")]
    return DataFrame.union(
        *(df.selectExpr("page_id", "url", "string(payload) AS html") for df in page_dfs)
    )


def _build_dictionary(df: DataFrame, n_rows: int, n_samples: int, date: str) -> bytes:
    """Train on a uniform hash sample. Only record prefixes are used, since later bytes compress against them."""
    sample_hash = xxhash64("page_id", "url")
    sampled = df.where(pmod(sample_hash, lit(n_rows // n_samples + 1)) == 0)
    sampled = sampled.withColumn(
        "payload", substring("payload", 1, _SAMPLED_BYTES_PER_RECORD)
    ).orderBy(sample_hash, "digest")
    samples = [
        _build_warcinfo_record(date, b""),
        *(_build_page_record(date, **row.asDict()) for row in sampled.take(n_samples)),
    ]
    samples *= -(-_MIN_SAMPLES // len(samples))
    size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    return zstandard.train_dictionary(size, samples, k=min(size, 512), d=8).as_bytes()


def _build_page_record(
    date: str,
    payload: bytes,
    page_id: int | None,
    url: bytes,
    payload_bytes: int,
    digest: bytes,
    original: dict | None = None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = _serialise_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    return _serialise_record(fields, http_headers + payload)


def _build_warcinfo_record(date: str, first_frame: bytes) -> bytes:
    record_id = _record_id(date, hashlib.sha256(first_frame).digest())
    fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    return _serialise_record(
        fields | {"Content-Type": "application/warc-fields"},
        b"format: WARC File Format 1.1\r\n",
    )


def _serialise_record(fields: dict, block: bytes) -> bytes:
    return (
        _serialise_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _serialise_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_uri(url: bytes) -> str:
    return quote(url, safe="%:/?#[]@!$&'()*+,;=")


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _read_records(archive_path: str, archive: memoryview) -> Iterator[dict]:
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from("<II", archive, offset)
        is_skippable = magic & ~0xF == IGNORED_FRAME
        end = offset + (8 + size if is_skippable else _frame_length(archive[offset:]))
        if end > len(archive):
            raise ValueError(
                f"{archive_path} is cut off in the frame at byte {offset}."
            )
        frame = archive[offset:end]
        if magic == DICTIONARY_FRAME:
            dictionary = bytes(frame[8:])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = _decompress_frame(zstandard.ZstdDecompressor(), dictionary)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        elif not is_skippable and (
            record := _parse_record(_decompress_frame(decompressor, frame))
        ):
            yield {
                "archive": archive_path,
                "offset": offset,
                "length": len(frame),
            } | record
        offset = end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | memoryview
) -> bytes:
    """Decompress in streaming mode, since streaming writers omit the content size from the frame header."""
    return decompressor.decompressobj().decompress(frame)


def _frame_length(data: memoryview) -> int:
    """Compute a frame's length from its block headers (RFC 8878). An RLE block (type 1) stores a single byte."""
    length = zstandard.frame_header_size(data)
    is_last_block = False
    while not is_last_block and length <= len(data):
        header = int.from_bytes(data[length : length + 3], "little")
        length = length + 3 + (1 if header >> 1 & 3 == 1 else header >> 3)
        is_last_block = header & 1
    return length + 4 * zstandard.get_frame_parameters(data).has_checksum


def _parse_record(record: bytes) -> dict | None:
    fields, body = _split_headers(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(fields["content-length"])])
    if fields["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    else:
        size = _parse_int_field(http_headers, "content-length")
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "page_id": _parse_int_field(fields, "page-id"),
        "url": fields["warc-target-uri"],
        "refers_to": _parse_int_field(fields, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    return (
        int(fields[name])
        if fields.get(name, "").removeprefix("-").isdecimal()
        else None
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
