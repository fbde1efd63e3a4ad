"""Read and write web pages as WARC 1.1 archives with Zstandard dictionary compression.

A ``.warc.zst`` file begins with a skippable frame that holds the dictionary. Each record is a separate frame, which
allows random access by offset. The dictionary recovers most of the compression ratio lost by using small frames.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import io
import itertools
import struct
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import BinaryIO

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from skyledger.llm.corpus import BATCH_BYTES, Batches, bounded_sample, map_batches
from skyledger.sources.files import open_file, publish_file, qualify_path
from skyledger.workspace import materialize, temporary_tables

INDEX_SCHEMA = "page_id long, record_type string, path string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "payload binary"
)

# Constants defined by the WARC standard and its Zstandard convention.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADER = b"\r\n\r\n"

# Extension fields, which other readers ignore.
_PAGE_FIELD = "WARC-Page-ID"
_REFERRED_PAGE_FIELD = "WARC-Refers-To-Page-ID"

_SAMPLE_CHARACTERS = 2**14
_READ_BYTES = 2**13


def _record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _END_OF_HEADER,
            block,
            _END_OF_HEADER,
        ]
    )


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL so that it is safe to use in a header line."""
    return urllib.parse.quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit record if the page has an ``original``."""
    payload = page["payload"]
    original = page.get("original")
    target_uri = _escape_target_uri(page["url"])
    digest = base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], target_uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        _PAGE_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return _record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], _escape_target_uri(original["url"]), digest
        ),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        _REFERRED_PAGE_FIELD: original["page_id"],
    }
    return _record(fields | revisit_fields, http_header)


def _select_payloads(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )


def _train_dictionary(
    pages: DataFrame, date: str, dictionary_bytes: int, sample_records: int
) -> bytes:
    """Train a compression dictionary on a sample of pages. Return empty bytes if the sample is too small."""
    # Sampling reads only the id column. Pages are truncated so that one long page cannot dominate the sample.
    sampled_ids = bounded_sample(pages.select("page_id"), ["page_id"], sample_records)
    sample = pages.join(broadcast(sampled_ids), "page_id", "semi")
    truncated = _select_payloads(
        sample.withColumn("html", substring("html", 1, _SAMPLE_CHARACTERS))
    )
    rows = (
        truncated.orderBy("page_id", "url", "payload")
        .limit(sample_records)
        .toArrow()
        .to_pylist()
    )
    records = [_build_page_record(page, date) for page in rows]
    try:
        dictionary_bytes = min(dictionary_bytes, sum(map(len, records)) // 10)
        return zstandard.train_dictionary(
            dictionary_bytes, records, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original`` (page_id, url) to each page that duplicates the payload of a page with a larger id."""
    hashed = _select_payloads(pages).withColumn("content", unhex(sha2("payload", 256)))
    originals = materialize(
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            count("*").alias("pages"),
        )
        .filter(col("pages") > 1)
        .drop("pages")
    )
    original = when(
        ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
    )
    return hashed.join(originals, "content", "left").select(
        "page_id", "url", "payload", original.alias("original")
    )


def _rows_to_columns(rows: Iterable[tuple], schema: str) -> dict:
    return dict(zip((field.split()[0] for field in schema.split(",")), zip(*rows)))


def _write_archives(
    batches: Batches, folder: str, dictionary: bytes, date: str, file_bytes: int
) -> Iterator[dict]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=zstd_dict, write_checksum=True
    )
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        index_rows = []
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(filename),
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        with publish_file(path := f"{folder}/{filename}") as file:
            if dictionary:
                file.write(
                    struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(dictionary))
                    + dictionary
                )
            file.write(
                compressor.compress(
                    _record(
                        warcinfo_fields, b"software: skyledger\r\nformat: WARC 1.1\r\n"
                    )
                )
            )
            for page in itertools.chain([first_page], pages):
                frame = compressor.compress(_build_page_record(page, date))
                record_type = "revisit" if page["original"] else "response"
                index_rows.append(
                    (page["page_id"], record_type, path, file.tell(), len(frame))
                )
                file.write(frame)
                if file.tell() >= file_bytes:
                    break
        yield _rows_to_columns(index_rows, INDEX_SCHEMA)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 112_640,
    sample_records: int = 1_000,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Write a record for each page (page_id, url, html) to archives of about ``file_bytes`` in a new ``folder``.

    Returns the index (page_id, record_type, path, offset, length), which is also saved as ``index`` in the folder.
    Use it as the manifest of archives, because a failed task may leave orphan files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response record and
    the others get revisit records. Duplicates are found by grouping on digests with partial aggregation, and Spark
    splits skewed join partitions when many pages share a payload. The dictionary is trained on at most
    ``sample_records`` records. All records are dated ``captured_at``, which defaults to the current time.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort first. Pages are never
    truncated. Duplicate rows each get a record, and rows that tie for the largest id are all responses. Other columns
    are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = _train_dictionary(pages, date, dictionary_bytes, sample_records)
    write_partition = functools.partial(
        _write_archives,
        folder=qualify_path(spark, folder),
        dictionary=dictionary,
        date=date,
        file_bytes=file_bytes,
    )
    with temporary_tables(spark):
        map_batches(
            _with_originals(pages, min_revisit_bytes), write_partition, INDEX_SCHEMA
        ).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _load_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the file's optional, possibly compressed dictionary, and seek to the first record."""
    magic, size = struct.unpack("<II", file.read(8).ljust(8, b"\0"))
    if magic != _DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def iter_warc_records(path: str, offset: int | None = None) -> Iterator[bytes]:
    """Yield an archive's records in order, starting at ``offset`` if given. Raise on a corrupt or truncated file."""
    with io.BufferedReader(open_file(path), 2**20) as file:
        decompressor, buffer = _load_decompressor(file), b""
        if offset is not None:
            file.seek(offset)
        while buffer := buffer or file.read(_READ_BYTES):
            frame = decompressor.decompressobj()
            chunks = [frame.decompress(buffer)]
            while not frame.eof:
                if not (buffer := file.read(_READ_BYTES)):
                    raise ValueError(f"{path} ends within a record")
                chunks.append(frame.decompress(buffer))
            buffer = frame.unused_data
            yield b"".join(chunks)


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_END_OF_HEADER)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _iter_archived_pages(path: str) -> Iterator[tuple]:
    for record in iter_warc_records(path):
        fields, block = _parse_message(record)
        record_type = fields["warc-type"]
        if record_type in ("response", "revisit"):
            http_headers, body = _parse_message(block[: int(fields["content-length"])])
            page_id, refers_to = (
                fields.get(name.lower()) for name in (_PAGE_FIELD, _REFERRED_PAGE_FIELD)
            )
            yield (
                page_id and int(page_id),
                fields.get("warc-target-uri"),
                record_type,
                refers_to and int(refers_to),
                fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                (
                    len(body)
                    if record_type == "response"
                    else int(http_headers.get("content-length", 0))
                ),
                body if record_type == "response" else None,
            )


def read_warc(archives: DataFrame) -> DataFrame:
    """Read response and revisit records from the archives in the ``path`` column, streaming each file once.

    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` always describe the full payload. For revisit records,
    ``payload`` is null and ``refers_to`` is the id of the page that stores it.
    """

    def read_partition(batches: Batches) -> Iterator[dict]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _iter_archived_pages(path):
                rows.append(row)
                buffered_bytes += 256 + len(row[-1] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield _rows_to_columns(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _rows_to_columns(rows, RECORD_SCHEMA)

    n_partitions = archives.sparkSession.sparkContext.defaultParallelism
    return map_batches(
        archives.select("path").distinct().repartition(n_partitions),
        read_partition,
        RECORD_SCHEMA,
    )
