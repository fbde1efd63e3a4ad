"""Tests for WARC archives: lossless round trips and byte-level format checks with an independent reader."""

import base64
import hashlib
import io
import random
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql.functions import lit

from skyledger.llm.warc import iter_warc_records, read_warc, write_warc
from tests.comparing import assert_dataframe_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    """Return synthetic templated pages, edge cases, a very long page, one resembling a WARC record, and duplicates."""
    rng = random.Random(1)
    menu = generate_text(rng, 150)
    texts = [
        f"<html><nav>{menu}</nav><p>{generate_text(rng, 30)}</p></html>"
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    texts += texts[:5] * 2
    return [
        (page_id, f"http://pages.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def index(spark, pages, tmp_path_factory):
    pages_df = make_corpus_df(spark, pages, PAGE_SCHEMA).withColumn("original", lit(1))
    output_dir = str(tmp_path_factory.mktemp("warc"))
    return write_warc(
        pages_df,
        output_dir,
        datetime(2020, 2, 3, tzinfo=UTC),
        sample_records=200,
        file_bytes=40_000,
    )


def test_pages_round_trip_with_duplicates_as_revisits_of_max_id(pages, index):
    max_id_by_html = {html or "": page_id for page_id, _, html in pages}
    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        canonical_id = max_id_by_html[html or ""]
        record_type, refers_to, stored_payload = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        expected.append(
            (
                page_id,
                url,
                record_type,
                refers_to,
                sha1_base32(payload),
                len(payload),
                stored_payload,
            )
        )
    assert_dataframe_rows(read_warc(index), expected)


def test_files_contain_zstd_dictionary_then_one_frame_per_valid_record(index):
    record_headers = []
    size_with_dict = 0
    size_without_dict = 0
    for page_id, record_type, path, offset, length in collect_rows(index):
        with open(path.removeprefix("file:"), "rb") as file:
            content = file.read()
        magic, dict_size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D and content[8:12] == b"\x37\xa4\x30\xec"
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        )
        stream = decompressor.stream_reader(io.BytesIO(content[8 + dict_size :]))
        assert stream.read(29) == b"WARC/1.1\r\nWARC-Type: warcinfo"
        record = decompressor.decompress(
            content[offset : offset + length], allow_extra_data=False
        )
        assert record == next(iter_warc_records(path, offset))
        header, _, block = record.partition(b"\r\n\r\n")
        record_headers.append(
            fields := dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
        )
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            record_type,
            "2020-02-03T00:00:00Z",
        )
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        if page_id < 300:
            size_with_dict = size_with_dict + length
            size_without_dict = size_without_dict + len(zstandard.compress(record))
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in record_headers
        if fields["WARC-Type"] == "response"
    }
    assert {
        fields["WARC-Refers-To"]
        for fields in record_headers
        if fields["WARC-Type"] == "revisit"
    } < response_ids
    assert (
        size_with_dict < size_without_dict / 2
        and index.select("path").distinct().count() > 3
    )


def test_handles_ties_nulls_and_too_few_records_to_train_dictionary(spark, tmp_path):
    rows = [
        (None, None, "same"),
        (0, "a b\r\nX: é", "same"),
        (0, "a b\r\nX: é", "same"),
        (2, "u", "x"),
        (3, "u", "x"),
    ]
    index_df = write_warc(
        make_corpus_df(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=2
    )
    tied_rows = [(0, "a%20b%0D%0AX:%20%C3%A9", "response", None)] * 2
    small_payload_rows = [(n, "u", "response", None) for n in (2, 3)]
    result_df = read_warc(index_df).select("page_id", "url", "record_type", "refers_to")
    assert_dataframe_rows(
        result_df,
        [(None, "about:blank", "revisit", 0), *tied_rows, *small_payload_rows],
    )


def test_rejects_truncated_archive(index, tmp_path):
    with open(index.first().path.removeprefix("file:"), "rb") as archive:
        # Simulate truncation by dropping the last bytes.
        (tmp_path / "cut.warc.zst").write_bytes(archive.read()[:-3])
    with pytest.raises(ValueError, match="ends within a record"):
        list(iter_warc_records(f"file:{tmp_path}/cut.warc.zst"))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert read_warc(
        write_warc(make_corpus_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    ).isEmpty()
    assert not list(tmp_path.glob("*.zst"))
