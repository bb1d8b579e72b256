"""Tests for WARC archive round trips and for the file layout, using an independent reader."""

import io
from base64 import b32encode
from hashlib import sha1

import pytest
import zstandard
from pyspark.sql.functions import lit

from milepost.llm import queries, warc, warc_format
from tests.llm.support import make_text, read_table_rows
from tests.llm.test_html import PAGE_SCHEMA, make_non_semantic_page
from tests.support import rows_of


def size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


def test_archives_recorded_pages(spark, recorded_dir):
    pages = read_table_rows(recorded_dir, "pages")
    assert rows_of(queries.archived_pages(spark, recorded_dir)) == sorted(
        (page["page_id"], *size_and_digest(page["html"]), "response", None)
        for page in pages
    )


@pytest.mark.parametrize(("min_revisit_bytes", "second_refers_to"), [(0, 1), (1, None)])
def test_edge_case_pages_and_revisits(
    spark, tmp_path, min_revisit_bytes, second_refers_to
):
    # Synthetic data: includes a URL and a payload that imitate record headers.
    fake_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None, None),
        (2, "http://a.example/", "", second_refers_to),
        (3, "http://a.example/é x\r\nWARC-Type: revisit", fake_header, None),
        (4, "http://a.example/4", make_text(1, 300_000), None),
        (5, "http://a.example/5", "twice", 5),
        (5, "http://a.example/5", "twice", None),
        (None, "http://a.example/", fake_header, 3),
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA)
    folder = str(tmp_path / "new folder")
    warc.write_archives(
        pages.withColumn("content", lit("old")), folder, min_revisit_bytes
    )
    records = warc.read_archives(spark, folder)
    assert set(rows_of(warc.build_inventory(records))) == {
        (
            page_id,
            *size_and_digest(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in rows
    }
    record_rows = records.collect()
    assert len({record.record_id for record in record_rows}) == len(rows)
    assert {
        r.page_id: r.payload.decode()
        for r in record_rows
        if r.record_type == "response"
    } == {page_id: html or "" for page_id, _, html, refers_to in rows if not refers_to}
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, folder)


def test_each_record_decompresses_independently_with_embedded_dictionary(
    spark, tmp_path
):
    htmls = [make_non_semantic_page(number)[0] for number in range(200)]
    pages = spark.createDataFrame(
        [(n, None, html) for n, html in enumerate(htmls)], PAGE_SCHEMA
    )
    index = warc.write_archives(
        pages, str(tmp_path / "out"), sample_records=20
    ).collect()
    bytes_without_dictionary = 0
    for page_id, file_name, offset, length in index:
        content = (tmp_path / "out" / file_name).read_bytes()
        assert content[:4] == b"\x5d\x2a\x4d\x18"
        dictionary = zstandard.decompress(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        record = decompressor.decompress(
            content[offset : offset + length], allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(htmls[page_id].encode() + b"\r\n\r\n")
        bytes_without_dictionary += len(zstandard.compress(record))
    assert len(index) == len(htmls)
    assert sum(entry.length for entry in index) < 0.7 * bytes_without_dictionary


def test_truncated_record_raises_error():
    # The record is deliberately truncated below.
    record = warc_format.encode_record({"WARC-Type": "response"}, b"block")
    assert (
        next(warc_format.read_records(io.BytesIO(zstandard.compress(record))))[1]
        == b"block"
    )
    with pytest.raises(ValueError, match="cut short"):
        list(warc_format.read_records(io.BytesIO(zstandard.compress(record[:-6]))))
