"""Read and write dictionary-compressed WARC archives of web pages.

Tasks stream files through PyArrow, which supports mounted filesystems, HDFS, S3 and GCS.
"""

import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm import warc_format
from milepost.llm.frames import bounded_sample
from milepost.operators.joins import join_summary
from milepost.sources.folders import exists, make_folder, materialize, qualify_path

_INDEX_FOLDER = "_index"
_SAMPLE_RECORD_CHARS = 16_384
_MAX_BATCH_ROWS = 512
_MAX_BATCH_BYTES = 8 * 2**20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    sample_records: int = 2_000,
    dictionary_bytes: int = 110 * 1024,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to .warc.zst files in a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the lowest ID (nulls last, ties broken by
    URL) becomes the response, and the rest, including exact duplicate rows, become revisits of it.
    Whitespace and non-ASCII characters in URLs are percent-encoded, and a null URL becomes
    about:blank. Other columns are ignored, and empty input produces no archives. Duplicate payloads
    are combined map-side, so heavily duplicated pages do not cause skew.

    The compression dictionary is trained on at most ``sample_records`` records. Each file is
    committed atomically by rename, and task retries are idempotent. The ``page_id, file, offset,
    length`` index is committed last, as Parquet under ``_index``, and returned.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists; archives are written to a new folder")
    folder = qualify_path(spark, make_folder(spark, folder))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    html = coalesce("html", lit("")).alias("html")
    pages = pages.select(col("page_id").cast("bigint"), "url", html)
    dictionary = _train_dictionary(pages, date, sample_records, dictionary_bytes)
    write = partial(
        _write_file, folder=folder, dictionary=dictionary, level=level, date=date
    )
    index = _build_records(pages, min_revisit_bytes).mapInArrow(
        write, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/{_INDEX_FOLDER}")
    return spark.read.schema(index.schema).parquet(f"{folder}/{_INDEX_FOLDER}")


def _train_dictionary(
    pages: DataFrame, date: str, sample_records: int, size: int
) -> bytes:
    truncated_pages = pages.withColumn(
        "html", substring("html", 1, _SAMPLE_RECORD_CHARS)
    )
    sample = (
        bounded_sample(truncated_pages, "page_id", sample_records).toArrow().to_pylist()
    )
    records = [_encode_row(row, f"sample {i}", date) for i, row in enumerate(sample)]
    empty_record = _encode_row({"page_id": 0, "url": None, "html": ""}, "sample", date)
    return warc_format.train_dictionary([empty_record, *records], size)


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per WARC record, in deterministic order. Revisits have a null ``html``."""
    is_large = octet_length("html") >= min_revisit_bytes
    large_pages = pages.where(is_large).withColumn("content", unhex(sha2("html", 256)))
    sort_keys = col("page_id").isNull().alias("is_unnamed"), "page_id", "url"
    responses = (
        large_pages.groupBy("content")
        .agg(F.min(struct(*sort_keys, "html")).alias("first"))
        .select("content", "first.page_id", "first.url", "first.html")
    )

    visit = struct(*sort_keys, monotonically_increasing_id().alias("row_no"))
    payload_cols = unhex(sha1("html")).alias("sha1"), octet_length("html").alias(
        "n_bytes"
    )
    visits = materialize(
        large_pages.select("content", visit.alias("visit"), *payload_cols), "visits"
    )
    counts = visits.groupBy("content").agg(
        F.min("visit").alias("first"), count("*").alias("n")
    )
    revisits = (
        join_summary(
            visits, materialize(counts.where(col("n") > 1), "copied"), ["content"], "n"
        )
        .where(col("visit.row_no") != col("first.row_no"))
        .withColumn("first_url", col("first.url"))
        .select("content", "visit.page_id", "visit.url", "sha1", "n_bytes", "first_url")
    )
    records = responses.sortWithinPartitions("content").unionByName(
        revisits.sortWithinPartitions("content", "page_id", "url"),
        allowMissingColumns=True,
    )
    if min_revisit_bytes <= 0:
        return records
    small_pages = pages.where(~is_large).sortWithinPartitions(*pages.columns)
    return records.unionByName(small_pages, allowMissingColumns=True)


def _encode_row(row: dict, location: str, date: str) -> bytes:
    """Encode a row as a WARC record.

    The record ID is derived from the content hash for responses that revisits may reference, and
    from ``location`` otherwise.
    """
    is_revisit = row["html"] is None
    sha256 = row.get("content")
    payload = b"" if is_revisit else row["html"].encode()
    digest = (
        b32encode(row["sha1"]).decode()
        if is_revisit
        else warc_format.payload_digest(payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            sha256.hex() if sha256 and not is_revisit else location, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(sha256.hex(), date),
            "WARC-Refers-To-Target-URI": _target_uri(row["first_url"]),
            "WARC-Refers-To-Date": date,
        }
    block = warc_format.build_http_response(
        payload, row["n_bytes"] if is_revisit else len(payload)
    )
    return warc_format.encode_record(fields, block)


def _record_id(name: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, date + name)}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    level: int,
    date: str,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _MAX_BATCH_ROWS).to_pylist()
        for batch in batches
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS)
    )
    if not (first_chunk := next(chunks, None)):
        return
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.zst"
    file_system, path = _resolve_filesystem(quote(folder, safe=":/@"))
    temp_path = f"{path}/.{filename}-{uuid.uuid4().hex}"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        offset = file.write(warc_format.build_dictionary_frame(dictionary))
        for chunk in chain([first_chunk], chunks):
            index_rows = []
            for row in chunk:
                record = _encode_row(row, f"{folder}/{filename}#{offset}", date)
                length = file.write(compressor.compress(record))
                index_rows.append(
                    {**row, "file": filename, "offset": offset, "length": length}
                )
                offset += length
            yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)
    file_system.move(temp_path, f"{path}/{filename}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of .warc.zst files.

    Returns ``record_id, record_type, page_id, url, payload_digest, refers_to_record`` and
    ``payload``, which is null for revisits. Each file is streamed by a single task. A truncated
    record or a payload digest mismatch raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return files.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, path = _resolve_filesystem(quote(uri, safe=":/@"))
        with file_system.open_input_file(path) as file:
            for fields, block in warc_format.read_records(file):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append(_decode_record(fields, block))
                    n_bytes += len(block)
                if n_bytes >= _MAX_BATCH_BYTES or len(rows) >= 10 * _MAX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _decode_record(fields: dict[str, str], block: bytes) -> dict:
    payload = (
        warc_format.extract_http_payload(block)
        if fields["warc-type"] == "response"
        else None
    )
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if (
        payload is not None
        and algorithm == "sha1"
        and digest != warc_format.payload_digest(payload)
    ):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not have its digest"
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "payload_digest": digest or None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }


def build_inventory(records: DataFrame) -> DataFrame:
    """Return the page ID, full payload size, payload digest and type of each record.

    Each revisit is joined to the response it references, which supplies ``refers_to`` (its page ID)
    and the payload size. Both are null if that response is missing.
    """
    with_sizes = records.withColumn(
        "payload_bytes", octet_length("payload").cast("bigint")
    )
    metadata = materialize(with_sizes.drop("payload", "url"), "records")
    revisits = metadata.where(col("record_type") == "revisit").drop("payload_bytes")
    responses = metadata.where(col("record_type") == "response")
    referenced = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
    ).join(revisits.groupBy("refers_to_record").count(), "refers_to_record")
    resolved = join_summary(
        revisits, referenced, ["refers_to_record"], "count", how="left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
