"""WARC 1.1 record serialization and the Zstandard-compressed WARC file format.

Each file starts with a skippable frame containing the compression dictionary. Every record is
compressed as a separate frame, so random access requires only the dictionary.
"""

import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from io import BufferedReader
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable dictionary frame and for a standard Zstandard frame.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

_FRAME_HEADER = "<II"
_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 100


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return b32encode(sha1(payload).digest()).decode()


def build_http_response(payload: bytes, content_length: int) -> bytes:
    """Build a record's HTTP block. Revisits have the full response's headers but no payload."""
    headers = (
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}"
    )
    return f"HTTP/1.1 200 OK\r\n{headers}".encode() + _BLANK_LINE + payload


def extract_http_payload(block: bytes) -> bytes:
    """Return the body that follows a block's HTTP headers."""
    return block.partition(_BLANK_LINE)[2]


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def train_dictionary(records: list[bytes], size: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, repeating the records if there are too few."""
    samples = records * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(size, samples, k=512, d=8).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading skippable frame that contains a file's compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def open_archive(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Position a file at its first record and return a decompressor with its dictionary, if any."""
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(size)
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream records one at a time as ``(fields, block)`` pairs, with lowercase field names."""
    stream = BufferedReader(
        open_archive(file).stream_reader(file, read_across_frames=True)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block
