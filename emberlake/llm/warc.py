"""Split WARC files into records, tolerating corruption.

Every byte of a file belongs to exactly one record. An unparseable byte range becomes a corrupt
record that ends where the next record begins, so subsequent records are still read.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlake.sources.storage import Folder

_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_BLANK_LINE = re.compile(rb"\r\n\r\n")
_HEADER_FIELD = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-block-digest):([^\r]*)", re.IGNORECASE
)
_DIGEST_ALGORITHMS = (b"md5", b"sha1", b"sha256", b"sha512")
_INFLATE_BYTES = 64 * 1024
_RECORD_SCHEMA = (
    "replica string, archive string, offset long, length long, record_id string, "
    "is_sound boolean, digest binary"
)


class _RecordFrame(NamedTuple):
    """A parsed record's end offset and id, where known, and whether it is valid."""

    end: int | None = None
    record_id: str | None = None
    is_sound: bool = False


def _matches_digest(block: memoryview, declared: bytes) -> bool:
    """Check a block against its declared base32 or hex digest. Return True if unverifiable."""
    algorithm, _, value = declared.lower().replace(b"-", b"").partition(b":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm.decode(), block).digest()
    encodings = (base64.b32encode(digest).rstrip(b"=").lower(), digest.hex().encode())
    return value.rstrip(b"=") in encodings


def _parse_plain_frame(data: memoryview, start: int) -> _RecordFrame:
    blank_line = _VERSION_LINE.match(data, start) and _BLANK_LINE.search(data, start)
    if not blank_line:
        return _RecordFrame()
    header = _HEADER_FIELD.findall(data[start : blank_line.start()].tobytes())
    fields = {name.lower(): value.strip() for name, value in reversed(header)}
    record_id = fields.get(b"warc-record-id", b"").decode(errors="replace") or None
    length = fields.get(b"content-length", b"")
    has_length = length.isdigit() and len(length) < 19
    trailer = has_length and _BLANK_LINE.match(data, blank_line.end() + int(length))
    if not trailer:
        return _RecordFrame(record_id=record_id)
    block = data[blank_line.end() : trailer.start()]
    digest = fields.get(b"warc-block-digest", b"")
    return _RecordFrame(trailer.end(), record_id, _matches_digest(block, digest))


def _parse_gzip_frame(data: memoryview, start: int) -> _RecordFrame:
    decompressor = zlib.decompressobj(wbits=31)
    decompressed = bytearray()
    position = start
    try:
        while not decompressor.eof and position < len(data):
            decompressed += decompressor.decompress(
                data[position : position + _INFLATE_BYTES]
            )
            position = min(position + _INFLATE_BYTES, len(data))
    except zlib.error:
        return _RecordFrame()
    frame = _parse_plain_frame(memoryview(decompressed), 0)
    if not decompressor.eof:
        return _RecordFrame(record_id=frame.record_id)
    return frame._replace(end=position - len(decompressor.unused_data))


def split_records(data: memoryview, is_gzip: bool) -> Iterator[tuple]:
    """Yield the offset, length, id, validity and SHA-256 of each record as stored in the file."""
    parse_frame, start_pattern = (
        (_parse_gzip_frame, _GZIP_MEMBER)
        if is_gzip
        else (_parse_plain_frame, _VERSION_LINE)
    )
    start = 0
    while start < len(data):
        end, record_id, is_valid = parse_frame(data, start)
        if end is None:
            next_record = start_pattern.search(data, start + 1)
            end = next_record.start() if next_record else len(data)
        yield start, end - start, record_id, is_valid, hashlib.sha256(
            data[start:end]
        ).digest()
        start = end


def hash_records(files_df: DataFrame) -> DataFrame:
    """Parse and hash ``(replica, archive, content)`` files, returning one row per WARC record.

    The output columns are ``replica``, ``archive``, ``offset``, ``length``, ``record_id``,
    ``is_sound`` and ``digest``. ``is_sound`` is true if the record is correctly framed and matches
    its block digest. Archives ending in ``.gz`` must have one gzip member per record. Each task
    holds one batch of whole files in memory. Null or empty content yields no records, and files
    with a null ``replica`` or ``archive`` are dropped.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns):
                file_key, data = (replica.as_py(), archive.as_py()), memoryview(
                    content.as_buffer()
                )
                records = split_records(data.cast("B"), file_key[1].endswith(".gz"))
                yield pa.record_batch(
                    list(zip(*[(*file_key, *record) for record in records])), schema
                )

    non_null_df = files_df.select("replica", "archive", "content").dropna()
    return non_null_df.where(F.length("content") > 0).mapInArrow(
        parse_batches, _RECORD_SCHEMA
    )


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Recursively read the files in each replica directory as ``(replica, archive, content)``.

    ``archive`` is the file's path relative to its replica directory.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)

    def read_replica(replica: str, path: str) -> DataFrame:
        archive = F.substr(
            "path", F.lit(len(Folder(spark, path).qualified()) + 2)
        ).alias("archive")
        return reader.load(path).select(
            F.lit(replica).alias("replica"), archive, "content"
        )

    return reduce(
        DataFrame.union, [read_replica(*entry) for entry in replica_dirs.items()]
    )
