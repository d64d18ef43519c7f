"""Tests for the fixity audit on files on disk, using synthetic records and corruption."""

import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm.fixity import (
    build_forest,
    find_corrupt_records,
    find_suspect_records,
)
from emberlake.llm.warc import hash_records, read_replicas, split_records
from tests.llm.support import with_clashing_columns
from tests.support import rows, table

FILES_SCHEMA = "replica string, archive string, content binary"


def record(record_id: int, block: bytes = b"\xff\x00 payload") -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest())
    header_template = (
        b"WARC-Record-ID: <%03d>\r\nWARC-Block-Digest: sha1:%s\r\ncontent-length: %d"
    )
    return (
        b"WARC/1.0\r\n"
        + header_template % (record_id, digest, len(block))
        + b"\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("is_gzip", [False, True])
def test_splits_at_exact_boundaries_with_nested_record(is_gzip):
    records = [
        record(0, b""),
        record(1, record(9)),
        record(2, bytes(range(256)) * 2000),
    ]
    records = [gzip.compress(rec, 0) for rec in records] if is_gzip else records
    data = b"".join(records)
    assert list(split_records(memoryview(data), is_gzip)) == [
        (
            data.index(rec),
            len(rec),
            f"<{record_id:03d}>",
            True,
            hashlib.sha256(rec).digest(),
        )
        for record_id, rec in enumerate(records)
    ]


@settings(deadline=None, database=None)
@given(st.booleans(), st.integers(0, 200), st.integers(0, 40), st.binary(max_size=9))
def test_splitting_corrupt_archive_preserves_all_bytes_and_recovers_last_record(
    is_gzip, pos, num_deleted, inserted_bytes
):
    records = [
        gzip.compress(record(n), mtime=0) if is_gzip else record(n) for n in range(9)
    ]
    data = bytearray(b"".join(records))
    data[pos : pos + num_deleted] = inserted_bytes
    parsed = list(split_records(memoryview(bytes(data)), is_gzip))
    assert (
        b"".join(data[offset : offset + length] for offset, length, *_ in parsed)
        == data
    )
    assert parsed[-1][2:4] == ("<008>", True)


def test_audit_locates_each_corruption_type_and_inspects_only_mismatched_ranges(
    spark, tmp_path
):
    intact = [record(n) for n in range(200)]
    record_size = len(record(0))
    gzipped = [gzip.compress(rec) for rec in intact[:3]]
    primary = {
        "same.warc": intact,
        "rot.warc": intact,
        "gap.warc": intact[:3],
        "lost.warc": intact[:1],
    }
    primary["sub/z.warc.gz"] = gzipped
    corrupted = [*intact[:150], intact[150].replace(b"pay", b"pbx"), *intact[151:]]
    mirror = {
        "same.warc": intact,
        "rot.warc": corrupted,
        "gap.warc": intact[:3:2],
        "new.warc": intact[:1],
    }
    mirror["sub/z.warc.gz"] = [
        gzipped[0],
        gzipped[1][:-6] + b"??" + gzipped[1][-4:],
        gzipped[2],
    ]
    replicas = {"primary": primary, "mirror": mirror, "twin": primary}
    for name, files in replicas.items():
        (tmp_path / name / "sub").mkdir(parents=True)
        for archive, records in files.items():
            (tmp_path / name / archive).write_bytes(b"".join(records))

    files = read_replicas(spark, {name: str(tmp_path / name) for name in replicas})
    forest = build_forest(hash_records(files), range_bytes=4 * record_size, fanout=40)
    corrupt_df = find_corrupt_records(forest, "primary", ["mirror", "twin"])
    assert rows(
        corrupt_df, "replica", "archive", "record_id", "finding", "offset", "is_sound"
    ) == [
        ("mirror", "gap.warc", "<001>", "missing", None, None),
        ("mirror", "gap.warc", "<002>", "shifted", record_size, True),
        ("mirror", "lost.warc", "<000>", "missing", None, None),
        ("mirror", "new.warc", "<000>", "unexpected", 0, True),
        ("mirror", "rot.warc", "<150>", "altered", 150 * record_size, False),
        ("mirror", "sub/z.warc.gz", "<001>", "altered", len(gzipped[0]), False),
    ]
    suspect_df = find_suspect_records(forest, ["primary", "mirror"]).filter(
        "archive IN ('rot.warc', 'same.warc')"
    )
    assert suspect_df.count() == 2 * 4
    roots = {
        (archive, replica): root for replica, archive, root in rows(forest.roots())
    }
    assert (
        roots["same.warc", "mirror"]
        == roots["rot.warc", "twin"]
        != roots["rot.warc", "mirror"]
    )


def test_handles_null_empty_and_duplicate_files(spark):
    duplicate = ("primary", "a", record(1) * 2)
    files = [
        duplicate,
        duplicate,
        ("mirror", "a", record(1)),
        (None, "a", b"x"),
        ("mirror", None, b"x"),
    ]
    files += [("primary", "b", b"junk"), ("mirror", "b", None), ("primary", "c", b"")]
    forest = build_forest(
        hash_records(with_clashing_columns(table(spark, files, FILES_SCHEMA)))
    )
    assert rows(
        find_corrupt_records(forest, "primary", ["mirror"]),
        "archive",
        "finding",
        "primary_offset",
    ) == [
        ("a", "missing", len(record(1))),
        ("b", "missing", 0),
    ]
