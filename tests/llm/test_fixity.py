"""Test fixity audits on small WARC archives. The records are synthetic and all corruption is deliberate."""

import gzip
import hashlib
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from muster.llm.fixity import audit, audit_folders, build_fixity_tree
from muster.llm.warc import records
from tests.builders import rows
from tests.llm.corpus import add_passthrough_columns

RANGE_SIZES = (1 << 10, 1 << 13)


def record(
    record_number: int, size: int = 200, compressed: bool = True, payload: bytes = b""
) -> bytes:
    """Build a WARC record whose body is ``payload`` followed by random bytes.

    A non-empty ``payload`` disables deflate compression, so it appears verbatim in the file.
    """
    body = payload + random.Random(record_number).randbytes(size)
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:test:{record_number}>\r\nContent-Length: {len(body)}\r\n\r\n"
    raw_record = header.encode() + body + b"\r\n\r\n"
    return (
        gzip.compress(raw_record, 0 if payload else 9, mtime=0)
        if compressed
        else raw_record
    )


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def offsets(parts: list[bytes]) -> list[int]:
    return [0, *accumulate(map(len, parts))]


def build_tree_from_files(spark, root_dir: Path, files: dict[str, list[bytes]]):
    for name, parts in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(b"".join(parts))
    return build_fixity_tree(spark, str(root_dir), RANGE_SIZES)


COMPRESSED_RECORDS = [record(record_number) for record_number in range(100)]
UNCOMPRESSED_RECORDS = [
    record(record_number, size, compressed=False)
    for record_number, size in enumerate([0, 50, 600_000, 50, 70])
]
PAYLOADS = [
    gzip.compress(b"<html>" * 99, mtime=0),
    b"".join(COMPRESSED_RECORDS),
    b"WARC/1.0\r\n",
    b"",
    UNCOMPRESSED_RECORDS[1] * 200,
    b"",
]
NESTED_WARC_FILES = {
    f"nested.warc{'.gz' * compressed}": [
        record(n, 9, compressed, payload) for n, payload in enumerate(PAYLOADS * 2)
    ]
    for compressed in (False, True)
}
ARCHIVE_FILES = {
    "a.warc.gz": COMPRESSED_RECORDS,
    "crawl 1/100%.warc": UNCOMPRESSED_RECORDS,
    "cut.warc.gz": COMPRESSED_RECORDS[:3],
    "gap.warc.gz": COMPRESSED_RECORDS[:3],
    "intact.warc.gz": COMPRESSED_RECORDS[:2] * 2,
    "lost.warc.gz": COMPRESSED_RECORDS[:1],
}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    return build_tree_from_files(
        spark, tmp_path_factory.mktemp("original"), ARCHIVE_FILES
    )


@pytest.mark.parametrize(
    "parts, compressed",
    [
        (COMPRESSED_RECORDS, True),
        ([b"junk", *UNCOMPRESSED_RECORDS], False),
        *zip(NESTED_WARC_FILES.values(), (False, True)),
    ],
    ids=["gzip", "plain", *NESTED_WARC_FILES],
)
@pytest.mark.parametrize("width", [97, 1 << 13, 1 << 24])
def test_each_record_is_hashed_once_for_any_split_size(parts, compressed, width):
    file = pa.BufferReader(b"".join(parts))
    actual = [
        leaf
        for offset in range(0, file.size(), width)
        for leaf in records(file, offset, offset + width, compressed)
    ]
    expected = [
        (start, len(part), hashlib.sha256(part).digest())
        for start, part in zip(offsets(parts), parts)
    ]
    assert [leaf[:3] for leaf in actual] == expected
    assert (
        actual[-1].record_id.startswith("<urn:test:") and actual[-1].target_uri is None
    )


def test_audit_locates_every_corruption_type(spark, original, tmp_path):
    corrupted_files = {
        "a.warc.gz": [
            *COMPRESSED_RECORDS[:7],
            flip_bit(COMPRESSED_RECORDS[7], 150),
            *COMPRESSED_RECORDS[8:60],
            flip_bit(COMPRESSED_RECORDS[60], 0),
            *COMPRESSED_RECORDS[61:],
        ],
        "crawl 1/100%.warc": [
            *UNCOMPRESSED_RECORDS[:2],
            flip_bit(UNCOMPRESSED_RECORDS[2], 500_000),
            *UNCOMPRESSED_RECORDS[3:],
            UNCOMPRESSED_RECORDS[0],
        ],
        "cut.warc.gz": [COMPRESSED_RECORDS[0], COMPRESSED_RECORDS[1][:40]],
        "gap.warc.gz": [COMPRESSED_RECORDS[0], COMPRESSED_RECORDS[2]],
        "intact.warc.gz": ARCHIVE_FILES["intact.warc.gz"],
        "lost.warc.gz": [],
        "notes.txt": [b"no archive"],
    }
    findings_df = audit(
        add_passthrough_columns(original, "finding", "expected"),
        build_tree_from_files(spark, tmp_path, corrupted_files),
    )
    record_offsets = offsets(COMPRESSED_RECORDS)
    assert rows(findings_df, "file", "offset", "finding", "record_id", "moved_to") == [
        ("a.warc.gz", record_offsets[7], "altered", "<urn:test:7>", None),
        ("a.warc.gz", record_offsets[60], "altered", "<urn:test:60>", None),
        (
            "crawl 1/100%.warc",
            offsets(UNCOMPRESSED_RECORDS)[2],
            "altered",
            "<urn:test:2>",
            None,
        ),
        (
            "crawl 1/100%.warc",
            offsets(UNCOMPRESSED_RECORDS)[5],
            "unexpected",
            "<urn:test:0>",
            None,
        ),
        ("cut.warc.gz", record_offsets[1], "altered", "<urn:test:1>", None),
        ("cut.warc.gz", record_offsets[2], "missing", "<urn:test:2>", None),
        ("gap.warc.gz", record_offsets[1], "altered", "<urn:test:1>", None),
        ("gap.warc.gz", record_offsets[2], "moved", "<urn:test:2>", record_offsets[1]),
        ("lost.warc.gz", 0, "missing", "<urn:test:0>", None),
    ]


def test_split_starting_inside_nested_archive_yields_only_outer_records(
    spark, tmp_path
):
    leaves_df = build_tree_from_files(spark, tmp_path, NESTED_WARC_FILES).where(
        "level = 0"
    )
    expected = [
        (name, offset, len(part))
        for name, parts in NESTED_WARC_FILES.items()
        for offset, part in zip(offsets(parts), parts)
    ]
    assert rows(leaves_df, "file", "start", "length") == expected


def test_audit_matches_record_by_record_comparison(spark, tmp_path):
    rng, expected = random.Random(3), []
    for name in ("a.warc", "b.warc.gz", "c.warc.gz"):
        parts = [
            record(n, 90, name.endswith("gz"), rng.choice(PAYLOADS[:4:2] + [b""]))
            for n in range(300)
        ]
        replica_parts = [
            flip_bit(part, rng.randrange(len(part))) if n % 3 == 1 else part
            for n, part in enumerate(parts)
        ]
        for subdir, content in [("original", parts), ("replica", replica_parts)]:
            (tmp_path / subdir).mkdir(exist_ok=True)
            (tmp_path / subdir / name).write_bytes(b"".join(content))
        for record_number, (start, part, replica_part) in enumerate(
            zip(offsets(parts), parts, replica_parts)
        ):
            if part != replica_part:
                expected.append(
                    (
                        name,
                        start,
                        "altered",
                        f"<urn:test:{record_number}>",
                        hashlib.sha256(replica_part).hexdigest(),
                    )
                )
    findings_df = audit_folders(
        spark, str(tmp_path / "original"), str(tmp_path / "replica")
    )
    assert (
        rows(findings_df, "file", "offset", "finding", "record_id", "found_sha256")
        == expected
    )


def test_audit_skips_subtrees_with_matching_digests(spark, original, tmp_path):
    replica_df = build_tree_from_files(spark, tmp_path, ARCHIVE_FILES)
    assert rows(replica_df) == rows(original)
    null_leaf_digests_df = replica_df.withColumn(
        "digest", when(col("level") > 0, col("digest"))
    )
    assert rows(audit(original, null_leaf_digests_df)) == []


def test_reports_all_records_missing_for_empty_replica(spark, original, tmp_path):
    empty_tree_df = build_tree_from_files(spark, tmp_path, {})
    assert rows(audit(original, empty_tree_df), "finding") == ["missing"] * sum(
        map(len, ARCHIVE_FILES.values())
    )
    assert rows(audit(empty_tree_df, empty_tree_df)) == []


@pytest.mark.parametrize("compressed", [False, True])
def test_parses_header_of_any_length_up_to_blank_line(compressed):
    for size in [*range(3_990, 4_060), 300_000]:
        uri = "https://example.com/" + random.Random(size).randbytes(size).hex()[:size]
        header = f"WARC/1.1\r\nWARC-Target-URI: {uri}\r\nWARC-Record-ID: <urn:test:long>\r\n\r\n"
        raw_record = f"{header}body\r\nWARC-Target-URI: quoted\r\n\r\n".encode()
        content = (
            gzip.compress(raw_record, mtime=0) if compressed else raw_record
        ) + record(1, compressed=compressed)
        for stop in (10, len(content)):
            first_record = next(records(pa.BufferReader(content), 0, stop, compressed))
            assert (first_record.record_id, first_record.target_uri) == (
                "<urn:test:long>",
                uri,
            )
