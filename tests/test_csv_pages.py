"""Tests for splitting large CSV files into pages at record boundaries."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from muster.plans.portal.pulls import parse_csv_records
from muster.sources.csv_pages import pages
from muster.sources.raw_files import read_pulls
from tests.builders import rows

NOTES = ["plain", 'two\r\n\r\nlines, "quoted"', "é" * 90, '"', "\n"]
RECORDS = [(f"{n:03}", NOTES[n % len(NOTES)]) for n in range(60)]


def serialize_csv(records) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "note"), *records])
    return buffer.getvalue().encode()


def parse_csv_page(page: bytes) -> list[tuple]:
    return [
        tuple(record) for record in csv.reader(io.StringIO(page.decode(), newline=""))
    ]


@pytest.fixture
def folder(tmp_path) -> str:
    pull_dir = tmp_path / "saved pulls/feed=users/state=PA/pulled_at=20261020T100000Z"
    pull_dir.mkdir(parents=True)
    (pull_dir / "1.csv").write_bytes(serialize_csv(RECORDS[1:]))
    (pull_dir / "2.csv").write_bytes(serialize_csv(RECORDS[:1]))
    return str(tmp_path / "saved pulls")


@given(
    st.lists(st.tuples(st.text('aé",\r\n'), st.text('aé",\r\n'))), st.integers(1, 40)
)
def test_pages_repeat_header_and_contain_each_record_once(records, page_bytes):
    parsed_pages = [
        parse_csv_page(page)
        for page in pages(io.BytesIO(serialize_csv(records)), page_bytes)
    ]
    assert {page[0] for page in parsed_pages} == {("id", "note")}
    assert [record for page in parsed_pages for record in page[1:]] == records


@pytest.mark.parametrize(
    "content, expected",
    [
        (b"id,note", [b"id,note"]),
        (b"\nid\n1\n2", [b"\nid\n", b"\nid\n1\n", b"\nid\n2"]),
        (b'id\n5" x\n66\n', [b"id\n", b'id\n5" x\n', b"id\n66\n"]),
        (b'id\n"open\n6\n', [b"id\n", b'id\n"open\n6\n']),
    ],
    ids=[
        "only a header",
        "no last line break",
        "a quote inside a field",
        "a quote never closed",
    ],
)
def test_irregular_csv_is_split_at_record_boundaries(content, expected):
    assert list(pages(io.BytesIO(content), 2)) == expected


def test_batch_read_splits_large_files_and_preserves_records(spark, folder):
    pages_df = read_pulls(spark.read, folder, page_bytes=300)
    page_sizes = dict(
        rows(pages_df.selectExpr("page_id", "octet_length(body) AS size"))
    )
    assert len(page_sizes) == pages_df.count() > 5 and max(page_sizes.values()) < 600
    assert rows(parse_csv_records(pages_df, ["id", "note"]), "id", "note") == RECORDS


def test_streaming_read_splits_large_files(spark, folder, tmp_path):
    records_df = parse_csv_records(
        read_pulls(spark.readStream, folder, page_bytes=300), ["id", "note"]
    )
    writer = records_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "records")).awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "records")), "id", "note") == RECORDS
