"""Read input tables from the raw, unmodified source files saved by the fetchers.

Partition directories supply the metadata that the files lack. Timestamps are in UTC, such as ``20261020T140000Z``::

    portal_pulls/feed=users/state=PA/pulled_at=<timestamp>/1.csv      (a failed page is 2.error, with the reason)
    training_pages/as_of_date=2026-10-20/state=PA/17_%2Ftrainings.html          (fetch number, URL-encoded path)
    base_records/base_id=<id>/synced_at=<timestamp>/table_name=<name>/1.jsonl   (id, createdTime, fields)
    board_captures/project_gid=<id>/captured_at=<timestamp>/resource_type=task/1.jsonl
    tracker_rows/workbook_id=<id>/synced_at=<timestamp>/tab=<name>/sheet.csv

Spark skips zero-byte files, so an empty response must be saved with its header or as ``{}``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    posexplode,
    regexp_extract,
    to_timestamp_ltz,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from muster.functions import csv_text
from muster.functions.times import utc_date
from muster.operators.joins import union_by_name
from muster.sources.csv_pages import split_csv_files

Reader = DataFrameReader | DataStreamReader

PAGE_BYTES = 8 << 20

_PAGE_FILE_PATTERN = r"^(\d+)_(.*)\.html$"


def read_pulls(reader: Reader, folder: str, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """Read the saved portal pages, one row per page.

    Files larger than ``page_bytes`` are split into pages on record boundaries instead of being loaded whole.
    Executors open these files with ``pyarrow.fs``, so they must be on a file system that Arrow can access.
    """
    partition_schema = "feed string, state string, pulled_at string"
    small_files_df = _read_whole_files(reader, folder, partition_schema).where(
        col("_metadata.file_size") <= page_bytes
    )
    split_files_df = split_csv_files(
        _read_file_metadata(reader, folder, partition_schema).where(
            col("length") > page_bytes
        ),
        page_bytes,
    )
    is_error = col("file_name").endswith(".error")
    return union_by_name(small_files_df, split_files_df).select(
        xxhash64("feed", "state", "pulled_at", "file_name", "page_no").alias("page_id"),
        "feed",
        "state",
        _parse_timestamp("pulled_at"),
        when(is_error, col("value")).alias("error"),
        when(~is_error, col("value")).alias("body"),
    )


def read_pages(reader: Reader, folder: str) -> DataFrame:
    """Read the saved admin pages, one row per page."""
    return _read_whole_files(reader, folder, "as_of_date date, state string").select(
        regexp_extract("file_name", _PAGE_FILE_PATTERN, 1)
        .cast("bigint")
        .alias("page_id"),
        "as_of_date",
        "state",
        url_decode(regexp_extract("file_name", _PAGE_FILE_PATTERN, 2)).alias("path"),
        col("value").alias("html"),
    )


def read_records(reader: Reader, folder: str) -> DataFrame:
    """Read the saved records, one row per JSON line. ``fields`` is declared as a string to preserve the raw JSON."""
    schema = "id string, createdTime timestamp, fields string, base_id string, synced_at string, table_name string"
    return (
        reader.options(mode="FAILFAST", timeZone="UTC")
        .json(folder, schema)
        .select(
            utc_date(_parse_timestamp("synced_at")).alias("as_of_date"),
            _parse_timestamp("synced_at"),
            "base_id",
            "table_name",
            col("id").alias("record_id"),
            col("createdTime").alias("created_time"),
            "fields",
        )
    )


def read_board_objects(reader: Reader, folder: str) -> DataFrame:
    """Read the saved tasks and projects, one row per JSON line."""
    schema = (
        "value string, project_gid string, captured_at string, resource_type string"
    )
    return (
        reader.schema(schema)
        .text(folder)
        .where("value <> ''")
        .select(
            utc_date(_parse_timestamp("captured_at")).alias("as_of_date"),
            _parse_timestamp("captured_at"),
            "project_gid",
            "resource_type",
            get_json_object("value", "$.gid").alias("gid"),
            col("value").alias("payload"),
        )
    )


def read_sheets(reader: Reader, folder: str) -> DataFrame:
    """Read the saved spreadsheet tabs, one row per CSV record."""
    return (
        _read_whole_files(
            reader, folder, "workbook_id bigint, synced_at string, tab string"
        )
        .select(
            "workbook_id",
            _parse_timestamp("synced_at"),
            "tab",
            posexplode(csv_text.rows("value")),
        )
        .selectExpr(
            "workbook_id", "synced_at", "tab", "pos + 1 AS row_no", "col AS cells"
        )
    )


RAW_READERS: dict[str, Callable[[Reader, str], DataFrame]] = {
    "portal_pulls": read_pulls,
    "training_pages": read_pages,
    "base_records": read_records,
    "board_captures": read_board_objects,
    "tracker_rows": read_sheets,
}


def _read_whole_files(reader: Reader, folder: str, partition_schema: str) -> DataFrame:
    files_df = reader.schema(f"value string, {partition_schema}").text(
        folder, wholetext=True
    )
    return files_df.withColumn("file_name", url_decode("_metadata.file_name"))


def _read_file_metadata(
    reader: Reader, folder: str, partition_schema: str
) -> DataFrame:
    schema = f"path string, modificationTime timestamp, length bigint, content binary, {partition_schema}"
    files_df = reader.load(folder, "binaryFile", schema)
    metadata_df = files_df.withColumns(
        {
            "file_name": url_decode("_metadata.file_name"),
            "uri": col("_metadata.file_path"),
        }
    )
    return metadata_df.drop("path", "modificationTime", "content")


def _parse_timestamp(col_name: str) -> Column:
    return to_timestamp_ltz(col_name, lit("yyyyMMdd'T'HHmmssX")).alias(col_name)
