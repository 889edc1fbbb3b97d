"""Split CSV files that are too large for memory into pages that can be parsed independently."""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from muster.functions.csv_text import TERMINATED_ROW
from muster.sources.paths import arrow_uri

_HEADER_PATTERN = re.compile(rf"(?:\r?\n)*+{TERMINATED_ROW}".encode())
_COMPLETE_ROWS_PATTERN = re.compile(f"(?:{TERMINATED_ROW})*+".encode())


def split_csv_files(files_df: DataFrame, page_bytes: int) -> DataFrame:
    """Return one row per page of the file at each ``uri``, adding ``page_no`` and the page text as ``value``.

    Quoted line breaks can only be detected by reading from the start, so a single task streams each file.
    That task only finds record boundaries. The pages are then repartitioned so they can be parsed in parallel.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            file_system, path = FileSystem.from_uri(file_row["uri"][0].as_py())
            with file_system.open_input_stream(path) as stream:
                for page_no, page in enumerate(pages(stream, page_bytes)):
                    page_row = file_row.append_column(
                        "page_no", pa.array([page_no], pa.int64())
                    )
                    yield page_row.append_column("value", pa.array([page], pa.binary()))

    schema = StructType(
        [*files_df.schema, *StructType.fromDDL("page_no bigint, value binary")]
    )
    pages_df = (
        files_df.withColumn("uri", arrow_uri("uri"))
        .mapInArrow(split_files, schema)
        .repartition("uri", "page_no")
    )
    return pages_df.withColumn("value", pages_df["value"].cast("string"))


def pages(stream: BinaryIO, page_bytes: int) -> Iterator[bytes]:
    """Yield pages of about ``page_bytes`` in order, split on record boundaries and each starting with the header."""
    header, buffer = b"", b""
    while block := stream.read(max(page_bytes, len(buffer))):
        buffer += block
        if header or (header_match := _HEADER_PATTERN.match(buffer)):
            end = _COMPLETE_ROWS_PATTERN.match(buffer).end()
            if end:
                yield header + buffer[:end]
            header = header or header_match[0]
            buffer = buffer[end:]
    if buffer:
        yield header + buffer
