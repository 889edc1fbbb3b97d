"""Path utilities, marker files and small JSON state files for any file system that Spark is configured to use.

There is deliberately no delete operation. Stored data is only removed when Spark overwrites it.
"""

import json
from contextlib import closing, suppress

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_subdirs(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the relative paths under ``base_dir`` that match a glob pattern, without opening any files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{base_dir}/{pattern}")
    paths = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as it appears in Spark's file listings: absolute, with a scheme and no trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_uri(uri: Column | str) -> Column:
    """Rewrite the ``s3a`` or ``s3n`` scheme of a Spark file URI to ``s3`` so tasks can open it with ``pyarrow.fs``."""
    return regexp_replace(uri, "^s3[an]:", "s3:")


class MarkerFile:
    """A persistent boolean flag, which is set when its file exists and is non-empty."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _resolve_hadoop_path(spark, path)

    def is_set(self) -> bool:
        return (
            self._file_system.exists(self._location)
            and self._file_system.getFileStatus(self._location).getLen() > 0
        )

    def set(self) -> None:
        _write_file(self._file_system, self._location, b"set\n")

    def clear(self) -> None:
        _write_file(self._file_system, self._location, b"")


class Note:
    """A small persistent JSON value. An interrupted write leaves the previous value intact.

    Writes alternate between two files with an increasing version number, and reads use the valid file with the
    highest version. No rename is needed, so this is also safe on object stores.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        self._turns = [hadoop_path.suffix(f".{slot}") for slot in (0, 1)]

    def read(self):
        """Return the latest value, or None if nothing has been written."""
        return self._newest()["value"]

    def write(self, value) -> None:
        next_version = self._newest()["number"] + 1
        content = json.dumps({"number": next_version, "value": value}).encode()
        _write_file(self._file_system, self._turns[next_version % 2], content)

    def _newest(self) -> dict:
        versions = [{"number": 0, "value": None}]
        for hadoop_path in filter(self._file_system.exists, self._turns):
            with closing(self._file_system.open(hadoop_path)) as stream, suppress(
                json.JSONDecodeError
            ):
                versions.append(json.loads(stream.readAllBytes()))
        return max(versions, key=lambda version: version["number"])


def _write_file(file_system, hadoop_path, content: bytes) -> None:
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
