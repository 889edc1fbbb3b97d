"""Versioned tables with atomic full overwrites."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from muster.operators.small import create_local_df
from muster.sources.paths import Note


@dataclass(frozen=True)
class TableVersion:
    """One complete table version: the Parquet directory at ``path`` and the writer's lineage metadata, ``origin``."""

    number: int
    path: str
    schema: StructType
    origin: dict


class VersionedTable:
    """A table whose versions alternate between ``odd`` and ``even`` directories, with a pointer file to the current one.

    The pointer is updated only after a version is fully written, so a failed or interrupted write leaves the old data
    and schema readable, and concurrent queries on them can finish. Old versions do not accumulate: the inactive
    directory holds the previous version or the partial output of one failed write, and the next write overwrites it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._pointer = Note(spark, f"{path}/_STANDING")

    def standing(self) -> TableVersion | None:
        """Return the current version, or None if no version has been committed."""
        metadata = self._pointer.read()
        return metadata and self._version(
            metadata["number"],
            StructType.fromJson(metadata["schema"]),
            metadata["origin"],
        )

    def read(self) -> DataFrame:
        """Read the current version. Before the first write, a table with a declared schema reads as empty."""
        if version := self.standing():
            return self.spark.read.schema(version.schema).parquet(version.path)
        if self._declared is None:
            raise ValueError(f"nothing has been stored at {self.path}")
        return create_local_df(self.spark, [], self._declared)

    def replace(self, df: DataFrame, origin: dict | None = None) -> TableVersion:
        """Commit ``df`` as the new version. It may be derived from this table. ``origin`` can be any JSON object."""
        df = df if self._declared is None else df.select(self._declared.names)
        current = self.standing()
        version = self._version(
            current.number + 1 if current else 1, df.schema, origin or {}
        )
        df.write.parquet(version.path, "overwrite")
        self._pointer.write(
            {
                "number": version.number,
                "schema": version.schema.jsonValue(),
                "origin": version.origin,
            }
        )
        return version

    def _version(self, number: int, schema: StructType, origin: dict) -> TableVersion:
        return TableVersion(
            number, f"{self.path}/{'odd' if number % 2 else 'even'}", schema, origin
        )
