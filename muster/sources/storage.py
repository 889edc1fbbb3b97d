"""Parquet output tables, with a small set of write operations that are safe to retry after an interruption."""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, lit, struct
from pyspark.sql.types import StructType

from muster.operators.joins import lookup_join
from muster.operators.small import collect_small, create_local_df, filter_by_keys
from muster.session import checkpoint, get_scratch_dir, tuned
from muster.sources.paths import MarkerFile, glob_exists, exists, list_subdirs
from muster.sources.versioned import VersionedTable

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    cores = spark.sparkContext.defaultParallelism
    return tuned(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def preserve_write_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily stop AQE from coalescing a small write into one task, since it may create many directories."""
    return tuned(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


class Table:
    """A directory of Parquet files with a declared schema. Reads return no rows until the first write.

    Rows are rebalanced before a partitioned write, which gives a small partition one file and spreads a skewed
    one over many tasks. Disable ``rebalance`` when writes touch too few partitions to benefit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.rebalance = rebalance and bool(partition_by)

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_local_df(self.spark, [], self.schema)
        # Partition paths do not distinguish empty strings from nulls, and partition columns are never null.
        return (
            self._load(self.path)
            .select(self.schema.names)
            .fillna("", self.partition_by)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given dates without listing any others. The first partition column must be ``as_of_date``."""
        return self._read_folders(self.day_folders(days))

    def day_folders(self, days: Collection[date]) -> list[str]:
        """Return the existing partition directories for the given dates."""
        return [
            folder
            for day in sorted(days)
            if exists(self.spark, folder := f"{self.path}/as_of_date={day}")
        ]

    def append(self, df: DataFrame) -> None:
        self._save(self._laid_out(df), self.path, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Truncate the table and write ``df``. Use a versioned table if the old rows must survive a failed write."""
        self._save(
            self._laid_out(df), self.path, "overwrite", partitionOverwriteMode="static"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, swapping them in once all rows are written."""
        self._save(
            self._laid_out(df), self.path, "overwrite", partitionOverwriteMode="dynamic"
        )

    def empty_partitions(self, condition: Column) -> None:
        """Truncate every partition with a row matching ``condition``. The table must have one partition column.

        A dynamic overwrite cannot do this, because it only replaces partitions for which it has rows.
        """
        if not self.exists():
            return
        (column,) = self.partition_by
        existing_df = self._load(self.path)
        empty_df = create_local_df(self.spark, [], self.schema).drop(column)
        view = f"emptying_{uuid.uuid4().hex}"
        existing_df.createTempView(view)
        try:
            for partition in collect_small(
                existing_df.where(condition).select(column).distinct(),
                "partitions to empty",
            ):
                statement = f"INSERT OVERWRITE {view} PARTITION ({column} = :value) TABLE {{no_rows}}"
                with limit_listing_parallelism(self.spark):
                    self.spark.sql(
                        statement, args={"value": partition[column]}, no_rows=empty_df
                    )
        finally:
            self.spark.catalog.dropTempView(view)

    def read_settled(self) -> DataFrame:
        """Read the table for an update, first completing any interrupted :meth:`rewrite`."""
        self.settle()
        return self.read()

    def settle(self) -> None:
        """Complete an interrupted :meth:`rewrite`, if there is one."""
        if self._marker("REWRITING").is_set():
            self._apply_staged()

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from :meth:`read_settled`.

        Swapping a partition is not atomic, and its retained rows could not be recomputed after a failure. The new
        rows are therefore fully staged first, and a marker file tells the next run to complete an interrupted swap.
        """
        if not self.exists():
            self.replace_partitions(df)
            return
        self._stage_and_apply(self._laid_out(df))

    def replace_groups(self, df: DataFrame, group_keys: DataFrame) -> None:
        """Replace the stored rows of the given groups with ``df``, when there are too many groups for a partition each.

        ``group_keys`` holds the distinct keys, including partition columns. Every key must have rows in ``df``.
        """
        retained_df = lookup_join(
            self._partitions_of(group_keys), group_keys, group_keys.columns, "left_anti"
        )
        if retained_df.isEmpty():
            self.replace_partitions(df)
        else:
            self.rewrite(retained_df.unionByName(df))

    def upsert(
        self, updates_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``updates_df``, which has one row per key, into the affected partitions.

        ``merge`` reduces the union of existing and new rows to one row per key. The upsert is idempotent if
        ``merge`` is insensitive to duplicates, as min, max and set union are.
        """
        if not self.exists():
            self.replace_partitions(updates_df)
            return
        updates_df = checkpoint(updates_df)
        self.rewrite(merge(self._partitions_of(updates_df).unionByName(updates_df)))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from external data. This is a no-op after the first successful call."""
        if not self.is_seeded():
            self.replace_partitions(df)
            self._marker("SEEDED").set()

    def is_seeded(self) -> bool:
        return self._marker("SEEDED").is_set()

    @property
    def _staging(self) -> str:
        return f"{self.path}.staged"

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        return filter_by_keys(
            self.read_settled(),
            df.select(self.partition_by).distinct(),
            prune_on=self.partition_by[0],
        )

    def _stage_and_apply(self, df: DataFrame) -> None:
        self._save(df, self._staging, "overwrite", partitionOverwriteMode="static")
        self._marker("REWRITING").set()
        self._apply_staged()

    def _apply_staged(self) -> None:
        staged_df = self._load(self._staging).select(self.schema.names)
        self._save(staged_df, self.path, "overwrite", partitionOverwriteMode="dynamic")
        self._marker("REWRITING").clear()

    def _marker(self, name: str) -> MarkerFile:
        return MarkerFile(self.spark, f"{self.path}/_{name}")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = df.select(self.schema.names)
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        with limit_listing_parallelism(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        return df.select(self.schema.names).fillna("", self.partition_by)

    def _load(self, path: str) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.schema).parquet(path)

    def _save(self, df: DataFrame, path: str, mode: str, **options: str) -> None:
        with preserve_write_parallelism(self.spark):
            df.write.options(**options).parquet(path, mode, self.partition_by)


class SnapshotTable(Table):
    """A table of daily snapshots, partitioned by ``as_of_date`` and a scope column. Each is replaced as a unit."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, scope: str
    ):
        super().__init__(spark, path, schema, ["as_of_date", scope])
        self.scope = scope

    def read(self) -> DataFrame:
        # Passing the leaf partition directories lets Spark list their files in one job rather than one per date.
        pattern = f"{self.path}/as_of_date=*/{self.scope}=*"
        return self._read_folders([pattern] if glob_exists(self.spark, pattern) else [])

    def snapshots(self, days: Collection[date] | None = None) -> set[tuple[date, str]]:
        """Return the non-empty (date, scope) pairs, parsed from partition paths and optionally limited to ``days``."""
        return set(self._snapshot_folders(days))

    def read_snapshots(self, snapshots: Collection[tuple[date, str]]) -> DataFrame:
        """Read the given (date, scope) snapshots, listing only their files. Intended for jobs that write the table."""
        self.settle()
        folders = self._snapshot_folders({day for day, _ in snapshots})
        escaped_folders = (
            re.sub(r"[\[\]{}]", r"\\\g<0>", folders[key])
            for key in folders.keys() & snapshots
        )
        return self._read_folders(
            [f"{self.path}/{folder}" for folder in escaped_folders]
        )

    def replace_snapshots(
        self,
        df: DataFrame,
        snapshots: Collection[tuple[date, str]],
        carries_rows: bool = False,
    ) -> None:
        """Overwrite the given (date, scope) snapshots with ``df``, truncating those for which it has no rows.

        No other snapshot is read or written, so an interruption only affects data that the rerun replaces anyway. Set
        ``carries_rows`` if ``df`` retains rows from these snapshots, to stage the write as :meth:`rewrite` does.
        """
        if not snapshots:
            return
        self.settle()
        observation = Observation()
        df = self._laid_out(df).observe(
            observation, collect_set(struct(*self.partition_by)).alias("filled")
        )
        if carries_rows:
            self._stage_and_apply(df)
        else:
            self._save(df, self.path, "overwrite", partitionOverwriteMode="dynamic")
        empty_snapshots = set(snapshots) - {
            tuple(snapshot) for snapshot in observation.get["filled"]
        }
        for day in sorted({day for day, _ in empty_snapshots}):
            scopes = [
                scope for snapshot_day, scope in empty_snapshots if snapshot_day == day
            ]
            self._day(day).empty_partitions(coalesce(self.scope, lit("")).isin(scopes))

    def _snapshot_folders(
        self, days: Collection[date] | None
    ) -> dict[tuple[date, str], str]:
        folders = {}
        for day_pattern in ["*"] if days is None else days:
            for folder in list_subdirs(
                self.spark, self.path, f"as_of_date={day_pattern}/{self.scope}=*"
            ):
                day, scope = (
                    unquote(name.partition("=")[2]) for name in folder.split("/")
                )
                folders[
                    date.fromisoformat(day),
                    "" if scope == _NULL_PARTITION_VALUE else scope,
                ] = folder
        return folders

    def _day(self, day: date) -> Table:
        """Return one date partition as a standalone table, so it can be read without listing other dates."""
        schema = StructType(
            [field for field in self.schema if field.name != "as_of_date"]
        )
        return Table(
            self.spark,
            f"{self.path}/as_of_date={day.isoformat()}",
            schema,
            [self.scope],
        )


@dataclass(frozen=True)
class Warehouse:
    """The root directory for job tables and extracts, and the ``database`` in which some of them are registered.

    All writes go to subdirectories with validated names, so none can overwrite the root itself or
    anything outside it.
    """

    spark: SparkSession
    root: str
    database: str = "default"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the cluster's shared directory, with its own database."""
        return cls(
            spark, get_scratch_dir(spark, "warehouse"), f"scratch_{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        if not re.fullmatch(r"[a-z][a-z0-9_]*(/[a-z][a-z0-9_]*)*", name):
            raise ValueError(
                f"{name!r} is not a table name: use lower-case letters, digits and underscores"
            )
        return f"{str(self.root).rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by, rebalance)

    def versioned(
        self, name: str, schema: str | StructType | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema)

    def snapshots(
        self, name: str, schema: str | StructType, scope: str
    ) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), schema, scope)
