"""Sorted CSV extracts for consumers outside the warehouse, with one directory per recipient."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    input_file_name,
    length,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from muster.functions.text import as_text
from muster.operators.numbering import number_sorted_partitions
from muster.operators.sharing import fence
from muster.operators.small import create_local_df
from muster.sources.paths import glob_exists
from muster.sources.storage import limit_listing_parallelism, preserve_write_parallelism

# Values round-trip exactly, including surrounding whitespace, quotes and line breaks.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class ExtractStore:
    """Per-recipient CSV extracts with a common schema, partitioned by the columns of ``key_schema``.

    Each extract is stored in the ``extract=<name>`` subdirectory of the recipient's directory. Only that is
    overwritten, so the recipient's other files are safe. Without a name, the whole directory is the extract.
    A large extract is written in parallel as multiple part files, each with a header, ordered by part number.
    ``headers`` maps each column name to its CSV header.
    """

    spark: SparkSession
    path: str
    key_schema: str
    name: str | None
    headers: Mapping[str, str]

    @property
    def key(self) -> list[str]:
        return StructType.fromDDL(self.key_schema).names

    def write(self, df: DataFrame, order_by: Sequence[str | Column]) -> set[tuple]:
        """Overwrite only the extracts that have rows in ``df`` and return their keys. Nulls become empty strings.

        The keys are collected to the driver, so use this for a bounded set of recipients listed in a registry.
        """
        observation = Observation()
        keys = collect_set(struct(*self.key)).alias("keys")
        self._save(
            self._in_order(
                df, order_by, lambda shuffled_df: shuffled_df.observe(observation, keys)
            ),
            header=True,
        )
        return {tuple(key) for key in observation.get["keys"]}

    def replace_all(self, df: DataFrame, order_by: Sequence[str | Column]) -> None:
        """Overwrite the entire path with the extracts in ``df``. Scales to any number of recipients.

        Unlike :meth:`write`, this uses a static overwrite, so the driver does not swap directories one at a time.
        """
        self._save(self._in_order(df, order_by), header=True, overwrite="static")

    def write_empty(self, keys: Sequence[tuple]) -> None:
        """Overwrite these extracts with only a header, so recipients can tell an empty result from a missed run."""
        if keys:
            header_cols = {column: lit(label) for column, label in self.headers.items()}
            self._save(
                self._named(
                    create_local_df(self.spark, keys, self.key_schema)
                ).withColumns(header_cols),
                header=False,
            )

    def read(self) -> DataFrame:
        """Read the values of all extracts as strings, using the column names rather than the CSV headers."""
        schema = ", ".join(
            [*(f"`{column}` string" for column in self.headers), self.key_schema]
        )
        extract_subdir = [f"extract={self.name}"] if self.name else []
        path_glob = "/".join(
            [self.path, *(f"{column}=*" for column in self.key), *extract_subdir]
        )
        if not glob_exists(self.spark, path_glob):
            return create_local_df(self.spark, [], schema)
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.options(
                header=True, basePath=self.path, **CSV_OPTIONS
            ).csv(path_glob, schema)
        return df.drop("extract").fillna("")

    def read_numbered(self) -> DataFrame:
        """Like :meth:`read`, but add ``row_no``, the position of each row within its extract."""
        # Multi-line CSV files are not splittable, so a single task reads each file in order.
        file_name = substring_index(input_file_name(), "/", -1)
        file_sort_key = struct(
            length(file_name).alias("digits"), file_name.alias("name")
        )
        return number_sorted_partitions(self.read(), file_sort_key, self.key).select(
            *self.key, "row_no", *self.headers
        )

    @property
    def _folders(self) -> list[str]:
        return [*self.key, "extract"] if self.name else self.key

    def _named(self, df: DataFrame) -> DataFrame:
        # The optimization fence stops the optimizer from dropping constant partition columns from a sort.
        return fence(df.withColumn("extract", lit(self.name)) if self.name else df)

    def _in_order(
        self,
        df: DataFrame,
        order_by: Sequence[str | Column],
        observe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        output_cols = (
            as_text(col(column)).alias(label) for column, label in self.headers.items()
        )
        # Sort by the partition columns first so the writer skips its own sort, which would lose the row order.
        shuffled_df = self._named(df).repartitionByRange(*self._folders, *order_by)
        observed_df = observe(shuffled_df) if observe else shuffled_df
        return observed_df.sortWithinPartitions(*self._folders, *order_by).select(
            *self._folders, *output_cols
        )

    def _save(self, df: DataFrame, header: bool, overwrite: str = "dynamic") -> None:
        writer = df.write.partitionBy(self._folders)
        with preserve_write_parallelism(self.spark):
            writer.options(
                header=header, partitionOverwriteMode=overwrite, **CSV_OPTIONS
            ).csv(self.path, "overwrite")
