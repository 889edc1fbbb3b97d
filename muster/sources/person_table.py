"""Snapshots bucketed by person, enabling data skipping for point lookups and shuffle-free joins for bulk lookups.

The landed tables are partitioned by state, the unit that a pull overwrites. This copy is clustered by ``person_key``:

- Each date partition is bucketed by the key. A key maps to one bucket, and a join shuffles only the other side.
- Each file is sorted by the key, in small row groups with Bloom filters. A lookup reads at most one group per bucket.

The key combines the normalized email, the state and a *salt* (``lane``), which is 0 for nearly everyone. Hot keys, such
as shared placeholder addresses, are spread over several salts to avoid bucket skew, as are rows with a null email.
"""

import hashlib
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    url_encode,
    when,
    xxhash64,
)

from muster.functions.identity import PERSON_KEY, norm_email
from muster.functions.sql import quote_identifier, quote_literal
from muster.operators.joins import lookup_join, union_by_name
from muster.operators.small import broadcast_if_small, filter_by_keys
from muster.sources.names import (
    create_database,
    get_qualified_name,
    register_query_view,
)
from muster.sources.paths import Note, qualify_path
from muster.sources.storage import Warehouse, preserve_write_parallelism

ROW_GROUP_BYTES = 8 << 20
LANE_ROWS = 10_000

# Hot keys are detected by sampling about this many rows per LANE_ROWS, the daily target size of one salt.
_SAMPLES_PER_SALT = 50
_NULL_KEY_SALT_BUCKETS = 1 << 16


class PersonTable:
    """One source's rows, bucketed by person. The schema and bucket count are fixed by the first write."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.path = warehouse.path(f"by_person/{name}/rows")
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._name = f"{name}_by_person"
        self._layout = Note(warehouse.spark, f"{self.path}/_LAYOUT")
        self._days = warehouse.versioned(
            f"by_person/{name}/days", "state string, as_of_date date"
        )
        self._crowds = warehouse.versioned(
            f"by_person/{name}/crowds", "state string, email string, lanes bigint"
        )

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return self._days.standing() is not None

    def store(
        self,
        df: DataFrame,
        email: str,
        since: date | None = None,
        buckets: int | None = None,
    ) -> None:
        """Overwrite all dates, or those on or after ``since``, with ``df``. A rerun repairs an interrupted write.

        ``df`` must have ``as_of_date``, ``state`` and the column named by ``email``. The first call fixes the number of
        ``buckets``, by default one per core. Each bucket should hold several row groups per day.
        """
        is_replaced = lit(True) if since is None else col("as_of_date") >= since
        self._settle_layout(df, buckets or self._spark.sparkContext.defaultParallelism)
        df = df.where(is_replaced).select(
            struct("*").alias("row"), "state", norm_email(email).alias("email")
        )
        # Salt counts only increase and are saved before the rows that use them, so lookups always cover every salt.
        salt_counts = (
            union_by_name(self._crowds.read(), _crowds(df))
            .groupBy(PERSON_KEY)
            .agg(F.max("lanes").alias("lanes"))
        )
        self._crowds.replace(salt_counts)

        salt_counts = when(isnull("email"), _NULL_KEY_SALT_BUCKETS).otherwise(
            col("lanes")
        )
        salted_key = _build_person_key(
            coalesce(pmod(xxhash64("row"), salt_counts), lit(0))
        )
        keyed_df = lookup_join(
            df, broadcast_if_small(self._crowds.read()), PERSON_KEY
        ).select("row.*", salted_key)
        table = self._registered()
        bucket_id = pmod(F.hash("person_key"), lit(self._layout.read()["buckets"]))
        rebalanced_df = keyed_df.withColumn("_bucket", bucket_id).hint(
            "rebalance", "as_of_date", "_bucket"
        )
        with preserve_write_parallelism(self._spark):
            rebalanced_df.select(self._spark.table(table).columns).write.insertInto(
                table, overwrite=True
            )
        self._days.replace(
            union_by_name(
                self.days().where(~is_replaced),
                df.select("state", "row.as_of_date").distinct(),
            )
        )
        self.give_name()

    def days(self) -> DataFrame:
        """Return each ``state`` and ``as_of_date`` that has rows, using a separate index to avoid a table scan."""
        return self._days.read()

    def read(self) -> DataFrame:
        """Read all rows with their ``person_key``, skipping stale files for dates that no longer have any rows."""
        dates = [day for day, in self.days().select("as_of_date").distinct().collect()]
        return self._spark.table(self._registered()).where(
            col("as_of_date").isin(dates)
        )

    def rows_of(self, people: DataFrame, df: DataFrame | None = None) -> DataFrame:
        """Return the rows for ``people`` from the whole table, or from ``df``, a subset of :meth:`read`.

        ``people`` must be deduplicated. Each row gets a ``person`` struct with its state and normalized email.
        """
        salt_counts_df = lookup_join(
            people.select(PERSON_KEY),
            broadcast_if_small(self._crowds.read()),
            PERSON_KEY,
        )
        salted_df = salt_counts_df.withColumn(
            "lane", explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1))
        )
        keys_df = salted_df.select(
            _build_person_key(col("lane")), struct(*PERSON_KEY).alias("person")
        )
        return filter_by_keys(
            self.read() if df is None else df,
            keys_df,
            prune_on="person_key",
            is_bucketed=True,
        )

    def give_name(self) -> None:
        """Register the ``<name>_by_person`` view so that every session can query the table."""
        dates_query = f"SELECT as_of_date FROM parquet.{quote_identifier(qualify_path(self._spark, self._days.standing().path))}"
        view_query = (
            f"SELECT * FROM {self._registered()} WHERE as_of_date IN ({dates_query})"
        )
        register_query_view(
            self._warehouse,
            self._name,
            view_query,
            "Dated rows, bucketed and sorted by person_key",
        )

    def _settle_layout(self, df: DataFrame, buckets: int) -> None:
        columns_ddl = ", ".join(
            f"{quote_identifier(name)} {column_type}" for name, column_type in df.dtypes
        )
        if (layout := self._layout.read()) is None:
            self._layout.write(
                {
                    "columns": columns_ddl,
                    "buckets": buckets,
                    "row_group_bytes": ROW_GROUP_BYTES,
                }
            )
        elif layout["columns"] != columns_ddl:
            raise ValueError(
                f"{self.path} was stored with other columns: {layout['columns']}"
            )

    def _registered(self) -> str:
        """Register the catalog table that holds the bucket spec and return its name.

        The name includes a hash of the table definition, so no table ever has to be dropped.
        """
        layout = self._layout.read()
        definition = f"""({layout["columns"]}, person_key string) USING parquet
            OPTIONS (
                'partitionOverwriteMode' 'dynamic',
                'parquet.block.size' '{layout["row_group_bytes"]}',
                'parquet.bloom.filter.enabled#person_key' 'true',
                'parquet.bloom.filter.adaptive.enabled' 'true',
                'parquet.bloom.filter.candidates.number#person_key' '10'
            )
            PARTITIONED BY (as_of_date)
            CLUSTERED BY (person_key) SORTED BY (person_key) INTO {layout["buckets"]} BUCKETS
            LOCATION {quote_literal(qualify_path(self._spark, self.path))}"""
        table = get_qualified_name(
            self._warehouse,
            f"{self._name}_{hashlib.sha256(definition.encode()).hexdigest()[:12]}",
        )
        create_database(self._warehouse)
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")
        self._spark.catalog.recoverPartitions(table)
        return table


def _build_person_key(salt: Column) -> Column:
    # The URL-encoded state contains no spaces, so keys for different people cannot collide.
    parts = [coalesce("email", lit("")), url_encode("state"), salt.cast("string")]
    return concat_ws(" ", *parts).alias("person_key")


def _crowds(df: DataFrame) -> DataFrame:
    """Estimate daily salt counts (``lanes``) for hot keys. A sample is enough, as this only affects data layout."""
    fraction = min(1.0, _SAMPLES_PER_SALT / LANE_ROWS)
    sample_df = (
        df.select(*PERSON_KEY, "row.as_of_date")
        .sample(fraction, seed=0)
        .dropna(subset="email")
    )
    daily_df = sample_df.groupBy(*PERSON_KEY, "as_of_date").agg(
        ceil(count("*") / (fraction * LANE_ROWS)).alias("lanes")
    )
    return daily_df.where("lanes > 1").drop("as_of_date")
