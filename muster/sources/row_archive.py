"""Row storage for captures that arrive in multiple batches, for sources with too many scopes to list on the driver."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from muster.operators.joins import lookup_join
from muster.operators.small import collect_small, materialize_if_small, filter_by_keys
from muster.sources.storage import Warehouse


class RowArchive:
    """A deduplicated archive of all rows received for one table, partitioned by ``as_of_date``.

    A capture is one ``scope`` at time ``taken_at``, and the ``identity`` columns uniquely identify its rows. A batch
    must not contain duplicates. Only dates are collected to the driver, and only their partitions are listed.
    Captures and rows are matched with joins, which are skipped when a batch contains only new dates.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        scope: str,
        taken_at: str,
        identity: Sequence[str],
    ):
        schema = f"{schema}, as_of_date date, delivery string"
        self.table = warehouse.table(
            f"pages/{name}", schema, ["as_of_date", "delivery"], rebalance=False
        )
        self.capture = ["as_of_date", scope, taken_at]
        self._scope = scope
        self._key = [*self.capture, *identity]

    def keep(self, batch_df: DataFrame) -> DataFrame:
        """Archive the batch's new rows and return all rows of the captures in the batch."""
        captures = self._if_on_kept_dates(batch_df)
        new_df = (
            batch_df
            if captures is None
            else self._unseen(batch_df, self.rows_of(captures))
        )
        # Write each batch to its own partitions. An append would also commit partial output left by a killed append.
        self.table.replace_partitions(
            new_df.withColumn("delivery", lit(uuid.uuid4().hex))
        )
        return batch_df if captures is None else self.rows_of(captures)

    def completed(self, batch_df: DataFrame) -> DataFrame:
        """Return the same rows as :meth:`keep` without writing anything."""
        captures = self._if_on_kept_dates(batch_df)
        if captures is None:
            return batch_df
        archived_df = self.rows_of(captures)
        return archived_df.unionByName(self._unseen(batch_df, archived_df))

    def rows_of(self, captures: DataFrame) -> DataFrame:
        """Return the archived rows of the given captures, which must be distinct."""
        return filter_by_keys(
            self.table.read_days(_collect_dates(captures)).drop("delivery"),
            captures,
            prune_on=self._scope,
        )

    def missing(self, captures: DataFrame) -> DataFrame:
        """Return the captures that have no archived rows. The input must be distinct."""
        captures = materialize_if_small(captures)
        return captures.join(
            self.rows_of(captures).select(self.capture).distinct(),
            self.capture,
            "left_anti",
        )

    def _if_on_kept_dates(self, batch_df: DataFrame) -> DataFrame | None:
        """Return the batch's distinct captures, or None if the archive has no data for any of their dates."""
        if not self.table.exists():
            return None
        captures = materialize_if_small(batch_df.select(self.capture).distinct())
        return captures if self.table.day_folders(_collect_dates(captures)) else None

    def _unseen(self, batch_df: DataFrame, archived_df: DataFrame) -> DataFrame:
        return lookup_join(
            batch_df, archived_df.select(self._key), self._key, "left_anti"
        )


def _collect_dates(captures: DataFrame) -> list[date]:
    return [
        row["as_of_date"]
        for row in collect_small(
            captures.select("as_of_date").dropna().distinct(), "dates"
        )
    ]
