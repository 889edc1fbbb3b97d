"""Archive the pages of multi-page captures so that a late-arriving page can complete its capture."""

import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from muster.operators.joins import lookup_join
from muster.operators.small import broadcast_if_small, create_local_df
from muster.sources.paths import Note
from muster.sources.storage import Warehouse

STATE_DAY_KEYS = ["as_of_date", "state"]
STATE_DAY_SCHEMA = "as_of_date date, state string"

StateDays = Collection[tuple[date, str]]


class PageArchive:
    """A deduplicated archive of every page delivered for one table, partitioned by ``as_of_date``.

    Captures have no last-page marker. A late page may add rows, replace an earlier fetch of its path, or invalidate
    its pull so that an older one becomes current again. A state-day is therefore always recomputed from all its pages.

    The ``identity`` columns uniquely identify a page within a state-day. The manifest is a projection of the key
    columns, so it stays consistent with the pages no matter where a run is interrupted.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, identity: Sequence[str]
    ):
        partition_cols = ["as_of_date", "delivery"]
        self.table = warehouse.table(
            f"pages/{name}",
            f"{schema}, delivery string",
            partition_cols,
            rebalance=False,
        )
        self.key = [*STATE_DAY_KEYS, *identity]
        self._journal = Note(warehouse.spark, f"{self.table.path}/_UNFINISHED")

    def keep(self, incoming_df: DataFrame, state_days: StateDays) -> None:
        """Archive the :meth:`unseen` pages, which must already be deduplicated.

        They are written to new partitions, since an append would also commit partial output left by a killed append.
        """
        self.table.replace_partitions(
            self.unseen(incoming_df, state_days).withColumn(
                "delivery", lit(uuid.uuid4().hex)
            )
        )

    def pages(self, state_days: StateDays) -> DataFrame:
        """Return the archived pages for the given state-days, listing only the partitions for those dates."""
        return filter_by_state_days(
            self.table.read_days({day for day, _ in state_days}), state_days
        )

    def manifest(self, state_days: StateDays) -> DataFrame:
        """Return the keys of the archived pages for the given state-days."""
        return self.pages(state_days).select(self.key)

    def unseen(self, incoming_df: DataFrame, state_days: StateDays) -> DataFrame:
        """Return the incoming pages for the given state-days that are not yet archived."""
        filtered_df = filter_by_state_days(incoming_df, state_days)
        if not self.table.day_folders({day for day, _ in state_days}):
            return filtered_df
        return lookup_join(
            filtered_df,
            broadcast_if_small(self.manifest(state_days)),
            self.key,
            "left_anti",
        )

    def unfinished(self) -> set[tuple[date, str]]:
        """Return the state-days whose load started but did not finish. Their stored rows are unreliable."""
        return {
            (date.fromisoformat(day), state)
            for day, state in self._journal.read() or ()
        }

    def set_unfinished(self, state_days: StateDays) -> None:
        self._journal.write(
            [(day.isoformat(), state) for day, state in sorted(state_days)]
        )


def filter_by_state_days(df: DataFrame, state_days: StateDays) -> DataFrame:
    """Filter ``df`` to a driver-side collection of state-days, pushing the date and state filters down to the scan."""
    dates, states = (sorted({state_day[i] for state_day in state_days}) for i in (0, 1))
    df = df.where(col("as_of_date").isin(dates) & col("state").isin(states))
    if len(state_days) == len(dates) * len(states):
        return df
    return df.join(
        broadcast(create_local_df(df.sparkSession, state_days, STATE_DAY_SCHEMA)),
        STATE_DAY_KEYS,
        "left_semi",
    )
