"""A merge-on-read table with one row per key, stored as a change log so that write cost scales with the changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from muster.sources.storage import Table, Warehouse

SLOTS = 8


class MergeLog:
    """A change log that writes each batch to its own slot and merges the slots on read.

    When all :data:`SLOTS` slots of a level are full, they are compacted into one slot of the next level and then
    reused. Each row is therefore rewritten only once per level, and reads scan few slots even after many batches.

    ``merge_fn`` reduces rows to one per key and must be unaffected by duplicates, like min, max and set union.
    This makes it safe for a slot to remain after compaction, or for a batch to be replayed after an interruption.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._whole = warehouse.table(name, schema)
        self._merge = merge_fn

    def read(self) -> DataFrame:
        return self._merge(self._whole.read()).select(self._whole.schema.names)

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch of changes. Batch IDs must be consecutive from 0, as in a checkpointed stream."""
        level = 0
        while True:
            batch_id, slot = divmod(batch_id, SLOTS)
            self._part(f"level={level}/slot={slot}").overwrite(changes_df)
            if slot < SLOTS - 1:
                return
            changes_df = self._merge(self._part(f"level={level}").read())
            level += 1

    def _part(self, subdir: str) -> Table:
        return Table(
            self._whole.spark, f"{self._whole.path}/{subdir}", self._whole.schema
        )
