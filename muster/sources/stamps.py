"""Track the source capture of each stored snapshot, so ingestion follows capture time rather than arrival order."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, struct, xxhash64

from muster.operators.small import create_local_df
from muster.operators.snapshots import top_row_per_key
from muster.sources.storage import Warehouse

_OPTIONAL_COLUMN_DEFAULTS = {
    "parts": "0L",
    "digest": "0L",
    "settings": "0L",
    "filled": "cast(array() AS array<string>)",
}
_ENTRY_SCHEMA = "stamp bigint, parts bigint, digests array<bigint>, settings bigint, filled array<string>, version int"


def compute_key_digest(*key_columns: str) -> Column:
    """Return an aggregate expression that computes an order-independent hash of a group's row keys."""
    return xxhash64(F.sum(xxhash64(*key_columns).cast("decimal(38, 0)"))).alias(
        "digest"
    )


class IngestionLog:
    """The ingestion log of one table, with an entry for every (date, scope) replaced, even by an empty snapshot.

    A capture is described by its ``as_of_date``, its scope and its capture time ``stamp``, and optionally by

    - ``parts``: its total page or cell count, for sources where the full capture is always available;
    - ``digest``: the :func:`compute_key_digest` of this batch's rows, for captures that may span several batches;
    - ``settings``: a hash of the registry rows used to parse it;
    - ``filled``: its non-empty tables or tabs.

    Seeded rows have either no entry or an entry with a null stamp, and are superseded by any capture.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, scope: str, scope_type: str = "string"
    ):
        self.key = ["as_of_date", scope]
        self._key_schema = f"as_of_date date, {scope} {scope_type}"
        self.table = warehouse.table(
            f"stamps/{name}", f"{self._key_schema}, {_ENTRY_SCHEMA}"
        )

    def standing(self) -> DataFrame:
        """Return the current capture for each (date, scope), with the ``digests`` of all its batches."""
        return top_row_per_key(self.table.read(), self.key, ["version"])

    def due(
        self, captures: DataFrame, forced_keys: Collection[tuple] = ()
    ) -> DataFrame:
        """Given one capture per (date, scope), return those to ingest, with ``version`` and the stamp each ``replaces``.

        A capture is ingested if it is newer than the current one, or has the same stamp with more parts, different
        rows or different settings. It is also ingested if its optional ``withdrawn`` list contains the current stamp.
        Rows with a null stamp and rows whose (date, scope) is in ``forced_keys`` are always returned.
        """
        defaults = {
            name: expr(value)
            for name, value in _OPTIONAL_COLUMN_DEFAULTS.items()
            if name not in captures.columns
        }
        captures = captures.withColumns(defaults).withColumn("digests", array("digest"))
        if not self.table.exists():
            return captures.selectExpr("*", "1 AS version", "bigint(NULL) AS replaces")
        forced_df = create_local_df(
            captures.sparkSession, forced_keys, self._key_schema
        ).withColumn("is_forced", lit(True))
        has_changed = "parts > old.parts OR NOT array_contains(old.digests, digest) OR NOT settings <=> old.settings"
        conditions = [
            "is_forced OR old.stamp IS NULL OR stamp IS NULL OR stamp > old.stamp",
            f"stamp = old.stamp AND ({has_changed})",
            (
                "array_contains(withdrawn, old.stamp)"
                if "withdrawn" in captures.columns
                else "false"
            ),
        ]
        format_union_sql = (
            "if(stamp = old.stamp, array_union(old.{0}, {0}), {0})".format
        )
        return (
            captures.join(
                self.standing().select(*self.key, struct("*").alias("old")),
                self.key,
                "left",
            )
            .join(forced_df, self.key, "left")
            .where(" OR ".join(conditions))
            .withColumns(
                {name: expr(format_union_sql(name)) for name in ("digests", "filled")}
            )
            .selectExpr(
                *captures.columns,
                "zeroifnull(old.version) + 1 AS version",
                "old.stamp AS replaces",
            )
        )

    def record(self, ingested_df: DataFrame) -> None:
        """Log captures from :meth:`due` once their rows are written. If the job fails first, they are ingested again."""
        self.table.append(ingested_df)
