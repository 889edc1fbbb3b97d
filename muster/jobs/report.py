"""Failure and warning reporting for a job run. A failure in one state or base is recorded and never stops the others."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json

from muster.operators.joins import union_by_name
from muster.operators.small import collect_small, create_local_df
from muster.sources.storage import Table, Warehouse

log = logging.getLogger(__name__)

Scope = TypeVar("Scope")

FAILURE, WARNING = "failure", "warning"
# Errors are runtime failures that a retry may resolve. Misconfigurations need a manual fix to a registry.
ERROR_KINDS = ("write_failed", "views_not_refreshed")
MISCONFIGURATION_KINDS = ("bad_base_key",)
FINDING_SCHEMA = "severity string, kind string, scope string, detail string"


@dataclass(frozen=True)
class Outcome:
    """The result of a job. The job fails if any scope failed, even though all other scopes were written.

    ``failures`` includes ``errors`` and ``misconfigurations``. The remaining failures are rejected deliveries.
    """

    job: str
    failures: int = 0
    warnings: int = 0
    errors: int = 0
    misconfigurations: int = 0

    @classmethod
    def of_all(cls, job: str, outcomes: Sequence["Outcome"]) -> "Outcome":
        """Sum the outcomes of sub-jobs into a single outcome."""
        return cls(job, *map(sum, zip(*(astuple(outcome)[1:] for outcome in outcomes))))

    @property
    def rejections(self) -> int:
        return self.failures - self.errors - self.misconfigurations

    @property
    def failed(self) -> bool:
        return self.failures > 0


def findings_table(warehouse: Warehouse, job: str) -> Table:
    """Return the table of failures and warnings from the job's latest run."""
    return warehouse.table(f"findings/{job}", FINDING_SCHEMA)


class Report:
    """Collects a run's findings. They are stored in a table because there can be one per data row."""

    def __init__(self, warehouse: Warehouse, job: str):
        self._warehouse = warehouse
        self._job = job
        self._noted: list[tuple[str, str, str, str]] = []
        self._found: list[DataFrame] = []

    def note(self, severity: str, kind: str, scope: str, detail: str) -> None:
        """Record and log one finding."""
        log.log(
            _get_log_level(severity), "%s: %s in %s: %s", self._job, kind, scope, detail
        )
        self._noted.append((severity, kind, scope, detail))

    def note_each(
        self,
        df: DataFrame,
        severity: str,
        kind: str,
        scope_cols: Sequence[str],
        detail_cols: Sequence[str],
    ) -> None:
        """Record one finding per row, building its scope and detail from the given columns."""
        scope = concat_ws(" ", *(col(name).cast("string") for name in scope_cols))
        findings_df = df.select(
            lit(severity), lit(kind), scope, to_json(struct(*detail_cols))
        )
        self._found.append(findings_df.toDF("severity", "kind", "scope", "detail"))

    def reason(self, *scopes: str) -> str | None:
        """Format the failures recorded by :meth:`note` for the given scopes, or return None if there are none."""
        failures = [
            (kind, scope, detail)
            for severity, kind, scope, detail in self._noted
            if severity == FAILURE
        ]
        return (
            "; ".join(
                f"{kind}: {detail}"
                for kind, scope, detail in failures
                if scope in scopes
            )
            or None
        )

    def isolate(
        self,
        scopes: Sequence[Scope],
        write: Callable[[Sequence[Scope]], None],
        get_name: Callable[[Scope], str] = str,
    ) -> list[Scope]:
        """Call ``write`` for all scopes in one batch and return the scopes that succeeded.

        This is normally a single Spark job. On failure, the batch is bisected and retried until the failing
        scopes are isolated and recorded, so ``write`` must be idempotent.
        """
        if not scopes:
            return []
        try:
            write(scopes)
        except Exception as error:
            if len(scopes) == 1:
                log.debug(
                    "%s: %s failed", self._job, get_name(scopes[0]), exc_info=True
                )
                self.note(
                    FAILURE, "write_failed", get_name(scopes[0]), format_error(error)
                )
                return []
        else:
            return list(scopes)
        middle = len(scopes) // 2
        return self.isolate(scopes[:middle], write, get_name) + self.isolate(
            scopes[middle:], write, get_name
        )

    def close(self) -> Outcome:
        """Write the findings, log the count for each kind, and return the outcome."""
        table = findings_table(self._warehouse, self._job)
        local_findings_df = create_local_df(
            self._warehouse.spark, self._noted, FINDING_SCHEMA
        ).coalesce(1)
        table.overwrite(union_by_name(local_findings_df, *self._found))
        if self._found:
            count_rows = collect_small(
                table.read().groupBy("severity", "kind").count(), "kinds of finding"
            )
            counts = {
                (row["severity"], row["kind"]): row["count"] for row in count_rows
            }
        else:
            counts = Counter(finding[:2] for finding in self._noted)

        totals = Counter()
        for (severity, kind), count in sorted(counts.items()):
            log.log(
                _get_log_level(severity),
                "%s: %d x %s, listed in %s",
                self._job,
                count,
                kind,
                table.path,
            )
            totals[severity] += count
        errors, misconfigurations = (
            sum(counts.get((FAILURE, kind), 0) for kind in kinds)
            for kinds in (ERROR_KINDS, MISCONFIGURATION_KINDS)
        )
        return Outcome(
            self._job, totals[FAILURE], totals[WARNING], errors, misconfigurations
        )


def format_error(error: Exception) -> str:
    """Return the error's type and message, without the JVM stack trace."""
    message = str(error).split("\n\tat ")[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"


def _get_log_level(severity: str) -> int:
    return logging.ERROR if severity == FAILURE else logging.WARNING
