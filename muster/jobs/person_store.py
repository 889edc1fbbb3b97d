"""Store the dated tables bucketed by person, and look up people without a full table scan."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, sort_array

from muster.functions.identity import PERSON_KEY
from muster.jobs.board_capture import capture_boards
from muster.jobs.landed import with_landed_tables
from muster.jobs.report import Outcome, Report
from muster.jobs.training_sync import sync_trainings
from muster.operators.joins import lookup_join, union_by_name
from muster.operators.small import broadcast_if_small, materialize_if_small
from muster.operators.snapshots import get_latest_snapshot
from muster.parallel import map_concurrently, run_concurrently
from muster.plans.bases import entities
from muster.plans.portal import accounts, claims
from muster.plans.roster.layer import InterfaceLayer
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs
from muster.sources.person_table import PersonTable
from muster.sources.storage import Warehouse


@dataclass(frozen=True)
class PersonSource:
    """A dated input ``table``, its ``email`` column, and the ``ref`` column holding the source system's record ID."""

    table: str
    email: str
    ref: str


SOURCES = {
    "users": PersonSource("user_snapshots", "email", "id"),
    "shifts": PersonSource("shift_snapshots", "email", "shift_id"),
    "trainings": PersonSource("training_signups", "email", "registration_id"),
    "board": PersonSource("board_tasks", "parsed_email", "task_gid"),
}


def store_by_person(
    inputs: Inputs,
    warehouse: Warehouse,
    sources: Collection[str] = SOURCES,
    since: date | None = None,
    buckets: int | None = None,
) -> Outcome:
    """Store the requested sources present in the inputs, optionally limited to dates on or after ``since``.

    Trainings and boards must be landed first. A write failure in one source does not block the others.
    """
    report = Report(warehouse, "person_store")

    def store_sources(names: Collection[str]) -> None:
        for name in names:
            source = SOURCES[name]
            PersonTable(warehouse, name).store(
                getattr(inputs, source.table), source.email, since, buckets
            )

    available_sources = [name for name in sources if inputs.has(SOURCES[name].table)]
    map_concurrently(
        warehouse.spark,
        lambda name: report.isolate([name], store_sources),
        available_sources,
    )
    return report.close()


def stored_tables(warehouse: Warehouse) -> dict[str, PersonTable]:
    """Return the person tables that exist in the warehouse, keyed by source."""
    return {
        name: table
        for name in SOURCES
        if (table := PersonTable(warehouse, name)).exists()
    }


def register_person_tables(warehouse: Warehouse) -> None:
    """Register all :func:`stored_tables` in the catalog. A new Spark application must do this to query them in SQL."""
    map_concurrently(
        warehouse.spark, PersonTable.give_name, stored_tables(warehouse).values()
    )


def look_up_people(warehouse: Warehouse, people: DataFrame) -> DataFrame:
    """Return the history of each person in ``people``, matched on ``state`` and normalized ``email``.

    The result has one row per person, ``source`` and ``as_of_date``, with the row count, the source record IDs
    (``refs``), and whether that date ``is_latest`` for the state. An unmatched person gets one row with a null source.
    """
    tables, people = _require_tables(warehouse), materialize_if_small(
        accounts.people(people)
    )

    def get_history(source: str) -> DataFrame:
        refs = sort_array(collect_set(col(SOURCES[source].ref).cast("string")))
        by_person_date = (
            tables[source]
            .rows_of(people)
            .groupBy("person.state", "person.email", "as_of_date")
        )
        latest_dates = (
            tables[source]
            .days()
            .groupBy("state")
            .agg(F.max("as_of_date").alias("latest"))
        )
        history = by_person_date.agg(
            count("*").alias("row_count"),
            refs.alias("refs"),
            lit(source).alias("source"),
        )
        return lookup_join(
            history, broadcast_if_small(latest_dates), ["state"], "inner"
        )

    return people.join(
        union_by_name(*map_concurrently(warehouse.spark, get_history, tables)),
        PERSON_KEY,
        "left",
    ).selectExpr(
        *PERSON_KEY,
        "source",
        "as_of_date",
        "zeroifnull(row_count) AS row_count",
        "coalesce(refs, array()) AS refs",
        "(as_of_date = latest) IS TRUE AS is_latest",
    )


def get_portal_status(
    warehouse: Warehouse, people: DataFrame, run_date: date = RUN_DATE
) -> DataFrame:
    """Return whether each person ever had a portal account, their first and last seen dates, and current shift totals.

    The roster is built on these joins. The stored side is never shuffled, regardless of the size of ``people``.
    """
    users, shifts = _require_tables(warehouse, "users", "shifts").values()
    people = materialize_if_small(accounts.people(people))
    date_aggs = [
        F.min("as_of_date").alias("first_seen_date"),
        F.max("as_of_date").alias("last_seen_date"),
    ]
    account_dates = (
        users.rows_of(people).groupBy("person.state", "person.email").agg(*date_aggs)
    )
    latest_claims = shifts.rows_of(
        people, get_latest_snapshot(shifts.read(), ["state"], index=shifts.days())
    )
    totals = claims.compute_shift_totals(
        latest_claims, col("person.email").alias("email"), run_date
    )
    return claims.add_shift_totals(
        people.join(account_dates, PERSON_KEY, "left"), totals
    ).selectExpr(
        *PERSON_KEY,
        "first_seen_date IS NOT NULL AS ever_in_portal",
        *account_dates.columns[2:],
        *claims.SHIFT_TOTAL_COLUMNS,
    )


def person_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all four sources by person, and look up everyone who has submitted an incident report."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: sync_trainings(inputs, warehouse),
        lambda: capture_boards(inputs, warehouse),
    )
    store_by_person(with_landed_tables(inputs, warehouse), warehouse)
    reports = InterfaceLayer(inputs).records_of(
        entities.INCIDENT_REPORTS, "volunteer_email"
    )
    return look_up_people(
        warehouse, reports.selectExpr("state", "volunteer_email AS email")
    )


def base_volunteer_standing_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store accounts and claims by person, and return the portal status of everyone in the bases' volunteer tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_by_person(inputs, warehouse, ["users", "shifts"])
    return get_portal_status(
        warehouse,
        InterfaceLayer(inputs).records_of(entities.SHIFTED_VOLUNTEERS, "email"),
        run_date,
    )


def _require_tables(warehouse: Warehouse, *sources: str) -> dict[str, PersonTable]:
    """Return the person tables for ``sources`` (default: all stored). Raise if one is missing or none exist."""
    tables = stored_tables(warehouse)
    if not tables or set(sources) - tables.keys():
        raise ValueError(
            f"{warehouse.root} has not stored {' and '.join(sources) or 'any source'} by person"
        )
    return {name: tables[name] for name in sources or tables}
