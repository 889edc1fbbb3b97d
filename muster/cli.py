"""Command-line interface with one command per job. The exit status is 1 if any state, base or target failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.jobs import (
    board_capture,
    daily,
    delivery,
    destinations,
    event_export,
    feed_tables,
    page_delivery,
    person_store,
    portal_landing,
    publish,
    reach,
    tracker_capture,
    training_sync,
    volunteer_export,
)
from muster.jobs.base_capture import BaseCapture
from muster.jobs.landed import with_landed_tables, with_landed_users
from muster.jobs.report import Outcome
from muster.jobs.shift_sync import ShiftSync
from muster.jobs.stored_layer import DEFINITIONS_TABLE, StoredLayer
from muster.operators.small import create_local_df
from muster.plans.catalog import QUERIES
from muster.plans.portal.pull_reports import count_yearly_volunteers
from muster.plans.roster.layer import VIEWS
from muster.program import RUN_DATE
from muster.session import build_session
from muster.sources.inputs import Inputs
from muster.sources.names import get_qualified_name
from muster.sources.storage import Warehouse
from muster.streaming import (
    latest_records,
    portal_roster,
    pull_landing,
    submission_counts,
)
from muster.streaming.feeding import StreamOptions

CommandResult = Outcome | DataFrame | Mapping[str, DataFrame] | None

STREAMS = {
    "user-pages": pull_landing.start_landing,
    "latest-records": latest_records.start_latest_records,
    "portal-roster": portal_roster.start_roster,
    "submission-counts": submission_counts.start_counts,
}


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def inputs(self) -> Inputs:
        if self.args.inputs is None:
            raise ValueError(f"{self.args.command} needs --inputs")
        return Inputs(self.spark, self.args.inputs)

    @property
    def warehouse(self) -> Warehouse:
        if self.args.warehouse is None:
            raise ValueError(f"{self.args.command} needs --warehouse")
        return Warehouse(self.spark, self.args.warehouse, self.args.database)

    @property
    def landed(self) -> Inputs:
        """The inputs, overlaid with the landed tables if a warehouse is given."""
        return (
            self.inputs
            if self.args.warehouse is None
            else with_landed_tables(self.inputs, self.warehouse)
        )


_COMMANDS: dict[
    str, tuple[Callable[[CommandContext], CommandResult], Mapping[str, dict]]
] = {}


def _register_command(name: str, *arguments: Mapping[str, dict]) -> Callable:
    def register(
        handler: Callable[[CommandContext], CommandResult],
    ) -> Callable[[CommandContext], CommandResult]:
        _COMMANDS[name] = (
            handler,
            {flag: settings for group in arguments for flag, settings in group.items()},
        )
        return handler

    return register


_STATES_ARG = {
    "--states": dict(
        nargs="+", type=str.upper, metavar="STATE", help="only these states"
    )
}
_RUN_DATE_ARG = {
    "--run-date": dict(
        type=date.fromisoformat, required=True, help="today, or the day to backfill"
    )
}
_OPTIONAL_RUN_DATE_ARG = {
    "--run-date": dict(
        type=date.fromisoformat,
        default=RUN_DATE,
        help="what counts as today: %(default)s",
    )
}
_VIEWS_ARG = {
    "--views": dict(
        nargs="+", choices=VIEWS, default=VIEWS, metavar="VIEW", help="only these views"
    )
}
_SQL_ARG = {"--sql": dict(help="a query to run on the published names")}
_SINCE_ARG = {
    "--since": dict(type=date.fromisoformat, help="only the days from this one on")
}
_DRY_RUN_ARG = {
    "--dry-run": dict(
        action="store_true", help="show what would be landed and write nothing"
    )
}


@_register_command("sync-users", _STATES_ARG)
def _sync_users(call: CommandContext) -> CommandResult:
    """Land the portal's account pulls."""
    return portal_landing.sync_users(call.inputs, call.warehouse, call.args.states)


@_register_command("land-shifts", _STATES_ARG)
def _land_shifts(call: CommandContext) -> CommandResult:
    """Land the portal's claim pulls."""
    return portal_landing.land_shifts(call.inputs, call.warehouse, call.args.states)


@_register_command(
    "sync-shifts",
    _RUN_DATE_ARG,
    _STATES_ARG,
    {"--landing-only": dict(action="store_true", help="send nothing on")},
)
def _sync_shifts(call: CommandContext) -> CommandResult:
    """Land the claim pulls, sync the volunteers to their bases and log the run."""
    return ShiftSync(
        call.landed, call.warehouse, call.args.run_date, call.args.states
    ).run(call.args.landing_only)


@_register_command("sync-trainings", _STATES_ARG)
def _sync_trainings(call: CommandContext) -> CommandResult:
    """Land the training signups from the crawled pages."""
    return training_sync.sync_trainings(call.inputs, call.warehouse, call.args.states)


@_register_command(
    "capture-bases",
    {
        "--bases": dict(nargs="+", metavar="BASE_KEY", help="only these bases"),
        "--table": dict(metavar="TABLE_KEY", help="only this typed table of each base"),
    },
)
def _capture_bases(call: CommandContext) -> CommandResult:
    """Land the bases' raw history, refresh stale typed tables, and show each table's status."""
    inputs = with_landed_users(call.inputs, call.warehouse)
    capture = BaseCapture(inputs, call.warehouse, call.args.bases, call.args.table)
    outcome = capture.run()
    capture.table_summary().drop("column_types").orderBy("typed_table").show(
        call.args.show, truncate=60
    )
    return outcome


@_register_command("capture-boards", _DRY_RUN_ARG)
def _capture_boards(call: CommandContext) -> CommandResult:
    """Land the boards' tasks and structure."""
    if call.args.dry_run:
        return board_capture.preview_boards(call.inputs)
    return board_capture.capture_boards(call.inputs, call.warehouse)


@_register_command("capture-trackers", _DRY_RUN_ARG)
def _capture_trackers(call: CommandContext) -> CommandResult:
    """Validate the trackers and land their cells."""
    if call.args.dry_run:
        return tracker_capture.preview_trackers(
            call.inputs, call.warehouse if call.args.warehouse else None
        )
    return tracker_capture.capture_trackers(call.inputs, call.warehouse)


@_register_command(
    "export-volunteers",
    _RUN_DATE_ARG,
    {"--targets": dict(nargs="+", metavar="TARGET_KEY", help="only these targets")},
)
def _export_volunteers(call: CommandContext) -> CommandResult:
    """Write each state's and partner's roster extract."""
    return volunteer_export.export_volunteers(
        call.landed, call.warehouse, call.args.run_date, call.args.targets
    )


@_register_command(
    "daily",
    _RUN_DATE_ARG,
    {
        "--jobs": dict(
            nargs="+",
            choices=daily.STEPS,
            help="exactly these jobs, even if already run",
        )
    },
)
def _run_daily(call: CommandContext) -> CommandResult:
    """Run all captures and the export, or resume an interrupted run."""
    return daily.run_day(
        call.inputs, call.warehouse, call.args.run_date, call.args.jobs
    )


@_register_command("land-delivery")
def _land_delivery(call: CommandContext) -> CommandResult:
    """Land all captures in the inputs and show the status of each."""
    outcome, status_df = delivery.land_delivery(call.inputs, call.warehouse)
    status_df.orderBy("source", "scope", "as_of_date").show(call.args.show, truncate=60)
    return outcome


@_register_command("land-pages")
def _land_pages(call: CommandContext) -> CommandResult:
    """Land account, claim and training pages, which may complete the pulls and crawls of earlier deliveries."""
    return page_delivery.land_pages(call.inputs, call.warehouse)


@_register_command("page-inventory")
def _show_page_inventory(call: CommandContext) -> CommandResult:
    """Show counts of pages received, and of rows and people stored, per source, state and day."""
    return page_delivery.build_page_inventory(call.warehouse).orderBy(
        "as_of_date", "source", "state", ascending=[0, 1, 1]
    )


@_register_command("capture-inventory")
def _show_capture_inventory(call: CommandContext) -> CommandResult:
    """Show the landed capture and its stored row count for each source and day."""
    return delivery.build_capture_inventory(call.warehouse).orderBy(
        delivery.SCOPE_DAY_KEY
    )


@_register_command("board-fields")
def _list_board_fields(call: CommandContext) -> CommandResult:
    """List the landed boards' custom fields with their type changes and fill rates."""
    return board_capture.build_stored_field_catalog(call.warehouse)


@_register_command("register-targets")
def _register_targets(call: CommandContext) -> CommandResult:
    """Register an export target for every state and external source code that lacks one."""
    return volunteer_export.register_default_targets(call.landed, call.warehouse).where(
        "is_new"
    )


@_register_command(
    "export-events",
    {"--event": dict(type=int, metavar="EVENT_ID", help="only this event")},
)
def _export_events(call: CommandContext) -> CommandResult:
    """Write each event's roster and session summary."""
    event_export.export_events(call.inputs, call.warehouse, call.args.event)


@_register_command("merge-volunteers", _RUN_DATE_ARG)
def _merge_volunteers(call: CommandContext) -> CommandResult:
    """Upsert the current shift volunteers into their bases, without landing anything first."""
    return destinations.merge_all(call.landed, call.warehouse, call.args.run_date)


@_register_command("rekey-destinations")
def _rekey_destinations(call: CommandContext) -> CommandResult:
    """Rewrite the destinations, normalizing their keys where it is safe."""
    return (
        destinations.rekey_destinations(call.landed, call.warehouse)
        .groupBy("base_key", "action")
        .count()
    )


@_register_command(
    "flagged-keys",
    _RUN_DATE_ARG,
    {
        "--backfill": dict(
            action="store_true", help="first derive the log from the snapshots"
        )
    },
)
def _list_flagged_keys(call: CommandContext) -> CommandResult:
    """List the keys that the last week's syncs skipped or flagged."""
    since = call.args.run_date - destinations.MONITORING_WINDOW
    if call.args.backfill:
        destinations.backfill_key_log(call.landed, call.warehouse, since)
    return destinations.get_recently_flagged(call.warehouse, since)


@_register_command("fan-out-feeds")
def _fan_out_feeds(call: CommandContext) -> CommandResult:
    """Split the latest pulls into per-state, per-source-code and nationwide tables."""
    return feed_tables.fan_out_feeds(call.inputs, call.warehouse)


@_register_command(
    "reload-claims",
    {
        "--destination": dict(
            default=feed_tables.CURRENT_CLAIMS, help="the table to replace"
        )
    },
)
def _reload_claims(call: CommandContext) -> CommandResult:
    """Overwrite a table with the latest claims of the states that have a base."""
    feed_tables.reload_claims(call.inputs, call.warehouse, call.args.destination)


@_register_command("count-volunteers", {"--year": dict(type=int, required=True)})
def _count_volunteers(call: CommandContext) -> CommandResult:
    """Count the people with a shift in the given year."""
    return count_yearly_volunteers(call.inputs.portal_pulls, call.args.year).orderBy(
        "state"
    )


@_register_command("update-reach", _SINCE_ARG)
def _update_reach(call: CommandContext) -> CommandResult:
    """Update the stored sketches used to count distinct people."""
    return (
        reach.update_reach(call.landed, call.warehouse, call.args.since)
        .where("state IS NULL")
        .orderBy("as_of_date")
    )


@_register_command(
    "store-by-person",
    _SINCE_ARG,
    {"--buckets": dict(type=int, help="for a new table; by default one per core")},
)
def _store_by_person(call: CommandContext) -> CommandResult:
    """Bucket the account, claim, training and board tables by person for fast history lookups."""
    return person_store.store_by_person(
        call.landed, call.warehouse, since=call.args.since, buckets=call.args.buckets
    )


@_register_command(
    "look-up",
    _OPTIONAL_RUN_DATE_ARG,
    {
        "--person": dict(
            nargs=2,
            action="append",
            default=[],
            metavar=("STATE", "EMAIL"),
            help="may be repeated",
        ),
        "--people": dict(
            metavar="CSV", help="a list with the headings state and email"
        ),
        "--standing": dict(
            action="store_true",
            help="show their accounts and shift totals instead of every day",
        ),
    },
)
def _look_up_people(call: CommandContext) -> CommandResult:
    """Look up people in the tables bucketed by person."""
    if not (call.args.person or call.args.people):
        raise ValueError("look-up needs --person or --people")
    people = create_local_df(call.spark, call.args.person, "state string, email string")
    if call.args.people:
        people = people.union(
            call.spark.read.csv(call.args.people, header=True).select(people.columns)
        )
    if call.args.standing:
        return person_store.get_portal_status(
            call.warehouse, people, call.args.run_date
        ).orderBy(people.columns)
    return person_store.look_up_people(call.warehouse, people).orderBy(
        *people.columns, "source", "as_of_date"
    )


@_register_command("publish", _OPTIONAL_RUN_DATE_ARG, _VIEWS_ARG, _SQL_ARG)
def _publish(call: CommandContext) -> CommandResult:
    """Publish the interface layer, store its definitions if a warehouse is given, and query it or show view sizes."""
    if call.args.warehouse is None:
        publish.publish(call.inputs, call.args.run_date, call.args.views)
    else:
        StoredLayer(call.warehouse).publish(
            call.inputs.folder, call.args.run_date, call.args.views
        )
    return (
        call.spark.sql(call.args.sql)
        if call.args.sql
        else publish.get_view_sizes(call.spark, call.args.views)
    )


@_register_command(
    "attach",
    _SQL_ARG,
    {
        "--run-date": dict(
            type=date.fromisoformat, help="by default the one it was published for"
        )
    },
)
def _attach_layer(call: CommandContext) -> CommandResult:
    """Attach the warehouse's stored layer and named tables, and query them or show the definitions."""
    StoredLayer(call.warehouse).attach(call.args.run_date)
    definitions_sql = f"SELECT name, kind, description FROM {get_qualified_name(call.warehouse, DEFINITIONS_TABLE)}"
    return call.spark.sql(call.args.sql or definitions_sql)


@_register_command("check-layer", _VIEWS_ARG)
def _check_layer(call: CommandContext) -> CommandResult:
    """Attach the stored layer, and fail if any of its views or functions is missing or has been altered."""
    layer = StoredLayer(call.warehouse)
    if layer.definitions():
        layer.attach()
    return layer.check(call.args.views)


@_register_command(
    "query",
    _OPTIONAL_RUN_DATE_ARG,
    {
        "name": dict(choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)),
        "--save": dict(
            action="store_true", help="store all rows as reports/NAME in the warehouse"
        ),
    },
)
def _query(call: CommandContext) -> CommandResult:
    """Run one of the predefined queries."""
    query = QUERIES[call.args.name]
    date_kwargs = (
        {"run_date": call.args.run_date}
        if "run_date" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(call.spark, call.landed, **date_kwargs)
    if not call.args.save:
        return result_df
    print(
        "saved in",
        call.warehouse.versioned(f"reports/{call.args.name}").replace(result_df).path,
    )


@_register_command(
    "stream",
    {
        "name": dict(choices=STREAMS),
        "--every": dict(
            metavar="INTERVAL",
            help="keep running, such as '5 minutes'; by default stop when caught up",
        ),
        "--files-per-batch": dict(type=int),
    },
)
def _run_stream(call: CommandContext) -> CommandResult:
    """Run a streaming query that updates a live table as input files arrive."""
    options = StreamOptions(call.args.every, call.args.files_per_batch)
    STREAMS[call.args.name](call.inputs, call.warehouse, options).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--inputs", metavar="FOLDER", help="where the input tables are")
    common.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where the jobs keep their tables and extracts",
    )
    common.add_argument(
        "--database",
        default=Warehouse.database,
        help="where tables get their names: %(default)s",
    )
    common.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="ROWS",
        help="how many rows of a result to print",
    )

    parser = argparse.ArgumentParser(prog="muster", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        for flag, settings in arguments.items():
            subparser.add_argument(flag, **settings)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("muster").setLevel(logging.INFO)
    try:
        result = args.run(CommandContext(spark or build_session(), args))
    except ValueError as error:
        parser.error(str(error))

    if isinstance(result, Outcome):
        print(f"{result.job}: {result.failures} failures, {result.warnings} warnings")
        return int(result.failed)
    for title, df in (
        {args.command: result} if isinstance(result, DataFrame) else result or {}
    ).items():
        print(title)
        df.show(args.show, truncate=60)
    return 0
