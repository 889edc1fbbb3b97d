"""The interface layer: the cleaned views that consumers query instead of the raw tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from muster.parallel import locked_cached_property, run_concurrently
from muster.plans.bases import canonical, entities, history
from muster.plans.bases.catalog import Bases
from muster.plans.boards import people as board_people
from muster.plans.boards.captures import Boards, load_boards, volunteer_boards
from muster.plans.portal import accounts, claims
from muster.plans.roster import activity, health, people
from muster.plans.trackers import grid
from muster.plans.trackers.reports import parse_cells
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs

CANONICAL_VIEWS = tuple(entity.name for entity in entities.ENTITIES)

VIEW_DESCRIPTIONS = {
    "users_current": "One row per person with an account in each state's latest snapshot",
    "shift_volunteers_current": "Each state's current shift claims, rolled up per spelling of an email",
    "shift_signups": "Every current shift claim, with normalized contact details",
    "records_latest": "The newest verbatim payload of every base record ever captured",
    "quiz_responses": "All bases' current quiz responses under one schema, with score and pass mark",
    "incident_reports": "All bases' current incident reports under one schema",
    "checklist_submissions": "All bases' current checklists, with their volunteer and polling place",
    "polling_places": "All bases' current polling places under one schema",
    "shifted_volunteers": "All bases' current volunteer records, marked if the person has a portal account",
    "board_current": "The tasks of the volunteer boards as they stand, one per volunteer",
    "tracker_cells_parsed": "The current tracker cells, split into verdict, links and note",
    "volunteer_roster": "Everybody ever seen in the portal, a base or a board, one row per state and email",
    "volunteer_activity": "Everything that each volunteer did in any system, one row per event",
    "sync_health": "How fresh and how large each source is",
}
VIEWS = tuple(VIEW_DESCRIPTIONS)
"""The published views, in dependency order."""

_CROSS_SYSTEM_VIEWS = ("volunteer_roster", "volunteer_activity", "sync_health")
DEPENDENT_VIEWS = {
    "user_snapshots": ("users_current", "shifted_volunteers", *_CROSS_SYSTEM_VIEWS),
    "shift_snapshots": (
        "shift_volunteers_current",
        "shift_signups",
        *_CROSS_SYSTEM_VIEWS,
    ),
    "base_records": ("records_latest", *CANONICAL_VIEWS, *_CROSS_SYSTEM_VIEWS),
    "board_captures": ("board_current", *_CROSS_SYSTEM_VIEWS),
    "tracker_rows": ("tracker_cells_parsed", "sync_health"),
}
"""The downstream views of each ingested table."""


class InterfaceLayer:
    """Expose each view in :data:`VIEWS` as a lazy DataFrame over the same inputs and run date.

    Views store no copy of personal data. Building one looks up only the registries and each scope's latest
    date. These lookups are cached per instance, so create a new layer after ingesting new snapshots.
    """

    def __init__(self, inputs: Inputs, run_date: date = RUN_DATE):
        self.inputs = inputs
        self.run_date = run_date

    @locked_cached_property
    def users_current(self) -> DataFrame:
        return accounts.get_current_accounts(self.latest_users)

    @locked_cached_property
    def shift_volunteers_current(self) -> DataFrame:
        return claims.aggregate_volunteers_by_raw_email(
            self.latest_claims, self.run_date
        )

    @locked_cached_property
    def shift_signups(self) -> DataFrame:
        return claims.signups(self.latest_claims, self.run_date)

    @locked_cached_property
    def records_latest(self) -> DataFrame:
        inputs = self.inputs
        return history.latest_records(
            inputs.base_sources, inputs.base_records, inputs.index_of("base_records")
        )

    @locked_cached_property
    def quiz_responses(self) -> DataFrame:
        return canonical.canonical_view(self.bases, entities.QUIZ_RESPONSES)

    @locked_cached_property
    def incident_reports(self) -> DataFrame:
        return canonical.canonical_view(self.bases, entities.INCIDENT_REPORTS)

    @locked_cached_property
    def checklist_submissions(self) -> DataFrame:
        return canonical.canonical_view(self.bases, entities.CHECKLIST_SUBMISSIONS)

    @locked_cached_property
    def polling_places(self) -> DataFrame:
        return canonical.canonical_view(self.bases, entities.POLLING_PLACES)

    @locked_cached_property
    def shifted_volunteers(self) -> DataFrame:
        return canonical.volunteers_with_portal_flag(self.bases, self.latest_users)

    @locked_cached_property
    def board_current(self) -> DataFrame:
        return board_people.get_current_board(self.volunteer_boards)

    @locked_cached_property
    def tracker_cells_parsed(self) -> DataFrame:
        return parse_cells(grid.get_current_cells(self.inputs, with_state=True))

    @locked_cached_property
    def volunteer_roster(self) -> DataFrame:
        roster_inputs = self._together(
            lambda: self.portal_people,
            lambda: self.base_people,
            lambda: self.board_people,
            lambda: self.latest_claims,
        )
        return people.build_merged_roster(*roster_inputs, self.run_date)

    @locked_cached_property
    def volunteer_activity(self) -> DataFrame:
        (
            (base_volunteers, *submissions),
            portal_volunteers,
            board_volunteers,
            tasks,
            signups,
        ) = self._together(
            lambda: self.people_and_submissions,
            lambda: self.portal_profiles,
            lambda: board_people.get_tracked_people(self.volunteer_boards),
            lambda: self.board_tasks,
            lambda: self.shift_signups,
        )
        roster = people.deduplicate_by_source_precedence(
            portal_volunteers, base_volunteers, board_volunteers
        )
        return activity.build_activity_events(roster, tasks, signups, *submissions)

    @locked_cached_property
    def sync_health(self) -> DataFrame:
        inputs = self.inputs
        record_index = self.inputs.index_of("base_records")
        size_builders = {
            "portal_users": lambda: health.compute_snapshot_sizes(self.latest_users),
            "portal_shifts": lambda: health.compute_snapshot_sizes(self.latest_claims),
            "board": lambda: health.compute_board_sizes(
                load_boards(inputs, inputs.board_sources)
            ),
            "tracker": lambda: health.compute_tracker_sizes(
                grid.get_current_cell_counts(inputs)
            ),
            "base": lambda: health.compute_base_sizes(
                inputs.base_sources, inputs.base_records, record_index
            ),
        }
        return health.compute_freshness(
            dict(zip(size_builders, self._together(*size_builders.values()))),
            self.run_date,
        )

    # The intermediate results below are shared by several views and are not published.

    @locked_cached_property
    def latest_users(self) -> DataFrame:
        return self.inputs.latest("user_snapshots")

    @locked_cached_property
    def latest_claims(self) -> DataFrame:
        return self.inputs.latest("shift_snapshots")

    @locked_cached_property
    def bases(self) -> Bases:
        return Bases.of(self.inputs)

    @locked_cached_property
    def volunteer_boards(self) -> Boards:
        return load_boards(self.inputs, volunteer_boards(self.inputs.board_sources))

    @locked_cached_property
    def board_tasks(self) -> DataFrame:
        return board_people.get_current_tasks(self.volunteer_boards)

    @locked_cached_property
    def portal_profiles(self) -> DataFrame:
        return people.portal_profiles(
            self.inputs.user_snapshots, self.inputs.index_of("user_snapshots")
        )

    @locked_cached_property
    def portal_people(self) -> DataFrame:
        return people.flag_bulk_uploads(self.portal_profiles)

    @locked_cached_property
    def base_people(self) -> DataFrame:
        return people.base_people(
            self.records_of(
                entities.SHIFTED_VOLUNTEERS, "email", *people.SELF_ADD_COLUMNS
            )
        )

    @locked_cached_property
    def people_and_submissions(self) -> list[DataFrame]:
        """From one scan: the bases' people, and who handed in which quizzes, checklists and incident reports."""
        volunteers, *submissions = canonical.read_entities(
            self.bases,
            entities.SHIFTED_VOLUNTEERS.only("email", *people.SELF_ADD_COLUMNS),
            entities.QUIZ_RESPONSES.only("email", "score", "score_max"),
            entities.CHECKLIST_SUBMISSIONS.only("volunteer_email", "polling_place"),
            entities.INCIDENT_REPORTS.only("volunteer_email", "category"),
        )
        return [people.base_people(volunteers), *submissions]

    @locked_cached_property
    def board_people(self) -> DataFrame:
        return board_people.get_tracked_people_with_status(self.volunteer_boards)

    def records_of(self, entity: entities.Entity, *attributes: str) -> DataFrame:
        """Return an entity's canonical view, projected to the given attributes."""
        return canonical.select_entity_attributes(self.bases, entity, attributes)

    def _together(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(self.inputs.spark, *builders)
