"""The five canonical entities and the default source column mappings for their attributes.

Column names follow the column plan. For a base with a different layout, add an
override to the registry instead of changing these defaults.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from muster.functions.identity import norm_email, norm_phone
from muster.functions.reading import read_boolean, read_rounded


@dataclass(frozen=True)
class Link:
    """A foreign key to another table in the same base, read from the first of ``columns`` that exists."""

    name: str
    table_key: str
    columns: Sequence[str]


@dataclass(frozen=True)
class Source:
    """The source of an attribute in one table: a column, a linked record's column, a constant, or none."""

    column: str | None = None
    link: Link | None = None
    constant: str | None = None


SourceResolver = Callable[[Collection[str]], Source]


@dataclass(frozen=True)
class Attribute:
    """An output column, with optional functions to resolve its source and parse the field's text."""

    name: str
    find: SourceResolver | None = None
    read: Callable[[Column], Column] | None = None

    def source(self, columns: Collection[str]) -> Source:
        return (self.find or column(self.name))(columns)


@dataclass(frozen=True)
class Entity:
    """A record type shared by many bases, each with its own source schema."""

    name: str
    base_type: str
    table_keys: Collection[str]
    attributes: Sequence[Attribute]
    links: Sequence[Link] = ()
    finish: Callable[[DataFrame], DataFrame] | None = None

    def only(self, *names: str) -> "Entity":
        """Return a copy of the entity with only the named attributes."""
        return replace(
            self,
            attributes=[
                attribute for attribute in self.attributes if attribute.name in names
            ],
        )


def column(*candidates: str, otherwise: Source = Source()) -> SourceResolver:
    """Return a resolver that picks the first candidate column in the table, even if it is empty in a record."""
    return lambda columns: next(
        (Source(name) for name in candidates if name in columns), otherwise
    )


def _find_grade_column(columns: Collection[str]) -> Source:
    return Source(
        min(
            (
                name
                for name in columns
                if re.fullmatch(r"correct_answers_out_of_\d+", name)
            ),
            default=None,
        )
    )


def _find_max_grade(columns: Collection[str]) -> Source:
    """Extract a quiz's question count from the name of its grade column, the only place it is recorded."""
    name = _find_grade_column(columns).column
    return Source(constant=name and name.rpartition("_")[2])


def _with_pass_mark(responses: DataFrame) -> DataFrame:
    insert_index = responses.columns.index("score_max") + 1
    passed = expr("score = score_max").alias("passed")
    return responses.select(
        *responses.columns[:insert_index], passed, *responses.columns[insert_index:]
    )


VOLUNTEER_LINK = Link(
    "volunteer_id",
    "shifted_volunteers",
    ["volunteer", "shifted_volunteers", "shifted_volunteers_copy"],
)
VISITED_PLACE_LINK = Link("place_id", "polling_places", ["polling_places"])
REPORTED_PLACE_LINK = Link("place_id", "polling_places", ["polling_place"])

QUIZ_RESPONSES = Entity(
    "quiz_responses",
    "quiz",
    {"quiz_responses"},
    [
        Attribute("email", read=norm_email),
        Attribute("email_raw", column("email")),
        Attribute("full_name"),
        Attribute("score", _find_grade_column, read_rounded),
        Attribute("score_max", _find_max_grade, read_rounded),
        Attribute("role_id", read=read_rounded),
        Attribute("role_id_2", read=read_rounded),
        Attribute("shift_type", column("shift", "what_type_of_poll_shift_do_you_want")),
    ],
    finish=_with_pass_mark,
)

INCIDENT_REPORTS = Entity(
    "incident_reports",
    "field_report",
    {"incident_reports"},
    [
        Attribute("report_id", read=read_rounded),
        Attribute("volunteer_name"),
        Attribute("volunteer_first_name"),
        Attribute("volunteer_last_name"),
        Attribute("volunteer_email", read=norm_email),
        Attribute("volunteer_email_raw", column("volunteer_email")),
        Attribute("volunteer_phone", column("volunteer_s_phone_number"), norm_phone),
        Attribute("source"),
        Attribute("caller"),
        Attribute("category", column("voting_issue_category")),
        Attribute("voting_method"),
        Attribute(
            "polling_place_name", column("polling_place_name_from_polling_place")
        ),
        Attribute("county", column("county_from_polling_place")),
        Attribute("description", column("notes_comments")),
        Attribute("requires_escalation", read=read_boolean),
        Attribute("escalation_resolved", read=read_boolean),
        Attribute("escalation_notes"),
    ],
)

_checklist_email = column("volunteer_email", otherwise=Source("email", VOLUNTEER_LINK))
CHECKLIST_SUBMISSIONS = Entity(
    "checklist_submissions",
    "field_report",
    {"checklist_submissions", "poll_monitoring_checklist"},
    [
        Attribute("volunteer_email", _checklist_email, norm_email),
        Attribute("volunteer_email_raw", _checklist_email),
        Attribute(
            "volunteer_name",
            column("volunteer_name", otherwise=Source("full_name", VOLUNTEER_LINK)),
        ),
        Attribute(
            "volunteer_phone",
            column("volunteer_phone", otherwise=Source("phone_number", VOLUNTEER_LINK)),
            norm_phone,
        ),
        Attribute(
            "polling_place",
            column(
                "polling_place", otherwise=Source("polling_place", VISITED_PLACE_LINK)
            ),
        ),
        Attribute(
            "county", column("county", otherwise=Source("county", VISITED_PLACE_LINK))
        ),
        Attribute("checklist_name", column("polling_place_checklist")),
    ],
    links=[VOLUNTEER_LINK, VISITED_PLACE_LINK],
)

POLLING_PLACES = Entity(
    "polling_places",
    "field_report",
    {"polling_places"},
    [
        Attribute("name", column("polling_place")),
        Attribute("pp_name"),
        Attribute("address"),
        Attribute("city"),
        Attribute("zip_code", column("zip")),
        Attribute("county"),
        Attribute("notes", column("location_notes")),
    ],
)

SHIFTED_VOLUNTEERS = Entity(
    "shifted_volunteers",
    "field_report",
    {"shifted_volunteers"},
    [
        Attribute("email", read=norm_email),
        Attribute("email_raw", column("email")),
        Attribute("first_name"),
        Attribute("last_name"),
        Attribute("full_name"),
        Attribute("phone", column("phone_number"), norm_phone),
        Attribute("county"),
        Attribute("zip_code", column("zip")),
        Attribute("unique_id", column("unique_id_column")),
    ],
)

ENTITIES = (
    QUIZ_RESPONSES,
    INCIDENT_REPORTS,
    CHECKLIST_SUBMISSIONS,
    POLLING_PLACES,
    SHIFTED_VOLUNTEERS,
)
