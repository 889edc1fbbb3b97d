"""Entry points for record base queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from muster.plans.bases import canonical, catalog, entities, history, typed
from muster.plans.bases.catalog import Bases
from muster.plans.bases.categories import predict_categories
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs, InputSource

# Fields that only some states collect, and that are therefore excluded from the canonical views.
STATE_SPECIFIC_FIELDS = (
    "Is the entrance step-free?",
    "Approx. line length",
    "Señales vistas",
    "Volunteer's Phone Number",
)

# How long a report's category may still be corrected.
TRIAGE_TIME = timedelta(days=2)


def quiz_responses(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return quiz responses from all states, with the score and whether all answers were correct."""
    return canonical.canonical_view(
        _load_bases(spark, data_dir), entities.QUIZ_RESPONSES
    )


def incident_reports(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Every state's incident reports in one table."""
    return canonical.canonical_view(
        _load_bases(spark, data_dir), entities.INCIDENT_REPORTS
    )


def checklist_submissions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return checklists from all states, with volunteer and place taken from linked records where needed."""
    return canonical.canonical_view(
        _load_bases(spark, data_dir), entities.CHECKLIST_SUBMISSIONS
    )


def polling_places(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return polling places from all states."""
    return canonical.canonical_view(
        _load_bases(spark, data_dir), entities.POLLING_PLACES
    )


def shifted_volunteers(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return volunteer records from all bases, flagged if the person currently has a portal account."""
    users_df = Inputs(spark, data_dir).latest("user_snapshots")
    return canonical.volunteers_with_portal_flag(_load_bases(spark, data_dir), users_df)


def canonical_fill_rates(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return each canonical column's non-null rate per base, to detect fields that a state has renamed."""
    return canonical.compute_fill_rates(_load_bases(spark, data_dir))


def polling_place_coverage(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return checklist, incident and open escalation counts per polling place."""
    return canonical.compute_place_coverage(_load_bases(spark, data_dir))


def base_column_plan(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the target table, column name and type for each field of each base."""
    return catalog.build_column_plan(Inputs(spark, data_dir).base_sources)


def base_typed_values(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Unpivot all typed tables, regardless of schema, into one long-format table."""
    bases = _load_bases(spark, data_dir)
    tables = [
        table for table in bases.tables if catalog.is_valid_base_key(table.base_key)
    ]
    resolved_tables = typed.resolve_column_types(
        tables, typed.count_type_mismatches(bases, tables)
    )
    return typed.unpivot_cells(typed.build_typed_records(bases, resolved_tables))


def records_latest(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the latest raw payload of every record ever captured."""
    inputs = Inputs(spark, data_dir)
    return history.latest_records(
        inputs.base_sources, inputs.base_records, inputs.index_of("base_records")
    )


def record_history_deduped(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the record history, deduplicated across reruns to one row per record and day."""
    inputs = Inputs(spark, data_dir)
    return history.deduplicate_daily_records(inputs.base_sources, inputs.base_records)


def record_field_lookup(
    spark: SparkSession,
    data_dir: InputSource,
    field_names: Sequence[str] = STATE_SPECIFIC_FIELDS,
) -> DataFrame:
    """Return the latest values of the given fields, looked up by source field name."""
    return history.extract_field_values(records_latest(spark, data_dir), field_names)


def record_field_drift(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Profile payload fields to detect schema drift: fields missing from the schema or with inconsistent types."""
    inputs = Inputs(spark, data_dir)
    return history.profile_fields(inputs.base_sources, inputs.base_records)


def record_field_changes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return an audit trail of field-level record changes between captures."""
    return history.detect_field_changes(Inputs(spark, data_dir).base_records)


def incident_category_suggestion(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Suggest a category for each new or uncategorized incident report."""
    reports_df = canonical.select_entity_attributes(
        _load_bases(spark, data_dir),
        entities.INCIDENT_REPORTS,
        ["category", "description"],
    )
    return predict_categories(reports_df, run_date - TRIAGE_TIME)


def _load_bases(spark: SparkSession, data_dir: InputSource) -> Bases:
    return Bases.of(Inputs(spark, data_dir))
