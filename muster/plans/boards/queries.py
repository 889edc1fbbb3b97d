"""Predefined board queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from muster.plans.boards import people, reports
from muster.plans.boards.captures import TASK_KEY, Boards, load_boards, volunteer_boards
from muster.sources.inputs import Inputs, InputSource


def board_current(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return one row per current volunteer board task, with the person's name, contact details and stage."""
    return people.get_current_board(_load_volunteer_boards(Inputs(spark, data_dir)))


def board_contacts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return each task's parsed email and phone, their sources, and the remaining notes text."""
    return (
        _load_enabled_boards(Inputs(spark, data_dir))
        .tasks()
        .select(*TASK_KEY, *reports.CONTACT_COLUMNS)
    )


def board_structure_snapshots(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return daily snapshots of each board's metadata, including owner, sections and custom fields."""
    return (
        _load_enabled_boards(Inputs(spark, data_dir))
        .structures()
        .drop("custom_field_settings_json")
    )


def board_structure_drift(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Detect board changes that could silently break the registered stage order or contact fields."""
    return reports.detect_structure_changes(board_structure_snapshots(spark, data_dir))


def board_stage_transitions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return each volunteer's stage transitions, with the days spent in the previous stage."""
    return reports.detect_stage_transitions(
        _load_volunteer_boards(Inputs(spark, data_dir)).tasks()
    )


def board_coverage(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count tasks without an email and list stages missing from the registry, per board and day."""
    boards = _load_enabled_boards(Inputs(spark, data_dir))
    return reports.compute_capture_coverage(boards.kept, boards.tasks())


def board_value_profile(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return value counts for stage, tags and contact sources, for validating a board's registry settings."""
    return reports.profile_values(_load_enabled_boards(Inputs(spark, data_dir)).tasks())


def board_masked_tasks(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return all tasks with names, emails and phone numbers masked."""
    return reports.mask_task_pii(_load_enabled_boards(Inputs(spark, data_dir)).tasks())


def board_portal_overlap(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count the people on each volunteer board who match portal records."""
    inputs = Inputs(spark, data_dir)
    tasks = people.get_current_tasks(_load_volunteer_boards(inputs))
    return people.compute_portal_overlap(
        tasks, inputs.latest("user_snapshots"), inputs.latest("shift_snapshots")
    )


def board_email_suggestions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return tasks excluded from the roster for lack of an email, with a suggested address from the portal."""
    inputs = Inputs(spark, data_dir)
    return people.suggest_emails(
        people.get_current_tasks(_load_volunteer_boards(inputs)),
        inputs.latest("user_snapshots"),
    )


def _load_enabled_boards(inputs: Inputs) -> Boards:
    return load_boards(inputs, inputs.board_sources.where("enabled"))


def _load_volunteer_boards(inputs: Inputs) -> Boards:
    return load_boards(inputs, volunteer_boards(inputs.board_sources))
