"""Write a roster extract for each state and partner, and maintain the registry of export targets."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.report import WARNING, Outcome, Report
from muster.operators.small import collect_small, materialize_if_small, create_local_df
from muster.parallel import run_concurrently
from muster.plans.exports import registry, roster
from muster.plans.exports.roster import TARGET_KEY_COLUMNS
from muster.program import RUN_DATE
from muster.session import checkpoint
from muster.sources.extracts import ExtractStore
from muster.sources.inputs import SCHEMAS, Inputs
from muster.sources.storage import Table, Warehouse

TARGET_SCHEMA = "target_type string, target_key string"


def volunteer_extracts(warehouse: Warehouse) -> ExtractStore:
    """Return the volunteer extract store, partitioned by target type and target key."""
    return ExtractStore(
        warehouse.spark,
        warehouse.path("extracts/volunteers"),
        TARGET_SCHEMA,
        "roster",
        roster.EXPORT_HEADERS,
    )


def target_table(warehouse: Warehouse) -> Table:
    """Return the registry table of export targets."""
    return warehouse.table("export_targets", SCHEMAS["export_targets"])


def export_volunteers(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date = RUN_DATE,
    keys: Collection[str] | None = None,
) -> Outcome:
    """Overwrite the extract for each enabled target, optionally limited to the given target keys."""
    report = Report(warehouse, "volunteer_export")
    extracts = volunteer_extracts(warehouse)
    enabled_df = inputs.export_targets.where("enabled")
    targets = sorted(
        tuple(target.values())
        for target in collect_small(
            enabled_df.select(TARGET_KEY_COLUMNS), "export targets"
        )
    )
    if unknown_keys := set(keys or ()) - {key for _, key in targets}:
        raise ValueError(
            f"not enabled export targets: {', '.join(sorted(unknown_keys))}"
        )

    # Check codes against all enabled targets; otherwise a single-target run would report the others' codes as unmapped.
    roster_df, unmapped_codes_df = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            roster.build_roster_rows(
                inputs.user_snapshots, inputs.latest("shift_snapshots"), run_date
            )
        ),
        lambda: materialize_if_small(
            registry.find_unmapped_source_codes(
                inputs.latest("user_snapshots"), enabled_df
            )
        ),
    )
    report.note_each(
        unmapped_codes_df,
        WARNING,
        "code_without_target",
        ["code"],
        ["active_volunteers"],
    )

    def write(batch: Sequence[tuple[str, str]]) -> None:
        routed_df = roster.routed(
            roster_df,
            enabled_df.join(
                create_local_df(warehouse.spark, batch, TARGET_SCHEMA),
                TARGET_KEY_COLUMNS,
            ),
        )
        written_targets = extracts.write(routed_df, roster.get_export_sort_order())
        extracts.write_empty(
            [target for target in batch if target not in written_targets]
        )

    report.isolate(
        [target for target in targets if keys is None or target[1] in keys],
        write,
        "/".join,
    )
    return report.close()


def register_default_targets(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Append missing default targets to the registry, and return all defaults with new ones flagged by ``is_new``."""
    table = target_table(warehouse)
    table.seed(inputs.or_empty("export_targets"))
    defaults_df = checkpoint(
        registry.build_default_targets(
            inputs.latest("user_snapshots"), inputs.code_archive, table.read()
        )
    )
    table.append(registry.build_registry_entries(defaults_df.where("is_new")))
    return defaults_df


def merge_export_targets(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Merge the input targets with the stored registry. The input row takes precedence when a target is in both."""
    input_df = inputs.or_empty("export_targets")
    return input_df.unionByName(
        target_table(warehouse).read().join(input_df, TARGET_KEY_COLUMNS, "left_anti")
    )


def volunteer_export_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write all roster extracts, and return the rows read back from the CSV files."""
    warehouse = Warehouse.scratch(spark)
    export_volunteers(Inputs(spark, data_dir), warehouse, run_date)
    return volunteer_extracts(warehouse).read_numbered()


def default_export_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a default target for every state and every external source code still in use."""
    return register_default_targets(Inputs(spark, data_dir), Warehouse.scratch(spark))
