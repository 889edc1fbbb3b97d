"""Predefined registry queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from muster.plans.bases.catalog import Bases
from muster.plans.registries import audit
from muster.sources.inputs import Inputs, InputSource


def source_registry_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Audit the base and board registries against captured data, returning one row per issue."""
    inputs = Inputs(spark, data_dir)
    base_issues = audit.audit_base_registry(
        Bases(inputs.base_sources, inputs.base_records)
    )
    return base_issues.unionByName(
        audit.audit_board_registry(inputs.board_sources, inputs.board_captures)
    )
