"""Predefined event queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.plans.events import risk, signups
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs, InputSource


def event_session_summary(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count signups, cancellations and distinct people per event session, with a total row per event."""
    return signups.summarize_sessions(
        signups.build_roster_rows(Inputs(spark, data_dir).event_signups)
    )


def signup_cancellation_risk(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict the cancellation probability of each upcoming signup with a model trained on past sessions."""
    return risk.predict_cancellation_risk(
        Inputs(spark, data_dir).event_signups, run_date
    )
