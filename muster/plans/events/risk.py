"""Predict signup cancellations so that hosts can target reminders and decide how much to overbook."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    isnotnull,
    lit,
    log1p,
    lower,
    signum,
    try_parse_url,
    zeroifnull,
)

from muster.functions.text import tidy
from muster.functions.times import utc_date
from muster.operators.joins import lookup_join
from muster.operators.small import broadcast_if_small
from muster.plans.events.signups import CANCELLED, get_form_answer
from muster.session import checkpoint

REGULARIZATION = 0.01
MAX_ITERATIONS = 30

# Shrinks each referring site's effect towards zero, roughly equivalent to a prior of twenty signups with no net residual.
SITE_SHRINKAGE = 4.0


def predict_cancellation_risk(signups: DataFrame, run_date: date) -> DataFrame:
    """Fit a logistic regression on sessions before ``run_date`` and score signups for sessions on or after it.

    The log-odds are then adjusted per referring site, based on that site's residuals.
    If the training data has only one class, every signup gets the historical cancellation rate (zero if it is empty).
    """
    features = _numeric_features()
    site = coalesce(lower(try_parse_url("referrer__url", lit("HOST"))), lit(""))
    features_df = signups.withColumns({**features, "site": site})
    is_past = utc_date("utc_start_date") < run_date
    upcoming_df = features_df.where(~is_past)

    # The features have low cardinality, so any number of signups aggregates to a small weighted training set.
    training_df = checkpoint(
        features_df.where(is_past & isnotnull("status"))
        .groupBy(
            *features,
            "site",
            (col("status") == CANCELLED).cast("double").alias("label")
        )
        .agg(count("*").alias("weight"))
    )
    base_rate = (
        training_df.agg(expr("sum(label * weight) / sum(weight)")).first()[0] or 0.0
    )
    if base_rate in (0.0, 1.0):
        return upcoming_df.select(
            "signup_id", "event_id", lit(base_rate).alias("cancel_probability")
        )

    log_odds = _fit_log_odds(training_df, list(features))
    return lookup_join(
        upcoming_df,
        broadcast_if_small(_estimate_site_effects(training_df, _sigmoid(log_odds))),
        ["site"],
    ).select(
        "signup_id",
        "event_id",
        _sigmoid(log_odds + zeroifnull("site_effect")).alias("cancel_probability"),
    )


def _numeric_features() -> dict[str, Column]:
    """Return the features available at signup time, excluding the referring site.

    Lead time is log-scaled so that outliers caused by incorrect dates do not distort the fit.
    """
    lead_days = datediff(utc_date("utc_start_date"), utc_date("utc_created_date"))
    return {
        "lead": zeroifnull(signum(lead_days) * log1p(F.abs(lead_days))),
        "lead_unknown": lead_days.isNull().cast("int"),
        "has_organization": tidy(get_form_answer("Organization"))
        .isNotNull()
        .cast("int"),
        "gave_phone": tidy("phone_number_at_signup").isNotNull().cast("int"),
    }


def _fit_log_odds(training_df: DataFrame, feature_names: list[str]) -> Column:
    """Fit the model and return its log-odds expression, so scoring avoids vector assembly and model serialization."""
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
    ).fit(assembled_df)
    coefficients = model.coefficients.toArray().tolist()
    return sum(
        (coef * col(name) for name, coef in zip(feature_names, coefficients)),
        lit(model.intercept),
    )


def _estimate_site_effects(training_df: DataFrame, probability: Column) -> DataFrame:
    """Estimate a per-site intercept with one Newton step: the residual sum divided by the regularized variance."""
    residual_sum = F.sum(col("weight") * (col("label") - probability))
    variance = F.sum(col("weight") * probability * (1 - probability))
    return training_df.groupBy("site").agg(
        (residual_sum / (variance + SITE_SHRINKAGE)).alias("site_effect")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
