"""Classification of incident reports by their description, to speed up triage on a busy day.

The model is naive Bayes, stored as a sparse table of observed word-category pairs. Each category's word
frequencies are smoothed towards the corpus frequencies. An unseen word then has the same penalty in every category,
so a report is scored only against categories it shares a word with, regardless of vocabulary size or category count.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    upper,
    zeroifnull,
)

from muster.functions.text import all_matches, tidy
from muster.functions.times import utc_date
from muster.operators.joins import lookup_join
from muster.session import checkpoint

# Smoothing weight of a category's word frequencies relative to the corpus frequencies.
OWN_ODDS = 2.0


def predict_categories(reports_df: DataFrame, training_cutoff: date) -> DataFrame:
    """Train on the categorized reports created before ``training_cutoff`` and predict a category for all others.

    Newer reports are excluded from training because their categories are still being corrected. Reports without a
    description are dropped. If there is no training data, the suggested category and confidence are null.
    """
    tokenized_df = checkpoint(
        reports_df.where(tidy("description").isNotNull()).select(
            monotonically_increasing_id().alias("report"),
            "base_id",
            "record_id",
            tidy("category").alias("category"),
            # Count each word once per report, so one very long description cannot outweigh a whole category.
            array_distinct(
                all_matches(lower(upper("description")), r"[\p{L}\p{N}]+")
            ).alias("words"),
            (
                tidy("category").isNotNull()
                & (utc_date("created_at") < training_cutoff)
            ).alias("trains"),
        )
    )
    training_df = tokenized_df.where("trains")
    inference_df = tokenized_df.where("trains IS NOT TRUE")
    category_stats_df = checkpoint(
        training_df.groupBy("category").agg(
            count("*").alias("reports"), F.sum(size("words")).alias("size")
        )
    )
    totals_df = category_stats_df.selectExpr(
        "sum(reports)", "sum(size)", "max(struct(reports, category))"
    )
    n_reports, n_words, majority_class = totals_df.first()
    passthrough_cols = ["base_id", "record_id", "category AS given_category"]
    if majority_class is None:
        return inference_df.selectExpr(
            *passthrough_cols,
            "string(NULL) AS suggested_category",
            "double(NULL) AS confidence"
        )

    words_df = inference_df.select("report", explode("words").alias("word"))
    scores_df = (
        lookup_join(
            words_df,
            _compute_log_likelihood_ratios(training_df, category_stats_df, n_words),
            ["word"],
            "inner",
        )
        .groupBy("report", "category", "reports")
        .agg((log("reports") + F.sum("evidence")).alias("score"))
    )
    report_scores_df = scores_df.groupBy("report").agg(
        F.max(struct("score", "category")).alias("best"),
        sort_array(collect_list("score")).alias("scores"),
        F.sum("reports").alias("compared"),
    )
    # Without any word evidence, the majority class is the most likely.
    fallback = struct(
        log(lit(majority_class.reports)).alias("score"),
        lit(majority_class.category).alias("category"),
    )
    best_score = col("best.score")
    unscored_mass = (n_reports - zeroifnull("compared")) * exp(-best_score)
    normalizer = aggregate(
        coalesce("scores", array()),
        unscored_mass,
        lambda acc, score: acc + exp(score - best_score),
    )
    return (
        inference_df.join(report_scores_df, "report", "left")
        .withColumn("best", greatest("best", fallback))
        .withColumn("confidence", least(1 / normalizer, lit(1.0)))
        .selectExpr(
            *passthrough_cols, "best.category AS suggested_category", "confidence"
        )
    )


def _compute_log_likelihood_ratios(
    training_df: DataFrame, category_stats_df: DataFrame, n_words: int
) -> DataFrame:
    """Compute the log-likelihood ratio of each observed word-category pair against a category without that word.

    The ratio is cast to decimal so that its sums do not depend on row order.
    """
    counts_df = (
        training_df.select("category", explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    corpus_freq_df = counts_df.groupBy("word").agg(
        (F.sum("count") / n_words).alias("share")
    )
    log_ratio = log1p(OWN_ODDS * col("count") / col("size") / col("share")).cast(
        "decimal(18, 12)"
    )
    word_stats_df = lookup_join(
        lookup_join(counts_df, corpus_freq_df, ["word"]),
        category_stats_df,
        ["category"],
    )
    return word_stats_df.select(
        "word", "category", "reports", log_ratio.alias("evidence")
    )
