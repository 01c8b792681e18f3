"""Evaluate predictions against human annotations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numbers import ratio_or_zero, total
from reviewlens.vocabulary import NO, YES


def aggregate_verdicts(annotations_df: DataFrame, key: str = "comment_id") -> DataFrame:
    """Count ``n_yes`` and ``n_no`` verdicts per key, and set ``actual`` if they are unanimous."""
    verdict = F.col("consensus_final")
    counts_df = (
        annotations_df.where(verdict.isin(YES, NO))
        .groupBy(key)
        .agg(
            F.count_if(verdict == YES).alias("n_yes"),
            F.count_if(verdict == NO).alias("n_no"),
        )
    )
    is_unanimous = F.least("n_yes", "n_no") == 0
    return counts_df.withColumn("actual", F.when(is_unanimous, F.col("n_yes") > 0))


def join_comment_verdicts(
    comments: DataFrame, annotations_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join deduplicated comments to their verdicts, evaluating ``columns`` at scan time."""
    deduplicated_df = comments.select("comment_id", *columns).dropDuplicates(
        ["comment_id"]
    )
    return deduplicated_df.join(aggregate_verdicts(annotations_df), "comment_id")


def confusion_matrix(annotated_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 of ``predicted`` on annotated rows."""
    predicted = F.col("predicted")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    matrix_df = annotated_df.groupBy(*keys).agg(
        total(F.col("n_yes") + F.col("n_no")).alias("n_annotated"),
        total("n_yes", predicted).alias("tp"),
        total("n_no", predicted).alias("fp"),
        total("n_yes", ~predicted).alias("fn"),
        total("n_no", ~predicted).alias("tn"),
    )
    return matrix_df.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def cohen_kappa(annotations_df: DataFrame) -> DataFrame:
    """Compute inter-rater agreement (Cohen's kappa) over the rows annotated by both raters."""
    rated_df = annotations_df.where(
        F.col("rater_a").isin(YES, NO) & F.col("rater_b").isin(YES, NO)
    )
    a_yes = F.col("rater_a") == YES
    b_yes = F.col("rater_b") == YES
    yes_rate_a = F.avg(a_yes.cast("int"))
    yes_rate_b = F.avg(b_yes.cast("int"))
    observed = F.avg((a_yes == b_yes).cast("int"))
    expected = yes_rate_a * yes_rate_b + (1 - yes_rate_a) * (1 - yes_rate_b)
    return rated_df.agg(
        F.count("*").alias("n_rated"),
        F.count_if(a_yes & b_yes).alias("both_yes"),
        F.count_if(a_yes & ~b_yes).alias("only_a"),
        F.count_if(~a_yes & b_yes).alias("only_b"),
        F.count_if(~a_yes & ~b_yes).alias("both_no"),
        observed.alias("observed"),
        expected.alias("expected"),
        F.try_divide(observed - expected, 1 - expected).alias("kappa"),
    )
