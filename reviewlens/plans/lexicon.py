"""Lexicon diagnostics: label overlap, false positives and missing keywords."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.keywords import extract_matches, matches_any
from reviewlens.functions.labels import label_categories
from reviewlens.functions.numbers import percent
from reviewlens.functions.text import words
from reviewlens.operators.tagging import with_category, with_labels
from reviewlens.operators.validation import aggregate_verdicts
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.scratch import materialize

# With this many counters, a frequent-items sketch's error is at most 0.03% of all occurrences.
_SKETCH_COUNTERS = 10_000


def taxonomy_agreement(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the distribution of comments over label categories for each first-match category."""
    tagged = with_category(
        with_labels(Study(spark, data_dir).untagged_comments, scope.labels)
    )
    sorted_categories = F.sort_array(label_categories("labels")).alias("others")
    combination_counts = (
        tagged.select(
            "comment_id",
            F.col("category").alias("first_match_category"),
            sorted_categories,
        )
        .distinct()
        .groupBy("first_match_category", "others")
        .count()
    )
    category_total = F.sum("count").over(Window.partitionBy("first_match_category"))
    return (
        combination_counts.withColumn("in_category", category_total)
        .withColumn("label_category", F.explode("others"))
        .groupBy("first_match_category", "label_category")
        .agg(
            F.sum("count").alias("n_comments"),
            percent(F.sum("count"), F.max("in_category")).alias("pct"),
        )
    )


def label_cooccurrence(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return co-occurring label pairs with their Jaccard similarity and lift.

    Comments are pre-aggregated by label set, so only the distinct sets, each bounded by the
    lexicon size, are exploded into pairs.
    """
    tagged = with_labels(Study(spark, data_dir).untagged_comments, sorted(scope.labels))
    comments = tagged.select("comment_id", "labels").distinct()
    label_sets = materialize(comments.groupBy("labels").count())
    # Include self-pairs, which give the total comment count for each label.
    pairs = (
        label_sets.selectExpr("labels", "count", "posexplode(labels) AS (at, label_a)")
        .selectExpr(
            "label_a",
            "explode(slice(labels, at + 1, size(labels))) AS label_b",
            "count",
        )
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("n_both"))
    )
    label_total = F.max(F.when(F.col("label_a") == F.col("label_b"), F.col("n_both")))
    n_both, n_a, n_b = (F.col(c).cast("double") for c in ("n_both", "n_a", "n_b"))
    lift = n_both * label_sets.agg(F.sum("count")).scalar() / (n_a * n_b)
    return (
        pairs.withColumn("n_a", label_total.over(Window.partitionBy("label_a")))
        .withColumn("n_b", label_total.over(Window.partitionBy("label_b")))
        .where("label_a != label_b")
        .withColumns({"jaccard": n_both / (n_a + n_b - n_both), "lift": lift})
    )


def lexicon_candidate_words(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    min_comments: int = 5,
) -> DataFrame:
    """Score words by odds ratio as indicators of refactoring requests that the lexicon misses."""
    study = Study(spark, data_dir, scope)
    unflagged_comments = (
        study.untagged_comments.where(~matches_any("body", scope.labels))
        .select("comment_id", "body")
        .dropDuplicates(["comment_id"])
        .join(
            aggregate_verdicts(study.table("comment_annotations")), "comment_id", "left"
        )
    )
    # Append an empty-string sentinel to each comment's words so that its counts give the totals.
    word = F.explode(F.array_append(F.array_distinct(words("body")), ""))
    word_counts = materialize(
        unflagged_comments.select(word.alias("word"), "actual")
        .groupBy("word")
        .agg(
            F.count_if("actual").alias("n_yes"),
            F.count_if(~F.col("actual")).alias("n_no"),
            F.count("*").alias("n_unflagged"),
        )
        .where(F.col("n_yes") + F.col("n_no") >= min_comments)
    )
    totals = word_counts.where("word = ''").select(F.struct("n_yes", "n_no")).scalar()
    positive_odds, negative_odds = (
        (F.col(c) + 0.5) / (totals[c] - F.col(c) + 0.5) for c in ("n_yes", "n_no")
    )
    return word_counts.where("word != ''").select(
        "word",
        "n_yes",
        "n_no",
        (positive_odds / negative_odds).alias("odds_ratio"),
        "n_unflagged",
    )


def approx_frequent_trigger_words(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    min_share: float = 0.005,
) -> DataFrame:
    """Estimate the most frequent trigger words, to expose false positives such as "address".

    Tasks shuffle fixed-size sketches instead of full vocabularies. The cutoff is 90% of
    ``min_share``, so sketch error cannot exclude a word that meets the threshold.
    """
    single_word_labels = [label for label in scope.labels if " " not in label]
    triggers = Study(spark, data_dir).untagged_comments.select(
        F.explode(extract_matches("body", single_word_labels)).alias("word")
    )
    cutoff = 0.9 * min_share
    top_words = triggers.selectExpr(
        f"approx_top_k(lower(word), {int(2 / cutoff)}, {_SKETCH_COUNTERS}) AS frequent",
        "count(*) AS n_triggers",
    )
    return (
        top_words.select(F.inline("frequent"), "n_triggers")
        .where(F.col("count") >= cutoff * F.col("n_triggers"))
        .selectExpr("item AS word", "count AS approx_count")
    )
