"""ML models that complement the keyword rules: classification, forecasting and clustering."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.keywords import matches_any
from reviewlens.functions.numbers import percent
from reviewlens.functions.text import prose_sentences, words
from reviewlens.operators import detections, outcomes
from reviewlens.operators.clustering import with_cluster
from reviewlens.operators.learning import (
    fit_scorer,
    get_top_cluster_terms,
    unigrams_and_bigrams,
)
from reviewlens.operators.prevalence import with_author_kind
from reviewlens.operators.ranking import top_n, with_position
from reviewlens.operators.skew import KeyFilter, skew_join
from reviewlens.operators.tagging import classify_flagged
from reviewlens.operators.validation import confusion_matrix, join_comment_verdicts
from reviewlens.plans.detections import pending_detector_work
from reviewlens.plans.study import Study
from reviewlens.scope import DEFAULT_SCOPE, Scope
from reviewlens.sources.bundles import publish_bundle
from reviewlens.sources.scratch import materialize, new_scratch_path
from reviewlens.vocabulary import OTHER_CATEGORY

# Hold out one in five labelled items as the test set.
_HOLDOUT_MODULUS = 5

# Extra stop words that convey a request's politeness or severity but not its topic.
_COURTESY_WORDS = (
    "please",
    "maybe",
    "perhaps",
    "let",
    "consider",
    "nit",
    "minor",
    "major",
    "note",
)


def learned_suggestion_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    n_features: int = 2**17,
) -> DataFrame:
    """Job: train a refactoring-request classifier on human consensus labels and score all comments.

    The scores are published with the held-out precision, recall and F1 of both the model and the
    keyword flag. Unigrams and bigrams are hashed into ``n_features`` buckets.
    """
    output_dir = output_dir or new_scratch_path(spark, "classifier")
    study = Study(spark, data_dir, scope)
    annotations = study.table("comment_annotations")
    annotated = KeyFilter(annotations.select("comment_id")).thin(
        study.untagged_comments
    )
    labelled = materialize(
        join_comment_verdicts(annotated, annotations, "body")
        .select(
            "comment_id", "body", "actual", _assign_split("comment_id").alias("split")
        )
        .dropna(subset="actual")
    )
    train_df = _with_text_features(labelled.where("split = 'train'"))
    scorer = fit_scorer(train_df, n_features=n_features, penalty=2.0)
    predicted = F.col("score") >= 0.5

    # Score before deduplicating and joining, so that only ids and scores are shuffled.
    scores = (
        scorer(_with_text_features(study.untagged_comments))
        .select("comment_id", "score")
        .distinct()
        .join(labelled.select("comment_id", "actual"), "comment_id", "left")
        .select(
            "comment_id", _assign_split("comment_id").alias("split"), "actual", "score"
        )
        .withColumn("predicted", predicted)
    )
    keyword_match = matches_any("body", scope.labels)
    predictions_by_method = F.create_map(
        F.lit("model"), predicted, F.lit("keywords"), keyword_match
    )
    test_predictions = scorer(
        _with_text_features(labelled.where("split = 'test'"))
    ).select(
        F.explode(predictions_by_method).alias("method", "predicted"),
        F.expr("int(actual) AS n_yes"),
        F.expr("int(NOT actual) AS n_no"),
    )
    outputs = {
        "scores": scores,
        "held_out_metrics": confusion_matrix(test_predictions, "method"),
    }
    bundle = publish_bundle(outputs, f"{output_dir}/suggestion_classifier")
    bundle.log("held_out_metrics")
    return bundle.read("scores")


def learned_application_forecast(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict each suggestion's probability of being confirmed, to prioritise detector runs.

    The model is trained on the PRs already analysed. Features describe the comment, its PR and the
    number of follow-up commits; detector output supplies only the labels.
    """
    study = Study(spark, data_dir, scope)
    enriched_comments = with_author_kind(
        classify_flagged(study.untagged_comments, scope.labels)
    )
    feature_cols = ("agent", "language", "merged", "category", "declared_type")
    followups = study.followups(
        "comment_path", *feature_cols, comments=enriched_comments
    )
    suggestions = outcomes.with_confirmation(followups.counts(), followups, study.runs)
    results = detections.run_results(followups.commented_prs.thin(study.runs))
    analysed_prs = results.selectExpr("pr_id", "true AS is_analysed").distinct()
    features = {
        **{name: F.col(name) for name in feature_cols},
        "followed": F.col("n_followups") > 0,
        "followups": F.floor(F.log2(F.col("n_followups") + 1)),
        "extension": F.regexp_extract("comment_path", r"\.(\w+)\z", 1),
    }
    terms = (F.format_string(f"{name}=%s", value) for name, value in features.items())
    features_df = materialize(
        skew_join(suggestions, analysed_prs, ["pr_id"], "left")
        .withColumn("actual", F.when(F.col("is_analysed"), F.col("is_confirmed")))
        .withColumns({"split": _assign_split("pr_id"), "terms": F.array(*terms)})
        .select("comment_id", "pr_id", "split", "actual", "terms")
    )
    scorer = fit_scorer(
        features_df.where("split = 'train'"), n_features=2**14, penalty=1.0
    )
    return scorer(features_df).drop("terms")


def detector_priority_queue(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank the PRs pending analysis by their expected number of confirmed refactorings."""
    pr_forecasts = (
        learned_application_forecast(spark, data_dir, scope)
        .groupBy("pr_id")
        .agg(
            F.count("*").alias("n_suggestions"),
            # Decimal sums are order-independent, which keeps the ranking deterministic.
            F.sum(F.col("score").cast("decimal(7, 6)"))
            .cast("double")
            .alias("expected_confirmed"),
        )
    )
    queue = (
        pending_detector_work(spark, data_dir, scope)
        .select("pr_id", "full_name", "number")
        .join(pr_forecasts, "pr_id", "left")
        .fillna(0, ["n_suggestions", "expected_confirmed"])
    )
    return with_position(queue, [F.desc("expected_confirmed"), "pr_id"])


def uncategorized_comment_topics(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    n_topics: int = 20,
    n_terms: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Cluster uncategorized flagged comments into topics, as candidates for new categories.

    Clustering uses the sentences that match a keyword, with code and stop words removed; identical
    token sequences are aggregated first. Each topic includes its size, its most distinctive terms
    and an example comment with its most frequent token sequence.
    """
    comments = classify_flagged(Study(spark, data_dir).untagged_comments, scope.labels)
    matched_sentences = F.filter(
        prose_sentences("body"), lambda text: matches_any(text, scope.labels)
    )
    tokenized = comments.where(F.col("category") == OTHER_CATEGORY).select(
        "comment_id", words(F.array_join(matched_sentences, " ")).alias("words")
    )
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *_COURTESY_WORDS]
    weighted_documents = materialize(
        StopWordsRemover(
            inputCol="words", outputCol="kept", stopWords=stop_words, caseSensitive=True
        )
        .transform(tokenized.distinct())
        .groupBy("kept")
        .agg(F.count("*").alias("n"), F.min("comment_id").alias("example"))
        .select(unigrams_and_bigrams("kept").alias("terms"), "n", "example")
    )
    clustered = materialize(
        with_cluster(weighted_documents, "n", n_topics, n_features=2**14, seed=seed)
    )
    topics = clustered.groupBy("cluster").agg(
        F.sum("n").alias("n_comments"),
        F.max(F.struct("n", "example"))["example"].alias("example_comment_id"),
    )
    topics_with_terms = topics.join(
        get_top_cluster_terms(clustered, "n", n_terms), "cluster", "left"
    )
    return top_n(
        topics_with_terms, [F.desc("n_comments"), "example_comment_id"], n_topics
    ).select(
        F.col("position").alias("topic"),
        "n_comments",
        percent("n_comments", clustered.agg(F.sum("n")).scalar()).alias("pct"),
        F.concat_ws(";", "top_terms").alias("top_terms"),
        "example_comment_id",
    )


def _with_text_features(comments: DataFrame) -> DataFrame:
    return comments.withColumn("words", words("body")).withColumn(
        "terms", unigrams_and_bigrams("words")
    )


def _assign_split(key: str) -> Column:
    return (
        F.when(F.isnull("actual"), "unlabelled")
        .when(F.col(key) % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
