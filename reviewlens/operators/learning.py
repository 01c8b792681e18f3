"""Distributed bag-of-words models built on Spark ML.

Terms are hashed into a fixed number of features, so the vocabulary never has to be collected.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import top_n_per_group
from reviewlens.sources.scratch import materialize

# Gradients are summed in task completion order; rounding hides the resulting floating-point noise.
_SCORE_DECIMALS = 6
_MAX_ITERATIONS = 40

Scorer = Callable[[DataFrame], DataFrame]


def unigrams_and_bigrams(tokens: Column | str) -> Column:
    """Return the distinct unigrams and bigrams; bigrams distinguish "no need" from "need"."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.array_union(
        tokens, F.zip_with(tokens, next_tokens, lambda a, b: F.concat_ws(" ", a, b))
    )


def fit_scorer(examples: DataFrame, n_features: int, penalty: float) -> Scorer:
    """Fit a logistic regression that predicts ``actual`` from ``terms``.

    Returns a function that adds the predicted probability, ``score``, to a DataFrame with ``terms``.
    ``penalty`` is the L2 regularization weight relative to the summed loss, so its effect
    decreases as the training set grows.
    """
    n_examples, n_positive = examples.selectExpr("count(*)", "count_if(actual)").first()
    if n_positive in (0, n_examples):
        return lambda df: df.withColumn(
            "score", F.lit((n_positive + 1) / (n_examples + 2))
        )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    features_df = hashing_tf.transform(examples)
    training_df = materialize(
        features_df.selectExpr("features", "int(actual) AS label")
    )
    estimator = LogisticRegression(
        regParam=penalty / n_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(training_df).setRawPredictionCol("").setPredictionCol("")
    score = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DECIMALS).alias(
        "score"
    )
    return lambda df: model.transform(hashing_tf.transform(df)).select(
        *df.columns, score
    )


def get_top_cluster_terms(
    clustered: DataFrame, weight_col: str, n_terms: int
) -> DataFrame:
    """Return each cluster's ``top_terms`` (frequent in it, rare elsewhere) by descending score."""
    term_scores = (
        clustered.select("cluster", weight_col, F.explode("terms").alias("term"))
        .groupBy("cluster", "term")
        .agg(F.sum(weight_col).alias("uses"))
        .selectExpr(
            "cluster",
            "term",
            "uses / sum(uses) OVER (PARTITION BY term) * uses AS merit",
        )
    )
    top_terms = top_n_per_group(
        term_scores, ["cluster"], [F.desc("merit"), "term"], n_terms
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("position", "term")))["term"]
    return top_terms.groupBy("cluster").agg(sorted_terms.alias("top_terms"))
