"""Likelihood ratio of two character-level Markov models, with n-gram count tables of any size.

Each n-gram packs a byte and its preceding context into one integer. Its *key* also stores the
order (the number of context bytes) in the high bits.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import broadcast_limit, make_text_udf
from reviewlens.llm.lookups import DocumentBlocks, LookupResult, count_keys
from reviewlens.llm.tokens import Ragged, byte_grams
from reviewlens.sources.scratch import materialize_as_table

_CLASS_LABELS = ("accepted", "rejected")
_ORDER_SHIFT = 56
_BYTES_PER_COUNT = 16
# Lookups need non-negative integers, so log ratios are fixed-point, offset by ``_ZERO_POINT``.
_UNITS_PER_NAT = 1 << 24
_ZERO_POINT = 512 * _UNITS_PER_NAT


class MarkovModel:
    """Variable-order Markov model with interpolated Witten-Bell smoothing.

    Built from n-gram counts of all orders. Predicts a character from its longest observed context.
    """

    def __init__(self, counts: pa.Table, order: int) -> None:
        self._order = order
        self._counts = pd.Series(counts["count"].to_numpy(), counts["key"].to_numpy())
        self._contexts = self._counts.groupby(self._counts.index // 256).agg(
            ["sum", "size"]
        )

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / 256)
        for order in range(self._order + 1):
            keys = _truncate_grams(ngrams, order)
            count = self._counts.reindex(keys, fill_value=0).to_numpy()
            total, num_successors = (
                self._contexts.reindex(keys >> 8, fill_value=0).to_numpy().T
            )
            escape_count = np.maximum(num_successors, 1)
            probability = (count + escape_count * probability) / (total + escape_count)
        return np.log(probability)


class LikelihoodRatio:
    """Score texts with two Markov models, fit on all accepted and all rejected examples.

    Both use the ASCII-lowercased ``text`` column, with no n-gram pruning. Counts within the
    ``BROADCAST_BYTES_CONF`` limit are shipped to the executors; larger ones stay in tables and are
    looked up per document block. Both strategies produce the same ratios.
    """

    def __init__(self, accepted: DataFrame, rejected: DataFrame, order: int) -> None:
        key_fn = partial(_keys_of_all_orders, order=order)
        self._order = order
        self._grams_of = partial(_lower_case_grams, order=order)
        self._counts = [
            materialize_as_table(count_keys(df, key_fn)) for df in (accepted, rejected)
        ]
        row_counts = [counts.count() for counts in self._counts]
        self.has_both_sides = all(row_counts)
        self._models = None
        if sum(row_counts) * _BYTES_PER_COUNT <= broadcast_limit(accepted):
            self._models = [
                MarkovModel(counts.toArrow(), order) for counts in self._counts
            ]

    def with_log_ratios(self, df: DataFrame) -> DataFrame:
        """Add the per-byte ``log_ratio`` (rejected over accepted) for each non-null ``text``."""
        return (
            self._looked_up(df) if self._models is None else self._computed_in_place(df)
        )

    def _computed_in_place(self, df: DataFrame) -> DataFrame:
        (accepted, rejected), extract_ngrams = self._models, self._grams_of

        def compute_log_ratios(texts: pa.StringArray) -> pa.Array:
            ngrams = extract_ngrams(texts)
            codes, uniques = pd.factorize(ngrams.values)
            log_ratios = rejected.log_probabilities(
                uniques
            ) - accepted.log_probabilities(uniques)
            scaled = np.rint(log_ratios * _UNITS_PER_NAT).astype(np.int64) + _ZERO_POINT
            return pa.array(
                _log_ratio_per_byte(LookupResult(ngrams, scaled[codes]))["log_ratio"]
            )

        return df.withColumn(
            "log_ratio", make_text_udf(compute_log_ratios, "double")("text")
        )

    def _looked_up(self, df: DataFrame) -> DataFrame:
        blocks = DocumentBlocks(
            df.select("text").distinct().withColumn("doc_id", F.col("text"))
        )
        ngram_log_ratios = blocks.values(self._grams_of, self._gains)
        ratios_df = blocks.apply(
            _log_ratio_per_byte, "log_ratio double", ngram_log_ratios
        )
        ratios_df = materialize_as_table(
            ratios_df.selectExpr("doc_id AS text", "log_ratio")
        )
        return df.join(ratios_df, "text").select(*df.columns, "log_ratio")

    def _gains(self, ngrams_df: DataFrame) -> DataFrame:
        """Return each distinct n-gram ``key`` with its last byte's log ratio as ``value``.

        Values are fixed-point. Each order is joined to the next lower order, with a fan-out of at
        most 256 n-grams per join key.
        """
        key = F.col("key")
        weights_df = materialize_as_table(self._weights(ngrams_df))
        prob_exprs = [
            f"{label}_own + {label}_escape * {label} AS {label}"
            for label in _CLASS_LABELS
        ]
        uniform = {label: F.lit(1 / 256) for label in _CLASS_LABELS}
        probs_df = (
            weights_df.where(key < 256)
            .withColumns(uniform)
            .selectExpr("key", *prob_exprs)
        )
        for order in range(1, self._order + 1):
            order_df = weights_df.where(F.shiftright(key, _ORDER_SHIFT) == order)
            order_df = order_df.withColumn("shorter", _truncate_grams(key, order - 1))
            lower_order_df = probs_df.withColumnRenamed("key", "shorter")
            probs_df = order_df.join(lower_order_df, "shorter").selectExpr(
                "key", *prob_exprs
            )
        scaled = F.rint((F.log("rejected") - F.log("accepted")) * _UNITS_PER_NAT).cast(
            "long"
        )
        return probs_df.select(key % (1 << _ORDER_SHIFT), scaled + _ZERO_POINT).toDF(
            "key", "value"
        )

    def _weights(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute per-class discounted probabilities and escape weights at every n-gram order.

        Each context's window partition has at most 256 rows, regardless of the context's frequency.
        """
        key_cols = (
            _truncate_grams(F.col("key"), order) for order in range(self._order + 1)
        )
        df = ngrams_df.select(
            F.explode(F.array(*key_cols)).alias("key"), F.lit(1).alias("asked")
        )
        for label, counts in zip(_CLASS_LABELS, self._counts):
            df = df.unionByName(counts.toDF("key", label), allowMissingColumns=True)
        sum_exprs = (F.sum(name).alias(name) for name in ("asked", *_CLASS_LABELS))
        context_window = Window.partitionBy(F.shiftright("key", 8))
        weights = {}
        for label in _CLASS_LABELS:
            escape_count = F.greatest(
                F.count_if(F.col(label) > 0).over(context_window), F.lit(1)
            )
            total = F.sum(label).over(context_window) + escape_count
            weights |= {
                f"{label}_own": F.col(label) / total,
                f"{label}_escape": escape_count / total,
            }
        weights_df = df.fillna(0).groupBy("key").agg(*sum_exprs).withColumns(weights)
        return weights_df.where("asked > 0").select("key", *weights)


def _log_ratio_per_byte(gains: LookupResult) -> dict:
    ngrams, scaled = gains
    return {
        "log_ratio": ngrams.totals(scaled - _ZERO_POINT)
        / _UNITS_PER_NAT
        / ngrams.lengths()
    }


def _truncate_grams(
    ngrams: np.ndarray | Column, order: np.ndarray | int
) -> np.ndarray | Column:
    return ngrams % (1 << 8 * (order + 1)) + (order << _ORDER_SHIFT)


def _lower_case_grams(texts: pa.StringArray, order: int) -> Ragged:
    return byte_grams(pc.ascii_lower(texts), order)


def _keys_of_all_orders(texts: pa.StringArray, order: int) -> Ragged:
    ngrams, offsets = _lower_case_grams(texts, order)
    return Ragged(
        _truncate_grams(ngrams[:, None], np.arange(order + 1)).ravel(),
        offsets * (order + 1),
    )
