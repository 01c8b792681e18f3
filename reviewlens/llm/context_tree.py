"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision is identified by the preceding
bits of the byte and has its own context tree over the preceding bytes. A *node* key stores the
context in its high bytes and the decision in its low byte. Each node mixes its Krichevsky-Trofimov
(KT) estimate with its children's prediction, weighted by their likelihoods on the training text.
The tree is frozen after training.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewlens.llm.lookups import count_keys
from reviewlens.llm.tokens import Ragged, byte_grams
from reviewlens.sources.scratch import materialize_as_table

# Code lengths are fixed-point integers at this scale, so sums are exact and order-independent.
UNITS_PER_BIT = 1 << 24
_TRUNK_DEPTH = 1
_TRUNK_NODES = 1 << 8 * (_TRUNK_DEPTH + 1)
_GRAMS_PER_GROUP = 50_000


class _TreeLevel(NamedTuple):
    """The nodes at one depth, with their bit counts and their children's log probability."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None


class ContextTree:
    """Predicts each UTF-8 byte of ASCII-lowercased ``text`` from up to ``depth`` preceding bytes.

    The n-gram counts stay in a distributed table. The subtrees under each two-byte context are
    weighted independently, and only the levels above them (the trunk, at most 65,536 nodes) are
    collected to the driver. A subtree has at most ``256 ** (depth - 1)`` n-grams, regardless of
    how often its context occurs.

    ``counts`` holds the full model state. Write it to save the model, and pass it to the
    constructor to restore it.
    """

    @classmethod
    def fit(cls, train_df: DataFrame, depth: int = 4) -> "ContextTree":
        """Fit the model by counting the byte n-grams in the training texts."""
        counts = count_keys(train_df, partial(_lower_case_grams, depth=depth))
        return cls(materialize_as_table(counts), depth)

    def __init__(self, counts: DataFrame, depth: int) -> None:
        if not _TRUNK_DEPTH < depth <= 6:
            raise ValueError("The depth must be 2 to 6 bytes")
        self.counts, self._depth = counts, depth
        self.grams_of = partial(_lower_case_grams, depth=depth)
        parallelism = counts.sparkSession.sparkContext.defaultParallelism
        self._n_groups = max(parallelism, self.counts.count() // _GRAMS_PER_GROUP)

        def compute_subtree_stats(ngrams: pa.Table) -> pa.Table:
            levels = [
                _evaluate_subtrees(ngrams, bit_index, depth)[0]
                for bit_index in range(8)
            ]
            return pa.table(
                list(map(np.concatenate, zip(*levels))), list(_TreeLevel._fields)
            )

        subtree_stats = self._by_branch(self.counts).applyInArrow(
            compute_subtree_stats,
            "nodes long, zeros double, ones double, log_children double",
        )
        self._trunk = _trunk(
            subtree_stats.groupBy("nodes").sum(*_TreeLevel._fields[1:]).toArrow()
        )

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return the code length of the last byte of each distinct n-gram ``key``.

        The ``value`` column holds the length in bits, scaled by ``UNITS_PER_BIT``.
        """
        depth, (trunk_prob, trunk_residual) = self._depth, self._trunk

        def compute_code_lengths(ngrams: pa.Table) -> pa.Table:
            keys = ngrams["key"].to_numpy()
            n_bits = np.zeros(len(keys))
            for bit_index in range(8):
                _, mixture_prob, residual_weight = _evaluate_subtrees(
                    ngrams, bit_index, depth
                )
                nodes, bits = _get_contexts_and_bits(keys, bit_index)
                nodes %= _TRUNK_NODES
                n_bits -= np.log2(
                    trunk_prob[bits, nodes]
                    + trunk_residual[nodes] * (mixture_prob + residual_weight / 2)
                )
            scaled_lengths = np.rint(n_bits * UNITS_PER_BIT).astype(np.int64).clip(1)
            return pa.table({"key": keys, "value": scaled_lengths}).filter(
                pc.equal(ngrams["count"], 0)
            )

        combined_counts = self.counts.unionByName(
            ngrams.selectExpr("key", "0L AS count")
        )
        return self._by_branch(combined_counts).applyInArrow(
            compute_code_lengths, "key long, value long"
        )

    def _by_branch(self, ngrams: DataFrame) -> GroupedData:
        subtree_key = F.shiftright("key", 8) % _TRUNK_NODES
        group_id = F.pmod(F.xxhash64(subtree_key), F.lit(self._n_groups))
        return ngrams.withColumn("group", group_id).groupBy("group")


def _lower_case_grams(texts: pa.StringArray, depth: int) -> Ragged:
    return byte_grams(pc.ascii_lower(texts), depth)


def _get_contexts_and_bits(
    keys: np.ndarray, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deepest context node and the bit at ``bit_index`` of each n-gram's last byte."""
    return keys & ~255 | (keys & 255 | 256) >> 8 - bit_index, keys >> 7 - bit_index & 1


def _evaluate_subtrees(
    ngrams: pa.Table, bit_index: int, depth: int
) -> tuple[_TreeLevel, np.ndarray, np.ndarray]:
    nodes, bits = _get_contexts_and_bits(ngrams["key"].to_numpy(), bit_index)
    counts = ngrams["count"].to_numpy()
    nodes, node_indices = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(node_indices, counts * (1 - bits))
    ones = np.bincount(node_indices, counts * bits)
    return _mix_levels(
        _TreeLevel(nodes, zeros, ones, None),
        range(depth, _TRUNK_DEPTH, -1),
        node_indices,
        bits,
    )


def _trunk(node_stats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each trunk node's contribution to the bit probabilities, and its residual weight.

    The contribution includes that of the root.
    """
    nodes, *columns = (column.to_numpy() for column in node_stats.columns)
    dense = np.zeros((len(columns), _TRUNK_NODES))
    dense[:, nodes] = columns
    node_indices = np.arange(_TRUNK_NODES)
    depths = range(_TRUNK_DEPTH, -1, -1)
    _, mixture_prob, residual_weight = _mix_levels(
        _TreeLevel(node_indices, *dense), depths, node_indices, np.array([[0], [1]])
    )
    return mixture_prob, residual_weight


def _mix_levels(
    level: _TreeLevel, depths: range, node_indices: np.ndarray, bits: np.ndarray
) -> tuple[_TreeLevel, np.ndarray, np.ndarray]:
    """Weight the nodes at each depth and mix their estimates of ``bits``, bottom-up.

    Starts from the nodes at ``node_indices``. Returns the parent level, the accumulated mixture
    probability, and the residual weight for deeper nodes.
    """
    mixture_prob, residual_weight = 0.0, 1.0
    for depth in depths:
        nodes, zeros, ones, log_children = level
        log_kt = _kt_log_probability(zeros, ones)
        if log_children is None:
            log_weighted, log_odds = log_kt, np.full(len(nodes), np.inf)
        else:
            log_weighted = np.logaddexp(log_kt, log_children) - math.log(2)
            log_odds = log_kt - log_children
        node_weight, child_weight = (
            np.exp(-np.logaddexp(0, odds))[node_indices]
            for odds in (-log_odds, log_odds)
        )
        kt_estimate = (
            np.where(bits, ones[node_indices], zeros[node_indices]) + 0.5
        ) / (zeros + ones + 1)[node_indices]
        mixture_prob = node_weight * kt_estimate + child_weight * mixture_prob
        residual_weight = child_weight * residual_weight
        parents, parent_indices = np.unique(
            nodes & (1 << 8 * depth) - 1, return_inverse=True
        )
        level = _TreeLevel(
            parents,
            *(np.bincount(parent_indices, x) for x in (zeros, ones, log_weighted)),
        )
        node_indices = parent_indices[node_indices]
    return level, mixture_prob, residual_weight


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    unique_args, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    log_gammas = np.fromiter(map(math.lgamma, unique_args), float)[inverse].reshape(
        3, -1
    )
    return log_gammas[0] + log_gammas[1] - log_gammas[2] - math.log(math.pi)
