"""Score documents by their likelihood under language models trained on the corpus."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reviewlens.llm.context_tree import UNITS_PER_BIT, ContextTree
from reviewlens.llm.lookups import DocumentBlocks, LookupResult, count_keys
from reviewlens.llm.tokens import Ragged, hashed_words
from reviewlens.sources.scratch import materialize_as_table

_END_TOKEN = 0
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
)


class Unigrams:
    """Baseline unigram model with additive smoothing over ``text`` words and an end token."""

    @classmethod
    def fit(cls, train_df: DataFrame, smoothing: float = 0.1) -> "Unigrams":
        """Fit the model by counting tokens in the training texts."""
        return cls(materialize_as_table(count_keys(train_df, _tokenize)), smoothing)

    def __init__(self, counts: DataFrame, smoothing: float) -> None:
        self.counts, self.smoothing = counts, smoothing
        self.n_tokens, self.n_distinct = self.counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

    def frequencies(self, tokens: DataFrame) -> DataFrame:
        """Return the training count of each token ``key`` as ``value``, or 0 if unseen."""
        joined_df = tokens.join(self.counts, "key", "left")
        return joined_df.selectExpr("key", "coalesce(count, 0) AS value")


def score_documents(
    docs: DataFrame, tree: ContextTree, baseline: Unigrams
) -> DataFrame:
    """Return ``doc_id`` and likelihood scores for the full ``text`` of each input row.

    ``score`` is the context tree's log10 probability of the text and its end marker.
    ``bits_per_byte`` is the equivalent code length per byte, counting the end marker as one byte.
    ``base_score`` is the baseline's log10 probability of the ``n_tokens`` tokens, of which
    ``n_known`` were seen in training.

    Null text is treated as empty, so only its end marker is scored. IDs may be null or duplicated,
    other columns are ignored, and empty input yields empty output. A tree with no training data
    scores eight bits per byte.
    """
    smoothing = baseline.smoothing
    smoothed_total = baseline.n_tokens + smoothing * (baseline.n_distinct + 1)

    def compute_scores(tokens: LookupResult, ngrams: LookupResult) -> dict:
        n_bits = ngrams.keys.totals(ngrams.values) / UNITS_PER_BIT
        return {
            "n_tokens": tokens.keys.lengths(),
            "n_known": tokens.keys.totals(tokens.values > 0),
            "base_score": tokens.keys.totals(
                np.log10((tokens.values + smoothing) / smoothed_total)
            ),
            "score": -n_bits * math.log10(2),
            "bits_per_byte": n_bits / ngrams.keys.lengths(),
        }

    blocks = DocumentBlocks(docs)
    tokens = blocks.values(_tokenize, baseline.frequencies)
    ngrams = blocks.values(tree.grams_of, tree.code_lengths)
    return blocks.apply(compute_scores, _SCORES_SCHEMA, tokens, ngrams).drop(
        "text_hash"
    )


def _tokenize(texts: pa.StringArray) -> Ragged:
    hashes, offsets = hashed_words(pc.ascii_lower(texts))
    return Ragged(
        np.insert(hashes, offsets[1:], _END_TOKEN), offsets + np.arange(len(offsets))
    )
