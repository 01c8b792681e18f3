"""Quality filtering: a rule-based base filter, then robust outlier detection per peer group."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.frames import (
    broadcast_if_small,
    restore_input_columns,
    stash_input_columns,
    text_column,
    make_text_udf,
)
from reviewlens.llm.robust import (
    chi_square_quantile,
    estimate_bytes,
    fit_mcd,
    squared_distance,
)
from reviewlens.llm.tokens import (
    Ragged,
    distinct,
    hashed_words,
    run_starts,
    utf8_bytes,
    window_hashes,
)
from reviewlens.sources.scratch import materialize_as_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

STATISTICS = {
    "n_words": "words between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW that occurs twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "letters A-Z",
    "n_non_letters": "ASCII digits and punctuation",
    "n_echoes": "words that equal the word before",
    "n_distinct_words": "different words",
}

# Maps each feature expression to its minimum standard deviation. Square root and log transforms
# stabilize the variance of the ratios. Length is excluded so that long documents aren't penalized.
FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_dup_lines / n_lines)": 0.13,
    "sqrt(n_repeat_words / n_words)": 0.16,
    "sqrt(n_capitals / word_chars)": 0.07,
    "sqrt(n_non_letters / word_chars)": 0.09,
    "sqrt(n_echoes / n_words)": 0.08,
    "ln(n_distinct_words) / ln(n_words)": 0.05,
}

_FAILS_BASE_FILTER = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
_BYTE_CLASSES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": set(SYMBOLS.encode()),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_non_letters": set((string.digits + string.punctuation).encode()),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full ``text``; all are 0 for null or blank text."""
    stats_udf = make_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    stats_df = stash_input_columns(docs, statistics=stats_udf(text_column()))
    return restore_input_columns(stats_df.select("*", "statistics.*"), *STATISTICS)


def fit_norms(stats_df: DataFrame, min_group_size: int = 50) -> DataFrame:
    """Fit a baseline per ``lang`` and ``source`` on all stored statistics passing the base filter.

    Groups with fewer than ``min_group_size`` such documents fall back to the language estimate,
    then the corpus estimate, or else get none. Null is treated as a regular language or source.
    """
    valid_df = stats_df.where(f"NOT ({_FAILS_BASE_FILTER})")
    levels = F.array(_group_key("lang", "source"), _group_key("lang"), _group_key())
    features = valid_df.select(
        F.explode(levels).alias("group"), _feature_vector().alias("x")
    )
    estimates = fit_mcd(materialize_as_table(features), list(FEATURES.values()))
    candidates = valid_df.select(levels.alias("levels")).distinct()
    candidates = candidates.select(
        F.col("levels")[0].alias("peers"),
        F.posexplode("levels").alias("level", "group"),
    )
    eligible = candidates.join(estimates.where(F.col("n") >= min_group_size), "group")
    most_specific = F.min_by(F.struct("center", "whitener"), "level").alias("estimate")
    return materialize_as_table(
        eligible.groupBy("peers").agg(most_specific).select("peers", "estimate.*")
    )


def with_verdicts(
    stats_df: DataFrame, baselines: DataFrame, false_positive_rate: float = 1e-6
) -> DataFrame:
    """Add ``base_failed``, the Mahalanobis ``distance`` from the peer baseline, and ``kept``.

    A document fails the base filter if it is too short (including null or blank) or too repetitive.
    Others are kept unless they exceed the cutoff for ``false_positive_rate``, assuming normally
    distributed peers. Documents with no baseline get a null distance and are kept. IDs are unused,
    so duplicate rows get the same result. Empty input gives empty output.
    """
    n_features = len(FEATURES)
    df = stash_input_columns(
        stats_df,
        peers=_group_key("lang", "source"),
        base_failed=F.expr(_FAILS_BASE_FILTER),
        x=F.when(~F.expr(_FAILS_BASE_FILTER), _feature_vector()),
    )
    df = df.join(
        broadcast_if_small(baselines, estimate_bytes(n_features)), "peers", "left"
    )
    df = df.withColumn("distance", F.round(F.sqrt(squared_distance(n_features)), 6))
    is_inlier = (
        F.coalesce("distance", F.lit(0))
        <= chi_square_quantile(1 - false_positive_rate, n_features) ** 0.5
    )
    labeled = df.withColumn("kept", ~F.col("base_failed") & is_inlier)
    return restore_input_columns(labeled, "base_failed", "distance", "kept")


def materialize_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``lang``, ``source`` and statistics as a narrow table for reuse."""
    keys = [F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    return materialize_as_table(
        with_statistics(docs).select("doc_id", *keys, *STATISTICS)
    )


def drop_outliers(docs: DataFrame) -> DataFrame:
    """Filter by ``with_verdicts`` using baselines fit on ``docs``, without shuffling any text."""
    baselines = fit_norms(materialize_statistics(docs))
    df = stash_input_columns(docs, text="text", lang="lang", source="source")
    return restore_input_columns(
        with_verdicts(with_statistics(df), baselines).where("kept")
    )


def _group_key(*col_names: str) -> Column:
    return F.xxhash64(
        F.to_json(F.array(F.lit(""), *(F.col(c).cast("string") for c in col_names)))
    )


def _feature_vector() -> Column:
    return F.expr(f"array({', '.join(FEATURES)})")


def _compute_statistics(texts: pa.StringArray) -> pa.StructArray:
    text_bytes = utf8_bytes(texts)
    words = hashed_words(texts)
    raw, counts = text_bytes.values.tobytes(), {}
    for name, byte_class in _BYTE_CLASSES.items():
        mask = raw.translate(bytes(byte in byte_class for byte in range(256)))
        counts[name] = text_bytes.totals(np.frombuffer(mask, bool))

    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(raw_lines.flatten())).to_numpy() > 0
    )
    codes = raw_lines.flatten().dictionary_encode().indices.to_numpy()
    lines = Ragged(codes, raw_lines.offsets.to_numpy()).where(has_word)
    counts |= {
        "n_words": words.lengths(),
        "n_lines": lines.lengths(),
        "n_dup_lines": lines.lengths() - _count_distinct(lines),
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        "n_echoes": words.totals(
            ~run_starts(words.values) & ~run_starts(words.owners())
        ),
        "n_distinct_words": _count_distinct(words),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _count_distinct(lists: Ragged) -> np.ndarray:
    return np.array([len(distinct(lists.at(i))) for i in range(len(lists.bounds) - 1)])


def _in_repeated_window(words: Ragged) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    window_keys = (window_hashes(words, REPEAT_WINDOW) ^ words.owners())[starts]
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(~run_starts(window_keys[order]))
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices - 1])]
    ]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered
