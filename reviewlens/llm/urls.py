"""URL filtering with explicit rules, falling back to a character-level likelihood ratio classifier.

One Markov model is trained on allowed URLs and another on blocked URLs. Their per-character
log-likelihood ratio is calibrated on held-out URLs to give the probability that a URL should be
blocked. The models operate on UTF-8 bytes, with A-Z lowercased and the scheme stripped.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.frames import (
    restore_input_columns,
    stash_input_columns,
    text_column,
)
from reviewlens.llm.markov import LikelihoodRatio

ALLOW, BLOCK = "allow", "block"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CALIBRATION_FOLDS = 5
_CALIBRATION_DIGITS = 2


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel:
    """A classifier trained on ``examples`` with ``url`` and ``verdict``; null verdicts are ignored.

    A hash-based 20% split is held out for calibration, and all n-grams in the rest are counted.
    Unless both classes occur in both splits, the model is uncalibrated and blocks nothing.
    """

    def __init__(self, examples: DataFrame, order: int = 5) -> None:
        labeled_df = examples.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
            _strip_scheme().alias("text"), (F.col("verdict") == BLOCK).alias("blocked")
        )
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        allowed_df, blocked_df = (
            labeled_df.where(~is_held_out).where(s) for s in ("NOT blocked", "blocked")
        )
        self.ratio = LikelihoodRatio(allowed_df, blocked_df, order)
        scored_df = self.ratio.with_log_ratios(labeled_df.where(is_held_out))
        # Safe to collect: per-character log ratios span a few dozen units, or a few thousand bins.
        histogram = scored_df.groupBy(
            F.round("log_ratio", _CALIBRATION_DIGITS), "blocked"
        ).count()
        bins = np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
        has_both_classes = self.ratio.has_both_sides and len(set(bins[1])) == 2
        self.calibration = _fit_platt_scaling(*bins) if has_both_classes else None

    def block_probability(self, log_ratio: Column) -> Column:
        """Convert a log ratio to a block probability, or null if the model is uncalibrated."""
        if self.calibration is None:
            return F.lit(None).cast("double")
        slope, intercept = self.calibration
        return 1 / (1 + F.exp(-(slope * log_ratio + intercept)))


def with_rule_verdicts(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` and its ``verdict``.

    Host and path are empty for a null URL or one without ``://``. Rule and verdict are null if no
    rule matches, and block rules win ties in length. Rules are looked up by host suffix in a
    literal map, which avoids a join and any skew from frequent hosts.
    """
    rules_by_host: dict[str, list[dict]] = {}
    for rule in rules:
        name = rule.host + rule.path
        entry = {
            "length": len(name),
            "verdict": rule.verdict,
            "rule": name,
            "path": rule.path,
        }
        rules_by_host.setdefault(rule.host, []).append(entry)
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_host)),
        "map<string, array<struct<length int, verdict string, rule string, path string>>>",
    )
    host, path = (
        F.regexp_extract(text_column("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    df = stash_input_columns(
        pages,
        host=F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        path=path,
    )
    max_labels = max((rule.host.count(".") + 1 for rule in rules), default=1)
    suffixes = (F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    host_matches = F.array(*(F.try_element_at(rule_map, suffix) for suffix in suffixes))
    candidates = F.flatten(F.array_compact(host_matches))
    best_match = F.array_max(
        F.filter(candidates, lambda rule: F.col("path").startswith(rule["path"]))
    )
    labeled_df = df.withColumn("best", best_match).select(
        "*", "best.rule", "best.verdict"
    )
    return restore_input_columns(labeled_df, "host", "path", "rule", "verdict")


def with_model_verdicts(
    pages: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``log_ratio`` and ``block_probability`` for each full ``url``, and fill null verdicts.

    A URL with no ``verdict`` is blocked if its probability exceeds ``threshold``. Null URLs are
    scored as empty strings. Rows are classified independently, so duplicates get the same verdict.
    Empty input yields empty output.
    """
    df = model.ratio.with_log_ratios(
        stash_input_columns(pages, verdict="verdict", text=_strip_scheme())
    )
    df = df.withColumn("block_probability", model.block_probability(F.col("log_ratio")))
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    classified_df = df.withColumn("verdict", F.coalesce("verdict", prediction))
    return restore_input_columns(
        classified_df, "verdict", "log_ratio", "block_probability"
    )


def _strip_scheme() -> Column:
    return F.regexp_replace(text_column("url"), "^[A-Za-z][A-Za-z0-9+.-]*://", "")


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Return the slope and intercept of a logistic fit to a histogram (Platt-smoothed targets)."""
    n_blocked = counts @ labels
    n_allowed = counts @ (1 - labels)
    targets = np.where(labels, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2))
    design = np.column_stack([log_ratios, np.ones_like(log_ratios)])

    def loss(params: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ params))
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (probs - targets)))
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if abs(step).max() < 1e-9:
            break
    return params.tolist()
