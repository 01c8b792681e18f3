"""Mix sources to target weights by Poisson resampling, using native Spark expressions."""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import (
    broadcast_if_small,
    replicate_rows,
    restore_input_columns,
    stash_input_columns,
    sort_by_fraction,
    text_column,
)
from reviewlens.sources.scratch import materialize_as_table

# Tail mass beyond this many standard deviations, plus a margin, is below the sampling resolution.
_TAIL_DEVIATIONS, _TAIL_COUNTS = 9, 12


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and required sampling ``rate`` of each ``source``.

    A document's size is its UTF-8 byte length plus one for a terminator, and the mix is ``epochs``
    times the corpus size. ``weights`` are normalized to sum to 1 over the sources present, and
    sources without a weight are excluded. If ``weights`` is None, each source is weighted by its
    size raised to ``exponent``, which upsamples small sources.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative")
    size = F.sum(F.octet_length(text_column()) + 1).alias("size")
    weight = F.pow("size", exponent) if weights is None else _source_weight(weights)
    sources = docs.groupBy(F.col("source").cast("string").alias("source")).agg(size)
    sources = materialize_as_table(sources.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    if total_size and not total_weight:
        raise ValueError(f"No source of the documents has a weight in {weights}")
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson-distributed count whose mean is its source's ``rate``.

    The output is globally sorted by a random ``shuffle_key`` and adds a zero-based ``copy`` index
    and the document's ``n_copies``. Counts and order are derived deterministically from the seed,
    ``doc_id`` and ``text``, so they are stable across repartitioning and task retries.

    A null source is treated as a regular source and null text as empty. Rows with null IDs are
    distinguished by text, duplicate rows get the same count, and empty input gives empty output.
    """
    cdfs = materialize_as_table(_poisson_cdf(rates))
    cdfs = broadcast_if_small(cdfs, 8 * F.size("cumulative") + 128)
    df = stash_input_columns(
        docs,
        origin=F.col("source").cast("string"),
        ticket=F.xxhash64(F.lit(seed), "doc_id", text_column()),
    ).withColumn("draw", _hash_to_uniform(F.col("ticket")))
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda p: p <= F.col("draw"))
    )
    joined = df.join(cdfs, F.col("origin").eqNullSafe(F.col("source")))
    with_counts = joined.withColumn("n_copies", n_copies)
    replicated = replicate_rows(with_counts, "n_copies", "copy").withColumn(
        "shuffle_key", _hash_to_uniform(F.xxhash64("ticket", "copy"))
    )
    mixed = restore_input_columns(replicated, "copy", "n_copies", "shuffle_key")
    return sort_by_fraction(mixed, F.col("shuffle_key"), "shuffle_key")


def _poisson_cdf(rates: DataFrame) -> DataFrame:
    """Tabulate the Poisson CDF for each source, starting at the minimum count ``fewest``.

    Ratios of consecutive probabilities are accumulated in log space to avoid underflow at any rate.
    """
    rate, k = F.col("rate"), F.col("k")
    half_width = _TAIL_DEVIATIONS * F.sqrt(rate) + _TAIL_COUNTS
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    support = rates.where(rate > 0).select(
        "source",
        rate,
        F.explode(F.sequence(min_count, F.ceil(rate + half_width))).alias("k"),
    )
    running_window = Window.partitionBy("source").orderBy(k)
    log_ratio = F.when(k > min_count, F.log(rate / k)).otherwise(0.0)
    masses = support.withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
    running_totals = masses.withColumn("mass", F.sum("mass").over(running_window))
    unnormalized_cdfs = running_totals.groupBy("source").agg(
        F.min(k).alias("fewest"), F.sort_array(F.collect_list("mass")).alias("sums")
    )
    cumulative = F.transform("sums", lambda mass: mass / F.element_at("sums", -1))
    return unnormalized_cdfs.select("source", "fewest", cumulative.alias("cumulative"))


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: weight for source, weight in weights.items() if source is not None
    }
    weight_map = F.from_json(F.lit(json.dumps(named_weights)), "map<string, double>")
    configured_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        configured_weight
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
