"""Detect benchmark contamination in training documents with BM25 retrieval and overlap checks.

Spark builds a BM25 index of the test items. Each document passage queries the index map-side, so
the search does not shuffle any text. Case and ASCII punctuation are ignored throughout.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import (
    broadcast_if_small,
    restore_input_columns,
    stash_input_columns,
    text_column,
    make_text_udf,
)
from reviewlens.llm.tokens import Ragged, hashed_words, normalize_ascii
from reviewlens.llm.wand import InvertedIndex
from reviewlens.sources.scratch import materialize_as_table

INDEX_WORDS_CONF = "spark.reviewlens.llm.indexWords"
_METRICS = ("score", "question_overlap", "answer_overlap")
_MIN_STOPWORD_FREQUENCY = 5


@dataclass(frozen=True)
class MatchConfig:
    """Retrieval parameters and contamination thresholds.

    Items are indexed in entries of at most ``stride`` words. Passages are twice as long and start
    every ``stride`` words, so a copied entry is fully contained in one of them. A passage retrieves
    every entry for which it reaches ``min_score`` of the entry's maximum BM25 score. Words in more
    than ``stop_share`` of the entries are stopwords and are not indexed, unless an entry consists
    mostly of them.

    A word of an item is *matched* if it is part of an n-gram of ``run_words`` words that also occurs
    in the document. An item has leaked if the matches cover at least ``min_question`` of its
    question, ``min_item`` of all its words, or ``min_stretch`` consecutive words.
    """

    stride: int = 32
    k1: float = 1.2
    b: float = 0.75
    stop_share: float = 0.02
    min_score: float = 0.4
    run_words: int = 4
    min_question: float = 0.7
    min_item: float = 0.5
    min_stretch: int = 30


def split_question_answer(items: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer`` (the trailing words)."""
    words = F.regexp_extract_all(text_column(), F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * (1 - answer_fraction)).cast("int")
    return items.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def with_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks``: all items (``item_id``, ``question``, ``answer``) found in the full ``text``.

    Each leak holds the ``item_id``, its best retrieval ``score`` from 0 to 1, and the matched
    fractions ``question_overlap`` and ``answer_overlap`` (null for a blank question or answer). An
    index with more words than the ``INDEX_WORDS_CONF`` setting is sharded. Each shard is searched
    in a separate pass that materializes only its matches, which are joined to the documents once.

    Null and blank texts have no leaks, and blank items never leak. Duplicate items count once,
    duplicate documents get identical results, and ids of either may be null. Empty ``items``
    produces no leaks, and empty ``docs`` produces no rows.
    """
    tokenize_udf = make_text_udf(
        lambda texts: _tokenize(texts).to_arrow(), "array<long>"
    )
    token_cols = [
        tokenize_udf(text_column(name)).alias(name) for name in ("question", "answer")
    ]
    items = (
        items.select("item_id", *token_cols)
        .where("size(question) + size(answer) > 0")
        .distinct()
    )
    items = materialize_as_table(
        items.withColumn("item", F.monotonically_increasing_id())
    )
    entries, n_words = _build_bm25_entries(items, matching)
    n_shards = math.ceil(
        n_words / int(docs.sparkSession.conf.get(INDEX_WORDS_CONF, "500000"))
    )

    id_type = items.schema["item_id"].dataType.simpleString()
    ddl = f"array<struct<item_id {id_type}, {', '.join(f'{m} double' for m in _METRICS)}>>"

    def search_shard(part: int) -> Column:
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == part
        search = _build_searcher(
            *(df.where(in_shard).toArrow() for df in (items, entries)), matching
        )
        return make_text_udf(search, ddl)(text_column())

    empty_leaks = F.array().cast(ddl)
    if n_shards > 1:
        leaks_df = _apply_searches(docs, map(search_shard, range(n_shards)))
    else:
        leaks_df = stash_input_columns(
            docs, leaks=search_shard(0) if n_shards else empty_leaks
        )
    return restore_input_columns(
        leaks_df.withColumn("leaks", F.sort_array(F.coalesce("leaks", empty_leaks))),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents in which ``with_leaks`` finds a leak, preserving the input columns."""
    leaks_df = with_leaks(stash_input_columns(docs, text="text"), items, matching)
    return restore_input_columns(leaks_df.where(F.size("leaks") == 0))


def _apply_searches(docs: DataFrame, searches: Iterable[Column]) -> DataFrame:
    """Stash the input columns and add the combined ``leaks`` of all searches (null if none)."""
    digest = F.unhex(F.sha2(text_column(), 256)).alias("digest")
    search_dfs = (docs.select("text", search.alias("leaks")) for search in searches)
    match_dfs = (
        materialize_as_table(
            df.where("size(leaks) > 0").select(digest, "leaks").distinct()
        )
        for df in search_dfs
    )
    by_digest = reduce(DataFrame.union, match_dfs).groupBy("digest")
    leaks_df = materialize_as_table(
        by_digest.agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    )
    leaks_df = broadcast_if_small(leaks_df, 64 * F.size("leaks") + 96)
    return stash_input_columns(docs, digest=digest).join(leaks_df, "digest", "left")


def _build_bm25_entries(
    items: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, int]:
    """Return index entries (``item``, ``terms``, ``impacts`` summing to 1) and the word count."""
    item_words = items.selectExpr(
        "item", "concat(question, answer) AS words"
    ).withColumn("length", F.least(F.size("words"), F.lit(matching.stride)))
    # An item's last entry overlaps the previous one so that it is still full length.
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(matching.stride))
    start = F.least("start", F.size("words") - F.col("length") + 1)
    entries = item_words.withColumn("start", F.explode(starts))
    n_entries, n_words = entries.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    terms = entries.withColumn(
        "term", F.explode(F.slice("words", start, F.col("length")))
    )
    postings = terms.groupBy("item", "start", "length", "term").agg(
        F.count("*").alias("tf")
    )
    postings = postings.join(
        postings.groupBy("term").agg(F.count("*").alias("df")), "term"
    )

    term_freq = F.col("tf")
    doc_freq = F.col("df")
    k1 = matching.k1
    b = matching.b
    relative_length = F.col("length") * (n_entries / max(n_words, 1))
    weight = (
        F.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5)) * term_freq * (k1 + 1)
    )
    weight /= term_freq + k1 * (1 - b + b * relative_length)
    is_stopword = doc_freq > max(
        _MIN_STOPWORD_FREQUENCY, matching.stop_share * n_entries
    )

    def normalize_weight(value: Column) -> Column:
        return value / F.sum(weight).over(entry_window)

    entry_window = Window.partitionBy("item", "start")
    stopword_weight = normalize_weight(
        F.sum(F.when(is_stopword, weight)).over(entry_window)
    )
    filtered_postings = postings.withColumn(
        "kept", ~is_stopword | (stopword_weight > 0.5)
    ).where("kept")
    impacts = filtered_postings.withColumn(
        "impact", F.round(normalize_weight(weight), 12)
    )
    term_vectors = impacts.groupBy("item", "start").agg(
        F.expr("collect_list(struct(term, impact)) AS p")
    )
    term_vectors = term_vectors.selectExpr(
        "item", "p.term AS terms", "p.impact AS impacts"
    )
    return materialize_as_table(term_vectors), n_words


def _tokenize(texts: pa.StringArray) -> Ragged:
    return hashed_words(normalize_ascii(texts))


def _build_searcher(
    items: pa.Table, entries: pa.Table, matching: MatchConfig
) -> partial:
    items = items.sort_by("item")
    terms = Ragged.from_arrow(entries["terms"])
    impacts = Ragged.from_arrow(entries["impacts"])
    index = InvertedIndex(terms.values, terms.owners(), impacts.values)
    item_of = np.searchsorted(items["item"].to_numpy(), entries["item"].to_numpy())
    return partial(
        _find_leaks, index=index, item_of=item_of, items=items, matching=matching
    )


def _find_leaks(
    texts: pa.StringArray,
    index: InvertedIndex,
    item_of: np.ndarray,
    items: pa.Table,
    matching: MatchConfig,
) -> pa.Array:
    words, stride = _tokenize(texts), matching.stride
    posting_list_ids = index.lists_of(words.values)
    text_indices = words.owners()

    # A passage is identified by the offset of its first word. Most words belong to two passages.
    indexed_positions = np.flatnonzero(posting_list_ids >= 0)
    starts = words.bounds[text_indices[indexed_positions]]
    ends = words.bounds[text_indices[indexed_positions] + 1]
    current = indexed_positions - (indexed_positions - starts) % stride
    in_current = (current == starts) | (current + stride < ends)
    in_previous = current > starts
    passages = np.concatenate([current[in_current], current[in_previous] - stride])
    posting_list_ids = posting_list_ids[
        np.concatenate([indexed_positions[in_current], indexed_positions[in_previous]])
    ]
    candidates: dict[tuple[int, int], list] = {}
    for passage, entry, score in index.search(
        passages, posting_list_ids, matching.min_score
    ):
        candidates.setdefault((text_indices[passage], item_of[entry]), []).append(
            (passage, score)
        )

    leaks = [[] for _ in range(len(texts))]
    for (text_idx, item_idx), hits in candidates.items():
        question, answer = (
            items[name][item_idx].values.to_numpy() for name in ("question", "answer")
        )
        (offsets, scores), length = zip(*hits), len(question) + len(answer)
        context_start = max(words.bounds[text_idx], min(offsets) - length)
        context = words.values[
            context_start : min(
                words.bounds[text_idx + 1], max(offsets) + 2 * stride + length
            )
        ]
        question_mask, answer_mask = (
            _found(part, context, matching.run_words) for part in (question, answer)
        )
        if _is_contaminated(question_mask, answer_mask, matching):
            overlaps = [
                mask.mean() if len(mask) else None
                for mask in (question_mask, answer_mask)
            ]
            leaks[text_idx].append(
                (items["item_id"][item_idx].as_py(), round(max(scores), 6), *overlaps)
            )
    fields = [
        ("item_id", items["item_id"].type),
        *((name, pa.float64()) for name in _METRICS),
    ]
    return pa.array(leaks, pa.list_(pa.struct(fields)))


def _found(part: np.ndarray, context: np.ndarray, ngram_size: int) -> np.ndarray:
    """Flag words of ``part`` in n-grams shared with ``context``; a short part is a single n-gram."""
    width = min(ngram_size, len(part))
    mask = np.zeros(len(part), bool)
    part_ngrams, context_ngrams = (
        zip(*(w[k:].tolist() for k in range(width))) for w in (part, context)
    )
    context_ngram_set = set(context_ngrams)
    for start, ngram in enumerate(part_ngrams):
        if ngram in context_ngram_set:
            mask[start : start + width] = True
    return mask


def _is_contaminated(
    question_mask: np.ndarray, answer_mask: np.ndarray, matching: MatchConfig
) -> bool:
    item_mask = np.concatenate([question_mask, answer_mask])
    longest_run = np.diff([-1, *np.flatnonzero(~item_mask), len(item_mask)]).max() - 1
    return (
        (len(question_mask) > 0 and question_mask.mean() >= matching.min_question)
        or item_mask.mean() >= matching.min_item
        or longest_run >= matching.min_stretch
    )
