"""Tests for language model scores against reference context tree weighting (CTW) and token counts."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from statistics import median

import pytest

from reviewlens.llm.context_tree import UNITS_PER_BIT, ContextTree
from reviewlens.llm.queries import language_model_scores
from reviewlens.llm.scoring import Unigrams, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    lower,
    generate_text,
    words_of,
)
from tests.support import create_df, read_records, collect_row_counts


def iter_bit_contexts(text, depth):
    """Yield (bit prefix in the byte, preceding bytes reversed, bit) for the text and its end marker."""
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def build_reference_scorer(train_texts, depth):
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    log_estimates = defaultdict(float)
    for text in train_texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            for d in range(depth + 1):
                bit_counts = counts[node := (prefix, context[:d])]
                log_estimates[node] += math.log(
                    (bit_counts[bit] + 0.5) / (sum(bit_counts) + 1)
                )
                bit_counts[bit] += 1
                children[node] |= {context[: d + 1]} if d < depth else set()

    def log_mean_exp(a, b):
        return max(a, b) + math.log((1 + math.exp(-abs(a - b))) / 2)

    @cache
    def weighted_log_prob(prefix, context, path=None, bit=None):
        """Return the log probability of the training bits, plus ``bit`` on ``path`` if given."""
        node_log_prob = log_estimates[prefix, context]
        bit_counts = counts[prefix, context]
        if path:
            node_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        if len(context) == depth:
            return node_log_prob
        path_children = {path[: len(context) + 1]} if path else set()
        off_path_log_prob = sum(
            weighted_log_prob(prefix, child)
            for child in children[prefix, context] - path_children
        )
        return log_mean_exp(
            node_log_prob,
            off_path_log_prob
            + sum(
                weighted_log_prob(prefix, child, path, bit) for child in path_children
            ),
        )

    def log10_probability(text):
        bit_contexts = iter_bit_contexts(text, depth)
        log_probs = (
            weighted_log_prob(p, b"", context, bit) - weighted_log_prob(p, b"")
            for p, context, bit in bit_contexts
        )
        return sum(log_probs) / math.log(10)

    return log10_probability


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_ctw(spark, any_scale, depth):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(n, 80) for n in range(12)),
        "never seen: §¶",
    ]
    train_df = create_documents(spark, texts[:-4])
    scores = score_documents(
        create_documents(spark, texts),
        ContextTree.fit(train_df, depth),
        Unigrams.fit(train_df),
    )
    expected = map(build_reference_scorer(texts[:-4], depth), texts)
    assert [
        row.score for _, row in sorted(collect_by_id(scores).items())
    ] == pytest.approx(list(expected))


def test_next_byte_probabilities_sum_to_one(spark):
    tree = ContextTree.fit(
        create_documents(spark, [generate_text(n, 300) for n in range(5)]), 3
    )
    contexts = [int.from_bytes(context) for context in (b"ren", b"q n", b"???")]
    ngrams_df = create_df(
        spark, "key long", [c << 8 | byte for c in contexts for byte in range(256)]
    )
    probability_sums = Counter()
    for key, code_length in tree.code_lengths(ngrams_df).collect():
        probability_sums[key >> 8] += 2 ** (-code_length / UNITS_PER_BIT)
    assert list(probability_sums.values()) == pytest.approx([1, 1, 1])


def test_untrained_tree_scores_eight_bits_per_byte(spark):
    empty_df = create_documents(spark, [])
    scores = score_documents(
        create_documents(spark, ["abc", None]),
        ContextTree.fit(empty_df),
        Unigrams.fit(empty_df),
    )
    assert collect_row_counts(
        scores.select("bits_per_byte", "n_known", "base_score")
    ) == {(8, 0, 0): 2}


def test_language_model_scores_counts_tokens_and_predicts_held_out_text(
    spark, sample_dir
):
    docs = read_records(sample_dir, "documents")
    tokens_by_id = {
        doc["doc_id"]: [*words_of(lower(doc["text"])), None] for doc in docs
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result = collect_by_id(language_model_scores(spark, sample_dir))
    assert result.keys() == tokens_by_id.keys()
    for doc_id, doc_tokens in tokens_by_id.items():
        base_score = pytest.approx(
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            )
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert result[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(doc_tokens),
            n_known,
            counts.total(),
            base_score,
        )
    assert median(result[doc_id].bits_per_byte for doc_id in held_out_ids) < 3
