"""Tests for flattened word and n-gram arrays and the token lookups built on them."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm import tokens
from reviewlens.llm.frames import replicate_rows
from reviewlens.llm.lookups import DocumentBlocks, count_keys
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents, generate_text, words_of
from tests.support import create_df, collect_row_counts

text_lists = st.lists(
    st.text(" \t\n\x0b\x1c\u00a0aAbé🙂", max_size=12), min_size=1, max_size=6
)


@given(text_lists)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(texts):
    word_ids, vocabulary = tokens.dictionary_encode_words(
        pa.array(["skipped", *texts])[1:]
    )
    actual = [
        [word.decode() for word in vocabulary[word_ids.at(i)]]
        for i in range(len(texts))
    ]
    assert actual == list(map(words_of, texts))


@given(text_lists, st.integers(0, 6))
@settings(deadline=None, database=None)
def test_byte_ngrams_do_not_cross_document_boundaries(texts, depth):
    ngrams = tokens.byte_grams(pa.array(["skipped", *texts])[1:], depth)
    for i, text in enumerate(texts):
        padded = b"\xff" * depth + text.encode() + b"\xff"
        expected = [
            int.from_bytes(padded[n : n + depth + 1])
            for n in range(len(padded) - depth)
        ]
        assert ngrams.at(i).tolist() == expected


def test_slices_preserve_whole_texts_and_order():
    texts = [None, "a" * 700_000, "b" * 700_000, "", "c" * 3_000_000, "d"]
    batches = [
        batch.to_pylist()
        for batch in tokens.iter_text_slices(
            pa.chunked_array([texts[:5], [], texts[5:]])
        )
    ]
    assert len(batches) > 2 and sum(batches, []) == [text or "" for text in texts]


def test_counts_keys_across_all_documents(spark, any_scale):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 300) for n in range(30))]
    counts_df = count_keys(create_documents(spark, texts), tokens.hashed_words)
    expected = Counter(word for text in texts for word in words_of(text))
    assert sorted(row["count"] for row in counts_df.collect()) == sorted(
        expected.values()
    )


def test_looks_up_frequency_and_value_for_every_token(spark, any_scale):
    def build_counts_column(frequencies, halved_keys):
        assert (halved_keys.values == halved_keys.keys.values // 2).all()
        return {
            "counts": tokens.Ragged(
                frequencies.values, frequencies.keys.bounds
            ).to_arrow()
        }

    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 300) for n in range(30))]
    blocks = DocumentBlocks(create_documents(spark, texts))
    halved_keys = blocks.values(
        tokens.hashed_words, lambda keys_df: keys_df.selectExpr("*", "key div 2 value")
    )
    result = blocks.apply(
        build_counts_column,
        "counts array<long>",
        blocks.frequencies(tokens.hashed_words),
        halved_keys,
    )
    counts = Counter(word for text in texts for word in words_of(text))
    expected = {
        n: [counts[word] for word in words_of(text)] for n, text in enumerate(texts)
    }
    assert dict(result.select("doc_id", "counts").collect()) == expected


def test_replicate_rows_supports_arbitrary_counts(spark):
    counts = [0, 1, 1024, 2500]
    result = replicate_rows(create_df(spark, "n long", counts), "n", "copy")
    assert collect_row_counts(result) == Counter(
        (n, copy) for n in counts for copy in range(n)
    )
