"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from reviewlens.llm.cells import STRIPE_SETS_CONF, Cells
from reviewlens.llm.jaccard import JaccardJoin
from reviewlens.llm.queries import near_duplicate_groups
from reviewlens.session import temporary_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    replace_random_words,
    lower,
    generate_text,
    words_of,
)
from tests.support import create_df, read_records, collect_row_counts


def shingles(text, width):
    words = words_of(lower(text))
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return frozenset(tuple(words[n : n + width]) for n in starts)


def brute_force_groups(texts, width, threshold):
    """Return shingle sets by ID, similarities by linked pair, and connected components by ID."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    links, components = {}, {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            links[a, b] = overlap / union_size
            new_root, old_root = sorted([components[a], components[b]])
            components = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in components.items()
            }
    return shingle_sets, links, components


def assert_groups(result, shingle_sets, links, components):
    assert {
        doc_id: tuple(row[1:4]) for doc_id, row in collect_by_id(result).items()
    } == {
        doc_id: (
            len(shingle_sets[doc_id]),
            components[doc_id],
            sum(doc_id in link for link in links),
        )
        for doc_id in shingle_sets
    }


def build_adversarial_corpus():
    """Build a near-threshold cluster, an edit chain, shared boilerplate, duplicates and edge cases."""
    cluster_base = generate_text("crowd", 120)
    boilerplate = generate_text("boilerplate", 90)
    chain = [generate_text("chain", 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *(replace_random_words(cluster_base, n, n % 4) for n in range(80)),
        *(f"{boilerplate} {generate_text(n, n)}" for n in range(30)),
        *chain,
        *(generate_text(n, 40) for n in range(20)),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (1, "0.5")])
def test_groups_and_pairs_match_brute_force(spark, any_scale, width, threshold):
    texts = build_adversarial_corpus()
    shingle_sets, links, components = brute_force_groups(
        dict(enumerate(texts)), width, Fraction(threshold)
    )
    join = JaccardJoin(create_documents(spark, texts), width, float(threshold))
    assert_groups(join.groups(), shingle_sets, links, components)
    components_df = join.groups(count_links=False).select("doc_id", "component_id")
    assert dict(components_df.collect()) == components
    representative_ids = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }.values()
    expected = {
        (*pair, similarity): 1
        for pair, similarity in links.items()
        if set(pair) <= set(representative_ids)
    }
    assert len(expected) > 300 and collect_row_counts(join.pairs()) == expected


def test_finds_all_links_in_dense_random_sets_of_varying_size(spark, any_scale):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(24)]
    texts = [
        " ".join(rng.choices(words, range(1, 25), k=rng.randint(1, 20)))
        for _ in range(400)
    ]
    shingle_sets, links, components = brute_force_groups(
        dict(enumerate(texts)), 1, Fraction("0.7")
    )
    join = JaccardJoin(create_documents(spark, texts), 1, 0.7)
    assert_groups(join.groups(), shingle_sets, links, components)
    components_df = join.groups(count_links=False).select("doc_id", "component_id")
    assert len(links) > 50 and dict(components_df.collect()) == components


def test_clique_detection_prunes_comparisons_within_dense_cluster(spark):
    core_rows = [(n, 100, [t for t in range(100) if t != n % 100]) for n in range(600)]
    border_rows = [(600 + n, 100, list(range(92 - n))) for n in range(3)]
    sets_df = create_df(
        spark,
        "handle long, n_shingles long, tokens array<long>",
        core_rows + border_rows,
    )
    with temporary_settings(spark, {STRIPE_SETS_CONF: "10"}):
        cells = Cells(sets_df, Fraction("0.8"))
    cliques = cells.cliques()
    [(_, max_clique_size), *_] = Counter(
        row.clique for row in cliques.collect()
    ).most_common()
    assert max_clique_size > 590 and max(collect_by_id(cliques, "handle")) < 600
    n_with_pruning, n_without_pruning = (
        sum(row["count"] for row in tiles.count().collect())
        for tiles in (cells.tiles_between(cliques), cells.all_tiles())
    )
    assert 20 * n_with_pruning < n_without_pruning


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    docs = create_documents(
        spark, [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    )
    assert collect_row_counts(JaccardJoin(docs, 1, 0.85).pairs()) == {(0, 1, 0.85): 1}


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, any_scale
):
    a, b, c, d = (generate_text(seed, 200) for seed in "abcd")
    rows = [
        (7, a),
        (3, replace_random_words(a, 0, 1)),
        (7, b),
        (7, b),
        (None, c),
        (9, c),
        (None, d),
        (None, d),
    ]
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [*rows, (1, None), (2, None), (5, "x"), (5, "X")]
    )
    deduplicated_df = JaccardJoin(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    expected = [rows[1], (7, b), (9, c), (None, d), (1, None), (2, None)]
    assert collect_row_counts(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == Counter([*expected, (5, "x")])


def test_near_duplicate_groups_matches_brute_force_on_sample(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    assert_groups(
        near_duplicate_groups(spark, sample_dir),
        *brute_force_groups(texts, 4, Fraction("0.85")),
    )
