"""Candidate filtering and verification for one tile of the Jaccard similarity join.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection"
(2008). Each set is represented by its size and its *tokens*: the shingles it shares with other
documents, sorted by ascending corpus frequency.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from reviewlens.llm.tokens import Ragged, run_starts

_SUFFIX_PARTS = 4
_WORDS_PER_STEP = 1 << 20
_PAIRS_PER_STEP = 1 << 16

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_similar_pairs(tile: pa.Table, threshold: Fraction) -> Iterator[Pairs]:
    """Yield the similar pairs assigned to this tile as (row index, row index, overlap) arrays."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes = tile["n_shingles"].to_numpy()
    tokens = Ragged.from_arrow(tile["tokens"])
    vocabulary, ranks = np.unique(tokens.values, return_inverse=True)
    row_ids = tokens.owners()
    suffix_lengths = tokens.remaining()
    sort_keys = row_ids * len(vocabulary) + ranks
    bitsets = np.zeros((len(sizes), len(vocabulary) // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (row_ids, ranks // 64), np.uint64(1) << (ranks % 64).astype(np.uint64)
    )
    batch_size = min(_PAIRS_PER_STEP, _WORDS_PER_STEP // bitsets.shape[1] + 1)

    prefix_indices = np.flatnonzero(
        suffix_lengths * denominator >= sizes[row_ids] * numerator
    )
    for left, right in _generate_candidate_pairs(tile, tokens, prefix_indices):
        for start in range(0, len(left), batch_size):
            x, y = left[start : start + batch_size], right[start : start + batch_size]
            size_x = sizes[row_ids[x]]
            size_y = sizes[row_ids[y]]
            min_overlap = -(-numerator * (size_x + size_y) // (numerator + denominator))
            length_mask = (
                np.minimum(size_x, size_y) * denominator
                >= np.maximum(size_x, size_y) * numerator
            )
            position_mask = (
                np.minimum(suffix_lengths[x], suffix_lengths[y]) >= min_overlap
            )
            x, y, min_overlap = (
                arr[length_mask & position_mask] for arr in (x, y, min_overlap)
            )
            suffix_mask = _suffix_bound(sort_keys, suffix_lengths, x, y) >= min_overlap
            i = row_ids[x[suffix_mask]]
            j = row_ids[y[suffix_mask]]
            overlap = np.bitwise_count(bitsets[i] & bitsets[j]).sum(
                axis=1, dtype=np.int64
            )
            is_similar = overlap >= min_overlap[suffix_mask]
            yield i[is_similar], j[is_similar], overlap[is_similar]


def union_pairs(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Update the union-find ``roots`` in place so that both rows of each pair share a root."""
    while len(i):
        np.minimum.at(
            roots, np.maximum(roots[i], roots[j]), np.minimum(roots[i], roots[j])
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
        is_unmerged = roots[i] != roots[j]
        i, j = i[is_unmerged], j[is_unmerged]


def _generate_candidate_pairs(
    tile: pa.Table, tokens: Ragged, prefix_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join the prefixes on token, yielding each pair once, at its rarest shared token.

    Pairs are indices into ``tokens``. A pair is left to another tile if its rarest shared token was
    routed to another cell, both rows are in one stripe of a two-stripe tile, or its earlier stripes
    were equal or adjacent. Pairs within a clique are skipped because they are already connected.
    """
    stripes = tile["stripe"].to_numpy()
    row_ids = tokens.owners()
    is_pending = np.triu(
        (stripes[:, None] != stripes) | (tile["low"][0] == tile["high"][0]), 1
    )
    if "earlier_stripe" in tile.column_names:
        earlier_stripes = tile["earlier_stripe"].to_numpy()
        is_pending &= abs(earlier_stripes[:, None] - earlier_stripes) > 1
    if "clique" in tile.column_names:
        cliques = tile["clique"].combine_chunks().dictionary_encode().indices
        cliques = cliques.fill_null(-1).to_numpy()
        is_pending &= (cliques[:, None] != cliques) | (cliques < 0)
    routed_tokens = set(Ragged.from_arrow(tile["routed"]).values.tolist())

    postings = prefix_indices[np.argsort(tokens.values[prefix_indices], kind="stable")]
    starts = np.flatnonzero(run_starts(tokens.values[postings]))
    inverted_index = Ragged(postings, np.append(starts, len(postings)))
    is_first = postings == tokens.bounds[row_ids[postings]]
    prev_tokens = np.where(is_first, -1 - postings, tokens.values[postings - 1])
    may_add_pairs = np.minimum.reduceat(prev_tokens, starts) != np.maximum.reduceat(
        prev_tokens, starts
    )
    for posting_list in map(inverted_index.at, np.flatnonzero(may_add_pairs)):
        pair_indices = np.ix_(row_ids[posting_list], row_ids[posting_list])
        if tokens.values[posting_list[0]] in routed_tokens:
            left, right = np.nonzero(is_pending[pair_indices])
            yield posting_list[left], posting_list[right]
        is_pending[pair_indices] = False


def _suffix_bound(
    sort_keys: np.ndarray, suffix_lengths: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Upper-bound the overlap: split both suffixes at the same pivots and sum the shorter parts."""
    bound, start_x, start_y = 0, x, y
    for part in range(1, _SUFFIX_PARTS):
        pivot_x = x + suffix_lengths[x] * part // _SUFFIX_PARTS
        pivot_y = np.searchsorted(
            sort_keys, sort_keys[pivot_x] - sort_keys[x] + sort_keys[y]
        )
        bound += np.minimum(pivot_x - start_x, pivot_y - start_y)
        start_x, start_y = pivot_x, pivot_y
    return bound + np.minimum(
        x + suffix_lengths[x] - start_x, y + suffix_lengths[y] - start_y
    )
