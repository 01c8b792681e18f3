"""Threshold retrieval with block-max WAND (Ding and Suel, 2011), vectorized across queries."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from reviewlens.llm.tokens import distinct, run_starts

_SCORE_TOLERANCE = 1e-7


class InvertedIndex:
    """Posting lists with precomputed maximum impact scores per list and per block.

    Each list ends with a sentinel posting (maximum entry id + 1) to keep cursors in bounds.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entry_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> None:
        vocabulary, list_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._end = int(entry_ids.max(initial=0)) + 1
        bases = np.concatenate([list_ids, np.arange(len(vocabulary))]) * (self._end + 1)
        keys = bases + np.concatenate([entry_ids, np.full(len(vocabulary), self._end)])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._bases = bases[order]
        self._entries = self._keys - self._bases
        self._impacts = np.concatenate([impacts, np.zeros(len(vocabulary))])[order]

        self._heads = np.flatnonzero(run_starts(self._bases))
        list_ids = self._bases // (self._end + 1)
        self._list_max = np.maximum.reduceat(self._impacts, self._heads)[list_ids]
        offsets = np.arange(len(order)) - self._heads[list_ids]
        block_starts = np.flatnonzero(
            (offsets % block_size == 0) | (self._entries == self._end)
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)
        self._by_entry = np.argsort(self._entries, kind="stable")
        self._entry_rank = np.argsort(self._by_entry)

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query id, entry id, score) whose summed impacts are at least ``threshold``.

        ``query_ids`` and ``list_ids`` are parallel arrays pairing each query with its terms.
        Duplicate terms within a query count once.
        """
        cursors = distinct(query_ids << 32 | self._entry_rank[self._heads[list_ids]])
        while len(cursors):
            query_ids = cursors >> 32
            postings = self._by_entry[cursors & 0xFFFFFFFF]
            is_first = run_starts(query_ids)
            query_starts = np.flatnonzero(is_first)
            query_idx = np.cumsum(is_first) - 1
            entry_ids = self._entries[postings]

            # Select pivots: no earlier entry can reach the threshold, even at each list's maximum.
            bounds = self._list_max[postings]
            cum_bounds = np.cumsum(bounds)
            pivot_idx = np.flatnonzero(
                cum_bounds - (cum_bounds - bounds)[query_starts][query_idx]
                >= threshold - _SCORE_TOLERANCE
            )
            pivot_idx = pivot_idx[run_starts(query_idx[pivot_idx])]
            pivots = np.full(len(query_starts), -1)
            pivots[query_idx[pivot_idx]] = entry_ids[pivot_idx]
            cursor_pivots = pivots[query_idx]
            to_advance = np.flatnonzero(entry_ids <= cursor_pivots)
            advance_query_idx = query_idx[to_advance]
            bases = self._bases[postings[to_advance]]
            pivot_keys = bases + cursor_pivots[to_advance]

            # Score a pivot only if its block-max upper bound reaches the threshold.
            blocks = np.searchsorted(self._block_last, pivot_keys)
            block_bounds = np.bincount(
                advance_query_idx, self._block_max[blocks], len(query_starts)
            )
            is_candidate = block_bounds >= threshold - _SCORE_TOLERANCE
            probe_keys = pivot_keys[is_candidate[advance_query_idx]]
            probe_idx = np.searchsorted(self._keys, probe_keys)
            is_hit = self._keys[probe_idx] == probe_keys
            scores = np.bincount(
                advance_query_idx[is_candidate[advance_query_idx]],
                self._impacts[probe_idx] * is_hit,
                len(query_starts),
            )
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(
                query_ids[query_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits],
            )
            postings[to_advance[is_candidate[advance_query_idx]]] = probe_idx + is_hit

            # Otherwise skip ahead: nothing can match until a block ends or another list contributes.
            targets = np.minimum.reduceat(
                np.where(entry_ids > cursor_pivots, entry_ids, self._end), query_starts
            )
            skips = np.flatnonzero(~is_candidate[advance_query_idx])
            np.minimum.at(
                targets,
                advance_query_idx[skips],
                self._block_last[blocks[skips]] - bases[skips] + 1,
            )
            target_keys = bases[skips] + targets[advance_query_idx[skips]]
            postings[to_advance[skips]] = np.searchsorted(self._keys, target_keys)

            is_active = (cursor_pivots >= 0) & (self._entries[postings] < self._end)
            cursors = np.sort(
                query_ids[is_active] << 32 | self._entry_rank[postings[is_active]]
            )
