"""Exact Jaccard similarity join on word shingles, using rarest-first prefix filtering.

1. Shingle frequencies are counted over the corpus, and each document's set is sorted rarest first.
   Similar sets must share a shingle in their short prefixes, so a document whose prefix contains
   only shingles unique to it is pruned. This eliminates most documents.
2. Identical sets are deduplicated, regardless of the number of copies.
3. Sets that share a prefix shingle are grouped into tiles of bounded size; see ``cells``.
4. Each tile applies length, positional and suffix filters, and verifies a pair only if it owns the
   pair's rarest common shingle, so no pair is verified twice.
5. In a cluster of near-duplicates, sets close to the center are verified only against the center,
   which guarantees that they are all pairwise similar.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewlens.llm.cells import Cells
from reviewlens.llm.frames import (
    broadcast_if_small,
    get_stashed_columns,
    restore_input_columns,
    stash_input_columns,
    text_column,
)
from reviewlens.llm.lookups import DocumentBlocks, LookupResult
from reviewlens.llm.prefix_filter import union_pairs, find_similar_pairs
from reviewlens.llm.tokens import (
    Ragged,
    lengths_to_offsets,
    distinct,
    hashed_words,
    window_hashes,
)
from reviewlens.operators.graph import connected_components
from reviewlens.sources.scratch import materialize_as_table

_HASH_BITS = 56
_ORDERED_SETS_SCHEMA = "n_shingles long, fingerprint binary, tokens array<long>"


class JaccardJoin:
    """Link documents (``doc_id``, ``text``) with shingle Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text of fewer than ``width`` words is
    a single shingle; a null or blank text has no shingles and no links. Texts are never truncated.
    Every row is a separate document, even if its id is null or duplicated, so duplicate rows link
    to each other. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold above 0 and up to 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        blocks = DocumentBlocks(docs)
        frequencies = blocks.frequencies(partial(shingle_sets, width=width))
        build_sets = partial(_build_ordered_sets, threshold=self._threshold)
        self._rows = materialize_as_table(
            blocks.apply(build_sets, _ORDERED_SETS_SCHEMA, frequencies)
        )
        self._linkable = self._rows.where("fingerprint IS NOT NULL")
        distinct_sets = self._linkable.groupBy("fingerprint", "n_shingles").agg(
            F.expr(
                "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first_row"
            ),
            F.count("*").alias("copies"),
            F.first("tokens", ignorenulls=True).alias("tokens"),
        )
        self._sets = materialize_as_table(
            distinct_sets.selectExpr(
                "struct(first_row.*, fingerprint) AS node",
                "xxhash64(fingerprint) AS handle",
                "n_shingles",
                "copies",
                "tokens",
            )
        )
        self._cells = Cells(self._sets, self._threshold)

    def groups(self, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``set_id`` per document.

        ``component_id`` is the smallest id in the connected component, and ``set_id`` the smallest
        with an identical shingle set; each is null only if all those ids are. Links are counted and
        reduced to spanning trees within each tile, so a group's pairs are never materialized.

        Counts are exact. The dense core of a near-duplicate cluster takes linear time, but a set
        outside the core is verified against the whole cluster. If ``count_links`` is false,
        ``n_links`` is omitted and sets already known to be connected are not compared.
        """
        singletons_df = self._rows.where("fingerprint IS NULL").selectExpr(
            "doc_id",
            "n_shingles",
            "doc_id AS component_id",
            "0L AS n_links",
            "doc_id AS set_id",
        )
        linked_df = self._memberships(count_links).select(
            "doc_id", "n_shingles", "component.doc_id", "n_links", "node.doc_id"
        )
        return (
            singletons_df.union(linked_df)
            if count_links
            else singletons_df.union(linked_df).drop("n_links")
        )

    def pairs(self) -> DataFrame:
        """Return each link between distinct sets once: ``set_id``, ``other_set_id``, ``similarity``."""
        id_type = self._rows.schema["doc_id"].dataType.simpleString()
        threshold = self._threshold

        def emit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches).combine_chunks()
            ids = tile["node"].chunk(0).field("doc_id")
            sizes = tile["n_shingles"].to_numpy()
            for i, j, overlap in find_similar_pairs(tile, threshold):
                similarity = overlap / (sizes[i] + sizes[j] - overlap)
                yield pa.record_batch(
                    [ids.take(i), ids.take(j), similarity], ["a", "b", "similarity"]
                )

        schema = f"a {id_type}, b {id_type}, similarity double"
        links = self._cells.all_tiles().applyInArrow(emit_links, schema)
        sorted_ids = F.array_sort(F.array("a", "b"))
        return links.select(
            sorted_ids[0].alias("set_id"),
            sorted_ids[1].alias("other_set_id"),
            "similarity",
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each group, preserving all input columns."""
        members = self._memberships(count_links=False).selectExpr(
            "struct(doc_id, text_hash) AS key",
            "doc_id <=> component.doc_id AND text_hash = component.text_hash AS stays",
        )
        duplicate_keys = (
            members.groupBy("key", "stays").count().where("NOT stays OR count > 1")
        )
        duplicate_keys = materialize_as_table(duplicate_keys.drop("count"))
        join_key = F.struct("doc_id", F.xxhash64(text_column()).alias("text_hash"))
        keyed_df = stash_input_columns(self._docs, key=join_key)
        deduped_df = keyed_df.join(
            broadcast_if_small(duplicate_keys, 64), "key", "left_anti"
        )
        if not (tied_keys := duplicate_keys.where("stays")).isEmpty():
            canonical_df = keyed_df.join(
                broadcast_if_small(tied_keys, 64), "key", "left_semi"
            )
            row = F.struct(*get_stashed_columns(keyed_df))
            canonical_df = canonical_df.groupBy("key").agg(
                F.min_by(row, F.to_json(row)).alias("row")
            )
            deduped_df = deduped_df.unionByName(canonical_df.select("key", "row.*"))
        return restore_input_columns(deduped_df)

    def _memberships(self, count_links: bool) -> DataFrame:
        """Join linkable documents to their set's ``node``, ``component`` and ``n_links``."""
        cells = self._cells
        if not cells.has_distant_stripes():
            components = self._components(self._trees(cells.all_tiles()))
        elif count_links:
            cliques = cells.cliques()
            trees = self._trees(cells.tiles_between(cliques))
            components = self._components(trees.union(self._stars(cliques)))
        else:
            trees = self._trees(cells.neighbouring_tiles())
            components = self._components(trees)
            partial_components = components.select(
                F.xxhash64("node.fingerprint").alias("handle"), "component"
            )
            components = self._components(
                trees.union(self._trees(cells.remaining_tiles(partial_components)))
            )
        same_set = F.col("fingerprint") == F.col("node.fingerprint")
        return self._linkable.join(broadcast_if_small(components, 160), same_set)

    def _trees(self, tiles: GroupedData) -> DataFrame:
        """Return, per tile, each linked set ``a`` with its link count and union-find root ``b``."""
        node_type = self._sets.schema["node"].dataType.simpleString()
        threshold = self._threshold

        def reduce_links(tile: pa.Table) -> pa.Table:
            copies = tile["copies"].to_numpy()
            roots = np.arange(len(copies))
            n_links = np.zeros(len(copies), np.int64)
            for i, j, _ in find_similar_pairs(tile, threshold):
                np.add.at(n_links, i, copies[j])
                np.add.at(n_links, j, copies[i])
                union_pairs(roots, i, j)
            trees = {
                "a": tile["node"],
                "b": tile["node"].take(roots),
                "n_links": n_links,
            }
            return pa.table(trees).filter(n_links > 0)

        schema = f"a {node_type}, b {node_type}, n_links long"
        return materialize_as_table(tiles.applyInArrow(reduce_links, schema))

    def _stars(self, cliques: DataFrame) -> DataFrame:
        """Build a star graph per clique, equivalent to running ``_trees`` on its internal pairs."""
        members = cliques.join(self._sets.select("handle", "node", "copies"), "handle")
        totals = members.groupBy("clique").agg(
            F.min("node").alias("b"), F.sum("copies").alias("n")
        )
        stars = members.join(
            broadcast_if_small(materialize_as_table(totals), 128), "clique"
        )
        return materialize_as_table(
            stars.selectExpr("node AS a", "b", "n - copies AS n_links")
        )

    def _components(self, trees: DataFrame) -> DataFrame:
        partial_results = (
            self._sets.selectExpr("node", "node AS component", "copies - 1 AS n_links")
            .union(trees.select("a", "a", "n_links"))
            .union(connected_components(trees).selectExpr("node", "component", "0L"))
        )
        components = partial_results.groupBy("node").agg(
            F.min("component").alias("component"), F.sum("n_links").alias("n_links")
        )
        return materialize_as_table(components)


def shingle_sets(texts: pa.StringArray, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = hashed_words(pc.ascii_lower(texts))
    hashes = window_hashes(words, width)
    lengths = words.lengths()
    ends = words.bounds[:-1] + np.maximum(lengths - width + 1, lengths > 0)
    sets = [distinct(hashes[start:end]) for start, end in zip(words.bounds, ends)]
    return Ragged(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def _build_ordered_sets(found: LookupResult, threshold: Fraction) -> dict:
    """Return each set's size, plus its fingerprint and sorted tokens if enough shingles are shared.

    A token packs a shingle's log frequency into the high bits and its hash into the low bits, so
    tokens sort rarest first.
    """
    sets, frequencies = found
    log_frequencies = np.minimum(4 * np.log2(frequencies), 127).astype(np.int64)
    packed_tokens = log_frequencies << _HASH_BITS | sets.values & (1 << _HASH_BITS) - 1
    shared_tokens = Ragged(packed_tokens, sets.bounds).where(frequencies > 1)
    sizes = sets.lengths()
    is_candidate = (
        shared_tokens.lengths() * threshold.denominator >= sizes * threshold.numerator
    )
    fingerprints = [None] * len(sizes)
    tokens = [None] * len(sizes)
    seen = set()
    for i in np.flatnonzero(is_candidate & (sizes > 0)):
        fingerprints[i] = xxhash.xxh3_128_digest(sets.at(i))
        if fingerprints[i] not in seen:
            seen.add(fingerprints[i])
            tokens[i] = np.sort(shared_tokens.at(i))
    return {"n_shingles": sizes, "fingerprint": fingerprints, "tokens": tokens}
