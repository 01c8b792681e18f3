"""Candidate blocking and skew handling for the Jaccard similarity join.

Sets that share a prefix token are grouped into a block, called a *cell*. Tokens whose posting
lists have the same minimum ``handle`` share a cell, so a set is shuffled a few times rather than
once per token. A large cell is partitioned into *stripes* of bounded size. A pair of stripes, or a
single stripe, forms a *tile*: the input to one UDF call.

A *plan* assigns each set in a cell its ``stripe`` and the range of stripes, ``first`` to ``last``,
to compare it with. A *hot* cell has non-adjacent stripes, so processing all its tiles is quadratic.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import broadcast_if_small
from reviewlens.sources.scratch import materialize_as_table

STRIPE_SETS_CONF = "spark.reviewlens.llm.stripeSets"
_STRIPE_TOKENS = 400_000
_IS_HOT_CELL = "n_stripes > 2"
_ALL_STRIPES = "0L AS first", "n_stripes - 1 AS last"


class Cells:
    """Partitions token sets into cells and tiles for pairwise comparison.

    The input must be materialized, with columns ``handle``, ``n_shingles`` and ordered ``tokens``.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction) -> None:
        sets_per_stripe = int(sets.sparkSession.conf.get(STRIPE_SETS_CONF, "512"))
        load = F.greatest(
            F.lit(1 / sets_per_stripe), F.col("n_shingles") / _STRIPE_TOKENS
        )
        routes = materialize_as_table(_routes(sets, threshold).withColumn("load", load))
        cell_sizes = routes.groupBy("cell").agg(
            F.ceil(F.sum("load")).alias("n_stripes"), F.count("*").alias("n_sets")
        )
        self._large = materialize_as_table(cell_sizes.where("n_stripes > 1"))
        routes = routes.drop("n_shingles").join(
            broadcast_if_small(self._large, 40), "cell", "left"
        )
        stripe = F.pmod("handle", "n_stripes")
        self._routes = routes.fillna({"n_stripes": 1}).withColumn("stripe", stripe)
        self._sets, self._threshold = sets, threshold

    def all_tiles(self) -> GroupedData:
        """Return a tile for every pair of stripes in each cell."""
        return self._tiles(self._routes.selectExpr("*", *_ALL_STRIPES))

    def neighbouring_tiles(self) -> GroupedData:
        """Return tiles that pair each stripe with itself and the next stripe.

        The cost is linear, and this is enough to connect a large cluster of duplicates.
        """
        stripe_range = (
            "greatest(stripe - 1, 0) AS first",
            "least(stripe + 1, n_stripes - 1) AS last",
        )
        return self._tiles(self._routes.selectExpr("*", *stripe_range))

    def has_distant_stripes(self) -> bool:
        """Return whether any cell has non-adjacent stripes."""
        return not self._large.where(_IS_HOT_CELL).isEmpty()

    def cliques(self) -> DataFrame:
        """Find groups of sets in hot cells that are guaranteed to match each other.

        Returns at most one ``clique`` per ``handle``. Each set is assigned to its largest cell.
        One stripe of that cell determines a centroid C, the tokens present in most of its sets.
        Two sets containing h and k of those tokens share at least h + k - |C|, so they match if
        each contributes its half of the required overlap. The centroid only affects how many
        pairs are proven this way, never which pairs match.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        largest_cell = F.max(
            F.struct("n_sets", F.col("cell").alias("clique"), "stripe")
        ).alias("home")
        assignments = (
            self._routes.where(_IS_HOT_CELL).groupBy("handle").agg(largest_cell)
        )
        assignments = materialize_as_table(
            assignments.select("handle", "home.clique", "home.stripe")
        )
        members = self._sets.join(broadcast_if_small(assignments, 40), "handle")
        sample_size = F.count("*").over(Window.partitionBy("clique")).alias("n_voters")
        sample_sets = members.where("stripe = 0").select(
            "clique", "tokens", sample_size
        )
        sample_tokens = sample_sets.select(
            "clique", "n_voters", F.explode("tokens").alias("token")
        )
        majority_tokens = (
            sample_tokens.groupBy(sample_tokens.columns)
            .count()
            .where("2 * count > n_voters")
        )
        centroids = majority_tokens.groupBy("clique").agg(
            F.collect_list("token").alias("centre")
        )
        centroids = broadcast_if_small(
            materialize_as_table(centroids), 8 * F.size("centre") + 40
        )
        overlap_bound = "2L * size(array_intersect(tokens, centre)) - size(centre)"
        meets_threshold = f"({overlap_bound}) * {numerator + denominator} >= {2 * numerator} * n_shingles"
        clique_members = members.join(centroids, "clique").where(meets_threshold)
        return materialize_as_table(clique_members.select("handle", "clique"))

    def tiles_between(self, cliques: DataFrame) -> GroupedData:
        """Return tiles for all pairs except those within one of the materialized ``cliques``."""
        members = self._routes.join(broadcast_if_small(cliques, 32), "handle", "left")
        singleton_id = F.when(F.isnull("clique"), F.col("handle")).alias("own")
        hot_members = members.where(_IS_HOT_CELL).withColumn(
            "component", F.struct("clique", singleton_id)
        )
        non_hot_plan = members.where(f"NOT {_IS_HOT_CELL}").selectExpr(
            "*", *_ALL_STRIPES
        )
        plan = non_hot_plan.union(
            _isolate_largest_component(hot_members.drop("stripe")).select(
                non_hot_plan.columns
            )
        )
        return self._tiles(plan, "clique")

    def remaining_tiles(self, components: DataFrame) -> GroupedData:
        """Return tiles that could still merge components, given each ``handle``'s ``component``."""
        members = self._routes.where(_IS_HOT_CELL).join(components, "handle")
        plan = _isolate_largest_component(
            members.withColumnRenamed("stripe", "earlier_stripe")
        )
        return self._tiles(plan, "earlier_stripe")

    def _tiles(self, plan: DataFrame, *extra_cols: str) -> GroupedData:
        replicated_sets = plan.join(self._sets, "handle").withColumn(
            "other", F.explode(F.sequence("first", "last"))
        )
        tile_keys = "least(stripe, other) AS low", "greatest(stripe, other) AS high"
        tile_rows = replicated_sets.selectExpr(
            "cell", *tile_keys, "stripe", "routed", *self._sets.columns, *extra_cols
        )
        return tile_rows.groupBy("cell", "low", "high")


def _isolate_largest_component(members: DataFrame) -> DataFrame:
    """Build a plan that puts each cell's largest ``component`` in dedicated stripes.

    Those stripes are only compared with stripes outside the component.
    """
    component_loads = members.groupBy("cell", "component").agg(
        F.sum("load").alias("load")
    )
    stripe_counts = component_loads.groupBy("cell").agg(
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.max("load")).alias("n_inside"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_outside"),
    )
    stripe_counts = broadcast_if_small(
        materialize_as_table(stripe_counts.where("n_outside > 0")), 128
    )
    stripe_exprs = "n_outside + pmod(handle, n_inside), pmod(handle, n_outside)"
    return members.join(stripe_counts, "cell").selectExpr(
        "*",
        f"if(component = largest, {stripe_exprs}) AS stripe",
        "0L AS first",
        "n_outside - 1 + if(component = largest, 0, n_inside) AS last",
    )


def _routes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to its cells, with the prefix tokens ``routed`` to each cell.

    Three filters prune the postings:

    - Drop a token that has the same predecessor in all its sets, since it cannot be any pair's
      rarest shared token.
    - Drop a posting whose set has too few tokens remaining to match even the token's smallest set.
    - Drop a token if none of its sets has enough tokens remaining to be the smaller set of a pair.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def can_reach_overlap(other_size: str) -> str:
        return f"remaining * {numerator + denominator}L >= {numerator} * (n_shingles + {other_size})"

    min_overlap = f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    prefix = f"slice(tokens, 1, int(size(tokens) - {min_overlap} + 1))"
    posting_fields = "t AS token, if(i = 0, -1, tokens[i - 1]) AS before, size(tokens) - i AS remaining"
    postings = sets.selectExpr(
        "handle",
        "n_shingles",
        f"inline(transform({prefix}, (t, i) -> struct({posting_fields})))",
    )
    adds_candidates = "count(*) > 1 AND (min(before) < max(before) OR min(before) = -1)"
    token_cells = postings.groupBy("token").agg(
        F.min("handle").alias("cell"),
        F.min("n_shingles").alias("smallest"),
        F.expr(f"{adds_candidates} AND any({can_reach_overlap('n_shingles')})").alias(
            "useful"
        ),
    )
    token_cells = materialize_as_table(token_cells.where("useful").drop("useful"))
    routed_postings = postings.join(broadcast_if_small(token_cells, 40), "token").where(
        can_reach_overlap("smallest")
    )
    return routed_postings.groupBy("cell", "handle", "n_shingles").agg(
        F.collect_list("token").alias("routed")
    )
