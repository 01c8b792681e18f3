"""Find tree roots and connected components in a logarithmic number of passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.scratch import materialize_as_table

_HOPS_PER_PASS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` for each (``node``, ``parent``) row of a forest.

    Uses pointer jumping: each pass quadruples the distance an unresolved node's pointer covers,
    and only unresolved nodes are rewritten. The input must be acyclic.
    """
    updated = pointers = materialize_as_table(
        parents.selectExpr("node", "parent AS root", "1 AS depth", "false AS settled")
    )
    resolved = pointers.limit(0)
    while not (unresolved := updated.where("NOT settled")).isEmpty():
        ancestors = pointers.selectExpr(
            "node AS root", "struct(root, depth, settled) AS above"
        )
        for _ in range(_HOPS_PER_PASS):
            unresolved = unresolved.join(ancestors, "root", "left").selectExpr(
                "node",
                "coalesce(above.root, root) AS root",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.settled, true) AS settled",
            )
        updated = materialize_as_table(unresolved)
        pointers = resolved.union(updated)
        resolved = resolved.union(updated.where("settled"))
    return resolved.drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to its ``component``, given undirected (``a``, ``b``) edges.

    A component is identified by its smallest node, which has no output row. Each iteration links
    every node to its smallest neighbour with a lower ID, contracts the resulting trees to their
    roots, and continues with the edges between roots. The node count at least halves every two
    iterations, and adjacency lists are never collected, even for high-degree nodes.
    """
    edges = _deduplicate_edges(edges)
    components = edges.limit(0).selectExpr("a AS node", "b AS component")
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        components = _replace_with_root(components, "component", roots).union(roots)
        edges = _deduplicate_edges(
            _replace_with_root(_replace_with_root(edges, "a", roots), "b", roots)
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize_as_table(normalized.distinct())


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(df.columns)
