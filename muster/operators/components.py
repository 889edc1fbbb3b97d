"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration,
every node merges into the neighbour with the lowest hash. The graph shrinks by a constant factor in expectation
regardless of its shape, so a chain of a million nodes takes about twenty iterations rather than a million.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from muster.operators.joins import lookup_join
from muster.session import checkpoint

MergeFunction = Callable[[DataFrame, int], DataFrame]


def _pick_min_neighbour(links: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    return links.groupBy(col("a").alias("node")).agg(
        F.min(least(*ranked))["node"].alias("component")
    )


def connected_components(
    edges: DataFrame, merge_fn: MergeFunction = _pick_min_neighbour
) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list of non-null nodes.

    Returns ``node`` and ``component``, where each component is identified by one of its nodes. Nodes that have
    only self-loops are omitted.

    ``merge_fn`` runs one iteration. It takes the edges ``a``, ``b`` in both directions and the 0-based iteration
    number, and assigns each ``node`` a ``component``: the first-ranked among the node itself, its neighbours and any
    other nodes known to be reachable from it.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    links = checkpoint(
        edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    )
    mappings = []
    for seed in count():
        mapping = checkpoint(merge_fn(links, seed))
        mappings.append(mapping)
        contracted = _relabel(_relabel(links, "a", mapping), "b", mapping)
        links = checkpoint(contracted.where("a <> b").distinct())
        if links.isEmpty():
            break

    # Later mappings are smaller, so composing them in reverse joins the full node set only once.
    labels = mappings.pop()
    while mappings:
        labels = checkpoint(_relabel(mappings.pop(), "component", labels))
    return labels.select("node", "component")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
