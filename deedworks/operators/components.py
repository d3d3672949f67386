"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration rehashes the nodes and merges every node into the one with the lowest hash among
itself and its neighbours. The graph shrinks by a constant factor in expectation regardless of
topology, so even a long chain takes logarithmically many iterations and the total work is
linear in the number of edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from deedworks.operators.skew import lookup_join
from deedworks.sources.scratch import materialize, materialize_if_large


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(iteration), node)

    target = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), target.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, labels.select("node", "component").toDF(column, "_label"), [column]
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected integer edges ``a``, ``b``.

    Each component is labelled with one of its node ids. Nodes with only self-loops are omitted.
    """
    graph = materialize(_normalize_edges(edges))
    merge_history = []
    while not graph.isEmpty():
        targets = materialize_if_large(_merge_targets(graph, len(merge_history)))
        merge_history.append(targets)
        graph = materialize(
            _normalize_edges(_relabel(_relabel(graph, "a", targets), "b", targets))
        )

    labels = merge_history.pop() if merge_history else graph.toDF("node", "component")
    for targets in reversed(merge_history):
        labels = _relabel(targets, "component", labels)
    return labels
