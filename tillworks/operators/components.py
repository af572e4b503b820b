"""Connected components by randomised contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillworks.operators.dedup import group_by_text
from tillworks.operators.joins import lookup, lookup_all
from tillworks.plans.execution import materialize
from tillworks.plans.sizing import estimated_bytes

_ENDPOINT_COLUMNS = ("one", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, a representative node.

    Each iteration relabels every node with the lowest-hashing node among itself and its neighbours,
    then drops self-loops. The graph shrinks by a constant factor in expectation, so a chain of n
    nodes takes about log2(n) iterations, each cheaper than the last. Neighbours are only ever
    aggregated, so high-degree nodes are not a bottleneck.
    """
    edges = materialize(edges.toDF(*_ENDPOINT_COLUMNS))
    label_history = []
    while not label_history or not edges.isEmpty():
        label_history.append(
            materialize(_assign_labels(edges, seed=len(label_history)))
        )
        edges = materialize(_relabel_edges(edges, label_history[-1]))

    components = label_history.pop()
    size_bytes = estimated_bytes(components)
    for labels in reversed(label_history):
        joined = lookup(
            labels,
            components.toDF("component", "final"),
            "component",
            "left",
            size_bytes,
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
        size_bytes = estimated_bytes(labels)
    return materialize(components)


def _assign_labels(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), F.col(node_col).alias("name")
        )

    candidates = edges.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("node"),
        least(*map(sort_key, _ENDPOINT_COLUMNS)).alias("offer"),
    )
    labels = group_by_text(candidates, "node").agg(
        F.min("offer")["name"].alias("component")
    )
    return labels.select("node", "component")


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    new_cols = [f"new_{col}" for col in _ENDPOINT_COLUMNS]
    return (
        lookup_all(
            edges,
            {
                col: labels.toDF(col, new_col)
                for col, new_col in zip(_ENDPOINT_COLUMNS, new_cols)
            },
        )
        .select(least(*new_cols), greatest(*new_cols))
        .toDF(*_ENDPOINT_COLUMNS)
        .filter("one != other")
        .distinct()
    )
