"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.lookup import lookup, lookup_all
from starcast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its component `label`, given a two-column edge list.

    Each iteration relabels every node with the minimum ID among itself and its neighbours, then
    drops the resulting self-loops. Star graphs contract immediately. If node IDs are hashes, and
    therefore randomly ordered, long paths shrink by a constant factor per iteration.
    """
    edges, label_maps = edges.toDF("one", "other"), []
    while not label_maps or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(one, other)) AS node", "least(one, other) AS label"
        )
        label_map = materialize(
            endpoints.groupBy("node").agg(F.min("label").alias("label"))
        )
        label_maps.append(label_map)
        relabelled = lookup_all(
            edges, {col: label_map.toDF(col, f"new_{col}") for col in edges.columns}
        )
        remaining_edges = relabelled.where("new_one != new_other").selectExpr(
            "least(new_one, new_other) AS one", "greatest(new_one, new_other) AS other"
        )
        edges = materialize(remaining_edges.distinct())
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = lookup(label_map, labels.toDF("label", "later"), "label")
        labels = materialize(
            joined.selectExpr("node", "coalesce(later, label) AS label")
        )
    return labels
