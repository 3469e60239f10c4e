"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.llm.selection import broadcast_or_shuffle_join
from plantshift.sources.scratch import Materializer


def connected_components(edge_list: DataFrame, stage: Materializer) -> DataFrame:
    """Return ``id, component`` rows for a two-column edge list, where ``component`` is the smallest reachable id.

    The smallest node of each component is omitted. In each iteration, every node takes its smallest lower-id
    neighbour as its parent, and every edge is rewired to the parents of its endpoints. This preserves the components,
    never increases the edge count and roughly halves the length of chains, until every component is a star.
    """
    edges = stage(_normalize_edges(edge_list, *map(F.col, edge_list.columns)))
    while True:
        lower_neighbours = edges.select(F.col("high").alias("node"), "low")
        endpoints = lower_neighbours.unionByName(
            edges.select(F.col("low").alias("node")), allowMissingColumns=True
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("leader"), F.count("*").alias("degree")
        )
        child_nodes = stage(nodes.where(F.col("leader").isNotNull()))
        if child_nodes.where(F.col("degree") > 1).isEmpty():
            return edges.toDF("id", "component")
        for endpoint in ("high", "low"):
            edges = broadcast_or_shuffle_join(
                edges,
                child_nodes.select("node", "leader").toDF(
                    endpoint, f"{endpoint}_leader"
                ),
                endpoint,
                "left",
            )
        rewired_high = F.when(
            F.col("high_leader") == F.col("low"), F.col("high")
        ).otherwise(F.col("high_leader"))
        edges = stage(
            _normalize_edges(edges, rewired_high, F.coalesce("low_leader", "low"))
        )


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    ordered_edges = edges.where(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return ordered_edges.distinct()
