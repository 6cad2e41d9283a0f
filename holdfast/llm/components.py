"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from holdfast.llm.runtime import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (node, other) to its ``root``, the smallest node in its component.

    Each node takes its smallest neighbour as its parent. Each iteration shortcuts parent edges to the grandparent and
    moves all other edges to the parents of their endpoints (Liu and Tarjan, 2019), until every component is a star.
    The edge count never grows, and path lengths halve in each iteration.
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    materialize = partial(workspace.store, made_from=edges.count())
    edges = materialize(_canonicalize_edges(edges, node, other, lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        new_dst = coalesce("above", "other")
        new_src = when(other == parent, node).otherwise(parent)
        edges = materialize(
            _canonicalize_edges(
                joined, new_src, new_dst, (other != parent) | (other != new_dst)
            )
        )
    return edges.select("node", other.alias("root"))


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    edges = df.filter(src != dst).select(*endpoints, changed.alias("moved"))
    return edges.groupBy("node", "other").agg(F.max("moved").alias("moved"))
