"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.sources.workspace import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given ``node``-``root`` edges.

    The smallest node itself gets no row. Each iteration attaches every node to its smallest
    neighbour, halves tree heights by pointer jumping, and moves edges between trees up to the
    parents, so even a long chain converges in a logarithmic number of iterations.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    endpoints = (F.col("node"), F.col("root"))
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = edges.where("node != root")
    while True:
        parents = prepare_skew_join_lookup(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        root_parents = parents.select(
            F.col("node").alias("root"), F.col("parent").alias("above")
        )
        is_tree_edge = F.col("root") == F.col("parent")
        source = F.when(is_tree_edge, F.col("node")).otherwise(F.col("parent"))
        endpoints = (source, F.coalesce("above", "root"))
        next_edges = (
            edges.join(parents, "node")
            .join(root_parents, "root", "left")
            .groupBy(
                F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
            )
            .agg(F.bool_and(is_tree_edge & F.isnull("above")).alias("is_final"))
        )
        edges = checkpoint.replace(next_edges.where("node != root"))
        if edges.where("NOT is_final").isEmpty():
            return edges.drop("is_final")
