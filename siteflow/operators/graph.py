"""Connected components of an undirected graph held as an edge DataFrame.

The graph shrinks in every round.  Each task first replaces its own edges by one
edge from every node to the smallest node it can reach through them, which changes
no component.  A graph that then has few enough edges for one task is finished
there.  A larger one is contracted: every node is merged into its smallest
neighbour, which leaves at most half of the nodes, and the round is repeated on
what remains.  At the end the merges are followed back.

Aggregations have a map-side partial step, so a hub node costs one row per task,
and every round is written with ``checkpoint()`` in the session's checkpoint
folder, so an executor loss doesn't bring earlier rounds back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteflow.session import checkpoint_root

#: Edges that one task takes on at the end (tens of MB).
TASK_EDGES = 500_000


def reach_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One edge (a, b) from every node to the smallest one that these edges connect it with."""
    parent: dict = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    if schema is not None:
        ends = [(x, up) for x in list(parent) if (up := root(x)) != x]
        yield from pa.table({"a": [x[0] for x in ends], "b": [x[1] for x in ends]}, schema=schema).to_batches()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", task_edges: int = TASK_EDGES) -> DataFrame:
    """``(node, component)`` where component is the smallest node of its component.

    ``edges`` holds undirected edges; self-loops may be used to add isolated
    nodes.  Node values must be orderable (strings compare in binary order).
    """
    checkpoint_root(edges.sparkSession)
    whole = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a is not null and b is not null").distinct().checkpoint()
    schema = whole.schema
    merged: list[DataFrame] = []
    left = whole
    while True:
        left = left.filter("a != b").mapInArrow(reach_smallest, schema).checkpoint()
        if left.count() <= task_edges:
            break
        both = left.union(left.select("b", "a"))
        up = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("b")).toDF("node", "up").checkpoint()
        merged.append(up)
        left = left.join(up.toDF("a", "x"), "a").join(up.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()

    labels = left.repartition(1).mapInArrow(reach_smallest, schema).toDF("node", "component")
    for up in reversed(merged):
        labels = up.join(labels.toDF("up", "component"), "up", "left").select("node", F.coalesce("component", "up").alias("component"))
    nodes = whole.select(F.col("a").alias("node")).union(whole.select("b")).distinct()
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component")).checkpoint()
