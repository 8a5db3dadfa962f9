"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node merges into the neighbour with the smallest hash. The graph shrinks by a
constant factor regardless of its diameter, so the number of iterations is logarithmic. Each iteration
is materialized, which truncates the lineage and lets the job survive executor loss.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stridelake.limits import MAX_TASK_EDGES
from stridelake.operators.skew import lookup_join
from stridelake.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of (`a`, `b`) edges with integer or string nodes.

    Returns (`node`, `component`) for each node with an edge to another node; `component` is the id of a member node.
    """
    max_task_edges = MAX_TASK_EDGES.of(edges.sparkSession)
    edges = materialize(_simplify_edges(edges), "edges")
    merge_maps = []
    while edges.count() > max_task_edges:
        merge_maps.append(
            materialize(_merge_targets(edges, seed=len(merge_maps)), "merges")
        )
        edges = materialize(
            _simplify_edges(_contract_edges(edges, merge_maps[-1])), "edges"
        )

    node_type = edges.schema["a"].dataType.simpleString()
    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, f"node {node_type}, component {node_type}"
        ),
        "labels",
    )
    for merge_map in reversed(merge_maps):
        labelled = lookup_join(
            merge_map,
            labels.withColumnRenamed("node", "target"),
            ["target"],
            "node",
            "left",
        )
        labels = materialize(
            labelled.select("node", coalesce("component", "target").alias("component")),
            "labels",
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed_endpoints = (
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("end"))
        for name in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("candidate"),
        )
        .groupBy("node")
        .agg(min_by("candidate.end", "candidate.draw").alias("target"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    remapped = edges.withColumn("edge", xxhash64("a", "b"))
    for endpoint in "ab":
        targets = merge_map.select(
            col("node").alias(endpoint), col("target").alias(f"new_{endpoint}")
        )
        remapped = lookup_join(remapped, targets, [endpoint], "edge")
    return remapped.select(col("new_a").alias("a"), col("new_b").alias("b"))


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of a graph that fits in one task, using vectorised union-find with path compression."""
    endpoints = [column for batch in batches for column in batch.columns]
    if not endpoints:
        return
    encoded = pa.concat_arrays(endpoints[0::2] + endpoints[1::2]).dictionary_encode()
    left, right = np.split(encoded.indices.to_numpy(), 2)
    parent = np.arange(len(encoded.dictionary))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    yield pa.record_batch(
        [encoded.dictionary, encoded.dictionary.take(parent)],
        names=["node", "component"],
    )
