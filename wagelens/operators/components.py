"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.frames import lookup_join
from wagelens.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with its `component`, identified by one of its member nodes.

    Each iteration relabels every node with the minimum of itself and its neighbours under a new random ordering.
    This shrinks the graph by a constant factor, even along chains. Once at most `edges_per_task` edges remain,
    they are processed in a single task.
    """
    edges = materialize(edges.select("a", "b"))
    label_mappings = []
    while edges.count() > edges_per_task:
        label_mappings.append(
            materialize(_label_by_min_neighbour(edges, seed=len(label_mappings)))
        )
        edges = materialize(_contract_edges(edges, label_mappings[-1]))
    schema = edges.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).schema
    labels = edges.coalesce(1).mapInArrow(_label_components_locally, schema)
    for label_mapping in reversed(label_mappings):
        final_labels = materialize(labels).toDF("component", "final")
        labels = lookup_join(label_mapping, final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for an in-memory graph with nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("turn"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["name"].alias("component"))
    )


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    partially_relabelled = materialize(
        lookup_join(edges, label_mapping.toDF("a", "new_a"), "a").drop("a").distinct()
    )
    return (
        lookup_join(partially_relabelled, label_mapping.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in edge_batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = find_component_roots(
            *np.split(endpoints.indices.to_numpy(), 2), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
