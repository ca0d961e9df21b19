"""Connected components over shared keys or explicit edges.

Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014), which converges in a polylogarithmic number of rounds regardless of graph diameter and
never increases the edge count. Between rounds, each task also applies path compression within its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from scanfold.operators.skew import with_group_aggregates
from scanfold.session import estimate_size_bytes, materialize

# Invariant: every edge points from the larger node (``child``) to the smaller node (``parent``).
_MAX_BUFFER_BYTES = 64 * 2**20
_STORED_BYTES_PER_TASK = 16 * 2**20


def connected_components_by_key(memberships: DataFrame) -> DataFrame:
    """Compute connected components of ``member`` strings, where members that share a ``key`` are connected.

    Returns ``member`` and ``leader``, the minimum member of its component. Leaders themselves are omitted,
    so use ``coalesce(leader, member)`` after a left join to get the component ID of every member.
    """
    by_key = with_group_aggregates(
        memberships, ["key"], "member", parent=F.min("member")
    )
    return _to_component_labels(
        _compress_edges(by_key.select(col("member").alias("child"), "parent"))
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Like ``connected_components_by_key``, but for a stored two-column edge list of any orderable type.

    Edges are first coalesced into partitions of bounded size, since a task can only compress paths within
    its own partition.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("child"), least(*pairs.columns).alias("parent")
    )
    num_partitions = min(
        estimate_size_bytes(pairs) // _STORED_BYTES_PER_TASK + 1, 2**31 - 1
    )
    return _to_component_labels(
        _compress_edges_per_partition(edges.coalesce(num_partitions))
    )


def _to_component_labels(edges: DataFrame) -> DataFrame:
    while not _is_star_forest(edges):
        edges = _compress_edges(
            _apply_small_star(_compress_edges(_apply_large_star(edges)))
        )
    return edges.select(col("child").alias("member"), col("parent").alias("leader"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to that node's minimum parent, if it has one."""
    adjacency = edges.select(
        col("parent").alias("node"), "child", "parent"
    ).unionByName(
        edges.select(col("child").alias("node"), "parent"), allowMissingColumns=True
    )
    with_min_parent = with_group_aggregates(
        adjacency, ["node"], coalesce("child", "parent"), least=F.min("parent")
    )
    return with_min_parent.filter(col("child").isNotNull()).select(
        "child", col("least").alias("parent")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent = with_group_aggregates(
        edges, ["child"], "parent", least=F.min("parent")
    )
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    return with_min_parent.select(child.alias("child"), col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has degree one, which means its parent is the root of its component."""
    endpoints = edges.select(posexplode(array("child", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n_links"), bool_or(col("end") == 0).alias("is_child")
    )
    return degrees.filter(col("is_child") & (col("n_links") > 1)).isEmpty()


def _compress_edges(edges: DataFrame) -> DataFrame:
    return _compress_edges_per_partition(
        edges.filter(col("child") != col("parent")).distinct()
    )


def _compress_edges_per_partition(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInArrow(_compress_edge_batches, edges.schema.toNullable())
    )


def _compress_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _MAX_BUFFER_BYTES:
            yield _to_star_forest(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_forest(pa.Table.from_batches(buffer))


def _to_star_forest(edges: pa.Table) -> pa.RecordBatch:
    """Reduce ``edges`` to a minimal equivalent set in which each node points to its component's minimum node."""
    nodes = pc.unique(
        pa.chunked_array(edges["child"].chunks + edges["parent"].chunks)
    ).sort()
    children, parents = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("child", "parent")
    )
    roots = np.arange(len(nodes))
    while (roots[children] != roots[parents]).any():
        endpoint_roots = roots[children], roots[parents]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(roots[non_roots])], names=["child", "parent"]
    )
