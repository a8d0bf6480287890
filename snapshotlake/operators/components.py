"""Connected components of a graph with 64-bit node ids.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which never add edges and converge quickly even on long chains. Between
iterations, each task also contracts the subgraph in its partition. Leaves, including all converged
components, are then pruned and reattached at the end, so each iteration processes fewer edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snapshotlake.operators.counting import observe_count
from snapshotlake.operators.skew import lookup_join
from snapshotlake.session import pickle_package_by_value
from snapshotlake.sources.scratch import materialize, materialized

pickle_package_by_value(__name__)


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, task_edges: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to the smallest id in its connected component, as ``component``.

    The smallest node of each component is omitted. Each task processes about ``task_edges`` edges.
    """
    edges = df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    ).where("node <> parent")
    return _contract_to_stars(edges, task_edges).withColumnRenamed(
        "parent", "component"
    )


def _contract_to_stars(edges: DataFrame, task_edges: int) -> DataFrame:
    """Contract edges, each from a ``node`` to a smaller ``parent``, into one star per component."""
    edges = _contract_edges_per_partition(edges, task_edges)
    observed_inner = observe_count(_find_inner_nodes(edges))
    with materialized(observed_inner.rows) as inner_nodes:
        if not observed_inner.count:
            return edges
        flagged = materialize(lookup_join(edges, inner_nodes, ["node"], "left"))
    inner_edges = flagged.where("is_inner")
    leaf_edges = flagged.where("is_inner IS NULL")
    stars = _contract_to_stars(
        _small_star(materialize(_large_star(inner_edges))), task_edges
    )
    roots = stars.selectExpr("node AS parent", "parent AS root")
    reattached = lookup_join(leaf_edges, roots, ["parent"], "left")
    return materialize(
        stars.union(reattached.selectExpr("node", "coalesce(root, parent)"))
    )


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and either a second parent or a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("some(is_child) AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest neighbor."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = lookup_join(edges, _min_parent_per_node(edges), ["node"])
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _contract_edges_per_partition(edges: DataFrame, task_edges: int) -> DataFrame:
    with materialized(edges) as staged:
        sharded = staged.repartition(staged.count() // task_edges + 1)
        return materialize(
            sharded.mapInArrow(_to_star_edges, "node long, parent long").distinct()
        )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its smallest reachable node."""
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    ids, endpoints = np.unique(
        [column.to_numpy() for column in table], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
    non_root_mask = ids != ids[root]
    columns = [
        pa.array(values[non_root_mask], pa.int64()) for values in (ids, ids[root])
    ]
    yield pa.record_batch(columns, names=["node", "parent"])
