"""Exact k-nearest-neighbor search for every point in a low-dimensional space.

The space is partitioned into cells of bounded size by splitting oversized cells along their two
highest-variance axes at once. Each point searches its own cell to get a radius, then only the other
cells whose bounding box is within that radius. Duplicate points share a single query. Cells are
stored as DataFrames, so nothing that grows with the data is collected to the driver.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    least,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from snapshotlake.functions.columns import l2_norm
from snapshotlake.operators.counting import observe_count
from snapshotlake.operators.picks import top_n_per_key
from snapshotlake.operators.skew import Sharding, lookup_join
from snapshotlake.session import pickle_package_by_value
from snapshotlake.sources.scratch import materialize

pickle_package_by_value(__name__)

_NEIGHBOR_SCHEMA = "id long, neighbor_id long, distance double"
_QUERY_BATCH_SIZE = 512

# Level n has at most 4^n cells. Broadcast the top levels, whose few cells would skew a join.
_MAX_BROADCAST_CELLS = 20_000

# Relative floating-point tolerance for comparing distances computed in different ways.
_EPSILON = 1e-12


def nearest_neighbors(
    points: DataFrame,
    dimensions: int,
    count: int,
    cell_size: int = 2_000,
    tolerance: float = 0,
) -> DataFrame:
    """Find the ``count`` nearest neighbors of each ``id`` by Euclidean distance on ``vector``.

    Returns ``id``, ``place``, ``neighbor_id`` and ``distance``. Ties are broken by the smaller id.

    ``tolerance`` allows each neighbor to be that fraction farther than the true one (Arya et al.,
    1998). At 0.5, about half of the cells are pruned with almost no loss of recall.
    """
    wanted = count + 1
    if cell_size < wanted:
        raise ValueError("a cell must be able to hold a point and all its neighbors")
    # Among duplicate points, only the lowest few ids can be neighbors; the first is the query.
    members, levels = _build_cells(
        top_n_per_key(points, ["vector"], ["id"], wanted, "copy"), dimensions, cell_size
    )
    searchers = members.where("copy = 1").drop("copy")

    matches = _search(searchers, members, ["cell"], wanted)
    if levels:
        matches = materialize(matches)
        probes = materialize(
            _find_candidate_cells(
                _with_search_radius(searchers, matches, wanted, tolerance), levels
            )
        )
        sharding = Sharding.of_rows(probes, ["cell"])
        keys = ["cell", *sharding.columns]
        matches = matches.union(
            _search(sharding.left(probes), sharding.right(members), keys, wanted)
        )

    nearest = (
        top_n_per_key(matches, ["id"], ["distance", "neighbor_id"], wanted)
        .groupBy("id")
        .agg(expr("sort_array(collect_list(struct(distance, neighbor_id))) AS nearest"))
    )
    neighbors_by_vector = searchers.join(nearest, "id").select("vector", "nearest")
    neighbors_sql = (
        f"slice(filter(nearest, each -> each.neighbor_id <> id), 1, {count})"
    )
    return (
        lookup_join(points, neighbors_by_vector, ["vector"])
        .selectExpr("id", f"posexplode({neighbors_sql}) AS (pos, other)")
        .selectExpr("id", "pos + 1 AS place", "other.neighbor_id", "other.distance")
    )


def _build_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a ``cell`` and an upper-bound ``radius``; also return each level's cells.

    A cell's id is its parent's id plus one digit. A parent contains enough neighbors for all of its
    points, so its diagonal is a sufficient search radius even for the only point in a cell.
    """
    pending = materialize(
        points.selectExpr("*", "'' AS cell", "double('inf') AS radius")
    )
    is_oversized = f"size > {cell_size}"
    quadrant = "aggregate(cuts, 0, (digit, cut) -> 2 * digit + int(vector[cut.axis] >= cut.at))"
    levels, assigned = [], []
    while True:
        cell_stats = observe_count(
            _compute_cell_stats(pending, dimensions), is_oversized
        )
        level = materialize(cell_stats.rows)
        levels.append(
            broadcast(level) if 4 ** len(levels) <= _MAX_BROADCAST_CELLS else level
        )
        if not cell_stats.count:
            break
        with_stats = pending.join(levels[-1], "cell")
        assigned.append(with_stats.where(f"NOT {is_oversized}").select(pending.columns))
        pending = materialize(
            with_stats.where(is_oversized).selectExpr(
                *points.columns, f"cell || {quadrant} AS cell", "diagonal AS radius"
            )
        )
    members = (
        materialize(reduce(DataFrame.union, assigned, pending)) if assigned else pending
    )
    return members, levels[1:]


def _compute_cell_stats(members: DataFrame, dimensions: int) -> DataFrame:
    """Compute each cell's size, bounding box and two ``cuts`` that yield strictly smaller cells."""

    def agg_per_axis(agg_func: str, output_col: str) -> Column:
        exprs = ", ".join(f"{agg_func}(vector[{axis}])" for axis in range(dimensions))
        return expr(f"array({exprs}) AS {output_col}")

    def build_split(mean: Column, axis: Column) -> Column:
        low = col("low")[axis]
        high = col("high")[axis]
        # Rounding can put the mean of nearly equal values on or outside the bounding box.
        threshold = when(mean > low, least(mean, high)).otherwise(high)
        variance = when(high > low, col("variance")[axis])
        return struct(
            variance.alias("spread"), axis.alias("axis"), threshold.alias("at")
        )

    top_splits = F.slice(sort_array(transform("mean", build_split), asc=False), 1, 2)
    diagonal = l2_norm(zip_with("high", "low", lambda upper, lower: upper - lower))
    return (
        members.groupBy("cell")
        .agg(
            expr("count(*) AS size"),
            agg_per_axis("min", "low"),
            agg_per_axis("max", "high"),
            agg_per_axis("avg", "mean"),
            agg_per_axis("var_pop", "variance"),
        )
        .select(
            "cell",
            "size",
            "low",
            "high",
            top_splits.alias("cuts"),
            diagonal.alias("diagonal"),
        )
    )


def _with_search_radius(
    searchers: DataFrame, matches: DataFrame, wanted: int, tolerance: float
) -> DataFrame:
    """Tighten ``radius`` for queries with enough in-cell matches and add ``reach`` for pruning."""
    farthest = expr(f"IF(count(*) = {wanted}, max(distance), NULL) AS farthest")
    return searchers.join(matches.groupBy("id").agg(farthest), "id").withColumns(
        {
            "radius": coalesce("farthest", "radius"),
            "reach": coalesce(col("farthest") / (1 + tolerance), "radius"),
        }
    )


def _find_candidate_cells(searchers: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Traverse the tree to find the cells within each query's ``reach``, excluding its own."""
    gaps = expr(
        "transform(vector, (x, axis) -> greatest(low[axis] - x, x - high[axis], 0))"
    )
    is_in_range = l2_norm(gaps) <= col("reach") * (1 + _EPSILON)
    frontier = searchers.selectExpr(
        "id", "vector", "radius", "reach", "cell AS home", "'' AS cell"
    )
    for depth, cells in enumerate(levels):
        children = cells.selectExpr(
            f"left(cell, {depth}) AS cell", "cell AS child", "low", "high"
        )
        frontier = (
            frontier.join(children, "cell", "left")
            .where(isnull("child") | is_in_range)
            .selectExpr(
                "id",
                "vector",
                "radius",
                "reach",
                "home",
                "coalesce(child, cell) AS cell",
            )
        )
    return frontier.where("cell <> home").drop("home")


def _search(
    searchers: DataFrame, members: DataFrame, keys: list[str], wanted: int
) -> DataFrame:
    def group_by_cell(df: DataFrame, *columns: str) -> GroupedData:
        # Both sides share lineage; re-alias the columns to avoid ambiguous references.
        return df.selectExpr(
            *(f"{name} AS {name}" for name in (*keys, *columns))
        ).groupBy(*keys)

    cells = group_by_cell(searchers, "id", "vector", "radius").cogroup(
        group_by_cell(members, "id", "vector")
    )
    return cells.applyInArrow(partial(_search_cell, wanted), _NEIGHBOR_SCHEMA)


def _search_cell(wanted: int, searchers: pa.Table, members: pa.Table) -> pa.Table:
    """Find each query point's nearest neighbors in one cell, limited to its search radius."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if searchers.num_rows and members.num_rows:
        ids = members["id"].to_numpy()
        vectors = _to_matrix(members)
        for start in range(0, searchers.num_rows, _QUERY_BATCH_SIZE):
            batch = searchers.slice(start, _QUERY_BATCH_SIZE)
            row, column, distance = _find_k_nearest(
                _to_matrix(batch), vectors, ids, min(wanted, len(ids))
            )
            mask = distance <= batch["radius"].to_numpy()[row] * (1 + _EPSILON)
            matches.append(
                (batch["id"].to_numpy()[row[mask]], ids[column[mask]], distance[mask])
            )
    columns = [np.concatenate(chunks) for chunks in zip(*matches, strict=True)]
    return pa.table(columns, names=["id", "neighbor_id", "distance"])


def _find_k_nearest(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select candidates with one matrix multiplication, then rank them by exact distance and id."""
    squared_norms = (vectors**2).sum(axis=1)
    scores = squared_norms - 2 * queries @ vectors.T
    error_margin = _EPSILON * (squared_norms.max() + (queries**2).sum(axis=1))
    threshold = np.partition(scores, wanted - 1, axis=1)[:, wanted - 1] + error_margin
    row, column = np.nonzero(scores <= threshold[:, None])
    distance = np.sqrt(((queries[row] - vectors[column]) ** 2).sum(axis=1))
    order = np.lexsort((ids[column], distance, row))
    top_k = order[np.arange(len(row)) - np.searchsorted(row, row) < wanted]
    return row[top_k], column[top_k], distance[top_k]


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
