"""LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted rows rather than tries.

Each text has one path of MinHash values per tree. The first ``ROOT_DEPTH`` values are hashed into
``root``, and each remaining value contributes one byte to ``branch``, so sorting by (root, branch)
lists the trie's leaves in order. A text's *region* is its shallowest subtree, at or below the root,
that contains at most ``region_size`` texts. Denser data produces deeper regions.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    inline,
    lag,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from snapshotlake.llm.shingles import ShingleSets
from snapshotlake.llm.tables import Materializer
from snapshotlake.llm.texts import sizes_to_bounds, list_column, mix64, struct_column

ROOT_DEPTH = 5
BRANCH_DEPTH = 8
PATHS_SCHEMA = "array<struct<root: bigint, branch: bigint>>"

# Each root bucket is salted into slices of about this many rows to bound the per-task sort size.
_SLICE_ROWS = 256


def required_tree_count(similarity: float, miss_rate: float) -> int:
    """Return the number of trees needed for a false negative rate of at most ``miss_rate``.

    A false negative is a pair of sets with the given ``similarity`` that share no root.
    """
    miss_per_tree = 1 - similarity**ROOT_DEPTH
    return math.ceil(math.log(miss_rate, miss_per_tree)) if miss_per_tree else 1


def compute_tree_paths(sets: ShingleSets, num_trees: int) -> pa.Array:
    """Compute each shingle set's path in every tree. Empty sets have no paths."""
    depth = ROOT_DEPTH + BRANCH_DEPTH
    labels = mix64(
        sets.min_hashes(num_trees * depth).reshape(-1, depth).astype(np.uint64)
    )
    roots = reduce(lambda acc, label: mix64(acc) ^ label, labels[:, :ROOT_DEPTH].T)
    branches = (
        np.ascontiguousarray(labels[:, ROOT_DEPTH:], np.uint8).view(">i8").ravel()
    )
    paths = struct_column(root=roots.view(np.int64), branch=branches.astype(np.int64))
    return list_column(sizes_to_bounds((sets.sizes > 0) * num_trees), paths)


def find_colliding_leaves(paths_df: DataFrame, keep: Materializer) -> DataFrame:
    """Explode (node, paths) into leaves that share a root, adding bucket size as ``population``."""
    leaves = paths_df.select("node", inline("paths"))
    roots = (
        leaves.groupBy("root")
        .agg(count("*").alias("population"))
        .where("population > 1")
    )
    return leaves.join(keep(roots), "root")


def generate_candidate_pairs(
    leaves: DataFrame, region_size: int, crowd_partners: int, keep: Materializer
) -> DataFrame:
    """Return distinct (node, other) candidate pairs.

    Root buckets with at most ``region_size`` texts produce all pairs. Across its larger buckets, a
    text is paired only with the top ``crowd_partners`` neighbors by common prefix length and with
    the most central text. The caller must handle any texts that this leaves unconnected.
    """
    neighbors = _pair_region_neighbors(leaves, region_size)
    pairs = neighbors.groupBy("node", "other").agg(
        (F.min("population") <= region_size).alias("sparse"),
        F.max("prefix").alias("prefix"),
    )
    rank_window = Window.partitionBy("node").orderBy(desc("prefix"), "other")
    selected_pairs = pairs.withColumn("place", row_number().over(rank_window)).where(
        col("sparse") | (col("place") <= crowd_partners)
    )
    hub_pairs = _pair_with_hubs(leaves.where(col("population") > region_size), keep)
    edges = (
        selected_pairs.select("node", "other").union(hub_pairs).where("node <> other")
    )
    normalized = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return normalized.distinct()


def _pair_region_neighbors(leaves: DataFrame, region_size: int) -> DataFrame:
    """Pair each leaf with its immediate predecessor and all preceding leaves in its region."""
    salt = pmod(xxhash64("node", "root"), ceil(col("population") / _SLICE_ROWS))
    window = Window.partitionBy("root", "slice").orderBy("branch", "node")
    predecessors = [
        struct(
            lag("node", offset).over(window).alias("other"),
            _common_prefix_length(
                col("branch"), lag("branch", offset).over(window)
            ).alias("prefix"),
        )
        for offset in range(1, region_size + 1)
    ]
    lagged_df = leaves.withColumn("slice", salt).withColumn(
        "earlier", array(*predecessors)
    )

    # A subtree is oversized if it contains both a leaf and the leaf ``region_size`` rows before it.
    oversized_depth = F.max(col("earlier")[region_size - 1]["prefix"])
    depth = coalesce(
        oversized_depth.over(window.rowsBetween(0, region_size)) + 1, lit(ROOT_DEPTH)
    )
    return (
        lagged_df.withColumn("depth", depth)
        .select(
            "node", "population", "depth", posexplode("earlier").alias("steps", "leaf")
        )
        .where("leaf.other IS NOT NULL AND (steps = 0 OR leaf.prefix >= depth)")
        .select("node", "population", "leaf.*")
    )


def _common_prefix_length(branch: Column, other: Column) -> Column:
    """Return the common prefix length of two paths sharing a root, or null if ``other`` is null."""
    diff_bits = branch.bitwiseXOR(other)
    suffix_length = when(diff_bits == 0, 0).otherwise(
        ceil(length(F.hex(diff_bits)) / 2)
    )
    return ROOT_DEPTH + BRANCH_DEPTH - suffix_length


def _pair_with_hubs(oversized_df: DataFrame, keep: Materializer) -> DataFrame:
    """Pair each text with the highest-centrality text across its oversized root buckets.

    Near-duplicates of the same original may not be similar to each other, but the original shares
    the most roots with all of them.
    """
    centrality = struct(F.sum("population").over(Window.partitionBy("node")), "node")
    centrality_df = oversized_df.select("root", "node", centrality.alias("centrality"))
    hubs = keep(centrality_df.groupBy("root").agg(F.max("centrality").alias("hub")))
    return (
        oversized_df.join(hubs, "root")
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("other"))
    )
