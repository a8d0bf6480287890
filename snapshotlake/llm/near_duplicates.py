"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. An LSH forest generates candidate pairs, which are verified
on the full shingle sets and merged into connected components. Where a dense region of the forest
still spans several components, prefix filtering (Xiao et al., 2008) finds all remaining edges
exactly.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from snapshotlake.llm import lsh_forest
from snapshotlake.llm.shingles import ShingleSets
from snapshotlake.llm.tables import Materializer, pack_row, work_tables
from snapshotlake.llm.tasks import content_hash, map_texts, encode_utf8
from snapshotlake.llm.texts import Texts, list_column, struct_column
from snapshotlake.operators.components import connected_components
from snapshotlake.sources.scratch import materialize

# The 64-bit words of the bitmap that the exact pass uses to compare two sets without their texts.
_PARITY_WORDS = ("parity_0", "parity_1", "parity_2", "parity_3")


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold and LSH forest settings for near-duplicate detection.

    ``miss_rate`` is the probability that a pair exactly at ``percent`` shares no root in any tree.
    ``region_size`` and ``crowd_partners`` only shift work between the forest and the exact pass.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6
    region_size: int = 8
    crowd_partners: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    def reached_by(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (doc_id, text) row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
    equals the row's id. A null or wordless text matches nothing. A null id is used as the component
    id only if the component has no other. Duplicate input rows produce duplicate output rows.
    """
    keyed_df = documents.select("doc_id", content_hash("text").alias("key"))
    component_id = expr("IF(n_shingles > 0, first.doc_id, doc_id)")
    return keyed_df.join(_find_duplicate_groups(documents, rule), "key").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate each group to the single row with the smallest id, keeping all wordless rows.

    Ties between equal or null ids are broken by a hash of the text, then of the whole row.
    """
    has_words = coalesce(col("text").rlike(r"\S"), lit(False))
    keyed_df = documents.where(has_words).select(
        pack_row(), content_hash("text").alias("key")
    )
    sort_key = _id_sort_key(col("row.doc_id"), xxhash64(col("row").cast("string")))
    distinct_df = keyed_df.groupBy("key").agg(min_by("row", sort_key).alias("row"))
    deduped_df = distinct_df.join(
        _find_duplicate_groups(documents, rule).where("key = first.key"),
        "key",
        "left_semi",
    )
    return deduped_df.select("row.*").union(documents.where(~has_words))


def _id_sort_key(doc_id: Column, tiebreaker: Column | str) -> Column:
    return struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), tiebreaker)


def _find_duplicate_groups(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``key``, ``n_shingles`` and the group's ``first`` document for each distinct text."""
    keyed_df = documents.select(
        "doc_id", content_hash("text").alias("key"), encode_utf8("text").alias("text")
    )
    schema = f"struct<n_shingles: bigint, paths: {lsh_forest.PATHS_SCHEMA}>"
    signatures = (
        keyed_df.withColumn(
            "signed", map_texts(partial(_compute_signatures, rule), schema, "text")
        )
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), first("signed").alias("signed"))
    )
    with work_tables(documents.sparkSession) as keep:
        # Materialize the generated node ids so that they stay stable.
        node_id = monotonically_increasing_id().alias("node")
        nodes = keep(signatures.select(node_id, "key", "doc_id", "signed.*"))
        leaves = keep(lsh_forest.find_colliding_leaves(nodes, keep))

        # This is the only shuffle of the full corpus. It extracts the texts with an LSH collision.
        candidates = nodes.drop("paths").join(leaves.select("node").distinct(), "node")
        texts = keep(
            keyed_df.groupBy("key")
            .agg(first("text").alias("text"))
            .join(candidates, "key")
        )
        pairs = lsh_forest.generate_candidate_pairs(
            leaves, rule.region_size, rule.crowd_partners, keep
        )
        edges = keep(_confirmed(keep(pairs), texts, rule))
        components = connected_components(edges, "node", "other")

        dense_leaves = leaves.where(col("population") > rule.region_size)
        pairs = keep(
            _find_cross_component_candidates(
                _find_unresolved_nodes(dense_leaves, components, keep),
                texts,
                rule,
                keep,
            )
        )
        if not pairs.isEmpty():
            edges = keep(_confirmed(pairs, texts, rule).union(components))
            components = connected_components(edges, "node", "other")

        members = _with_component(nodes.drop("paths"), components)
        representative = F.min(_id_sort_key(col("doc_id"), "key")).alias("first")
        groups = members.join(
            keep(members.groupBy("component").agg(representative)), "component"
        )
        return materialize(groups.select("key", "n_shingles", "first"))


def _compute_signatures(rule: SimilarityRule, texts: Texts) -> pa.Array:
    shingle_sets = ShingleSets.of(texts, rule.shingle_words)
    n_trees = lsh_forest.required_tree_count(rule.percent / 100, rule.miss_rate)
    return struct_column(
        n_shingles=shingle_sets.sizes,
        paths=lsh_forest.compute_tree_paths(shingle_sets, n_trees),
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the (node, other) pairs whose full shingle sets meet the similarity threshold."""

    def compute_overlap(left_texts: Texts, right_texts: pa.Array) -> pa.Array:
        left, right = (
            ShingleSets.of(side, rule.shingle_words)
            for side in (left_texts, Texts.of(right_texts))
        )
        return struct_column(
            overlap=left.overlaps(right), sizes=left.sizes + right.sizes
        )

    node_texts = texts.select("node", "text")
    text_pairs = pairs.join(node_texts.toDF("other", "other_text"), "other").join(
        node_texts, "node"
    )
    overlap_stats = map_texts(
        compute_overlap, "struct<overlap: bigint, sizes: bigint>", "text", "other_text"
    )
    scored_df = text_pairs.select("node", "other", overlap_stats.alias("sets"))
    return scored_df.where(
        rule.reached_by(col("sets.overlap"), col("sets.sizes"))
    ).drop("sets")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = nodes.join(components, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _find_unresolved_nodes(
    dense_leaves: DataFrame, components: DataFrame, keep: Materializer
) -> DataFrame:
    """Return (node, component) for the nodes under dense roots that span several components."""
    leaves = _with_component(dense_leaves.select("root", "node"), components)
    root_stats = leaves.groupBy("root").agg(
        expr("min(component) < max(component) AS mixed")
    )
    return (
        leaves.join(keep(root_stats.where("mixed")), "root", "left_semi")
        .drop("root")
        .distinct()
    )


def _find_cross_component_candidates(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityRule, keep: Materializer
) -> DataFrame:
    """Return candidate pairs of these nodes from different components, with no false negatives.

    Prefix filter: shingles are ordered by ascending frequency. The overlap of two sets is bounded
    by the shorter suffix from their first shared shingle, so that shingle must come early in both.
    Bitmap filter (Sandes et al., 2020): each shingle shared across components flips one bit of its
    set's bitmap, and two sets differ in at least as many such shingles as bits. This prunes most
    false positives inside the join.
    """

    def extract_shingles(chunk: Texts) -> pa.Array:
        shingle_sets = ShingleSets.of(chunk, rule.shingle_words)
        return list_column(shingle_sets.bounds, shingle_sets.hashes.view(np.int64))

    shingles = map_texts(extract_shingles, "array<bigint>", "text").alias("shingles")
    node_shingles = keep(
        texts.join(nodes, "node").select("node", "component", "n_shingles", shingles)
    )
    postings = node_shingles.select(
        "node", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        expr("min(component) < max(component) AS spans"),
        expr("count(*) AS frequency"),
        expr("min(n_shingles) AS smallest"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = pmod(F.hash("shingle"), len(_PARITY_WORDS))
    bit_mask = expr("1L << int(shingle & 63)")
    filter_columns = {
        "remaining": row_number().over(frequency_window).cast("bigint"),
        "spanning": count("*").over(node_window),
        **{
            name: zeroifnull(
                bit_xor(when(word_index == index, bit_mask)).over(node_window)
            )
            for index, name in enumerate(_PARITY_WORDS)
        },
    }
    set_size = col("n_shingles")
    suffix_size = col("remaining")
    prefix_postings = keep(
        postings.join(keep(shingle_stats.where("spans")), "shingle")
        .withColumns(filter_columns)
        .where(
            rule.reached_by(suffix_size, set_size + greatest(suffix_size, "smallest"))
        )
        .select("shingle", "node", "component", "n_shingles", *filter_columns)
    )

    # Every pair has a side outside the shingle's largest component, so skip that one's self-join.
    component_counts = prefix_postings.groupBy("shingle", "component").count()
    top_component = expr("max(struct(count, component)).component AS top")
    largest_components = keep(component_counts.groupBy("shingle").agg(top_component))
    minority_postings = prefix_postings.join(largest_components, "shingle").where(
        "component <> top"
    )
    pairs = (
        keep(minority_postings).alias("a").join(prefix_postings.alias("b"), "shingle")
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in _PARITY_WORDS
    )
    bitmap_bound = expr(f"(a.spanning + b.spanning - ({hamming_distance_sql})) div 2")
    max_overlap = least("a.remaining", "b.remaining", bitmap_bound)
    return (
        pairs.where("b.component = top OR a.component < b.component")
        .where(rule.reached_by(max_overlap, col("a.n_shingles") + col("b.n_shingles")))
        .selectExpr(
            "greatest(a.node, b.node) AS node", "least(a.node, b.node) AS other"
        )
        .distinct()
    )
