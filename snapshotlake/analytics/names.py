"""Find ids that share a name.

Pairwise self-joins are avoided because any number of ids may share a placeholder name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snapshotlake.functions.text import normalize_title
from snapshotlake.operators.components import connected_components
from snapshotlake.operators.skew import lookup_join
from snapshotlake.sources.scratch import materialize


def find_shared_names(titles: DataFrame) -> DataFrame:
    """Return the ids for each normalized name that has been used by at least two ids."""
    normalized = materialize(
        titles.select(normalize_title("title").alias("name_key"), "id", "title")
    )
    name_stats = normalized.groupBy("name_key").agg(
        expr("count(DISTINCT id) AS ids"),
        expr("min(id) AS first_id"),
        expr("count(DISTINCT title) AS spellings"),
    )
    shared_names = name_stats.where("ids > 1 AND name_key <> ''")
    return lookup_join(normalized, shared_names, ["name_key"]).drop("title").distinct()


def find_alias_groups(titles: DataFrame) -> DataFrame:
    """Group ids into connected components, linking those that have used exactly the same name."""
    named = titles.where("title <> ''").select("id", "title")
    # The smallest id for a name is canonical. Linking the other ids to it connects them all.
    canonical_ids = named.groupBy("title").agg(F.min("id").alias("owner"))
    components = connected_components(
        lookup_join(named, canonical_ids, ["title"]), "id", "owner"
    )

    names_per_id = (
        titles.selectExpr("id", "0 AS names")
        .union(canonical_ids.selectExpr("owner", "1"))
        .groupBy("id")
        .agg(F.sum("names").alias("names"))
    )
    members = materialize(
        names_per_id.join(components, expr("id = node"), "left").selectExpr(
            "id", "coalesce(component, id) AS group_id", "names"
        )
    )
    totals = members.groupBy("group_id").agg(
        expr("count(*) AS group_size"), expr("sum(names) AS names")
    )
    return lookup_join(members.drop("names"), totals, ["group_id"]).select(
        "id", "group_id", "group_size", "names"
    )
