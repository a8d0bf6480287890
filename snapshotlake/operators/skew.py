"""Salted joins for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it detects skew by input size, so it misses joins against an aggregate and joins that fan out. These
operators count the keys first. A hot key's rows are salted across shards on one side and replicated
to every shard on the other. Without hot keys, the plan is a plain join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, lit, pmod, sequence, when

from snapshotlake.session import get_shuffle_partitions

ROWS_PER_SHARD = 50_000

# Shards are hashed to tasks, so balancing needs many per task. More would only add replication.
SHARDS_PER_TASK = 32

SHARD = "_shard"


@dataclass(frozen=True)
class Sharding:
    """The shard count for each hot key hash, grouped by which side of the join is salted."""

    key_hash: Column
    split_left: dict[int, int]
    split_right: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of_rows(cls, left: DataFrame, keys: Sequence[str]) -> "Sharding":
        """Shard the keys that have too many rows in ``left``."""
        key_hash = _key_hash(left, keys)
        hot_keys = _find_hot_keys(
            left.groupBy(key_hash.alias("key")).agg(count("*").alias("work"))
        )
        return cls(key_hash, {row.key: row.shards for row in hot_keys})

    @classmethod
    def of_matches(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> "Sharding":
        """Shard the keys with too many matches, salting each on the side where it has more rows."""
        key_hash = _key_hash(left, keys)
        tagged_keys = left.select(
            key_hash.alias("key"), lit(True).alias("is_left")
        ).union(right.select(key_hash, lit(False)))
        hot_keys = _find_hot_keys(
            tagged_keys.groupBy("key").agg(
                expr("double(count_if(is_left)) * count_if(NOT is_left) AS work"),
                expr("count_if(is_left) >= count_if(NOT is_left) AS mostly_left"),
            )
        )
        return cls(
            key_hash,
            {row.key: row.shards for row in hot_keys if row.mostly_left},
            {row.key: row.shards for row in hot_keys if not row.mostly_left},
        )

    @property
    def columns(self) -> list[str]:
        """Additional join or grouping keys: the shard column, if any key is hot."""
        return [SHARD] if self.split_left or self.split_right else []

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self.key_hash.isin([*self.split_left, *self.split_right])

    def left(self, rows: DataFrame) -> DataFrame:
        """Assign the left side's rows to their shards."""
        return self._assign(rows, split=self.split_left, copied=self.split_right)

    def right(self, rows: DataFrame) -> DataFrame:
        """Assign the right side's rows to their shards."""
        return self._assign(rows, split=self.split_right, copied=self.split_left)

    def everywhere(self, rows: DataFrame) -> DataFrame:
        """Replicate a third table with few rows per key to every shard of each key."""
        return self._assign(rows, split={}, copied=self.split_left | self.split_right)

    def _assign(
        self, rows: DataFrame, split: dict[int, int], copied: dict[int, int]
    ) -> DataFrame:
        if not self.columns:
            return rows
        # Derive the shard from the row's content so it is deterministic across task retries.
        shard = self._per_key(
            split, lambda num_shards: pmod(F.hash(*rows.columns), num_shards)
        )
        if copied:
            extra_replicas = self._per_key(copied, lambda num_shards: num_shards - 1)
            shard = explode(sequence(shard, shard + extra_replicas))
        return rows.withColumn(SHARD, shard)

    def _per_key(
        self, shards: dict[int, int], value: Callable[[Column], Column]
    ) -> Column:
        """Apply ``value`` to the shard count of each key in ``shards``; return 0 for other keys."""
        if not shards:
            return lit(0)
        lookup = expr(
            "map(" + ", ".join(f"{key}L, {n}" for key, n in shards.items()) + ")"
        )
        return when(
            self.key_hash.isin(list(shards)), value(lookup[self.key_hash])
        ).otherwise(0)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table with few rows per key."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the unmatched lookup rows")
    sharding = Sharding.of_rows(rows, keys)
    joined = sharding.left(rows).join(
        sharding.right(lookup), [*keys, *sharding.columns], how
    )
    return joined.drop(SHARD)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two tables that may both have duplicate keys, spreading hot keys across tasks."""
    sharding = Sharding.of_matches(left, right, keys)
    join_keys = [*keys, *sharding.columns]
    left = sharding.left(left)
    right = sharding.right(right)
    if sharding.columns:
        # An explicit partition count stops AQE from coalescing shards whose input is small.
        num_tasks = get_shuffle_partitions(left.sparkSession)
        left = left.repartition(num_tasks, *join_keys)
        right = right.repartition(num_tasks, *join_keys)
    return left.join(right, join_keys).drop(SHARD)


def _key_hash(left: DataFrame, keys: Sequence[str]) -> Column:
    dtypes = dict(left.dtypes)
    return expr(
        "xxhash64(" + ", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys) + ")"
    )


def _find_hot_keys(key_counts: DataFrame) -> list[Row]:
    """Collect the keys whose ``work`` exceeds both one shard and half the average work per task.

    There are always fewer than two such keys per task, which bounds the rows collected.
    """
    num_tasks = get_shuffle_partitions(key_counts.sparkSession)
    obs = Observation()
    shards_sql = (
        f"least(ceil(work / {ROWS_PER_SHARD}), {SHARDS_PER_TASK * num_tasks}) AS shards"
    )
    top_keys = (
        key_counts.observe(obs, F.sum("work").alias("total"))
        .where(f"work > {ROWS_PER_SHARD}")
        .selectExpr("*", shards_sql)
        .orderBy(desc("work"))
        .take(2 * num_tasks)
    )
    avg_work_per_task = obs.get["total"] / num_tasks if top_keys else 0
    return [row for row in top_keys if row.work > avg_work_per_task / 2]
