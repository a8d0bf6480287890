"""As-of (point-in-time) join of each event to the version that was current at its event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last, lit, struct, xxhash64

from snapshotlake.operators.ordering import POSITION, SLICE, write_sorted
from snapshotlake.operators.skew import Sharding
from snapshotlake.sources.scratch import scratch_path


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Left join each event to its key's latest version at or before the event time.

    ``versions`` must have one row per key and time. Null keys and times never match.

    Events and versions are unioned into one timeline per key and the latest version is
    forward-filled, so no event matches more than one version. The timelines of hot keys are split
    into slices that are processed in parallel.
    """
    version_columns = [name for name in versions.columns if name not in keys]
    tagged_versions_df = versions.dropna(subset=[*keys, version_time]).select(
        *keys,
        col(version_time).alias("_at"),
        lit(False).alias("_is_event"),
        struct(*version_columns).alias("_version"),
    )
    tagged_events_df = events.selectExpr(
        "*", f"{event_time} AS _at", "true AS _is_event"
    )
    timeline_df = tagged_events_df.unionByName(
        tagged_versions_df, allowMissingColumns=True
    )

    sharding = Sharding.of_rows(timeline_df, keys)
    partition_keys = list(keys)
    if sharding.columns:
        hot_df = _slice_timelines(timeline_df.where(sharding.is_hot()), keys)
        timeline_df = timeline_df.where(~sharding.is_hot()).unionByName(
            hot_df, allowMissingColumns=True
        )
        partition_keys.append(SLICE)

    fill_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_at", "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "_version", last("_version", ignorenulls=True).over(fill_window)
        )
        .where("_is_event")
        .select(*events.columns, "_version.*")
    )


def _slice_timelines(timeline_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split timelines into slices, seeding each with the latest version from earlier slices."""
    sort_keys = [*keys, "_at", "_is_event", xxhash64(*timeline_df.columns)]
    sliced_df = write_sorted(
        timeline_df, sort_keys, scratch_path(timeline_df.sparkSession)
    ).drop(POSITION)
    last_versions_df = sliced_df.groupBy(*keys, SLICE).agg(
        expr(
            "max_by(struct(_at, _is_event, _version), IF(_is_event, NULL, _at)) AS _mark"
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_versions_df = (
        last_versions_df.withColumn(
            "_mark", last("_mark", ignorenulls=True).over(preceding_window)
        )
        .where("_mark IS NOT NULL")
        .select(*keys, SLICE, "_mark.*")
    )
    return sliced_df.unionByName(seed_versions_df, allowMissingColumns=True)
