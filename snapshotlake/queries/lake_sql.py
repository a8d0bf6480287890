"""DuckDB SQL equivalents of the lake queries."""

from snapshotlake.queries.common_sql import (
    CATALOG_LIST,
    LISTINGS,
    OBJECT_BUCKETS,
    OBJECT_RECORDS,
    FETCHED_STATISTICS,
    catalog_fields,
    last_row_per_day,
    json_integer,
    json_number,
    partition_path,
    repeat_per_counter,
    string,
)

_PARTITION = partition_path("snapshot_date") + " AS partition_path"
_STAMPS = f"1709251200000 AS update_time, {_PARTITION}"

READ_CATALOG_FILES = f"""
SELECT object_key, pos, snapshot_date, {catalog_fields("element", "$.aired_from", "$.aired_to")}
FROM {OBJECT_RECORDS} WHERE dataset = 'all_anime'
"""

INFER_SNAPSHOT_SCHEMA = rf"""
SELECT dataset, regexp_replace(substr(node.fullkey, 3), '\[\d+\]', '[]', 'g') AS path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                      WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                      ELSE lower(node.type) END AS kind,
       count(*) AS occurrences, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day
FROM {OBJECT_RECORDS}, json_tree(element) node WHERE node.fullkey <> '$' GROUP BY ALL
"""

FLATTEN_STATS_FILES = f"""
SELECT object_key, pos, {json_integer("element", "$.mal_id")} AS mal_id,
       {repeat_per_counter(json_integer("element", "$.data.@") + " AS @")},
       {json_integer("element", "$.data.rewatch.total")} AS rewatch_total,
       {json_integer("element", "$.data.rewatch.recent.week")} AS rewatch_recent_week,
       {string("element", "$.data.rewatch.recent.source")} AS rewatch_recent_source,
       CASE WHEN json_type(element, '$.data.flags') = 'ARRAY'
            THEN [{json_integer("flag", "$")} FOR flag IN json_extract(element, '$.data.flags[*]')]
       END AS flags
FROM {OBJECT_RECORDS} WHERE dataset = 'anime_stats'
"""

EVOLVE_LAKE_SCHEMA = f"""
WITH records AS (SELECT *, {json_integer("element", "$.mal_id")} AS mal_id FROM {OBJECT_RECORDS}),
stored AS (
    SELECT 'all_anime' AS table_name, snapshot_date, mal_id, element, '$.mal_id' AS left_out
    FROM records WHERE dataset = 'all_anime' AND mal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mal_id, snapshot_date
                               ORDER BY object_key DESC, pos DESC) = 1
    UNION ALL SELECT 'anime_stats', snapshot_date, mal_id, element -> '$.data', '$.scores'
              FROM records WHERE dataset = 'anime_stats'
    UNION ALL SELECT 'anime_scores', snapshot_date, mal_id, element, '' FROM {OBJECT_BUCKETS})
SELECT table_name, {_PARTITION}, mal_id, substr(node.fullkey, 3) AS field,
       {json_number("node.value", "$")} AS number_value, {string("node.value", "$")} AS text_value,
       CASE WHEN node.type = 'BOOLEAN' THEN node.value = 'true' END AS boolean_value,
       CASE WHEN node.type = 'ARRAY' THEN json_array_length(node.value)::INTEGER END AS array_size
FROM stored, json_tree(element) node
WHERE node.type NOT IN ('OBJECT', 'NULL') AND node.fullkey LIKE '$.%'
  AND node.fullkey NOT LIKE '%[%' AND NOT starts_with(node.fullkey || '.', left_out || '.')
"""

BUILD_LAKE = f"""
WITH taken AS (
    SELECT dataset AS table_name, snapshot_date, {json_integer("element", "$.mal_id")} AS mal_id
    FROM {OBJECT_RECORDS} WHERE dataset IN ('all_anime', 'anime_stats')
    UNION ALL SELECT 'anime_scores', snapshot_date, mal_id FROM {OBJECT_BUCKETS})
SELECT table_name, {_PARTITION}, count(*) AS rows_in,
       CASE table_name WHEN 'all_anime' THEN count(DISTINCT mal_id) ELSE count(*) END
           AS rows_stored,
       count(DISTINCT mal_id) AS titles
FROM taken GROUP BY table_name, snapshot_date
"""

LAKE_CATALOG_TABLE = f"SELECT mal_id, {CATALOG_LIST}, {_STAMPS} FROM {last_row_per_day('catalog_snapshots')}"

LAKE_COUNTERS_TABLE = (
    f"SELECT mal_id, {repeat_per_counter('data.@')}, {_STAMPS} FROM stats_snapshots"
)

LAKE_SCORES_TABLE = f"""
SELECT mal_id, bucket.score, bucket.votes, bucket.percentage, {_STAMPS}
FROM (SELECT *, unnest(data.scores) AS bucket FROM stats_snapshots) WHERE bucket IS NOT NULL
"""

LAKE_UPSERT_TITLES = f"""
WITH incoming AS ({LAKE_CATALOG_TABLE})
SELECT i.*, CASE WHEN s.update_time IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM incoming i LEFT JOIN lake_titles s USING (mal_id, partition_path)
UNION ALL SELECT *, 'kept' FROM lake_titles ANTI JOIN incoming USING (mal_id, partition_path)
"""

LAKE_WRITE_MODES = f"""
WITH incoming AS (SELECT mal_id, {_PARTITION} FROM catalog_snapshots WHERE mal_id IS NOT NULL),
offered AS (
    SELECT *, unnest(['overwrite', 'append', 'overwrite_partitions']) AS mode
    FROM (SELECT mal_id, partition_path, true AS is_old FROM lake_titles
          UNION ALL SELECT *, false FROM incoming))
SELECT mode, partition_path, count(*) FILTER (is_old) AS old_rows,
       count(*) FILTER (NOT is_old) AS new_rows, count(DISTINCT mal_id) AS titles
FROM offered
WHERE NOT is_old OR mode = 'append'
   OR mode = 'overwrite_partitions' AND partition_path NOT IN (SELECT partition_path FROM incoming)
GROUP BY ALL
"""

RESPONSES_TO_LAKE = f"""
SELECT {partition_path("run_date")} AS partition_path, mal_id,
       last(title ORDER BY page, pos) AS title, count(document) AS counter_rows,
       coalesce(sum(len([1 FOR bucket IN json_extract(document, '$.data.scores[*]')
                         IF json_type(bucket) = 'OBJECT'])), 0)::BIGINT AS score_rows
FROM {LISTINGS} LEFT JOIN {FETCHED_STATISTICS} USING (run_date, mal_id)
WHERE mal_id IS NOT NULL GROUP BY run_date, mal_id
"""
