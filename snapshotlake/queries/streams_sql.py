"""DuckDB reference SQL for the streaming queries whose results are independent of arrival order."""

from snapshotlake.queries.common_sql import (
    CATALOG_LIST,
    OBJECT_BUCKETS,
    STAGED_DOCUMENTS,
    json_integer,
    json_number,
    partition_path,
    json_rounded_int,
)
from snapshotlake.queries.warehouse_sql import PROMOTE_COUNTERS, PROMOTE_SCORES

STREAM_PROMOTE_STATS = f"""
SELECT anime_id, count(*) FILTER (is_counter) AS counter_states,
       count(*) FILTER (is_counter AND is_new) AS new_counter_states,
       count(*) FILTER (NOT is_counter) AS score_states,
       count(*) FILTER (NOT is_counter AND is_new) AS new_score_states
FROM (SELECT anime_id, is_new, true AS is_counter FROM ({PROMOTE_COUNTERS})
      UNION ALL SELECT anime_id, is_new, false FROM ({PROMOTE_SCORES}))
GROUP BY anime_id
"""

# Expected output of ``stream_files_to_lake``, excluding the write timestamp.
LANDED_VOTES = f"""
SELECT mal_id, {json_integer("element", "$.score")} AS score, {json_integer("element", "$.votes")} AS votes,
       {json_number("element", "$.percentage")} AS percentage,
       {partition_path("snapshot_date")} AS partition_path
FROM {OBJECT_BUCKETS}
"""

STREAM_JOIN_SNAPSHOTS = """
SELECT c.record_no AS catalog_no, s.record_no AS stats_no, mal_id, snapshot_date,
       title, status, score, data.watching, data.total
FROM catalog_snapshots c JOIN stats_snapshots s USING (mal_id, snapshot_date)
"""

STREAM_CURRENT_CATALOG = f"""
SELECT mal_id, {CATALOG_LIST}, min(snapshot_date) OVER same AS first_seen,
       max(snapshot_date) OVER same AS last_seen, count(*) OVER same AS records
FROM catalog_snapshots WHERE mal_id IS NOT NULL WINDOW same AS (PARTITION BY mal_id)
QUALIFY row_number() OVER (same ORDER BY snapshot_date DESC, record_no DESC) = 1
"""

STREAM_DAILY_AUDIENCE = f"""
SELECT anime_id, load_date::DATE AS day, count(*) AS readings,
       first(total ORDER BY load_date, total) AS first_total,
       last(total ORDER BY load_date, total) AS last_total, max(total) AS peak_total
FROM (SELECT DISTINCT anime_id, load_date, {json_rounded_int("document", "$.total")} AS total
      FROM {STAGED_DOCUMENTS})
WHERE anime_id IS NOT NULL AND load_date IS NOT NULL AND total IS NOT NULL GROUP BY anime_id, day
"""

STREAM_THROTTLE_WINDOWS = """
SELECT window_start, window_start + INTERVAL 30 MINUTES AS window_end, count(*) AS responses,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status NOT IN (200, 429)) AS failed,
       throttled / responses AS throttled_share
FROM (SELECT status, time_bucket(INTERVAL 10 MINUTES, fetched_at) - to_minutes(unnest([0, 10, 20]))
                         AS window_start
      FROM stats_responses)
GROUP BY window_start
"""

STREAM_RETRY_RECOVERY = """
WITH throttled AS (
    SELECT run_date, mal_id, min(fetched_at) AS throttled_at, count(DISTINCT attempt) AS throttles
    FROM stats_responses WHERE status = 429 GROUP BY ALL)
SELECT *, (epoch_us(recovered_at) - epoch_us(throttled_at)) / 1e6 AS wait_seconds
FROM (SELECT *, (SELECT min(fetched_at) FROM stats_responses r
                 WHERE r.run_date = t.run_date AND r.mal_id = t.mal_id
                   AND status = 200 AND fetched_at >= throttled_at) AS recovered_at
      FROM throttled t)
"""
