"""DuckDB SQL equivalents of the landing queries."""

from snapshotlake.queries.common_sql import (
    LISTINGS,
    FETCHED_STATISTICS,
    first_unthrottled_responses,
    first_row_per_key,
    json_integer,
    try_parse_json,
    repeat_per_counter,
)

_TOTAL = json_integer("document", "$.data.total") + " AS total"

LAND_CATALOG = f"SELECT * FROM {LISTINGS}"

LAND_STATS = f"""
SELECT record_no, snapshot_date, c.mal_id, {repeat_per_counter(json_integer("document", "$.data.@") + " AS @")},
       CASE WHEN json_type(document, '$.data.scores') = 'ARRAY'
            THEN json_array_length(document, '$.data.scores')::INTEGER END AS buckets,
       list_sum([{json_integer("bucket", "$.votes")}
                 FOR bucket IN json_extract(document, '$.data.scores[*]')])::BIGINT AS votes
FROM catalog_snapshots c
JOIN {FETCHED_STATISTICS} s ON s.run_date = c.snapshot_date AND s.mal_id = c.mal_id
"""

INGEST_FULL_RUN = f"""
SELECT run_date, page, pos, mal_id, title, document IS NOT NULL AS stats_landed, {_TOTAL}
FROM {LISTINGS} LEFT JOIN {FETCHED_STATISTICS} USING (run_date, mal_id)
"""

INGEST_SAMPLE_RUN = f"""
SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY page, pos)::INTEGER AS position,
       page, mal_id, title, stats_landed, total
FROM ({INGEST_FULL_RUN}) WHERE page BETWEEN 1 AND 4 QUALIFY position <= 100
"""

LAND_STATS_SAMPLE = f"""
WITH taken AS (
    SELECT snapshot_date AS run_date, mal_id,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY record_no)::INTEGER AS position
    FROM catalog_snapshots WHERE snapshot_date IN (SELECT run_date FROM stats_responses)
    QUALIFY position <= 20)
SELECT run_date AS snapshot_date, position, mal_id, status, document IS NOT NULL AS landed, {_TOTAL}
FROM taken LEFT JOIN {first_unthrottled_responses("stats_responses", "mal_id")} USING (run_date, mal_id)
LEFT JOIN {FETCHED_STATISTICS} USING (run_date, mal_id)
"""

PLAN_PAGE_REQUESTS = f"""
WITH announced AS (
    SELECT run_date,
           max(TRY_CAST({json_integer(try_parse_json("body"), "$.pagination.last_visible_page")} AS INT)) AS n
    FROM catalog_responses WHERE status = 200 GROUP BY ALL),
needed AS (SELECT run_date, unnest(generate_series(1, n))::INTEGER AS page FROM announced),
logged AS (SELECT run_date, page, count(*) AS logged FROM catalog_responses GROUP BY ALL)
SELECT run_date, page, '/anime?page=' || page || '&sfw=true' AS path,
       coalesce(logged.logged, 0) AS responses,
       CASE WHEN logged.logged IS NULL THEN 'not_asked' WHEN status IS NULL THEN 'throttled'
            WHEN status = 200 THEN 'ok' ELSE 'failed' END AS outcome
FROM needed LEFT JOIN logged USING (run_date, page)
LEFT JOIN {first_unthrottled_responses("catalog_responses", "page")} USING (run_date, page)
"""

PLAN_STATS_REQUESTS = """
SELECT record_no, snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY record_no) AS position, mal_id,
       '/anime/' || mal_id || '/statistics' AS path,
       strftime(snapshot_date, 'anime_stats/raw/year=%Y/month=%-m/day=%-d/anime_stats.json')
           AS target_key,
       EXISTS (SELECT 1 FROM stats_snapshots s WHERE s.mal_id = c.mal_id
               AND s.snapshot_date = c.snapshot_date AND s.data IS NOT NULL) AS landed
FROM catalog_snapshots c WHERE mal_id IS NOT NULL
"""

FETCH_RETRY_ROUNDS = f"""
WITH RECURSIVE logged AS {first_row_per_key("stats_responses", "run_date, mal_id, attempt", "response_id")},
asked AS (
    SELECT DISTINCT run_date, mal_id, 1 AS attempt FROM stats_responses
    UNION ALL
    SELECT run_date, mal_id, attempt + 1 FROM asked JOIN logged USING (run_date, mal_id, attempt)
    WHERE status = 429 AND attempt < 10)
SELECT *, sum(succeeded) OVER (PARTITION BY run_date ORDER BY round)::BIGINT AS succeeded_so_far
FROM (SELECT run_date, attempt AS round, count(*) AS asked,
             count(*) FILTER (status = 200) AS succeeded,
             count(*) FILTER (status = 429) AS throttled,
             count(*) FILTER (status IS NULL OR status NOT IN (200, 429)) AS failed
      FROM asked LEFT JOIN logged USING (run_date, mal_id, attempt) GROUP BY ALL)
"""

SCAN_SNAPSHOT_DAY = """
SELECT * FROM catalog_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM catalog_snapshots)
"""

FETCH_LIVE_RESPONSES = f"""
WITH last_run AS (FROM stats_responses QUALIFY run_date = max(run_date) OVER (PARTITION BY mal_id)),
attempts AS (
    SELECT DISTINCT snapshot_date, mal_id, attempt
    FROM catalog_snapshots, range(1, 11) numbers (attempt) WHERE mal_id IS NOT NULL)
SELECT snapshot_date AS run_date, mal_id, status, body
FROM attempts LEFT JOIN {first_row_per_key("last_run", "mal_id, attempt", "response_id")}
    USING (mal_id, attempt)
WHERE status IS DISTINCT FROM 429 OR attempt = 10
QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id ORDER BY attempt) = 1
"""
