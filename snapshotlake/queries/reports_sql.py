"""DuckDB reference SQL for the report queries."""

from snapshotlake.queries.common_sql import (
    COUNTER_LIST,
    CURRENT_BUCKETS,
    CURRENT_COUNTERS,
    CURRENT_TITLES,
    LATEST_COUNTERS_ORDER,
    VOTE_LIST,
    daily_report,
    first_row_per_key,
    pivot_votes,
)
from snapshotlake.queries.warehouse_sql import LOAD_WAREHOUSE

REPORT_DAILY = daily_report()

REPORT_DAILY_CURRENT_NAMES = daily_report(titles=CURRENT_TITLES)

PIVOT_VOTES_BY_DAY = f"""
SELECT anime_id, load_date::DATE AS day, {pivot_votes()}
FROM {first_row_per_key("score_history", "anime_id, load_date::DATE, score", "load_date DESC, votes DESC")}
WHERE score BETWEEN 1 AND 10 AND load_date IS NOT NULL GROUP BY ALL
"""

PIVOT_VOTES_BY_TITLE = f"""
WITH expected AS (SELECT * FROM score_history WHERE score BETWEEN 1 AND 10),
latest AS {first_row_per_key("expected", "anime_id, score", "load_date DESC NULLS FIRST, votes DESC")}
SELECT * FROM (SELECT anime_id, {pivot_votes()} FROM latest GROUP BY ALL)
JOIN (SELECT anime_id, min(load_date)::DATE AS day FROM expected GROUP BY ALL) USING (anime_id)
"""

REPORT_PER_TITLE = f"""
SELECT v.anime_id, t.title AS anime_title, {COUNTER_LIST}, {VOTE_LIST}, v.day AS load_date
FROM ({PIVOT_VOTES_BY_TITLE}) v JOIN title_history t ON t.id = v.anime_id
JOIN counter_history c ON c.anime_id = v.anime_id AND c.load_date::DATE = v.day
"""

_STALE_REPORT = daily_report(
    *(
        f"(SELECT * FROM {table} WHERE load_date IS NULL OR load_date < '2023-12-21 12:00:00')"
        for table in ("title_history", "counter_history", "score_history")
    )
)

REFRESH_REPORT_CHANGES = f"""
WITH stale AS ({_STALE_REPORT}), fresh AS ({REPORT_DAILY})
SELECT *, count(*) AS change FROM (FROM fresh EXCEPT ALL FROM stale) GROUP BY ALL
UNION ALL SELECT *, -count(*) FROM (FROM stale EXCEPT ALL FROM fresh) GROUP BY ALL
"""

LOOKUP_BY_ID_AND_DAYS = f"""
SELECT request_id, r.* FROM report_requests q JOIN ({REPORT_DAILY}) r ON r.anime_id = q.anime_id
WHERE (from_date IS NULL OR from_date <= load_date) AND (to_date IS NULL OR load_date <= to_date)
"""

LOOKUP_BY_TITLE = f"""
SELECT request_id, r.* FROM report_requests q JOIN ({REPORT_DAILY}) r ON r.anime_title = q.title
"""

SERVE_CURRENT_LOOKUPS = f"""
WITH reports AS (
    SELECT *, false AS is_after FROM ({REPORT_DAILY})
    UNION ALL SELECT *, true FROM ({LOAD_WAREHOUSE})),
matches AS (
    SELECT request_id, load_date, is_after FROM report_requests JOIN reports USING (anime_id)
    WHERE load_date BETWEEN coalesce(from_date, load_date) AND coalesce(to_date, load_date)
    UNION ALL SELECT request_id, load_date, is_after
              FROM report_requests q JOIN reports ON anime_title = title WHERE q.anime_id IS NULL)
SELECT request_id, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after, max(load_date) FILTER (is_after) AS last_day
FROM report_requests LEFT JOIN matches USING (request_id) GROUP BY request_id
"""

REPORT_CURRENT = f"""
SELECT id AS anime_id, title AS anime_title, airing, versions, {COUNTER_LIST}, {VOTE_LIST}
FROM {CURRENT_TITLES}
JOIN (SELECT id, count(*) AS versions FROM title_history GROUP BY ALL) USING (id)
LEFT JOIN {CURRENT_COUNTERS} c ON c.anime_id = id
LEFT JOIN (SELECT anime_id, {pivot_votes()} FROM {CURRENT_BUCKETS} GROUP BY ALL) v ON v.anime_id = id
"""

REPORT_FILLED_DAILY = f"""
WITH days AS (
    SELECT anime_id, unnest(generate_series(min(load_date)::DATE,
               (SELECT max(load_date)::DATE FROM counter_history), INTERVAL 1 DAY))::DATE AS day
    FROM counter_history GROUP BY anime_id),
counters AS (
    SELECT * FROM days JOIN counter_history USING (anime_id) WHERE load_date::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY anime_id, day ORDER BY {LATEST_COUNTERS_ORDER}) = 1),
buckets AS (
    SELECT * FROM days JOIN score_history USING (anime_id) WHERE load_date::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY anime_id, day, score
                               ORDER BY load_date DESC, votes DESC) = 1)
SELECT anime_id, day, {COUNTER_LIST}, (day - load_date::DATE)::INTEGER AS age_days, {VOTE_LIST}
FROM counters
LEFT JOIN (SELECT anime_id, day, {pivot_votes()} FROM buckets GROUP BY ALL) USING (anime_id, day)
"""

COUNTERS_WITH_TITLE_AS_OF = f"""
SELECT c.*, title, airing, t.load_date AS title_since
FROM counter_history c LEFT JOIN title_history t ON id = anime_id AND t.load_date <= c.load_date
QUALIFY row_number() OVER (PARTITION BY anime_id, {COUNTER_LIST}
                           ORDER BY t.load_date DESC, airing, title) = 1
"""

LOST_TITLE_UPDATES = """
SELECT id, title, airing, h.status AS stored_status, s.status AS staged_status,
       h.rating AS stored_rating, s.rating AS staged_rating,
       h.score AS stored_score, s.score AS staged_score,
       h.favorites AS stored_favorites, s.favorites::BIGINT AS staged_favorites,
       s.load_date AS staged_at
FROM title_history h JOIN staged_titles s USING (id, title, airing)
WHERE s.load_date > coalesce(h.load_date, '-infinity')
QUALIFY row_number() OVER (PARTITION BY id, title, airing ORDER BY s.load_date DESC,
                           s.favorites DESC, s.score DESC, s.status DESC, s.rating DESC) = 1
    AND (h.status, h.rating, h.score, h.favorites)
        IS DISTINCT FROM (s.status, s.rating, s.score, s.favorites::BIGINT)
"""

REPORT_GAPS = f"""
WITH counts AS (
    SELECT anime_id, coalesce(t.n, 0) AS versions, coalesce(c.n, 0) AS counter_days,
           coalesce(s.n, 0) AS score_days
    FROM (SELECT id AS anime_id, count(*) AS n FROM title_history GROUP BY ALL) t
    FULL JOIN (SELECT anime_id, count(DISTINCT load_date::DATE) AS n
               FROM counter_history GROUP BY ALL) c USING (anime_id)
    FULL JOIN (SELECT anime_id, count(DISTINCT load_date::DATE) FILTER (score BETWEEN 1 AND 10) AS n
               FROM score_history GROUP BY ALL) s USING (anime_id))
SELECT *, CASE WHEN versions = 0 THEN 'no_title' WHEN counter_days = 0 THEN 'no_counters'
               WHEN score_days = 0 THEN 'no_scores' ELSE 'no_common_day' END AS reason
FROM counts ANTI JOIN ({REPORT_DAILY}) USING (anime_id)
"""

SCORE_BUCKET_DOMAIN = """
SELECT score, score BETWEEN 1 AND 10 AS expected, count(anime_id) AS states,
       count(DISTINCT anime_id) AS titles, min(load_date) AS first_seen, max(load_date) AS last_seen
FROM score_history FULL JOIN (SELECT range::INTEGER AS score FROM range(1, 11)) USING (score)
GROUP BY ALL
"""

EXPORT_SCORE_HISTORY = """
SELECT row_number() OVER (ORDER BY anime_id, load_date::DATE NULLS LAST, score, load_date, votes,
                                   percentage) AS position,
       anime_id, load_date::DATE AS load_day, score, votes, percentage
FROM score_history
"""
