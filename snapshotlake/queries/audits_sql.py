"""DuckDB SQL equivalents of the audit queries."""

from snapshotlake.queries.analytics_sql import AUDIENCE_GROWTH, VOTE_SUMMARY
from snapshotlake.queries.common_sql import (
    HAS_VALID_DATES,
    first_unthrottled_responses,
    last_row_per_day,
    elements,
    json_integer,
    try_parse_json,
    repeat_per_counter,
    parse_date_prefix,
)
from snapshotlake.schemas import RATINGS, STATUSES

CRAWL_HEALTH = "UNION ALL".join(f"""
SELECT '{endpoint}' AS endpoint, run_date, count(DISTINCT {key}) AS requests,
       count(DISTINCT {key}) FILTER (a.status = 200) AS ok,
       count(DISTINCT {key}) FILTER (a.status <> 200) AS failed,
       count(DISTINCT {key}) FILTER (a.status IS NULL) AS unanswered,
       count(*) AS responses, avg((r.status = 429)::INTEGER) AS throttled_share,
       max(r.attempt) AS max_attempt, min(r.fetched_at) AS started_at, max(r.fetched_at) AS ended_at
FROM {endpoint}_responses r
LEFT JOIN {first_unthrottled_responses(f"{endpoint}_responses", key)} a USING (run_date, {key}) GROUP BY run_date
""" for endpoint, key in (("catalog", "page"), ("stats", "mal_id")))

FAILED_REQUESTS = "UNION ALL".join(
    f"""
SELECT run_date, {columns}, coalesce(a.status, 429) AS status,
       CASE WHEN a.status IS NULL THEN 'throttled' WHEN a.status = 200 THEN 'unusable body'
            ELSE 'error status' END AS reason
FROM (SELECT DISTINCT run_date, {key} FROM {log_table})
LEFT JOIN {first_unthrottled_responses(log_table, key)} a USING (run_date, {key})
WHERE (a.status = 200 AND json_type({try_parse_json("body")}, '$.data') = '{expected_type}') IS NOT TRUE
"""
    for log_table, key, columns, expected_type in (
        ("catalog_responses", "page", "page, NULL::BIGINT AS mal_id", "ARRAY"),
        ("stats_responses", "mal_id", "NULL, mal_id", "OBJECT"),
    )
)

THROTTLE_EPISODES = """
WITH rough AS (
    SELECT run_date, date_trunc('minute', fetched_at) AS minute, count(*) AS responses,
           count(*) FILTER (status = 429) AS throttled
    FROM (FROM catalog_responses UNION ALL BY NAME FROM stats_responses)
    GROUP BY ALL HAVING 4 * throttled >= responses),
starts AS (
    SELECT run_date, minute AS first_minute FROM rough r
    WHERE NOT EXISTS (FROM rough WHERE run_date = r.run_date AND minute < r.minute
                                   AND minute >= r.minute - INTERVAL 6 MINUTES))
SELECT r.run_date, first_minute, max(minute) AS last_minute, count(*) AS rough_minutes,
       sum(responses)::BIGINT AS responses, sum(throttled)::BIGINT AS throttled
FROM rough r ASOF JOIN starts s ON r.run_date = s.run_date AND minute >= first_minute GROUP BY ALL
"""

PAGE_OVERLAPS = f"""
SELECT run_date, {json_integer("element", "$.mal_id")} AS mal_id, count(*) AS listings,
       min(page) AS first_page, max(page) AS last_page
FROM (SELECT run_date, page, {elements(try_parse_json("body"), "$.data")}
      FROM {first_unthrottled_responses("catalog_responses", "page")} WHERE status = 200)
WHERE mal_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT page) > 1
"""

MISSED_CRAWL_SPANS = """
WITH measured AS (SELECT mal_id, snapshot_date FROM stats_snapshots WHERE data IS NOT NULL),
missed AS (
    SELECT mal_id, snapshot_date FROM catalog_snapshots WHERE mal_id IS NOT NULL
    EXCEPT FROM measured)
SELECT mal_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       count(*) AS missed_days, measured_again
FROM (SELECT *, (SELECT min(snapshot_date) FROM measured
                 WHERE mal_id = m.mal_id AND snapshot_date > m.snapshot_date) AS measured_again
      FROM missed m)
GROUP BY ALL
"""

PLAN_RECRAWL = f"""
SELECT *, row_number() OVER (ORDER BY unseen_change DESC NULLS FIRST, mal_id) AS priority
FROM (SELECT *, (max(last_seen) OVER () + 1 - last_seen) * daily_change AS unseen_change
      FROM (SELECT mal_id, max(snapshot_date) AS last_seen,
                   sum(abs(gain)) / sum(gap_days) AS daily_change
            FROM ({AUDIENCE_GROWTH}) GROUP BY mal_id))
"""

SCORE_DISAGREEMENTS = f"""
SELECT mal_id, snapshot_date, score, votes, mean_score
FROM {last_row_per_day("catalog_snapshots")} JOIN ({VOTE_SUMMARY}) USING (mal_id, snapshot_date)
WHERE votes >= 1000 AND abs(score - mean_score) > 0.25
"""

SNAPSHOT_COVERAGE = """
WITH listed AS (SELECT snapshot_date, mal_id, count(*) AS records
                FROM catalog_snapshots WHERE mal_id IS NOT NULL GROUP BY ALL),
measured AS (SELECT snapshot_date, mal_id, count(*) AS documents
             FROM stats_snapshots WHERE data IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, count(records + documents) AS matched,
       count(records) - matched AS without_stats, count(documents) - matched AS without_title,
       coalesce(sum(records - 1), 0)::BIGINT AS extra_records,
       coalesce(sum(documents - 1), 0)::BIGINT AS extra_documents,
       matched / nullif(count(records), 0) AS coverage
FROM (SELECT snapshot_date FROM catalog_snapshots UNION SELECT snapshot_date FROM stats_snapshots)
LEFT JOIN (FROM listed FULL JOIN measured USING (snapshot_date, mal_id)) USING (snapshot_date)
GROUP BY snapshot_date
"""


def _build_violations_sql(table: str, rules: dict[str, str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT record_no, '{rule}' AS rule, snapshot_date, mal_id FROM {table} WHERE {predicate}"
        for rule, predicate in rules.items()
    )


CATALOG_QUALITY_AUDIT = _build_violations_sql(
    "catalog_snapshots",
    {
        "required": "mal_id IS NULL OR title IS NULL OR airing IS NULL",
        "status": f"status NOT IN {STATUSES}",
        "rating": f"rating NOT IN {RATINGS}",
        "airing": "airing <> (status = 'Currently Airing')",
        "date": f"NOT ({HAS_VALID_DATES})",
        "date_order": f"{parse_date_prefix('aired_to')} < {parse_date_prefix('aired_from')}",
    },
)

_IS_COMPLETE = """(len(data.scores) = 10 AND list_unique([b.score FOR b IN data.scores
    IF b.score BETWEEN 1 AND 10 AND b.votes >= 0 AND b.percentage IS NOT NULL]) = 10)"""

STATS_CONSISTENCY_AUDIT = _build_violations_sql(
    "(SELECT *, list_sum([b.votes FOR b IN data.scores]) AS all_votes FROM stats_snapshots)",
    {
        "no_data": "data IS NULL",
        "counter": f"data IS NOT NULL AND ({repeat_per_counter('coalesce(data.@, -1) < 0', ' OR ')})",
        "total": f"2 * data.total::HUGEINT <> {repeat_per_counter('data.@::HUGEINT', ' + ')}",
        "buckets": f"""data IS NOT NULL
            AND (data.scores IS NULL OR len(data.scores) > 0 AND NOT {_IS_COMPLETE})""",
        "percentage": f"""{_IS_COMPLETE} AND all_votes > 0 AND list_max(
            [abs(b.percentage - 100e0 * b.votes / all_votes) FOR b IN data.scores]) > 0.051""",
    },
)

REVERTED_COUNTER_STATES = f"""
WITH states AS (
    SELECT mal_id, snapshot_date, data.total, [{repeat_per_counter("data.@")}] AS state,
           lag(state) OVER (PARTITION BY mal_id ORDER BY snapshot_date) AS previous
    FROM {last_row_per_day("stats_snapshots", repeat_per_counter("data.@ IS NOT NULL", " AND "))})
SELECT mal_id, a.snapshot_date, min(b.snapshot_date) AS first_seen,
       max(b.snapshot_date) AS last_seen, a.total
FROM states a JOIN states b USING (mal_id, state)
WHERE b.snapshot_date < a.snapshot_date AND a.previous <> state GROUP BY ALL
"""

DUPLICATE_TITLES = r"""
WITH keyed AS (
    SELECT trim(regexp_replace(lower(nfc_normalize(title)), '[ \t\r\n]+', ' ', 'g'), ' ')
               AS name_key, id, title
    FROM title_history)
SELECT DISTINCT name_key, id, count(DISTINCT id) OVER same AS ids, min(id) OVER same AS first_id,
       count(DISTINCT title) OVER same AS spellings
FROM keyed WHERE name_key <> '' WINDOW same AS (PARTITION BY name_key) QUALIFY ids > 1
"""

TITLE_ALIAS_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.id AS reached, b.id AS further
    FROM title_history a JOIN title_history b USING (title) WHERE title <> ''),
reach AS (
    SELECT id, id AS reached FROM title_history
    UNION SELECT id, further FROM reach JOIN links USING (reached)),
members AS (SELECT id, min(reached) AS group_id FROM reach GROUP BY id)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT id) AS group_size, count(DISTINCT nullif(title, '')) AS names
    FROM members JOIN title_history USING (id) GROUP BY ALL) USING (group_id)
"""
