"""DuckDB reference SQL for the warehouse queries."""

from snapshotlake.queries.common_sql import (
    COUNTER_LIST,
    HAS_VALID_DATES,
    CANDIDATE_BUCKETS,
    CANDIDATE_COUNTERS,
    CANDIDATE_TITLES,
    STAGED_DOCUMENTS,
    daily_report,
    first_row_per_key,
    json_number,
    repeat_per_counter,
    json_rounded_int,
    parse_date_prefix,
)

_TITLE_COLUMNS = "id, title, status, rating, score, favorites, load_date, airing, aired_from, aired_to"
_COUNTER_KEY = f"anime_id, {COUNTER_LIST}"
_SCORE_KEY = "anime_id, score, votes, percentage"

INIT_WAREHOUSE = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, {position} AS position,"
    f" {column in key.split(', ')} AS in_key, count(*) AS row_count,"
    f" count(*) FILTER ({column} IS NULL) AS null_count FROM {source}"
    for name, source, columns, key in (
        ("anime_stage.all_anime", "staged_titles", _TITLE_COLUMNS, ""),
        (
            "anime_stage.anime_stats_scores",
            "staged_stats",
            "anime_id, scores, load_date",
            "",
        ),
        ("anime.all_anime", "title_history", _TITLE_COLUMNS, "id, title, airing"),
        (
            "anime.anime_stats",
            "counter_history",
            f"{_COUNTER_KEY}, load_date",
            _COUNTER_KEY,
        ),
        ("anime.anime_scores", "score_history", f"{_SCORE_KEY}, load_date", _SCORE_KEY),
    )
    for position, column in enumerate(columns.split(", "), start=1)
)

STAGE_CATALOG_LOADS = f"""
WITH loads AS (
    SELECT snapshot_date, count(*) AS records,
           count(*) FILTER (mal_id IS NULL OR title IS NULL OR airing IS NULL
                            OR favorites NOT BETWEEN -2147483648 AND 2147483647
                            OR NOT ({HAS_VALID_DATES})) AS bad_records
    FROM catalog_snapshots GROUP BY ALL),
new_keys AS (
    SELECT min(snapshot_date) AS snapshot_date
    FROM (SELECT *, mal_id AS id FROM catalog_snapshots JOIN loads USING (snapshot_date))
    ANTI JOIN title_history USING (id, title, airing)
    WHERE bad_records = 0 GROUP BY id, title, airing)
SELECT snapshot_date, records, bad_records, bad_records = 0 AS accepted,
       CASE WHEN bad_records = 0 THEN records ELSE 0 END AS staged, coalesce(n, 0) AS promoted,
       (SELECT count(*) FROM title_history)
           + sum(coalesce(n, 0)) OVER (ORDER BY snapshot_date)::BIGINT AS history_rows
FROM loads
LEFT JOIN (SELECT snapshot_date, count(*) AS n FROM new_keys GROUP BY ALL) USING (snapshot_date)
"""

_FIRST_OFFERS = first_row_per_key(
    CANDIDATE_TITLES,
    "id, title, airing",
    "load_date, status, rating, score, favorites, aired_from, aired_to",
)

PROMOTE_TITLES = f"""
SELECT *, false AS is_new FROM title_history
UNION ALL SELECT *, true FROM {_FIRST_OFFERS} ANTI JOIN title_history USING (id, title, airing)
"""

PROMOTE_COUNTERS = f"""
SELECT *, false AS is_new FROM counter_history
UNION ALL SELECT {_COUNTER_KEY}, min(load_date), true
FROM {CANDIDATE_COUNTERS} ANTI JOIN counter_history USING ({_COUNTER_KEY}) GROUP BY {_COUNTER_KEY}
"""

PROMOTE_SCORES = f"""
SELECT *, false AS is_new FROM score_history
UNION ALL SELECT {_SCORE_KEY}, min(load_date), true
FROM {CANDIDATE_BUCKETS} ANTI JOIN score_history USING ({_SCORE_KEY}) GROUP BY {_SCORE_KEY}
"""

LOAD_WAREHOUSE = daily_report(
    f"({PROMOTE_TITLES})", f"({PROMOTE_COUNTERS})", f"({PROMOTE_SCORES})"
)

SNAPSHOTS_TO_REPORT = f"""
WITH titles AS (
    SELECT DISTINCT mal_id AS id, title, airing FROM catalog_snapshots
    WHERE title IS NOT NULL AND airing IS NOT NULL AND {HAS_VALID_DATES}),
counters AS (
    SELECT mal_id AS anime_id, {repeat_per_counter("TRY_CAST(data.@ AS INTEGER) AS @")},
           min(snapshot_date) AS load_date
    FROM stats_snapshots WHERE {repeat_per_counter("TRY_CAST(data.@ AS INTEGER) IS NOT NULL", " AND ")}
    GROUP BY ALL),
buckets AS (
    SELECT mal_id AS anime_id, b.score, TRY_CAST(b.votes AS INTEGER) AS votes, b.percentage,
           min(snapshot_date) AS load_date
    FROM (SELECT mal_id, snapshot_date, unnest(data.scores) AS b FROM stats_snapshots)
    WHERE TRY_CAST(b.votes AS INTEGER) IS NOT NULL AND b.percentage IS NOT NULL GROUP BY ALL)
{daily_report("titles", "counters", "buckets")}
"""

VALIDATE_STAGED_STATS = f"""
SELECT *, null_ids + unreadable + bad_counters + bad_histograms = 0 AS accepted
FROM (
    SELECT load_date::DATE AS load_day, count(*) AS documents,
           count(*) FILTER (anime_id IS NULL) AS null_ids,
           count(*) FILTER (json_type(document) IS DISTINCT FROM 'OBJECT') AS unreadable,
           count(*) FILTER (json_type(document) = 'OBJECT'
               AND ({repeat_per_counter(json_rounded_int("document", "$.@") + " IS NULL", " OR ")}))
               AS bad_counters,
           count(*) FILTER (len([1 FOR b IN json_extract(document, '$.scores[*]')
               IF {json_rounded_int("b", "$.score")} IS NULL OR {json_rounded_int("b", "$.votes")} IS NULL
               OR {json_number("b", "$.percentage")} IS NULL]) > 0) AS bad_histograms
    FROM {STAGED_DOCUMENTS} GROUP BY load_day)
"""

APPLY_LOADS_ATOMICALLY = f"""
WITH checked AS (
    SELECT 'titles' AS kind, load_date AS load, load_date,
           id IS NULL OR title IS NULL OR airing IS NULL OR NOT ({HAS_VALID_DATES}) AS is_bad
    FROM staged_titles
    UNION ALL
    SELECT 'stats', load_date::DATE, load_date,
           anime_id IS NULL OR {repeat_per_counter(json_rounded_int("document", "$.@") + " IS NULL", " OR ")}
           OR len([1 FOR b IN json_extract(document, '$.scores[*]')
                   IF {json_rounded_int("b", "$.score")} IS NULL OR {json_rounded_int("b", "$.votes")} IS NULL
                   OR {json_number("b", "$.percentage")} IS NULL]) > 0
    FROM {STAGED_DOCUMENTS}),
loads AS (
    SELECT kind, load, min(load_date) AS load_time, count(*) AS records,
           count(*) FILTER (is_bad) AS bad_records
    FROM checked GROUP BY kind, load),
offers AS (
    SELECT 'titles' AS kind, load_date AS load, 1 AS history, to_json((id, title, airing)) AS state
    FROM {CANDIDATE_TITLES} ANTI JOIN title_history USING (id, title, airing)
    UNION ALL SELECT 'stats', load_date::DATE, 2, to_json(({_COUNTER_KEY}))
              FROM {CANDIDATE_COUNTERS} ANTI JOIN counter_history USING ({_COUNTER_KEY})
    UNION ALL SELECT 'stats', load_date::DATE, 3, to_json(({_SCORE_KEY} + 0.0))
              FROM {CANDIDATE_BUCKETS} ANTI JOIN score_history USING ({_SCORE_KEY})),
firsts AS (
    SELECT o.kind, history, min(o.load) AS load
    FROM offers o JOIN loads l ON l.kind = o.kind AND l.load IS NOT DISTINCT FROM o.load
    WHERE bad_records = 0 GROUP BY o.kind, history, state)
SELECT l.kind, load_time, records, bad_records, bad_records = 0 AS accepted,
       count(*) FILTER (history = 1) AS new_titles, count(*) FILTER (history = 2) AS new_counters,
       count(*) FILTER (history = 3) AS new_buckets
FROM loads l LEFT JOIN firsts f ON f.kind = l.kind AND f.load IS NOT DISTINCT FROM l.load
GROUP BY ALL
"""

# Format the value to match Spark's JSON output, which writes 1e30 as 1.0E30.
_VALUE_TEXT = r"""regexp_replace(
    regexp_replace(json_extract(document, field), '^(-?\d)e', '\1.0e'), '^(-?[\d.]+)e', '\1E')"""

STAGED_STATS_FAULTS = f"""
WITH fields AS (
    SELECT *, unnest([{repeat_per_counter("'$.@'")}] || flatten(
        [['$.scores[' || i || '].' || name FOR name IN ['score', 'votes', 'percentage']]
         FOR i IN range(len(json_extract(document, '$.scores[*]')))])) AS field
    FROM {STAGED_DOCUMENTS} WHERE json_type(document) = 'OBJECT'),
checked AS (
    SELECT anime_id, load_date, field, {_VALUE_TEXT} AS value,
           CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'NULL' THEN 'null'
                WHEN kind = 'VARCHAR' THEN 'quoted'
                WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'not a number'
                WHEN field NOT LIKE '%percentage'
                 AND round(TRY_CAST(json_extract_string(document, field) AS DOUBLE))
                     NOT BETWEEN -2147483648 AND 2147483647 THEN 'out of range' END AS reason
    FROM (SELECT *, json_type(document, field) AS kind FROM fields))
SELECT * FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT anime_id, load_date, 'anime_id', NULL, 'null'
          FROM staged_stats WHERE anime_id IS NULL
UNION ALL SELECT anime_id, load_date, 'scores', scores,
                 CASE WHEN scores IS NULL THEN 'null' ELSE 'not a JSON object' END
          FROM {STAGED_DOCUMENTS} WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
"""

REFUSED_TITLES = f"""
SELECT *, CASE WHEN id IS NULL THEN 'id is null' WHEN title IS NULL THEN 'title is null'
               WHEN airing IS NULL THEN 'airing is null'
               WHEN aired_from IS NOT NULL AND {parse_date_prefix("aired_from")} IS NULL
               THEN 'aired_from is not a date' ELSE 'aired_to is not a date' END AS reason
FROM staged_titles WHERE id IS NULL OR title IS NULL OR airing IS NULL OR NOT ({HAS_VALID_DATES})
"""

HISTORY_GROWTH = "UNION ALL".join(
    f"""
SELECT '{history}' AS history, snapshot_date, count(*) AS offered, count(*) FILTER (n = 1) AS new
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY snapshot_date) AS n
      FROM (SELECT snapshot_date, mal_id AS anime_id, {values} FROM stats_snapshots)
      WHERE COLUMNS(*) IS NOT NULL)
GROUP BY snapshot_date
"""
    for history, key, values in (
        ("counters", _COUNTER_KEY, repeat_per_counter("data.@")),
        ("scores", _SCORE_KEY, "unnest(data.scores, recursive := true)"),
    )
)

UNFOLD_COUNTERS = f"SELECT * FROM {CANDIDATE_COUNTERS}"

UNFOLD_SCORES = f"SELECT * FROM {CANDIDATE_BUCKETS}"

STAGE_TO_EXTERNAL_DATABASE = """
SELECT snapshot_date::TIMESTAMP AS load_date, count(*) AS records
FROM catalog_snapshots GROUP BY ALL HAVING count(favorites) = count(TRY_CAST(favorites AS INTEGER))
"""
