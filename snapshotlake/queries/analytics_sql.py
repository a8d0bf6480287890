"""DuckDB reference SQL for the exact (non-approximate) analytics queries."""

from snapshotlake.queries.common_sql import (
    CATALOG_LIST,
    COUNTERS,
    CURRENT_BUCKETS,
    CURRENT_COUNTERS,
    CURRENT_TITLES,
    FETCHED_STATISTICS,
    first_unthrottled_responses,
    last_row_per_day,
    elements,
    json_integer,
    json_number,
    try_parse_json,
    repeat_per_counter,
    string,
    parse_date_prefix,
)

_RECORDS = last_row_per_day("catalog_snapshots")
_DOCUMENTS = last_row_per_day("stats_snapshots")
_BUCKETS = f"""(
SELECT mal_id, snapshot_date, unnest(data.scores, recursive := true) FROM {_DOCUMENTS})"""
_BY_DAY = "(PARTITION BY mal_id ORDER BY snapshot_date)"

AUDIENCE_TOTALS = f"""(
SELECT mal_id, snapshot_date, data.total
FROM {last_row_per_day("stats_snapshots", "data.total IS NOT NULL")})"""

TITLE_VERSION_INTERVALS = f"""
WITH marked AS (
    SELECT *, (title, status, rating, airing)
              IS DISTINCT FROM lag((title, status, rating, airing)) OVER {_BY_DAY} AS starts
    FROM {_RECORDS}),
numbered AS (SELECT *, sum(starts::INTEGER) OVER {_BY_DAY}::INTEGER AS version FROM marked)
SELECT mal_id, version, title, status, rating, airing, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY mal_id ORDER BY version) AS valid_to,
       count(*) AS days_seen
FROM numbered GROUP BY mal_id, version, title, status, rating, airing
"""

_DIFFERING = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in CATALOG_LIST.split(", ")
)

CATALOG_CHANGE_FEED = f"""
WITH steps AS (
    SELECT snapshot_date AS day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM catalog_snapshots) QUALIFY previous_date IS NOT NULL)
SELECT day AS snapshot_date, mal_id, previous_date,
       CASE WHEN a.record_no IS NULL THEN 'added' WHEN b.record_no IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',', {_DIFFERING}) END AS changed_fields
FROM (FROM steps JOIN {_RECORDS} ON snapshot_date = previous_date) a
FULL JOIN (FROM steps JOIN {_RECORDS} ON snapshot_date = day) b USING (day, previous_date, mal_id)
WHERE changed_fields IS DISTINCT FROM ''
"""

SEASON_LEADERS = f"""
SELECT year(aired_from)::INTEGER AS year, quarter(aired_from)::INTEGER AS quarter,
       row_number() OVER (season ORDER BY score DESC, favorites DESC NULLS LAST, id)::INTEGER
           AS place,
       id, title, score,
       count(*) OVER season AS season_titles, avg(score) OVER season AS season_mean
FROM {CURRENT_TITLES} WHERE aired_from IS NOT NULL AND score IS NOT NULL
WINDOW season AS (PARTITION BY year(aired_from), quarter(aired_from)) QUALIFY place <= 3
"""

TITLES_ON_AIR = f"""
WITH runs AS (
    SELECT *, coalesce(aired_to, CASE WHEN airing THEN DATE '2023-12-31' END, aired_from) AS ended
    FROM {CURRENT_TITLES}),
months AS (
    SELECT *, unnest(generate_series(date_trunc('month', aired_from), ended, INTERVAL 1 MONTH))
                  ::DATE AS month
    FROM runs WHERE aired_from <= ended)
SELECT month, count(*) AS on_air,
       count(*) FILTER (month = date_trunc('month', aired_from)) AS premieres,
       count(*) FILTER (month = date_trunc('month', aired_to)) AS finales
FROM months GROUP BY month
"""

AUDIENCE_FUNNEL_CUBE = f"""
SELECT CASE grouping(status, rating) WHEN 0 THEN 'status_rating' WHEN 1 THEN 'status'
                                     WHEN 2 THEN 'rating' ELSE 'all' END AS level,
       status, rating, count(*) AS titles, sum(total)::BIGINT AS members,
       (sum(watching) + sum(completed) + sum(on_hold) + sum(dropped))::BIGINT AS started,
       sum(completed) / nullif(started, 0) AS completion_rate,
       sum(dropped) / nullif(started, 0) AS drop_rate
FROM {CURRENT_TITLES} JOIN {CURRENT_COUNTERS} ON id = anime_id
GROUP BY CUBE (status, rating) HAVING count(*) > 0
"""

AUDIENCE_GROWTH = f"""
SELECT *, gain / gap_days AS gain_per_day,
       sum(gain) OVER (PARTITION BY mal_id ORDER BY snapshot_date
                       RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS gain_7d
FROM (SELECT *, (snapshot_date - lag(snapshot_date) OVER {_BY_DAY})::INTEGER AS gap_days,
             total - lag(total) OVER {_BY_DAY} AS gain
      FROM {AUDIENCE_TOTALS})
"""

TRENDING_TITLES = f"""
WITH weeks AS (
    SELECT date_trunc('week', snapshot_date)::DATE AS week_start, mal_id,
           list(total ORDER BY snapshot_date) AS totals
    FROM {AUDIENCE_TOTALS} GROUP BY ALL),
leaders AS (
    SELECT *, totals[-1] - totals[1] AS gain,
           row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, mal_id)::INTEGER AS place
    FROM weeks WHERE gain > 0 QUALIFY place <= 20)
SELECT week_start, place, mal_id,
       (SELECT last(title ORDER BY snapshot_date, record_no) FROM catalog_snapshots c
        WHERE c.mal_id = leaders.mal_id AND title IS NOT NULL AND snapshot_date <= week_start + 6)
           AS title,
       gain, totals[-1] AS total
FROM leaders
"""

RANK_MOVES = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY total DESC) AS rank,
           dense_rank() OVER (ORDER BY snapshot_date) AS day_number
    FROM {AUDIENCE_TOTALS})
SELECT a.snapshot_date, a.mal_id, a.total, a.rank, b.rank AS previous_rank, b.rank - a.rank AS move
FROM ranked a LEFT JOIN ranked b ON a.mal_id = b.mal_id AND b.day_number = a.day_number - 1
"""

AUDIENCE_CONCENTRATION = f"""
WITH placed AS (
    SELECT *, count(*) OVER same AS titles, row_number() OVER falling AS place,
           sum(total) OVER falling AS running
    FROM {AUDIENCE_TOTALS} WHERE total >= 0
    WINDOW same AS (PARTITION BY snapshot_date), falling AS (same ORDER BY total DESC, mal_id))
SELECT snapshot_date, titles, sum(total)::BIGINT AS members,
       sum(total) FILTER (100 * (place - 1) < titles) / nullif(members, 0) AS top_share,
       sum(2 * running - total) / titles / nullif(members, 0) - 1 AS gini
FROM placed GROUP BY snapshot_date, titles
"""

PREMIERE_COHORTS = f"""
SELECT floor((snapshot_date - {parse_date_prefix("aired_from")}) / 7)::INTEGER AS week,
       count(DISTINCT mal_id) AS titles, count(*) AS observations,
       {", ".join(f"avg(data.{name} / data.total) AS {name}_share" for name in COUNTERS[:-1])}
FROM {_RECORDS} JOIN {_DOCUMENTS} USING (mal_id, snapshot_date)
WHERE week BETWEEN -26 AND 26 AND data.total > 0 AND {repeat_per_counter("data.@ IS NOT NULL", " AND ")}
GROUP BY week
"""

FINALE_EFFECT = f"""
WITH finales AS (
    SELECT mal_id, snapshot_date AS finale_date FROM {_RECORDS}
    QUALIFY status = 'Finished Airing' AND lag(status) OVER {_BY_DAY} = 'Currently Airing'),
readings AS (
    SELECT mal_id AS id, snapshot_date AS day, data.watching, data.completed FROM {_DOCUMENTS}
    WHERE data.watching IS NOT NULL AND data.completed IS NOT NULL)
SELECT mal_id, finale_date, b.day AS before_date, a.day AS after_date,
       b.watching AS watching_before, a.completed - b.completed AS completed_gain,
       completed_gain / nullif(b.watching, 0) AS conversion
FROM finales
LEFT JOIN readings b ON b.id = mal_id AND b.day BETWEEN finale_date - 7 AND finale_date - 1
LEFT JOIN readings a ON a.id = mal_id AND a.day BETWEEN finale_date + 1 AND finale_date + 7
QUALIFY row_number() OVER (PARTITION BY mal_id, finale_date ORDER BY b.day DESC, a.day DESC) = 1
"""

# The least-squares slope is a weighted mean of the pairwise slopes. Computing it this way uses
# integer arithmetic and avoids the rounding errors of regr_slope.
FIT_GROWTH_TRENDS = f"""
WITH points AS (
    SELECT mal_id, snapshot_date, total::HUGEINT AS y,
           snapshot_date - min(snapshot_date) OVER {_BY_DAY} AS x
    FROM {AUDIENCE_TOTALS}),
pairs AS (
    SELECT mal_id, sum((a.x - b.x) * (a.y - b.y))::DOUBLE AS xy,
           sum((a.x - b.x) ^ 2) AS xx, sum((a.y - b.y) ^ 2) AS yy
    FROM points a JOIN points b USING (mal_id) GROUP BY mal_id)
SELECT mal_id, count(*) AS observations, min(snapshot_date) AS first_day, xy / xx AS slope,
       avg(y) - slope * avg(x) AS intercept, xy * xy / nullif(xx * yy, 0) AS r_squared
FROM points JOIN pairs USING (mal_id) GROUP BY mal_id, xy, xx, yy HAVING count(*) >= 3
"""

VOTE_SUMMARY = f"""
WITH tallies AS (
    SELECT mal_id, snapshot_date, score, sum(votes) AS n FROM {_BUCKETS}
    WHERE score BETWEEN 1 AND 10 AND votes > 0 GROUP BY ALL),
placed AS (
    SELECT *, sum(n) OVER same AS everyone, sum(n * score) OVER same / everyone AS mean,
           sum(n) OVER (same ORDER BY score) AS running
    FROM tallies WINDOW same AS (PARTITION BY mal_id, snapshot_date))
SELECT mal_id, snapshot_date, sum(n)::BIGINT AS votes, any_value(mean) AS mean_score,
       sqrt(sum(n * (score - mean) ^ 2) / sum(n)) AS stddev_score,
       min(score) FILTER (2 * running >= everyone)::INTEGER AS median_score,
       first(score ORDER BY n DESC, score)::INTEGER AS mode_score
FROM placed GROUP BY mal_id, snapshot_date
"""

WEIGHTED_RANKING = f"""
WITH titles AS (
    SELECT anime_id, sum(votes)::BIGINT AS n, sum(score * votes::BIGINT) AS points
    FROM {CURRENT_BUCKETS} WHERE votes > 0 GROUP BY ALL)
SELECT *, rank() OVER (ORDER BY weighted_score DESC) AS rank
FROM (SELECT anime_id, n AS votes, points / n AS mean_score,
             (points + 100 * (SELECT sum(points) / sum(n) FROM titles)) / (n + 100)
                 AS weighted_score
      FROM titles)
"""

VOTE_BURSTS = f"""
WITH observations AS (
    SELECT mal_id, snapshot_date, score::INTEGER AS score, max(votes) AS n FROM {_BUCKETS}
    WHERE score IN (1, 10) AND votes IS NOT NULL GROUP BY ALL),
rates AS (
    SELECT mal_id, snapshot_date, score, n - lag(n) OVER same AS gain,
           gain / (snapshot_date - lag(snapshot_date) OVER same) AS rate
    FROM observations WINDOW same AS (PARTITION BY mal_id, score ORDER BY snapshot_date))
SELECT *, median(rate) OVER earlier AS usual_rate FROM rates
WINDOW earlier AS (PARTITION BY mal_id, score ORDER BY snapshot_date
                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(rate) OVER earlier = 7 AND gain >= 50 AND rate > 10 * usual_rate
"""

GENRE_AUDIENCE = f"""
WITH titles AS (
    SELECT run_date, {json_integer("element", "$.mal_id")} AS mal_id,
           {json_number("element", "$.score")} AS score,
           list_distinct([{string("g", "$.name")}
                          FOR g IN json_extract(element, '$.genres[*]')]) AS names
    FROM (SELECT run_date, page, {elements(try_parse_json("body"), "$.data")}
          FROM {first_unthrottled_responses("catalog_responses", "page")} WHERE status = 200)
    WHERE json_type(element, '$.aired') = 'OBJECT' AND mal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, mal_id ORDER BY page DESC, pos DESC) = 1),
audiences AS (
    FROM (SELECT run_date, mal_id, {json_integer("document", "$.data.total")} AS total,
                 {json_integer("document", "$.data.completed")} AS completed,
                 {json_integer("document", "$.data.dropped")} AS dropped FROM {FETCHED_STATISTICS})
    WHERE COLUMNS(*) IS NOT NULL)
SELECT run_date, genre, count(*) AS titles, avg(score) AS mean_score, count(total) AS measured,
       sum(total)::BIGINT AS members, sum(completed)::BIGINT AS completed,
       sum(dropped)::BIGINT AS dropped
FROM (SELECT *, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS genre FROM titles)
LEFT JOIN audiences USING (run_date, mal_id) GROUP BY run_date, genre
"""
