"""Shared DuckDB SQL fragments and expression builders."""

COUNTERS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch", "total")
COUNTER_LIST = ", ".join(COUNTERS)
VOTE_LIST = ", ".join(f"votes_{score}" for score in range(1, 11))
CATALOG_LIST = "title, status, rating, score, favorites, airing, aired_from, aired_to"

LATEST_TITLE_ORDER = "load_date DESC NULLS LAST, airing, title"
LATEST_COUNTERS_ORDER = (
    "load_date DESC NULLS LAST, total DESC, watching DESC, completed DESC, on_hold DESC,"
    " dropped DESC, plan_to_watch DESC"
)


def repeat_per_counter(template: str, separator: str = ", ") -> str:
    """Repeat a SQL template for each counter, replacing ``@`` with the counter name."""
    return separator.join(template.replace("@", name) for name in COUNTERS)


def pivot_votes(value: str = "votes") -> str:
    """Pivot scores into ten vote columns, assuming at most one value per score."""
    return ", ".join(
        f"max({value}) FILTER (score = {k}) AS votes_{k}" for k in range(1, 11)
    )


def try_parse_json(expr: str) -> str:
    """Parse a string expression as JSON, yielding null if it is invalid."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def json_integer(document: str, path: str) -> str:
    """Extract the 64-bit JSON integer at ``path``, or null for any other value."""
    return _json_typed_value(document, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def json_number(document: str, path: str) -> str:
    """Extract the JSON number at ``path``, or null for any other value."""
    return _json_typed_value(document, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def json_rounded_int(document: str, path: str) -> str:
    """Round the JSON number at ``path`` to a 32-bit integer, yielding null on overflow."""
    return f"TRY_CAST(round({json_number(document, path)}) AS INTEGER)"


def string(document: str, path: str) -> str:
    """Extract the JSON string at ``path``, or null for any other value."""
    return _json_typed_value(document, path, "'VARCHAR'", "VARCHAR")


def elements(document: str, path: str) -> str:
    """Build a select list that unnests the JSON array at ``path`` into ``element`` and ``pos``."""
    array_expr = f"json_extract({document}, '{path}[*]')"
    return f"unnest({array_expr}) AS element, unnest(range(len({array_expr})))::INTEGER AS pos"


def catalog_fields(element: str, aired_from: str, aired_to: str) -> str:
    """Build a select list that extracts the typed fields of a catalog entry."""
    return f"""{json_integer(element, "$.mal_id")} AS mal_id, {string(element, "$.title")} AS title,
        {string(element, "$.status")} AS status, {string(element, "$.rating")} AS rating,
        {json_number(element, "$.score")} AS score, {json_integer(element, "$.favorites")} AS favorites,
        {_json_typed_value(element, "$.airing", "'BOOLEAN'", "BOOLEAN")} AS airing,
        {string(element, aired_from)} AS aired_from, {string(element, aired_to)} AS aired_to"""


def parse_date_prefix(expr: str) -> str:
    """Parse a leading ``YYYY-MM-DD`` date, yielding null if it is missing or invalid."""
    prefix = f"regexp_extract({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {expr} NOT LIKE '0000%' THEN TRY_CAST({prefix} AS DATE) END"


def partition_path(date_expr: str) -> str:
    """Format a date as an unpadded ``Y/M/D`` partition path."""
    return f"strftime({date_expr}, '%Y/%-m/%-d')"


def first_row_per_key(source: str, keys: str, order_by: str) -> str:
    """Build a subquery that deduplicates on ``keys``, keeping the first row by ``order_by``."""
    is_first = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"
    return f"(SELECT * FROM {source} QUALIFY {is_first})"


def last_row_per_day(table: str, condition: str = "mal_id IS NOT NULL") -> str:
    """Build a subquery that selects the last row matching ``condition`` per ID and day."""
    return first_row_per_key(
        f"{table} WHERE {condition}", "mal_id, snapshot_date", "record_no DESC"
    )


def first_unthrottled_responses(log_table: str, key: str) -> str:
    """Build a subquery that selects the first unthrottled response for each request."""
    return first_row_per_key(
        f"{log_table} WHERE status <> 429", f"run_date, {key}", "attempt, response_id"
    )


def daily_report(
    titles: str = "title_history",
    counters: str = "counter_history",
    scores: str = "score_history",
) -> str:
    """Build the daily report query from the title, counter and score history tables."""
    latest_scores = first_row_per_key(
        f"{scores} WHERE score BETWEEN 1 AND 10 AND load_date IS NOT NULL",
        "anime_id, load_date::DATE, score",
        "load_date DESC, votes DESC",
    )
    return f"""
SELECT v.anime_id, t.title AS anime_title, {COUNTER_LIST}, {VOTE_LIST}, v.day AS load_date
FROM (SELECT anime_id, load_date::DATE AS day, {pivot_votes()} FROM {latest_scores} GROUP BY ALL) v
JOIN {titles} t ON t.id = v.anime_id
JOIN {counters} c ON c.anime_id = v.anime_id AND c.load_date::DATE = v.day"""


def _json_typed_value(document: str, path: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST(json_extract_string({document}, '{path}') AS {sql_type})"
    return (
        f"CASE WHEN json_type({document}, '{path}') IN ({json_types}) THEN {value} END"
    )


HAS_VALID_DATES = " AND ".join(
    f"({name} IS NULL OR {parse_date_prefix(name)} IS NOT NULL)"
    for name in ("aired_from", "aired_to")
)

CURRENT_TITLES = first_row_per_key("title_history", "id", LATEST_TITLE_ORDER)
CURRENT_COUNTERS = first_row_per_key(
    "counter_history", "anime_id", LATEST_COUNTERS_ORDER
)
CURRENT_BUCKETS = first_row_per_key(
    "score_history WHERE score BETWEEN 1 AND 10",
    "anime_id, score",
    "load_date DESC NULLS LAST, votes DESC",
)

LISTINGS = f"""(
SELECT run_date, page, pos, {catalog_fields("element", "$.aired.from", "$.aired.to")}
FROM (SELECT run_date, page, {elements(try_parse_json("body"), "$.data")}
      FROM {first_unthrottled_responses("catalog_responses", "page")} WHERE status = 200)
WHERE json_type(element, '$.aired') = 'OBJECT')"""

FETCHED_STATISTICS = f"""(
SELECT run_date, mal_id, {try_parse_json("body")} AS document
FROM {first_unthrottled_responses("stats_responses", "mal_id")}
WHERE status = 200 AND json_type({try_parse_json("body")}, '$.data') = 'OBJECT')"""

OBJECT_RECORDS = rf"""(
SELECT * FROM (
    SELECT object_key, part.dataset AS dataset,
           TRY_CAST(part.y || '-' || part.m || '-' || part.d AS DATE) AS snapshot_date,
           {elements(try_parse_json("content"), "$")}
    FROM (SELECT *, regexp_extract(object_key,
                        '^([^/]+)/raw/year=(\d+)/month=(\d+)/day=(\d+)/[^/]+\.json$',
                        ['dataset', 'y', 'm', 'd']) AS part
          FROM snapshot_files))
WHERE snapshot_date IS NOT NULL AND json_type(element) = 'OBJECT')"""

OBJECT_BUCKETS = f"""(
SELECT * FROM (
    SELECT snapshot_date, {json_integer("record", "$.mal_id")} AS mal_id,
           {elements("record", "$.data.scores")}
    FROM (SELECT snapshot_date, element AS record FROM {OBJECT_RECORDS}
          WHERE dataset = 'anime_stats'))
WHERE json_type(element) = 'OBJECT')"""

STAGED_DOCUMENTS = (
    f"(SELECT *, {try_parse_json('scores')} AS document FROM staged_stats)"
)

CANDIDATE_TITLES = f"""(
SELECT * REPLACE (favorites::BIGINT AS favorites, {parse_date_prefix("aired_from")} AS aired_from,
                  {parse_date_prefix("aired_to")} AS aired_to)
FROM staged_titles
WHERE id IS NOT NULL AND title IS NOT NULL AND airing IS NOT NULL AND {HAS_VALID_DATES})"""

CANDIDATE_COUNTERS = f"""(
SELECT * FROM (SELECT anime_id, {repeat_per_counter(json_rounded_int("document", "$.@") + " AS @")}, load_date
               FROM {STAGED_DOCUMENTS})
WHERE anime_id IS NOT NULL AND {repeat_per_counter("@ IS NOT NULL", " AND ")})"""

CANDIDATE_BUCKETS = f"""(
SELECT * FROM (
    SELECT anime_id, {json_rounded_int("element", "$.score")} AS score,
           {json_rounded_int("element", "$.votes")} AS votes,
           {json_number("element", "$.percentage")} AS percentage, load_date
    FROM (SELECT anime_id, load_date, {elements("document", "$.scores")} FROM {STAGED_DOCUMENTS}))
WHERE anime_id IS NOT NULL AND score IS NOT NULL AND votes IS NOT NULL
  AND percentage IS NOT NULL)"""
