"""Schemas, keys and allowed values for the catalog and statistics datasets."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()
JSON_OBJECT = MapType(STRING, VARIANT)


def struct(**fields: DataType) -> StructType:
    """Return a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Audience counters in a statistics document: the user count per list state, plus the total.
LIST_STATES = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")
COUNTERS = (*LIST_STATES, "total")

# Valid user scores, and the report column that holds the vote count for each.
SCORES = tuple(range(1, 11))
VOTE_COLUMNS = tuple(f"votes_{score}" for score in SCORES)

# Airing statuses and age ratings documented by the API.
FINISHED, AIRING, UPCOMING = STATUSES = (
    "Finished Airing",
    "Currently Airing",
    "Not yet aired",
)
RATINGS = (
    "G - All Ages",
    "PG - Children",
    "PG-13 - Teens 13 or older",
    "R - 17+ (violence & profanity)",
    "R+ - Mild Nudity",
    "Rx - Hentai",
)

# Raw zone dataset names, and the number of titles per catalog page.
CATALOG_DATASET = "all_anime"
STATS_DATASET = "anime_stats"
PAGE_SIZE = 25

CATALOG_FIELDS = {
    "title": STRING,
    "status": STRING,
    "rating": STRING,
    "score": DOUBLE,
    "favorites": BIGINT,
    "airing": BOOLEAN,
    "aired_from": STRING,
    "aired_to": STRING,
}
LANDED_COUNTERS = dict.fromkeys(COUNTERS, BIGINT)
LANDED_BUCKET = {"score": BIGINT, "votes": BIGINT, "percentage": DOUBLE}
STORED_COUNTERS = dict.fromkeys(COUNTERS, INT)
STORED_BUCKET = {"score": INT, "votes": INT, "percentage": DOUBLE}

CATALOG_RECORD = struct(mal_id=BIGINT, **CATALOG_FIELDS)
STATS_DATA = struct(**LANDED_COUNTERS, scores=ArrayType(struct(**LANDED_BUCKET)))

_RESPONSE_FIELDS = {
    "attempt": INT,
    "status": INT,
    "fetched_at": TIMESTAMP,
    "body": STRING,
}
CATALOG_RESPONSES = struct(
    response_id=BIGINT, run_date=DATE, page=INT, **_RESPONSE_FIELDS
)
STATS_RESPONSES = struct(
    response_id=BIGINT, run_date=DATE, mal_id=BIGINT, **_RESPONSE_FIELDS
)

SNAPSHOT_FILES = struct(object_key=STRING, content=STRING)
CATALOG_SNAPSHOTS = struct(
    record_no=BIGINT, snapshot_date=DATE, mal_id=BIGINT, **CATALOG_FIELDS
)
STATS_SNAPSHOTS = struct(
    record_no=BIGINT, snapshot_date=DATE, mal_id=BIGINT, data=STATS_DATA
)

_LAKE_METADATA_FIELDS = {"update_time": BIGINT, "partition_path": STRING}
LAKE_TITLES = struct(mal_id=BIGINT, **CATALOG_FIELDS, **_LAKE_METADATA_FIELDS)
LAKE_COUNTERS = struct(mal_id=BIGINT, **LANDED_COUNTERS, **_LAKE_METADATA_FIELDS)
LAKE_SCORES = struct(mal_id=BIGINT, **LANDED_BUCKET, **_LAKE_METADATA_FIELDS)

_TITLE_FIELDS = {
    "id": BIGINT,
    "title": STRING,
    "status": STRING,
    "rating": STRING,
    "score": DOUBLE,
}
STAGED_TITLES = struct(
    **_TITLE_FIELDS,
    favorites=INT,
    load_date=TIMESTAMP,
    airing=BOOLEAN,
    aired_from=STRING,
    aired_to=STRING,
)
STAGED_STATS = struct(anime_id=BIGINT, scores=STRING, load_date=TIMESTAMP)

TITLE_HISTORY = struct(
    **_TITLE_FIELDS,
    favorites=BIGINT,
    load_date=TIMESTAMP,
    airing=BOOLEAN,
    aired_from=DATE,
    aired_to=DATE,
)
COUNTER_HISTORY = struct(anime_id=BIGINT, **STORED_COUNTERS, load_date=TIMESTAMP)
SCORE_HISTORY = struct(anime_id=BIGINT, **STORED_BUCKET, load_date=TIMESTAMP)

# Partition column for counter and score history tables that are partitioned by day.
LOAD_DAY = "load_day"

# History keys include the value columns, so each distinct state of a title is stored once.
TITLE_KEY = ("id", "title", "airing")
COUNTER_KEY = ("anime_id", *COUNTERS)
SCORE_KEY = ("anime_id", *STORED_BUCKET)

STORED_REPORT = struct(
    anime_id=BIGINT,
    anime_title=STRING,
    **STORED_COUNTERS,
    **{str(score): INT for score in SCORES},
    load_date=DATE,
)
REPORT_REQUESTS = struct(
    request_id=BIGINT, anime_id=BIGINT, title=STRING, from_date=DATE, to_date=DATE
)
