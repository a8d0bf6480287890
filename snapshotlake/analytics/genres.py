"""Extract title genres from catalog pages and aggregate metrics by genre."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode_outer,
    expr,
)
from pyspark.sql.types import ArrayType

from snapshotlake.functions.json_values import cast_variant
from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.operators.picks import last_per_key
from snapshotlake.plans.landing import explode_page_entries
from snapshotlake.schemas import BIGINT, STRING, struct
from snapshotlake.sources.service import OK

_TITLE_KEYS = ["run_date", "mal_id"]


def explode_title_genres(pages: DataFrame) -> DataFrame:
    """Return one row per run, title and distinct ``genre``, with the title's ``score``.

    Uses each title's last listing in the run. Titles without genres get one row with a null genre.
    """
    genres = cast_variant(col("entry.genres"), ArrayType(struct(name=STRING)))
    genre_names = array_distinct(array_compact(genres["name"])).alias("names")
    listings = (
        explode_page_entries(pages, ["mal_id", "score", "genres"])
        .where("entry.aired IS NOT NULL AND entry.mal_id IS NOT NULL")
        .select("run_date", "page", "pos", "entry.mal_id", "entry.score", genre_names)
    )
    titles = last_per_key(listings, _TITLE_KEYS, ["page", "pos"])
    return titles.select(*_TITLE_KEYS, "score", explode_outer("names").alias("genre"))


def summarize_genres(genres: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate title count, mean score and audience totals per run and genre.

    Audience totals cover only titles with statistics, which are counted in ``measured``.
    """
    schema = struct(data=struct(total=BIGINT, completed=BIGINT, dropped=BIGINT))
    parsed = with_parsed_json(
        responses.where(f"status = {OK}"), "answer", "body", schema
    )
    return (
        genres.join(
            parsed.select(*_TITLE_KEYS, "answer.data.*").dropna(), _TITLE_KEYS, "left"
        )
        .groupBy("run_date", "genre")
        .agg(
            expr("count(*) AS titles"),
            expr("avg(score) AS mean_score"),
            expr("count(total) AS measured"),
            expr("sum(total) AS members"),
            expr("sum(completed) AS completed"),
            expr("sum(dropped) AS dropped"),
        )
    )
