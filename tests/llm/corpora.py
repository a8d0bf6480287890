"""Small synthetic corpora and helpers for the tests."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Texts that every operator must handle. The control characters are intentional.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 34 !?",
    "a\x00b \x00 c\x1cd\x85e\xa0f g",
    "Çà İSTANBUL ß ΟΔΟΣ é 日本語 🙂 �",
    "x" * 5_000,
    "la " * 700,
]

# Names that the operators use for their own columns, or that need quoting.
CLASHING_NAMES = (
    *(
        "row",
        "added",
        "key",
        "id",
        "node",
        "parts",
        "size",
        "rank",
        "serial",
        "count",
        "label",
    ),
    *(
        "spans",
        "remainder",
        "leaks",
        "score",
        "kept",
        "offset",
        "host",
        "url",
        "html",
        "a.b",
    ),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed, num_words, letters="abcdefghijklmnop"):
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text, *positions, tag="changed"):
    """Replace the word at each given position with `tag` followed by that position."""
    return " ".join(
        f"{tag}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(df):
    """Add a literal column for each of CLASHING_NAMES, with its name as the value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def run_concurrently(spark, jobs):
    """Run each job in its own Spark session and return futures of Arrow tables, keyed by name."""

    def run_job(job):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "3")
        return job(session).toArrow()

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}
