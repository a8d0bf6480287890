"""Prepare a corpus for training: filter by language, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from snapshotlake.llm.decontamination import drop_contaminated
from snapshotlake.llm.language_id import drop_unidentified, train_language_model
from snapshotlake.llm.near_duplicates import drop_near_duplicates
from snapshotlake.llm.packing import pack_best_fit
from snapshotlake.llm.queries import SEQUENCE_TOKENS, tokenize_with_checksums
from snapshotlake.llm.tables import pack_row
from snapshotlake.llm.word_repeats import remove_repeated_words
from snapshotlake.session import build_session
from snapshotlake.sources.inputs import input_path
from snapshotlake.sources.scratch import OUTPUT_SETTING, output_folder, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and drop documents left empty.

    ``n_chars``, if present, is recomputed for modified documents. Other documents are unchanged.
    """
    deduplicated = remove_repeated_words(docs.select(pack_row()), text="row.text")
    updated_row = col("row").withField("text", col("remainder"))
    if "n_chars" in docs.columns:
        n_chars = length("remainder").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = size("spans") == 0
    filtered = deduplicated.where(is_unchanged | col("remainder").rlike(r"\S"))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return filtered.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(input_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks, with token ids, into 2,048-token sequences."""
    return pack_best_fit(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, write each stage's output, and return the packed chunks."""
    output_dir = output_folder(spark, "corpus")
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="where to make a new folder with every stage's result"
    )
    args = parser.parse_args()
    packed = run(build_session(settings={OUTPUT_SETTING: args.output}), args.tables)
    print(f"placed {packed.count()} pieces")


if __name__ == "__main__":
    main()
