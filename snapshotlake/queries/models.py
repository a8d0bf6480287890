"""Machine learning queries over audience and vote data."""

from pyspark.sql import DataFrame, SparkSession

from snapshotlake.models import forecast, manipulation, profiles, title_models
from snapshotlake.sources.inputs import load
from snapshotlake.sources.scratch import materialize, output_folder


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by vote distribution for each title with enough votes."""
    return profiles.find_nearest_neighbors(
        profiles.build_vote_profiles(load(spark, data_dir, "score_history"))
    )


def cluster_vote_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into six clusters by vote distribution, and save the centroids and sizes."""
    vote_profiles = profiles.build_vote_profiles(load(spark, data_dir, "score_history"))
    return profiles.cluster_profiles(vote_profiles, output_folder(spark, "vote_shapes"))


def forecast_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest audience forecasts by predicting the last observed week from earlier days."""
    return forecast.backtest(load(spark, data_dir, "stats_snapshots"))


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a catalog score model on audience features, then score every title."""
    examples = _load_examples(spark, data_dir)
    model = title_models.train_score_model(examples)
    model.save(output_folder(spark, "score_model"))
    predictions = title_models.predict_score(model, examples)
    return predictions.select("mal_id", "held_out", "score", "predicted")


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an airing status classifier on the counters, then classify every title."""
    examples = _load_examples(spark, data_dir)
    model = title_models.train_status_model(examples)
    model.save(output_folder(spark, "status_model"))
    predictions = title_models.predict_status(model, examples)
    return predictions.select("mal_id", "held_out", "label", "predicted")


def detect_odd_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by how strongly their recent lowest or highest votes suggest manipulation."""
    return manipulation.detect_suspicious_voting(
        load(spark, data_dir, "stats_snapshots"),
        load(spark, data_dir, "catalog_snapshots"),
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = load(spark, data_dir, "catalog_snapshots")
    documents = load(spark, data_dir, "stats_snapshots")
    return materialize(title_models.build_title_examples(catalog, documents))
