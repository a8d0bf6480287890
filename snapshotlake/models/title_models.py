"""Models that predict catalog fields from audience behavior.

Each is a Spark ML pipeline over the raw columns of ``build_title_examples``, so a saved model can
score later snapshots without extra preprocessing. A fifth of the IDs is held out as a test set.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, when

from snapshotlake.analytics.latest import get_latest_per_day
from snapshotlake.operators.picks import last_per_key
from snapshotlake.schemas import (
    AIRING,
    COUNTERS,
    LIST_STATES,
    RATINGS,
    SCORES,
    STATUSES,
)

HOLDOUT_MODULUS = 5


def _valid_count_sql(name: str) -> str:
    return f"IF({name} >= 0, double({name}), NULL)"


def _state_users_sql(state: str) -> str:
    """Build SQL for a list state's user count, derived from the other counters if missing."""
    remainder_sql = " - ".join(
        f"double({name})" for name in ("total", *LIST_STATES) if name != state
    )
    return f"coalesce({_valid_count_sql(state)}, abs({remainder_sql}))"


# Additive smoothing pulls the rates of tiny audiences toward typical values and keeps logs finite.
_MEMBERS = f"coalesce({' + '.join(map(_valid_count_sql, LIST_STATES))}, {_valid_count_sql('total')})"
_STARTED = f"abs({_MEMBERS} - {_state_users_sql('plan_to_watch')})"
_DROP_RATE = f"({_state_users_sql('dropped')} + 0.5) / ({_STARTED} + {_state_users_sql('dropped')} + 5)"
_FAVORITE_RATE = f"({_valid_count_sql('favorites')} + 0.5) / ({_MEMBERS} + {_valid_count_sql('favorites')} + 50)"

_STATUS_FEATURES = {
    f"{state}_share": f"try_divide({_state_users_sql(state)}, {_MEMBERS} + {_state_users_sql(state)})"
    for state in LIST_STATES
}
_SCORE_FEATURES = {
    **_STATUS_FEATURES,
    "log_members": f"log1p({_MEMBERS})",
    "drop_rate": _DROP_RATE,
    "log_drop_rate": f"ln({_DROP_RATE})",
    "log_favorite_rate": f"ln({_FAVORITE_RATE})",
    "is_airing": f"double(status = '{AIRING}')",
    **{f"rated_{i}": f"double(rating = '{label}')" for i, label in enumerate(RATINGS)},
}


def build_title_examples(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each ID's catalog fields and counters on the latest day with both; add ``held_out``."""
    fields_df = get_latest_per_day(catalog, "score", "favorites", "status", "rating")
    counters_df = get_latest_per_day(
        documents, **{name: f"data.{name}" for name in COUNTERS}
    )
    daily_df = fields_df.join(counters_df, ["mal_id", "snapshot_date"])
    latest_df = last_per_key(daily_df, ["mal_id"], ["snapshot_date"])
    return latest_df.withColumn("held_out", col("mal_id") % HOLDOUT_MODULUS == 0)


def train_score_model(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression of the catalog score with the single-pass normal equation solver."""
    training_df = examples.where("NOT held_out").withColumn("target", col("score"))
    regression = LinearRegression(solver="normal", regParam=0.1)
    return _fit(
        training_df, _SCORE_FEATURES, regression, default=sum(SCORES) / len(SCORES)
    )


def predict_score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` score, clamped to the valid score range."""
    clamped_sql = (
        f"least(greatest(prediction, {SCORES[0]}D), {SCORES[-1]}D) AS predicted"
    )
    return model.transform(examples).selectExpr(*examples.columns, clamped_sql)


def train_status_model(examples: DataFrame) -> PipelineModel:
    """Fit a shallow decision tree that predicts airing status from the list state shares."""
    position = array_position(lit(list(STATUSES)), col("status"))
    target = when(position > 0, position - 1.0)
    training_df = examples.where("NOT held_out").withColumn("target", target)
    tree = DecisionTreeClassifier(
        maxDepth=4, maxBins=128, minInstancesPerNode=2, seed=1
    )
    return _fit(training_df, _STATUS_FEATURES, tree, default=0.0)


def predict_status(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` status, and the catalog status as ``label`` if it is recognized."""
    return model.transform(examples).select(
        *examples.columns,
        when(col("status").isin(*STATUSES), col("status")).alias("label"),
        lit(list(STATUSES))[col("prediction").cast("int")].alias("predicted"),
    )


def _fit(
    training_df: DataFrame,
    features: Mapping[str, str],
    estimator: Estimator,
    default: float,
) -> PipelineModel:
    """Fit a pipeline that predicts ``target``, or the constant ``default`` if no row is labeled.

    Missing features are imputed with their training means, which are saved with the model.
    """
    training_df = training_df.where("target IS NOT NULL")
    mean_exprs = (f"coalesce(avg({expr}), 0D)" for expr in features.values())
    min_target, max_target, *means = training_df.selectExpr(
        "min(target)", "max(target)", *mean_exprs
    ).first()
    if min_target == max_target:
        return PipelineModel(
            [
                _add_columns_transformer(
                    f"{default if min_target is None else min_target}D AS prediction"
                )
            ]
        )
    imputed_sql = ", ".join(
        f"coalesce({expr}, {mean!r}D) AS {name}"
        for (name, expr), mean in zip(features.items(), means, strict=True)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    stages = [
        _add_columns_transformer(imputed_sql),
        assembler,
        estimator.setLabelCol("target"),
    ]
    return Pipeline(stages=stages).fit(training_df)


def _add_columns_transformer(columns_sql: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")
