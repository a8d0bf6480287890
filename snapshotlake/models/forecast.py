"""Short-term forecasts of each title's audience.

Audiences drift steadily, but purges and stale responses cause single-day outliers. The forecast
extrapolates from the last total using a trimmed mean of recent daily gains to exclude such days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from snapshotlake.analytics.audience import with_gains
from snapshotlake.analytics.latest import get_daily_audience_totals


def forecast(
    documents: DataFrame,
    cutoff: date,
    horizon: int = 7,
    min_observations: int = 7,
    recent_gains: int = 8,
) -> DataFrame:
    """Forecast the ``horizon`` days after ``cutoff`` from the documents up to and including it."""
    history_df = get_daily_audience_totals(
        documents.where(col("snapshot_date") <= cutoff)
    )
    recency_rank_sql = (
        "row_number() OVER (PARTITION BY mal_id ORDER BY snapshot_date DESC)"
    )
    drift_sql = """coalesce(IF(count(recent) > 2,
                           (sum(recent) - min(recent) - max(recent)) / (count(recent) - 2),
                           avg(recent)), 0)"""
    trends_df = (
        with_gains(history_df)
        .selectExpr(
            "*",
            f"IF({recency_rank_sql} <= {recent_gains}, gain_per_day, NULL) AS recent",
        )
        .groupBy("mal_id")
        .agg(
            expr("count(*) AS observations"),
            expr("max(snapshot_date) AS last_day"),
            expr("max_by(total, snapshot_date) AS last_total"),
            expr(f"{drift_sql} AS drift"),
        )
        .where(f"observations >= {min_observations}")
    )
    forecast_dates = lit(
        [cutoff + timedelta(days=step) for step in range(1, horizon + 1)]
    )
    return trends_df.withColumn("day", explode(forecast_dates)).selectExpr(
        "mal_id",
        "day",
        "last_total",
        "greatest(last_total + datediff(day, last_day) * drift, 0D) AS forecast",
    )


def backtest(documents: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast the last ``horizon`` days from earlier data and join the ``actual`` totals."""
    last_day = documents.agg(F.max("snapshot_date")).first()[0] or date.today()
    cutoff = last_day - timedelta(days=horizon)
    actuals_df = get_daily_audience_totals(
        documents.where(col("snapshot_date") > cutoff)
    ).selectExpr("mal_id", "snapshot_date AS day", "total AS actual")
    return (
        forecast(documents, cutoff, horizon)
        .join(actuals_df, ["mal_id", "day"], "left")
        .select("mal_id", "day", "last_total", "actual", "forecast")
    )
