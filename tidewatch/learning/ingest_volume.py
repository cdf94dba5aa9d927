"""A seasonal forecast of ingestion volume, used to flag anomalous hours."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from tidewatch.functions.times import (
    EPOCH,
    HOUR,
    as_utc,
    floor_div,
    period_index,
    period_start,
)
from tidewatch.plans.scratch import materialize

HOURS_PER_WEEK = 168


def forecast_ingest_volume(
    events: DataFrame,
    start: datetime,
    hours: int = HOURS_PER_WEEK,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Compare hourly event counts from ``start`` with a forecast fitted on all earlier hours.

    The forecast is the hour-of-day mean, scaled by a day-of-week factor. Variance is assumed to be
    proportional to the mean, with the dispersion estimated from the training hours. The bounds are
    ``num_stddevs`` standard deviations on either side of the forecast. After the first
    aggregation there is one row per hour, regardless of the number of events.
    """
    spark = events.sparkSession
    hourly_counts = materialize(
        events.groupBy(period_index("ingested_at", HOUR).alias("hour")).count()
    )
    first_forecast_hour = (as_utc(start) - EPOCH) // HOUR
    first_hour = hourly_counts.agg(
        least(F.min("hour"), lit(first_forecast_hour))
    ).first()[0]
    hour_spine = spark.range(first_hour, first_forecast_hour + hours).toDF("hour")

    is_training = col("hour") < first_forecast_hour
    training_count = when(is_training, col("count"))

    def seasonal_mean(season: Column) -> Column:
        return coalesce(
            avg(training_count).over(Window.partitionBy(season)), col("level")
        )

    series = hour_spine.join(hourly_counts, "hour", "left").fillna({"count": 0})
    weekday_factor = try_divide(
        seasonal_mean(floor_div(col("hour"), 24) % 7), col("level")
    )
    expected = coalesce(seasonal_mean(col("hour") % 24) * weekday_factor, lit(0.0))
    fitted = series.withColumn("level", series.agg(avg(training_count)).scalar())
    fitted = materialize(fitted.withColumn("expected_count", expected))

    forecast = col("expected_count")
    train_df = fitted.where(is_training)
    dispersion = train_df.agg(
        try_divide(F.sum((training_count - forecast) ** 2), F.sum(forecast))
    ).scalar()
    margin = num_stddevs * sqrt(
        greatest(dispersion, lit(1)) * greatest(forecast, lit(1))
    )
    return (
        fitted.where(~is_training)
        .select(
            period_start(col("hour"), HOUR).alias("hour_start"),
            col("count").alias("actual_count"),
            forecast,
            greatest(forecast - margin, lit(0.0)).alias("lower_bound"),
            (forecast + margin).alias("upper_bound"),
        )
        .withColumn(
            "is_anomaly", expr("actual_count NOT BETWEEN lower_bound AND upper_bound")
        )
    )
