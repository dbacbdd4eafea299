"""Forecasts of daily transaction counts per type, based on gold-layer history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
)

LEVEL_HALF_LIFE_DAYS = 42

_TYPE_COLUMN = "transactionType"


def forecast_daily_volume(
    daily_volume: DataFrame, history_start: date, history_end: date, horizon_days: int
) -> DataFrame:
    """Return the forecast, baseline (historical mean) and actual count per type and day after ``history_end``.

    The forecast is the type's mean multiplied by day-of-week and day-of-month (rent and salaries) seasonal factors,
    then scaled to the recent level. It uses only ``past`` counts. Every window partition holds one row per day.
    """
    last_day = history_end + timedelta(days=horizon_days)
    day = col("day")
    observed = col("past")
    expected = col("expected")
    in_history = day <= lit(history_end)
    type_window = Window.partitionBy(_TYPE_COLUMN)
    decay = when(
        in_history, F.pow(0.5, datediff(lit(history_end), day) / LEVEL_HALF_LIFE_DAYS)
    )
    level = try_divide(
        F.sum(decay * observed).over(type_window),
        F.sum(decay * expected).over(type_window),
    )
    return (
        _fill_missing_days(daily_volume, history_start, last_day)
        .withColumn("past", when(in_history, col("actualCount")))
        .withColumn("baselineCount", avg(observed).over(type_window))
        .filter(col("baselineCount") > 0)
        .withColumn("expected", col("baselineCount"))
        .transform(_apply_seasonality, dayofweek(day))
        .transform(_apply_seasonality, dayofmonth(day))
        .withColumn("forecastCount", expected * coalesce(level, lit(1.0)))
        .filter(~in_history)
        .select(_TYPE_COLUMN, "day", "forecastCount", "baselineCount", "actualCount")
    )


def _fill_missing_days(
    daily_volume: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each type's count for every day in the date range, filling days missing from gold with 0."""
    return (
        daily_volume.filter(
            col(_TYPE_COLUMN).isNotNull() & col("day").between(first_day, last_day)
        )
        .groupBy(_TYPE_COLUMN)
        .agg(map_from_entries(collect_list(struct("day", "txCount"))).alias("counts"))
        .withColumn(
            "offset", explode(sequence(lit(0), lit((last_day - first_day).days)))
        )
        .withColumn("day", date_add(lit(first_day), col("offset")))
        .select(
            _TYPE_COLUMN,
            "day",
            coalesce(col("counts")[col("day")], lit(0)).alias("actualCount"),
        )
    )


def _apply_seasonality(days: DataFrame, season: Column) -> DataFrame:
    """Scale ``expected`` by each season's ratio of observed to expected counts.

    Under Poisson noise, a count's variance is about equal to its mean. The ratio is shrunk towards 1 by the fraction
    of the variance that this noise explains, to avoid overfitting low-volume series.
    """
    season_window = Window.partitionBy(_TYPE_COLUMN, "season")
    observed = col("observed")
    predicted = col("predicted")
    dispersion = avg(try_divide(F.pow(observed - predicted, 2), predicted)).over(
        Window.partitionBy(_TYPE_COLUMN)
    )
    seasonal_weight = 1 - 1 / greatest(dispersion, lit(1.0))
    ratio = coalesce(try_divide(observed, predicted), lit(1.0))
    return (
        days.withColumn("season", season)
        .withColumns(
            {
                "observed": F.sum("past").over(season_window),
                "predicted": F.sum(when(col("past").isNotNull(), col("expected"))).over(
                    season_window
                ),
            }
        )
        .withColumn("expected", col("expected") * (1 + seasonal_weight * (ratio - 1)))
    )
