"""Forecast flights per five-minute window as per-country daily seasonality times a weekday factor.

Countries peak at different hours, so each gets its own level and seasonality, fitted by ridge regression
on the cosine and sine of the time of day. The regression is solved from sums that support partial
aggregation, so a country's full history is never shuffled to a single task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    greatest,
    hour,
    least,
    lit,
    minute,
    nullif,
    try_divide,
    var_pop,
    when,
)

from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

# Shrinks the seasonality of countries with little history; carries about the weight of two windows.
_RIDGE_PENALTY = 1.0

# Counts further than this factor from the initial fit (late data or unusual days) are clipped to that bound.
_OUTLIER_FACTOR = 1.6


def _time_of_day_features() -> tuple[Column, Column]:
    angle = (hour("window_start") * 60 + minute("window_start")) * (2 * math.pi / 1440)
    return F.cos(angle), F.sin(angle)


def _fit_daily_seasonality(windows: DataFrame, flights: Column) -> DataFrame:
    cos, sin = _time_of_day_features()
    penalty = _RIDGE_PENALTY / count("*")
    moments = windows.groupBy("origin_country").agg(
        avg("total_flights").alias("mean_flights"),
        *(
            avg(value).alias(name)
            for name, value in {"y": flights, "c": cos, "s": sin}.items()
        ),
        (var_pop(cos) + penalty).alias("cc"),
        (var_pop(sin) + penalty).alias("ss"),
        covar_pop(cos, sin).alias("cs"),
        covar_pop(cos, flights).alias("cy"),
        covar_pop(sin, flights).alias("sy"),
    )
    return moments.selectExpr(
        "origin_country",
        "mean_flights",
        "(cy * ss - sy * cs) / (cc * ss - cs * cs) AS cos_weight",
        "(sy * cc - cy * cs) / (cc * ss - cs * cs) AS sin_weight",
        "y - cos_weight * c - sin_weight * s AS level",
    )


def _seasonal_prediction() -> Column:
    cos, sin = _time_of_day_features()
    prediction = col("level") + col("cos_weight") * cos + col("sin_weight") * sin
    return when(prediction < 0, 0.0).otherwise(prediction)


@dataclass(frozen=True)
class TrafficModel:
    """A fitted traffic forecasting model."""

    waves: DataFrame
    """Daily seasonality coefficients, one row per country."""
    weekday_factors: tuple[float, ...]
    """Multipliers for Monday to Sunday, shared by all countries."""
    unknown_level: float
    """Fallback for countries without history: the median level across countries."""
    overall_mean: float

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``predicted_flights`` and ``baseline_flights`` (the country's historical mean)."""
        factor = get(lit([*self.weekday_factors]), F.weekday("window_start"))
        return join_lookup(windows, self.waves, ["origin_country"], "left").select(
            *windows.columns,
            (coalesce(_seasonal_prediction(), lit(self.unknown_level)) * factor).alias(
                "predicted_flights"
            ),
            coalesce("mean_flights", lit(self.overall_mean)).alias("baseline_flights"),
        )


def fit_traffic(history: DataFrame) -> TrafficModel:
    """Fit daily seasonality, estimate the weekday factors, then refit the seasonality with outliers clipped."""
    flights = col("total_flights")
    initial_fit = SavedCopy(_fit_daily_seasonality(history, flights))
    expected = col("expected")
    clipped = least(
        greatest(flights, expected / _OUTLIER_FACTOR), expected * _OUTLIER_FACTOR + 1
    )
    with_expected = join_lookup(
        history, initial_fit.rows, ["origin_country"]
    ).withColumn("expected", _seasonal_prediction())

    def estimate_weekday_factor(weekday: int) -> Column:
        observed_sum, expected_sum = (
            F.sum(when(F.weekday("window_start") == weekday, value))
            for value in (clipped, expected)
        )
        return coalesce(
            nullif(try_divide(observed_sum, expected_sum), lit(0.0)), lit(1.0)
        )

    overall_mean, *factors = with_expected.agg(
        avg(flights), *map(estimate_weekday_factor, range(7))
    ).first()
    seasonality = SavedCopy(
        _fit_daily_seasonality(
            with_expected, clipped / get(lit(factors), F.weekday("window_start"))
        )
    ).rows
    initial_fit.discard()
    [median_level] = seasonality.approxQuantile("level", [0.5], 0.001) or [0.0]
    return TrafficModel(
        seasonality, tuple(factors), max(median_level, 0.0), overall_mean or 0.0
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    return predictions.agg(
        F.sum(F.abs(col("predicted_flights") - col("total_flights"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(col("baseline_flights") - col("total_flights"))).alias(
            "baseline_error"
        ),
    )
