"""Credit and liquidity jobs over ``credit_advances``, and per-pay-bill forecasts over payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesaflow.operators import credit as C
from pesaflow.operators import forecast as FC
from pesaflow.operators import series as S
from pesaflow.plans.payments import staged
from pesaflow.sources.tables import read_table


def advances(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "credit_advances")


def series(spark: SparkSession, base: str) -> DataFrame:
    return S.daily_credit_series(advances(spark, base))


def stage_credit(spark, base):
    return C.stage_credit(advances(spark, base))


def credit_portfolio(spark, base):
    return C.credit_portfolio(stage_credit(spark, base))


def daily_credit_series(spark, base):
    return series(spark, base)


def feature_table(spark, base):
    return S.feature_table(series(spark, base))


def salary_calendar(spark, base):
    return S.salary_calendar(series(spark, base))


def event_impact(spark, base):
    return S.event_impact(series(spark, base))


def treat_outliers(spark, base):
    return S.treat_outliers(series(spark, base))


def forecast_metrics(spark, base):
    return S.forecast_metrics(series(spark, base))


def residual_stats(spark, base):
    return S.residual_stats(series(spark, base))


def seasonal_forecast(spark, base):
    return S.seasonal_forecast(series(spark, base))


def moving_average_forecast(spark, base):
    return FC.moving_average_forecast(staged(spark, base))


def ridge_forecast(spark, base):
    return FC.ridge_forecast(staged(spark, base))


def forecast_interval(spark, base):
    """Thirty-day forecast of every pay-bill number's takings with 90% intervals."""
    return FC.forecast_intervals(FC.short_code_series(staged(spark, base)))


def sequence_windows(spark, base):
    return S.sequence_windows(series(spark, base))


def monthly_business_days(spark, base):
    return S.monthly_business_days(series(spark, base))


def standardized_features(spark, base):
    return S.standardized_features(S.feature_table(series(spark, base)))


def blended_forecast(spark, base):
    return S.blended_forecast(series(spark, base))
