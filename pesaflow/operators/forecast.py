"""Forecasts for many daily series at once, one series per pay-bill number.

Daily totals are a distributed aggregation of the staged payments. After it,
each series holds one value per day, so a per-series step (a window over one
short code, or a pandas fit in ``applyInPandas``) handles at most a few hundred
rows however many payments a short code receives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesaflow.operators.payments import STAGED_PAYMENTS_SQL
from pesaflow.operators.series import gap_fill


def short_code_daily(staged: DataFrame) -> DataFrame:
    """Per short code and payment date with payments: ``y`` = total amount (exact decimal)."""
    return (staged.where(F.col("payment_date").isNotNull())
            .groupBy("short_code", F.col("payment_date").alias("ds"))
            .agg(F.sum("amount").alias("y")))


def short_code_series(staged: DataFrame) -> DataFrame:
    """Daily totals per short code with a zero for every day without payments between the first and the last."""
    return gap_fill(short_code_daily(staged), ["short_code"], ("y",), ()).select("short_code", "ds", "y")


def moving_average_forecast(staged: DataFrame, min_values: int = 7) -> DataFrame:
    """7- and 14-value moving averages, week-on-week direction and a whole-number forecast."""
    daily = short_code_daily(staged)
    newest_first = Window.partitionBy("short_code").orderBy(F.col("ds").desc())
    ranked = daily.withColumn("_r", F.row_number().over(newest_first))
    r, y = F.col("_r"), F.col("y")
    per = ranked.groupBy("short_code").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.try_divide(F.sum(F.when(values, y)), F.count_if(values)).alias(name) for name, values in
          (("_ma_7", r <= 7), ("ma_14", r <= 14), ("_prev7", (r > 7) & (r <= 14)))])
    trend = F.when(F.col("_n") >= 14, F.when(F.col("_ma_7") > F.col("_prev7"), "up").otherwise("down"))
    return (per.where(F.col("_n") >= min_values)
            .select("short_code", F.col("_ma_7").cast("double").alias("ma_7"), F.col("ma_14").cast("double").alias("ma_14"), trend.alias("trend"),
                    F.col("_ma_7").cast("bigint").alias("forecast")))


def _lag_features(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows t >= 7: (y[t-1], y[t-7], mean(y[t-7..t-1])) and target y[t]."""
    means = np.lib.stride_tricks.sliding_window_view(y, 7).mean(axis=1)[:-1]
    return np.column_stack([y[6:-1], y[:-7], means]), y[7:]


def ridge_fit(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """Ridge regression with an unpenalized intercept (features and target centred)."""
    mx, my = x.mean(axis=0), y.mean()
    xc, yc = x - mx, y - my
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, float(my - mx @ w)


def ridge_recursive(history: np.ndarray, horizon: int, alpha: float = 1.0) -> np.ndarray:
    """Fit on the history, then forecast ``horizon`` steps feeding each forecast back.

    A forecast outside the range of the history is set to its end before it is fed back, so
    the recursion can't run away.
    """
    w, b = ridge_fit(*_lag_features(history), alpha)
    low, high = history.min(), history.max()
    recent = list(history[-7:])
    for _ in range(horizon):
        forecast = w[0] * recent[-1] + w[1] * recent[-7] + w[2] * sum(recent[-7:]) / 7 + b
        recent.append(min(max(forecast, low), high))
    return np.array(recent[7:])


def _ridge_group(pdf: pd.DataFrame, horizon: int, alpha: float, min_days: int) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    if len(pdf) < min_days:
        return pd.DataFrame({"short_code": pd.Series(dtype=str), "ds": pd.Series(dtype=object),
                             "yhat": pd.Series(dtype=float)})
    yhat = ridge_recursive(pdf["y"].to_numpy(dtype=float), horizon, alpha)
    last = pd.Timestamp(pdf["ds"].iloc[-1])
    days = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D").date
    return pd.DataFrame({"short_code": pdf["short_code"].iloc[0], "ds": days, "yhat": yhat})


def ridge_forecast(staged: DataFrame, horizon: int = 30, alpha: float = 1.0, min_days: int = 60) -> DataFrame:
    """Thirty-day recursive ridge forecast per short code on lag-1, lag-7 and 7-day-mean features.

    Series are gap-filled with zeros between their first and last day; series
    shorter than ``min_days`` are skipped. Each series is fitted in its own
    pandas group (one row per day, so groups stay small).
    """
    return (short_code_series(staged).groupBy("short_code")
            .applyInPandas(lambda pdf: _ridge_group(pdf, horizon, alpha, min_days),
                           "short_code string, ds date, yhat double"))


def forecast_intervals(daily: DataFrame, horizon: int = 30, min_days: int = 60, coverage: float = 0.9) -> DataFrame:
    """Forecast of the next days of every series (short_code, ds, y, without gaps), each with the range that held earlier forecasts' errors.

    The forecast repeats the last seven days. It is tried out as if made after every earlier day,
    from the seventh on; ``backtests`` counts the errors of the same number of days ahead, and the
    bounds leave out equal shares of them at both ends. Series under ``min_days`` are skipped. A
    series is one array with a value a day, so all of its backtests stay in Spark expressions.
    """
    series = (daily.groupBy("short_code").agg(F.array_sort(F.collect_list(F.struct("ds", "y"))).alias("days"), F.max("ds").alias("last"))
              .where(F.size("days") >= min_days)
              .select("short_code", "last", F.col("days.y").alias("y"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("days_ahead")))
    ahead, n = F.col("days_ahead"), F.size("y")
    weeks = (F.ceil(ahead / 7) * 7).cast("int")
    earlier = n - ahead - 6  # Backtests: the last of them forecasts the last day.
    errors = F.zip_with(F.slice("y", ahead + 7, earlier), F.slice("y", ahead + 7 - weeks, earlier), lambda actual, forecast: actual - forecast)
    left_out = (1 - coverage) / 2

    def quantile(ranked: Column, q: float) -> Column:
        at = (F.size(ranked) - 1) * F.lit(q)
        low, high = (F.get(ranked, f(at).cast("int")) for f in (F.floor, F.ceil))
        return low + (high - low) * (at - F.floor(at))

    # Bound to a name by transform(), so that the errors are computed and sorted once.
    bounds = F.transform(F.array(F.sort_array(errors)), lambda e: F.struct(quantile(e, left_out).alias("low"), quantile(e, 1 - left_out).alias("high")))
    yhat = F.element_at("y", n + ahead - weeks)
    return (series.where(earlier > 0)
            .select("short_code", F.date_add("last", ahead).alias("ds"), "days_ahead", yhat.alias("yhat"), earlier.cast("long").alias("backtests"), F.inline(bounds))
            .select("short_code", "ds", "days_ahead", "yhat", "backtests", (F.col("yhat") + F.col("low")).alias("lower"), (F.col("yhat") + F.col("high")).alias("upper")))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
MOVING_AVERAGE_FORECAST_SQL = STAGED_PAYMENTS_SQL + """
, d AS (SELECT short_code, payment_date, CAST(sum(amount) AS DOUBLE) AS v FROM staged
        WHERE payment_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY short_code ORDER BY payment_date DESC) AS k FROM d),
s AS (SELECT short_code, count(*) AS n, avg(v) FILTER (WHERE k <= 7) AS ma_7, avg(v) FILTER (WHERE k <= 14) AS ma_14,
        avg(v) FILTER (WHERE k BETWEEN 8 AND 14) AS prev_7 FROM r GROUP BY short_code)
SELECT short_code, ma_7, ma_14,
  CASE WHEN n < 14 THEN NULL WHEN ma_7 > prev_7 THEN 'up' ELSE 'down' END AS trend,
  CAST(trunc(ma_7) AS BIGINT) AS forecast
FROM s WHERE n >= 7
"""

FORECAST_INTERVALS_SQL = STAGED_PAYMENTS_SQL + """
, d AS (SELECT short_code, payment_date AS ds, CAST(sum(amount) AS DOUBLE) AS v FROM staged WHERE payment_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT short_code, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM d GROUP BY short_code),
s AS (SELECT r.short_code, r.ds, coalesce(v, 0) AS y, row_number() OVER (PARTITION BY r.short_code ORDER BY r.ds) AS i,
        count(*) OVER (PARTITION BY r.short_code) AS n FROM r LEFT JOIN d ON r.short_code = d.short_code AND r.ds = d.ds),
h AS (SELECT CAST(k AS INT) AS h, CAST(ceil(k / 7.0) AS INT) * 7 AS lag FROM generate_series(1, 30) AS g(k)),
e AS (SELECT a.short_code, h, count(*) AS backtests, quantile_cont(a.y - b.y, 0.05) AS low, quantile_cont(a.y - b.y, 0.95) AS high
      FROM s a CROSS JOIN h JOIN s b ON a.short_code = b.short_code AND b.i = a.i - lag WHERE a.i >= 7 + h AND a.n >= 60 GROUP BY ALL)
SELECT s.short_code, CAST(s.ds + lag AS DATE) AS ds, h.h AS days_ahead, s.y AS yhat, backtests, s.y + low AS lower, s.y + high AS upper
FROM s JOIN h ON s.i = s.n + h.h - lag JOIN e ON e.short_code = s.short_code AND e.h = h.h
"""
