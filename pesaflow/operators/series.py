"""The daily credit series and the features, calendars and checks that liquidity forecasts use.

The series has one row per calendar day, so its size grows with the time span
covered, never with the number of advances. Steps that order the whole series
(lags, rolling windows, quantiles) therefore run on at most a few thousand rows
after a fully distributed daily aggregation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesaflow.functions.columns import scalars


def daily_totals(df: DataFrame, ts: str, amount: str, keys=()) -> DataFrame:
    """Per key and UTC date: ``y`` (sum of amount, double) and ``advances`` (row count)."""
    return df.groupBy(*keys, F.to_date(ts).alias("ds")).agg(
        F.sum(F.col(amount).cast("double")).alias("y"), F.count(F.lit(1)).alias("advances"))


def gap_fill(daily: DataFrame, keys=(), value_cols=("y",), count_cols=("advances",)) -> DataFrame:
    """Add a zero row for every missing date between each key's first and last date."""
    keys = list(keys)
    bounds = daily.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("ds"))
    out = spine.join(daily, [*keys, "ds"], "left")
    for c in value_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    for c in count_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def daily_credit_series(advances: DataFrame) -> DataFrame:
    positive = advances.where(F.col("credit_amount") > 0)
    return gap_fill(daily_totals(positive, "transaction_time", "credit_amount")).select("ds", "y", "advances")


def _ordered():
    # the whole daily series: one row per day, bounded by the calendar span
    return Window.orderBy("ds")


def feature_table(series: DataFrame) -> DataFrame:
    """Lags, rolling statistics, calendar and trend terms per day; rows with a null dropped."""
    w = _ordered()
    df = series.select("ds", "y").withColumn("_i", F.row_number().over(w) - 1)
    for k in (1, 7, 30):
        df = df.withColumn(f"lag_{k}", F.lag("y", k).over(w))
    for n in (7, 14, 30):
        rw = w.rowsBetween(-(n - 1), 0)
        full = F.col("_i") >= n - 1
        df = (df.withColumn(f"roll_mean_{n}", F.when(full, F.avg("y").over(rw)))
              .withColumn(f"roll_std_{n}", F.when(full, F.stddev_samp("y").over(rw)))
              .withColumn(f"roll_min_{n}", F.when(full, F.min("y").over(rw)))
              .withColumn(f"roll_max_{n}", F.when(full, F.max("y").over(rw))))
    fit = scalars(df.agg(F.avg("_i").alias("mi"), F.avg("y").alias("my"),
                         F.covar_pop("_i", "y").alias("cov"), F.var_pop("_i").alias("var")))
    slope = F.when(fit["var"] > 0, fit["cov"] / fit["var"]).otherwise(F.lit(0.0))
    df = df.withColumn("trend", fit["my"] + slope * (F.col("_i") - fit["mi"]))
    wd = F.weekday("ds")
    two_pi = 2 * math.pi
    prev = F.lag("y", 1).over(w)
    df = (df.withColumn("weekday", wd).withColumn("day", F.dayofmonth("ds"))
          .withColumn("month", F.month("ds")).withColumn("quarter", F.quarter("ds"))
          .withColumn("day_of_year", F.dayofyear("ds")).withColumn("iso_week", F.weekofyear("ds"))
          .withColumn("weekday_sin", F.sin(two_pi * wd / 7)).withColumn("weekday_cos", F.cos(two_pi * wd / 7))
          .withColumn("month_sin", F.sin(two_pi * F.col("month") / 12))
          .withColumn("month_cos", F.cos(two_pi * F.col("month") / 12))
          .withColumn("is_business_day", wd < 5)
          .withColumn("diff_1", F.col("y") - prev)
          .withColumn("diff_7", F.col("y") - F.lag("y", 7).over(w))
          .withColumn("pct_change", F.when(prev != 0, (F.col("y") - prev) / prev)))
    cols = ["ds", "y", "lag_1", "lag_7", "lag_30",
            *[f"roll_{s}_{n}" for n in (7, 14, 30) for s in ("mean", "std", "min", "max")],
            "weekday", "day", "month", "quarter", "day_of_year", "iso_week",
            "weekday_sin", "weekday_cos", "month_sin", "month_cos", "is_business_day", "trend",
            "diff_1", "diff_7", "pct_change"]
    return df.select(*cols).dropna()


def salary_calendar(series: DataFrame) -> DataFrame:
    d = F.dayofmonth("ds")
    days_in_month = F.dayofmonth(F.last_day("ds"))
    return series.select(
        "ds",
        d.isin(25, 28).alias("is_salary_day"),
        (d >= 25).alias("post_salary"),
        d.between(22, 27).alias("pre_salary"),
        (1 - ((days_in_month - d + 1) / days_in_month) / 30.0).alias("month_end_impact"),
        F.month("ds").isin(5, 6).alias("school_fees"))


# Fixed-date events and their weights: New Year, Labour Day, Jamhuri Day, Christmas, Boxing Day.
EVENT_WEIGHTS = {(1, 1): 0.8, (5, 1): 0.7, (12, 12): 0.7, (12, 25): 0.9, (12, 26): 0.8}
ELECTION_MONTHS = ((2022, 8), (2027, 8))


def event_impact(series: DataFrame) -> DataFrame:
    m, d, y = F.month("ds"), F.dayofmonth("ds"), F.year("ds")
    weight = F.lit(0.0)
    for (mm, dd), wgt in reversed(list(EVENT_WEIGHTS.items())):
        weight = F.when((m == mm) & (d == dd), F.lit(wgt)).otherwise(weight)
    holiday = F.lit(False)
    for mm, dd in EVENT_WEIGHTS:
        holiday = holiday | ((m == mm) & (d == dd))
    election = F.lit(False)
    for yy, mm in ELECTION_MONTHS:
        election = election | ((y == yy) & (m == mm))
    season = (m == 8) | m.isin(11, 12) | ((m == 1) & (d <= 5))
    out = series.select("ds", holiday.alias("is_holiday"), election.alias("is_election"),
                        season.alias("in_season"), weight.alias("event_weight"))
    return out.withColumn("impact", F.least(
        F.lit(1.0), 0.3 * F.col("is_holiday").cast("double") + 0.4 * F.col("is_election").cast("double")
        + 0.2 * F.col("event_weight")))


def treat_outliers(series: DataFrame, k: float = 1.5) -> DataFrame:
    """Clip y to [Q1 - k IQR, Q3 + k IQR] (interpolated quartiles) and flag what lay outside."""
    q = series.agg(F.percentile("y", F.lit(0.25)).alias("q1"), F.percentile("y", F.lit(0.75)).alias("q3"))
    fences = scalars(q.select((F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lo"),
                              (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("hi")))
    y, lo, hi = F.col("y"), fences["lo"], fences["hi"]
    return series.select(
        "ds", "y", F.least(F.greatest(y, lo), hi).alias("y_treated"), ((y < lo) | (y > hi)).alias("is_outlier"))


def seasonal_naive(series: DataFrame, lag_days: int = 7) -> DataFrame:
    """Actuals joined to the forecast yhat(ds) = y(ds - lag_days)."""
    fc = series.select(F.date_add("ds", lag_days).alias("ds"), F.col("y").alias("yhat"))
    return series.select("ds", "y").join(fc, "ds")


def forecast_metrics(series: DataFrame) -> DataFrame:
    pairs = seasonal_naive(series).withColumn("e", F.col("y") - F.col("yhat"))
    w = _ordered()
    dy = F.col("y") - F.lag("y").over(w)
    dh = F.col("yhat") - F.lag("yhat").over(w)
    pairs = pairs.withColumn("_same", F.when(dy.isNotNull(), ((dy > 0) == (dh > 0)).cast("double")))
    e, y, yh = F.col("e"), F.col("y"), F.col("yhat")
    den = F.abs(y) + F.abs(yh)
    return pairs.agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.when(y != 0, F.abs(e / y))) * 100).alias("mape"),
        F.median(F.abs(e)).alias("median_ae"),
        F.avg(F.when(den == 0, F.lit(0.0)).otherwise(200 * F.abs(e) / den)).alias("smape"),
        (F.avg("_same") * 100).alias("directional_accuracy"),
        F.sqrt(F.sum(e * e) / (F.sum(y * y) + F.sum(yh * yh))).alias("theil_u"))


def residual_stats(series: DataFrame) -> DataFrame:
    e = F.col("e")
    r = seasonal_naive(series).withColumn("e", F.col("y") - F.col("yhat"))
    s = r.agg(F.avg(e).alias("mean"), F.stddev_pop(e).alias("std"), F.min(e).alias("min"),
              F.max(e).alias("max"), F.median(e).alias("median"), F.avg(e * e * e).alias("_m3"))
    return s.select("mean", "std", "min", "max", "median",
                    F.when(F.col("std") == 0, F.lit(0.0))
                    .otherwise(F.col("_m3") / F.pow("std", 3)).alias("skew"))


# ---------------------------------------------------------------- seasonal forecast

SEASONAL_SCHEMA = ("ds date, yhat double, yhat_lower double, yhat_upper double, "
                   "trend double, weekly double, yearly double")


def _seasonal_design(day_index: np.ndarray, weekday: np.ndarray, day_of_year: np.ndarray,
                     yearly_order: int) -> tuple[np.ndarray, dict[str, slice]]:
    cols = [np.ones_like(day_index, dtype=float), day_index.astype(float)]
    for k in range(1, 7):
        cols.append((weekday == k).astype(float))
    for k in range(1, yearly_order + 1):
        ang = 2 * np.pi * k * day_of_year / 365.25
        cols += [np.sin(ang), np.cos(ang)]
    parts = {"trend": slice(0, 2), "weekly": slice(2, 8), "yearly": slice(8, 8 + 2 * yearly_order)}
    return np.column_stack(cols), parts


def _fit_seasonal(pdf: pd.DataFrame, horizon: int, yearly_order: int, ridge: float) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    ds = pd.to_datetime(pdf["ds"]).reset_index(drop=True)
    y = pdf["y"].to_numpy(dtype=float)
    start = ds.iloc[0]
    future = pd.date_range(ds.iloc[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")
    all_ds = pd.DatetimeIndex(list(ds) + list(future))
    idx = np.asarray((all_ds - start).days, dtype=float)
    x, parts = _seasonal_design(idx, all_ds.weekday.to_numpy(), all_ds.dayofyear.to_numpy(), yearly_order)
    n = len(y)
    xt = x[:n]
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 0.0
    beta = np.linalg.solve(xt.T @ xt + penalty, xt.T @ y)
    fitted = x @ beta
    resid = y - fitted[:n]
    sigma = float(np.sqrt(np.mean(resid ** 2))) if n else 0.0
    out = pd.DataFrame({"ds": all_ds.date, "yhat": fitted})
    for name, sl in parts.items():
        out[name] = x[:, sl] @ beta[sl]
    out["yhat_lower"] = out["yhat"] - 1.96 * sigma
    out["yhat_upper"] = out["yhat"] + 1.96 * sigma
    return out[["ds", "yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly"]]


def seasonal_forecast(series: DataFrame, horizon: int = 30, yearly_order: int = 3,
                      ridge: float = 1e-6) -> DataFrame:
    """Additive model y = trend + weekly + yearly fitted by least squares, with a 95% band.

    Trend is linear in the day index, weekly seasonality one term per weekday,
    yearly seasonality a Fourier series of ``yearly_order`` harmonics. Rows
    cover the history (fitted values) and ``horizon`` future days. The series
    is one row per day, so the fit runs in one pandas group of bounded size.
    """
    return (series.select(F.lit(1).alias("_g"), "ds", "y").groupBy("_g")
            .applyInPandas(lambda pdf: _fit_seasonal(pdf, horizon, yearly_order, ridge), SEASONAL_SCHEMA))


# ---------------------------------------------------------------- look-back windows and business days

def sequence_windows(series: DataFrame, lookback: int = 30) -> DataFrame:
    """Supervised windows for sequence models: y min-max scaled to [0, 1] over the whole
    series (0 when the series is flat), each day paired with the ``lookback`` scaled
    values before it, oldest first. Days without a full look-back are left out."""
    b = scalars(series.agg(F.min("y").alias("lo"), F.max("y").alias("hi")))
    span = b["hi"] - b["lo"]
    scaled = series.select("ds", "y", b["lo"].alias("_lo"), b["hi"].alias("_hi")).withColumn(
        "y_scaled", F.when(span > 0, (F.col("y") - F.col("_lo")) / span).otherwise(F.lit(0.0)))
    w = _ordered().rowsBetween(-lookback, -1)
    return (scaled.withColumn("history", F.collect_list("y_scaled").over(w))
            .where(F.size("history") == lookback)
            .select("ds", "y", "y_scaled", "history", F.col("_lo").alias("y_min"), F.col("_hi").alias("y_max")))


# Fixed-date public holidays: New Year, Labour Day, Jamhuri Day, Christmas, Boxing Day.
FIXED_HOLIDAYS = tuple(EVENT_WEIGHTS)


def business_days(ranges: DataFrame, start: str, end: str, holidays=FIXED_HOLIDAYS) -> DataFrame:
    """Add ``business_days``: weekdays that are not fixed-date holidays in each inclusive
    [start, end] range (0 when end < start).

    A calendar of one row per day between the earliest start and latest end
    carries a running count of business days; each range then needs two
    equi-joins to it, whatever its length.
    """
    bounds = ranges.agg(F.min(start).alias("_lo"), F.max(end).alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("d"))
    m, dd = F.month("d"), F.dayofmonth("d")
    holiday = F.lit(False)
    for hm, hd in holidays:
        holiday = holiday | ((m == hm) & (dd == hd))
    is_bd = ((F.weekday("d") < 5) & ~holiday).cast("int")
    cal = days.withColumn("_bd", is_bd).withColumn(
        "_cum", F.sum("_bd").over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)))
    lo = cal.select(F.col("d").alias("_ls"), F.col("_cum").alias("_cs"), F.col("_bd").alias("_bs"))
    hi = cal.select(F.col("d").alias("_le"), F.col("_cum").alias("_ce"))
    out = (ranges.join(lo, F.col(start) == F.col("_ls"), "left")
           .join(hi, F.col(end) == F.col("_le"), "left"))
    n = F.col("_ce") - F.col("_cs") + F.col("_bs")
    return out.withColumn("business_days", F.when(F.col(end) < F.col(start), F.lit(0)).otherwise(n)) \
        .drop("_ls", "_cs", "_bs", "_le", "_ce")


def monthly_business_days(series: DataFrame) -> DataFrame:
    """Per calendar month of the daily series: first and last day covered, business days,
    credit issued and issued per business day."""
    months = series.groupBy(F.trunc("ds", "month").alias("month")).agg(
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day"),
        F.sum("y").alias("issued"), F.sum("advances").alias("advances"))
    out = business_days(months, "first_day", "last_day")
    return out.select("month", "first_day", "last_day", F.col("business_days").cast("int").alias("business_days"),
                      "issued", "advances",
                      F.when(F.col("business_days") > 0, F.col("issued") / F.col("business_days"))
                      .alias("issued_per_business_day"))


# ---------------------------------------------------------------- standardisation and blended forecasts

def standardization(df: DataFrame, cols) -> DataFrame:
    """One row per column: its mean and sample standard deviation, the parameters
    ``standardize`` applies (kept so scoring can reuse them)."""
    stats = df.agg(*[F.struct(F.lit(c).alias("column"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"))
                     .alias(c) for c in cols])
    return stats.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("p")).select("p.*")


def fit_standardization(df: DataFrame, cols) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each column, fitted with one aggregate.
    The result is one pair of numbers per column, like a fitted scaler's state."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, params: dict[str, tuple[float, float]], eps: float = 1e-8) -> DataFrame:
    """Replace each fitted column by (x - mean) / (sample std + eps), in one projection;
    other columns (the target among them) are left as they are. A column without a
    deviation (one row) is scaled by eps alone."""
    def scaled(c: str) -> F.Column:
        mean, std = params[c]
        if mean is None:
            return F.lit(None).cast("double").alias(c)
        return ((F.col(c).cast("double") - F.lit(mean)) / F.lit((std or 0.0) + eps)).alias(c)
    return df.select(*[scaled(c) if c in params else F.col(c) for c in df.columns])


def standardized_features(features: DataFrame, target: str = "y") -> DataFrame:
    """The forecasting feature table with every numeric feature standardized; the date
    and the target stay in their own units."""
    numeric = [f.name for f in features.schema.fields
               if f.name not in ("ds", target) and f.dataType.typeName() in ("double", "integer", "long")]
    return standardize(features, fit_standardization(features, numeric))


BLEND_SCHEMA = ("ds date, yhat double, yhat_lower double, yhat_upper double, seasonal double, naive double, "
                "weight double, holdout_mae double")


def _weekly_naive(history: pd.DataFrame, days: pd.DatetimeIndex) -> np.ndarray:
    """Each day's forecast is the value on the same weekday in the last week of history."""
    last = history.tail(7)
    by_weekday = dict(zip(pd.to_datetime(last["ds"]).dt.weekday, last["y"].to_numpy(dtype=float)))
    return np.array([by_weekday.get(d.weekday(), np.nan) for d in days], dtype=float)


def _blend(pdf: pd.DataFrame, horizon: int, holdout: int, yearly_order: int, ridge: float,
           weights: np.ndarray) -> pd.DataFrame:
    pdf = pdf.sort_values("ds").reset_index(drop=True)
    cols = ["ds", "yhat", "yhat_lower", "yhat_upper", "seasonal", "naive", "weight", "holdout_mae"]
    if len(pdf) < holdout + 14:
        return pd.DataFrame(columns=cols)
    train, test = pdf.iloc[:-holdout], pdf.iloc[-holdout:]
    test_days = pd.DatetimeIndex(pd.to_datetime(test["ds"]))
    a = _fit_seasonal(train, holdout, yearly_order, ridge).tail(holdout)["yhat"].to_numpy(dtype=float)
    b = _weekly_naive(train, test_days)
    actual = test["y"].to_numpy(dtype=float)
    maes = [float(np.mean(np.abs(w * a + (1 - w) * b - actual))) for w in weights]
    best = int(np.argmin(maes))  # first of equal errors
    w = float(weights[best])
    full = _fit_seasonal(pdf, horizon, yearly_order, ridge).tail(horizon).reset_index(drop=True)
    days = pd.DatetimeIndex(pd.to_datetime(full["ds"]))
    naive = _weekly_naive(pdf, days)
    seasonal = full["yhat"].to_numpy(dtype=float)
    return pd.DataFrame({"ds": full["ds"], "yhat": w * seasonal + (1 - w) * naive,
                         "yhat_lower": full["yhat_lower"], "yhat_upper": full["yhat_upper"],
                         "seasonal": seasonal, "naive": naive, "weight": w, "holdout_mae": maes[best]})


def blended_forecast(series: DataFrame, horizon: int = 30, holdout: int = 30, yearly_order: int = 3,
                     ridge: float = 1e-6, grid: int = 20) -> DataFrame:
    """Next ``horizon`` days as a weighted mean of the seasonal model and a weekly naive
    forecast. The weight is the one of ``grid`` evenly spaced values in [0.1, 0.9]
    with the lowest mean absolute error over the last ``holdout`` days (models fitted
    without them; the first wins a tie); the interval is the seasonal model's.

    Like ``seasonal_forecast`` this fits one bounded daily series in one group.
    """
    weights = np.linspace(0.1, 0.9, grid)
    return (series.select(F.lit(1).alias("_g"), "ds", "y").groupBy("_g")
            .applyInPandas(lambda pdf: _blend(pdf, horizon, holdout, yearly_order, ridge, weights), BLEND_SCHEMA))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
DAILY_CREDIT_SERIES_SQL = """
WITH d AS (SELECT CAST(transaction_time AS DATE) AS ds, sum(CAST(credit_amount AS DOUBLE)) AS y,
             count(*) AS advances FROM credit_advances WHERE credit_amount > 0 GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM d)
SELECT days.ds, coalesce(y, 0) AS y, coalesce(advances, 0) AS advances FROM days LEFT JOIN d USING (ds)
"""

_SERIES_SQL = """
WITH d AS (SELECT CAST(transaction_time AS DATE) AS ds, sum(CAST(credit_amount AS DOUBLE)) AS y,
             count(*) AS advances FROM credit_advances WHERE credit_amount > 0 GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM d),
series AS (SELECT days.ds, coalesce(y, 0) AS y FROM days LEFT JOIN d USING (ds))
"""

SALARY_CALENDAR_SQL = _SERIES_SQL + """
SELECT ds, day(ds) IN (25, 28) AS is_salary_day, day(ds) >= 25 AS post_salary, day(ds) BETWEEN 22 AND 27 AS pre_salary,
  1 - ((day(last_day(ds)) - day(ds) + 1) / day(last_day(ds))) / 30.0 AS month_end_impact,
  month(ds) IN (5, 6) AS school_fees
FROM series
"""

EVENT_IMPACT_SQL = _SERIES_SQL + """
, e AS (SELECT ds,
          (month(ds) = 1 AND day(ds) = 1) OR (month(ds) = 5 AND day(ds) = 1) OR (month(ds) = 12 AND day(ds) IN (12, 25, 26))
            AS is_holiday,
          (year(ds) = 2022 AND month(ds) = 8) OR (year(ds) = 2027 AND month(ds) = 8) AS is_election,
          month(ds) IN (8, 11, 12) OR (month(ds) = 1 AND day(ds) <= 5) AS in_season,
          CASE WHEN month(ds) = 1 AND day(ds) = 1 THEN 0.8 WHEN month(ds) = 5 AND day(ds) = 1 THEN 0.7
               WHEN month(ds) = 12 AND day(ds) = 12 THEN 0.7 WHEN month(ds) = 12 AND day(ds) = 25 THEN 0.9
               WHEN month(ds) = 12 AND day(ds) = 26 THEN 0.8 ELSE 0.0 END AS event_weight
        FROM series)
SELECT ds, is_holiday, is_election, in_season, event_weight,
  least(1.0, 0.3 * CAST(is_holiday AS INTEGER) + 0.4 * CAST(is_election AS INTEGER) + 0.2 * event_weight) AS impact
FROM e
"""

TREAT_OUTLIERS_SQL = _SERIES_SQL + """
, q AS (SELECT quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM series),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT ds, y, least(greatest(y, lo), hi) AS y_treated, y < lo OR y > hi AS is_outlier FROM series, f
"""

_NAIVE_SQL = _SERIES_SQL + """
, pairs AS (SELECT a.ds, a.y, b.y AS yhat, a.y - b.y AS e FROM series a JOIN series b ON b.ds = a.ds - INTERVAL 7 DAY)
"""

FORECAST_METRICS_SQL = _NAIVE_SQL + """
, dir AS (SELECT *, y - lag(y) OVER (ORDER BY ds) AS dy, yhat - lag(yhat) OVER (ORDER BY ds) AS dh FROM pairs)
SELECT avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(abs(e / y)) FILTER (WHERE y <> 0) * 100 AS mape,
  median(abs(e)) AS median_ae,
  avg(CASE WHEN abs(y) + abs(yhat) = 0 THEN 0 ELSE 200 * abs(e) / (abs(y) + abs(yhat)) END) AS smape,
  avg(CASE WHEN dy IS NOT NULL THEN CAST((dy > 0) = (dh > 0) AS DOUBLE) END) * 100 AS directional_accuracy,
  sqrt(sum(e * e) / (sum(y * y) + sum(yhat * yhat))) AS theil_u
FROM dir
"""

RESIDUAL_STATS_SQL = _NAIVE_SQL + """
SELECT avg(e) AS mean, stddev_pop(e) AS std, min(e) AS min, max(e) AS max, median(e) AS median,
  CASE WHEN stddev_pop(e) = 0 THEN 0 ELSE avg(e * e * e) / pow(stddev_pop(e), 3) END AS skew
FROM pairs
"""

FEATURE_TABLE_SQL = _SERIES_SQL + """
, s AS (SELECT ds, y, row_number() OVER (ORDER BY ds) - 1 AS i FROM series),
fit AS (SELECT avg(i) AS mi, avg(y) AS my, regr_slope(y, i) AS slope FROM s),
f AS (
  SELECT ds, y,
    lag(y, 1) OVER w AS lag_1, lag(y, 7) OVER w AS lag_7, lag(y, 30) OVER w AS lag_30,
    CASE WHEN i >= 6 THEN avg(y) OVER w7 END AS roll_mean_7, CASE WHEN i >= 6 THEN stddev_samp(y) OVER w7 END AS roll_std_7,
    CASE WHEN i >= 6 THEN min(y) OVER w7 END AS roll_min_7, CASE WHEN i >= 6 THEN max(y) OVER w7 END AS roll_max_7,
    CASE WHEN i >= 13 THEN avg(y) OVER w14 END AS roll_mean_14,
    CASE WHEN i >= 13 THEN stddev_samp(y) OVER w14 END AS roll_std_14,
    CASE WHEN i >= 13 THEN min(y) OVER w14 END AS roll_min_14, CASE WHEN i >= 13 THEN max(y) OVER w14 END AS roll_max_14,
    CASE WHEN i >= 29 THEN avg(y) OVER w30 END AS roll_mean_30,
    CASE WHEN i >= 29 THEN stddev_samp(y) OVER w30 END AS roll_std_30,
    CASE WHEN i >= 29 THEN min(y) OVER w30 END AS roll_min_30, CASE WHEN i >= 29 THEN max(y) OVER w30 END AS roll_max_30,
    CAST(isodow(ds) - 1 AS INTEGER) AS weekday, CAST(day(ds) AS INTEGER) AS day, CAST(month(ds) AS INTEGER) AS month,
    CAST(quarter(ds) AS INTEGER) AS quarter, CAST(dayofyear(ds) AS INTEGER) AS day_of_year,
    CAST(weekofyear(ds) AS INTEGER) AS iso_week,
    sin(2 * pi() * (isodow(ds) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(ds) - 1) / 7) AS weekday_cos,
    sin(2 * pi() * month(ds) / 12) AS month_sin, cos(2 * pi() * month(ds) / 12) AS month_cos,
    isodow(ds) <= 5 AS is_business_day,
    my + coalesce(slope, 0) * (i - mi) AS trend,
    y - lag(y, 1) OVER w AS diff_1, y - lag(y, 7) OVER w AS diff_7,
    CASE WHEN lag(y, 1) OVER w <> 0 THEN (y - lag(y, 1) OVER w) / lag(y, 1) OVER w END AS pct_change
  FROM s, fit
  WINDOW w AS (ORDER BY ds), w7 AS (ORDER BY ds ROWS 6 PRECEDING), w14 AS (ORDER BY ds ROWS 13 PRECEDING),
         w30 AS (ORDER BY ds ROWS 29 PRECEDING))
SELECT * FROM f
WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_30 IS NOT NULL AND roll_std_30 IS NOT NULL
  AND roll_std_7 IS NOT NULL AND roll_std_14 IS NOT NULL AND diff_7 IS NOT NULL AND pct_change IS NOT NULL
"""
