"""Activity-and-price panel, its tests and the autoregressive price forecast.

The panel has one row per calendar day: summed replies of the three largest
topical communities and the share price, with price gaps filled linearly.
The last ``HOLDOUT_DAYS`` days are held out before any screening or fitting.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forum_analytics.functions.time import utc_day
from forum_analytics.operators import timeseries as ts
from forum_analytics.operators.corpus import in_top_groups, top_groups
from forum_analytics.operators.reports import label_ratio
from forum_analytics.operators.series import calendar, day_position, difference, interpolate_linear, restore_levels
from forum_analytics.plans import inputs
from forum_analytics.session import run_folder
from forum_analytics.sources import read_table, write_stage

# The archive's span and the share that the activity is tested against.
PANEL_START = "2021-01-01"
PANEL_END = "2022-08-31"
PRICE_TICKER = "GLMX-A"
HOLDOUT_DAYS = 10
PANEL_SERIES = ("act1", "act2", "act3", "close", "volume")
TARGET = "close"
GRANGER_MAX_LAG = 7
DRIVER_ALPHA = 0.05
COINTEGRATION_DIFF_LAGS = 5
VAR_ORDER = 8
KEYS = ["panel"]


def _span_days() -> int:
    return (datetime.date.fromisoformat(PANEL_END) - datetime.date.fromisoformat(PANEL_START)).days + 1


def _train_positions() -> int:
    return _span_days() - HOLDOUT_DAYS


def daily_activity_series(topical_subs: DataFrame, top: DataFrame, key: str = "rank") -> DataFrame:
    """Summed replies per UTC day and community rank (only days with submissions)."""
    rows = in_top_groups(topical_subs.select("subreddit", "created_utc", "num_comments"), top, "subreddit")
    return rows.groupBy(utc_day("created_utc").alias("day"), key).agg(
        F.coalesce(F.sum("num_comments"), F.lit(0)).alias("replies"))


def price_series(prices: DataFrame, ticker: str = PRICE_TICKER) -> DataFrame:
    """Close and volume of one ticker by trading day."""
    prices = prices.filter(F.col("ticker") == ticker)
    return prices.select(F.col("trade_date").alias("day"), F.col("close").cast("double"),
                         F.col("volume").cast("double"))


def activity_price_panel(spark: SparkSession, base_dir: str, prices: DataFrame | None = None) -> DataFrame:
    """``(day, act1, act2, act3, close, volume)`` for every calendar day of the span.

    ``prices`` defaults to the whole daily price table; a pipeline that runs
    the price check first passes its valid rows (``corpus_jobs.valid_prices``).
    """
    prices = read_table(spark, base_dir, "daily_prices") if prices is None else prices
    subs = inputs.topical_submission_stage(spark, base_dir, ["subreddit", "created_utc", "num_comments"])
    top = top_groups(subs, "subreddit", 3).drop("rows")
    daily = daily_activity_series(subs, top)
    wide = daily.groupBy("day").agg(*[F.sum(F.when(F.col("rank") == r, F.col("replies"))).alias(f"act{r}")
                                      for r in (1, 2, 3)])
    panel = calendar(spark, PANEL_START, PANEL_END).join(wide, "day", "left").join(
        price_series(prices), "day", "left")
    panel = panel.select("day", *[F.coalesce(f"act{r}", F.lit(0)).cast("bigint").alias(f"act{r}") for r in (1, 2, 3)],
                         "close", "volume").withColumn("panel", F.lit(PRICE_TICKER))
    filled = interpolate_linear(panel, KEYS, "day", ["close", "volume"], edges="both")
    return filled.select("day", "act1", "act2", "act3", "close", "volume")


def build_activity_price_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily panel of community activity and the share price, written as a Parquet table."""
    path = out_dir or run_folder(spark, "activity_price_panel")
    write_stage(activity_price_panel(spark, base_dir), path)
    return spark.read.parquet(path)


def _positioned(panel: DataFrame) -> DataFrame:
    cols = [F.col(s).cast("double").alias(s) for s in PANEL_SERIES]
    return panel.select(F.lit(PRICE_TICKER).alias("panel"), day_position("day", PANEL_START).alias("pos"), "day", *cols)


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel as written by the panel build, positioned for the time-series operators."""
    return _positioned(build_activity_price_panel(spark, base_dir))


def _training(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("pos") < _train_positions())


def _granger(train: DataFrame) -> DataFrame:
    return ts.granger_matrix(train, KEYS, "pos", list(PANEL_SERIES), GRANGER_MAX_LAG)


def granger_causality_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest Granger p-value over lags 1..7 for each ordered pair of panel series, on training days."""
    return _granger(_training(_panel(spark, base_dir))).select("effect", "cause", "p_value")


def _drivers(granger: DataFrame) -> DataFrame:
    target = granger.filter((F.col("effect") == TARGET) & (F.col("cause") != TARGET) & (F.col("p_value") <= DRIVER_ALPHA))
    spark = granger.sparkSession
    return spark.createDataFrame([(TARGET, None)], "series string, p_value double").unionByName(
        target.select(F.col("cause").alias("series"), "p_value"))


def select_price_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closing price and the series that Granger-cause it at the 5% level."""
    return _drivers(_granger(_training(_panel(spark, base_dir))))


def _model_series(train: DataFrame) -> list[str]:
    """Driver series in panel order; at most the panel's own columns, so collecting them is bounded."""
    chosen = {r["series"] for r in _drivers(_granger(train)).collect()}
    return [s for s in PANEL_SERIES if s in chosen]


def stationarity_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADF test of every panel series in levels and first differences, on training days."""
    train = _training(_panel(spark, base_dir))
    n_level = _train_positions()
    long_level = train.select("panel", "pos", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in PANEL_SERIES])))
    diffs = difference(train, KEYS, "pos", list(PANEL_SERIES))
    long_diff = diffs.select("panel", "pos", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in PANEL_SERIES])))
    keys = ["panel", "series", "form"]
    level = ts.adf_tests(long_level.withColumn("form", F.lit("level")), keys, "pos", "value", n_level)
    diff = ts.adf_tests(long_diff.withColumn("form", F.lit("difference")), keys, "pos", "value", n_level - 1)
    out = level.unionByName(diff)
    return out.select("series", "form", "statistic", "p_value", "used_lag",
                      (F.col("p_value") < 0.05).alias("stationary"))


def cointegration_trace_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Johansen trace test of the selected series (levels, no deterministic term, 5 lagged differences)."""
    train = _training(_panel(spark, base_dir))
    series = _model_series(train)
    out = ts.johansen_trace(train, KEYS, "pos", series, COINTEGRATION_DIFF_LAGS)
    return out.select("rank", "trace", "crit_95", "reject")


def _train_diffs(train: DataFrame, series: list[str]) -> DataFrame:
    return difference(train, KEYS, "pos", series)


def var_lag_criteria(spark: SparkSession, base_dir: str) -> DataFrame:
    """AIC and BIC of VARs on the differenced selected series at lags 1..9, each on its own sample."""
    train = _training(_panel(spark, base_dir))
    series = _model_series(train)
    return ts.var_lag_criteria(_train_diffs(train, series), KEYS, "pos", series, range(1, 10)).select(
        "lag", "n", "aic", "bic")


def var_order_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Information criteria of VAR orders 0..12 on a common sample of the differenced selected series."""
    train = _training(_panel(spark, base_dir))
    series = _model_series(train)
    return ts.var_order_selection(_train_diffs(train, series), KEYS, "pos", series, 12).select(
        "lag", "aic", "bic", "hqic", "fpe", "chosen")


def fit_var_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the order-8 VAR on the differenced selected series."""
    train = _training(_panel(spark, base_dir))
    series = _model_series(train)
    return ts.fit_var(_train_diffs(train, series), KEYS, "pos", series, VAR_ORDER).select(
        "equation", "term", "lag", "coef", "stderr", "t", "p_value")


def _forecast_levels(train: DataFrame, series: list[str], independent: bool = False) -> DataFrame:
    """``(panel, pos, series, level)`` of the held-out days; ``independent`` as for ``fit_var``."""
    diffs = _train_diffs(train, series)
    coefs = ts.fit_var(diffs, KEYS, "pos", series, VAR_ORDER, independent)
    last = _train_positions() - 1
    tail = diffs.filter(F.col("pos") > last - VAR_ORDER)
    fc = ts.forecast_var(coefs, tail, KEYS, "pos", series, VAR_ORDER, HOLDOUT_DAYS)
    level0 = train.filter(F.col("pos") == last).select("panel", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("level0")) for s in series])))
    return restore_levels(fc, level0, KEYS, "pos", value_col="forecast")


def _forecast(panel: DataFrame) -> DataFrame:
    train = _training(panel)
    series = _model_series(train)
    levels = _forecast_levels(train, series)
    actual = panel.select("panel", "pos", "day", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("actual")) for s in series])))
    return levels.join(actual, ["panel", "pos", "series"]).select(
        "day", "series", F.col("level").alias("forecast"), "actual")


def forecast_price_from_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-day forecast of the selected series from an order-8 VAR on training differences."""
    return _forecast(_panel(spark, base_dir))


def daily_mood(labelled: DataFrame) -> DataFrame:
    """``(day, mood)``: the share of positive among positive and negative comments; days with neither are absent."""
    return label_ratio(labelled, [utc_day("created_utc").alias("day")], both=False).select("day", F.col("ratio").alias("mood"))


def forecast_price_from_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share price forecast with and without the mood of the comments as a further series.

    The last days are held out first: days without a mood are filled from the
    training days alone.  The forecast with mood is null when no training day
    has one or when the model's regressors depend on each other.
    """
    panel = _panel(spark, base_dir)
    train = inputs.staged(_training(panel))
    series = _model_series(train)
    moods = train.join(daily_mood(inputs.labelled_comments(spark, base_dir)), "day", "left")
    filled = inputs.staged(interpolate_linear(moods, KEYS, "pos", ["mood"], edges="both"))

    def close(levels: DataFrame, name: str) -> DataFrame:
        return levels.filter(F.col("series") == TARGET).select("pos", F.col("level").alias(name))

    held_out = panel.filter(F.col("pos") >= _train_positions()).select("pos", "day", F.col(TARGET).alias("actual"))
    out = held_out.join(close(_forecast_levels(train, series), "forecast_activity"), "pos", "left").join(
        close(_forecast_levels(filled, [*series, "mood"], independent=True), "forecast_sentiment"), "pos", "left")
    return out.select("day", "actual", "forecast_activity", "forecast_sentiment")


def error_metrics(rows: DataFrame, key: str = "series") -> DataFrame:
    """MAPE, ME, MAE, MPE, RMSE and Pearson correlation of forecast against actual, per ``key``.

    MAPE and MPE are null when an actual value is 0; the correlation is null
    when either side is constant.  No division raises.
    """
    e = F.col("forecast") - F.col("actual")
    w = Window.partitionBy(key)
    centred = rows.withColumn("_df", F.col("forecast") - F.avg("forecast").over(w)).withColumn(
        "_da", F.col("actual") - F.avg("actual").over(w))
    agg = centred.groupBy(key).agg(
        F.avg(e).alias("me"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.count_if(F.col("actual") == 0).alias("_zeros"),
        F.avg(F.try_divide(F.abs(e), F.abs(F.col("actual")))).alias("_mape"),
        F.avg(F.try_divide(e, F.col("actual"))).alias("_mpe"),
        F.sum(F.col("_df") * F.col("_da")).alias("_sfa"), F.sum(F.col("_df") * F.col("_df")).alias("_sff"),
        F.sum(F.col("_da") * F.col("_da")).alias("_saa"),
    )
    denom = F.sqrt(F.col("_sff") * F.col("_saa"))
    return agg.select(
        key,
        F.when(F.col("_zeros") == 0, F.col("_mape")).alias("mape"), "me", "mae",
        F.when(F.col("_zeros") == 0, F.col("_mpe")).alias("mpe"), "rmse",
        F.when((F.col("_sff") > 0) & (F.col("_saa") > 0), F.try_divide(F.col("_sfa"), denom)).alias("corr"),
    )


def forecast_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the ten-day forecast per series."""
    return error_metrics(forecast_price_from_activity(spark, base_dir))


def difference_panel_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """First differences of every panel series over all days."""
    panel = _panel(spark, base_dir)
    diffs = difference(panel, KEYS, "pos", list(PANEL_SERIES), extra=["day"])
    return diffs.select("day", *PANEL_SERIES)


def restore_levels_from_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of the held-out days rebuilt from the last training level and the true differences."""
    panel = _panel(spark, base_dir)
    last = _train_positions() - 1
    diffs = difference(panel, KEYS, "pos", list(PANEL_SERIES), extra=["day"]).filter(F.col("pos") > last)
    long = diffs.select("panel", "pos", "day", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("diff")) for s in PANEL_SERIES])))
    level0 = panel.filter(F.col("pos") == last).select("panel", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("level0")) for s in PANEL_SERIES])))
    return restore_levels(long, level0, KEYS, "pos").select("day", "series", "level")


def interpolate_price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing prices and volumes with gaps filled per ticker by position (leading gaps backward-filled)."""
    prices = read_table(spark, base_dir, "daily_prices").select(
        "ticker", "trade_date", F.col("close").cast("double"), F.col("volume").cast("double"))
    return interpolate_linear(prices, ["ticker"], "trade_date", ["close", "volume"], edges="backward")


def _community_panels(spark: SparkSession, base_dir: str, n: int | None) -> DataFrame:
    """``(subreddit, pos, day, act, close)`` for the ``n`` largest topical communities (all when None)."""
    subs = inputs.topical_submission_stage(spark, base_dir, ["subreddit", "created_utc", "num_comments"])
    if n is None:
        comms = subs.select("subreddit").distinct()
    else:
        comms = top_groups(subs, "subreddit", n).select("subreddit")
    days = _span_days()
    grid = comms.select("subreddit", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("pos"))
    daily = subs.join(comms, "subreddit", "left_semi").groupBy(
        "subreddit", day_position(utc_day("created_utc"), PANEL_START).alias("pos")).agg(
        F.coalesce(F.sum("num_comments"), F.lit(0)).cast("double").alias("act"))
    close = _panel(spark, base_dir).select("pos", "day", "close")
    out = grid.join(daily, ["subreddit", "pos"], "left").join(close, "pos")
    return out.select("subreddit", "pos", "day", F.coalesce("act", F.lit(0.0)).alias("act"), "close")


def per_community_granger_screen(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Does each large community's daily activity Granger-cause the share price?  One test per community."""
    panels = _training(_community_panels(spark, base_dir, n))
    g = ts.granger_matrix(panels, ["subreddit"], "pos", ["close", "act"], GRANGER_MAX_LAG)
    return g.filter((F.col("effect") == "close") & (F.col("cause") == "act")).select(
        "subreddit", "p_value", F.col("best_lag").cast("int"))


def per_community_var_forecast(spark: SparkSession, base_dir: str, max_lag: int = 4) -> DataFrame:
    """A separate activity-and-price VAR for every topical community, fitted and backtested in one job.

    Each community's panel is differenced; its order (1..``max_lag``) is the
    lowest AIC on a common sample of its training days; the chosen model
    forecasts the held-out days, which are restored to levels and scored per
    series.  Every step runs for all communities at once.
    """
    panels = _community_panels(spark, base_dir, None)
    series = ["act", "close"]
    keys = ["subreddit"]
    train = _training(panels)
    diffs = inputs.staged(difference(train, keys, "pos", series))
    coefs = ts.fit_var_by_aic(diffs, keys, "pos", series, max_lag)
    last = _train_positions() - 1
    fc = ts.forecast_var(coefs, diffs.filter(F.col("pos") > last - max_lag), keys, "pos", series, max_lag,
                         HOLDOUT_DAYS)
    level0 = train.filter(F.col("pos") == last).select("subreddit", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("level0")) for s in series])))
    levels = restore_levels(fc, level0, keys, "pos", value_col="forecast")
    actual = panels.select("subreddit", "pos", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("actual")) for s in series])))
    rows = levels.join(actual, ["subreddit", "pos", "series"]).select(
        "subreddit", "series", F.col("level").alias("forecast"), "actual")
    orders = coefs.select("subreddit", F.col("order")).distinct()
    scored = rows.withColumn("_k", F.concat_ws("\u0001", "subreddit", "series"))
    metrics = error_metrics(scored, key="_k")
    parts = F.split(F.col("_k"), "\u0001")
    out = metrics.select(parts[0].alias("subreddit"), parts[1].alias("series"),
                         "mape", "me", "mae", "mpe", "rmse", "corr")
    return out.join(orders, "subreddit").select("subreddit", "series", "order", "mape", "me", "mae", "mpe",
                                                "rmse", "corr")
