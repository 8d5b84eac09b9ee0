"""Time-series operators against direct NumPy fits on the raw rows, and their edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forum_analytics.operators import stats
from forum_analytics.operators import timeseries as ts
from forum_analytics.operators.series import difference, interpolate_linear, restore_levels
from forum_analytics.plans import forecasting, inputs


@pytest.fixture(scope="module")
def panel(spark, sf_small):
    return forecasting._positioned(forecasting.activity_price_panel(spark, sf_small)).cache()


@pytest.fixture(scope="module")
def train_np(panel):
    pdf = forecasting._training(panel).toPandas().sort_values("pos")
    return pdf


def _lstsq_ssr(y, x):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r = y - x @ beta
    return beta, float(r @ r)


def _lagmat(v, p):
    n = len(v)
    return np.column_stack([v[p - j:n - j] for j in range(1, p + 1)])


def test_granger_matches_numpy(panel, train_np):
    got = {(r.effect, r.cause): r.p_value for r in ts.granger_matrix(
        forecasting._training(panel), ["panel"], "pos", list(forecasting.PANEL_SERIES), 7).collect()}
    data = {s: train_np[s].to_numpy(float) for s in forecasting.PANEL_SERIES}
    for y in ("close", "act1"):
        for x in ("volume", "act2"):
            best = 1.0
            for p in range(1, 8):
                yy = data[y][p:]
                own = np.column_stack([np.ones(len(yy)), _lagmat(data[y], p)])
                _, ssr_r = _lstsq_ssr(yy, own)
                _, ssr_u = _lstsq_ssr(yy, np.column_stack([own, _lagmat(data[x], p)]))
                stat = len(yy) * (ssr_r - ssr_u) / ssr_u
                best = min(best, stats.chi2_sf(stat, p))
            assert got[(y, x)] == pytest.approx(round(best, 4), abs=1e-4)
    assert got[("close", "close")] == 1.0


def _adf_numpy(x):
    t_len = len(x)
    max_lag = stats.adf_max_lag(t_len)
    dx = np.diff(x)

    def design(q):
        n = len(dx) - q
        cols = [np.ones(n), x[q:t_len - 1]] + [dx[q - j:len(dx) - j] for j in range(1, q + 1)]
        return dx[q:], np.column_stack(cols)

    y_c, x_c = design(max_lag)
    best = None
    for q in range(max_lag + 1):
        _, ssr = _lstsq_ssr(y_c, x_c[:, :q + 2])
        n = len(y_c)
        aic = n * (math.log(2 * math.pi) + math.log(ssr / n) + 1) + 2 * (q + 2)
        if best is None or aic < best[0]:
            best = (aic, q)
    y, xx = design(best[1])
    beta, ssr = _lstsq_ssr(y, xx)
    sigma2 = ssr / (len(y) - xx.shape[1])
    cov = sigma2 * np.linalg.inv(xx.T @ xx)
    return beta[1] / math.sqrt(cov[1, 1]), best[1]


def test_adf_matches_numpy(panel, train_np):
    train = forecasting._training(panel)
    long = train.select("panel", "pos", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in ("close", "act1")])))
    out = {r.series: r for r in ts.adf_tests(long, ["panel", "series"], "pos", "value", len(train_np)).collect()}
    for s in ("close", "act1"):
        stat, lag = _adf_numpy(train_np[s].to_numpy(float))
        assert out[s].used_lag == lag
        assert out[s].statistic == pytest.approx(stat, rel=1e-6)
        assert out[s].p_value == round(stats.adf_p_value_constant(out[s].statistic), 4)


def test_var_fit_matches_numpy(panel, train_np):
    series = ["close", "volume"]
    diffs = difference(forecasting._training(panel), ["panel"], "pos", series)
    rows = ts.fit_var(diffs, ["panel"], "pos", series, 3).collect()
    d = np.diff(train_np[series].to_numpy(float), axis=0)
    p = 3
    y = d[p:]
    x = np.column_stack([np.ones(len(y))] + [d[p - j:len(d) - j, i] for j in range(1, p + 1) for i in range(2)])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    dof = len(y) - 2 * p - 1
    got = {(r.equation, r.term, r.lag): r for r in rows}
    for e, eq in enumerate(series):
        sigma2 = resid[:, e] @ resid[:, e] / dof
        cov = sigma2 * np.linalg.inv(x.T @ x)
        assert got[(eq, "const", 0)].coef == pytest.approx(beta[0, e], rel=1e-6, abs=1e-9)
        for j in range(1, p + 1):
            for i, term in enumerate(series):
                r = 1 + (j - 1) * 2 + i
                assert got[(eq, term, j)].coef == pytest.approx(beta[r, e], rel=1e-6, abs=1e-12)
                assert got[(eq, term, j)].stderr == pytest.approx(math.sqrt(cov[r, r]), rel=1e-6)


def test_var_criteria_match_numpy(panel, train_np):
    series = ["close", "volume"]
    diffs = difference(forecasting._training(panel), ["panel"], "pos", series)
    got = {r.lag: r for r in ts.var_lag_criteria(diffs, ["panel"], "pos", series, [1, 4]).collect()}
    d = np.diff(train_np[series].to_numpy(float), axis=0)
    for p in (1, 4):
        y = d[p:]
        x = np.column_stack([np.ones(len(y))] + [d[p - j:len(d) - j, i] for j in range(1, p + 1) for i in range(2)])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        u = y - x @ beta
        n = len(y)
        ld = np.linalg.slogdet(u.T @ u / n)[1]
        m = p * 4 + 2
        assert got[p].n == n
        assert got[p].aic == pytest.approx(ld + 2 * m / n, rel=1e-7)
        assert got[p].bic == pytest.approx(ld + m * math.log(n) / n, rel=1e-7)


def test_johansen_matches_numpy(panel, train_np):
    series = ["close", "volume"]
    got = sorted(ts.johansen_trace(forecasting._training(panel), ["panel"], "pos", series, 5).collect(),
                 key=lambda r: r.rank)
    y = train_np[series].to_numpy(float)
    dx = np.diff(y, axis=0)
    z = np.column_stack([dx[5 - j:len(dx) - j] for j in range(1, 6)])
    dx0 = dx[5:]
    lx = y[5:-1]

    def resid(a):
        b, *_ = np.linalg.lstsq(z, a, rcond=None)
        return a - z @ b

    r0, r1 = resid(dx0), resid(lx)
    n = len(r0)
    s00, s11, s10 = r0.T @ r0 / n, r1.T @ r1 / n, r1.T @ r0 / n
    lam = np.sort(np.real(np.linalg.eigvals(np.linalg.inv(s11) @ s10 @ np.linalg.inv(s00) @ s10.T)))[::-1]
    for r in range(2):
        assert got[r].trace == pytest.approx(-n * np.sum(np.log(1 - lam[r:])), rel=1e-6)
    assert got[0].crit_95 == 12.3212 and got[1].crit_95 == 4.1296


def test_johansen_of_many_series_has_no_critical_value_for_the_first_ranks(spark):
    names = [f"s{i}" for i in range(14)]
    walks = np.random.default_rng(4).normal(size=(120, 14)).cumsum(axis=0)
    df = spark.createDataFrame([("a", i, *map(float, row)) for i, row in enumerate(walks)], ["panel", "pos", *names])
    got = sorted(ts.johansen_trace(df, ["panel"], "pos", names, 1).collect(), key=lambda r: r["rank"])
    assert [r["crit_95"] is None for r in got] == [r["reject"] is None for r in got] == [True] * 2 + [False] * 12
    assert all(r["trace"] > 0 for r in got)


def test_interpolation_edges(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 10.0, None, 30.0, None])]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    back = [r.v for r in interpolate_linear(df, ["k"], "t", ["v"], "backward").orderBy("t").collect()]
    fwd = [r.v for r in interpolate_linear(df, ["k"], "t", ["v"], "forward").orderBy("t").collect()]
    both = [r.v for r in interpolate_linear(df, ["k"], "t", ["v"], "both").orderBy("t").collect()]
    assert back == [10.0, 10.0, 20.0, 30.0, None]
    assert fwd == [None, 10.0, 20.0, 30.0, 30.0]
    assert both == [10.0, 10.0, 20.0, 30.0, 30.0]


def test_difference_then_restore_is_identity(spark):
    df = spark.createDataFrame([("a", 0, 5.0), ("a", 1, 7.0), ("a", 2, 4.0)], "k string, pos int, v double")
    diffs = difference(df, ["k"], "pos", ["v"])
    assert [r.v for r in diffs.orderBy("pos").collect()] == [2.0, -3.0]
    long = diffs.select("k", "pos", F.lit("v").alias("series"), F.col("v").alias("diff"))
    level0 = spark.createDataFrame([("a", "v", 5.0)], "k string, series string, level0 double")
    assert [r.level for r in restore_levels(long, level0, ["k"], "pos").orderBy("pos").collect()] == [7.0, 4.0]


def test_recovers_planted_granger_structure(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=400)
    y = np.zeros(400)
    for t in range(1, 400):
        y[t] = 0.8 * x[t - 1] + 0.1 * rng.normal()
    df = spark.createDataFrame([("p", t, float(x[t]), float(y[t])) for t in range(400)],
                               "panel string, pos int, x double, y double")
    g = {(r.effect, r.cause): r for r in ts.granger_matrix(df, ["panel"], "pos", ["x", "y"], 3).collect()}
    assert g[("y", "x")].p_value < 0.001
    coef = {(r.equation, r.term, r.lag): r.coef for r in ts.fit_var(df, ["panel"], "pos", ["x", "y"], 1).collect()}
    assert coef[("y", "x", 1)] == pytest.approx(0.8, abs=0.05)


def test_chi2_and_adf_tables():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(14.067140449340169, 7) == pytest.approx(0.05, abs=1e-9)
    assert stats.adf_p_value_constant(-2.86) == pytest.approx(0.05, abs=0.002)
    assert stats.adf_p_value_constant(5.0) == 1.0


def test_random_walk_levels_are_not_stationary_and_cointegrate_with_a_noisy_copy(spark):
    rng = np.random.default_rng(11)
    walk = np.cumsum(rng.normal(size=500))
    noisy = walk + rng.normal(scale=0.5, size=500)
    rows = [("p", t, float(walk[t]), float(noisy[t])) for t in range(500)]
    df = spark.createDataFrame(rows, "panel string, pos int, a double, b double")
    long = df.select("panel", "pos", F.lit("a").alias("series"), F.col("a").alias("value"))
    level = ts.adf_tests(long, ["panel", "series"], "pos", "value", 500).first()
    diffs = difference(df, ["panel"], "pos", ["a"]).select("panel", "pos", F.lit("a").alias("series"),
                                                           F.col("a").alias("value"))
    diff = ts.adf_tests(diffs, ["panel", "series"], "pos", "value", 499).first()
    assert level.p_value >= 0.05
    assert diff.p_value < 0.05
    trace = sorted(ts.johansen_trace(df, ["panel"], "pos", ["a", "b"], 1).collect(), key=lambda r: r.rank)
    assert trace[0].reject and not trace[1].reject


def test_results_do_not_depend_on_partitioning(spark, panel):
    train = forecasting._training(panel)
    one = sorted(tuple(r) for r in ts.granger_matrix(train.coalesce(1), ["panel"], "pos", ["close", "volume"], 3).collect())
    many = sorted(tuple(r) for r in ts.granger_matrix(train.repartition(13), ["panel"], "pos", ["close", "volume"], 3)
                  .collect())
    assert [r[:3] for r in one] == [r[:3] for r in many]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(one, many))


def test_mood_is_filled_from_training_days_only(spark, sf_small, monkeypatch):
    whole = {r["day"]: r for r in forecasting.forecast_price_from_sentiment(spark, sf_small).collect()}
    assert len(whole) == forecasting.HOLDOUT_DAYS
    plain = {r["day"]: r["forecast"] for r in forecasting.forecast_price_from_activity(spark, sf_small).collect() if r["series"] == "close"}
    assert {d: r["forecast_activity"] for d, r in whole.items()} == pytest.approx(plain)
    assert any(abs(r["forecast_sentiment"] - r["forecast_activity"]) > 1e-6 for r in whole.values())

    labelled = inputs.labelled_comments
    last_training_second = 1661126399  # 2022-08-21 23:59:59 UTC
    monkeypatch.setattr(inputs, "labelled_comments", lambda *a: labelled(*a).filter(F.col("created_utc") <= last_training_second))
    earlier = {r["day"]: r["forecast_sentiment"] for r in forecasting.forecast_price_from_sentiment(spark, sf_small).collect()}
    assert earlier == pytest.approx({d: r["forecast_sentiment"] for d, r in whole.items()})

    # A mood that never changes adds a regressor of zeros; no mood at all leaves no complete row.
    for rows in ("sentiment = 'positive'", "false"):
        monkeypatch.setattr(inputs, "labelled_comments", lambda *a, rows=rows: labelled(*a).filter(rows))
        assert {r["forecast_sentiment"] for r in forecasting.forecast_price_from_sentiment(spark, sf_small).collect()} == {None}
