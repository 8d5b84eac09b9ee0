"""Jobs without a SQL statement, against plain-Python recomputation on the collected rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from forum_analytics.plans import forecasting, inputs, mentions, text_jobs
from forum_analytics.operators.keywords import load_dictionary


def _word(ch: str) -> bool:
    return ch.isalpha() or ch.isdigit() or ch == "_"


def _whole_word(body, keyword):
    if body is None:
        return 0
    for m in re.finditer(re.escape(keyword), body, re.IGNORECASE):
        before = body[m.start() - 1] if m.start() > 0 else ""
        after = body[m.end()] if m.end() < len(body) else ""
        if not (before and _word(before)) and not (after and _word(after)):
            return 1
    return 0


def test_whole_word_flags(spark, sf_small):
    topics = load_dictionary(inputs.keywords(spark, sf_small), "games")
    bodies = {r.id: r.body for r in inputs.topical_comments(spark, sf_small).select("id", "body").collect()}
    got = {(r.id, r.topic): r.flag for r in mentions.topic_flags_whole_word(spark, sf_small).collect()}
    assert len(got) == len(bodies) * len(topics)
    for (i, t), flag in got.items():
        assert flag == max(_whole_word(bodies[i], k) for k in topics[t]), (i, t)


def test_top_tfidf_terms_from_weights(spark, sf_small):
    weights = {}
    for r in text_jobs.tfidf_term_weights(spark, sf_small).collect():
        weights.setdefault(r.id, []).append((-r.weight, r.term))
    got = {}
    for r in text_jobs.top_tfidf_terms(spark, sf_small).collect():
        got.setdefault(r.id, []).append((r.term_rank, r.term))
    assert got.keys() == weights.keys()
    for i, terms in weights.items():
        expected = [t for _, t in sorted(terms)[:3]]
        assert [t for _, t in sorted(got[i])] == expected


def test_labelling_job_labels_every_row(spark, sf_small):
    rows = text_jobs.sentiment_labelling_job(spark, sf_small).collect()
    assert len(rows) == inputs.clean_comments(spark, sf_small).count()
    assert {r.sentiment for r in rows} == {"positive", "negative", "neutral"}


def test_forecast_recursion_and_errors(spark, sf_small):
    panel = forecasting._positioned(forecasting.activity_price_panel(spark, sf_small)).toPandas().sort_values("pos")
    train = panel[panel.pos < forecasting._train_positions()]
    series = forecasting._model_series(forecasting._training(forecasting._positioned(
        forecasting.activity_price_panel(spark, sf_small))))
    d = np.diff(train[series].to_numpy(float), axis=0)
    p = forecasting.VAR_ORDER
    y = d[p:]
    x = np.column_stack([np.ones(len(y))] + [d[p - j:len(d) - j, i] for j in range(1, p + 1) for i in range(len(series))])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    hist = list(d[-p:])
    level = train[series].to_numpy(float)[-1].copy()
    expected = {}
    for step in range(forecasting.HOLDOUT_DAYS):
        row = np.concatenate([[1.0]] + [hist[-j] for j in range(1, p + 1)])
        nxt = row @ beta
        hist.append(nxt)
        level = level + nxt
        for i, s in enumerate(series):
            expected[(step, s)] = level[i]
    rows = forecasting.forecast_price_from_activity(spark, sf_small).collect()
    days = sorted({r.day for r in rows})
    assert len(days) == forecasting.HOLDOUT_DAYS
    for r in rows:
        assert r.forecast == pytest.approx(expected[(days.index(r.day), r.series)], rel=1e-6)
    metrics = {r.series: r for r in forecasting.error_metrics(spark.createDataFrame(rows)).collect()}
    for s in series:
        f = np.array([r.forecast for r in rows if r.series == s])
        a = np.array([r.actual for r in rows if r.series == s])
        e = f - a
        assert metrics[s].rmse == pytest.approx(math.sqrt(np.mean(e * e)))
        assert metrics[s].mae == pytest.approx(np.mean(np.abs(e)))
        if np.all(a != 0):
            assert metrics[s].mape == pytest.approx(np.mean(np.abs(e) / np.abs(a)))
        if f.std() > 0 and a.std() > 0:
            assert metrics[s].corr == pytest.approx(np.corrcoef(f, a)[0, 1])


def test_error_metrics_guard_constant_and_zero(spark):
    df = spark.createDataFrame([("s", 1.0, 0.0), ("s", 1.0, 2.0), ("s", 1.0, 4.0)],
                               "series string, forecast double, actual double")
    r = forecasting.error_metrics(df).first()
    assert r.corr is None and r.mape is None and r.mpe is None
    assert r.me == pytest.approx(-1.0)


def test_drivers_follow_the_granger_matrix(spark, sf_small):
    g = {(r.effect, r.cause): r.p_value for r in forecasting.granger_causality_matrix(spark, sf_small).collect()}
    assert len(g) == 25 and all(g[(s, s)] == 1.0 for s in forecasting.PANEL_SERIES)
    drivers = {r.series: r.p_value for r in forecasting.select_price_drivers(spark, sf_small).collect()}
    assert drivers.pop("close") is None
    assert drivers == {c: p for (e, c), p in g.items() if e == "close" and c != "close" and p <= 0.05}


def test_order_selection_marks_lowest_aic(spark, sf_small):
    rows = forecasting.var_order_selection(spark, sf_small).collect()
    assert sorted(r.lag for r in rows) == list(range(13))
    best = min(rows, key=lambda r: (r.aic, r.lag))
    assert [r.lag for r in rows if r.chosen] == [best.lag]


def test_per_community_screen_shape(spark, sf_small):
    rows = forecasting.per_community_granger_screen(spark, sf_small).collect()
    assert len(rows) == 20
    assert all(0.0 <= r.p_value <= 1.0 and 1 <= r.best_lag <= 7 for r in rows)
