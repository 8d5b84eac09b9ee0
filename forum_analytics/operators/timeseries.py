"""Time-series tests and vector autoregressions over keyed panels.

Every operator takes a panel ``(keys..., pos, series...)`` with integer
positions on a regular grid and works for any number of panels at once:

1. lags come from ``series.lag_columns`` (a shift-and-regroup shuffle);
2. each panel and design is reduced to ``Z'Z`` by ``regression.gram``;
3. the small matrices are finished on the executors by ``solve_groups``.

Granger (1969), Said and Dickey (1984) with MacKinnon (1994) p-values,
Johansen (1991) with MacKinnon, Haug and Michelis (1999) critical values, and
Lütkepohl (2005) for the VAR criteria.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_analytics.operators import stats
from forum_analytics.operators.regression import (
    full_rank,
    gram,
    matrices_by,
    matrix_of,
    ols,
    scaled_pinv,
    solve_groups,
    ssr_multi,
)
from forum_analytics.operators.series import lag_columns


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _stacked(series: Sequence[str], max_lag: int) -> list[str]:
    """Column names ``s__j`` in lag-major order: all series at lag 0, then lag 1, ..."""
    return [f"{s}__{j}" for j in range(max_lag + 1) for s in series]


def _lag_design(panel: DataFrame, keys: Sequence[str], pos: str, series: Sequence[str], lags: Sequence[int],
                max_lag: int, min_pos: int | None = None) -> DataFrame:
    """Design rows ``[1, series at lags 0..p]`` for every p in ``lags``, keyed by ``(keys, p)``."""
    lagged = lag_columns(panel.select(*keys, pos, *series), keys, pos, series, max_lag)
    if min_pos is not None:
        lagged = lagged.filter(F.col(pos) >= min_pos)
    full = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in _stacked(series, max_lag)])
    k = len(series)
    p = F.explode(F.array(*[F.lit(x) for x in lags])).alias("p")
    out = lagged.select(*keys, p, full.alias("_full"))
    return out.select(*keys, "p", F.slice("_full", 1, 1 + k * (F.col("p") + 1)).alias("z"))


def _idx(k: int, series_i: int, lag: int) -> int:
    return 1 + lag * k + series_i


def granger_matrix(panel: DataFrame, keys: Sequence[str], pos: str, series: Sequence[str],
                   max_lag: int = 7) -> DataFrame:
    """For each ordered pair, the smallest chi-square p-value of 'cause helps predict effect' over lags.

    With ``n = T - p`` rows, ``y`` is regressed on a constant and its own
    ``p`` lags, then also on ``p`` lags of ``x``; ``n (SSR_r - SSR_u) / SSR_u``
    is chi-square with ``p`` degrees of freedom.  Returns
    ``(keys..., effect, cause, p_value, best_lag)``; the diagonal has p-value 1.
    """
    keys, series = list(keys), list(series)
    k = len(series)
    design = _lag_design(panel, keys, pos, series, range(1, max_lag + 1), max_lag)
    cells = gram(design, [*keys, "p"])
    schema = T.StructType(_key_fields(panel, keys) + [
        T.StructField("effect", T.StringType()), T.StructField("cause", T.StringType()),
        T.StructField("lag", T.IntegerType()), T.StructField("p_raw", T.DoubleType())])

    def solve(key, pdf):
        p = int(key[-1])
        mat = matrix_of(pdf)
        n = mat[0, 0]
        rows = []
        for iy, y in enumerate(series):
            own = [0] + [_idx(k, iy, j) for j in range(1, p + 1)]
            _, ssr_r, _ = ols(mat, own, _idx(k, iy, 0))
            for ix, x in enumerate(series):
                if ix == iy:
                    rows.append((*key[:-1], y, x, p, 1.0))
                    continue
                _, ssr_u, _ = ols(mat, own + [_idx(k, ix, j) for j in range(1, p + 1)], _idx(k, iy, 0))
                stat = n * (ssr_r - ssr_u) / ssr_u if ssr_u > 0 else float("inf")
                rows.append((*key[:-1], y, x, p, stats.chi2_sf(stat, p) if math.isfinite(stat) else 0.0))
        return rows

    per_lag = solve_groups(cells, [*keys, "p"], solve, schema)
    best = per_lag.groupBy(*keys, "effect", "cause").agg(F.min(F.struct("p_raw", "lag")).alias("b"))
    return best.select(*keys, "effect", "cause", F.bround(F.col("b.p_raw"), 4).alias("p_value"),
                       F.col("b.lag").alias("best_lag"))


def adf_tests(values: DataFrame, keys: Sequence[str], pos: str, value: str, n_obs: int) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant for every series of ``(keys..., pos, value)``.

    The lag order is chosen by AIC over 0..``adf_max_lag(n_obs)`` on the
    common sample, then the regression is refitted on all its usable rows.
    Returns ``(keys..., statistic, p_value, used_lag)``.
    """
    keys = list(keys)
    max_lag = stats.adf_max_lag(n_obs)
    lagged = lag_columns(values.select(*keys, pos, value), keys, pos, [value], max_lag + 1)
    v = [F.col(f"{value}__{j}").cast("double") for j in range(max_lag + 2)]
    diffs = [v[j] - v[j + 1] for j in range(max_lag + 1)]
    full = F.array(diffs[0], F.lit(1.0), v[1], *diffs[1:])
    q = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("q")
    design = lagged.select(*keys, q, full.alias("_full")).select(*keys, "q", F.slice("_full", 1, F.col("q") + 3).alias("z"))
    cells = gram(design, [*keys, "q"])
    schema = T.StructType(_key_fields(values, keys) + [
        T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
        T.StructField("used_lag", T.IntegerType())])

    def solve(key, pdf):
        mats = matrices_by(pdf, "q")
        common = mats[max_lag]
        n_c = common[1, 1]
        best = None
        for lag in range(max_lag + 1):
            _, ssr, _ = ols(common, list(range(1, lag + 3)), 0)
            aic = n_c * (math.log(2 * math.pi) + math.log(ssr / n_c) + 1) + 2 * (lag + 2)
            if best is None or aic < best[0]:
                best = (aic, lag)
        lag = best[1]
        mat = mats[lag]
        n = mat[1, 1]
        beta, ssr, inv = ols(mat, list(range(1, lag + 3)), 0)
        sigma2 = ssr / (n - (lag + 2))
        stat = float(beta[1] / math.sqrt(sigma2 * inv[1, 1]))
        return [(*key, stat, round(stats.adf_p_value_constant(stat), 4), lag)]

    return solve_groups(cells, keys, solve, schema)


def johansen_trace(panel: DataFrame, keys: Sequence[str], pos: str, series: Sequence[str],
                   k_ar_diff: int = 5) -> DataFrame:
    """Johansen trace test without deterministic terms: one row per rank ``r = 0..k-1``.

    ``dy_t`` and ``y_(t-1)`` are regressed on ``k_ar_diff`` lagged differences;
    from the residual moments, ``trace(r) = -n * sum_(i>=r) ln(1 - lambda_i)``.
    Where more series are left than critical values are known for, ``crit_95``
    and ``reject`` are null.
    """
    keys, series = list(keys), list(series)
    k = len(series)
    lagged = lag_columns(panel.select(*keys, pos, *series), keys, pos, series, k_ar_diff + 1)

    def lv(s, j):
        return F.col(f"{s}__{j}").cast("double")

    dy = [lv(s, 0) - lv(s, 1) for s in series]
    ylag = [lv(s, 1) for s in series]
    dlags = [lv(s, j) - lv(s, j + 1) for j in range(1, k_ar_diff + 1) for s in series]
    # A leading 1 only counts the rows (Z'Z[0, 0] = n); the model has no constant.
    design = lagged.select(*keys, F.array(F.lit(1.0), *dy, *ylag, *dlags).alias("z"))
    cells = gram(design, keys)
    schema = T.StructType(_key_fields(panel, keys) + [
        T.StructField("rank", T.IntegerType()), T.StructField("trace", T.DoubleType()),
        T.StructField("crit_95", T.DoubleType()), T.StructField("reject", T.BooleanType())])

    def solve(key, pdf):
        mat = matrix_of(pdf)
        n = mat[0, 0]
        a = list(range(1, k + 1))
        b = list(range(k + 1, 2 * k + 1))
        z = list(range(2 * k + 1, mat.shape[0]))
        if z:
            zz_inv = scaled_pinv(mat[np.ix_(z, z)])

            def resid(u, w):
                return mat[np.ix_(u, w)] - mat[np.ix_(u, z)] @ zz_inv @ mat[np.ix_(z, w)]
        else:
            def resid(u, w):
                return mat[np.ix_(u, w)]
        s00, s11, s10 = resid(a, a) / n, resid(b, b) / n, resid(b, a) / n
        eig = np.linalg.eigvals(np.linalg.solve(s11, s10) @ np.linalg.solve(s00, s10.T))
        lam = np.sort(np.real(eig))[::-1]
        critical = stats.JOHANSEN_TRACE_95_NO_DET
        rows = []
        for r in range(k):
            trace = float(-n * np.sum(np.log(1.0 - lam[r:])))
            crit = critical[k - r - 1] if k - r <= len(critical) else None
            rows.append((*key, r, trace, crit, None if crit is None else bool(trace > crit)))
        return rows

    return solve_groups(cells, keys, solve, schema)


def _var_blocks(k: int, p: int) -> tuple[list[int], list[int]]:
    """Regressor indices (constant, lags 1..p) and target indices (lag 0) in a lag-major design."""
    regressors = [0] + [_idx(k, i, j) for j in range(1, p + 1) for i in range(k)]
    targets = [_idx(k, i, 0) for i in range(k)]
    return regressors, targets


def _log_det(mat: np.ndarray) -> float:
    sign, ld = np.linalg.slogdet(mat)
    return float(ld) if sign > 0 else float("nan")


def var_lag_criteria(panel: DataFrame, keys: Sequence[str], pos: str, series: Sequence[str],
                     lags: Sequence[int] = range(1, 10)) -> DataFrame:
    """AIC and BIC of a VAR with a constant at each lag, each fitted on all its usable rows."""
    keys, series = list(keys), list(series)
    k = len(series)
    design = _lag_design(panel, keys, pos, series, list(lags), max(lags))
    cells = gram(design, [*keys, "p"])
    schema = T.StructType(_key_fields(panel, keys) + [
        T.StructField("lag", T.IntegerType()), T.StructField("n", T.IntegerType()),
        T.StructField("aic", T.DoubleType()), T.StructField("bic", T.DoubleType())])

    def solve(key, pdf):
        p = int(key[-1])
        mat = matrix_of(pdf)
        n = mat[0, 0]
        x, y = _var_blocks(k, p)
        _, uu = ssr_multi(mat, x, y)
        ld = _log_det(uu / n)
        m = p * k * k + k
        return [(*key[:-1], p, int(round(n)), ld + 2.0 * m / n, ld + m * math.log(n) / n)]

    return solve_groups(cells, [*keys, "p"], solve, schema)


def var_order_selection(panel: DataFrame, keys: Sequence[str], pos: str, series: Sequence[str],
                        max_lag: int = 12) -> DataFrame:
    """AIC, BIC, HQIC and FPE of VAR orders 0..max_lag on one common sample; ``chosen`` marks the lowest AIC."""
    keys, series = list(keys), list(series)
    k = len(series)
    design = _lag_design(panel, keys, pos, series, [max_lag], max_lag)
    cells = gram(design, [*keys, "p"])
    schema = T.StructType(_key_fields(panel, keys) + [
        T.StructField("lag", T.IntegerType()), T.StructField("aic", T.DoubleType()),
        T.StructField("bic", T.DoubleType()), T.StructField("hqic", T.DoubleType()),
        T.StructField("fpe", T.DoubleType()), T.StructField("chosen", T.BooleanType())])

    def solve(key, pdf):
        mat = matrix_of(pdf)
        n = mat[0, 0]
        rows = []
        for p in range(max_lag + 1):
            x, y = _var_blocks(k, p)
            _, uu = ssr_multi(mat, x, y)
            sigma = uu / n
            ld = _log_det(sigma)
            m = p * k * k + k
            fpe = ((n + k * p + 1) / (n - k * p - 1)) ** k * math.exp(ld)
            rows.append([*key[:-1], p, ld + 2.0 * m / n, ld + m * math.log(n) / n,
                         ld + 2.0 * m * math.log(math.log(n)) / n, fpe, False])
        best = min(range(len(rows)), key=lambda i: (rows[i][len(key) - 1 + 1], i))
        rows[best][-1] = True
        return [tuple(r) for r in rows]

    return solve_groups(cells, [*keys, "p"], solve, schema)


def fit_var(panel: DataFrame, keys: Sequence[str], pos: str, series: Sequence[str],
            lag: int | Sequence[int] = 8, independent: bool = False) -> DataFrame:
    """Least-squares VAR with a constant: one row per (equation, term, lag) with coef, stderr, t and p.

    With ``independent``, a panel whose regressors are linearly dependent gets
    no rows; otherwise it gets the smallest of its equally good coefficients.

    ``lag`` may list several orders; each is fitted on all its usable rows and
    the rows carry the model's ``order``.  Standard errors use the residual
    covariance with ``n - k*order - 1`` degrees of freedom; p-values are
    two-sided from the standard normal.
    """
    keys, series = list(keys), list(series)
    k = len(series)
    orders = [lag] if isinstance(lag, int) else list(lag)
    design = _lag_design(panel, keys, pos, series, orders, max(orders))
    cells = gram(design, [*keys, "p"])
    schema = T.StructType(_key_fields(panel, keys) + [
        T.StructField("order", T.IntegerType()),
        T.StructField("equation", T.StringType()), T.StructField("term", T.StringType()),
        T.StructField("lag", T.IntegerType()), T.StructField("coef", T.DoubleType()),
        T.StructField("stderr", T.DoubleType()), T.StructField("t", T.DoubleType()),
        T.StructField("p_value", T.DoubleType())])

    def solve(key, pdf):
        order = int(key[-1])
        mat = matrix_of(pdf)
        n = mat[0, 0]
        x, y = _var_blocks(k, order)
        if independent and not full_rank(mat[np.ix_(x, x)]):
            return []
        inv = scaled_pinv(mat[np.ix_(x, x)])
        b, uu = ssr_multi(mat, x, y)
        dof = n - k * order - 1
        terms = [("const", 0)] + [(series[i], j) for j in range(1, order + 1) for i in range(k)]
        rows = []
        for e, eq in enumerate(series):
            sigma2 = uu[e, e] / dof if dof > 0 else float("nan")
            for r, (term, lg) in enumerate(terms):
                coef = float(b[r, e])
                se = float(math.sqrt(max(sigma2 * inv[r, r], 0.0))) if math.isfinite(sigma2) else float("nan")
                t = coef / se if se > 0 else float("nan")
                rows.append((*key[:-1], order, eq, term, lg, coef, se, t,
                             stats.normal_two_sided_p(t) if math.isfinite(t) else float("nan")))
        return rows

    return solve_groups(cells, [*keys, "p"], solve, schema)


def fit_var_by_aic(panel: DataFrame, keys: Sequence[str], pos: str, series: Sequence[str],
                   max_lag: int) -> DataFrame:
    """For every panel, the VAR whose order has the lowest AIC on a common sample, fitted on its own rows.

    Orders 1..max_lag are selected per panel (order 0, a constant only, is
    not offered); one job fits all candidate orders of all panels and keeps
    each panel's chosen one by a join on ``(keys, order)``.
    """
    keys = list(keys)
    criteria = var_order_selection(panel, keys, pos, series, max_lag).filter(F.col("lag") > 0)
    best = criteria.groupBy(*keys).agg(F.min(F.struct("aic", "lag")).alias("b")).select(
        *keys, F.col("b.lag").alias("order"))
    fits = fit_var(panel, keys, pos, series, list(range(1, max_lag + 1)))
    return fits.join(best, [*keys, "order"], "left_semi")


def forecast_var(coefs: DataFrame, tail: DataFrame, keys: Sequence[str], pos: str, series: Sequence[str],
                 lag: int, steps: int) -> DataFrame:
    """Recursive forecasts of the next ``steps`` positions from each panel's last rows.

    ``coefs`` are rows of ``fit_var``; each panel uses its own ``order`` when
    the rows carry one, else ``lag``.  ``tail`` holds at least that many last
    rows of each panel.  Both are small per panel and meet in one cogroup.  Returns
    ``(keys..., pos, series, forecast)`` in long form.
    """
    keys, series = list(keys), list(series)
    k = len(series)
    key_fields = [coefs.schema[c] for c in keys]
    schema = T.StructType(key_fields + [T.StructField(pos, T.IntegerType()), T.StructField("series", T.StringType()),
                                        T.StructField("forecast", T.DoubleType())])
    names = schema.names

    def run(key, cpdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
        if cpdf.empty or tpdf.empty:
            return pd.DataFrame(columns=names)
        order = int(cpdf["order"].max()) if "order" in cpdf.columns else lag
        const = np.zeros(k)
        a = np.zeros((max(order, 1), k, k))
        for row in cpdf.itertuples(index=False):
            e = series.index(row.equation)
            if row.term == "const":
                const[e] = row.coef
            else:
                a[row.lag - 1, e, series.index(row.term)] = row.coef
        hist = tpdf.sort_values(pos)
        history = [hist[s].to_numpy(dtype=float) for s in series]
        recent = [np.array([history[i][t] for i in range(k)]) for t in range(len(hist))]
        last_pos = int(hist[pos].max())
        rows = []
        for step in range(1, steps + 1):
            nxt = const.copy()
            for j in range(1, order + 1):
                nxt = nxt + a[j - 1] @ recent[-j]
            recent.append(nxt)
            for i, s in enumerate(series):
                rows.append((*key, last_pos + step, s, float(nxt[i])))
        return pd.DataFrame.from_records(rows, columns=names)

    return coefs.groupBy(*keys).cogroup(tail.groupBy(*keys)).applyInPandas(run, schema)
