"""Summaries against pandas/numpy computed from the same customer rows."""

from __future__ import annotations

import numpy as np

from clientele.operators import extras, series, value
from clientele.plans.base import Workspace


def test_correlation_matrix_matches_pandas(spark, small):
    ws = Workspace(spark, small)
    feats = ws.metrics.join(ws.c360.select("company_id", "customer_key", "clv", "churn_score"),
                            ["company_id", "customer_key"])
    got = extras.correlation_matrix(feats).toPandas().set_index(["company_id", "x", "y"])["corr"]
    pdf = feats.select("company_id", *extras.CORRELATION_COLUMNS).toPandas()
    for company, g in pdf.groupby("company_id"):
        want = g[extras.CORRELATION_COLUMNS].astype(float).corr()
        for a in extras.CORRELATION_COLUMNS:
            for b in extras.CORRELATION_COLUMNS:
                w, v = want.loc[a, b], got.loc[(company, a, b)]
                if np.isnan(w) or v is None or (isinstance(v, float) and np.isnan(v)):
                    continue
                assert abs(w - v) < 1e-9


def test_clv_describe_matches_numpy(spark, small):
    ws = Workspace(spark, small)
    desc = value.clv_describe(ws.clv, value.clv_segments(ws.clv)).toPandas().set_index("company_id")
    pdf = ws.clv.toPandas()
    for company, g in pdf.groupby("company_id"):
        v = g["clv_adjusted"].to_numpy()
        row = desc.loc[company]
        assert row.customers == len(v)
        assert np.isclose(row["mean"], v.mean()) and np.isclose(row["p90"], np.quantile(v, 0.9))
        if len(v) >= 2 and v.var() > 0:
            m2, m3, m4 = (((v - v.mean()) ** k).mean() for k in (2, 3, 4))
            assert np.isclose(row["std"], v.std(ddof=1))
            assert np.isclose(row["skewness"], m3 / m2 ** 1.5)
            assert np.isclose(row["kurtosis"], m4 / m2 ** 2 - 3)


def test_forecast_trend_matches_pandas(spark, small):
    ws = Workspace(spark, small)
    fc = series.sales_forecast(series.series_input(ws.clean))
    trend = series.forecast_trend(fc).toPandas().set_index("company_id")
    pdf = fc.toPandas().sort_values(["company_id", "day"])
    for company, g in pdf.groupby("company_id"):
        f = g["forecast"].to_numpy()
        n = len(f)
        k = max(3, min(n // 10, n // 2))
        first, last = f[:k].mean(), f[-k:].mean()
        row = trend.loc[company]
        assert row.periods == n and np.isclose(row.total, f.sum())
        if first != 0:
            assert np.isclose(row.growth_pct, 100 * (last - first) / first)
        assert row.min_day == g["day"].iloc[int(np.argmin(f))]
