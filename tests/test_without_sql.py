"""Reports whose result no single SQL statement states exactly.

Sketch-based reports are compared with exact versions computed here, grouped LTV with a
pandas computation over the per-customer values, the refresh with the single reports it
stores, and the models with the properties their outputs must have.
"""

import math

import pytest
from pyspark.sql import functions as F

from tillbook import reports as R
from tillbook.functions.text import title_case
from tillbook.plans import tables as T


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _close(approx: int, exact: int, rel: float = 0.03) -> bool:
    return abs(approx - exact) <= max(1, math.ceil(rel * exact))


def test_approx_monthly_buyers_near_exact(spark, folder):
    exact = {r.month_start: r.active_customers for r in R.monthly_active_customers(spark, folder).collect()}
    approx = {r.month_start: r.active_customers for r in R.approx_monthly_buyers(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(_close(approx[m], exact[m]) for m in exact)


def test_approx_distinct_products_by_country_near_exact(spark, folder):
    exact = {
        r.country_name: r
        for r in T.sales(spark, folder)
        .groupBy(title_case("country").alias("country_name"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("description").alias("n_products"),
            F.count_distinct("customerid").alias("n_customers"),
        )
        .collect()
    }
    approx = {r.country_name: r for r in R.approx_distinct_products_by_country(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        a = approx[k]
        assert a.n_lines == e.n_lines
        assert _close(a.n_products, e.n_products)
        assert _close(a.n_customers, e.n_customers)


def test_approx_order_value_quantiles_within_rank_error(spark, folder):
    orders = (
        T.sales(spark, folder)
        .where(F.col("is_return") == 0)
        .groupBy("invoice")
        .agg(F.sum("totalamount").cast("double").alias("v"), F.min("invoicedate").alias("t"))
        .where(F.col("t").isNotNull())
        .withColumn("m", F.date_trunc("month", "t"))
        .toPandas()
    )
    got = R.approx_order_value_quantiles(spark, folder).toPandas()
    assert len(got) == orders["m"].nunique()
    for _, row in got.iterrows():
        values = sorted(orders.loc[orders["m"] == row["month_start"], "v"])
        n = len(values)
        assert row["n_orders"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            assert any(math.isclose(v, x, rel_tol=1e-9, abs_tol=1e-9) for x in values)
            # The returned value's rank range must include the target rank, give or take one.
            below = sum(x < v - 1e-9 for x in values)
            at_or_below = sum(x <= v + 1e-9 for x in values)
            target = q * n
            assert below - 1 <= target <= at_or_below + 1


def test_rfm_scores_approx_close_to_exact(spark, folder):
    exact = R.rfm_scores(spark, folder).toPandas().set_index("customerid")
    approx = R.rfm_scores_approx(spark, folder).toPandas().set_index("customerid")
    assert sorted(approx.index) == sorted(exact.index)
    for c in ["r_score", "f_score", "m_score"]:
        assert approx[c].between(1, 5).all()
        assert (approx[c] - exact.loc[approx.index, c]).abs().max() <= 1
        # The score that most customers with the same value have, unless two are about as frequent.
        metric = {"r_score": "recency", "f_score": "frequency", "m_score": "monetary"}[c]
        shares = exact.groupby([metric, c]).size().unstack(fill_value=0)
        given = approx.join(exact[metric]).groupby(metric)[c].first()
        missed = shares.max(axis=1) - [shares.loc[v].get(given[v], 0) for v in shares.index]
        assert missed.max() <= max(1, 0.02 * len(exact))
    # Equal metric values always get equal approximate scores.
    joined = approx.join(exact[["recency", "frequency", "monetary"]])
    for metric, score in [("frequency", "f_score"), ("monetary", "m_score")]:
        assert (joined.groupby(metric)[score].nunique() == 1).all()


@pytest.mark.parametrize(
    "name, groups, key",
    [("ltv_by_segment", R.rfm_segments, "segment"), ("ltv_by_cohort", R.customer_cohorts, "cohort_month")],
)
def test_ltv_by_group_matches_pandas(spark, folder, name, groups, key):
    ltv = R.customer_ltv(spark, folder).toPandas()[["customerid", "estimated_ltv"]]
    g = groups(spark, folder).toPandas()[["customerid", key]]
    merged = ltv.merge(g, on="customerid")
    merged["estimated_ltv"] = merged["estimated_ltv"].astype(float)
    expected = merged.groupby(key, dropna=False).agg(
        num_customers=("customerid", "size"), avg_estimated_ltv=("estimated_ltv", "mean")
    )
    got = getattr(R, name)(spark, folder).toPandas()
    assert len(got) == len(expected)
    for _, row in got.iterrows():
        e = expected.loc[row[key]]
        assert row["num_customers"] == e["num_customers"]
        if math.isnan(e["avg_estimated_ltv"]):
            assert row["avg_estimated_ltv"] is None or math.isnan(row["avg_estimated_ltv"])
        else:
            assert math.isclose(row["avg_estimated_ltv"], e["avg_estimated_ltv"], rel_tol=1e-9, abs_tol=1e-6)


def test_reports_refresh_stores_the_single_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stored = R.reports_refresh(spark, folder).collect()
    assert len(stored) == 16
    for r in stored:
        table = spark.read.parquet(r.path)
        assert table.count() == r.rows
        single = getattr(R, r.report)(spark, folder)
        assert table.columns == single.columns
        assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, single.collect()), key=repr)


def test_churn_risk_scores_are_probabilities_per_customer(spark, folder):
    scores = R.churn_risk_scores(spark, folder).toPandas()
    customers = T.known(spark, folder).select("customerid").distinct().toPandas()
    assert scores["customerid"].is_unique
    assert set(scores["customerid"]) == set(customers["customerid"])
    assert scores["churn_probability"].between(0.0, 1.0).all()
    assert set(scores["risk_band"]) <= {"low", "medium", "high"}
    # A higher band never holds a lower probability than a lower band.
    order = {"low": 0, "medium": 1, "high": 2}
    by_band = scores.groupby(scores["risk_band"].map(order))["churn_probability"]
    lo, hi = by_band.min(), by_band.max()
    bands = sorted(lo.index)
    assert all(hi[a] <= lo[b] + 1e-12 for a, b in zip(bands, bands[1:]))


def test_customer_clusters_cover_every_buyer_once(spark, folder):
    clusters = R.customer_clusters_rfm(spark, folder).toPandas()
    metrics = R.rfm_metrics(spark, folder).toPandas()
    assert clusters["customerid"].is_unique
    assert sorted(clusters["customerid"]) == sorted(metrics["customerid"])
    assert (clusters["cluster"] >= 0).all()


def test_product_recommendations_are_ranked_lists(spark, folder):
    recs = R.product_recommendations(spark, folder).toPandas()
    assert not recs.duplicated(["customerid", "stockcode"]).any()
    for _, g in recs.groupby("customerid"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert len(g) <= 10
        assert g["score"].is_monotonic_decreasing


def test_invoice_anomaly_flag_is_any_rule(spark, folder):
    flags = R.invoice_anomaly_flags(spark, folder).toPandas()
    rules = ["value_vs_customer", "size_vs_customer", "value_vs_country", "size_vs_country", "return_share_vs_country"]
    assert flags["invoice"].is_unique
    assert (flags[rules].fillna(False).any(axis=1) == flags["is_anomaly"].fillna(False)).all()


def test_demand_forecast_follows_its_slope(spark, folder):
    fc = R.product_demand_forecast(spark, folder).toPandas()
    assert (fc["months_ahead"] >= 1).all()
    for _, g in fc.groupby("stockcode"):
        g = g.sort_values("months_ahead")
        assert g["slope"].nunique() == 1
        steps = g["forecast_units"].diff().dropna()
        assert all(math.isclose(s, g["slope"].iloc[0], rel_tol=1e-9, abs_tol=1e-9) for s in steps)


def test_demand_forecast_slope_matches_least_squares(spark, folder):
    import numpy as np

    window = 12
    lines = (
        T.sales(spark, folder)
        .where(F.col("invoicedate").isNotNull() & F.col("stockcode").isNotNull())
        .select("stockcode", F.date_trunc("month", "invoicedate").alias("m"), "quantity")
        .toPandas()
    )
    origin = lines["m"].max()
    lines["t"] = (lines["m"].dt.year - origin.year) * 12 + (lines["m"].dt.month - origin.month) + window - 1
    fc = R.product_demand_forecast(spark, folder).toPandas().drop_duplicates("stockcode").set_index("stockcode")
    assert sorted(fc.index) == sorted(lines["stockcode"].unique())
    for code, g in lines.groupby("stockcode"):
        units = np.zeros(window)
        for t, q in g[g["t"] >= 0].groupby("t")["quantity"].sum().items():
            units[int(t)] = q
        slope = np.polyfit(np.arange(window, dtype=float), units, 1)[0]
        assert math.isclose(fc.loc[code, "slope"], slope, rel_tol=1e-6, abs_tol=1e-6)


def test_churn_model_ranks_held_out_customers(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from tillbook.models import churn

    examples = churn.training_examples(T.known(spark, f"{data_root}/sf0.01")).checkpoint(eager=True)
    # One customer in five, chosen by a hash of the id, is kept out of training.
    held = F.abs(F.xxhash64("customerid")) % 5 == 0
    models = churn.fit_churn_model(examples.where(~held))
    scored = churn.score(models, examples.where(held))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(scored)
    assert auc > 0.7
