"""Whole jobs over a small bank whose results are worked out by hand. All rows are made up for the test.

Ann's balance falls by 40 a day and Bob's rises by 10, for ten days each: series
this short are fitted by their trend, which meets a straight line exactly. Cat has
three days of rows, Dan none.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.functions.common import DEFAULT_SEGMENTS
from ledgerlens.plans import conversation, features, forecasting, models, recommendations, reporting, segmentation, sketches

DAY = dt.datetime(2024, 6, 3, 9)
ANN_SUMMARY = "Your balance is decreasing: 1200.00 (127.7%) over the next 30 days. Warning: it may fall under 500 by day 12."


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small-bank"))
    balances = {1: [1300.0 - 40 * d for d in range(10)], 2: [100.0 + 10 * d for d in range(10)], 3: [5.0, 5.0, 7.0]}
    ledger = [(100 * u + d, u, DAY + dt.timedelta(days=d), "Market", 10.0 * u, 0.0, b, None, None, DAY)
              for u, ys in balances.items() for d, b in enumerate(ys)]
    users = [(1, "ann", "customer", 0), (2, "bob", "customer", None), (3, "cat", "customer", 77), (4, "dan", "customer", None),
             (9, "root", "admin", 0)]
    tables = {
        "bank_users": ([(i, n, f"{n}@x.test", None, role, c, None) for i, n, role, c in users],
                       "id BIGINT, username STRING, email STRING, full_name STRING, role STRING, cluster_id INT, "
                       "created_at TIMESTAMP_NTZ"),
        "ledger": (ledger, "id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, category STRING, debit DOUBLE, credit DOUBLE, "
                           "balance DOUBLE, description STRING, source_file STRING, loaded_at TIMESTAMP_NTZ"),
        "segments": ([(0, "Frugal Savers", "Careful")], "id INT, name STRING, description STRING"),
        "bank_products": ([(7, "Bridge", "loan", "Helps out", "credit", 5.0, None, None, None),
                           (8, "Nest", "fund", "Grows", "investment", None, None, None, None)],
                          "id BIGINT, name STRING, category STRING, description STRING, tags STRING, interest_rate DOUBLE, "
                          "fees DOUBLE, min_balance DOUBLE, target_cluster STRING"),
        "chat_history": ([(5, 1, "hello", "good day", DAY)],
                         "id BIGINT, user_id BIGINT, user_message STRING, ai_response STRING, timestamp TIMESTAMP_NTZ"),
        "chat_requests": ([(1, 1, DAY, " What now? "), (2, 4, DAY, "Hi"), (3, 9, DAY, "admin here"), (4, 2, DAY, " ")],
                          "id BIGINT, user_id BIGINT, sent_at TIMESTAMP_NTZ, message STRING"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return {r[0]: tuple(x if not isinstance(x, float) else round(x, 6) for x in r[1:]) for r in df.collect()}


def test_dashboards(spark, bank):
    assert rows(conversation.customer_tiles(spark, bank)) == {
        1: (940.0, -260.0, -1200.0, 10, "Frugal Savers"), 2: (190.0, 490.0, 300.0, 10, "Analyzing..."),
        3: (0.0, 0.0, 0.0, 3, "Analyzing..."), 4: (0.0, 0.0, 0.0, 0, "Analyzing...")}
    # 23 rows; debits 10 * 10 + 10 * 20 + 3 * 30 = 390; highest balances 1300 + 190 + 7
    assert [tuple(r) for r in reporting.admin_dashboard(spark, bank).collect()] == [(4, 23, 16.96, 1497.0, {"Frugal Savers": 2})]


def test_forecast_documents_and_training_report(spark, bank):
    payload = {r.user_id: r for r in forecasting.forecast_payload(spark, bank).collect()}
    ann = payload[1]
    assert (ann.dates[0], ann.dates[-1], ann.trend, ann.error) == ("2024-06-13", "2024-07-12", "decreasing", None)
    assert ann["values"] == [900.0 - 40 * h for h in range(30)]
    assert (ann.current_balance, ann.predicted_balance, ann.summary) == (940.0, -260.0, ANN_SUMMARY)
    assert (payload[2].predicted_balance, payload[2].trend) == (490.0, "increasing")
    assert [(payload[u].error, payload[u]["values"]) for u in (3, 4)] == [("insufficient_history", None), ("no_transactions", None)]
    assert [tuple(r) for r in forecasting.forecast_training(spark, bank).collect()] == [(4, 2, 1, 1)]


def test_jobs_take_a_horizon_and_a_reference_time(spark, bank):
    def by_user(rows):
        return {r["user_id"]: r for r in rows.collect()}
    week = forecasting.forecast_balances(spark, bank, horizon=7).filter("user_id = 1").orderBy("step").collect()
    assert [round(r["value"], 6) for r in week] == [940.0 - 40 * d for d in range(1, 8)]
    alerts = by_user(forecasting.low_balance_alerts(spark, bank, horizon=11))
    assert alerts[1]["critical_step"] is None  # Ann falls under 500 on the twelfth day
    assert "over the next 11 days" in by_user(forecasting.forecast_summary(spark, bank, horizon=11))[1]["summary"]
    assert recommendations.at_risk_customers(spark, bank, horizon=11).count() == 0
    assert [r["user_id"] for r in recommendations.at_risk_customers(spark, bank, horizon=12).collect()] == [1]
    assert len(by_user(recommendations.offer_details(spark, bank, k=1))) == recommendations.offer_details(spark, bank, k=1).count()
    later = by_user(features.rfm_features(spark, bank, as_of=DAY + dt.timedelta(days=20)))
    assert {u: r["recency"] for u, r in later.items()} == {1: 11, 2: 11, 3: 18}
    with pytest.raises(ValueError):
        forecasting.forecast_balances(spark, bank, horizon=0)


def test_needs_contexts_and_prompts(spark, bank):
    assert rows(recommendations.need_flags(spark, bank)) == {
        1: (True, False, "credit"), 2: (False, True, "surplus"), 3: (False, False, "none"), 4: (False, False, "none")}
    contexts = rows(conversation.assistant_context(spark, bank))
    ann = (f"- Segment: Frugal Savers - Careful\n- Forecast: {ANN_SUMMARY}\n- Products: Bridge (loan)\n"
           "- Recent conversation:\nUser: hello\nAssistant: good day")
    dan = "- Segment: Unknown - \n- Forecast: No forecast available\n- Products: Bridge (loan), Nest (fund)"
    assert contexts[1] == (ann,) and contexts[4] == (dan,) and len(contexts) == 4
    prompts = {r.request_id: r.prompt for r in conversation.assistant_prompts(spark, bank).collect()}
    assert set(prompts) == {1, 2}
    assert prompts[1].endswith(f"\n\n{ann}\n\nUser: What now?") and prompts[2].endswith(f"\n\n{dan}\n\nUser: Hi")


def test_tiles_contexts_and_replies_take_a_horizon(spark, bank, tmp_path):
    tiles = rows(conversation.customer_tiles(spark, bank, horizon=7))
    assert tiles[1][:3] == (940.0, 660.0, -280.0) and tiles[2][:3] == (190.0, 260.0, 70.0)
    # in a week Ann is not under 500 yet, so nothing warns of it
    assert "over the next 7 days" in rows(conversation.assistant_context(spark, bank, horizon=7))[1][0]
    document = conversation.user_context_json(spark, bank, str(tmp_path / "documents"), 7).filter("user_id = 1").first()
    assert document["values"] == [900.0 - 40 * h for h in range(7)] and "under 500" not in document["summary"]

    def repeat(prompts):
        return prompts
    told = {r.request_id: r.reply for r in conversation.chat_reply_batch(
        spark, bank, repeat, str(tmp_path / "store"), horizon=7).collect()}
    assert "over the next 7 days" in told[1] and told[3] is None and told[4] is None


def test_model_reports(spark, bank, tmp_path):
    # four customers with different features: each is its own segment, and a silhouette needs fewer segments than points
    assert [tuple(r) for r in segmentation.segmentation_report(spark, bank).collect()] == [("ok", 4, 4, None)]
    assert [tuple(r) for r in models.model_status(spark, str(tmp_path)).orderBy("model").collect()] == [
        ("forecast", False, 0), ("product_vectors", False, 0), ("segmentation", False, 0)]
    assert rows(models.refresh_models(spark, bank, str(tmp_path))) == {
        "segmentation": ("ok", 4), "forecast": ("ok", 2), "product_vectors": ("ok", 2)}
    assert rows(models.model_status(spark, str(tmp_path))) == {
        "segmentation": (True, 4), "forecast": (True, 2), "product_vectors": (True, 2)}


def test_segment_reports(spark, bank):
    assert sorted(map(tuple, forecasting.segment_outlook(spark, bank).collect())) == [
        ("Frugal Savers", "critical", 1), ("Unknown", "none", 2), ("Unknown", "positive", 1)]
    assert [tuple(r) for r in recommendations.at_risk_customers(spark, bank).collect()] == [
        (1, "Frugal Savers", 940.0, pytest.approx(-260.0), dt.date(2024, 6, 24), dt.date(2024, 6, 13), 7)]
    coverage = {r["product_id"]: r for r in recommendations.recommendation_coverage(spark, bank).collect()}
    assert set(coverage) == {7, 8}
    sweep = segmentation.segment_count_sweep(spark, bank, [2, 4]).collect()
    assert [(r.k, r.clusters) for r in sweep] == [(2, 2), (4, 4)] and sweep[1].inertia == pytest.approx(0) and sweep[0].inertia > 0
    assert len(DEFAULT_SEGMENTS) == 4


def test_approximate_figures_are_exact_on_few_rows(spark, bank):
    days = {tuple(r) for r in sketches.approx_daily_active_users(spark, bank).collect()}
    assert {(DAY.date() + dt.timedelta(days=d), *[3 if d < 3 else 2] * 2) for d in range(10)} == days
    quantiles = sketches.approx_category_quantiles(spark, bank).collect()
    assert len(quantiles) == 1 and quantiles[0][0] == "Market" and 20.0 in tuple(quantiles[0]) and 30.0 in tuple(quantiles[0])
