"""Dedupe laws, plan shape and a streaming aggregate that equals its batch form."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import quality as qo
from ledgerlens.plans import features, reporting
from ledgerlens.sources import read_table
from ledgerlens.streaming import jobs


def test_dedupe_laws(spark, sf_dir):
    ledger = read_table(spark, sf_dir, "ledger")
    dup = qo.duplicate_load_report(ledger)
    out = qo.ledger_dedupe(ledger)
    extra = dup.agg(F.sum(F.col("copies") - 1)).collect()[0][0] or 0
    assert out.count() == ledger.count() - extra
    assert qo.duplicate_load_report(out).count() == 0


def test_core_queries_run_in_the_jvm(spark, sf_dir):
    for q in (features.customer_features, reporting.admin_dashboard, reporting.recent_transactions):
        plan = q(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_newest_rows_are_limited_before_the_shuffle(spark, sf_dir):
    plan = reporting.recent_transactions(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_daily_spend_stream_equals_batch(spark, sf_dir, tmp_path):
    ledger = read_table(spark, sf_dir, "ledger")
    landing = str(tmp_path / "landing")
    for i in range(3):
        ledger.filter(F.pmod(F.col("id"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(ledger.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = jobs.start_daily_spend(stream, str(tmp_path / "sink"), str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    got = jobs.read_daily_spend(spark, str(tmp_path / "sink"))
    want = jobs.daily_spend_stream(ledger)
    diff = got.join(want, ["user_id", "day"], "full_outer").filter(
        (F.abs(got["debit"] - want["debit"]) > 1e-6) | (got["rows"] != want["rows"]) | got["rows"].isNull()
        | want["rows"].isNull())
    assert diff.count() == 0
