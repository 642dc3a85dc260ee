"""Physical plans: one scan with pushed-down dates, one shuffle pair, one window operator, no Python."""

from __future__ import annotations

import re

from ledgerwatch.jobs import ledger as jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_monitor_period_plan(spark, small_dir):
    df = jobs.monitor_period(spark, small_dir)
    text = _formatted(df)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert re.search(r"PushedFilters: \[IsNotNull\(value_date\), GreaterThanOrEqual\(value_date,2022-12-02\), LessThanOrEqual\(value_date,2023-12-31\)\]", text)
    # Only the columns the rules read reach the scan.
    assert "ReadSchema: struct<account_id:string,cheque_no:string,value_date:date,withdrawal:decimal(18,2),deposit:decimal(18,2),balance:decimal(18,2)>" in text
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_catalogue_scoring_uses_one_window_operator(spark, small_dir):
    plan = _plan(jobs.score_rule_catalog(spark, small_dir))
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_sweeps_use_one_window_operator(spark, small_dir):
    for df in (jobs.lookback_sweep_cheques(spark, small_dir), jobs.threshold_sweep_balance(spark, small_dir)):
        assert len(re.findall(r"\bWindow \[", _plan(df))) == 1


def test_reports_run_without_python(spark, small_dir):
    for df in (jobs.account_alert_profile(spark, small_dir), jobs.alert_evidence(spark, small_dir)):
        assert "Python" not in _formatted(df)
