"""What-if sweeps and threshold calibration against plain counting."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwatch.operators.daily import daily_account_summary
from ledgerwatch.operators.windows import trailing_window
from ledgerwatch.plans.whatif import calibrate_balance_threshold, lookback_sweep_cheques, threshold_sweep_balance

START, END = date(2023, 1, 1), date(2023, 12, 31)


def _ledger(spark, d):
    return spark.read.parquet(os.path.join(d, "ledger_entries.parquet"))


def _minimums(spark, d):
    daily = daily_account_summary(_ledger(spark, d))
    m = daily.select("value_date", F.min("min_balance").over(trailing_window(20)).alias("m"))
    return [r.m for r in m.where(F.col("value_date").between(START, END)).collect() if r.m is not None]


def test_calibration_matches_a_grid_search(spark, medium_dir):
    ms = _minimums(spark, medium_dir)
    for budget in (0, 50, 400, 10_000):
        got = calibrate_balance_threshold(_ledger(spark, medium_dir), START, END, budget=budget).first()
        expected = None
        for i in range(0, 100_001):
            t = Decimal(i * 10_000)
            n = sum(1 for m in ms if m >= t)
            if n <= budget:
                expected = (t, n)
                break
        if expected is None:
            assert got.threshold is None
        else:
            assert (got.threshold, got.alerts) == expected


def test_sweeps_follow_their_laws(spark, medium_dir):
    balance = {(r.threshold, r.lookback_days): r.alerts for r in threshold_sweep_balance(_ledger(spark, medium_dir), START, END).collect()}
    assert len(balance) == 20
    thresholds = sorted({t for t, _ in balance})
    lookbacks = sorted({n for _, n in balance})
    for n in lookbacks:
        counts = [balance[(t, n)] for t in thresholds]
        assert counts == sorted(counts, reverse=True)
    for t in thresholds:
        counts = [balance[(t, n)] for n in lookbacks]
        assert counts == sorted(counts, reverse=True)
    cheques = {(r.lookback_days, r.min_count): r.alerts for r in lookback_sweep_cheques(_ledger(spark, medium_dir), START, END).collect()}
    assert len(cheques) == 156
    for k in range(3, 9):
        counts = [cheques[(n, k)] for n in range(5, 31)]
        assert counts == sorted(counts)
    for n in range(5, 31):
        counts = [cheques[(n, k)] for k in range(3, 9)]
        assert counts == sorted(counts, reverse=True)
