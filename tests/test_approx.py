"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math
import os
from datetime import date

from pyspark.sql import functions as F

from ledgerwatch.plans.approx import approx_alerting_accounts_per_month, approx_heavy_accounts, approx_turnover_percentiles
from ledgerwatch.plans.monitoring import month_bucket, monitor_history
from ledgerwatch.schema import LEDGER_SCHEMA


def _ledger(spark, scale_dir):
    return spark.read.parquet(os.path.join(scale_dir, "ledger_entries.parquet"))


def test_alerting_accounts_exact_when_small(spark, medium_dir):
    alerts = monitor_history(_ledger(spark, medium_dir), date(2024, 12, 31))
    exact = {
        r.year_month: r.n
        for r in alerts.groupBy(month_bucket().alias("year_month")).agg(F.countDistinct(F.struct("account_id")).alias("n")).collect()
    }
    got = {r.year_month: r.accounts_estimate for r in approx_alerting_accounts_per_month(alerts).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.06 * n


def test_null_account_counts_as_one(spark):
    alerts = spark.createDataFrame(
        [(None, date(2021, 1, 1), "r"), ("a", date(2021, 1, 2), "r"), (None, date(2021, 1, 3), "r")],
        "account_id string, value_date date, rule_id string",
    )
    assert approx_alerting_accounts_per_month(alerts).first().accounts_estimate == 2


def test_turnover_percentiles_within_rank_tolerance(spark, small_dir):
    ledger = _ledger(spark, small_dir)
    got = {r.account_id: r for r in approx_turnover_percentiles(ledger).collect()}
    daily = (
        ledger.where("value_date IS NOT NULL")
        .groupBy("account_id", "value_date")
        .agg(F.sum("deposit").alias("d"), F.sum("withdrawal").alias("w"))
        .where("d IS NOT NULL OR w IS NOT NULL")
        .select("account_id", (F.coalesce("d", F.lit(0)) + F.coalesce("w", F.lit(0))).alias("t"))
    )
    values = {}
    for r in daily.collect():
        values.setdefault(r.account_id, []).append(r.t)
    for account, ts in values.items():
        ts.sort()
        n = len(ts)
        assert got[account].days == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = max(1, math.ceil(p * n))
            low, high = ts[max(0, rank - 1 - math.ceil(0.01 * n))], ts[min(n - 1, rank - 1 + math.ceil(0.01 * n))]
            assert low <= getattr(got[account], name) <= high


def test_heavy_accounts_bounds_with_a_hot_account(spark):
    # Made-up postings: one account holds a third of all rows, NULL accounts
    # hold 2%, and 1,000 others share the rest.
    rows = [("hot", None)] * 3000 + [(None, None)] * 180 + [(f"acc{i % 1000}", None) for i in range(5820)]
    ledger = spark.createDataFrame([(a, None, None, None, None, None, None, None) for a, _ in rows], LEDGER_SCHEMA)
    got = {r.account_id: r.postings_estimate for r in approx_heavy_accounts(ledger.repartition(7), counters=200).collect()}
    total = len(rows)
    assert "hot" in got and None in got
    assert abs(got["hot"] - 3000) <= total / 201 and abs(got[None] - 180) <= total / 201
    assert all(a in ("hot", None) for a in got)


def test_heavy_accounts_on_the_ledger(spark, small_dir):
    ledger = _ledger(spark, small_dir)
    total = ledger.count()
    exact = {r.account_id: r["count"] for r in ledger.groupBy("account_id").count().collect()}
    got = {r.account_id: r.postings_estimate for r in approx_heavy_accounts(ledger).collect()}
    for account, n in exact.items():
        if n >= 0.01 * total:
            assert account in got
        if n < 0.005 * total:
            assert account not in got
    for account, est in got.items():
        assert abs(est - exact[account]) <= 0.001 * total
