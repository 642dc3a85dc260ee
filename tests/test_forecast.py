"""The forecast of next month's alerts: its quality on a month that lies ahead, and what it may look at."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import forecast
from ledgerwatch.plans.monitoring import monitor_period
from tests.helpers import ledger_from_csv

MONTH = date(2024, 12, 1)


def test_better_than_shares_in_the_month_ahead(spark):
    ledger = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "ledger_entries.parquet"))
    found = forecast.forecast_alerts(ledger, MONTH)
    alerted = monitor_period(ledger, MONTH, date(2024, 12, 31)).select("account_id").distinct()
    months = forecast.account_months(ledger, MONTH)
    shares = forecast._by_shares(months.where("next_alerted is not null"), months.where("next_alerted is null"))
    assert found.model_loss < 0.95 * found.shares_loss
    assert forecast.loss(found.chances, alerted) < 0.95 * forecast.loss(shares, alerted)


def test_only_what_was_known_counts(spark, small_dir):
    ledger = spark.read.parquet(os.path.join(small_dir, "ledger_entries.parquet"))
    known = ledger.where((F.col("booking_date") < MONTH) & (F.col("value_date") < MONTH))
    rows = lambda df: sorted((r[0] or "", round(r[1], 9)) for r in forecast.forecast_alerts(df, MONTH).chances.collect())
    got = rows(ledger)
    assert got == rows(known)
    active = known.where(F.col("value_date") >= "2024-11-01").select("account_id").distinct().collect()
    assert [a for a, _ in got] == sorted(r[0] or "" for r in active)
    assert all(0 <= p <= 1 for _, p in got)


def test_months_and_their_labels(spark):
    # a has a high balance in March only; the account without a number is one account.
    text = "a,2024-02-10,,,5,10\na,2024-03-30,,,5,2000000\na,2024-05-02,,,5,10\n,2024-03-01,,,5,10\n,2024-04-01,,,5,3000000\n,2024-04-30,,,5,3000000"
    months = forecast.account_months(ledger_from_csv(spark, text), date(2024, 5, 1))
    got = {(r.account_id, r.month % 12 + 1): (r.alerted, r.next_alerted) for r in months.collect()}
    assert got == {("a", 2): (0, 1), ("a", 3): (1, 0), (None, 3): (0, 1), (None, 4): (1, None)}


@pytest.mark.parametrize("text", ["a,2024-06-01,,,5,10", "a,2024-04-01,,,5,10"])
def test_without_a_past(spark, text):
    found = forecast.forecast_alerts(ledger_from_csv(spark, text), date(2024, 5, 1))
    assert [tuple(r) for r in found.chances.collect()] == ([("a", 0.5)] if "-04-" in text else [])
    assert found.model_loss is None
