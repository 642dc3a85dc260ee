"""Balance continuity, flow anomalies and behaviour segments on small made-up ledgers."""

from __future__ import annotations

import os
from datetime import date, timedelta
from decimal import Decimal
from ledgerwatch.schema import LEDGER_SCHEMA


def _row(account, day, withdrawal, deposit, balance):
    return (account, day, "x", None, day, withdrawal, deposit, balance)


def _ledger_rows(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "ledger_entries.parquet")).collect()


def test_dormant_reactivations_boundaries(spark):
    from ledgerwatch.plans.reports import dormant_reactivations

    d0 = date(2021, 1, 1)
    rows = [
        _row("a", d0, None, Decimal("5.00"), Decimal("5.00")),
        # Exactly 180 silent days and exactly the turnover: reported.
        _row("a", d0 + timedelta(days=180), Decimal("400000.00"), Decimal("600000.00"), Decimal("5.00")),
        _row("b", d0, None, Decimal("5.00"), Decimal("5.00")),
        # 179 days: too short.
        _row("b", d0 + timedelta(days=179), None, Decimal("2000000.00"), Decimal("5.00")),
        _row(None, d0, None, Decimal("5.00"), Decimal("5.00")),
        # Long gap but one cent short of the turnover.
        _row(None, d0 + timedelta(days=400), None, Decimal("999999.99"), Decimal("5.00")),
    ]
    got = [(r.account_id, r.value_date, r.gap_days) for r in dormant_reactivations(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()]
    assert got == [("a", d0 + timedelta(days=180), 180)]
