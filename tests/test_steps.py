"""Single-step operators compose into the same alerts as the one-pass scorer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from ledgerwatch.operators import steps
from ledgerwatch.operators.rules import CHEQUES
from ledgerwatch.operators.windows import trailing_window
from ledgerwatch.plans.monitoring import monitor_history, monthly_overview
from tests.helpers import alert_set, ledger_from_csv

LEDGER = "\n".join(f"X,2021-01-{i:02d},{i},1.00,,0.00" for i in range(1, 8)) + "\nX,2021-01-08,,1.00,,0.00\nY,2021-02-01,5,,1.00,7.00"


def test_cheque_rule_by_hand_equals_scorer(spark):
    ledger = ledger_from_csv(spark, LEDGER)
    kept = steps.filter_transaction_type(ledger, "CHQ")
    counted = kept.withColumn("n", F.count("cheque_no").over(trailing_window(20)))
    hits = steps.filter_thresholds(counted, {"n": 5})
    by_hand = steps.tag_rule(steps.distinct_alert_days(steps.filter_period(hits, date(2021, 1, 1), date(2021, 12, 31))), "cheques")
    from ledgerwatch.operators.rules import score_rule

    assert alert_set(by_hand) == alert_set(score_rule(ledger, CHEQUES, date(2021, 1, 1), date(2021, 12, 31)))
    assert steps.filter_transaction_type(ledger, None).count() == ledger.count()


def test_counts_by_month_sorted(spark):
    ledger = ledger_from_csv(spark, LEDGER)
    alerts = monitor_history(ledger, date(2022, 1, 1))
    by_hand = [tuple(r) for r in steps.sort_by_month(steps.count_by_month(alerts)).collect()]
    assert by_hand == [tuple(r) for r in monthly_overview(alerts).collect()] == [("2021-01", 3)]


def test_thresholds_treat_null_as_failing(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 4)], "k int, v int")
    assert [r.k for r in steps.filter_thresholds(df, {"v": 5}).collect()] == [2]
    assert steps.union_alerts([df, df]).count() == 6
