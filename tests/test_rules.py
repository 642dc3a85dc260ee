"""Default and custom rules on small ledgers with known alerts."""

from __future__ import annotations

import random
import time
from datetime import date, timedelta
from decimal import Decimal

import pytest
from ledgerwatch.operators.rules import (
    CHEQUES,
    DEFAULT_RULES,
    IN_OUT,
    MIN_BALANCE,
    TXN_COUNT,
    RuleSpec,
    score_rule,
    score_rules,
)
from ledgerwatch.operators.steps import score_user_rule, split_payments
from ledgerwatch.plans.monitoring import monitor_date, monitor_history, monthly_overview
from tests.brute_force import rule_alerts
from tests.helpers import alert_set, ledger_from_csv

# account,value_date,cheque_no,withdrawal,deposit,balance,expected alerts joined by '+'
EDGE_CASES = """
bal_exact,2021-01-04,,,,1000000.00,account_balance
bal_under,2021-01-04,,,,999999.99,
bal_edge,2021-01-01,,,,10.00,
bal_edge,2021-01-21,,,,2000000.00,
bal_edge,2021-01-22,,,,2000000.00,account_balance
bal_same_day,2021-01-04,,,,2000000.00,
bal_same_day,2021-01-04,,,,10.00,
bal_null,2021-01-04,,,,2000000.00,account_balance
bal_null,2021-01-05,,,,,account_balance
bal_dst,2021-10-20,,,,10.00,
bal_dst,2021-11-09,,,,2000000.00,
chq_repeat,2021-01-01,77,5.00,,0.00,
chq_repeat,2021-01-02,77,5.00,,0.00,
chq_repeat,2021-01-02,77,5.00,,0.00,
chq_repeat,2021-01-03,77,,5.00,0.00,
chq_repeat,2021-01-04,77,5.00,,0.00,cheques
chq_repeat,2021-01-05,,5.00,,0.00,
io_exact,2021-01-04,,100000000.00,99000000.00,0.00,in_out_behaviour
io_cent_under,2021-01-04,,100000000.00,98999999.99,0.00,
io_rounding,2021-01-04,,100000000.99,99000000.98,0.00,
io_lopsided,2021-01-04,,1.00,100000000.00,0.00,in_out_behaviour
io_zero_out,2021-01-04,,0.00,200000000.00,0.00,
io_null_out,2021-01-04,,,200000000.00,0.00,
io_edge,2021-01-01,,,60000000.00,0.00,
io_edge,2021-01-31,,60000000.00,,0.00,in_out_behaviour
io_edge,2021-02-01,,1.00,,0.00,
two_rules,2021-01-04,,70000000.00,70000000.00,2000000.00,account_balance+in_out_behaviour
null_date,,,,,10.00,
null_date,2021-01-04,,,,2000000.00,account_balance
,2021-01-04,,,,2000000.00,account_balance
"""


def _expected(text: str) -> set[tuple]:
    out = set()
    for line in text.strip().splitlines():
        f = line.split(",")
        for rule in filter(None, f[6].split("+")):
            out.add((f[0] or None, f[1], rule))
    return out


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam"])
def test_edge_cases(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ledger = ledger_from_csv(spark, EDGE_CASES)
        got = alert_set(score_rules(ledger, DEFAULT_RULES, date(2020, 1, 1), date(2022, 12, 31)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == _expected(EDGE_CASES)


# Made-up postings: K keeps money, M writes cheques, P passes money on after exactly 30 days.
SAVER_CHEQUES_PASS_THROUGH = """
K,2020-03-02,,,70.00,1200000.00
K,2020-03-30,,35.50,,1000000.00
K,2020-04-10,,600000.00,,400000.00
M,2020-05-04,000711,12.00,,-3.00
M,2020-05-04,000712,19.00,,-3.00
M,2020-05-11,000713,8.00,,-3.00
M,2020-05-20,000714,31.00,,-3.00
M,2020-05-24,000715,2.00,,-3.00
M,2020-05-25,000716,2.00,,-3.00
P,2020-07-01,,,80000000.00,7.00
P,2020-07-31,,80000000.00,,7.00
P,2020-08-01,,90000000.00,,7.00
"""


def test_each_default_rule_over_a_year(spark):
    ledger = ledger_from_csv(spark, SAVER_CHEQUES_PASS_THROUGH)
    alerts = monitor_history(ledger, date(2021, 6, 30))
    assert alert_set(alerts) == {
        ("K", "2020-03-02", "account_balance"),
        ("K", "2020-03-30", "account_balance"),
        ("M", "2020-05-24", "cheques"),
        ("P", "2020-07-31", "in_out_behaviour"),
    }
    assert [tuple(r) for r in monthly_overview(alerts).collect()] == [("2020-03", 2), ("2020-05", 1), ("2020-07", 1)]
    assert alert_set(monitor_date(ledger, "24-05-2020")) == {("M", "2020-05-24", "cheques")}


def test_a_rule_of_the_users_own(spark):
    ledger = ledger_from_csv(spark, SAVER_CHEQUES_PASS_THROUGH)
    by_amount = score_user_rule(ledger, split_payments(), "split", date(2020, 1, 1), date(2020, 12, 31), "CHQ")
    assert alert_set(by_amount) == {("M", "2020-05-25", "split")}
    round_sums = score_user_rule(ledger, lambda rows: rows.where("deposit % 10 = 0"), "round", date(2020, 4, 1), date(2020, 12, 31))
    assert alert_set(round_sums) == {("P", "2020-07-01", "round")}


def test_another_transaction_type_keeps_all_postings(spark):
    ledger = ledger_from_csv(spark, SAVER_CHEQUES_PASS_THROUGH)
    rule = RuleSpec("atm", TXN_COUNT, transaction_type="ATM", threshold_count=2)
    assert alert_set(score_rules(ledger, [rule], date(2020, 1, 1), date(2020, 12, 31))) == {("M", "2020-05-04", "atm")}


def test_a_thousand_rules_are_scored_at_once(spark, monkeypatch):
    pick = random.Random(9)
    rows = []
    for _ in range(60):
        amounts = (pick.choice([None, Decimal(pick.randint(-3, 9))]) for _ in range(3))
        rows.append((pick.choice([None, "a"]), date(2021, 1, 1) + timedelta(pick.randint(0, 40)), pick.choice([None, "1"]), *amounts))
    ledger = ledger_from_csv(spark, "\n".join(",".join("" if v is None else str(v) for v in r) for r in rows))
    rules = []
    for i in range(1001):
        common = {"window_days": pick.choice([None, 0, 3, 20]), "transaction_type": pick.choice([None, "CHQ"])}
        amount, ratio = Decimal(pick.randint(-300, 900)) / 100, Decimal(pick.randint(-100, 300)) / 100
        metric = pick.choice([MIN_BALANCE, TXN_COUNT, IN_OUT])
        if i % 100 == 0:
            ratio += Decimal("0.00000001")  # more digits than the table of rules holds
        rules.append(RuleSpec(f"r{i}", metric, threshold_amount=amount, threshold_ratio=ratio, threshold_count=pick.randint(0, 9), **common))
    start, end = date(2021, 1, 10), date(2021, 2, 5)
    want = set().union(*(rule_alerts(rows, r, start, end) for r in rules))
    begun = time.monotonic()
    assert {tuple(r) for r in score_rules(ledger, rules, start, end).collect()} == want
    assert time.monotonic() - begun < 60 and len({r for *_, r in want}) > 500
    monkeypatch.setattr("ledgerwatch.operators.rules.KINDS_PER_PASS", 5)
    assert {tuple(r) for r in score_rules(ledger, rules, start, end).collect()} == want


def test_history_excludes_future_alerts(spark):
    ledger = ledger_from_csv(spark, "X,2021-01-04,,,,2000000.00\nX,2040-01-04,,,,2000000.00")
    assert alert_set(monitor_history(ledger, date(2030, 1, 1))) == {("X", "2021-01-04", "account_balance")}


def test_later_rows_do_not_change_a_day(spark):
    ledger = ledger_from_csv(spark, "X,2021-01-04,,,,2000000.00\nX,2021-01-05,,,,10.00")
    assert alert_set(monitor_date(ledger, "4-1-2021")) == {("X", "2021-01-04", "account_balance")}


def test_monitor_date_rejects_bad_text(spark):
    ledger = ledger_from_csv(spark, "X,2021-01-04,,,,2000000.00")
    with pytest.raises(ValueError):
        monitor_date(ledger, "2021-01-04")


def test_custom_rules(spark):
    ledger = ledger_from_csv(
        spark,
        """
busy,2021-01-04,,1.00,,0.00
busy,2021-01-04,,1.00,,0.00
busy,2021-01-04,,1.00,,0.00
busy,2021-01-05,,1.00,,0.00
chq,2021-01-01,1,1.00,,0.00
chq,2021-01-07,2,1.00,,0.00
chq,2021-01-08,,1.00,,0.00
neg,2021-01-04,,,,-600000.00
""",
    )
    busy = RuleSpec("busy_day", TXN_COUNT, window_days=None, threshold_count=3)
    assert alert_set(score_rule(ledger, busy)) == {("busy", "2021-01-04", "busy_day")}
    dense = RuleSpec("cheques_dense", TXN_COUNT, window_days=6, transaction_type="CHQ", threshold_count=2)
    assert alert_set(score_rule(ledger, dense)) == {("chq", "2021-01-07", "cheques_dense")}
    low = RuleSpec("low", MIN_BALANCE, window_days=0, threshold_amount="-700000")
    assert ("neg", "2021-01-04", "low") in alert_set(score_rule(ledger, low))
    fast = RuleSpec("fast", IN_OUT, window_days=7, threshold_amount=1, threshold_ratio=0.5)
    assert alert_set(score_rule(ledger, fast)) == set()


def test_cheque_alert_needs_a_cheque_that_day(spark):
    ledger = ledger_from_csv(
        spark,
        "\n".join(f"X,2021-01-0{i},{i},1.00,,0.00" for i in range(1, 6)) + "\nX,2021-01-06,,1.00,,0.00",
    )
    got = alert_set(score_rule(ledger, CHEQUES))
    assert got == {("X", "2021-01-05", "cheques")}


@pytest.mark.parametrize(
    "kwargs",
    [
        dict(rule_id="r", metric="median"),
        dict(rule_id="r", metric=MIN_BALANCE),
        dict(rule_id="r", metric=TXN_COUNT),
        dict(rule_id="r", metric=IN_OUT, threshold_amount=1),
        dict(rule_id="r", metric=TXN_COUNT, threshold_count=1, window_days=-1),
    ],
)
def test_invalid_rules_are_refused(kwargs):
    with pytest.raises(ValueError):
        RuleSpec(**kwargs)
