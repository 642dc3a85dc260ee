"""The reports over a handful of made-up alerts and postings, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerwatch.plans import reports
from tests.helpers import d, ledger_from_csv, m

BALANCE, CHEQUES, IN_OUT = "account_balance", "cheques", "in_out_behaviour"


@pytest.fixture(scope="module")
def alerts(spark):
    rows = [
        ("a", "2022-03-30", BALANCE),
        ("a", "2022-03-30", CHEQUES),
        ("a", "2022-04-06", BALANCE),
        ("a", "2022-04-14", BALANCE),
        ("b", "2022-03-30", CHEQUES),
        ("b", "2022-04-01", CHEQUES),
        (None, "2022-04-01", IN_OUT),
    ]
    return spark.createDataFrame([(a, d(day), r) for a, day, r in rows], "account_id string, value_date date, rule_id string")


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_months_count_alerts_and_accounts(alerts):
    assert rows(reports.alerts_by_rule_month(alerts)) == {
        ("2022-03", BALANCE, 1, 1),
        ("2022-03", CHEQUES, 2, 2),
        ("2022-04", BALANCE, 2, 1),
        ("2022-04", CHEQUES, 1, 1),
        ("2022-04", IN_OUT, 1, 1),
    }


def test_rollup_has_every_subtotal(alerts):
    assert rows(reports.alert_rollup_month_rule(alerts)) == {
        ("2022-03", BALANCE, 1),
        ("2022-03", CHEQUES, 2),
        ("2022-04", BALANCE, 2),
        ("2022-04", CHEQUES, 1),
        ("2022-04", IN_OUT, 1),
        ("2022-03", None, 3),
        ("2022-04", None, 4),
        (None, BALANCE, 3),
        (None, CHEQUES, 3),
        (None, IN_OUT, 1),
        (None, None, 7),
    }
    assert rows(reports.alert_rollup_month_rule(alerts.limit(0))) == {(None, None, 0)}


def test_days_count_each_rule(alerts):
    daily = reports.daily_alert_counts(alerts).select("value_date", "total", BALANCE, CHEQUES, IN_OUT)
    assert rows(daily) == {
        (d("2022-03-30"), 3, 1, 2, 0),
        (d("2022-04-01"), 2, 0, 1, 1),
        (d("2022-04-06"), 1, 1, 0, 0),
        (d("2022-04-14"), 1, 1, 0, 0),
    }


def test_top_accounts_are_ranked(alerts):
    assert [tuple(r) for r in reports.top_alerting_accounts(alerts, 2).orderBy("rank").collect()] == [(1, "a", 4, 3), (2, "b", 2, 2)]
    assert reports.top_alerting_accounts(alerts).count() == 3


def test_episodes_end_after_more_than_seven_days(alerts):
    assert rows(reports.alert_episodes(alerts)) == {
        ("a", BALANCE, d("2022-03-30"), d("2022-04-06"), 2),  # exactly seven days apart
        ("a", BALANCE, d("2022-04-14"), d("2022-04-14"), 1),  # eight days later
        ("a", CHEQUES, d("2022-03-30"), d("2022-03-30"), 1),
        ("b", CHEQUES, d("2022-03-30"), d("2022-04-01"), 2),
        (None, IN_OUT, d("2022-04-01"), d("2022-04-01"), 1),
    }


def test_overlaps_count_account_days(alerts):
    assert rows(reports.rule_overlap_pairs(alerts)) == {
        (BALANCE, CHEQUES, 1, 2, 2),
        (BALANCE, IN_OUT, 0, 3, 1),
        (CHEQUES, IN_OUT, 0, 3, 1),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    return ledger_from_csv(
        spark,
        """
        a,2022-03-30,000017,40.00,,-3.00
        a,2022-03-30,,,15.50,12.50
        a,2022-04-06,000017,2.25,,10.25
        c,2022-04-09,000017,1.00,,
        ,2022-04-01,,,7.00,7.00
        a,2031-01-02,,5.00,,5.25
        a,2030-05-05,,1.00,,4.25
        c,,000018,9.00,,1.00
        """.replace("        ", ""),
    )


def test_profiles_hold_accounts_without_alerts(ledger, alerts):
    assert rows(reports.account_alert_profile(ledger, alerts)) == {
        ("a", 4, 3, 1, 0, d("2022-03-30"), d("2022-04-14")),
        ("c", 1, 0, 0, 0, None, None),
        (None, 1, 0, 0, 1, d("2022-04-01"), d("2022-04-01")),
    }


def test_flows_add_up_per_month(ledger):
    flows = reports.monthly_account_flows(ledger.where("value_date < '2023-01-01'"))
    assert rows(flows) == {
        ("a", "2022-03", 2, m("15.50"), m("40.00"), 1, m("-3.00"), m("12.50")),
        ("a", "2022-04", 1, None, m("2.25"), 1, m("10.25"), m("10.25")),
        ("c", "2022-04", 1, None, m("1.00"), 1, None, None),
        (None, "2022-04", 1, m("7.00"), None, 0, m("7.00"), m("7.00")),
    }


def test_cheques_are_reused_within_an_account_only(ledger):
    assert rows(reports.cheque_number_reuse(ledger)) == {("a", "000017", 2, d("2022-03-30"), d("2022-04-06"))}


def test_future_rows_lie_after_today(ledger):
    assert rows(reports.future_dated_entries(ledger, date(2030, 5, 4))) == {("a", 2, d("2030-05-05"), d("2031-01-02"))}
    assert rows(reports.future_dated_entries(ledger, date(2030, 5, 5))) == {("a", 1, d("2031-01-02"), d("2031-01-02"))}
