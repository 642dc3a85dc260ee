"""Plain-Python statement of the default rules over single postings, for comparison."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal


def default_rule_alerts(rows: list[tuple], start: date, end: date) -> set[tuple]:
    """rows: (account_id, value_date, cheque_no, withdrawal, deposit, balance)."""
    by_account = defaultdict(list)
    for r in rows:
        if r[1] is not None:
            by_account[r[0]].append(r)
    out = set()
    for account, postings in by_account.items():
        for day in {p[1] for p in postings}:
            if not start <= day <= end:
                continue
            w20 = [p for p in postings if day - timedelta(days=20) <= p[1] <= day]
            w30 = [p for p in postings if day - timedelta(days=30) <= p[1] <= day]
            balances = [p[5] for p in w20 if p[5] is not None]
            if balances and min(balances) >= Decimal(1_000_000):
                out.add((account, day, "account_balance"))
            cheques_today = [p for p in postings if p[1] == day and p[2] is not None]
            if cheques_today and len([p for p in w20 if p[2] is not None]) >= 5:
                out.add((account, day, "cheques"))
            deps = [p[4] for p in w30 if p[4] is not None]
            wds = [p[3] for p in w30 if p[3] is not None]
            if deps and wds:
                d, w = sum(deps), sum(wds)
                if w != 0 and d / w >= Decimal("0.99") and d + w >= Decimal(100_000_000):
                    out.add((account, day, "in_out_behaviour"))
    return out


def rule_alerts(rows: list[tuple], rule, start: date, end: date) -> set[tuple]:
    """Alerts of any RuleSpec over single postings, stated plainly."""
    by_account = defaultdict(list)
    for r in rows:
        if r[1] is not None and (rule.transaction_type != "CHQ" or r[2] is not None):
            by_account[r[0]].append(r)
    n = rule.window_days or 0
    out = set()
    for account, postings in by_account.items():
        for day in {p[1] for p in postings}:
            if not start <= day <= end:
                continue
            window = [p for p in postings if day - timedelta(days=n) <= p[1] <= day]
            if rule.metric == "min_balance":
                balances = [p[5] for p in window if p[5] is not None]
                hit = bool(balances) and min(balances) >= rule.threshold_amount
            elif rule.metric == "txn_count":
                hit = len(window) >= rule.threshold_count
            else:
                deps = [p[4] for p in window if p[4] is not None]
                wds = [p[3] for p in window if p[3] is not None]
                hit = False
                if deps and wds:
                    d, w = sum(deps), sum(wds)
                    hit = w != 0 and d / w >= rule.threshold_ratio and d + w >= rule.threshold_amount
            if hit:
                out.add((account, day, rule.rule_id))
    return out
