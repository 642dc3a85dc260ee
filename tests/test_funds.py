"""Matching withdrawals to the deposits that paid for them, against a plain queue of deposits."""

from __future__ import annotations

import random
from collections import Counter, deque
from datetime import date, timedelta
from decimal import Decimal

from ledgerwatch.operators.funds import trace_pass_through_funds
from tests.helpers import ledger_from_csv


def queue_of_deposits(rows: list[tuple]) -> dict[tuple, Decimal]:
    """rows: (account, day, deposit, withdrawal)."""
    matched = Counter()
    for account in {r[0] for r in rows}:
        left = deque()
        for day in sorted({r[1] for r in rows if r[0] == account}):
            today = [r for r in rows if r[:2] == (account, day)]
            left += [[day, r[2]] for r in today if r[2] and r[2] > 0]
            owed = sum(r[3] for r in today if r[3] and r[3] > 0)
            while owed and left:
                part = min(owed, left[0][1])
                matched[account, left[0][0], day] += part
                owed -= part
                left[0][1] -= part
                if not left[0][1]:
                    left.popleft()
    return dict(matched)


def test_matches_equal_a_queue_of_deposits(spark):
    pick = random.Random(11)
    rows = []
    for account in [None, *(f"a{i}" for i in range(60))]:
        for _ in range(pick.randint(1, 60)):
            day = date(2024, 1, 1) + timedelta(pick.randint(0, 40))
            deposit, withdrawal = (pick.choice([None, None, Decimal(pick.choice([-5, 0, 1, 2, 10, 99])) / 4]) for _ in "dw")
            rows.append((account, day, deposit, withdrawal))
    text = "\n".join(f"{a or ''},{d},,{'' if w is None else w},{'' if i is None else i},1" for a, d, i, w in rows)
    got = trace_pass_through_funds(ledger_from_csv(spark, text).repartition(4)).collect()
    assert all(r["days_held"] == (r["withdrawal_date"] - r["deposit_date"]).days for r in got)
    assert {tuple(r)[:3]: r["amount"] for r in got} == queue_of_deposits(rows)
    assert len(got) == len({tuple(r)[:3] for r in got})


def test_older_funds_are_never_matched_to_later_deposits(spark):
    text = "a,2024-01-01,,50,,1\na,2024-01-02,,,30,1\na,2024-01-03,,10,,1\na,2024-01-03,,5,,1\na,,,7,7,1"
    got = trace_pass_through_funds(ledger_from_csv(spark, text)).collect()
    assert [tuple(map(str, r)) for r in got] == [("a", "2024-01-02", "2024-01-03", "15.00", "1")]
