"""Case files and reconciliation against plain Python over made-up postings."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwatch.plans.cases import supporting_postings
from ledgerwatch.plans.reconciliation import export_file_reconciliation
from tests.brute_force import default_rule_alerts
from tests.helpers import ledger_from_csv

START, END = date(2024, 3, 1), date(2024, 3, 31)


def test_every_posting_lists_the_alerts_it_supports(spark):
    pick, rows = random.Random(8), []
    for account in (None, "a", "b", "c", "d"):
        for _ in range(80):
            amount = pick.choice([None, None, Decimal(55_000_000)])
            day = date(2024, 1, 15) + timedelta(pick.randint(0, 90))
            balance = Decimal(pick.choice([5, *[3_000_000] * 20]))
            rows.append((account, day, pick.choice([None, None, "7"]), amount, amount, balance))
    rows += rows[:40]
    alerts = default_rule_alerts(rows, START, END)
    reach = {"account_balance": 20, "cheques": 20, "in_out_behaviour": 30}
    want = []
    for row in rows:
        near = {r for a, d, r in alerts if a == row[0] and 0 <= (d - row[1]).days <= reach[r] and (r != "cheques" or row[2])}
        if near:
            want.append((*row, sorted(near)))
    assert {r for *_, rules in want for r in rules} == set(reach)
    text = "\n".join(",".join("" if v is None else str(v) for v in row) for row in rows)
    got = supporting_postings(ledger_from_csv(spark, text).repartition(3), START, END)
    got = got.select("account_id", "value_date", "cheque_no", "withdrawal", "deposit", "balance", "rule_ids").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((*r[:3], *(v if v is None else v.quantize(Decimal("0.01")) for v in r[3:6]), r[6]) for r in want), key=repr)


def test_nearest_balances_and_ties(spark):
    columns = "export_file string, account_id string, booking_date string, balance decimal(18,2), withdrawal decimal(18,2), deposit decimal(18,2)"
    lines = [
        ("f", "a", "2025-01-02", 100, 10, None),  # may have opened at 110
        ("f", "a", "2025-01-02", 90, None, 0),  # or at 90
        ("f", "a", "2025-03-01", 70, 20, None),
        ("f", "a", "2025-03-01", 70, 20, None),
        ("f", "b", "2025-04-01", 5, None, None),
        ("g", "", "2025-01-01", 1, None, None),
        ("g", "a", None, 1, None, None),
    ]
    lines = spark.createDataFrame([(*r[:3], *(None if v is None else Decimal(v) for v in r[3:])) for r in lines], columns)
    lines = lines.withColumn("booking_date", F.to_date("booking_date"))
    books = [("a", 100, 70), ("a", 100, 70), ("a", 500, None), ("a", None, 60), ("c", 1, 1)]
    books = spark.createDataFrame([(a, *(None if v is None else Decimal(v) for v in vs)) for a, *vs in books], "account_id string, opening_balance decimal(18,2), closing_balance decimal(18,2)")
    got = export_file_reconciliation(lines, books.withColumn("quarter_start", F.lit("2025-01-01").cast("date")))
    assert got.columns == ["export_file", "account_id", "quarter_start", "file_opening", "ledger_opening", "file_closing", "ledger_closing", "agrees"]
    plain = {(r[0], r[1], *(None if v is None else int(v) for v in r[3:7]), r[7]) for r in got.collect()}
    assert plain == {("f", "a", 90, 100, 70, 70, False), ("f", "b", 5, None, 5, None, False), ("g", None, None, None, None, None, False)}
