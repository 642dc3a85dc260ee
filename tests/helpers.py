"""Small typed ledgers built inside tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from ledgerwatch.schema import LEDGER_SCHEMA


def d(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def m(text: str | None) -> Decimal | None:
    return Decimal(text) if text else None


def ledger_from_csv(spark, text: str):
    """Build a typed ledger from lines 'account,value_date,cheque_no,withdrawal,deposit,balance[,…]'.

    Empty fields are NULL; extra trailing fields are ignored.
    """
    rows = []
    for line in text.strip().splitlines():
        f = line.split(",")
        account, value_date, cheque, withdrawal, deposit, balance = f[:6]
        rows.append(
            (
                account or None,
                d(value_date),
                "posting",
                cheque or None,
                d(value_date),
                m(withdrawal),
                m(deposit),
                m(balance),
            )
        )
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def alert_set(df) -> set[tuple]:
    return {(r.account_id, r.value_date.isoformat(), r.rule_id) for r in df.collect()}
