"""The alert register against a full history run for every night, over made-up landings."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.types import StructField, StructType, TimestampType

from ledgerwatch.plans import register
from ledgerwatch.schema import LEDGER_SCHEMA
from ledgerwatch.sources.storage import new_table_dir
from tests.brute_force import default_rule_alerts

DAY = timedelta(days=1)


def landings(seed: int) -> list[tuple]:
    """(account, value date, cheque number, withdrawal, deposit, balance, night), some landing late or for coming days."""
    pick, rows = random.Random(seed), []
    for account in (None, "a", "b", "c"):
        for _ in range(60):
            night = date(2025, 3, 1) + DAY * pick.choice([0, 3, 4, 9, 30])
            amount = pick.choice([None, Decimal(60_000_000)])
            balance = Decimal(pick.choice([2_000_000, 2_000_000, 2_000_000, 2_000_000, 5]))
            rows.append((account, night + DAY * pick.randint(-50, 6), pick.choice([None, None, "1"]), amount, amount, balance, night))
    return rows


def expected(rows: list[tuple]) -> set[tuple]:
    nights = sorted({r[6] for r in rows})
    standing = [default_rule_alerts([r[:6] for r in rows if r[6] <= n], date(1900, 1, 1), n) for n in nights]
    out = set()
    for alert in set().union(*standing):
        held = [alert in s for s in standing] + [False]
        for i, night in enumerate(nights):
            if held[i] and (i == 0 or not held[i - 1]):
                end = held.index(False, i)
                out.add((*alert, night, nights[end] if end < len(nights) else None))
    return out


def test_register_equals_a_history_run_every_night(spark):
    rows = landings(4)
    schema = StructType([*LEDGER_SCHEMA, StructField("landed_at", TimestampType())])
    late = timedelta(hours=23, minutes=50)
    typed = [
        (a, d, "posting", c, d, w, i, b, datetime(n.year, n.month, n.day, tzinfo=timezone.utc) + late) for a, d, c, w, i, b, n in rows
    ]
    lines = spark.createDataFrame(typed, schema).repartition(3).cache()
    nights = sorted({r[6] for r in rows})
    want = expected(rows)
    assert any(r[4] for r in want) and any(r[3] > r[1] + DAY * 3 for r in want)

    for steps in ([nights], [[n] for n in nights], [nights[:2], nights[:2], nights]):
        table = register.open_register(spark, new_table_dir(spark, "register"))
        for step in steps:
            register.register_nights(table, lines, step)
        assert set(map(tuple, register.standing_alerts(table).collect())) == want
    before = table._latest()
    register.register_nights(table, lines, nights)
    assert table._latest() == before  # running nights again writes nothing
