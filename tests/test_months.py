"""Tables stored in parts: only the parts of a write change, and a stopped job can go on. All postings are made up."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans.months import month_history, refresh_ledger_months, start_ledger_months
from ledgerwatch.sources.storage import new_table_dir
from tests.helpers import ledger_from_csv

LANDED = {"2025-05-01": "a,2025-04-20,,1,,1\na,2024-12-31,,1,,1", "2025-05-02": "b,2025-04-21,,2,,1\nb,,,2,,1"}


@pytest.fixture
def job(spark):
    ledger = ledger_from_csv(spark, "a,2024-12-30,,5,,1\na,2024-11-30,,5,,1\nc,,,5,,1")
    landed = [ledger_from_csv(spark, text).withColumn("landed_at", F.lit(night + " 23:30:00").cast("timestamp")) for night, text in LANDED.items()]
    path = new_table_dir(spark, "months")
    return path, ledger, landed[0].union(landed[1]), [date.fromisoformat(n) for n in LANDED]


def stored(path: str) -> set[str]:
    return {os.path.join(folder, f) for folder, _, files in os.walk(path.removeprefix("file:")) for f in files if f.endswith(".parquet") and "year_month=" in folder}


def test_nights_replace_only_their_months(spark, job):
    path, ledger, lines, nights = job
    table = start_ledger_months(spark, path, ledger)
    before = stored(path)
    assert set(refresh_ledger_months(table, lines, nights[:1])) == {"2025-04", "2024-12"}
    kept = {f for f in before if "2024-12" not in f}
    assert kept < stored(path) and not (before - kept) & stored(path)  # the replaced month is gone, others are untouched

    again = start_ledger_months(spark, path, ledger)  # another process goes on
    assert set(refresh_ledger_months(again, lines, nights)) == {"2025-04", None}
    files = stored(path)
    assert refresh_ledger_months(again, lines, nights) == [] and stored(path) == files
    history = {r[0]: (r["rows"], r["versions"], str(r["last_changed"])) for r in month_history(again).collect()}
    assert history == {
        "2024-11": (1, 1, "None"),
        "2024-12": (2, 2, "2025-05-01"),
        "2025-04": (2, 2, "2025-05-02"),
        None: (2, 2, "2025-05-02"),
    }
    columns = ledger.columns
    assert sorted(map(repr, again.read().select(columns).collect())) == sorted(map(repr, ledger.union(lines.select(columns)).collect()))


def test_a_write_without_its_list_changes_nothing(spark, job, monkeypatch):
    path, ledger, lines, nights = job
    table = start_ledger_months(spark, path, ledger)
    before = sorted(map(repr, table.read().collect()))

    def stop(listed):
        raise OSError("stopped")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(table, "_publish", stop)
        refresh_ledger_months(table, lines, nights)
    assert sorted(map(repr, table.read().collect())) == before
    refresh_ledger_months(table, lines, nights)
    assert table.read().count() == 7


def test_a_few_new_lines_leave_the_lines_of_a_large_month_as_they_are(spark):
    path = new_table_dir(spark, "months")
    table = start_ledger_months(spark, path, ledger_from_csv(spark, "\n".join(f"a,2025-04-{day},,1,,1" for day in range(10, 18))))
    before = stored(path)
    landed = [f"2025-05-0{i}" for i in range(1, 9)]
    lines = ledger_from_csv(spark, "b,2025-04-20,,2,,1")
    lines = lines.withColumn("landed_at", F.explode(F.array(*(F.lit(f"{night} 00:00:00").cast("timestamp") for night in landed))))
    for i, night in enumerate(landed, 1):
        assert before <= stored(path)  # fewer lines than the month had leave its file in place
        assert refresh_ledger_months(table, lines, [date.fromisoformat(night)]) == ["2025-04"]
        assert table.read().count() == 8 + i
    assert len(stored(path)) == 1 and not before & stored(path)  # as many new lines as it had: replaced
    assert [tuple(r) for r in month_history(table).collect()] == [("2025-04", 16, 9, date(2025, 5, 8))]
