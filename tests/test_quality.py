"""Export quality reports on small made-up export lines."""

from __future__ import annotations

from datetime import date, datetime, timezone

from ledgerwatch.plans.quality import duplicate_lines_report, export_quality_report, late_files_report

COLUMNS = (
    "export_file string, account_no string, txn_date string, details string, chq_no string, value_date string, "
    "withdrawal_amt string, deposit_amt string, balance_amt string, filler string, landed_at timestamp"
)


def _line(file, value_date, landed, account="1'", amount="1,00"):
    return (file, account, value_date, "x", None, value_date, amount, None, "5,00", ".", landed)


def test_late_files_boundaries(spark):
    utc = timezone.utc
    lines = spark.createDataFrame(
        [
            # Latest value date 1 March; landed on 11 March: lag 10, allowed.
            _line("on_time.csv", "1-Mar-25", datetime(2025, 3, 11, 23, 59, tzinfo=utc)),
            # Landed 00:30 UTC on 12 March: lag 11, late.
            _line("late.csv", "1-Mar-25", datetime(2025, 3, 12, 0, 30, tzinfo=utc)),
            _line("late.csv", "bad date", datetime(2025, 3, 12, 0, 30, tzinfo=utc)),
            # No readable value date: left out.
            _line("undated.csv", "2025-03-01", datetime(2025, 9, 1, tzinfo=utc)),
        ],
        COLUMNS,
    )
    for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [(r.export_file, r.max_value_date, r.lag_days) for r in late_files_report(lines, 10).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [("late.csv", date(2025, 3, 1), 11)], zone


def test_quality_counts_and_duplicates(spark):
    landed = datetime(2025, 4, 1, tzinfo=timezone.utc)
    lines = spark.createDataFrame(
        [
            _line("a.csv", "1-Mar-25", landed),
            _line("a.csv", "1-Mar-25", landed),
            _line("b.csv", "1-Mar-25", landed),
            _line("a.csv", "31-Feb-25", landed, account=" ' ", amount="NaN"),
            ("a.csv", "Account No", "DATE", "TRANSACTION DETAILS", "CHQ.NO.", "VALUE DATE", "WITHDRAWAL AMT", "DEPOSIT AMT", "BALANCE AMT", ".", landed),
        ],
        COLUMNS,
    )
    report = {r.export_file: r for r in export_quality_report(lines).collect()}
    a = report["a.csv"]
    assert (a.lines, a.bad_account, a.bad_date, a.bad_amount, a.header_lines) == (4, 1, 2, 2, 1)
    assert (a.min_value_date, a.max_value_date) == (date(2025, 3, 1), date(2025, 3, 1))
    dupes = duplicate_lines_report(lines).collect()
    assert [(r.occurrences, r.files) for r in dupes] == [(3, 2)]
