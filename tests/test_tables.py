"""Versioned tables, the alert-table merge, publishing by month, quarantine and line numbers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerwatch.plans.monitoring import monitor_period
from ledgerwatch.plans.quality import number_lines, split_quarantine


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_line_numbers_in_small_chunks_match_a_plain_count(spark):
    rows = [(f"f{i % 3}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "export_file string, pos long")
    numbered = number_lines(df, F.lit("one"), F.col("pos"), chunk_rows=4)
    got = {(r.export_file, r.pos): r.line_no for r in numbered.collect()}
    expected = {}
    for f in ("f0", "f1", "f2"):
        positions = sorted(p for name, p in rows if name == f)
        expected.update({(f, p): i + 1 for i, p in enumerate(positions)})
    assert got == expected


def test_quarantine_reasons(spark):
    # Made-up export lines: one clean, one repeated header, one with several bad fields.
    lines = spark.createDataFrame(
        [
            ("f.csv", "1'", "3-Mar-21", "x", None, "3-Mar-21", None, "1,00", "5,00", ".", 0),
            ("f.csv", "Account No", "DATE", "TRANSACTION DETAILS", "CHQ.NO.", "VALUE DATE", "WITHDRAWAL AMT", "DEPOSIT AMT", "BALANCE AMT", ".", 1),
            ("f.csv", " ' ", "31-Feb-21", "x", " ", "", "NaN", " \t ", "1,2,3", None, 2),
        ],
        "export_file string, account_no string, txn_date string, details string, chq_no string, value_date string, "
        "withdrawal_amt string, deposit_amt string, balance_amt string, filler string, pos long",
    )
    clean, bad = split_quarantine(lines, F.lit("t"), F.col("pos"))
    assert clean.count() == 1
    got = {r.line_no: r.reasons for r in bad.collect()}
    assert got[2] == ["balance_amt", "deposit_amt", "txn_date", "value_date", "withdrawal_amt"]
    assert got[3] == ["account_no", "balance_amt", "filler", "txn_date", "withdrawal_amt"]
