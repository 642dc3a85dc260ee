"""The command line over a folder of export files."""

from __future__ import annotations

import os
import subprocess
import sys

from ledgerwatch.schema import STATEMENT_FIELDS
from ledgerwatch.sources.statements import write_export_files
from ledgerwatch.sources.storage import new_table_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run(
        [sys.executable, "-m", "ledgerwatch", *args], cwd=REPO, capture_output=True, text=True, timeout=600
    )


def test_monitor_and_bad_date(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "statement_lines.parquet")).select("export_file", *STATEMENT_FIELDS)
    folder = new_table_dir(spark, "exports")
    write_export_files(lines, folder)
    done = _run("monitor", folder, "01-03-2025")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "alerts:" in done.stdout
    bad = _run("monitor", folder, "31-02-2025")
    assert bad.returncode == 2 and "not a real date" in bad.stderr
    assert _run("audit", folder).returncode == 2


def test_header_case_is_checked(tmp_path):
    # Made-up export file whose header differs from the export header only in case.
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "f.csv").write_text(
        "account no;DATE;TRANSACTION DETAILS;CHQ.NO.;VALUE DATE;WITHDRAWAL AMT;DEPOSIT AMT;BALANCE AMT;.\n"
        "1';3-Mar-21;x;;3-Mar-21;1,00;;5,00;.\n"
    )
    assert _run("monitor", str(folder), "03-03-2021").returncode != 0
