"""Run requests are answered like single command-line runs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F
from ledgerwatch.operators.rules import score_rules
from ledgerwatch.plans.monitoring import monitor_history, monitor_period
from ledgerwatch.plans.requests import serve_run_requests
from ledgerwatch.schema import LEDGER_COLUMNS
from tests.helpers import ledger_from_csv

LEDGER = """
a,2021-01-04,,,,2000000.00
a,2021-02-10,,,,2000000.00
b,2021-01-04,,,,2000000.00
"""


def test_requests(spark):
    typed = ledger_from_csv(spark, LEDGER)
    lines = typed.select(*LEDGER_COLUMNS).withColumn("export_file", F.when(typed.account_id == "a", "fa").otherwise("fb"))
    now = datetime(2021, 3, 1)
    requests = spark.createDataFrame(
        [
            (1, "monitor", None, "4-1-2021", now),
            (2, "monitor", "fa", "04-01-2021", now),
            (3, "monitor", None, "2021-01-04", now),
            (4, "all", None, None, now),
            (5, "overview", None, None, now),
            (6, "Monitor", None, None, now),
            (7, None, None, None, now),
            (8, "monitor", None, None, now),
            (9, "all", "fb", None, now),
            (10, "monitor", "missing", "4-1-2021", now),
        ],
        "request_id long, mode string, export_file string, date_text string, requested_at timestamp",
    )
    got = {r.request_id: (r.status, r.alert_count) for r in serve_run_requests(requests, lines, date(2021, 2, 10)).collect()}
    assert got == {
        1: ("ok", 2),
        2: ("ok", 1),
        3: ("bad_date", None),
        4: ("ok", 3),
        5: ("ok", 2),
        6: ("bad_mode", None),
        7: ("bad_mode", None),
        8: ("ok", 1),
        9: ("ok", 1),
        10: ("ok", 0),
    }
    assert monitor_history(typed, date(2021, 2, 10)).count() == 3
