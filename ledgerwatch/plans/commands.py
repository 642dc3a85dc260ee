"""The three command-line runs over a folder of statement export files.

`monitor` scores one day (a dd-mm-yyyy text, or today), `history` everything
from 1900-01-01 to today, and `overview` the history counted per month. Each
reads the files with the declared all-text schema and header check, cleans
every line without dropping any, and scores the default rules in one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.plans import monitoring
from ledgerwatch.sources.statements import load_ledger
from ledgerwatch.sources.storage import save_table


def run_monitor(spark: SparkSession, path: str, day_text: str | None = None, today: date | None = None) -> DataFrame:
    """Alerts of one day of the exports below `path`; bad day text raises ValueError first."""
    if day_text is not None:
        monitoring.parse_day_text(day_text)
    ledger = load_ledger(spark, path)
    if day_text is None:
        return monitoring.monitor_today(ledger, today)
    return monitoring.monitor_date(ledger, day_text)


def run_history(spark: SparkSession, path: str, today: date | None = None) -> DataFrame:
    """All alerts of the exports from 1900-01-01 to today."""
    return monitoring.monitor_history(load_ledger(spark, path), today)


def run_overview(spark: SparkSession, path: str, today: date | None = None) -> DataFrame:
    """History alerts of the exports per month, every month returned, oldest first."""
    return monitoring.monthly_overview(run_history(spark, path, today))


def report_alerts(alerts: DataFrame, say: Callable[[str], object], preview: bool = False) -> DataFrame:
    """Say how many alerts a run has raised, after the first 20 in key order with `preview`; returns the alerts.

    The alerts are stored first, so the run is computed once.
    """
    alerts = save_table(alerts, "alerts")
    if preview:
        for row in monitoring.preview_alerts(alerts).collect():
            say(f"{row.account_id} {row.value_date} {row.rule_id}")
    say(f"alerts: {alerts.count()}")
    return alerts
