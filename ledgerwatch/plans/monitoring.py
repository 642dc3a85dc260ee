"""Monitoring runs: all default rules over a period, a day, today or the whole history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.parsing import parse_day_text
from ledgerwatch.operators.rules import (
    ACCOUNT_BALANCE,
    CHEQUES,
    DEFAULT_RULES,
    IN_OUT_BEHAVIOUR,
    RuleSpec,
    daily_measures,
    explode_alerts,
    in_period,
    lookback_start,
    measure_name,
    metric_name,
    restrict_dates,
    rule_condition,
    score_rules,
    with_rule_metrics,
)
from ledgerwatch.schema import ACCOUNT, MONEY_SUM, RULE_ID, VALUE_DATE

HISTORY_START = date(1900, 1, 1)


def monitor_period(ledger: DataFrame, start: date, end: date, rules: Sequence[RuleSpec] = DEFAULT_RULES) -> DataFrame:
    """One alert per account, day in [start, end] and rule that holds."""
    return score_rules(ledger, rules, start, end)


def monitor_date(ledger: DataFrame, day_text: str, rules: Sequence[RuleSpec] = DEFAULT_RULES) -> DataFrame:
    """Alerts of one day given as dd-mm-yyyy; bad text raises ValueError before any job runs."""
    day = parse_day_text(day_text)
    return score_rules(ledger, rules, day, day)


def monitor_today(ledger: DataFrame, today: date | None = None, rules: Sequence[RuleSpec] = DEFAULT_RULES) -> DataFrame:
    """Alerts of the current day; pass `today` to make the run repeatable."""
    day = today or date.today()
    return score_rules(ledger, rules, day, day)


def monitor_history(ledger: DataFrame, today: date | None = None, rules: Sequence[RuleSpec] = DEFAULT_RULES) -> DataFrame:
    """Alerts from 1900-01-01 to today; future-dated alerts are left out."""
    return score_rules(ledger, rules, HISTORY_START, today or date.today())


def month_bucket(c: str = VALUE_DATE) -> F.Column:
    """The yyyy-MM month of a date."""
    return F.date_format(F.col(c), "yyyy-MM")


def monthly_overview(alerts: DataFrame) -> DataFrame:
    """Alerts counted per month, oldest first; months without alerts are absent."""
    return (
        alerts.groupBy(month_bucket().alias("year_month"))
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy("year_month")
    )


def alert_count(alerts: DataFrame) -> DataFrame:
    """Exactly one row with the number of alerts (0 for none)."""
    return alerts.agg(F.count(F.lit(1)).alias("alert_count"))


def preview_alerts(alerts: DataFrame, n: int = 20) -> DataFrame:
    """The first n alerts in key order (NULL account first), as a top-k."""
    return alerts.orderBy(F.col(ACCOUNT).asc_nulls_first(), VALUE_DATE, RULE_ID).limit(n)


def alert_evidence(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Default-rule alerts of a period with the trailing metrics that raised them.

    One row per alert: the account-day's lowest 20-day balance, cheque
    postings over 20 days and on the day, and 30-day deposits, withdrawals
    and turnover. Computed in the same single pass as the alerts themselves.
    """
    rules = DEFAULT_RULES
    rows = restrict_dates(ledger, lookback_start(start, rules), end)
    metrics = with_rule_metrics(daily_measures(rows, rules), rules)
    flags = [f"_flag{i}" for i in range(len(rules))]
    evidence = [
        F.col(metric_name(ACCOUNT_BALANCE, "min_balance")).alias("min_balance_20"),
        F.col(metric_name(CHEQUES, "rows")).cast("bigint").alias("cheques_20"),
        F.col(measure_name(CHEQUES.scope, "rows")).alias("cheques_today"),
        F.col(metric_name(IN_OUT_BEHAVIOUR, "deposits")).alias("deposits_30"),
        F.col(metric_name(IN_OUT_BEHAVIOUR, "withdrawals")).alias("withdrawals_30"),
    ]
    flagged = metrics.where(in_period(start, end)).select(
        ACCOUNT, VALUE_DATE, *[rule_condition(r).alias(f) for r, f in zip(rules, flags)], *evidence
    )
    labels = F.array_compact(F.array(*[F.when(F.col(f), F.lit(r.rule_id)) for r, f in zip(rules, flags)]))
    names = ["min_balance_20", "cheques_20", "cheques_today", "deposits_30", "withdrawals_30"]
    return flagged.where(F.size(labels) > 0).select(
        ACCOUNT,
        VALUE_DATE,
        F.explode(labels).alias(RULE_ID),
        *names,
        (F.col("deposits_30") + F.col("withdrawals_30")).cast(MONEY_SUM).alias("turnover_30"),
    )
