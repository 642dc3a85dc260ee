"""Single steps of a monitoring run as DataFrame operators.

The one-pass scorer fuses these steps; they are also available on their own
for building rules by hand: keep a transaction type, keep a period, test
thresholds, tag and deduplicate alerts, combine rules, and count by month.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import CHEQUE_TYPE
from ledgerwatch.plans.monitoring import month_bucket
from ledgerwatch.schema import ACCOUNT, RULE_ID, VALUE_DATE


def filter_transaction_type(ledger: DataFrame, transaction_type: str | None) -> DataFrame:
    """'CHQ' keeps postings with a cheque number; any other type keeps every posting."""
    if transaction_type == CHEQUE_TYPE:
        return ledger.where(F.col("cheque_no").isNotNull())
    return ledger


def filter_period(df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep rows whose value date lies in the closed interval [start, end]."""
    return df.where(F.col(VALUE_DATE).between(F.lit(start), F.lit(end)))


def filter_thresholds(df: DataFrame, minimums: Mapping[str, object]) -> DataFrame:
    """Keep rows whose every named metric reaches its minimum (inclusive); NULL fails."""
    cond = F.lit(True)
    for column, minimum in minimums.items():
        value = Decimal(str(minimum)) if isinstance(minimum, float) else minimum
        cond = cond & F.coalesce(F.col(column) >= F.lit(value), F.lit(False))
    return df.where(cond)


def distinct_alert_days(df: DataFrame) -> DataFrame:
    """One row per account and value date among matching rows."""
    return df.select(ACCOUNT, VALUE_DATE).distinct()


def tag_rule(df: DataFrame, rule_id: str) -> DataFrame:
    """Label alert rows with the rule that raised them."""
    return df.select(ACCOUNT, VALUE_DATE, F.lit(rule_id).alias(RULE_ID))


def score_user_rule(
    ledger: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    rule_id: str,
    start: date,
    end: date,
    transaction_type: str | None = None,
) -> DataFrame:
    """Alerts of a rule whose logic is a function of the user's own.

    `step` gets all postings of the transaction type, those before `start` included, and returns
    the ones that raise an alert. The rest is added here: the period, one alert per account and day,
    and the rule id.
    """
    raised = step(filter_transaction_type(ledger, transaction_type))
    return tag_rule(distinct_alert_days(filter_period(raised, start, end)), rule_id)


def split_payments(days: int = 20) -> Callable[[DataFrame], DataFrame]:
    """A scoring step: withdrawals that repeat an amount under another cheque number within `days` days."""

    def step(postings: DataFrame) -> DataFrame:
        own = F.col("cheque_no")
        day = F.unix_date(F.col(VALUE_DATE))
        recent = Window.partitionBy(ACCOUNT, "withdrawal").orderBy(day).rangeBetween(-days, 0)
        paid = postings.where(F.col("withdrawal").isNotNull() & F.col(VALUE_DATE).isNotNull() & own.isNotNull())
        paid = paid.select(ACCOUNT, VALUE_DATE, "withdrawal", "cheque_no").distinct()
        paid = paid.withColumn("_other", (F.min(own).over(recent) != own) | (F.max(own).over(recent) != own))
        return paid.where("_other").drop("_other")

    return step


def union_alerts(alerts: Sequence[DataFrame]) -> DataFrame:
    """All rules' alerts together; an account-day appears once per rule it meets."""
    out = alerts[0]
    for more in alerts[1:]:
        out = out.unionByName(more)
    return out


def count_by_month(alerts: DataFrame) -> DataFrame:
    """Alerts per yyyy-MM month of value date."""
    return alerts.groupBy(month_bucket().alias("year_month")).agg(F.count(F.lit(1)).alias("alert_count"))


def sort_by_month(overview: DataFrame) -> DataFrame:
    """Oldest month first."""
    return overview.orderBy("year_month")
