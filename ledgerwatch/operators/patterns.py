"""Rules on the course of an account's days, such as small deposits for days, a pause, then a large withdrawal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import in_period, restrict_dates
from ledgerwatch.schema import ACCOUNT, RULE_ID, VALUE_DATE


@dataclass(frozen=True)
class Step:
    """Consecutive posting days that all meet `condition`, at least and at most so many (None: any number).

    `condition` is an expression over the pattern's measures of a day and `days_since`, the days since
    the account's previous posting day (null on its first).
    """

    condition: Column | str
    at_least: int = 1
    at_most: int | None = 1

    def __post_init__(self) -> None:
        if self.at_least < 1 or (self.at_most is not None and self.at_most < self.at_least):
            raise ValueError(f"a step takes at least one day and at most no fewer: {self.at_least} to {self.at_most}")


def flow_pattern_alerts(
    ledger: DataFrame, rule_id: str, measures: Mapping[str, Column], steps: Sequence[Step], start: date, end: date
) -> DataFrame:
    """Alerts on days in [start, end] on which consecutive posting days end that fit all `steps` in order.

    `measures` names aggregates over the rows of an account and value date. `started_on` is the first day of
    the longest fitting run; it may lie before `start`. Rows without a value date don't count, and a null
    account is one account.

    After each step every day knows the earliest start of a run that ends there. The next step takes it from
    the day before its own first day, which lies in the same unbroken stretch of days that meet its
    condition. Stretches are numbered in order, so the greatest number and the earliest start belong together,
    and every window has the same days in the same order: they are sorted once, however many steps there are.
    """
    if not steps:
        raise ValueError("a pattern needs at least one step")
    order = Window.partitionBy(ACCOUNT).orderBy(VALUE_DATE)
    days = restrict_dates(ledger, None, end).groupBy(ACCOUNT, VALUE_DATE).agg(*(m.alias(name) for name, m in measures.items()))
    days = days.withColumn("days_since", F.datediff(VALUE_DATE, F.lag(VALUE_DATE).over(order)))
    met = [F.coalesce(F.expr(s.condition) if isinstance(s.condition, str) else s.condition, F.lit(False)) for s in steps]
    days = days.select(ACCOUNT, VALUE_DATE, *(m.alias(f"_met{i}") for i, m in enumerate(met)))
    for i, step in enumerate(steps):
        opened = F.col(VALUE_DATE) if i == 0 else F.lag("_started").over(order)
        days = days.withColumns({"_opened": F.when(F.col(f"_met{i}"), opened), "_stretch": F.count_if(~F.col(f"_met{i}")).over(order)})
        first = Window.unboundedPreceding if step.at_most is None else 1 - step.at_most
        start_of = F.when(F.col("_opened").isNotNull(), F.struct("_stretch", (-F.unix_date("_opened")).alias("back")))
        days = days.withColumn("_last", F.max(start_of).over(order.rowsBetween(first, 1 - step.at_least)))
        same = F.col(f"_met{i}") & (F.col("_last._stretch") == F.col("_stretch"))
        days = days.withColumn("_started", F.when(same, F.date_from_unix_date(-F.col("_last.back"))))
    found = days.where(F.col("_started").isNotNull() & in_period(start, end))
    return found.select(ACCOUNT, VALUE_DATE, F.lit(rule_id).alias(RULE_ID), F.col("_started").alias("started_on"))


def collect_then_pay(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Small deposits and nothing else on three or more days, a pause, then 10,000 or more withdrawn on one day."""
    measures = {
        "deposits": F.count("deposit"),
        "largest_deposit": F.max("deposit"),
        "withdrawals": F.count("withdrawal"),
        "withdrawn": F.sum("withdrawal"),
    }
    steps = [
        Step("deposits > 0 and largest_deposit < 10000 and withdrawals = 0", at_least=3, at_most=None),
        Step("days_since >= 3 and withdrawn >= 10000"),
    ]
    return flow_pattern_alerts(ledger, "collect_then_pay", measures, steps, start, end)
