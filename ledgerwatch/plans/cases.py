"""Case files: the postings behind the alerts of a monitoring run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import (
    CHEQUE_TYPE,
    DEFAULT_RULES,
    RuleSpec,
    daily_measures,
    in_period,
    lookback_start,
    restrict_dates,
    rule_condition,
    with_rule_metrics,
)
from ledgerwatch.schema import ACCOUNT, LEDGER_COLUMNS, VALUE_DATE
from ledgerwatch.sources.tables import VersionedTable


def supporting_postings(ledger: DataFrame, start: date, end: date, rules: Sequence[RuleSpec] = DEFAULT_RULES) -> DataFrame:
    """Every posting that an alert in [start, end] looked at, with the sorted `rule_ids` of those alerts.

    A posting supports an alert of its account when its value date lies in the rule's look-back and,
    for a rule on cheques, when it has a cheque number. An alert falls on a day with postings, so it is
    enough to know for each such day the next alert of each rule from that day on: the days are scored
    as in any run, then read backwards. Postings join these days, of which an account has one per date.
    """
    rows = restrict_dates(ledger, lookback_start(start, rules), end)
    days = with_rule_metrics(daily_measures(rows, rules), rules)
    alerts = [F.when(rule_condition(r) & in_period(start, end), F.col(VALUE_DATE)).alias(f"_{i}") for i, r in enumerate(rules)]
    back = Window.partitionBy(ACCOUNT).orderBy(F.desc(VALUE_DATE)).rowsBetween(Window.unboundedPreceding, 0)
    onward = [F.last(f"_{i}", ignorenulls=True).over(back).alias(f"_{i}") for i in range(len(rules))]
    days = days.select(ACCOUNT, VALUE_DATE, *alerts).select(ACCOUNT, VALUE_DATE, *onward)
    near = [F.coalesce(F.datediff(f"_{i}", VALUE_DATE) <= r.lookback, F.lit(False)).alias(f"_{i}") for i, r in enumerate(rules)]
    days = days.select(F.col(ACCOUNT).alias("_account"), F.col(VALUE_DATE).alias("_day"), *near)
    days = days.where(" or ".join(f"_{i}" for i in range(len(rules))))

    def supports(i: int, rule: RuleSpec) -> F.Column:
        looked_at = F.col("cheque_no").isNotNull() if rule.transaction_type == CHEQUE_TYPE else F.lit(True)
        return F.when(F.col(f"_{i}") & looked_at, F.lit(rule.rule_id))

    joined = rows.join(days, F.col(ACCOUNT).eqNullSafe(F.col("_account")) & (F.col(VALUE_DATE) == F.col("_day")))
    rule_ids = F.array_sort(F.array_compact(F.array(*(supports(i, r) for i, r in enumerate(rules)))))
    return joined.select(*LEDGER_COLUMNS, rule_ids.alias("rule_ids")).where(F.size("rule_ids") > 0)


def build_case_files(ledger: DataFrame, table: VersionedTable, start: date, end: date) -> DataFrame:
    """Write `supporting_postings` with the postings of an account together, in order of value date.

    Rows are dealt out in ranges of account and day, so a busy account fills several files in a row.
    """
    postings = supporting_postings(ledger, start, end)
    order = (ACCOUNT, VALUE_DATE)
    table.write(postings.repartitionByRange(*order, F.xxhash64(*LEDGER_COLUMNS)).sortWithinPartitions(*order))
    return table.read()
