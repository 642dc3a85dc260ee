"""How alerts change when newly landed export lines join the ledger.

Late and back-valued lines can raise alerts in the past or withdraw them
(a low balance entering a window). Both versions of the ledger are measured in
one aggregate, with conditional aggregates per version, and scored in one
window operator, so the comparison costs one scoring pass instead of two runs
and a diff.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import (
    DEFAULT_RULES,
    RuleSpec,
    daily_measures,
    in_period,
    rule_condition,
    with_rule_metrics,
)
from ledgerwatch.plans.monitoring import HISTORY_START, monitor_history
from ledgerwatch.schema import ACCOUNT, LEDGER_COLUMNS, RULE_ID, VALUE_DATE


def combined_ledger(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """The ledger and parsed export lines as one typed ledger, every row kept."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(lines.select(*LEDGER_COLUMNS))


def monitor_ledger_history(ledger: DataFrame, lines: DataFrame, today: date) -> DataFrame:
    """History alerts with windows spanning the ledger and the parsed export lines."""
    return monitor_history(combined_ledger(ledger, lines), today)


def alert_changes_after_load(
    ledger: DataFrame, new_lines: DataFrame, today: date, rules: Sequence[RuleSpec] = DEFAULT_RULES
) -> DataFrame:
    """History alerts gained ('added') or lost ('removed') by adding `new_lines` to `ledger`.

    New lines can only change the alerts of the accounts they touch, on days
    from their earliest new value date on, so only those accounts' rows from
    that day minus the longest look-back are scored. The per-account table of
    earliest dates is small next to the ledger; adaptive execution broadcasts
    it once its size is measured.
    """
    lookback = max(r.lookback for r in rules)
    new = new_lines.select(*LEDGER_COLUMNS).where(F.col(VALUE_DATE) <= F.lit(today))
    since = new.where(F.col(VALUE_DATE).isNotNull()).groupBy(ACCOUNT).agg(F.min(VALUE_DATE).alias("_since")).alias("s")
    old = (
        ledger.select(*LEDGER_COLUMNS)
        .where(F.col(VALUE_DATE) <= F.lit(today))
        .alias("l")
        .join(
            since,
            F.col(f"l.{ACCOUNT}").eqNullSafe(F.col(f"s.{ACCOUNT}"))
            & (F.col(f"l.{VALUE_DATE}") >= F.date_sub(F.col("s._since"), lookback)),
        )
        .select(*[F.col(f"l.{c}").alias(c) for c in LEDGER_COLUMNS])
    )
    rows = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    variants = {"_b": ~F.col("_new"), "_a": None}
    metrics = with_rule_metrics(daily_measures(rows, rules, variants), rules, variants=tuple(variants))
    changes = []
    for rule in rules:
        before, after = rule_condition(rule, "_b"), rule_condition(rule, "_a")
        change = F.when(after & ~before, "added").when(before & ~after, "removed")
        changes.append(F.when(change.isNotNull(), F.struct(F.lit(rule.rule_id).alias(RULE_ID), change.alias("change"))))
    flagged = metrics.where(in_period(HISTORY_START, today)).select(
        ACCOUNT, VALUE_DATE, F.array_compact(F.array(*changes)).alias("_changes")
    )
    touched = flagged.where(F.size("_changes") > 0).alias("f").join(
        since,
        F.col(f"f.{ACCOUNT}").eqNullSafe(F.col(f"s.{ACCOUNT}")) & (F.col(f"f.{VALUE_DATE}") >= F.col("s._since")),
        "left_semi",
    )
    return touched.select(ACCOUNT, VALUE_DATE, F.inline("_changes"))
