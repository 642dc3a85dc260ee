"""Rules as data, and scoring of any set of rules in one pass.

A rule names a metric over a trailing window of an account's postings, the
thresholds that metric must reach, and optionally a transaction type that
limits the postings it looks at. Scoring never builds one plan branch per rule:

1. keep ledger rows whose value date can reach the period (the longest
   look-back before the start, up to the end);
2. aggregate them to one row per account and day, with a conditional
   aggregate for every (transaction type, measure) any rule needs;
3. evaluate every rule's trailing metric in one window operator (one shuffle
   by account, one sort), which is cheap because the frames hold daily rows;
4. keep the days in the period and emit one row per rule that holds.

A rule alerts on day d only when the account has a posting of the rule's
transaction type dated d. The period limits the alerts, not the history read.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.windows import trailing_window
from ledgerwatch.schema import ACCOUNT, MONEY_SUM, RULE_ID, VALUE_DATE

MIN_BALANCE = "min_balance"
TXN_COUNT = "txn_count"
IN_OUT = "in_out"
METRICS = (MIN_BALANCE, TXN_COUNT, IN_OUT)
CHEQUE_TYPE = "CHQ"


def _decimal(value: object) -> Decimal | None:
    if value is None:
        return None
    if isinstance(value, Decimal):
        return value
    # str() keeps a float's shortest form: 0.99 stays 0.99, not its binary value.
    return Decimal(str(value))


@dataclass(frozen=True)
class RuleSpec:
    """One monitoring rule.

    metric: 'min_balance' (lowest balance >= threshold_amount), 'txn_count'
    (postings >= threshold_count) or 'in_out' (deposits / withdrawals >=
    threshold_ratio and deposits + withdrawals >= threshold_amount).
    window_days: look-back N, covering value dates d-N … d; None is the day only.
    transaction_type: 'CHQ' keeps postings with a cheque number; any other or none keeps all.
    """

    rule_id: str
    metric: str
    window_days: int | None = None
    transaction_type: str | None = None
    threshold_amount: Decimal | None = None
    threshold_ratio: Decimal | None = None
    threshold_count: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold_amount", _decimal(self.threshold_amount))
        object.__setattr__(self, "threshold_ratio", _decimal(self.threshold_ratio))
        problems = rule_problems(self)
        if problems:
            raise ValueError(f"rule {self.rule_id!r} is invalid: {', '.join(problems)}")

    @property
    def lookback(self) -> int:
        return self.window_days or 0

    @property
    def scope(self) -> str:
        return "chq" if self.transaction_type == CHEQUE_TYPE else "all"


def rule_problems(rule: RuleSpec) -> list[str]:
    """Names of the checks a rule fails, sorted; empty when the rule can be scored."""
    problems = []
    if rule.metric not in METRICS:
        problems.append("unknown_metric")
    if rule.metric in (MIN_BALANCE, IN_OUT) and rule.threshold_amount is None:
        problems.append("missing_threshold_amount")
    if rule.metric == TXN_COUNT and rule.threshold_count is None:
        problems.append("missing_threshold_count")
    if rule.metric == IN_OUT and rule.threshold_ratio is None:
        problems.append("missing_threshold_ratio")
    if rule.window_days is not None and rule.window_days < 0:
        problems.append("negative_window_days")
    return sorted(problems)


# The three default rules and their standard thresholds.
ACCOUNT_BALANCE = RuleSpec("account_balance", MIN_BALANCE, window_days=20, threshold_amount=Decimal("1000000"))
CHEQUES = RuleSpec("cheques", TXN_COUNT, window_days=20, transaction_type=CHEQUE_TYPE, threshold_count=5)
IN_OUT_BEHAVIOUR = RuleSpec(
    "in_out_behaviour", IN_OUT, window_days=30, threshold_amount=Decimal("100000000"), threshold_ratio=Decimal("0.99")
)
DEFAULT_RULES: tuple[RuleSpec, ...] = (ACCOUNT_BALANCE, CHEQUES, IN_OUT_BEHAVIOUR)

_MEASURES = {
    MIN_BALANCE: ("rows", "min_balance"),
    TXN_COUNT: ("rows",),
    IN_OUT: ("rows", "deposits", "withdrawals"),
}


def _check_rules(rules: Sequence[RuleSpec]) -> None:
    if not rules:
        raise ValueError("at least one rule is needed")
    ids = [r.rule_id for r in rules]
    if len(set(ids)) != len(ids):
        raise ValueError(f"rule ids repeat: {ids}")


def _scope_condition(scope: str) -> Column | None:
    return F.col("cheque_no").isNotNull() if scope == "chq" else None


def _both(a: Column | None, b: Column | None) -> Column | None:
    if a is None:
        return b
    if b is None:
        return a
    return a & b


def measure_name(scope: str, measure: str, variant: str = "") -> str:
    return f"{scope}{variant}_{measure}"


def daily_measures(
    ledger: DataFrame,
    rules: Sequence[RuleSpec],
    variants: Mapping[str, Column | None] | None = None,
    keys: Sequence[str] = (ACCOUNT,),
) -> DataFrame:
    """Aggregate the ledger to one row per key and value date with the measures the rules need.

    `variants` maps a name suffix to a row predicate, so that several versions
    of the ledger (for example before and after a load) are measured in the
    same aggregate; the default is one variant over all rows.
    """
    variants = {"": None} if variants is None else variants
    needed = sorted({(r.scope, m) for r in rules for m in _MEASURES[r.metric]})
    aggs = []
    for suffix, predicate in variants.items():
        for scope, measure in needed:
            cond = _both(_scope_condition(scope), predicate)
            name = measure_name(scope, measure, suffix)
            if measure == "rows":
                expr = F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))
            elif measure == "min_balance":
                expr = F.min(F.col("balance") if cond is None else F.when(cond, F.col("balance")))
            else:
                source = "deposit" if measure == "deposits" else "withdrawal"
                expr = F.sum(F.col(source) if cond is None else F.when(cond, F.col(source))).cast(MONEY_SUM)
            aggs.append(expr.alias(name))
    return ledger.where(F.col(VALUE_DATE).isNotNull()).groupBy(*keys, VALUE_DATE).agg(*aggs)


def in_out_condition(deposits: Column, withdrawals: Column, ratio: Decimal | Column, amount: Decimal | Column) -> Column:
    """Exact test of deposits / withdrawals >= ratio and deposits + withdrawals >= amount.

    The quotient is never formed: for positive withdrawals deposits >= ratio *
    withdrawals, and the comparison flips for negative ones. Both sums must
    exist and withdrawals must not be zero.
    """
    r = F.lit(ratio)
    ratio_ok = ((withdrawals > 0) & (deposits >= r * withdrawals)) | ((withdrawals < 0) & (deposits <= r * withdrawals))
    return deposits.isNotNull() & withdrawals.isNotNull() & ratio_ok & ((deposits + withdrawals) >= F.lit(amount))


def metric_name(rule: RuleSpec, measure: str, variant: str = "") -> str:
    """Column holding a rule's trailing measure; rules sharing scope and look-back share it."""
    return f"{measure_name(rule.scope, measure, variant)}_w{rule.lookback}"


def rule_metrics(rule: RuleSpec, variant: str = "", keys: Sequence[str] = (ACCOUNT,)) -> dict[str, Column]:
    """Trailing window metrics a rule needs, by column name, over daily measures."""
    aggregates = {"rows": F.sum, "min_balance": F.min, "deposits": F.sum, "withdrawals": F.sum}
    out = {}
    for measure in _MEASURES[rule.metric]:
        source = F.col(measure_name(rule.scope, measure, variant))
        if rule.lookback == 0:
            # With no look-back the day's own aggregate is the metric: no window.
            expr = source
        else:
            expr = aggregates[measure](source).over(trailing_window(rule.lookback, tuple(keys)))
        if measure in ("deposits", "withdrawals"):
            expr = expr.cast(MONEY_SUM)
        out[metric_name(rule, measure, variant)] = expr
    return out


def rule_condition(rule: RuleSpec, variant: str = "") -> Column:
    """Boolean Column over the rule's metric columns: the rule alerts (never NULL)."""
    has_row = F.col(measure_name(rule.scope, "rows", variant)) > 0
    reached = _reached(rule, F.lit(rule.threshold_amount), rule.threshold_ratio, F.lit(rule.threshold_count), variant)
    return has_row & F.coalesce(reached, F.lit(False))


def _reached(rule: RuleSpec, amount: Column, ratio: Decimal | Column, count: Column, variant: str = "") -> Column:
    """Whether the metric of `rule` reaches the given thresholds; NULL where it has no value."""

    def m(measure: str) -> Column:
        return F.col(metric_name(rule, measure, variant))

    if rule.metric == MIN_BALANCE:
        return m("min_balance") >= amount
    if rule.metric == TXN_COUNT:
        return m("rows") >= count
    return in_out_condition(m("deposits"), m("withdrawals"), ratio, amount)


def with_rule_metrics(
    daily: DataFrame, rules: Sequence[RuleSpec], variants: Sequence[str] = ("",), keys: Sequence[str] = (ACCOUNT,)
) -> DataFrame:
    """Add every rule's trailing metrics to the daily measures, each computed once.

    All windows share the partitioning and ordering, so Spark evaluates them in
    a single Window operator after one shuffle and sort.
    """
    metrics: dict[str, Column] = {}
    for variant in variants:
        for rule in rules:
            metrics.update(rule_metrics(rule, variant, keys))
    return daily.select("*", *[expr.alias(name) for name, expr in metrics.items() if name not in daily.columns])


def lookback_start(start: date | None, rules: Iterable[RuleSpec]) -> date | None:
    """Earliest value date that can still reach a day in a period starting at `start`."""
    if start is None:
        return None
    return start - timedelta(days=max(r.lookback for r in rules))


def restrict_dates(ledger: DataFrame, low: date | None, high: date | None) -> DataFrame:
    """Keep rows with a value date in [low, high]; None leaves a side open.

    Written as plain comparisons on the column so the bounds reach the Parquet
    scan as pushed filters. A ledger published by value-date month carries a
    `year_month` partition column; the same bounds on it let Spark skip whole
    month folders.
    """
    c = F.col(VALUE_DATE)
    cond = c.isNotNull()
    by_month = "year_month" in ledger.columns
    if low is not None:
        cond = cond & (c >= F.lit(low))
        if by_month:
            cond = cond & (F.col("year_month") >= F.lit(low.strftime("%Y-%m")))
    if high is not None:
        cond = cond & (c <= F.lit(high))
        if by_month:
            cond = cond & (F.col("year_month") <= F.lit(high.strftime("%Y-%m")))
    return ledger.where(cond)


def in_period(start: date | None, end: date | None) -> Column:
    c = F.col(VALUE_DATE)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def explode_alerts(flagged: DataFrame, rule_ids: Sequence[str], flag_columns: Sequence[str], keys: Sequence[str] = (ACCOUNT,)) -> DataFrame:
    """One row per key, day and rule whose flag column is true."""
    any_flag = F.lit(False)
    for name in flag_columns:
        any_flag = any_flag | F.col(name)
    labels = F.array_compact(F.array(*[F.when(F.col(f), F.lit(r)) for r, f in zip(rule_ids, flag_columns)]))
    return flagged.where(any_flag).select(*keys, VALUE_DATE, F.explode(labels).alias(RULE_ID))


#: Up to so many rules each have an expression of their own in the plan; more are scored as data.
RULES_IN_PLAN = 100
#: Kinds of rules (metric, transaction type and look-back) scored in one pass over the ledger.
KINDS_PER_PASS = 100
#: Rules as a table. A ratio of this type times a sum of money is still exact.
RULE_TABLE = "array<struct<rule_id: string, amount: decimal(38,10), ratio: decimal(9,6), count: bigint>>"


def _score_as_data(
    ledger: DataFrame, rules: Sequence[RuleSpec], start: date | None, end: date | None, keys: Sequence[str]
) -> DataFrame:
    """`score_rules` with a plan that grows with the kinds of rules only: each kind's metric is computed
    once, and its rules are a constant table of thresholds that the metric is compared with."""
    kinds: dict[tuple, list[RuleSpec]] = {}
    for rule in rules:
        kinds.setdefault((rule.metric, rule.scope, rule.lookback), []).append(rule)
    if len(kinds) > KINDS_PER_PASS:
        groups = list(kinds.values())
        parts = [sum(groups[i : i + KINDS_PER_PASS], []) for i in range(0, len(groups), KINDS_PER_PASS)]
        return reduce(DataFrame.union, (_score_as_data(ledger, part, start, end, keys) for part in parts))
    samples = [group[0] for group in kinds.values()]
    rows = restrict_dates(ledger, lookback_start(start, rules), end)
    metrics = with_rule_metrics(daily_measures(rows, samples, keys=keys), samples, keys=keys).where(in_period(start, end))

    def holding(group: list[RuleSpec]) -> Column:
        text = lambda value: None if value is None else str(value)
        table = [{"rule_id": r.rule_id, "amount": text(r.threshold_amount), "ratio": text(r.threshold_ratio), "count": r.threshold_count} for r in group]
        reached = F.filter(F.from_json(F.lit(json.dumps(table)), RULE_TABLE), lambda r: _reached(group[0], r["amount"], r["ratio"], r["count"]))
        return F.when(F.col(measure_name(group[0].scope, "rows")) > 0, F.transform(reached, lambda r: r["rule_id"]))

    found = F.flatten(F.array_compact(F.array(*map(holding, kinds.values()))))
    return metrics.select(*keys, VALUE_DATE, F.explode(found).alias(RULE_ID))


def _fits_table(rule: RuleSpec) -> bool:
    amount, ratio = rule.threshold_amount or Decimal(0), rule.threshold_ratio or Decimal(0)
    return abs(amount) < 10**27 and amount == round(amount, 10) and abs(ratio) < 1000 and ratio == round(ratio, 6)


def score_rules(
    ledger: DataFrame,
    rules: Sequence[RuleSpec] = DEFAULT_RULES,
    start: date | None = None,
    end: date | None = None,
    keys: Sequence[str] = (ACCOUNT,),
) -> DataFrame:
    """Alerts of all `rules` on days in [start, end]: account_id, value_date, rule_id.

    Earlier history inside the look-back counts; later rows do not matter and
    are not read. An account-day meeting two rules gives two rows. `keys`
    may add columns in front of the account (for example a data scope) that
    windows are partitioned by as well. Any number of rules can be scored: many are compared as data.
    """
    _check_rules(rules)
    if len(rules) > RULES_IN_PLAN:
        # Thresholds with more digits than the table holds keep an expression of their own.
        many, rest = [r for r in rules if _fits_table(r)], [r for r in rules if not _fits_table(r)]
        parts = [_score_as_data(ledger, many, start, end, keys)] if many else []
        parts += [score_rules(ledger, rest[i : i + RULES_IN_PLAN], start, end, keys) for i in range(0, len(rest), RULES_IN_PLAN)]
        return reduce(DataFrame.union, parts)
    rows = restrict_dates(ledger, lookback_start(start, rules), end)
    metrics = with_rule_metrics(daily_measures(rows, rules, keys=keys), rules, keys=keys)
    flag_columns = [f"_flag{i}" for i in range(len(rules))]
    flagged = metrics.select(*keys, VALUE_DATE, *[rule_condition(r).alias(f) for r, f in zip(rules, flag_columns)])
    return explode_alerts(flagged.where(in_period(start, end)), [r.rule_id for r in rules], flag_columns, keys)


def score_rule(ledger: DataFrame, rule: RuleSpec, start: date | None = None, end: date | None = None) -> DataFrame:
    """Alerts of one rule, user-defined or default, over [start, end]."""
    return score_rules(ledger, [rule], start, end)


def rule_account_balance(ledger: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Sustained high balance: lowest balance over the last 20 days >= 1,000,000."""
    return score_rule(ledger, ACCOUNT_BALANCE, start, end)


def rule_cheques(ledger: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Cheque burst: at least five cheque postings in 20 days, raised on cheque days."""
    return score_rule(ledger, CHEQUES, start, end)


def rule_in_out_behaviour(ledger: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Money passing through: 30-day deposits >= 0.99 of withdrawals, together >= 100,000,000."""
    return score_rule(ledger, IN_OUT_BEHAVIOUR, start, end)
