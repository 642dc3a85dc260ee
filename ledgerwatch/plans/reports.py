"""Reports over alerts and the ledger for case handlers and dashboards.

All are aggregations that Spark runs with partial (map-side) aggregation, so a
busy account or month is combined before it is shuffled. Windows appear only
where an order matters, partitioned so that a partition is bounded by the
calendar (one row per account and day) rather than by an account's postings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.daily import daily_account_summary
from ledgerwatch.operators.rules import DEFAULT_RULES
from ledgerwatch.plans.monitoring import month_bucket
from ledgerwatch.schema import ACCOUNT, MONEY_SUM, RULE_ID, VALUE_DATE


def alerts_by_rule_month(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct alerting accounts (NULL account is one) per month and rule."""
    return alerts.groupBy(month_bucket().alias("year_month"), RULE_ID).agg(
        F.count(F.lit(1)).alias("alert_count"),
        # A struct is never NULL, so the NULL account is counted as an account.
        F.countDistinct(F.struct(ACCOUNT)).alias("accounts"),
    )


def alert_rollup_month_rule(alerts: DataFrame) -> DataFrame:
    """Alert counts per month and rule with subtotals per month, per rule and overall (0 without alerts)."""
    counted = alerts.select(month_bucket().alias("year_month"), RULE_ID, F.lit(1).alias("_n"))
    # A row that counts nothing makes sure that there is a grand total.
    nothing = alerts.sparkSession.range(1).select(F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(0))
    totals = counted.union(nothing).cube("year_month", RULE_ID).agg(F.sum("_n").alias("alert_count"), F.grouping_id().alias("_level"))
    return totals.where((F.col("alert_count") > 0) | (F.col("_level") == 3)).drop("_level")


def daily_alert_counts(alerts: DataFrame, rule_ids: Sequence[str] = tuple(r.rule_id for r in DEFAULT_RULES)) -> DataFrame:
    """Per alerting day: all alerts and each rule's alerts (0 when none)."""
    per_rule = [F.count(F.when(F.col(RULE_ID) == F.lit(r), F.lit(1))).alias(r) for r in rule_ids]
    return alerts.groupBy(VALUE_DATE).agg(F.count(F.lit(1)).alias("total"), *per_rule)


def top_alerting_accounts(alerts: DataFrame, k: int = 100) -> DataFrame:
    """The k accounts with most alerts, ties by account id (NULL last), ranked 1..k.

    Spark plans order-then-limit as a top-k (each task keeps k rows), so only
    k rows per task reach the final ranking.
    """
    per_account = alerts.groupBy(ACCOUNT).agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.countDistinct(VALUE_DATE).alias("alert_days"),
    )
    order = [F.col("alert_count").desc(), F.col(ACCOUNT).asc_nulls_last()]
    top = per_account.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        ACCOUNT,
        "alert_count",
        "alert_days",
    )


def alert_episodes(alerts: DataFrame, gap_days: int = 7) -> DataFrame:
    """Merge each account's alerts of one rule into episodes of nearby days.

    A new episode starts when the previous alert day of the same account and
    rule is more than `gap_days` earlier. Each partition holds at most one row
    per calendar day, since alerts are unique per account, day and rule.
    """
    w = Window.partitionBy(ACCOUNT, RULE_ID).orderBy(VALUE_DATE)
    starts = alerts.select(
        ACCOUNT,
        RULE_ID,
        VALUE_DATE,
        F.coalesce(F.date_diff(F.col(VALUE_DATE), F.lag(VALUE_DATE).over(w)) > gap_days, F.lit(True))
        .cast("int")
        .alias("_starts"),
    )
    numbered = starts.withColumn("_episode", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(ACCOUNT, RULE_ID, "_episode").agg(
        F.min(VALUE_DATE).alias("first_day"),
        F.max(VALUE_DATE).alias("last_day"),
        F.count(F.lit(1)).alias("alert_days"),
    ).drop("_episode")


def account_alert_profile(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per account with dated postings: posting days, alerts per default rule, first and last alert."""
    activity = daily_account_summary(ledger).groupBy(ACCOUNT).agg(F.count(F.lit(1)).alias("posting_days"))
    names = {"account_balance": "alerts_balance", "cheques": "alerts_cheques", "in_out_behaviour": "alerts_in_out"}
    per_account = alerts.groupBy(ACCOUNT).agg(
        *[F.count(F.when(F.col(RULE_ID) == F.lit(r), F.lit(1))).alias(n) for r, n in names.items()],
        F.min(VALUE_DATE).alias("first_alert"),
        F.max(VALUE_DATE).alias("last_alert"),
    )
    joined = activity.join(per_account, activity[ACCOUNT].eqNullSafe(per_account[ACCOUNT]), "left")
    return joined.select(
        activity[ACCOUNT],
        "posting_days",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names.values()],
        "first_alert",
        "last_alert",
    )


def rule_overlap_pairs(alerts: DataFrame, rule_ids: Sequence[str] = tuple(r.rule_id for r in DEFAULT_RULES)) -> DataFrame:
    """For each pair of rules: account-days alerting on both, or on only one of them."""
    ids = sorted(rule_ids)
    flags = alerts.groupBy(ACCOUNT, VALUE_DATE).agg(
        *[F.max(F.col(RULE_ID) == F.lit(r)).alias(f"_has{i}") for i, r in enumerate(ids)]
    )
    aggs, rows = [], []
    for n, (i, j) in enumerate(combinations(range(len(ids)), 2)):
        a, b = F.col(f"_has{i}"), F.col(f"_has{j}")
        aggs += [
            F.count(F.when(a & b, 1)).alias(f"_both{n}"),
            F.count(F.when(a & ~b, 1)).alias(f"_a{n}"),
            F.count(F.when(~a & b, 1)).alias(f"_b{n}"),
        ]
        rows.append(
            F.struct(
                F.lit(ids[i]).alias("rule_a"),
                F.lit(ids[j]).alias("rule_b"),
                F.col(f"_both{n}").alias("both"),
                F.col(f"_a{n}").alias("only_a"),
                F.col(f"_b{n}").alias("only_b"),
            )
        )
    return flags.agg(*aggs).select(F.inline(F.array(*rows)))


def monthly_account_flows(ledger: DataFrame) -> DataFrame:
    """Per account and month: postings, money in and out, cheques, lowest and highest balance."""
    return (
        ledger.where(F.col(VALUE_DATE).isNotNull())
        .groupBy(ACCOUNT, month_bucket().alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum("deposit").cast(MONEY_SUM).alias("deposits"),
            F.sum("withdrawal").cast(MONEY_SUM).alias("withdrawals"),
            F.count("cheque_no").alias("cheques"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
    )


def cheque_number_reuse(ledger: DataFrame) -> DataFrame:
    """Cheque numbers (exact text) posted on two or more rows of one account."""
    return (
        ledger.where(F.col("cheque_no").isNotNull())
        .groupBy(ACCOUNT, "cheque_no")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            F.min(VALUE_DATE).alias("first_date"),
            F.max(VALUE_DATE).alias("last_date"),
        )
        .where(F.col("uses") >= 2)
    )


def future_dated_entries(ledger: DataFrame, today: date) -> DataFrame:
    """Per account, the rows value-dated after `today`, which history runs leave out."""
    return (
        ledger.where(F.col(VALUE_DATE) > F.lit(today))
        .groupBy(ACCOUNT)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(VALUE_DATE).alias("earliest"),
            F.max(VALUE_DATE).alias("latest"),
        )
    )


def dormant_reactivations(ledger: DataFrame, gap_days: int = 180, min_turnover: object = 1_000_000) -> DataFrame:
    """Account-days on which an account posts again after at least `gap_days` silent days
    with a day's turnover (deposits plus withdrawals) of at least `min_turnover`.

    The lag runs over one row per account and day, so a partition is bounded by
    the calendar however busy the account is.
    """
    daily = daily_account_summary(ledger)
    previous = F.lag(VALUE_DATE).over(Window.partitionBy(ACCOUNT).orderBy(VALUE_DATE))
    turnover = (F.coalesce(F.col("deposits"), F.lit(0)) + F.coalesce(F.col("withdrawals"), F.lit(0))).cast(MONEY_SUM)
    days = daily.select(
        ACCOUNT,
        VALUE_DATE,
        previous.alias("previous_posting_day"),
        "postings",
        turnover.alias("turnover"),
    ).withColumn("gap_days", F.date_diff(F.col(VALUE_DATE), F.col("previous_posting_day")))
    return days.where(
        (F.col("gap_days") >= gap_days) & (F.col("turnover") >= F.lit(Decimal(str(min_turnover))))
    ).select(ACCOUNT, VALUE_DATE, "previous_posting_day", "gap_days", "postings", "turnover")
