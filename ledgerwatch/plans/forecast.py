"""Which accounts will alert next month, learnt from how account-months of the past went on.

Every account and month with postings is described by what was known of it: how near its last
trailing metrics came to the rules, its alerts in that month and before, and how active it was. A
logistic regression over these learns whether the next month had an alert. Its forecast of the
last month that is already over, made as if that month had not begun, is held against the alerts of
that month; the forecast of the coming month comes from the model only if it did better than plain shares.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import (
    ACCOUNT_BALANCE,
    CHEQUES,
    DEFAULT_RULES,
    IN_OUT_BEHAVIOUR,
    daily_measures,
    metric_name,
    rule_condition,
    with_rule_metrics,
)
from ledgerwatch.schema import ACCOUNT, VALUE_DATE
from ledgerwatch.sources.storage import save_table

#: Smallest probability that a forecast is charged with, so that one surprise doesn't decide a comparison.
LEAST = 1e-6


@dataclass(frozen=True)
class Forecast:
    """The chance of an alert per account, and the mean of -ln(chance given to what happened) in the month
    before, for the model and for plain shares; None where that month had nothing to measure."""

    chances: DataFrame
    model_loss: float | None
    shares_loss: float | None


def _month(day: Column) -> Column:
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def _log(value: Column) -> Column:
    number = F.coalesce(value.cast("double"), F.lit(0.0))
    return F.signum(number) * F.log10(F.abs(number) + 1)


def account_months(ledger: DataFrame, month: date) -> DataFrame:
    """One row per account and month before `month` with postings: account_id, month (months since year 0),
    alerted, next_alerted (null for the last month) and the columns named in `features`.

    Only rows that were booked and value-dated before `month` are looked at.
    """
    known = ledger.where((F.col("booking_date") < F.lit(month)) & (F.col(VALUE_DATE) < F.lit(month)))
    days = with_rule_metrics(daily_measures(known, DEFAULT_RULES), DEFAULT_RULES)

    def last(column: Column) -> Column:
        return F.max_by(column, F.col(VALUE_DATE))

    lowest, cheques = F.col(metric_name(ACCOUNT_BALANCE, "min_balance")), F.col(metric_name(CHEQUES, "rows"))
    deposits, withdrawals = (F.col(metric_name(IN_OUT_BEHAVIOUR, m)).cast("double") for m in ("deposits", "withdrawals"))
    turnover = F.coalesce(deposits, F.lit(0.0)) + F.coalesce(withdrawals, F.lit(0.0))
    flags = {f"days_{rule.rule_id}": F.count_if(rule_condition(rule)).cast("double") for rule in DEFAULT_RULES}
    months = days.groupBy(ACCOUNT, _month(F.col(VALUE_DATE)).alias("month")).agg(
        *[flag.alias(name) for name, flag in flags.items()],
        F.count("*").cast("double").alias("active_days"),
        F.log1p(F.sum("all_rows")).alias("postings"),
        F.log1p(F.sum("chq_rows")).alias("cheques"),
        F.log1p(F.max(cheques)).alias("most_cheques"),
        F.log1p(F.coalesce(last(cheques), F.lit(0))).alias("last_cheques"),
        _log(last(lowest)).alias("last_lowest"),
        _log(F.max(lowest)).alias("highest_lowest"),
        _log(last(F.col("all_min_balance"))).alias("last_balance"),
        _log(last(turnover)).alias("last_turnover"),
        _log(F.max(turnover)).alias("most_turnover"),
        F.coalesce(last(F.try_divide(deposits, deposits + withdrawals)), F.lit(0.5)).alias("inflow"),
        F.dayofmonth(F.max(VALUE_DATE)).cast("double").alias("last_day"),
    )
    alerted = sum((F.col(name) for name in flags), F.lit(0.0)) > 0
    months = months.withColumn("alerted", alerted.cast("double"))
    by_month = Window.partitionBy(ACCOUNT).orderBy("month")
    before = by_month.rangeBetween(Window.unboundedPreceding, 0)
    following = F.coalesce(F.max("alerted").over(by_month.rangeBetween(1, 1)), F.lit(0.0))
    final = month.year * 12 + month.month - 2
    return months.select(
        "*",
        # One alert and one quiet month are added, so that a new account isn't judged by its first month.
        ((F.sum("alerted").over(before) + 1) / (F.count("*").over(before) + 2)).alias("alert_share"),
        F.avg("alerted").over(by_month.rangeBetween(-2, 0)).alias("recent_share"),
        F.log1p(F.count("*").over(before)).alias("age"),
        F.when(F.col("month") < final, following).alias("next_alerted"),
    )


def features(months: DataFrame) -> list[str]:
    return [name for name in months.columns if name not in (ACCOUNT, "month", "next_alerted")]


def _by_shares(past: DataFrame, current: DataFrame) -> DataFrame:
    """The share of past account-months followed by an alert, apart for those with and without one of their own."""
    shares = {r["alerted"]: r["share"] for r in past.groupBy("alerted").agg(F.avg("next_alerted").alias("share")).collect()}
    overall = sum(shares.values()) / len(shares) if shares else 0.5
    chance = F.when(F.col("alerted") > 0, shares.get(1.0, overall)).otherwise(shares.get(0.0, overall))
    return current.select(ACCOUNT, chance.cast("double").alias("probability"))


def _by_model(past: DataFrame, current: DataFrame) -> DataFrame:
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    steps = [
        VectorAssembler(inputCols=features(past), outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="next_alerted", probabilityCol="_chances", regParam=1e-3, maxIter=50),
    ]
    found = Pipeline(stages=steps).fit(past).transform(current)
    return found.select(ACCOUNT, vector_to_array("_chances")[1].alias("probability"))


def loss(chances: DataFrame, alerted: DataFrame) -> float | None:
    """Mean of -ln(probability given to what happened); `alerted` holds the accounts that did alert, each once."""
    happened = alerted.select(F.col(ACCOUNT).alias("_account"), F.lit(True).alias("_alerted"))
    both = chances.join(happened, F.col(ACCOUNT).eqNullSafe(F.col("_account")), "left")
    given = F.when(F.col("_alerted"), F.col("probability")).otherwise(1 - F.col("probability"))
    return both.agg(F.avg(-F.log(F.greatest(given, F.lit(LEAST))))).first()[0]


def forecast_alerts(ledger: DataFrame, month: date) -> Forecast:
    """The chance that an account has an alert of a default rule in the month that starts on `month`.

    `chances` has one row (account_id, probability) for each account with a posting value-dated in the
    month before, a null account being one account. Rows booked or value-dated from `month` on
    change nothing. Without any past to learn from, every account gets 0.5.
    """
    def split(first: date) -> tuple[DataFrame, DataFrame]:
        months = save_table(account_months(ledger, first), "account-months")
        return months.where("next_alerted is not null"), months.where("next_alerted is null")

    past, current = split(month)
    previous = (month - timedelta(days=1)).replace(day=1)
    earlier, then = split(previous)
    alerted = current.where("alerted > 0")
    kinds = earlier.agg(F.count_distinct("next_alerted")).first()[0]
    if kinds < 2:  # nothing to tell apart
        return Forecast(_by_shares(past, current), None, loss(_by_shares(earlier, then), alerted))
    model_loss, shares_loss = loss(_by_model(earlier, then), alerted), loss(_by_shares(earlier, then), alerted)
    better = model_loss is not None and model_loss < shares_loss
    return Forecast((_by_model if better else _by_shares)(past, current), model_loss, shares_loss)
