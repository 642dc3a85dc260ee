"""Trailing per-account windows over value dates.

A look-back of N days covers value dates d-N … d, both ends included, so it
spans N+1 dates. The frame is a RANGE over the day number, so every row of one
day sees the others, and days are counted as calendar days whatever the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwatch.operators.daily import daily_account_summary
from ledgerwatch.schema import ACCOUNT, MONEY_SUM, VALUE_DATE


def trailing_window(days: int | None, partition_by: tuple[str, ...] = (ACCOUNT,)) -> WindowSpec:
    """Frame over the last `days` days of an account; None or 0 is the day itself."""
    n = days or 0
    return Window.partitionBy(*partition_by).orderBy(F.unix_date(F.col(VALUE_DATE))).rangeBetween(-n, 0)


def rolling_min_balance(ledger: DataFrame, days: int = 20) -> DataFrame:
    """Per account and posting day, the lowest balance over the trailing window.

    Rows are first collapsed to one per account and day, so a frame holds at
    most days+1 rows however busy the account is.
    """
    daily = daily_account_summary(ledger)
    return daily.select(
        ACCOUNT,
        VALUE_DATE,
        F.min("min_balance").over(trailing_window(days)).alias("min_balance"),
    )


def rolling_cheque_count(ledger: DataFrame, days: int = 20) -> DataFrame:
    """Per account and posting day, cheque postings over the trailing window."""
    daily = daily_account_summary(ledger)
    return daily.select(
        ACCOUNT,
        VALUE_DATE,
        F.sum("cheques").over(trailing_window(days)).cast("bigint").alias("cheque_count"),
    )


def flow_turnover(deposits: Column, withdrawals: Column) -> Column:
    """Deposits plus withdrawals; NULL when either side is NULL."""
    return (deposits + withdrawals).cast(MONEY_SUM)


def flow_ratio(deposits: Column, withdrawals: Column) -> Column:
    """Deposits over withdrawals as a double; NULL when undefined."""
    return F.try_divide(deposits.cast("double"), withdrawals.cast("double"))


def rolling_flow_sums(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Per account and posting day, trailing sums of deposits and withdrawals."""
    daily = daily_account_summary(ledger)
    w = trailing_window(days)
    sums = daily.select(
        ACCOUNT,
        VALUE_DATE,
        F.sum("deposits").over(w).cast(MONEY_SUM).alias("sum_deposits"),
        F.sum("withdrawals").over(w).cast(MONEY_SUM).alias("sum_withdrawals"),
    )
    return sums.select(
        "*",
        flow_turnover(F.col("sum_deposits"), F.col("sum_withdrawals")).alias("turnover"),
        flow_ratio(F.col("sum_deposits"), F.col("sum_withdrawals")).alias("ratio"),
    )
