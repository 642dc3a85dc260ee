"""Per account and value date aggregation of the ledger.

Every rule's trailing metric is a min, sum or count, and those merge exactly
from daily parts. Collapsing the ledger to one row per account and day before
any window is what keeps a very busy account cheap: the partial aggregate runs
before the shuffle, and afterwards an account holds at most one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schema import ACCOUNT, MONEY_SUM, VALUE_DATE


def daily_account_summary(ledger: DataFrame) -> DataFrame:
    """One row per account and value date: postings, lowest balance, cheques, money in and out.

    Rows without a value date are left out; a NULL account is one account, and
    repeated rows all count.
    """
    return (
        ledger.where(F.col(VALUE_DATE).isNotNull())
        .groupBy(ACCOUNT, VALUE_DATE)
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.min("balance").alias("min_balance"),
            F.count("cheque_no").alias("cheques"),
            F.sum("deposit").cast(MONEY_SUM).alias("deposits"),
            F.sum("withdrawal").cast(MONEY_SUM).alias("withdrawals"),
        )
    )
