"""Where an account's money goes: withdrawals matched to the deposits that paid for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.schema import ACCOUNT, MONEY_SUM, VALUE_DATE


def _positive(column: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col(column) > 0, F.col(column))), F.lit(0)).cast(MONEY_SUM)


def trace_pass_through_funds(ledger: DataFrame) -> DataFrame:
    """How much of each day's deposits was paid out on which day, oldest deposits first.

    Deposits of a day arrive before its withdrawals leave. What withdrawals take beyond the deposits
    not yet spent comes from older funds and is not matched, also not to later deposits. Amounts that
    are null, zero or negative and rows without a value date don't count; a null account is one account.

    All deposits of an account are laid end to end on a line, each day a stretch of it. Withdrawals
    spend the same line from its start: after a day, spent = W - max(0, highest W - D so far), where D
    and W are the totals deposited and withdrawn. The ends of both days' stretches, put in one order,
    cut the line into pieces that belong to one day of deposits and one of withdrawals. An account has
    at most one row per calendar day by then, however busy it is.
    """
    daily = ledger.where(F.col(VALUE_DATE).isNotNull()).groupBy(ACCOUNT, VALUE_DATE)
    daily = daily.agg(_positive("deposit").alias("deposit"), _positive("withdrawal").alias("withdrawal"))
    past = Window.partitionBy(ACCOUNT).orderBy(VALUE_DATE).rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select("*", *(F.sum(c).over(past).cast(MONEY_SUM).alias(f"{c}s") for c in ("deposit", "withdrawal")))
    unpaid = F.greatest(F.max(F.col("withdrawals") - F.col("deposits")).over(past), F.lit(0))
    totals = totals.withColumn("spent", (F.col("withdrawals") - unpaid).cast(MONEY_SUM))

    def end(at: str, deposit_date: Column, withdrawal_date: Column) -> Column:
        dates = (d.cast("date").alias(n) for d, n in ((deposit_date, "deposit_date"), (withdrawal_date, "withdrawal_date")))
        return F.struct(F.col(at).alias("end"), *dates)

    day, none = F.col(VALUE_DATE), F.lit(None)
    ends = F.array(
        F.when(F.col("deposit") > 0, end("deposits", day, none)), F.when(F.col("withdrawal") > 0, end("spent", none, day))
    )
    ends = totals.select(ACCOUNT, F.inline(F.array_compact(ends)))
    # A day that spent nothing ends where an earlier one did; that one owns the stretch.
    back = Window.partitionBy(ACCOUNT).orderBy(F.desc("end"), F.desc("withdrawal_date"))
    so_far = back.rowsBetween(Window.unboundedPreceding, 0)
    pieces = ends.select(
        ACCOUNT,
        *(F.last(d, ignorenulls=True).over(so_far).alias(d) for d in ("deposit_date", "withdrawal_date")),
        (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).cast(MONEY_SUM).alias("amount"),
    )
    matched = pieces.where("amount > 0 and deposit_date is not null and withdrawal_date is not null")
    return matched.withColumn("days_held", F.datediff("withdrawal_date", "deposit_date"))
