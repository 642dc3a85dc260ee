"""What-if analyses that tune rule parameters against the real ledger.

Each sweep scores many parameter settings in one pass: all look-backs are
frames of the same window operator over daily rows, and all thresholds are
conditional counts of one aggregate, so a sweep costs one shuffle pair however
many settings it covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.daily import daily_account_summary
from ledgerwatch.operators.rules import in_period, restrict_dates
from ledgerwatch.operators.windows import trailing_window
from ledgerwatch.schema import MONEY, VALUE_DATE

BALANCE_THRESHOLDS = (Decimal("250000"), Decimal("500000"), Decimal("1000000"), Decimal("2000000"), Decimal("5000000"))
BALANCE_LOOKBACKS = (10, 20, 30, 60)


def threshold_sweep_balance(
    ledger: DataFrame,
    start: date,
    end: date,
    thresholds: Sequence[Decimal] = BALANCE_THRESHOLDS,
    lookbacks: Sequence[int] = BALANCE_LOOKBACKS,
) -> DataFrame:
    """Balance-rule alert counts for every (threshold, look-back) pair, zeros included."""
    rows = restrict_dates(ledger, start - timedelta(days=max(lookbacks)), end)
    daily = daily_account_summary(rows)
    mins = daily.select(
        VALUE_DATE, *[F.min("min_balance").over(trailing_window(n)).alias(f"_min{n}") for n in lookbacks]
    ).where(in_period(start, end))
    counts, settings = [], []
    for t in thresholds:
        for n in lookbacks:
            name = f"_c{len(counts)}"
            counts.append(F.count(F.when(F.col(f"_min{n}") >= F.lit(Decimal(t)), 1)).alias(name))
            settings.append(
                F.struct(
                    F.lit(Decimal(t)).cast(MONEY).alias("threshold"),
                    F.lit(n).cast("int").alias("lookback_days"),
                    F.col(name).alias("alerts"),
                )
            )
    return mins.agg(*counts).select(F.inline(F.array(*settings)))


def lookback_sweep_cheques(
    ledger: DataFrame,
    start: date,
    end: date,
    lookbacks: Sequence[int] = tuple(range(5, 31)),
    min_counts: Sequence[int] = tuple(range(3, 9)),
) -> DataFrame:
    """Cheque-rule alert counts for every (look-back, minimum count) pair, zeros included.

    Only cheque postings can make or raise a cheque alert, so the sweep reads
    cheque rows alone.
    """
    cheques = restrict_dates(ledger.where(F.col("cheque_no").isNotNull()), start - timedelta(days=max(lookbacks)), end)
    daily = cheques.groupBy("account_id", VALUE_DATE).agg(F.count(F.lit(1)).alias("_today"))
    windows = daily.select(
        VALUE_DATE,
        *[F.sum("_today").over(trailing_window(n)).alias(f"_n{n}") for n in lookbacks],
    ).where(in_period(start, end))
    # One row per cheque day and look-back, then one narrow aggregate per look-back.
    per_lookback = windows.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("_lookback"), F.col(f"_n{n}").alias("_count")) for n in lookbacks]))
    )
    counts = per_lookback.groupBy("_lookback").agg(
        *[F.count(F.when(F.col("_count") >= k, 1)).alias(f"_k{k}") for k in min_counts]
    )
    # Look-backs with no cheque day in the period still get their zero rows.
    grid = daily.sparkSession.createDataFrame([(n,) for n in lookbacks], "_lookback int")
    filled = grid.join(counts, "_lookback", "left")
    return filled.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col("_lookback").cast("int").alias("lookback_days"),
                        F.lit(k).cast("int").alias("min_count"),
                        F.coalesce(F.col(f"_k{k}"), F.lit(0)).cast("bigint").alias("alerts"),
                    )
                    for k in min_counts
                ]
            )
        )
    )


def calibrate_balance_threshold(
    ledger: DataFrame,
    start: date,
    end: date,
    budget: int = 10_000,
    step: Decimal = Decimal("10000"),
    maximum: Decimal = Decimal("1000000000"),
    lookback: int = 20,
) -> DataFrame:
    """Lowest grid threshold whose balance rule raises at most `budget` alerts in the period.

    The grid is 0, step, 2·step … maximum. An account-day with trailing minimum
    m alerts for every grid threshold up to its bucket floor(m / step)·step, so
    counting days per bucket (at most maximum/step + 1 groups, whatever the
    data size) and summing buckets from the top gives alerts(T) for the whole
    grid at once. alerts(T) only falls right after a bucket, so the answer is 0
    or a bucket plus one step.
    """
    rows = restrict_dates(ledger, start - timedelta(days=lookback), end)
    daily = daily_account_summary(rows)
    m = F.min("min_balance").over(trailing_window(lookback))
    days = daily.select(VALUE_DATE, m.alias("_m")).where(in_period(start, end) & (F.col("_m") >= 0))
    bucket = F.least(F.floor(F.col("_m") / F.lit(step)) * F.lit(step), F.lit(maximum))
    per_bucket = days.groupBy(bucket.cast(MONEY).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    # Alerts of threshold bucket + step are the days in strictly higher buckets.
    # The frame runs over at most maximum/step + 1 bucket rows.
    above = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    candidates = per_bucket.select(
        (F.col("_bucket") + F.lit(step)).cast(MONEY).alias("threshold"),
        F.coalesce(F.sum("_n").over(above), F.lit(0)).cast("bigint").alias("alerts"),
    ).where(F.col("threshold") <= F.lit(maximum))
    # Every day with a non-negative minimum alerts at threshold 0.
    total = per_bucket.agg(
        F.lit(Decimal(0)).cast(MONEY).alias("threshold"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("alerts")
    )
    fitting = total.unionByName(candidates).where(F.col("alerts") <= budget)
    best = fitting.agg(F.min_by(F.struct("threshold", "alerts"), F.col("threshold")).alias("_best"))
    return best.select(F.col("_best.threshold").alias("threshold"), F.col("_best.alerts").alias("alerts"))
