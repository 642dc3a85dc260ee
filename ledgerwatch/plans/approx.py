"""Approximate aggregates for dashboards at scale.

Sketches are built per task and merged, so nothing grows with the number of
rows: an HLL sketch per month, a quantile sketch per account, and a
frequent-items summary per partition for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.plans.monitoring import month_bucket
from ledgerwatch.schema import ACCOUNT, MONEY_SUM, VALUE_DATE

# Bytes that no UTF-8 string encodes to: the sketch key of the NULL account.
_NULL_KEY = "FF"


def _account_key() -> F.Column:
    return F.coalesce(F.encode(F.col(ACCOUNT), "UTF-8"), F.unhex(F.lit(_NULL_KEY)))


def approx_alerting_accounts_per_month(alerts: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct alerting accounts per month (NULL account counts as one).

    An HLL sketch with 2^12 buckets has a relative standard error near 1.6%;
    while a month holds few accounts the sketch keeps exact coupons, so small
    counts come out exact.
    """
    return alerts.groupBy(month_bucket().alias("year_month")).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(_account_key(), lg_config_k))).cast("bigint").alias("accounts_estimate")
    )


def approx_turnover_percentiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per account: days with turnover and approximate p50, p90, p99 of daily turnover.

    Daily turnover is the exact sum of the day's deposits and withdrawals.
    percentile_approx with accuracy 10,000 keeps the rank error under 0.01%.
    """
    dated = ledger.where(F.col(VALUE_DATE).isNotNull())
    daily = dated.groupBy(ACCOUNT, VALUE_DATE).agg(
        F.sum("deposit").alias("_d"), F.sum("withdrawal").alias("_w")
    )
    turnover = daily.select(
        ACCOUNT,
        (F.coalesce(F.col("_d"), F.lit(0)) + F.coalesce(F.col("_w"), F.lit(0))).cast(MONEY_SUM).alias("_t"),
    ).where(F.col("_d").isNotNull() | F.col("_w").isNotNull())
    p = F.percentile_approx("_t", [0.5, 0.9, 0.99], accuracy)
    per_account = turnover.groupBy(ACCOUNT).agg(F.count(F.lit(1)).alias("days"), p.alias("_p"))
    return per_account.select(
        ACCOUNT,
        "days",
        *[F.col("_p")[i].cast(MONEY_SUM).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_heavy_accounts(ledger: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Accounts holding at least `share` of all postings, from one pass in bounded memory.

    Spark's frequent-items sketch keeps at most `counters` accounts whatever the data size. Its
    estimates are never too low and off by a small part of a thousandth of all postings, so every
    account at the share is reported and none below half of it.
    """
    # The sketch counts no nulls, so accounts get a first letter and the NULL account has none.
    keyed = ledger.select(F.coalesce(F.concat(F.lit("="), ACCOUNT), F.lit("")).alias("_key"))
    most = int(2 / share)
    sketch = keyed.agg(F.expr(f"approx_top_k(_key, {most}, {max(counters, most)})").alias("top"), F.count("*").alias("n"))
    found = sketch.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * F.lit(share))
    account = F.when(F.col("item") != "", F.substring("item", 2, 1 << 30))
    return found.select(account.alias(ACCOUNT), F.col("count").cast("bigint").alias("postings_estimate"))
