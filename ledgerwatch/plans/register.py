"""The alert register: which alerts stood on which nights, as files landed night by night.

On each night the rules are scored over all lines landed so far, with that night as the last day
examined. Late and back-valued lines can thus raise alerts for past days and withdraw earlier ones,
and an alert for a coming day appears once that day has come, also if nothing new landed for its account.

Only what a night can change is scored again: for each account with new lines, the days from its
earliest new value date to the latest one plus the longest look-back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators.rules import DEFAULT_RULES, RuleSpec, daily_measures, explode_alerts, rule_condition, with_rule_metrics
from ledgerwatch.plans.monitoring import month_bucket
from ledgerwatch.schema import ACCOUNT, ALERT_SCHEMA, MONEY_SUM, RULE_ID, VALUE_DATE
from ledgerwatch.sources.tables import PartedTable

ALERT = [ACCOUNT, VALUE_DATE, RULE_ID]
#: An alert for a coming day waits in the register without `raised_on`.
REGISTER_SCHEMA = T.StructType(
    [*ALERT_SCHEMA, T.StructField("raised_on", T.DateType()), T.StructField("withdrawn_on", T.DateType()), T.StructField("year_month", T.StringType())]
)


def landing_night(landed_at: str = "landed_at") -> Column:
    """The UTC date of a landing time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(landed_at)) / 86_400_000_000).cast("int"))


def landed_between(first: date, last: date, landed_at: str = "landed_at") -> Column:
    """Whether a landing time lies on the UTC dates `first` to `last`, in a form that lets Parquet skip other rows."""
    start, end = (F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * 86_400_000_000)) for day in (first, last + timedelta(days=1)))
    return (F.col(landed_at) >= start) & (F.col(landed_at) < end)


def open_register(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, path, REGISTER_SCHEMA, "year_month")


def standing_alerts(register: PartedTable) -> DataFrame:
    """All alerts with the night that raised them and the one, if any, that withdrew them."""
    return register.read().where("raised_on is not null").drop("year_month")


def _same_account(a: str, b: str) -> Column:
    return F.col(f"{a}.{ACCOUNT}").eqNullSafe(F.col(f"{b}.{ACCOUNT}"))


def _score_nights(daily: DataFrame, changes: DataFrame, rules: Sequence[RuleSpec]) -> DataFrame:
    """Alerts (with `night`) on the days that each change reaches, over the lines landed by its night."""
    lookback = max(r.lookback for r in rules)
    reach = (
        _same_account("d", "c")
        & (F.col("d.night") <= F.col("c.night"))
        & F.col(f"d.{VALUE_DATE}").between(F.date_sub("c.since", lookback), F.col("c.until"))
    )
    keys = ["night", "since", ACCOUNT]
    measures = [c for c in daily.columns if c not in (ACCOUNT, VALUE_DATE, "night")]
    known = daily.alias("d").join(changes.alias("c"), reach).select("c.*", f"d.{VALUE_DATE}", *measures)

    def merged(name: str) -> Column:
        whole = F.min(name) if name.endswith("min_balance") else F.sum(name)
        return (whole.cast(MONEY_SUM) if name.endswith(("deposits", "withdrawals")) else whole).alias(name)

    days = known.groupBy(*keys, VALUE_DATE).agg(*map(merged, measures))
    metrics = with_rule_metrics(days, rules, keys=keys).where(F.col(VALUE_DATE) >= F.col("since"))
    flags = [f"_flag{i}" for i in range(len(rules))]
    flagged = metrics.select(*keys, VALUE_DATE, *(rule_condition(r).alias(f) for r, f in zip(rules, flags)))
    return explode_alerts(flagged, [r.rule_id for r in rules], flags, keys).drop("since")


def register_nights(
    register: PartedTable, lines: DataFrame, nights: Sequence[date], rules: Sequence[RuleSpec] = DEFAULT_RULES
) -> None:
    """Carry the register on over `nights`, dates on which files landed; nights it already covers change nothing.

    `lines` holds ledger columns and landed_at of all lines landed by the last night; later ones are
    not looked at. Several nights are registered in one pass, each as if run on its own.
    """
    done = register.mark()
    nights = sorted(n for n in nights if done is None or n.isoformat() > done)
    if not nights:
        return
    lines = lines.withColumn("night", landing_night()).where(F.col("night") <= F.lit(nights[-1]))
    daily = daily_measures(lines, rules, keys=(ACCOUNT, "night"))
    new = daily if done is None else daily.where(F.col("night") > F.lit(date.fromisoformat(done)))
    until = F.date_add(F.max(VALUE_DATE), max(r.lookback for r in rules)).alias("until")
    changes = new.groupBy(ACCOUNT, "night").agg(F.min(VALUE_DATE).alias("since"), until)

    # Months that may change: those reached by new lines, and those of days that have come since.
    passed = register.spark.createDataFrame([(date.fromisoformat(done) if done else nights[0], nights[-1])], "since date, until date")
    month = F.explode(F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))).alias("month")
    reached = changes.select("since", "until").union(passed).select(month).distinct()
    months = [r[0] for r in reached.select(F.date_format("month", "yyyy-MM")).collect()]

    stored = register.read(months)
    settled = stored.where("withdrawn_on is not null")
    standing = stored.where("withdrawn_on is null").select(*ALERT, "raised_on", F.lit(None).cast("date").alias("night"), F.lit(1).alias("holds"))
    holds = _score_nights(daily, changes, rules).select(*ALERT, F.lit(None).cast("date").alias("raised_on"), "night", F.lit(1).alias("holds"))
    ever = standing.union(holds)
    # Where a change reaches the day of an alert and doesn't confirm it, the alert no longer holds.
    reaches = _same_account("a", "c") & F.col(f"a.{VALUE_DATE}").between(F.col("c.since"), F.col("c.until"))
    judged = ever.select(*ALERT).distinct().alias("a").join(changes.alias("c"), reaches)
    judged = judged.select(*(f"a.{c}" for c in ALERT), F.lit(None).cast("date").alias("raised_on"), "c.night", F.lit(0).alias("holds"))
    points = ever.union(judged).groupBy(*ALERT, "night").agg(F.max("raised_on").alias("raised_on"), F.max("holds").alias("holds"))

    order = Window.partitionBy(*ALERT).orderBy("night")
    turns = points.withColumn("_before", F.lag("holds", 1, 0).over(order)).where("holds <> _before")
    runs = turns.withColumn("withdrawn_on", F.lead("night").over(order)).where("holds = 1")
    first = F.greatest("night", VALUE_DATE)
    raised = F.get(F.filter(F.array(*map(F.lit, nights)), lambda n: n >= first), F.lit(0))
    runs = runs.withColumn("raised_on", F.coalesce("raised_on", raised))
    runs = runs.where("withdrawn_on is null or raised_on < withdrawn_on")
    after = runs.select(*ALERT, "raised_on", "withdrawn_on", month_bucket().alias("year_month")).unionByName(settled)
    register.write(after, mark=nights[-1], emptied=months)
