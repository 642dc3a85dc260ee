"""Reconciling export files with the bank's own balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.schema import ACCOUNT

QUARTER = [ACCOUNT, "quarter_start"]
GROUP = ["export_file", *QUARTER]


def _sides(opening: Column, closing: Column) -> Column:
    pair = [F.struct(F.lit(n).alias("side"), v.cast("decimal(20,2)").alias("value")) for n, v in (("opening", opening), ("closing", closing))]
    return F.inline(F.array(*pair))


def file_balances(lines: DataFrame) -> DataFrame:
    """Possible opening and closing balances of each file, account and quarter: `side` and `value`.

    Lines have no order within a day. Each line of the first day may be the first one, with the balance
    before it as opening balance, and each line of the last day the last one.
    """
    usable = lines.where((F.col(ACCOUNT) != "") & F.col("booking_date").isNotNull() & F.col("balance").isNotNull())
    before = F.col("balance") + F.coalesce("withdrawal", F.lit(0)) - F.coalesce("deposit", F.lit(0))
    rows = usable.select("export_file", ACCOUNT, F.trunc("booking_date", "quarter").alias("quarter_start"), "booking_date", before.alias("before"), "balance")
    rows = rows.distinct()
    days = rows.groupBy(*GROUP).agg(F.min("booking_date").alias("first"), F.max("booking_date").alias("last"))
    opening = F.when(F.col("booking_date") == F.col("first"), F.col("before"))
    closing = F.when(F.col("booking_date") == F.col("last"), F.col("balance"))
    ends = rows.join(days, GROUP).where("booking_date = first or booking_date = last")
    return ends.select(*GROUP, _sides(opening, closing)).where("value is not null").distinct()


def export_file_reconciliation(lines: DataFrame, balances: DataFrame) -> DataFrame:
    """Per file, account and quarter, the pair of file and ledger balance that differs least, opening and closing.

    Of pairs that differ equally the lowest file value wins, then the lowest ledger value. `agrees`:
    both pairs exist and are equal. A file without usable lines has one row of nulls.

    File and ledger values of an account and quarter are sorted together: the nearest ledger values
    of a file value are then the last one before and the first one after it, and no pairs are formed.
    """
    files = file_balances(lines)
    ledger = balances.select(*QUARTER, _sides(F.col("opening_balance"), F.col("closing_balance"))).where("value is not null").distinct()
    both = files.withColumn("own", F.lit(None).cast("decimal(20,2)")).unionByName(ledger.withColumn("own", F.col("value")), allowMissingColumns=True)
    place = Window.partitionBy(*QUARTER, "side")
    below = F.last("own", ignorenulls=True).over(place.orderBy("value", F.desc("own")).rowsBetween(Window.unboundedPreceding, 0))
    above = F.last("own", ignorenulls=True).over(place.orderBy(F.desc("value"), F.desc("own")).rowsBetween(Window.unboundedPreceding, 0))
    near = both.select("*", below.alias("below"), above.alias("above")).where("own is null")

    def pair(ledger_value: Column) -> Column:
        gap = F.abs(F.col("value") - ledger_value)
        return F.struct(gap.isNull().alias("alone"), gap.alias("gap"), F.col("value").alias("file"), ledger_value.cast("decimal(18,2)").alias("ledger"))

    best = F.least(pair(F.col("below")), pair(F.col("above")))
    columns = [F.min(F.when(F.col("side") == s, best)).alias(s) for s in ("opening", "closing")]
    found = near.groupBy(*GROUP).agg(*columns)
    equal = [F.coalesce(F.col(f"{s}.gap") == 0, F.lit(False)) for s in ("opening", "closing")]
    values = [F.col(f"{s}.{v}").alias(f"{v}_{s}") for s in ("opening", "closing") for v in ("file", "ledger")]
    found = found.select(*GROUP, *values, (equal[0] & equal[1]).alias("agrees"))
    rest = lines.select("export_file").distinct().join(found, "export_file", "left_anti").withColumn("agrees", F.lit(False))
    return found.unionByName(rest, allowMissingColumns=True)
