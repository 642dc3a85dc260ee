"""The typed ledger stored by month of value date, kept current as files land."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.plans.monitoring import month_bucket
from ledgerwatch.plans.register import landed_between, landing_night
from ledgerwatch.plans.tables import balanced_by_month
from ledgerwatch.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerwatch.sources.tables import PartedTable

#: `landed_on`: the night that added the row, null for rows the table started with.
MONTHS_SCHEMA = T.StructType([*LEDGER_SCHEMA, T.StructField("landed_on", T.DateType()), T.StructField("year_month", T.StringType())])


def start_ledger_months(spark: SparkSession, path: str, ledger: DataFrame) -> PartedTable:
    """The ledger table below `path`, begun with `ledger` unless it has begun before."""
    table = PartedTable(spark, path, MONTHS_SCHEMA, "year_month")
    if table.mark() is None:
        rows = ledger.select(*LEDGER_COLUMNS, F.lit(None).cast("date").alias("landed_on"), month_bucket().alias("year_month"))
        table.write(balanced_by_month(rows, *LEDGER_COLUMNS), mark="0000-00-00")
    return table


def refresh_ledger_months(table: PartedTable, lines: DataFrame, nights: Sequence[date]) -> list[str | None]:
    """Add the typed `lines` that landed on `nights` to their months and return these; every line counts.

    Only months with new lines change, all in one step: a month is replaced once new lines are as many as
    those it has, and until then they lie beside them. Nights that the table already covers are passed
    over, so a job that was stopped can simply run again.
    """
    done = table.mark()
    nights = sorted(n for n in nights if n.isoformat() > done)
    if not nights:
        return []
    new = lines.withColumns({"landed_on": landing_night(), "year_month": month_bucket()}).where(F.col("landed_on").isin(*nights))
    new = new.where(landed_between(nights[0], nights[-1]))
    months = table.add(new.select(MONTHS_SCHEMA.names), mark=nights[-1], arrange=lambda rows: balanced_by_month(rows, *LEDGER_COLUMNS))
    table.remove_replaced()
    return months


def month_history(table: PartedTable) -> DataFrame:
    """Per month its rows, how many versions it has had (one for each night that added rows, and the
    first if it started with any), and the last night that changed it."""
    nights = F.count_distinct("landed_on") + F.max(F.col("landed_on").isNull().cast("int"))
    months = table.read().groupBy("year_month")
    return months.agg(F.count("*").alias("rows"), nights.alias("versions"), F.max("landed_on").alias("last_changed"))
