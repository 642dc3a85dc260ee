"""Data-quality reports over raw statement exports and the ledger.

These run on the all-text export table before loading, so operators can
reject or repair files: parse failures per file, repeated lines, late files,
and a quarantine of unreadable lines with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.parsing import (
    clean_account_id,
    is_blank,
    parse_amount,
    parse_statement_date,
)
from ledgerwatch.schema import STATEMENT_FIELDS

AMOUNT_FIELDS = ("withdrawal_amt", "deposit_amt", "balance_amt")
DATE_FIELDS = ("txn_date", "value_date")
HEADER_ACCOUNT = "Account No"


def clean_account_ids(statements: DataFrame) -> DataFrame:
    """Each distinct raw account text (NULL included) with its cleaned account id."""
    raw = statements.select(F.col("account_no").alias("raw")).distinct()
    return raw.select("raw", clean_account_id("raw").alias("account_id"))


def normalize_amounts(statements: DataFrame) -> DataFrame:
    """Each distinct raw amount text of the three amount fields with its parsed decimal."""
    raw = statements.select(F.explode(F.array(*AMOUNT_FIELDS)).alias("raw")).distinct()
    return raw.select("raw", parse_amount("raw").alias("amount"))


def normalize_dates(statements: DataFrame) -> DataFrame:
    """Each distinct raw date text of the two date fields with its parsed date."""
    raw = statements.select(F.explode(F.array(*DATE_FIELDS)).alias("raw")).distinct()
    return raw.select("raw", parse_statement_date("raw").alias("parsed"))


def _date_failed(c: str) -> Column:
    return F.col(c).isNotNull() & parse_statement_date(c).isNull()


def _amount_failed(c: str) -> Column:
    return ~is_blank(c) & parse_amount(c).isNull()


def export_quality_report(statements: DataFrame) -> DataFrame:
    """Per export file: lines, parse failures per field, header lines, value-date range, landing time."""
    account = clean_account_id("account_no")
    value_date = parse_statement_date("value_date")
    bad_date = _date_failed("txn_date") | _date_failed("value_date")
    bad_amount = _amount_failed(AMOUNT_FIELDS[0]) | _amount_failed(AMOUNT_FIELDS[1]) | _amount_failed(AMOUNT_FIELDS[2])
    return statements.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(account.isNull() | (account == ""), 1)).alias("bad_account"),
        F.count(F.when(bad_date, 1)).alias("bad_date"),
        F.count(F.when(bad_amount, 1)).alias("bad_amount"),
        F.count(F.when(F.col("account_no") == HEADER_ACCOUNT, 1)).alias("header_lines"),
        F.min(value_date).alias("min_value_date"),
        F.max(value_date).alias("max_value_date"),
        F.max("landed_at").alias("landed_at"),
    )


def duplicate_lines_report(statements: DataFrame) -> DataFrame:
    """Line contents (all nine text fields, NULL equal to NULL) seen twice or more.

    Grouping treats NULLs as equal and compares text exactly. The count of
    files is a distinct aggregate that Spark expands into partial
    aggregates, so a content repeated across many files is still combined
    before the shuffle.
    """
    return (
        statements.groupBy(*STATEMENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("export_file").alias("files"))
        .where(F.col("occurrences") >= 2)
    )


def late_files_report(statements: DataFrame, allowed_lag_days: int = 10) -> DataFrame:
    """Export files that landed more than `allowed_lag_days` after their latest value date."""
    per_file = statements.groupBy("export_file").agg(
        F.max(parse_statement_date("value_date")).alias("max_value_date"),
        F.max("landed_at").alias("landed_at"),
    )
    # The landing day in UTC, whatever the session time zone.
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("landed_at")) / 86400).cast("int"))
    lag = F.date_diff(landed_day, F.col("max_value_date"))
    return (
        per_file.where(F.col("max_value_date").isNotNull())
        .select("export_file", "max_value_date", "landed_at", lag.cast("int").alias("lag_days"))
        .where(F.col("lag_days") > allowed_lag_days)
    )


def line_failures(statements: DataFrame) -> Column:
    """Sorted names of the fields of a line that hold text but cannot be read."""
    account = clean_account_id("account_no")
    checks = [
        ("account_no", F.col("account_no").isNotNull() & (account == "")),
        ("balance_amt", _amount_failed("balance_amt")),
        ("deposit_amt", _amount_failed("deposit_amt")),
        ("filler", ~F.col("filler").eqNullSafe(".")),
        ("txn_date", ~is_blank("txn_date") & parse_statement_date("txn_date").isNull()),
        ("value_date", ~is_blank("value_date") & parse_statement_date("value_date").isNull()),
        ("withdrawal_amt", _amount_failed("withdrawal_amt")),
    ]
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in sorted(checks)]))


def number_lines(statements: DataFrame, source: Column, position: Column, chunk_rows: int = 1 << 20) -> DataFrame:
    """Add line_no: the 1-based position of each line within its export file.

    Table order is (`source`, `position`), for example a Parquet file's path
    and the row index within it. Positions are counted in chunks of
    `chunk_rows` rows of one source, so no task sorts more than one chunk, even
    for a file holding a third of all lines; a small table of chunk sizes gives
    each chunk its offset.
    """
    keyed = statements.select(
        "*",
        source.alias("_source"),
        position.alias("_position"),
        F.floor(position / chunk_rows).alias("_chunk"),
    )
    chunk = ["export_file", "_source", "_chunk"]
    local = keyed.withColumn("_pos", F.row_number().over(Window.partitionBy(*chunk).orderBy("_position")))
    sizes = keyed.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("export_file").orderBy("_source", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*chunk, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, chunk)
    return joined.withColumn("line_no", (F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_source", "_position", "_chunk", "_pos", "_offset"
    )


def split_quarantine(statements: DataFrame, source: Column, position: Column) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (loadable lines, quarantine with export_file, line_no, reasons).

    A line is quarantined when a field that holds text cannot be read, its
    account is empty after cleaning, or its filler is not a single dot.
    Repeated header lines fail on their dates and amounts.
    """
    checked = statements.withColumn("reasons", line_failures(statements))
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    failed = number_lines(checked, source, position).where(F.size("reasons") > 0)
    return clean, failed.select("export_file", "line_no", "reasons")
