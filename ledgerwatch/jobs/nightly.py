"""Nightly jobs over the export table `statement_lines`, as its files land."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.jobs.exports import TYPED_LINES_WITH_FILE_SQL, typed_lines
from ledgerwatch.jobs.ledger import default_rule_alerts_sql
from ledgerwatch.plans import months, reconciliation, register
from ledgerwatch.sources.exports import ExportLedger
from ledgerwatch.sources.storage import new_table_dir, read_table

#: Nights registered in one pass when a job catches up.
NIGHTS_AT_ONCE = 40

# The alerts of every night over all lines landed by then, and runs of nights without a gap.
NIGHTLY_ALERT_REGISTER_SQL = f"""
WITH lines AS (
  SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS landed_on FROM ({TYPED_LINES_WITH_FILE_SQL})
),
nights AS (
  SELECT night, row_number() OVER (ORDER BY night) AS i FROM (SELECT DISTINCT landed_on AS night FROM lines)
),
known AS (SELECT n.night, l.* FROM nights n JOIN lines l ON l.landed_on <= n.night),
alerts AS ({default_rule_alerts_sql("known", "1900-01-01", "9999-12-31", keys="night, account_id")}),
standing AS (
  SELECT a.*, i, i - row_number() OVER (PARTITION BY account_id, value_date, rule_id ORDER BY i) AS run
  FROM alerts a JOIN nights USING (night) WHERE value_date <= night
),
runs AS (
  SELECT account_id, value_date, rule_id, min(night) AS raised_on, max(i) AS last
  FROM standing GROUP BY account_id, value_date, rule_id, run
)
SELECT account_id, value_date, rule_id, raised_on, n.night AS withdrawn_on
FROM runs LEFT JOIN nights n ON n.i = runs.last + 1
"""


def landed_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[date]]:
    """Every typed line with its file and landing time, stored once, and the nights on which files landed."""
    path = new_table_dir(spark, "landed-lines")
    typed_lines(spark, tables_dir, keep=("export_file", "landed_at")).write.parquet(path)
    lines = spark.read.parquet(path)
    nights = lines.select(register.landing_night().alias("night")).distinct().where("night is not null")
    return lines, sorted(r[0] for r in nights.collect())


def nightly_alert_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert with the night that raised it and the night, if any, that withdrew it."""
    lines, nights = landed_lines(spark, tables_dir)
    table = register.open_register(spark, new_table_dir(spark, "alert-register"))
    for i in range(0, len(nights), NIGHTS_AT_ONCE):
        register.register_nights(table, lines, nights[i : i + NIGHTS_AT_ONCE])
    return register.standing_alerts(table)


REPLACE_REEXPORTED_FILES_SQL = f"""
SELECT * FROM ({TYPED_LINES_WITH_FILE_SQL})
QUALIFY rank() OVER (PARTITION BY regexp_replace(export_file, '_v[0-9]+\\.csv$', '.csv') ORDER BY landed_at DESC, export_file DESC) = 1
"""


def replace_reexported_files(spark: SparkSession, tables_dir: str, loads: int = 4) -> DataFrame:
    """The ledger after all files are loaded, of each export only the newest version."""
    lines, nights = landed_lines(spark, tables_dir)
    ledger = ExportLedger(spark, new_table_dir(spark, "export-ledger"))
    size = -(-len(nights) // loads) or 1
    for i in range(0, len(nights), size):
        ledger.load(lines.where(register.landing_night().between(F.lit(nights[i]), F.lit(nights[i : i + size][-1]))))
    return ledger.read()


# Every file value of a first or last day against every ledger value.
EXPORT_FILE_RECONCILIATION_SQL = f"""
WITH usable AS (
  SELECT *, CAST(date_trunc('quarter', booking_date) AS DATE) AS quarter_start
  FROM ({TYPED_LINES_WITH_FILE_SQL}) WHERE account_id <> '' AND booking_date IS NOT NULL AND balance IS NOT NULL
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY export_file, account_id, quarter_start ORDER BY booking_date) AS early,
            rank() OVER (PARTITION BY export_file, account_id, quarter_start ORDER BY booking_date DESC) AS late
  FROM usable
),
file_values AS (
  SELECT export_file, account_id, quarter_start, 'opening' AS side, balance + coalesce(withdrawal, 0) - coalesce(deposit, 0) AS v FROM ranked WHERE early = 1
  UNION ALL
  SELECT export_file, account_id, quarter_start, 'closing', balance FROM ranked WHERE late = 1
),
ledger_values AS (
  SELECT account_id, quarter_start, 'opening' AS side, opening_balance AS l FROM ledger_balances WHERE opening_balance IS NOT NULL
  UNION ALL
  SELECT account_id, quarter_start, 'closing', closing_balance FROM ledger_balances WHERE closing_balance IS NOT NULL
),
best AS (
  SELECT export_file, account_id, quarter_start, side, v, l
  FROM file_values LEFT JOIN ledger_values USING (account_id, quarter_start, side)
  QUALIFY row_number() OVER (PARTITION BY export_file, account_id, quarter_start, side ORDER BY abs(v - l), v, l) = 1
)
SELECT export_file, account_id, quarter_start, o.v, o.l, c.v, c.l, coalesce(o.v = o.l AND c.v = c.l, false)
FROM (SELECT DISTINCT export_file FROM statement_lines)
LEFT JOIN (SELECT * FROM best WHERE side = 'opening') o USING (export_file)
LEFT JOIN (SELECT * FROM best WHERE side = 'closing') c USING (export_file, account_id, quarter_start)
"""


def export_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing balance of each export file against the bank's books."""
    lines = typed_lines(spark, tables_dir, keep=("export_file",))
    return reconciliation.export_file_reconciliation(lines, read_table(spark, tables_dir, "ledger_balances"))


REFRESH_LEDGER_MONTHS_SQL = f"""
WITH rows AS (
  SELECT value_date, CAST(NULL AS DATE) AS night FROM ledger_entries
  UNION ALL
  SELECT value_date, CAST(timezone('UTC', landed_at) AS DATE) FROM ({TYPED_LINES_WITH_FILE_SQL})
)
SELECT strftime(value_date, '%Y-%m') AS year_month, count(*) AS rows,
       count(DISTINCT night) + max(CASE WHEN night IS NULL THEN 1 ELSE 0 END) AS versions, max(night) AS last_changed
FROM rows GROUP BY 1
"""


def refresh_ledger_months(spark: SparkSession, tables_dir: str, nights_at_once: int = 10) -> DataFrame:
    """The history of each month of the ledger table after all files have landed."""
    table = months.start_ledger_months(spark, new_table_dir(spark, "ledger-months"), read_table(spark, tables_dir, "ledger_entries"))
    lines, nights = landed_lines(spark, tables_dir)
    for i in range(0, len(nights), nights_at_once):
        months.refresh_ledger_months(table, lines, nights[i : i + nights_at_once])
    return months.month_history(table)
