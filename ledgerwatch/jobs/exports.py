"""Jobs over the raw export table `statement_lines` (and the ledger it feeds)."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.jobs.ledger import default_rule_alerts_sql
from ledgerwatch.plans import changes, quality, requests
from ledgerwatch.schema import LEDGER_COLUMNS, STATEMENT_FIELDS
from ledgerwatch.sources import statements as stmt
from ledgerwatch.sources.storage import new_table_dir, read_table

TODAY = date(2026, 12, 31)
LEDGER_TODAY = date(2026, 12, 31)
LOAD_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)
ALLOWED_LAG_DAYS = 10


def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_lines")


def typed_lines(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every export line parsed into the typed ledger (plus the `keep` columns)."""
    return stmt.prepare_ledger(statement_lines(spark, tables_dir), keep)


# ---------------------------------------------------------------------------
# SQL statements stating what the jobs return.

# Parsing rules of the typed ledger, as SQL expressions over a text column {c}.
ACCOUNT_SQL = "trim(replace({c}, '''', ''), ' ')"
AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(translate({c}, ', \t\r\n.', '.'), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
    "THEN TRY_CAST(translate({c}, ', \t\r\n.', '.') AS DECIMAL(18,2)) END"
)
# English three-letter month names, January first.
MONTHS_SQL = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN "
    "CAST(try_strptime(printf('%04d-%02d-%02d', 2000 + CAST(split_part({c}, '-', 3) AS INT), "
    f"list_position({MONTHS_SQL}, lower(split_part({{c}}, '-', 2))), "
    "CAST(split_part({c}, '-', 1) AS INT)), '%Y-%m-%d') AS DATE) END"
)
CHEQUE_SQL = "CASE WHEN regexp_full_match({c}, '[ \t\r\n]*') THEN NULL ELSE {c} END"
BLANK_SQL = "({c} IS NULL OR regexp_full_match({c}, '[ \t\r\n]*'))"

TYPED_LINES_SQL = f"""
SELECT {ACCOUNT_SQL.format(c="account_no")} AS account_id,
       {DATE_SQL.format(c="txn_date")} AS booking_date,
       details,
       {CHEQUE_SQL.format(c="chq_no")} AS cheque_no,
       {DATE_SQL.format(c="value_date")} AS value_date,
       {AMOUNT_SQL.format(c="withdrawal_amt")} AS withdrawal,
       {AMOUNT_SQL.format(c="deposit_amt")} AS deposit,
       {AMOUNT_SQL.format(c="balance_amt")} AS balance
FROM statement_lines
"""

PREPARE_LEDGER_SQL = TYPED_LINES_SQL
LOAD_LEDGER_SQL = TYPED_LINES_SQL

CLEAN_ACCOUNT_IDS_SQL = f"""
SELECT raw, {ACCOUNT_SQL.format(c="raw")} AS account_id
FROM (SELECT DISTINCT account_no AS raw FROM statement_lines)
"""

NORMALIZE_AMOUNTS_SQL = f"""
SELECT raw, {AMOUNT_SQL.format(c="raw")} AS amount FROM (
  SELECT withdrawal_amt AS raw FROM statement_lines UNION
  SELECT deposit_amt FROM statement_lines UNION
  SELECT balance_amt FROM statement_lines)
"""

NORMALIZE_DATES_SQL = f"""
SELECT raw, {DATE_SQL.format(c="raw")} AS parsed FROM (
  SELECT txn_date AS raw FROM statement_lines UNION SELECT value_date FROM statement_lines)
"""

_BAD_AMOUNT = " OR ".join(
    f"(NOT {BLANK_SQL.format(c=c)} AND {AMOUNT_SQL.format(c=c)} IS NULL)" for c in quality.AMOUNT_FIELDS
)
EXPORT_QUALITY_REPORT_SQL = f"""
SELECT export_file, count(*) AS lines,
  count(*) FILTER (WHERE account_no IS NULL OR {ACCOUNT_SQL.format(c="account_no")} = '') AS bad_account,
  count(*) FILTER (WHERE (txn_date IS NOT NULL AND {DATE_SQL.format(c="txn_date")} IS NULL)
                      OR (value_date IS NOT NULL AND {DATE_SQL.format(c="value_date")} IS NULL)) AS bad_date,
  count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount,
  count(*) FILTER (WHERE account_no = 'Account No') AS header_lines,
  min({DATE_SQL.format(c="value_date")}) AS min_value_date,
  max({DATE_SQL.format(c="value_date")}) AS max_value_date,
  max(landed_at) AS landed_at
FROM statement_lines GROUP BY export_file
"""

_FIELDS = ", ".join(STATEMENT_FIELDS)
DUPLICATE_LINES_REPORT_SQL = f"""
SELECT {_FIELDS}, count(*) AS occurrences, count(DISTINCT export_file) AS files
FROM statement_lines GROUP BY {_FIELDS} HAVING count(*) >= 2
"""

LATE_FILES_REPORT_SQL = f"""
WITH f AS (
  SELECT export_file, max({DATE_SQL.format(c="value_date")}) AS max_value_date, max(landed_at) AS landed_at
  FROM statement_lines GROUP BY export_file
)
SELECT export_file, max_value_date, landed_at,
       CAST(date_diff('day', max_value_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INT) AS lag_days
FROM f WHERE max_value_date IS NOT NULL
  AND date_diff('day', max_value_date, CAST(timezone('UTC', landed_at) AS DATE)) > {ALLOWED_LAG_DAYS}
"""


_REASONS = [
    ("account_no", f"account_no IS NOT NULL AND {ACCOUNT_SQL.format(c='account_no')} = ''"),
    ("balance_amt", f"NOT {BLANK_SQL.format(c='balance_amt')} AND {AMOUNT_SQL.format(c='balance_amt')} IS NULL"),
    ("deposit_amt", f"NOT {BLANK_SQL.format(c='deposit_amt')} AND {AMOUNT_SQL.format(c='deposit_amt')} IS NULL"),
    ("filler", "filler IS DISTINCT FROM '.'"),
    ("txn_date", f"NOT {BLANK_SQL.format(c='txn_date')} AND {DATE_SQL.format(c='txn_date')} IS NULL"),
    ("value_date", f"NOT {BLANK_SQL.format(c='value_date')} AND {DATE_SQL.format(c='value_date')} IS NULL"),
    ("withdrawal_amt", f"NOT {BLANK_SQL.format(c='withdrawal_amt')} AND {AMOUNT_SQL.format(c='withdrawal_amt')} IS NULL"),
]
QUARANTINE_BAD_LINES_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM statement_lines),
lines AS (SELECT *, row_number() OVER (PARTITION BY export_file ORDER BY pos) AS line_no FROM numbered),
checked AS (
  SELECT export_file, line_no,
    list_filter([{", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _REASONS)}], lambda x: x IS NOT NULL) AS reasons
  FROM lines
)
SELECT export_file, line_no, reasons FROM checked WHERE len(reasons) > 0
"""

TYPED_LINES_WITH_FILE_SQL = TYPED_LINES_SQL.replace("FROM statement_lines", ", export_file, landed_at FROM statement_lines")

SERVE_RUN_REQUESTS_SQL = f"""
WITH lines AS ({TYPED_LINES_WITH_FILE_SQL}),
req AS (
  SELECT request_id, mode, export_file,
    CASE WHEN mode IS NULL OR mode NOT IN ('monitor', 'all', 'overview') THEN 'bad_mode'
         WHEN mode = 'monitor' AND date_text IS NOT NULL
              AND (NOT regexp_full_match(date_text, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                   OR try_strptime(date_text, '%d-%m-%Y') IS NULL) THEN 'bad_date'
         ELSE 'ok' END AS status,
    coalesce(CAST(try_strptime(date_text, '%d-%m-%Y') AS DATE), DATE '{TODAY}') AS day
  FROM run_requests
),
files AS (SELECT DISTINCT export_file FROM req WHERE status = 'ok' AND export_file IS NOT NULL),
scoped AS (
  SELECT CAST(NULL AS VARCHAR) AS scope, * EXCLUDE (export_file, landed_at) FROM lines
  UNION ALL
  SELECT l.export_file AS scope, l.* EXCLUDE (export_file, landed_at) FROM lines l JOIN files f USING (export_file)
),
alerts AS ({default_rule_alerts_sql("scoped", "0001-01-01", "9999-12-31", keys="scope, account_id")})
SELECT r.request_id, r.status,
  CASE WHEN r.status <> 'ok' THEN NULL
       WHEN r.mode = 'monitor' THEN (SELECT count(*) FROM alerts a
            WHERE a.scope IS NOT DISTINCT FROM r.export_file AND a.value_date = r.day)
       WHEN r.mode = 'all' THEN (SELECT count(*) FROM alerts a
            WHERE a.scope IS NOT DISTINCT FROM r.export_file AND a.value_date BETWEEN DATE '1900-01-01' AND DATE '{TODAY}')
       ELSE (SELECT count(DISTINCT strftime(a.value_date, '%Y-%m')) FROM alerts a
            WHERE a.scope IS NOT DISTINCT FROM r.export_file AND a.value_date BETWEEN DATE '1900-01-01' AND DATE '{TODAY}')
  END AS alert_count
FROM req r
"""

_LEDGER_AND_LINES_SQL = f"(SELECT * FROM ledger_entries UNION ALL ({TYPED_LINES_SQL}))"
MONITOR_LEDGER_HISTORY_SQL = default_rule_alerts_sql(_LEDGER_AND_LINES_SQL, "1900-01-01", LEDGER_TODAY)

_LANDED_SQL = TYPED_LINES_SQL.replace(
    "FROM statement_lines", f"FROM statement_lines WHERE landed_at < TIMESTAMPTZ '{LOAD_CUTOFF.isoformat()}'"
)
_BEFORE_SQL = default_rule_alerts_sql("ledger_entries", "1900-01-01", LEDGER_TODAY)
_AFTER_SQL = default_rule_alerts_sql(f"(SELECT * FROM ledger_entries UNION ALL ({_LANDED_SQL}))", "1900-01-01", LEDGER_TODAY)
ALERT_CHANGES_AFTER_LOAD_SQL = f"""
SELECT *, 'added' AS change FROM (({_AFTER_SQL}) EXCEPT ({_BEFORE_SQL}))
UNION ALL
SELECT *, 'removed' AS change FROM (({_BEFORE_SQL}) EXCEPT ({_AFTER_SQL}))
"""


# ---------------------------------------------------------------------------
# Parsing and quality jobs.


def clean_account_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw account numbers with their cleaned ids."""
    return quality.clean_account_ids(statement_lines(spark, tables_dir))


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw amounts with their parsed decimals."""
    return quality.normalize_amounts(statement_lines(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw dates with their parsed dates."""
    return quality.normalize_dates(statement_lines(spark, tables_dir))


def prepare_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine text fields of every export line cleaned into the typed ledger."""
    return stmt.prepare_ledger(statement_lines(spark, tables_dir).select(*STATEMENT_FIELDS))


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export table loaded into the typed ledger, every line kept."""
    return typed_lines(spark, tables_dir)


def export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines and parse failures per field."""
    return quality.export_quality_report(statement_lines(spark, tables_dir))


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export line contents that occur more than once."""
    return quality.duplicate_lines_report(statement_lines(spark, tables_dir))


def late_files_report(spark: SparkSession, tables_dir: str, allowed_lag_days: int = ALLOWED_LAG_DAYS) -> DataFrame:
    """Export files that landed late relative to their postings."""
    return quality.late_files_report(statement_lines(spark, tables_dir), allowed_lag_days)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write loadable lines to a ledger table and unreadable ones to a quarantine table.

    Returns the quarantine table as written: export_file, line_no, reasons.
    """
    lines = statement_lines(spark, tables_dir)
    lines = lines.select("*", F.col("_metadata.file_path").alias("_src"), F.col("_metadata.row_index").alias("_pos"))
    clean, quarantined = quality.split_quarantine(lines, F.col("_src"), F.col("_pos"))
    ledger_dir = new_table_dir(spark, "ledger")
    quarantine_dir = new_table_dir(spark, "quarantine")
    stmt.prepare_ledger(clean, keep=("export_file", "landed_at")).write.parquet(ledger_dir)
    quarantined.write.parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


# ---------------------------------------------------------------------------
# Runs over exports and ledger together.


def serve_run_requests(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """Each scheduled run request with its status and alert count."""
    reqs = read_table(spark, tables_dir, "run_requests")
    return requests.serve_run_requests(reqs, typed_lines(spark, tables_dir, keep=("export_file",)), today)


def monitor_ledger_history(spark: SparkSession, tables_dir: str, today: date = LEDGER_TODAY) -> DataFrame:
    """History alerts over the ledger and the parsed exports together."""
    ledger = read_table(spark, tables_dir, "ledger_entries")
    return changes.monitor_ledger_history(ledger, typed_lines(spark, tables_dir), today)


def alert_changes_after_load(
    spark: SparkSession, tables_dir: str, cutoff: datetime = LOAD_CUTOFF, today: date = LEDGER_TODAY
) -> DataFrame:
    """History alerts added or removed by loading the export lines landed before `cutoff`."""
    ledger = read_table(spark, tables_dir, "ledger_entries")
    landed = statement_lines(spark, tables_dir).where(F.col("landed_at") < F.lit(cutoff))
    return changes.alert_changes_after_load(ledger, stmt.prepare_ledger(landed), today)


def render_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rendered as export text; also written as one file per account and quarter."""
    ledger = read_table(spark, tables_dir, "ledger_entries").select(*LEDGER_COLUMNS)
    lines = stmt.render_statement_lines(ledger)
    files = stmt.render_statement_lines(ledger.withColumn("export_file", stmt.export_file_name()), keep=("export_file",))
    stmt.write_export_files(files, new_table_dir(spark, "exports"))
    return lines
