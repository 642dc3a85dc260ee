"""Jobs that follow money and the reasons of alerts through the typed ledger table `ledger_entries`."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.jobs.ledger import MONITOR_PERIOD_SQL, PERIOD_END, PERIOD_START, ledger_entries
from ledgerwatch.operators import funds, links, patterns
from ledgerwatch.plans import cases, forecast, masking
from ledgerwatch.sources.storage import new_table_dir
from ledgerwatch.sources.tables import VersionedTable

# Every stretch of deposits against every stretch of withdrawals of the account.
TRACE_PASS_THROUGH_FUNDS_SQL = """
WITH daily AS (
  SELECT account_id, value_date, coalesce(sum(deposit) FILTER (deposit > 0), 0) AS d,
         coalesce(sum(withdrawal) FILTER (withdrawal > 0), 0) AS w
  FROM ledger_entries WHERE value_date IS NOT NULL GROUP BY ALL
),
totals AS (
  SELECT *, sum(d) OVER p AS ds, sum(w) OVER p AS ws FROM daily
  WINDOW p AS (PARTITION BY account_id ORDER BY value_date)
),
spent AS (
  SELECT *, ws - greatest(0, max(ws - ds) OVER (PARTITION BY account_id ORDER BY value_date)) AS s FROM totals
),
paid AS (
  SELECT *, coalesce(lag(s) OVER (PARTITION BY account_id ORDER BY value_date), 0) AS before FROM spent
)
SELECT i.account_id, i.value_date AS deposit_date, o.value_date AS withdrawal_date,
       least(i.ds, o.s) - greatest(i.ds - i.d, o.before) AS amount,
       CAST(o.value_date - i.value_date AS INT) AS days_held
FROM paid i JOIN paid o ON i.account_id IS NOT DISTINCT FROM o.account_id
  AND least(i.ds, o.s) > greatest(i.ds - i.d, o.before)
"""


def trace_pass_through_funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's deposits by the day on which they were paid out again."""
    return funds.trace_pass_through_funds(ledger_entries(spark, tables_dir))


# Each posting against every alert of its account whose look-back it lies in.
BUILD_CASE_FILES_SQL = f"""
WITH alerts AS ({MONITOR_PERIOD_SQL}),
postings AS (SELECT *, row_number() OVER () AS id FROM ledger_entries),
support AS (
  SELECT p.id, list_sort(list(DISTINCT a.rule_id)) AS rule_ids
  FROM postings p JOIN alerts a ON a.account_id IS NOT DISTINCT FROM p.account_id
    AND p.value_date BETWEEN a.value_date - CASE a.rule_id WHEN 'in_out_behaviour' THEN 30 ELSE 20 END AND a.value_date
    AND (a.rule_id <> 'cheques' OR p.cheque_no IS NOT NULL)
  GROUP BY p.id
)
SELECT p.* EXCLUDE (id), rule_ids FROM postings p JOIN support USING (id)
"""


def build_case_files(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """The postings behind the alerts of a period, written with each account's postings together."""
    table = VersionedTable(spark, new_table_dir(spark, "case-files"))
    return cases.build_case_files(ledger_entries(spark, tables_dir), table, start, end)


# All pairs of equal amounts within three days, those with a second match on either side left out.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE w AS (SELECT DISTINCT account_id, value_date, withdrawal AS amount FROM ledger_entries
  WHERE account_id IS NOT NULL AND value_date IS NOT NULL AND withdrawal > 0),
d AS (SELECT DISTINCT account_id, value_date, deposit AS amount FROM ledger_entries
  WHERE account_id IS NOT NULL AND value_date IS NOT NULL AND deposit > 0),
matches AS (
  SELECT w.account_id AS f, d.account_id AS t, w.amount,
         count(*) OVER (PARTITION BY w.account_id, w.value_date, w.amount) AS of_w,
         count(*) OVER (PARTITION BY d.account_id, d.value_date, d.amount) AS of_d
  FROM w JOIN d ON w.amount = d.amount AND w.account_id <> d.account_id AND d.value_date - w.value_date BETWEEN 0 AND 3
),
transfers AS (SELECT f, t, count(*) AS n, sum(amount) AS amount FROM matches WHERE of_w = 1 AND of_d = 1 GROUP BY f, t),
linked AS (SELECT least(f, t) AS a, greatest(f, t) AS b FROM transfers GROUP BY ALL HAVING sum(n) >= 2),
edges AS (SELECT a, b FROM linked UNION ALL SELECT b, a FROM linked),
reach AS (SELECT DISTINCT a, a AS b FROM edges UNION SELECT reach.a, edges.b FROM reach JOIN edges ON reach.b = edges.a),
groups AS (SELECT a, min(b) AS g FROM reach GROUP BY a)
SELECT f, t, n, amount, CASE WHEN x.g = y.g THEN x.g END
FROM transfers LEFT JOIN groups x ON x.a = f LEFT JOIN groups y ON y.a = t
"""


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts between which money moves, and the groups they form."""
    return links.linked_accounts(ledger_entries(spark, tables_dir))


# For each paying day, the days of small deposits directly before it.
FLOW_PATTERN_ALERTS_SQL = f"""
WITH days AS (
  SELECT account_id, value_date, row_number() OVER (PARTITION BY account_id ORDER BY value_date) AS i,
         value_date - lag(value_date) OVER (PARTITION BY account_id ORDER BY value_date) AS since,
         count(deposit) > 0 AND max(deposit) < 10000 AND count(withdrawal) = 0 AS collects, sum(withdrawal) >= 10000 AS pays
  FROM ledger_entries WHERE value_date IS NOT NULL GROUP BY account_id, value_date
),
runs AS (
  SELECT *, i - row_number() OVER (PARTITION BY account_id ORDER BY i) AS run FROM days WHERE collects
),
collected AS (
  SELECT account_id, min(value_date) AS started_on, max(i) AS last FROM runs GROUP BY account_id, run HAVING count(*) >= 3
)
SELECT d.account_id, value_date, 'collect_then_pay' AS rule_id, started_on
FROM days d JOIN collected c ON c.account_id IS NOT DISTINCT FROM d.account_id AND d.i = c.last + 1
WHERE pays AND since >= 3 AND value_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
"""


def flow_pattern_alerts(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Accounts that collect small deposits for days and then pay out a large sum."""
    return patterns.collect_then_pay(ledger_entries(spark, tables_dir), start, end)


def mask_ledger(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """A copy of the ledger for work outside the bank; without a `secret` each run takes a new one."""
    table = VersionedTable(spark, new_table_dir(spark, "masked-ledger"))
    return masking.mask_ledger(ledger_entries(spark, tables_dir), table, secret or secrets.token_hex(32))


def predict_next_month_alerts(spark: SparkSession, tables_dir: str, month: date = date(2024, 12, 1)) -> DataFrame:
    """The chance that each account active in the month before `month` has an alert in it."""
    return forecast.forecast_alerts(ledger_entries(spark, tables_dir), month).chances
