"""Jobs over the typed ledger table `ledger_entries`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import catalog, daily, rules, steps, windows
from ledgerwatch.plans import approx, behaviour, monitoring, reports, tables, whatif
from ledgerwatch.sources.storage import new_table_dir, read_table
from ledgerwatch.sources.tables import VersionedTable

# Fixed run parameters, so every run of a job gives the same rows.
PERIOD_START = date(2023, 1, 1)
PERIOD_END = date(2023, 12, 31)
RUN_DAY_TEXT = "14-06-2023"
TODAY = date(2024, 12, 31)

# Custom rule scored by the rule_custom job: money passing through within a week.
CUSTOM_RULE = rules.RuleSpec(
    "in_out_fast", rules.IN_OUT, window_days=7, threshold_amount=20_000_000, threshold_ratio="0.95"
)


def ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_entries")


# ---------------------------------------------------------------------------
# SQL statements stating what the jobs return, over a view named like the table.

# Alerts of the three default rules, windowing single postings (not days).
DEFAULT_RULE_ALERTS_SQL = """
WITH base AS (
  SELECT {keys}, value_date, cheque_no, withdrawal, deposit, balance
  FROM {ledger} WHERE value_date IS NOT NULL
),
metrics AS (
  SELECT {keys}, value_date,
    min(balance) OVER w20 AS min20,
    sum(deposit) OVER w30 AS dep30,
    sum(withdrawal) OVER w30 AS wd30
  FROM base
  WINDOW w20 AS (PARTITION BY {keys} ORDER BY value_date
                 RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY {keys} ORDER BY value_date
                 RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
),
cheque_metrics AS (
  SELECT {keys}, value_date, count(*) OVER w20 AS chq20
  FROM base WHERE cheque_no IS NOT NULL
  WINDOW w20 AS (PARTITION BY {keys} ORDER BY value_date
                 RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW)
),
alerts AS (
  SELECT DISTINCT {keys}, value_date, 'account_balance' AS rule_id FROM metrics WHERE min20 >= 1000000
  UNION ALL
  SELECT DISTINCT {keys}, value_date, 'cheques' AS rule_id FROM cheque_metrics WHERE chq20 >= 5
  UNION ALL
  SELECT DISTINCT {keys}, value_date, 'in_out_behaviour' AS rule_id FROM metrics
  WHERE dep30 + wd30 >= 100000000
    AND ((wd30 > 0 AND dep30 * 100 >= wd30 * 99) OR (wd30 < 0 AND dep30 * 100 <= wd30 * 99))
)
SELECT {keys}, value_date, rule_id FROM alerts
WHERE value_date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def default_rule_alerts_sql(ledger: str, start: object, end: object, keys: str = "account_id") -> str:
    """DEFAULT_RULE_ALERTS_SQL over the relation `ledger` for days in [start, end]."""
    return DEFAULT_RULE_ALERTS_SQL.format(ledger=ledger, start=start, end=end, keys=keys)


MONITOR_PERIOD_SQL = default_rule_alerts_sql("ledger_entries", PERIOD_START, PERIOD_END)
MONITOR_DATE_SQL = default_rule_alerts_sql("ledger_entries", "2023-06-14", "2023-06-14")
MONITOR_TODAY_SQL = default_rule_alerts_sql("ledger_entries", TODAY, TODAY)
MONITOR_HISTORY_SQL = default_rule_alerts_sql("ledger_entries", "1900-01-01", TODAY)


def _one_rule_sql(rule_id: str) -> str:
    return f"SELECT * FROM ({MONITOR_PERIOD_SQL}) WHERE rule_id = '{rule_id}'"


RULE_ACCOUNT_BALANCE_SQL = _one_rule_sql("account_balance")
RULE_CHEQUES_SQL = _one_rule_sql("cheques")
RULE_IN_OUT_BEHAVIOUR_SQL = _one_rule_sql("in_out_behaviour")

MONTHLY_OVERVIEW_SQL = f"""
SELECT strftime(value_date, '%Y-%m') AS year_month, count(*) AS alert_count
FROM ({MONITOR_HISTORY_SQL}) GROUP BY 1 ORDER BY 1
"""

ALERT_COUNT_SQL = f"SELECT count(*) AS alert_count FROM ({MONITOR_PERIOD_SQL})"

PREVIEW_ALERTS_SQL = f"""
SELECT * FROM ({MONITOR_HISTORY_SQL})
ORDER BY account_id ASC NULLS FIRST, value_date, rule_id LIMIT 20
"""

DAILY_ACCOUNT_SUMMARY_SQL = """
SELECT account_id, value_date, count(*) AS postings, min(balance) AS min_balance,
       count(cheque_no) AS cheques, sum(deposit) AS deposits, sum(withdrawal) AS withdrawals
FROM ledger_entries WHERE value_date IS NOT NULL GROUP BY account_id, value_date
"""

ROLLING_MIN_BALANCE_SQL = """
SELECT DISTINCT account_id, value_date, min(balance) OVER (PARTITION BY account_id ORDER BY value_date
       RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW) AS min_balance
FROM ledger_entries WHERE value_date IS NOT NULL
"""

ROLLING_CHEQUE_COUNT_SQL = """
SELECT DISTINCT account_id, value_date, count(cheque_no) OVER (PARTITION BY account_id ORDER BY value_date
       RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW) AS cheque_count
FROM ledger_entries WHERE value_date IS NOT NULL
"""

ROLLING_FLOW_SUMS_SQL = """
WITH s AS (
  SELECT DISTINCT account_id, value_date,
    sum(deposit) OVER w AS sum_deposits, sum(withdrawal) OVER w AS sum_withdrawals
  FROM ledger_entries WHERE value_date IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY value_date
               RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
)
SELECT account_id, value_date, sum_deposits, sum_withdrawals,
       sum_deposits + sum_withdrawals AS turnover,
       CAST(sum_deposits AS DOUBLE) / NULLIF(CAST(sum_withdrawals AS DOUBLE), 0) AS ratio
FROM s
"""

ACCOUNT_DAILY_METRICS_SQL = """
WITH base AS (SELECT * FROM ledger_entries WHERE value_date IS NOT NULL)
SELECT DISTINCT account_id, value_date,
  min(balance) OVER w20 AS min_balance_20,
  count(cheque_no) OVER w20 AS cheques_20,
  count(cheque_no) OVER w0 AS cheques_today,
  sum(deposit) OVER w30 AS deposits_30,
  sum(withdrawal) OVER w30 AS withdrawals_30
FROM base
WINDOW w20 AS (PARTITION BY account_id ORDER BY value_date RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY account_id ORDER BY value_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW),
       w0 AS (PARTITION BY account_id, value_date)
"""

RULE_CUSTOM_SQL = f"""
WITH base AS (SELECT * FROM ledger_entries WHERE value_date IS NOT NULL),
m AS (
  SELECT account_id, value_date, sum(deposit) OVER w AS d, sum(withdrawal) OVER w AS wd
  FROM base
  WINDOW w AS (PARTITION BY account_id ORDER BY value_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)
)
SELECT DISTINCT account_id, value_date, 'in_out_fast' AS rule_id FROM m
WHERE value_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
  AND d + wd >= 20000000
  AND ((wd > 0 AND d * 100 >= wd * 95) OR (wd < 0 AND d * 100 <= wd * 95))
"""


# ---------------------------------------------------------------------------
# Monitoring runs.


def monitor_period(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """All default rules over a closed period."""
    return monitoring.monitor_period(ledger_entries(spark, tables_dir), start, end)


def monitor_date(spark: SparkSession, tables_dir: str, day_text: str = RUN_DAY_TEXT) -> DataFrame:
    """All default rules for one day typed as dd-mm-yyyy."""
    return monitoring.monitor_date(ledger_entries(spark, tables_dir), day_text)


def monitor_today(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """All default rules for the run day."""
    return monitoring.monitor_today(ledger_entries(spark, tables_dir), today)


def monitor_history(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """All default rules from 1900-01-01 to the run day."""
    return monitoring.monitor_history(ledger_entries(spark, tables_dir), today)


def monthly_overview(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """History alerts per month, oldest first."""
    return monitoring.monthly_overview(monitor_history(spark, tables_dir, today))


def alert_count(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Number of alerts of a period run."""
    return monitoring.alert_count(monitor_period(spark, tables_dir, start, end))


def preview_alerts(spark: SparkSession, tables_dir: str, today: date = TODAY, n: int = 20) -> DataFrame:
    """First n history alerts in key order."""
    return monitoring.preview_alerts(monitor_history(spark, tables_dir, today), n)


def rule_account_balance(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Sustained high balance alerts over the period."""
    return rules.rule_account_balance(ledger_entries(spark, tables_dir), start, end)


def rule_cheques(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Cheque burst alerts over the period."""
    return rules.rule_cheques(ledger_entries(spark, tables_dir), start, end)


def rule_in_out_behaviour(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Large in-and-out flow alerts over the period."""
    return rules.rule_in_out_behaviour(ledger_entries(spark, tables_dir), start, end)


def rule_custom(
    spark: SparkSession,
    tables_dir: str,
    rule: rules.RuleSpec = CUSTOM_RULE,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Alerts of one user-defined rule over the period."""
    return rules.score_rule(ledger_entries(spark, tables_dir), rule, start, end)


# ---------------------------------------------------------------------------
# Daily and rolling metrics.


def daily_account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account and value date with the day's totals."""
    return daily.daily_account_summary(ledger_entries(spark, tables_dir))


def rolling_min_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest balance over the trailing 20 days, per account and posting day."""
    return windows.rolling_min_balance(ledger_entries(spark, tables_dir), 20)


def rolling_cheque_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheque postings over the trailing 20 days, per account and posting day."""
    return windows.rolling_cheque_count(ledger_entries(spark, tables_dir), 20)


def rolling_flow_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-day deposits, withdrawals, turnover and ratio, per account and posting day."""
    return windows.rolling_flow_sums(ledger_entries(spark, tables_dir), 30)


# ---------------------------------------------------------------------------
# Reports over alerts and the ledger.

ALERTS_BY_RULE_MONTH_SQL = f"""
SELECT strftime(value_date, '%Y-%m') AS year_month, rule_id, count(*) AS alert_count,
       count(DISTINCT coalesce(account_id, chr(0) || 'null')) AS accounts
FROM ({MONITOR_HISTORY_SQL}) GROUP BY 1, 2
"""

ALERT_ROLLUP_MONTH_RULE_SQL = f"""
SELECT strftime(value_date, '%Y-%m') AS year_month, rule_id, count(*) AS alert_count
FROM ({MONITOR_HISTORY_SQL}) GROUP BY CUBE (1, 2)
"""

DAILY_ALERT_COUNTS_SQL = f"""
SELECT value_date, count(*) AS total,
  count(*) FILTER (WHERE rule_id = 'account_balance') AS account_balance,
  count(*) FILTER (WHERE rule_id = 'cheques') AS cheques,
  count(*) FILTER (WHERE rule_id = 'in_out_behaviour') AS in_out_behaviour
FROM ({MONITOR_PERIOD_SQL}) GROUP BY value_date
"""

TOP_ALERTING_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, account_id ASC NULLS LAST) AS INT) AS rank,
       account_id, alert_count, alert_days
FROM (SELECT account_id, count(*) AS alert_count, count(DISTINCT value_date) AS alert_days
      FROM ({MONITOR_PERIOD_SQL}) GROUP BY account_id)
ORDER BY alert_count DESC, account_id ASC NULLS LAST LIMIT 100
"""

ALERT_EPISODES_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN date_diff('day', lag(value_date) OVER w, value_date) <= 7 THEN 0 ELSE 1 END AS starts
  FROM ({MONITOR_HISTORY_SQL}) WINDOW w AS (PARTITION BY account_id, rule_id ORDER BY value_date)
),
e AS (SELECT *, sum(starts) OVER (PARTITION BY account_id, rule_id ORDER BY value_date) AS episode FROM a)
SELECT account_id, rule_id, min(value_date) AS first_day, max(value_date) AS last_day, count(*) AS alert_days
FROM e GROUP BY account_id, rule_id, episode
"""

ACCOUNT_ALERT_PROFILE_SQL = f"""
WITH act AS (
  SELECT account_id, count(DISTINCT value_date) AS posting_days
  FROM ledger_entries WHERE value_date IS NOT NULL GROUP BY account_id
),
al AS (
  SELECT account_id,
    count(*) FILTER (WHERE rule_id = 'account_balance') AS alerts_balance,
    count(*) FILTER (WHERE rule_id = 'cheques') AS alerts_cheques,
    count(*) FILTER (WHERE rule_id = 'in_out_behaviour') AS alerts_in_out,
    min(value_date) AS first_alert, max(value_date) AS last_alert
  FROM ({MONITOR_HISTORY_SQL}) GROUP BY account_id
)
SELECT act.account_id, posting_days, coalesce(alerts_balance, 0) AS alerts_balance,
       coalesce(alerts_cheques, 0) AS alerts_cheques, coalesce(alerts_in_out, 0) AS alerts_in_out,
       first_alert, last_alert
FROM act LEFT JOIN al ON act.account_id IS NOT DISTINCT FROM al.account_id
"""

RULE_OVERLAP_PAIRS_SQL = f"""
WITH f AS (
  SELECT account_id, value_date,
    bool_or(rule_id = 'account_balance') AS ab, bool_or(rule_id = 'cheques') AS ch,
    bool_or(rule_id = 'in_out_behaviour') AS io
  FROM ({MONITOR_PERIOD_SQL}) GROUP BY account_id, value_date
)
SELECT 'account_balance' AS rule_a, 'cheques' AS rule_b, count(*) FILTER (WHERE ab AND ch) AS both,
       count(*) FILTER (WHERE ab AND NOT ch) AS only_a, count(*) FILTER (WHERE ch AND NOT ab) AS only_b FROM f
UNION ALL
SELECT 'account_balance', 'in_out_behaviour', count(*) FILTER (WHERE ab AND io),
       count(*) FILTER (WHERE ab AND NOT io), count(*) FILTER (WHERE io AND NOT ab) FROM f
UNION ALL
SELECT 'cheques', 'in_out_behaviour', count(*) FILTER (WHERE ch AND io),
       count(*) FILTER (WHERE ch AND NOT io), count(*) FILTER (WHERE io AND NOT ch) FROM f
"""

MONTHLY_ACCOUNT_FLOWS_SQL = """
SELECT account_id, strftime(value_date, '%Y-%m') AS year_month, count(*) AS postings,
       sum(deposit) AS deposits, sum(withdrawal) AS withdrawals, count(cheque_no) AS cheques,
       min(balance) AS min_balance, max(balance) AS max_balance
FROM ledger_entries WHERE value_date IS NOT NULL GROUP BY 1, 2
"""

CHEQUE_NUMBER_REUSE_SQL = """
SELECT account_id, cheque_no, count(*) AS uses, min(value_date) AS first_date, max(value_date) AS last_date
FROM ledger_entries WHERE cheque_no IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

FUTURE_DATED_ENTRIES_SQL = f"""
SELECT account_id, count(*) AS rows, min(value_date) AS earliest, max(value_date) AS latest
FROM ledger_entries WHERE value_date > DATE '{TODAY}' GROUP BY 1
"""


def alerts_by_rule_month(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """History alerts and alerting accounts per month and rule."""
    return reports.alerts_by_rule_month(monitor_history(spark, tables_dir, today))


def alert_rollup_month_rule(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """History alert counts per month and rule, with subtotals and a grand total."""
    return reports.alert_rollup_month_rule(monitor_history(spark, tables_dir, today))


def daily_alert_counts(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Alerts per day of the period with each rule's count."""
    return reports.daily_alert_counts(monitor_period(spark, tables_dir, start, end))


def top_alerting_accounts(
    spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END, k: int = 100
) -> DataFrame:
    """The k accounts with most alerts in the period."""
    return reports.top_alerting_accounts(monitor_period(spark, tables_dir, start, end), k)


def alert_episodes(spark: SparkSession, tables_dir: str, today: date = TODAY, gap_days: int = 7) -> DataFrame:
    """History alerts merged into episodes per account and rule."""
    return reports.alert_episodes(monitor_history(spark, tables_dir, today), gap_days)


def account_alert_profile(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """Per account: posting days and history alerts per rule."""
    return reports.account_alert_profile(ledger_entries(spark, tables_dir), monitor_history(spark, tables_dir, today))


def rule_overlap_pairs(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """How often pairs of default rules alert on the same account and day."""
    return reports.rule_overlap_pairs(monitor_period(spark, tables_dir, start, end))


def monthly_account_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly postings, money in and out, cheques and balance range per account."""
    return reports.monthly_account_flows(ledger_entries(spark, tables_dir))


def cheque_number_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheque numbers posted more than once on one account."""
    return reports.cheque_number_reuse(ledger_entries(spark, tables_dir))


def future_dated_entries(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """Rows value-dated after the run day, per account."""
    return reports.future_dated_entries(ledger_entries(spark, tables_dir), today)


# ---------------------------------------------------------------------------
# What-if analyses.

THRESHOLD_SWEEP_BALANCE_SQL = f"""
WITH base AS (SELECT * FROM ledger_entries WHERE value_date IS NOT NULL),
m AS (
  SELECT DISTINCT account_id, value_date,
    min(balance) OVER (PARTITION BY account_id ORDER BY value_date RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND CURRENT ROW) AS m10,
    min(balance) OVER (PARTITION BY account_id ORDER BY value_date RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW) AS m20,
    min(balance) OVER (PARTITION BY account_id ORDER BY value_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS m30,
    min(balance) OVER (PARTITION BY account_id ORDER BY value_date RANGE BETWEEN INTERVAL 60 DAYS PRECEDING AND CURRENT ROW) AS m60
  FROM base
),
p AS (SELECT * FROM m WHERE value_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'),
grid AS (
  SELECT CAST(t AS DECIMAL(18,2)) AS threshold, CAST(n AS INT) AS lookback_days
  FROM (VALUES (250000), (500000), (1000000), (2000000), (5000000)) ts(t), (VALUES (10), (20), (30), (60)) ns(n)
)
SELECT threshold, lookback_days, (
  SELECT count(*) FROM p WHERE CASE lookback_days WHEN 10 THEN m10 WHEN 20 THEN m20 WHEN 30 THEN m30 ELSE m60 END >= threshold
) AS alerts FROM grid
"""

LOOKBACK_SWEEP_CHEQUES_SQL = f"""
WITH c AS (SELECT account_id, value_date FROM ledger_entries WHERE cheque_no IS NOT NULL AND value_date IS NOT NULL),
days AS (SELECT DISTINCT account_id, value_date FROM c WHERE value_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'),
grid AS (SELECT CAST(n AS INT) AS lookback_days, CAST(k AS INT) AS min_count FROM range(5, 31) r(n), range(3, 9) s(k)),
counts AS (
  SELECT d.account_id, d.value_date, g.lookback_days,
    (SELECT count(*) FROM c WHERE c.account_id IS NOT DISTINCT FROM d.account_id
       AND c.value_date BETWEEN d.value_date - g.lookback_days AND d.value_date) AS n
  FROM days d, (SELECT DISTINCT lookback_days FROM grid) g
)
SELECT g.lookback_days, g.min_count,
  (SELECT count(*) FROM counts WHERE counts.lookback_days = g.lookback_days AND n >= g.min_count) AS alerts
FROM grid g
"""

CALIBRATE_BALANCE_THRESHOLD_SQL = f"""
WITH base AS (SELECT * FROM ledger_entries WHERE value_date IS NOT NULL),
m AS (
  SELECT DISTINCT account_id, value_date, min(balance) OVER (PARTITION BY account_id ORDER BY value_date
         RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW) AS m20
  FROM base
),
p AS (SELECT m20 FROM m WHERE value_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}' AND m20 IS NOT NULL),
grid AS (SELECT CAST(i * 10000 AS DECIMAL(18,2)) AS t FROM range(0, 100001) r(i)),
counted AS (
  SELECT t, (SELECT count(*) FROM p WHERE m20 >= t) AS alerts FROM grid
)
SELECT min(t) AS threshold, arg_min(alerts, t) AS alerts FROM counted WHERE alerts <= 10000
"""


def threshold_sweep_balance(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Balance-rule alert counts over a grid of thresholds and look-backs."""
    return whatif.threshold_sweep_balance(ledger_entries(spark, tables_dir), start, end)


def lookback_sweep_cheques(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Cheque-rule alert counts for look-backs 5-30 and minimum counts 3-8."""
    return whatif.lookback_sweep_cheques(ledger_entries(spark, tables_dir), start, end)


def calibrate_balance_threshold(
    spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END, budget: int = 10_000
) -> DataFrame:
    """Lowest balance threshold keeping the period's alerts within the budget."""
    return whatif.calibrate_balance_threshold(ledger_entries(spark, tables_dir), start, end, budget)


# ---------------------------------------------------------------------------
# Approximate aggregates.


def approx_alerting_accounts_per_month(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """Estimated distinct alerting accounts per month of history."""
    return approx.approx_alerting_accounts_per_month(monitor_history(spark, tables_dir, today))


def approx_turnover_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of each account's daily turnover."""
    return approx.approx_turnover_percentiles(ledger_entries(spark, tables_dir))


def approx_heavy_accounts(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts with at least 1% of all postings, from one bounded-memory pass."""
    return approx.approx_heavy_accounts(ledger_entries(spark, tables_dir), share)


# ---------------------------------------------------------------------------
# Tables written by jobs (below the session's shared checkpoint folder).

PUBLISH_LEDGER_BY_MONTH_SQL = """
SELECT strftime(value_date, '%Y-%m') AS year_month, count(*) AS rows FROM ledger_entries GROUP BY 1
"""

# Successive runs merged into the alert table: two overlapping half years, then
# the first quarter again (a re-run that must leave the table as it is).
MERGE_RUNS = (
    (date(2023, 1, 1), date(2023, 6, 30)),
    (date(2023, 4, 1), date(2023, 12, 31)),
    (date(2023, 1, 1), date(2023, 3, 31)),
)

MERGE_ALERTS_TABLE_SQL = "SELECT account_id, value_date, rule_id, min(first_run) AS first_run FROM (" + " UNION ALL ".join(
    f"SELECT *, DATE '{s}' AS first_run FROM ({default_rule_alerts_sql('ledger_entries', s, e)})" for s, e in MERGE_RUNS
) + ") GROUP BY account_id, value_date, rule_id"


def account_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per account and day feature table of the default rules' metrics; return it."""
    table = VersionedTable(spark, new_table_dir(spark, "account-daily-metrics"))
    return tables.write_feature_table(ledger_entries(spark, tables_dir), table)


def publish_ledger_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ledger partitioned by value-date month; rows per published month."""
    table = VersionedTable(spark, new_table_dir(spark, "ledger-by-month"))
    return tables.publish_ledger_by_month(ledger_entries(spark, tables_dir), table)


def merge_alerts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge successive period runs into one alert table keyed by account, day and rule."""
    table = tables.open_alert_table(spark, new_table_dir(spark, "alerts"))
    return tables.merge_alert_runs(ledger_entries(spark, tables_dir), table, MERGE_RUNS)


# ---------------------------------------------------------------------------
# The rule catalogue.

VALIDATE_RULE_SPECS_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY rule_id) AS n FROM rule_specs)
SELECT rule_id, enabled, len(problems) = 0 AS valid, problems FROM (
  SELECT rule_id, enabled, list_filter([
    CASE WHEN n > 1 THEN 'duplicate_rule_id' END,
    CASE WHEN metric IN ('min_balance', 'in_out') AND threshold_amount IS NULL THEN 'missing_threshold_amount' END,
    CASE WHEN metric = 'txn_count' AND threshold_count IS NULL THEN 'missing_threshold_count' END,
    CASE WHEN metric = 'in_out' AND threshold_ratio IS NULL THEN 'missing_threshold_ratio' END,
    CASE WHEN window_days < 0 THEN 'negative_window_days' END,
    CASE WHEN metric IS NULL OR metric NOT IN ('min_balance', 'txn_count', 'in_out') THEN 'unknown_metric' END,
    CASE WHEN transaction_type IS NOT NULL AND transaction_type <> 'CHQ' THEN 'unknown_transaction_type' END
  ], lambda x: x IS NOT NULL) AS problems FROM c)
"""

# Alerts of every enabled catalogue rule on days in [start, end], windowing
# single postings with a range join.
CATALOGUE_ALERTS_SQL = """
WITH rules AS (SELECT * FROM rule_specs WHERE enabled),
base AS (SELECT * FROM ledger_entries WHERE value_date IS NOT NULL),
kept AS (
  SELECT r.rule_id, b.account_id, b.value_date, b.balance, b.deposit, b.withdrawal
  FROM rules r JOIN base b ON r.transaction_type IS NULL OR b.cheque_no IS NOT NULL
),
days AS (
  SELECT DISTINCT rule_id, account_id, value_date FROM kept
  WHERE value_date BETWEEN DATE '{start}' AND DATE '{end}'
),
m AS (
  SELECT d.rule_id, d.account_id, d.value_date, min(k.balance) AS mb, count(*) AS n,
         sum(k.deposit) AS dep, sum(k.withdrawal) AS wd
  FROM days d JOIN rules r USING (rule_id)
  JOIN kept k ON k.rule_id = d.rule_id AND k.account_id IS NOT DISTINCT FROM d.account_id
   AND k.value_date BETWEEN d.value_date - coalesce(r.window_days, 0) AND d.value_date
  GROUP BY d.rule_id, d.account_id, d.value_date
)
SELECT m.account_id, m.value_date, m.rule_id FROM m JOIN rules r USING (rule_id)
WHERE CASE r.metric
  WHEN 'min_balance' THEN mb >= r.threshold_amount
  WHEN 'txn_count' THEN n >= r.threshold_count
  ELSE dep + wd >= r.threshold_amount
       AND ((wd > 0 AND dep >= r.threshold_ratio * wd) OR (wd < 0 AND dep <= r.threshold_ratio * wd))
END
"""

SCORE_RULE_CATALOG_SQL = CATALOGUE_ALERTS_SQL.format(start=PERIOD_START, end=PERIOD_END)

CATALOG_ALERTS_BY_MONTH_SQL = f"""
SELECT strftime(value_date, '%Y-%m') AS year_month, rule_id, count(*) AS alert_count,
       count(DISTINCT coalesce(account_id, chr(0) || 'null')) AS accounts
FROM ({CATALOGUE_ALERTS_SQL.format(start="1900-01-01", end=TODAY)}) GROUP BY 1, 2
"""


def validate_rule_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every catalogue rule: known metric, needed thresholds, sane window and type."""
    return catalog.validate_rule_specs(read_table(spark, tables_dir, "rule_specs"))


def score_rule_catalog(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Alerts of every enabled catalogue rule over the period, scored in one pass."""
    specs = catalog.catalogue_rules(read_table(spark, tables_dir, "rule_specs"))
    return rules.score_rules(ledger_entries(spark, tables_dir), specs, start, end)


# ---------------------------------------------------------------------------
# Account behaviour.


def balance_continuity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose supplied balance breaks the chain of previous balance plus movement."""
    return behaviour.balance_continuity_check(ledger_entries(spark, tables_dir))


def daily_flow_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-days with turnover far outside the account's previous 90 days."""
    return behaviour.daily_flow_anomalies(ledger_entries(spark, tables_dir))


def account_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segment of every account from its monthly flows."""
    return behaviour.account_behaviour_clusters(ledger_entries(spark, tables_dir))


def catalog_alerts_by_month(spark: SparkSession, tables_dir: str, today: date = TODAY) -> DataFrame:
    """Back-test of the catalogue: history alerts of every enabled rule per month, with alerting accounts."""
    specs = catalog.catalogue_rules(read_table(spark, tables_dir, "rule_specs"))
    alerts = rules.score_rules(ledger_entries(spark, tables_dir), specs, monitoring.HISTORY_START, today)
    return reports.alerts_by_rule_month(alerts)


def segment_rule_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per behaviour segment, percentiles of the default rules' daily metrics, to set segment thresholds."""
    ledger = ledger_entries(spark, tables_dir)
    segments = behaviour.account_behaviour_clusters(ledger)
    return behaviour.segment_metric_percentiles(tables.account_daily_metrics(ledger), segments)


# ---------------------------------------------------------------------------
# Single steps, run on their own.

FILTER_TRANSACTION_TYPE_SQL = "SELECT * FROM ledger_entries WHERE cheque_no IS NOT NULL"
FILTER_PERIOD_SQL = f"SELECT * FROM ledger_entries WHERE value_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'"
DISTINCT_ALERT_DAYS_SQL = f"SELECT DISTINCT account_id, value_date FROM ({MONITOR_PERIOD_SQL})"
UNION_ALERTS_SQL = MONITOR_PERIOD_SQL


def filter_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheque postings: the rows a cheque rule looks at."""
    return steps.filter_transaction_type(ledger_entries(spark, tables_dir), rules.CHEQUE_TYPE)


def filter_period(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Ledger rows value-dated in the period."""
    return steps.filter_period(ledger_entries(spark, tables_dir), start, end)


def distinct_alert_days(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Account-days with at least one alert in the period."""
    return steps.distinct_alert_days(monitor_period(spark, tables_dir, start, end))


def union_alerts(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """The three default rules scored separately and combined."""
    ledger = ledger_entries(spark, tables_dir)
    return steps.union_alerts([rules.score_rule(ledger, rule, start, end) for rule in rules.DEFAULT_RULES])


def alert_backtest_by_segment(
    spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Alerts of every enabled catalogue rule in the period, per behaviour segment and rule."""
    ledger = ledger_entries(spark, tables_dir)
    specs = catalog.catalogue_rules(read_table(spark, tables_dir, "rule_specs"))
    alerts = rules.score_rules(ledger, specs, start, end)
    return behaviour.alert_backtest_by_segment(alerts, behaviour.account_behaviour_clusters(ledger))


ALERT_EVIDENCE_SQL = f"""
SELECT a.account_id, a.value_date, a.rule_id, m.min_balance_20, m.cheques_20, m.cheques_today,
       m.deposits_30, m.withdrawals_30, m.deposits_30 + m.withdrawals_30 AS turnover_30
FROM ({MONITOR_PERIOD_SQL}) a
JOIN ({ACCOUNT_DAILY_METRICS_SQL}) m
  ON a.account_id IS NOT DISTINCT FROM m.account_id AND a.value_date = m.value_date
"""


def alert_evidence(spark: SparkSession, tables_dir: str, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Alerts of the period with the trailing metrics behind each one."""
    return monitoring.alert_evidence(ledger_entries(spark, tables_dir), start, end)


DORMANT_REACTIVATIONS_SQL = """
WITH d AS (
  SELECT account_id, value_date, count(*) AS postings,
         coalesce(sum(deposit), 0) + coalesce(sum(withdrawal), 0) AS turnover
  FROM ledger_entries WHERE value_date IS NOT NULL GROUP BY account_id, value_date
),
g AS (
  SELECT *, lag(value_date) OVER (PARTITION BY account_id ORDER BY value_date) AS previous_posting_day FROM d
)
SELECT account_id, value_date, previous_posting_day,
       CAST(date_diff('day', previous_posting_day, value_date) AS INT) AS gap_days, postings, turnover
FROM g WHERE date_diff('day', previous_posting_day, value_date) >= 180 AND turnover >= 1000000
"""


def dormant_reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts posting again after 180 silent days with a turnover of at least 1,000,000 that day."""
    return reports.dormant_reactivations(ledger_entries(spark, tables_dir))


SCORE_USER_RULE_SQL = f"""
WITH cheques AS (
  SELECT DISTINCT account_id, value_date, withdrawal, cheque_no
  FROM ledger_entries WHERE cheque_no IS NOT NULL AND withdrawal IS NOT NULL
)
SELECT DISTINCT a.account_id, a.value_date, 'split_cheques' AS rule_id
FROM cheques a JOIN cheques b
  ON a.account_id IS NOT DISTINCT FROM b.account_id AND a.withdrawal = b.withdrawal AND a.cheque_no <> b.cheque_no
  AND b.value_date BETWEEN a.value_date - 20 AND a.value_date
WHERE a.value_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
"""


def score_user_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of a rule written as a function: one amount paid with several cheques within 20 days."""
    ledger = ledger_entries(spark, tables_dir)
    return steps.score_user_rule(ledger, steps.split_payments(), "split_cheques", PERIOD_START, PERIOD_END, "CHQ")
