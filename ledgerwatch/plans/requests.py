"""Answering scheduled run requests the way the command line answers one run.

A request names a mode ('monitor', 'all' or 'overview'), optionally one export
file to read, and for 'monitor' a day typed as dd-mm-yyyy. Rather than one
Spark job per request, every data scope a request can name (the whole data,
or one export file) is scored in a single pass: the scope is a leading window
key, so each scope's accounts have their own windows. Request answers are
then joins against per-scope alert counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.parsing import parse_day_text_column
from ledgerwatch.operators.rules import DEFAULT_RULES, score_rules
from ledgerwatch.plans.monitoring import HISTORY_START, month_bucket
from ledgerwatch.schema import LEDGER_COLUMNS, VALUE_DATE

MODES = ("monitor", "all", "overview")
SCOPE = "_scope"


def request_status(requests: DataFrame, today: date) -> DataFrame:
    """Classify requests: status, the day a monitor run scores, and the scope read."""
    mode = F.col("mode")
    day = parse_day_text_column("date_text")
    known = F.coalesce(mode.isin(*MODES), F.lit(False))
    bad_date = (mode == "monitor") & F.col("date_text").isNotNull() & day.isNull()
    status = F.when(~known, "bad_mode").when(bad_date, "bad_date").otherwise("ok")
    return requests.select(
        "request_id",
        "mode",
        F.col("export_file").alias(SCOPE),
        status.alias("status"),
        F.coalesce(day, F.lit(today)).alias("_day"),
    )


def serve_run_requests(requests: DataFrame, lines: DataFrame, today: date) -> DataFrame:
    """One row per request: request_id, status and its alert count (NULL unless ok).

    `lines` is the typed ledger of parsed export lines with their export_file.
    """
    classified = request_status(requests, today)
    ok = classified.where(F.col("status") == "ok")
    files = (
        ok.where(F.col(SCOPE).isNotNull())
        .select(F.col(SCOPE).alias("export_file"))
        .distinct()
        .withColumn("_requested", F.lit(True))
    )
    # One scan: every line counts for the whole data (position 0) and, when a
    # request names its file, for that file's scope as well (position 1).
    flagged = lines.select(*LEDGER_COLUMNS, "export_file").join(files, "export_file", "left")
    scopes = F.array(F.lit(None).cast("string"), F.when(F.col("_requested"), F.col("export_file")))
    scoped = (
        flagged.select(*LEDGER_COLUMNS, F.posexplode(scopes).alias("_pos", SCOPE))
        .where((F.col("_pos") == 0) | F.col(SCOPE).isNotNull())
        .drop("_pos")
    )
    alerts = score_rules(scoped, DEFAULT_RULES, keys=(SCOPE, "account_id"))

    per_day = alerts.groupBy(SCOPE, VALUE_DATE).agg(F.count(F.lit(1)).alias("_n"))
    # Scope totals come from the per-day counts, so the alerts are computed once.
    history = per_day.where(F.col(VALUE_DATE).between(F.lit(HISTORY_START), F.lit(today)))
    per_scope = history.groupBy(SCOPE).agg(
        F.sum("_n").alias("_all"), F.countDistinct(month_bucket()).alias("_months")
    )

    r = ok.alias("r")
    day_counts = per_day.alias("d")
    scope_counts = per_scope.alias("s")
    answered = r.join(
        day_counts,
        F.col("r._scope").eqNullSafe(F.col("d._scope")) & (F.col("r._day") == F.col(f"d.{VALUE_DATE}")) & (F.col("r.mode") == "monitor"),
        "left",
    ).join(scope_counts, F.col("r._scope").eqNullSafe(F.col("s._scope")), "left")
    count = (
        F.when(F.col("r.mode") == "monitor", F.coalesce(F.col("d._n"), F.lit(0)))
        .when(F.col("r.mode") == "all", F.coalesce(F.col("s._all"), F.lit(0)))
        .otherwise(F.coalesce(F.col("s._months"), F.lit(0)))
    )
    ok_rows = answered.select(F.col("r.request_id").alias("request_id"), F.col("r.status").alias("status"), count.cast("bigint").alias("alert_count"))
    failed = classified.where(F.col("status") != "ok").select(
        "request_id", "status", F.lit(None).cast("bigint").alias("alert_count")
    )
    return ok_rows.unionByName(failed)
