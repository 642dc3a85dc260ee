"""Column names and schemas shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Exact sums of money: wide enough for any realistic total, narrow enough that
# multiplying by a decimal(6,4) ratio stays exact inside decimal(38,…).
MONEY_SUM = T.DecimalType(28, 2)

ACCOUNT = "account_id"
VALUE_DATE = "value_date"
RULE_ID = "rule_id"

# The typed ledger: one row per posting, as cleaning produces it.
LEDGER_COLUMNS = (
    "account_id",
    "booking_date",
    "details",
    "cheque_no",
    "value_date",
    "withdrawal",
    "deposit",
    "balance",
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("booking_date", T.DateType()),
        T.StructField("details", T.StringType()),
        T.StructField("cheque_no", T.StringType()),
        T.StructField("value_date", T.DateType()),
        T.StructField("withdrawal", MONEY),
        T.StructField("deposit", MONEY),
        T.StructField("balance", MONEY),
    ]
)

# The header of a statement export file, in file order. The last column is a
# filler that holds a single dot.
STATEMENT_HEADER = (
    "Account No",
    "DATE",
    "TRANSACTION DETAILS",
    "CHQ.NO.",
    "VALUE DATE",
    "WITHDRAWAL AMT",
    "DEPOSIT AMT",
    "BALANCE AMT",
    ".",
)

# Our snake_case names for the export's text fields, in the same order.
STATEMENT_FIELDS = (
    "account_no",
    "txn_date",
    "details",
    "chq_no",
    "value_date",
    "withdrawal_amt",
    "deposit_amt",
    "balance_amt",
    "filler",
)

STATEMENT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in STATEMENT_HEADER])

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("value_date", T.DateType()),
        T.StructField("rule_id", T.StringType()),
    ]
)
