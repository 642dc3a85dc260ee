"""Column-level parsers and formatters built from Spark's built-in expressions."""

from ledgerwatch.functions.parsing import (
    clean_account_id,
    is_blank,
    parse_amount,
    parse_cheque_no,
    parse_day_text,
    parse_statement_date,
)

__all__ = [
    "clean_account_id",
    "is_blank",
    "parse_amount",
    "parse_cheque_no",
    "parse_day_text",
    "parse_statement_date",
]
