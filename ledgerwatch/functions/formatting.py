"""Formatters that render typed ledger values back into statement export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(c: Column) -> Column:
    """Render a decimal as '-1.234,50': dots every three digits, comma decimals."""
    # format_number writes '1,234.50'; swapping the two marks gives the export form.
    return F.when(c.isNotNull(), F.translate(F.format_number(c, 2), ",.", ".,"))


def format_statement_date(c: Column) -> Column:
    """Render a date as 'd-MMM-yy': no leading zero, capitalised English month."""
    return F.when(c.isNotNull(), F.date_format(c, "d-MMM-yy"))


def format_account_no(c: Column) -> Column:
    """Render an account id as the export writes it: digits and an apostrophe."""
    return F.when(c.isNotNull(), F.concat(c, F.lit("'")))
