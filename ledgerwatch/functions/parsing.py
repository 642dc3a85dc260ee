"""Parsers for the text fields of statement exports.

Each function maps a string Column to a typed Column using only built-in,
codegen-friendly expressions. Unreadable text becomes NULL instead of failing
the job, so one bad line never stops a load.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.schema import MONEY

# A decimal number after cleaning: optional minus, ASCII digits, at most one mark.
_PLAIN_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Statement dates: day as one or two digits, three-letter month, two-digit year.
_STATEMENT_DATE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"
_STATEMENT_DATE_FORMAT = "d-MMM-yy"
# Run dates typed by users: dd-mm-yyyy, leading zeros optional.
_DAY_TEXT = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_BLANK = r"^[ \t\r\n]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or holds only spaces, tabs, CR and LF."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK)


def clean_account_id(c: Column | str) -> Column:
    """Remove every apostrophe, then leading and trailing spaces (not tabs)."""
    return F.trim(F.translate(_col(c), "'", ""))


def parse_amount(c: Column | str) -> Column:
    """Read a European amount such as ' \\t-1.234,50 ' as decimal(18,2).

    Spaces, tabs, CR, LF and every dot are dropped and the comma becomes the
    decimal mark; a third decimal is rounded half up. Anything that is not then
    a plain decimal number (NaN, Infinity, '1,2,3', blanks) is NULL.
    """
    text = F.translate(_col(c), ", \t\r\n.", ".")
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(MONEY))


def parse_statement_date(c: Column | str) -> Column:
    """Read 'd-MMM-yy' (English month, any case, years 2000-2099); else NULL.

    The text is not trimmed, and every other form gives NULL: four-digit years,
    ISO dates, slashes and impossible days such as 31-Feb.
    """
    c = _col(c)
    return F.when(c.rlike(_STATEMENT_DATE), F.try_to_date(c, _STATEMENT_DATE_FORMAT))


def parse_cheque_no(c: Column | str) -> Column:
    """Keep the cheque text as written; a blank cell means no cheque."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def parse_day_text_column(c: Column | str) -> Column:
    """Read a run date typed as dd-mm-yyyy (leading zeros optional); else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DAY_TEXT), F.try_to_date(c, "d-M-yyyy"))


def parse_day_text(text: str) -> date:
    """Read a run date given as dd-mm-yyyy on the driver; raise ValueError if bad."""
    if not isinstance(text, str) or not re.fullmatch(_DAY_TEXT[1:-1], text, flags=re.ASCII):
        raise ValueError(f"run date must be dd-mm-yyyy, got {text!r}")
    day, month, year = (int(part) for part in text.split("-"))
    try:
        return date(year, month, day)
    except ValueError as err:
        raise ValueError(f"run date {text!r} is not a real date: {err}") from None
