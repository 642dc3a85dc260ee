"""Cleaning of export text: accounts, amounts, dates, cheques and run dates."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwatch.functions.parsing import (
    clean_account_id,
    parse_amount,
    parse_cheque_no,
    parse_day_text,
    parse_statement_date,
)
from ledgerwatch.functions.formatting import format_amount, format_statement_date

ACCOUNTS = [
    (" 00'42' ", "0042"),
    ("510000000012'", "510000000012"),
    ("\t5100'", "\t5100"),
    ("' ' '", ""),
    ("51 00'", "51 00"),
    (None, None),
]

AMOUNTS = [
    (" \t-1.234,50 ", Decimal("-1234.50")),
    ("1.50", Decimal("150.00")),
    ("1,005", Decimal("1.01")),
    ("-1,005", Decimal("-1.01")),
    (" \t ", None),
    ("", None),
    ("1,2,3", None),
    ("NaN", None),
    ("Infinity", None),
    ("n/a", None),
    ("１２３", None),
    ("1e5", None),
    ("+5", None),
    ("12.345.678,90\r\n", Decimal("12345678.90")),
    ("99.999.999.999.999.999,99", None),
    (None, None),
]

DATES = [
    ("3-Mar-21", date(2021, 3, 3)),
    ("03-MAR-21", date(2021, 3, 3)),
    ("3-mar-21", date(2021, 3, 3)),
    ("3-Mar-99", date(2099, 3, 3)),
    ("31-Feb-21", None),
    ("3-Mar-2021", None),
    (" 3-Mar-21", None),
    ("3-Mar-21 ", None),
    ("003-Mar-21", None),
    ("2021-03-03", None),
    ("03/03/21", None),
    ("3-Sept-21", None),
    (None, None),
]


def _map(spark, fn, cases, type_name="string"):
    df = spark.createDataFrame([(c[0],) for c in cases], f"raw {type_name}")
    return {r.raw: r.out for r in df.select("raw", fn(F.col("raw")).alias("out")).collect()}


def test_account_ids(spark):
    got = _map(spark, clean_account_id, ACCOUNTS)
    assert got == dict(ACCOUNTS)


def test_amounts(spark):
    got = _map(spark, parse_amount, AMOUNTS)
    assert got == dict(AMOUNTS)


def test_dates(spark):
    got = _map(spark, parse_statement_date, DATES)
    assert got == dict(DATES)


def test_cheque_blank_is_null_and_text_kept(spark):
    cases = [(" ", None), ("", None), ("\t", None), ("000123", "000123"), (" 12", " 12"), (None, None)]
    assert _map(spark, parse_cheque_no, cases) == dict(cases)


def test_amount_round_trip(spark):
    values = [Decimal("-1234.50"), Decimal("0.00"), Decimal("1000000.00"), Decimal("9999999999999999.99"), Decimal("-0.05")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    back = df.select(F.col("v"), parse_amount(format_amount(F.col("v"))).alias("w")).collect()
    assert all(r.v == r.w for r in back)


def test_date_round_trip(spark):
    values = [date(2000, 1, 1), date(2021, 3, 3), date(2099, 12, 31), date(2024, 2, 29)]
    df = spark.createDataFrame([(v,) for v in values], "v date")
    back = df.select("v", parse_statement_date(format_statement_date(F.col("v"))).alias("w")).collect()
    assert all(r.v == r.w for r in back)


@pytest.mark.parametrize("text, day", [("01-06-2017", date(2017, 6, 1)), ("1-6-2017", date(2017, 6, 1)), ("29-02-2024", date(2024, 2, 29))])
def test_day_text(text, day):
    assert parse_day_text(text) == day


@pytest.mark.parametrize("text", ["31-02-2017", "2017-06-01", " 01-06-2017", "01/06/2017", "1-6-17", "", "٠١-٠٦-٢٠١٧"])
def test_bad_day_text_raises(text):
    with pytest.raises(ValueError):
        parse_day_text(text)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=st.lists(
        st.decimals(min_value=-(10**15), max_value=10**15, places=2, allow_nan=False, allow_infinity=False),
        min_size=1,
        max_size=30,
    )
)
def test_any_amount_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    back = df.select("v", parse_amount(format_amount(F.col("v"))).alias("w")).collect()
    assert all(r.v == r.w for r in back)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(days=st.lists(st.integers(0, 36524), min_size=1, max_size=30))
def test_any_date_in_range_round_trips(spark, days):
    values = [date(2000, 1, 1) + timedelta(days=n) for n in days]
    df = spark.createDataFrame([(v,) for v in values], "v date")
    back = df.select("v", parse_statement_date(format_statement_date(F.col("v"))).alias("w")).collect()
    assert all(r.v == r.w for r in back)


def test_parsing_does_not_depend_on_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert _map(spark, parse_amount, AMOUNTS) == dict(AMOUNTS)
        assert _map(spark, parse_statement_date, DATES) == dict(DATES)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
