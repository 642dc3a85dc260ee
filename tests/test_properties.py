"""Properties of the rule engine on generated ledgers, checked against a brute-force statement."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import DEFAULT_RULES, IN_OUT, MIN_BALANCE, TXN_COUNT, RuleSpec, score_rule, score_rules
from ledgerwatch.plans.monitoring import monitor_history, monthly_overview
from ledgerwatch.schema import LEDGER_SCHEMA
from tests.brute_force import default_rule_alerts, rule_alerts

BASE = date(2021, 1, 1)
amounts = st.one_of(
    st.none(),
    st.sampled_from([Decimal("0.00"), Decimal("1.00"), Decimal("99000000.00"), Decimal("100000000.00")]),
    st.decimals(min_value=0, max_value=200_000_000, places=2, allow_nan=False, allow_infinity=False),
)
balances = st.one_of(
    st.none(),
    st.sampled_from([Decimal("999999.99"), Decimal("1000000.00")]),
    st.decimals(min_value=-2_000_000, max_value=5_000_000, places=2, allow_nan=False, allow_infinity=False),
)
posting = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.one_of(st.none(), st.integers(0, 70).map(lambda n: BASE + timedelta(days=n))),
    st.sampled_from([None, "000123", "7"]),
    amounts,
    amounts,
    balances,
)
ledgers = st.lists(posting, min_size=0, max_size=40)


def _df(spark, rows):
    full = [(a, d, "x", c, d, w, dep, b) for a, d, c, w, dep, b in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def _set(df):
    return {(r.account_id, r.value_date, r.rule_id) for r in df.collect()}


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ledgers, start=st.integers(0, 60), length=st.integers(0, 30))
def test_matches_brute_force(spark, rows, start, length):
    lo = BASE + timedelta(days=start)
    hi = lo + timedelta(days=length)
    got = _set(score_rules(_df(spark, rows), DEFAULT_RULES, lo, hi))
    assert got == default_rule_alerts(rows, lo, hi)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ledgers)
def test_one_pass_equals_union_of_rules_and_partitioning_does_not_matter(spark, rows):
    df = _df(spark, rows)
    lo, hi = BASE + timedelta(days=10), BASE + timedelta(days=50)
    together = _set(score_rules(df, DEFAULT_RULES, lo, hi))
    apart = set().union(*[_set(score_rule(df, r, lo, hi)) for r in DEFAULT_RULES])
    assert together == apart
    shuffled = df.repartition(3, F.rand(seed=1)).orderBy(F.rand(seed=2))
    assert _set(score_rules(shuffled, DEFAULT_RULES, lo, hi)) == together


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ledgers)
def test_period_is_filtered_history_and_months_add_up(spark, rows):
    df = _df(spark, rows)
    history = monitor_history(df, BASE + timedelta(days=100))
    lo, hi = BASE + timedelta(days=20), BASE + timedelta(days=40)
    period = _set(score_rules(df, DEFAULT_RULES, lo, hi))
    assert period == {a for a in _set(history) if lo <= a[1] <= hi}
    total = sum(r.alert_count for r in monthly_overview(history).collect())
    assert total == history.count()


rule_specs = st.one_of(
    st.builds(
        lambda n, t, a: RuleSpec("r_min", MIN_BALANCE, window_days=n, transaction_type=t, threshold_amount=a),
        st.one_of(st.none(), st.integers(0, 40)),
        st.sampled_from([None, "CHQ"]),
        st.sampled_from([Decimal("-100"), Decimal("0"), Decimal("1000000")]),
    ),
    st.builds(
        lambda n, t, c: RuleSpec("r_count", TXN_COUNT, window_days=n, transaction_type=t, threshold_count=c),
        st.one_of(st.none(), st.integers(0, 40)),
        st.sampled_from([None, "CHQ"]),
        st.integers(1, 6),
    ),
    st.builds(
        lambda n, t, r, a: RuleSpec("r_flow", IN_OUT, window_days=n, transaction_type=t, threshold_ratio=r, threshold_amount=a),
        st.one_of(st.none(), st.integers(0, 40)),
        st.sampled_from([None, "CHQ"]),
        st.sampled_from([Decimal("0.5"), Decimal("0.99"), Decimal("1.2")]),
        st.sampled_from([Decimal("1"), Decimal("100000000")]),
    ),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ledgers, specs=st.lists(rule_specs, min_size=1, max_size=3, unique_by=lambda r: r.rule_id))
def test_any_rules_match_brute_force(spark, rows, specs):
    lo, hi = BASE + timedelta(days=15), BASE + timedelta(days=60)
    got = _set(score_rules(_df(spark, rows), specs, lo, hi))
    expected = set().union(*[rule_alerts(rows, r, lo, hi) for r in specs])
    assert got == expected
