"""Transfers and groups of accounts, and patterns of days, against plain Python over made-up postings."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.links import _matched_once, connected_groups, linked_accounts
from ledgerwatch.operators.patterns import Step, flow_pattern_alerts
from tests.helpers import ledger_from_csv

FIRST = date(2024, 1, 1)


def plain_links(rows: list[tuple]) -> set[tuple]:
    """rows: (account, day, withdrawal, deposit)."""
    out, into = {(a, d, w) for a, d, w, _ in rows if a and w}, {(a, d, i) for a, d, _, i in rows if a and i}
    pairs = [(o, i) for o in out for i in into if o[2] == i[2] and o[0] != i[0] and 0 <= (i[1] - o[1]).days <= 3]
    uses = Counter(x for o, i in pairs for x in (("out", o), ("into", i)))
    found = [(o, i) for o, i in pairs if uses["out", o] == uses["into", i] == 1]
    count = Counter((o[0], i[0]) for o, i in found)
    total = Counter()
    for o, i in found:
        total[o[0], i[0]] += o[2]
    group = {a: a for pair in count for a in pair}
    strong = [p for p in count if count[p] + count[p[::-1]] >= 2]
    for _ in group:
        for a, b in strong:
            group[a] = group[b] = min(group[a], group[b])
    linked = {a for pair in strong for a in pair}
    return {(a, b, n, total[a, b], group[a] if a in linked and group[a] == group[b] else None) for (a, b), n in count.items()}


def test_links_equal_a_comparison_of_all_pairs(spark):
    pick, rows = random.Random(2), []
    accounts = ["", *(f"a{i}" for i in range(30))]
    for _ in range(500):
        day, amount = FIRST + timedelta(pick.randint(0, 300)), pick.randint(1, 60)
        payer, payee = pick.sample(accounts, 2) if pick.random() < 0.5 else (f"a{pick.randint(0, 5)}", f"a{pick.randint(3, 8)}")
        rows += [(payer, day, amount, None), (payee, day + timedelta(pick.randint(-1, 4)), None, amount)]
    rows += rows[:50]
    text = "\n".join(f"{a},{d},,{w or ''},{i or ''},1" for a, d, w, i in rows)
    got = linked_accounts(ledger_from_csv(spark, text).repartition(3))
    want = plain_links(rows)
    assert {tuple(r) for r in got.collect()} == want
    assert len({g for *_, g in want}) > 2


def test_common_amounts_do_not_form_pairs(spark):
    both = F.when(F.col("id") % 2 == 0, F.lit(100)).cast("decimal(18,2)"), F.when(F.col("id") % 2 == 1, F.lit(100)).cast("decimal(18,2)")
    ledger = spark.range(200_000).select(F.col("id").cast("string").alias("account_id"), F.lit(FIRST).alias("value_date"), both[0].alias("withdrawal"), both[1].alias("deposit"))
    assert linked_accounts(ledger).collect() == []  # all pairs would be ten thousand million


def test_long_chains_form_one_group(spark):
    pairs = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(200)] + [("x", "y")], "a string, b string")
    groups = defaultdict(set)
    for account, group in connected_groups(pairs).collect():
        groups[group].add(account)
    assert {g: len(m) for g, m in groups.items()} == {"000": 201, "x": 2}
    assert connected_groups(pairs.limit(0)).collect() == []


STEPS = [
    [("rows > 1", 1, 2), ("rows = 1", 2, 3), ("days_since > 1", 1, None)],
    [("rows >= 1", 2, 4)],
    [("rows = 1", 1, None), ("rows <= 2", 1, 1), ("rows = 1", 1, None)],
]


@pytest.mark.parametrize("steps", STEPS)
def test_patterns_equal_a_search_over_all_runs(spark, steps):
    pick = random.Random(6)
    rows = [(a, FIRST + timedelta(pick.randint(0, 60))) for a in ("", "a", "b", "c") for _ in range(60)]
    ledger = ledger_from_csv(spark, "\n".join(f"{a},{d},,1,,1" for a, d in rows) + "\na,,,1,,1").repartition(3)
    start, end = FIRST + timedelta(20), FIRST + timedelta(50)

    want = set()
    for account in {a for a, _ in rows}:
        count = Counter(d for a, d in rows if a == account)
        days = sorted(count)
        since = [None, *((b - a).days for a, b in zip(days, days[1:]))]
        meets = [[since[i] is not None and eval(c, {"rows": count[d], "days_since": since[i]}) if "since" in c else eval(c.replace(" = ", " == "), {"rows": count[d]}) for i, d in enumerate(days)] for c, *_ in steps]

        def ends(i: int, first: int) -> set[int]:
            """Days after which steps `i` on, begun on day `first`, can be complete."""
            if i == len(steps):
                return {first - 1}
            found, (_, low, high) = set(), steps[i]
            for n in range(1, len(days) - first + 1):
                if not meets[i][first + n - 1] or (high and n > high):
                    break
                found |= ends(i + 1, first + n) if n >= low else set()
            return found

        starts = {}
        for first in reversed(range(len(days))):
            starts |= dict.fromkeys(ends(0, first), first)
        want |= {(account or None, days[i], "mine", days[f]) for i, f in starts.items() if start <= days[i] <= end}
    got = flow_pattern_alerts(ledger, "mine", {"rows": F.count("*")}, [Step(*s) for s in steps], start, end)
    assert want and {tuple(r) for r in got.collect()} == want


def test_impossible_steps_are_refused():
    for days in ((0, 1), (3, 2)):
        with pytest.raises(ValueError):
            Step("true", *days)


def test_further_steps_of_a_pattern_sort_the_days_only_once(spark):
    ledger = ledger_from_csv(spark, "A,2024-01-01,,,1,1")
    steps = [Step("rows > 0", at_most=None), Step("rows > 1"), Step("rows > 2", at_most=3)]
    found = flow_pattern_alerts(ledger, "mine", {"rows": F.count("*")}, steps, FIRST, FIRST)
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_movements_are_brought_together_before_the_days_they_reach_are_listed(spark):
    rows = [("A", FIRST, 5), ("B", FIRST + timedelta(days=1), 5)]
    side, other = (spark.createDataFrame([r], "account string, day date, amount int").select("account", "amount", "day") for r in rows)
    matched = _matched_once(side, other, -3, 0)
    assert [tuple(r) for r in matched.collect()] == [("A", 5, FIRST)]
    assert not re.search(r"hashpartitioning\(account#\d+, amount#\d+, day#", matched._jdf.queryExecution().executedPlan().toString())
