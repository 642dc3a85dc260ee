"""The masked ledger: pseudonyms, words that stay, and equal alerts. All postings are made up."""

from __future__ import annotations

import hashlib
import hmac
import os
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerwatch.jobs.tracing import mask_ledger
from ledgerwatch.plans import masking
from ledgerwatch.plans.masking import common_words, mask_details, pseudonym
from ledgerwatch.plans.monitoring import monitor_history


def test_pseudonyms_are_keyed_hashes(spark):
    texts = ["1", " 1", "", None, "é"]
    found = spark.createDataFrame([(t,) for t in texts], "account_id string").select("account_id", pseudonym("account_id", "s"))
    key = hashlib.sha256(b"account_id:s").digest()
    assert dict(map(tuple, found.collect())) == {t: t if t is None else hmac.new(key, t.encode(), "sha256").hexdigest() for t in texts}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_masked_ledger_alerts_alike(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ledger = spark.read.parquet(f"{folder}/ledger_entries.parquet")
    masked = mask_ledger(spark, folder, "a secret")
    assert masked.columns == ledger.columns and masked.schema["account_id"].dataType == ledger.schema["account_id"].dataType

    holders = defaultdict(set)
    rows = ledger.collect()
    for r in rows:
        if r["account_id"] is not None and r["details"] is not None:
            for word in r["details"].split(" "):
                holders[word].add(r["account_id"])
    keep = lambda w: w == "" or (len(holders[w]) >= 10 and not any(c.isdecimal() for c in w))
    plain = lambda text: None if text is None else " ".join(w if keep(w) else "x" for w in text.split(" "))
    other = ("booking_date", "value_date", "withdrawal", "deposit", "balance")
    want = Counter((plain(r["details"]), *(r[c] for c in other)) for r in rows)
    assert Counter((r["details"], *(r[c] for c in other)) for r in masked.collect()) == want

    today = date(2024, 12, 31)
    alerts = monitor_history(ledger, today).withColumn("account_id", pseudonym("account_id", "a secret"))
    assert sorted(map(repr, monitor_history(masked, today).collect())) == sorted(map(repr, alerts.collect()))


def test_common_words_stay(spark):
    rows = [(str(i), "paid  to 7up shop" if i < 10 else "paid\tto ") for i in range(11)] + [("1", None)]
    ledger = spark.createDataFrame(rows, "account_id string, details string")
    got = Counter(r["details"] for r in mask_details(ledger, 10).select(F.col("details")).collect())
    assert got == {"paid  to x shop": 10, "x ": 1, None: 1}


@pytest.mark.parametrize("frequent", [0, 1, 10_000])
def test_accounts_of_a_word_are_counted_exactly(spark, monkeypatch, frequent):
    monkeypatch.setattr(masking, "FREQUENT_WORDS", frequent)
    # Word i is used twice by each of i accounts, so some words have accounts that share a place.
    uses = spark.createDataFrame([(str(a), str(i)) for i in range(40) for a in range(i) for _ in range(2)], "account_id string, word string")
    assert sorted(int(r[0]) for r in common_words(uses, 10).collect()) == list(range(10, 40))


def test_frequent_words_are_not_counted_by_account(spark):
    # 50,000 accounts have one word, so counting them by account would bring as many rows together.
    uses = spark.range(50_000).selectExpr("cast(id as string) as account_id", "if(id >= 0, 'paid', 'x') as word")
    found = common_words(uses, 10)
    assert [r[0] for r in found.collect()] == ["paid"]
    # Uses of frequent words are left out before rows are brought together by account.
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
