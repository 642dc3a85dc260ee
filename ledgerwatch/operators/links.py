"""Accounts that pass money among themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schema import ACCOUNT, MONEY_SUM, VALUE_DATE
from ledgerwatch.sources.storage import save_table


def _movements(ledger: DataFrame, column: str) -> DataFrame:
    rows = ledger.where(F.col(ACCOUNT).isNotNull() & F.col(VALUE_DATE).isNotNull() & (F.col(column) > 0))
    return rows.select(F.col(ACCOUNT).alias("account"), F.col(column).alias("amount"), F.col(VALUE_DATE).alias("day")).distinct()


def _days(first: int, last: int) -> Column:
    return F.array(*(F.date_add("day", i) for i in range(first, last + 1)))


def _days_on(first: int, last: int) -> Column:
    return F.explode(_days(first, last)).alias("day")


def _matched_once(side: DataFrame, other: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of `side` with exactly one match: a row of `other` with the amount, on another account, that
    lies `first` to `last` days before. Matches are counted per amount and day, never listed, so an amount
    that is very common costs no more than its number of days.

    Both sides are first brought together by account and amount, each row once; the days that it reaches
    are listed where it then is."""
    every = other.select("amount", _days_on(first, last)).groupBy("amount", "day").agg(F.count("*").alias("every"))
    both = side.withColumn("asks", F.lit(True)).union(other.withColumn("asks", F.lit(False))).repartition("account", "amount")
    reached = F.when(F.col("asks"), _days(0, 0)).otherwise(_days(first, last))
    days = both.select("account", "amount", "asks", F.explode(reached).alias("day")).groupBy("account", "amount", "day")
    own = days.agg(F.max("asks").alias("asks"), F.count_if(~F.col("asks")).alias("own")).where("asks")
    return own.join(every, ["amount", "day"]).where("every - own = 1").select("account", "amount", "day")


def find_transfers(ledger: DataFrame, days: int = 3) -> DataFrame:
    """Withdrawals that turn up as an equal deposit on another account within `days` days: from_account, to_account, amount.

    If either side could also belong to another one, it links nothing. Repeated rows count once.
    """
    out, into = save_table(_movements(ledger, "withdrawal"), "withdrawals"), save_table(_movements(ledger, "deposit"), "deposits")
    left = _matched_once(out, into, -days, 0).select(F.col("account").alias("from_account"), "amount", _days_on(0, days))
    right = _matched_once(into, out, 0, days).select(F.col("account").alias("to_account"), "amount", "day")
    return left.join(right, ["amount", "day"]).where("from_account <> to_account").select("from_account", "to_account", "amount")


def connected_groups(pairs: DataFrame) -> DataFrame:
    """`account` and the lowest `account` of its group, from pairs (`a`, `b`) of different accounts.

    In each round every account hands its higher and then its lower neighbours to the lowest one it
    knows, until each group is a star around its lowest account. No account's neighbours are gathered.
    """
    edges, last = save_table(pairs.select("a", "b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        higher = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = higher.groupBy("a").agg(F.min("b").alias("low"))
        lower = higher.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = save_table(lower.union(low).distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            break
        last = state
    return edges.select(F.col("a").alias("account"), F.col("b").alias("group_id")).union(edges.select("b", "b").distinct())


def linked_accounts(ledger: DataFrame, days: int = 3, min_transfers: int = 2) -> DataFrame:
    """One row per from_account and to_account: their number of transfers, its exact sum, and their group.

    Accounts with at least `min_transfers` transfers between them, in both directions together, belong to
    one group, named after its lowest account. `group_id` is null unless a group holds both accounts.
    """
    transfers = find_transfers(ledger, days).groupBy("from_account", "to_account")
    transfers = save_table(transfers.agg(F.count("*").alias("transfers"), F.sum("amount").cast(MONEY_SUM).alias("amount")), "transfers")
    ends = [f("from_account", "to_account").alias(n) for f, n in ((F.least, "a"), (F.greatest, "b"))]
    pairs = transfers.groupBy(*ends).agg(F.sum("transfers").alias("n")).where(F.col("n") >= min_transfers)
    groups = connected_groups(pairs)
    for end in ("from", "to"):
        own = groups.select(F.col("account").alias(f"{end}_account"), F.col("group_id").alias(f"{end}_group"))
        transfers = transfers.join(own, f"{end}_account", "left")
    group = F.when(F.col("from_group") == F.col("to_group"), F.col("from_group"))
    return transfers.select("from_account", "to_account", "transfers", "amount", group.alias("group_id"))
