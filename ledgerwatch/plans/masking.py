"""A copy of the ledger that names nobody and on which every rule alerts alike."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schema import ACCOUNT, LEDGER_COLUMNS
from ledgerwatch.sources.storage import save_table
from ledgerwatch.sources.tables import VersionedTable

#: A word is kept if rows of at least so many accounts have it.
MIN_ACCOUNTS = 10

#: Words sent to every task at most, so that their many uses aren't counted by account.
FREQUENT_WORDS = 10_000


def pseudonym(column: str, secret: str) -> Column:
    """The HMAC-SHA256 of a text under `secret`, in hex; texts of different columns have different ones. NULL stays NULL.

    Trying all possible numbers is of no use without the secret. Keys derived from it are part of
    the query plan, so keep event logs of a masking run as safe as the ledger.
    """
    key = sha256(f"{column}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.col(column).cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def common_words(seen: DataFrame, min_accounts: int) -> DataFrame:
    """The words that at least `min_accounts` accounts have, from one row (account, word) for each use.

    Accounts fall into 64 places by their hash, and a word that is seen in enough places surely has enough
    accounts. That takes one number for each word. Only uses of other words are counted account by account.
    """
    place = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({ACCOUNT}), 64) as int))")
    places = seen.groupBy("word").agg(F.bit_or(place).alias("places"), F.count("*").alias("uses"))
    sure = places.where(F.bit_count("places") >= min_accounts).orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS)
    sure = save_table(sure.select("word"), "frequent-words")
    others = seen.join(F.broadcast(sure), "word", "left_anti").select(ACCOUNT, "word").distinct()
    return sure.union(others.groupBy("word").agg(F.count("*").alias("accounts")).where(F.col("accounts") >= min_accounts).select("word"))


def mask_details(ledger: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """`ledger` with every word of `details` replaced by 'x' that has a digit or that rows of fewer than
    `min_accounts` accounts have. A word is a run of anything but spaces, and spaces stay as they are.

    Each distinct text is taken apart once, and its words are looked up by a join: how many words are
    common is not known beforehand.
    """
    text = F.sha2("details", 256)
    words = F.array_distinct(F.split("details", " "))
    seen = ledger.where(F.col(ACCOUNT).isNotNull()).select(ACCOUNT, F.explode(words).alias("word")).where(~F.col("word").rlike(r"\p{Nd}"))
    common = common_words(seen, min_accounts).withColumn("common", F.lit(True))
    parts = ledger.where("details is not null").select("details").distinct().select(text.alias("text"), "details")
    parts = parts.select("text", F.posexplode(F.split("details", " ")).alias("at", "word"))
    kept = F.when(F.col("common").isNotNull() | (F.col("word") == ""), F.col("word")).otherwise("x")
    parts = parts.join(common, "word", "left").groupBy("text").agg(F.sort_array(F.collect_list(F.struct("at", kept.alias("word")))).alias("words"))
    masked = parts.select("text", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("masked"))
    joined = ledger.withColumn("text", text).join(save_table(masked, "masked-texts"), "text", "left")
    return joined.withColumn("details", F.col("masked")).select(ledger.columns)


def mask_ledger(ledger: DataFrame, table: VersionedTable, secret: str) -> DataFrame:
    """Publish the ledger with pseudonyms for accounts and cheque numbers and with `mask_details`.

    Dates and amounts stay, equal texts keep equal pseudonyms and NULLs stay NULL, so monitoring runs
    give the same alerts. The same secret gives the same pseudonyms.
    """
    masked = mask_details(ledger.select(*LEDGER_COLUMNS))
    table.write(masked.withColumns({c: pseudonym(c, secret) for c in (ACCOUNT, "cheque_no")}))
    return table.read()
