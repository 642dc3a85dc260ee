"""Web archives (WARC 1.1): pages written as records, and records found again in any byte range.

Equal payloads are stored once: the page of smallest id has them in a response record, the
others refer to it in revisit records.

To read, tasks cut archives at each record mark. A page may hold such a mark itself, so a cut is
only a candidate. From the length it declares, each candidate tells where its successor starts.
Candidates that follow each other without a gap form runs, and pointer jumping over the runs, from
the start of each file, finds those on the chain of true records. What other candidates hold
belongs to the payload of the record before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import save

MARK = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP

#: A table of at most this many short rows is sent to every task; a larger one is joined by a shuffle.
SMALL = 200_000


def _sized(small: DataFrame) -> DataFrame:
    """`small`, marked for broadcast if counting its rows shows that it is."""
    return F.broadcast(small) if small.limit(SMALL + 1).count() <= SMALL else small


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary or string column in base32, as archives write it."""
    sha = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(sha, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, page_id: str, url: str, html: str, min_revisit: int = 0) -> None:
    """Write a record per page below `path`, an archive per partition of `pages`.

    Payloads under `min_revisit` bytes are always stored. A null html is an empty payload, a null
    url is left out, and line breaks in urls are percent-encoded. A page without an id is stored
    in full and never referred to. An id may stand for several pages; each has its own record.
    Other columns are ignored.
    """
    own = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    own = own.withColumn("bytes", F.octet_length("html")).withColumn("digest", payload_digest(F.col("html")))
    keys = save(own.filter(F.col("id").isNotNull() & (F.col("bytes") >= min_revisit)).select("id", "digest"), "digests")
    shared = keys.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = save(keys.join(shared, "digest").filter("id <> first").select("id", "digest", "first").distinct(), "revisits")
    records = own.join(_sized(revisits), ["id", "digest"], "left")

    revisit = F.col("first").isNotNull()
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Refers-To": F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")),
        "WARC-Target-URI": F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "X-Payload-Length": F.col("bytes").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    head = F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    records.select(F.concat(F.lit(MARK), head, F.lit(GAP), block)).write.option("lineSep", GAP).text(path)


def _field(head: Column, name: str) -> Column:
    """The value of a header field, or null."""
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def _candidates(archives: DataFrame) -> DataFrame:
    """The saved text after each mark with its `file`, `block` (a byte range read by one task) and `at`, its place there."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, at = None, 0
        for batch in batches:
            sizes = pc.add(pc.binary_length(batch.column(2)), len(MARK)).to_pylist()
            places = []
            for own, size in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), sizes):
                if own != file:
                    file, at = own, 0
                places.append(at)
                at += size
            yield batch.append_column("at", pa.array(places, pa.int64()))

    text = archives.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    return save(text.mapInArrow(measure, "file string, block long, value binary, at long"), "candidates", "zstd")


def _reachable(runs: DataFrame) -> DataFrame:
    """Of `runs` (file, start, to), those on the chain from the start of their file, by pointer jumping:
    each round doubles the distance of the jumps and adds what they reach from the runs known so far."""
    jumps = save(runs, "jumps")
    known = save(jumps.filter("start = 0").select("file", "start"), "reached")
    count = known.count()
    while True:
        landed = known.join(jumps, ["file", "start"]).select("file", F.col("to").alias("start"))
        landed = landed.join(runs, ["file", "start"], "left_semi")
        known = save(known.union(landed).distinct(), "reached")
        if (now := known.count()) == count:
            return known
        count = now
        ahead = jumps.select("file", F.col("start").alias("to"), F.col("to").alias("then"))
        jumps = save(jumps.join(ahead, ["file", "to"]).select("file", "start", F.col("then").alias("to")), "jumps")


def read_archives(archives: DataFrame) -> DataFrame:
    """The true records of archives opened with `open_archives`: `head` (the fields) and `block` (binary).

    Bytes before the first mark of a file, and all that follows a record of wrong length, are no
    records. Files of any size are read in many tasks.
    """
    parts = _candidates(archives)
    size = F.octet_length("value") + len(MARK)
    totals = parts.groupBy("file", "block").agg(F.sum(size).alias("total"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = save(totals.select("file", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")), "bases")
    # A candidate starts with the mark before its text. The text before a file's first mark starts at -10.
    start = F.col("base") + F.col("at") - len(MARK)
    parts = parts.join(_sized(bases), ["file", "block"]).withColumn("start", start)
    split = F.instr(F.col("value").cast("string"), GAP)
    head_bytes = F.octet_length(F.substring_index(F.col("value").cast("string"), GAP, 1))
    length = _field(F.substring_index(F.col("value").cast("string"), GAP, 1), "Content-Length").try_cast("long")
    to = F.when(split > 0, F.col("start") + len(MARK) + head_bytes + len(GAP) + length + len(GAP))
    chain = save(parts.filter("start >= 0").select("file", "block", "start", (F.col("start") + size).alias("stop"), to.alias("to")), "chain")

    # A run begins where no neighbour leads, where another candidate leads from afar, and with each block.
    far = chain.filter("to <> stop").select("file", F.col("to").alias("start"), F.lit(True).alias("entered")).distinct()
    order = Window.partitionBy("file", "block").orderBy("start")
    opened = F.coalesce("entered", F.lit(False)) | ~F.coalesce(F.lag("to").over(order) == F.col("start"), F.lit(False))
    chain = chain.join(far, ["file", "start"], "left").withColumn("opens", opened)
    chain = chain.withColumn("run", F.last(F.when(F.col("opens"), F.col("start")), True).over(order))
    runs = chain.groupBy("file", "run").agg(F.max_by("to", "start").alias("to")).withColumnRenamed("run", "start")
    reached = _reachable(runs).select("file", F.col("start").alias("run"), F.lit(True).alias("certain"))
    judged = chain.join(reached, ["file", "run"], "left")

    # Nearly all records are one candidate each. The others are put together from theirs.
    broken = judged.filter("certain is null or to is null or to <> stop")
    along = Window.partitionBy("file").orderBy("start")
    owner = F.last(F.when(F.col("certain"), F.struct("start", "to")), True).over(along)
    owned = broken.withColumn("owner", owner).select("file", "start", "owner.to", F.col("owner.start").alias("record"))
    owned = save(owned.withColumn("inside", F.coalesce(F.col("start") < F.col("to"), F.lit(False))), "broken")
    marked = parts.filter("start >= 0").select("file", "start", "value")
    marked = marked.join(_sized(owned), ["file", "start"], "left")
    whole = marked.filter("inside is null").select("value")
    pieces = marked.filter("inside").groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["value"].cast("string")), MARK).cast("binary")
    text = whole.union(pieces.select(joined))
    head = F.substring_index(F.col("value").cast("string"), GAP, 1)
    length = _field(head, "Content-Length").cast("int")
    return text.select(head.alias("head"), F.substring("value", F.octet_length(head) + len(GAP) + 1, length).alias("block"))


def open_archives(spark, path: str) -> DataFrame:
    """Archives below `path`, cut at each record mark."""
    return spark.read.option("lineSep", MARK).text(path)


def read_pages(archives: DataFrame) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to and payload (null for revisits).

    Size and digest are taken from the payload itself where the record has one.
    """
    records = read_archives(archives)
    head = F.col("head")
    number = lambda name: F.regexp_extract(_field(head, name), r"urn:page:(-?\d+)", 1).try_cast("long")
    kind = _field(head, "WARC-Type")
    stored = F.expr(f"substring(block, {len(HTTP) + 1})")
    payload = F.when(kind == "response", stored)
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.coalesce(F.octet_length(payload), _field(head, "X-Payload-Length").cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(payload_digest(payload), F.substring(_field(head, "WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
        kind.alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        payload.alias("payload"),
    )
