"""Statement exports: reading the semicolon-separated files and cleaning them.

An export file has a header line and one line per posting, every field as
formatted text. The reader declares an all-text schema (nothing is inferred,
so leading zeros and odd cells survive) and lets Spark compare each file's
header with it, so a file with a wrong header fails the read. Cleaning is a
single projection of built-in expressions that keeps every line.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.formatting import format_account_no, format_amount, format_statement_date
from ledgerwatch.functions.parsing import clean_account_id, parse_amount, parse_cheque_no, parse_statement_date
from ledgerwatch.schema import STATEMENT_FIELDS, STATEMENT_HEADER, STATEMENT_SCHEMA
from ledgerwatch.sources.storage import mounted_path, partition_folder, session_like

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    # Padding is data: amounts carry spaces and tabs that cleaning must see.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Compare each file's header with the whole schema; otherwise Spark compares only columns that a query needs.
HEADER_CHECK = {"enforceSchema": "false", "columnPruning": "false"}


def exact_names(spark: SparkSession) -> SparkSession:
    """A session like `spark` in which Spark's header check compares names exactly, case included.

    Spark compares them as the session that runs a query compares column names. Frames read through
    this session stay with it, and so do runs that start from them; `spark` itself is left as it is.
    """
    strict = session_like(spark)
    strict.conf.set("spark.sql.caseSensitive", "true")
    return strict


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Scan export files below `path` into an all-text table with export_file.

    The header of every file must name the nine export columns in order and
    in the same case; otherwise the read fails. `export_file` is the file's name,
    or the `export_file=` folder when exports are stored partitioned by file.
    """
    raw = exact_names(spark).read.schema(STATEMENT_SCHEMA).options(**CSV_OPTIONS, **HEADER_CHECK).csv(path)
    if "export_file" in raw.columns:
        export_file = F.col("export_file")
    else:
        export_file = F.col("_metadata.file_name")
    fields = [F.col(f"`{header}`").alias(name) for header, name in zip(STATEMENT_HEADER, STATEMENT_FIELDS)]
    return raw.select(export_file.alias("export_file"), *fields)


def drop_filler_column(raw: DataFrame) -> DataFrame:
    """Remove the export's trailing filler column, under either name."""
    return raw.drop(".", "filler")


def rename_columns(raw: DataFrame) -> DataFrame:
    """Give export headers (such as 'CHQ.NO.') our snake_case names."""
    mapping = {h: n for h, n in zip(STATEMENT_HEADER, STATEMENT_FIELDS) if h in raw.columns}
    return raw.withColumnsRenamed(mapping)


def prepare_ledger(statements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean an all-text statement table into the typed ledger, keeping every row.

    Accepts export headers or our snake_case names. Accounts lose apostrophes
    and surrounding spaces; amounts are read as European decimals; dates must
    be d-MMM-yy; a blank cheque cell is no cheque. Unreadable values are NULL.
    Columns named in `keep` (such as export_file) are carried along at the end.
    """
    s = rename_columns(statements)
    return s.select(
        clean_account_id("account_no").alias("account_id"),
        parse_statement_date("txn_date").alias("booking_date"),
        F.col("details"),
        parse_cheque_no("chq_no").alias("cheque_no"),
        parse_statement_date("value_date").alias("value_date"),
        parse_amount("withdrawal_amt").alias("withdrawal"),
        parse_amount("deposit_amt").alias("deposit"),
        parse_amount("balance_amt").alias("balance"),
        *keep,
    )


def load_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read export files and clean them into the typed ledger."""
    return prepare_ledger(read_statements(spark, path))


def render_statement_lines(ledger: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Render typed ledger rows as export text, the inverse of cleaning.

    Loading the result again gives back the ledger exactly for value and
    booking dates in 2000-2099 (two-digit years). Columns named in `keep`
    are carried along in front.
    """
    return ledger.select(
        *keep,
        format_account_no(F.col("account_id")).alias("account_no"),
        format_statement_date(F.col("booking_date")).alias("txn_date"),
        F.col("details"),
        F.col("cheque_no").alias("chq_no"),
        format_statement_date(F.col("value_date")).alias("value_date"),
        format_amount(F.col("withdrawal")).alias("withdrawal_amt"),
        format_amount(F.col("deposit")).alias("deposit_amt"),
        format_amount(F.col("balance")).alias("balance_amt"),
        F.lit(".").alias("filler"),
    )


def export_file_name(account: str = "account_id", day: str = "value_date") -> F.Column:
    """Name of the export a posting belongs to: one file per account and quarter."""
    d = F.col(day)
    return F.concat(
        F.lit("stmt_"),
        F.coalesce(F.col(account), F.lit("unknown")),
        F.lit("_"),
        F.coalesce(F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")), F.lit("undated")),
        F.lit(".csv"),
    )


def write_export_files(
    lines: DataFrame, path: str, partition_by: tuple[str, ...] = ("export_file",), mode: str = "errorifexists"
) -> None:
    """Write export lines as one semicolon-separated file per `export_file`.

    Files are stored as `path/export_file=<name>/part-….csv` with the export
    header, so `read_statements(path)` gives every line back with its file.
    `partition_by` may put other per-file columns in front, such as the
    landing time: `path/landed_at=…/export_file=…/`. Mode 'append' adds newly
    landed files to an existing folder. A posting is one line of a file, so a
    line break in a field fails the write.

    Exports are many and small, and Spark's writer spends far more time on creating a file than on
    its lines. So where `path` is new and on a disk or mount, tasks write the files themselves;
    they appear all at once when the last one is done.
    """
    folder = mounted_path(lines.sparkSession, path)
    if folder is None or os.path.exists(folder) or mode not in ("append", "errorifexists"):
        headed = lines.select(*partition_by, *_headed_fields()).repartition("export_file")
        headed.write.mode(mode).partitionBy(*partition_by).options(**CSV_OPTIONS).csv(path)
        return
    keys = [F.col(c).cast("string").alias(c) for c in partition_by]
    _write_from_tasks(lines, keys, folder)


def write_flat_exports(lines: DataFrame, path: str) -> None:
    """Write each export as a file named after it and changed at its `landed_at`, as exports arrive.

    Files are stored as `path/landing=0/<name>`; where a name landed more than once, its next landings
    are in `landing=1` and so on. A few large folders are far quicker to list than one for each file.
    `path` must be new and on a disk or mount, and the names must be file names.
    """
    folder = mounted_path(lines.sparkSession, path)
    if folder is None or os.path.exists(folder):
        raise ValueError(f"not a new folder on a disk or mount: {path}")
    _write_from_tasks(lines, [F.col("export_file").alias("_file"), F.unix_micros("landed_at").alias("_landed")], folder)


def _headed_fields() -> list[F.Column]:
    def one_line(name: str) -> F.Column:
        broken = F.raise_error(F.lit(f"line break in {name}: an export file holds one posting per line"))
        return F.when(F.col(name).rlike("[\\r\\n]"), broken).otherwise(F.col(name))

    return [one_line(name).alias(header) for name, header in zip(STATEMENT_FIELDS, STATEMENT_HEADER)]


def _write_from_tasks(lines: DataFrame, keys: list[F.Column], folder: str) -> None:
    unfinished = os.path.join(os.path.dirname(folder), f".{os.path.basename(folder)}-{uuid.uuid4().hex}")
    os.makedirs(unfinished)
    texts = lines.repartition("export_file").select(*keys, F.to_csv(F.struct(*_headed_fields()), CSV_OPTIONS).alias("_line"))
    texts = texts.sortWithinPartitions(*texts.columns[:-1])
    texts.mapInArrow(partial(_write_sorted_lines, unfinished), "files long").agg(F.sum("files")).collect()
    os.rename(unfinished, folder)


def _write_sorted_lines(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write sorted lines into their files below `folder`; gives the number of files."""
    attempt, files = f".{uuid.uuid4().hex}", 0
    for place, rows in groupby(_placed_lines(batches), key=itemgetter(0)):
        file = os.path.join(folder, place)
        os.makedirs(into := os.path.dirname(file), exist_ok=True)
        with open(unfinished := os.path.join(into, attempt), "w", encoding="utf-8", newline="") as out:
            out.write(";".join(STATEMENT_HEADER) + "\n")
            for _, landed, line in rows:
                out.write(line + "\n")
        if landed is not None:
            os.utime(unfinished, ns=(landed * 1000, landed * 1000))
        os.replace(unfinished, file)  # a task that runs twice replaces its own file
        files += 1
    yield pa.RecordBatch.from_pydict({"files": [files]})


def _placed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int | None, str]]:
    """File, landing time in microseconds and text of each line, from columns `_file`, `_landed` and the text,
    or from those that name the folders of a partitioned table and the text."""
    last, landing, place = None, 0, None
    for batch in batches:
        *keys, lines = (c.to_pylist() for c in batch.columns)
        names = batch.schema.names[:-1]
        for key, line in zip(zip(*keys), lines):
            if key != last:
                if names[0] == "_file":
                    landing = landing + 1 if last and key[0] == last[0] else 0
                    place = f"landing={landing}/{key[0]}", key[1]
                else:
                    place = "/".join([*map(partition_folder, names, key), "part-0.csv"]), None
                last = key
            yield *place, line
