"""The typed ledger of statement exports of which a newer version replaces the older."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.schema import LEDGER_COLUMNS
from ledgerwatch.sources.tables import VersionedTable


def export_name(file: str = "export_file") -> Column:
    """The name all versions of an export share: `_v` and digits before a final `.csv` are left out."""
    return F.regexp_replace(F.col(file), r"_v[0-9]+\.csv\z", ".csv")


class ExportLedger:
    """Lines of export files, of each export only those of the version that landed last.

    Loads only ever add lines, in a folder of their own. Which file counts for each export, and which
    load has its lines, stands in a versioned table of files. A load takes effect when that table gets
    its next version, so readers see the old version of an export or the new one, never both or
    neither, and a load that died before is as if it had not been. Whatever the order and number of
    loads, the same files count in the end.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.lines = f"{path.rstrip('/')}/lines"
        self.files = VersionedTable(spark, f"{path.rstrip('/')}/files")

    def load(self, lines: DataFrame) -> None:
        """Take in typed lines with export_file and landed_at; a file must be whole. Files already loaded change nothing.

        The version that landed last counts; of several the one with the greatest name.
        """
        load = f"l{uuid.uuid4().hex}"  # a letter in front, so that Spark reads it as text
        found = lines.select("landed_at", "export_file").distinct().withColumn("load", F.lit(None).cast("string"))
        if self.files.exists():
            found = found.union(self.files.read().select("landed_at", "export_file", "load"))
        # A version that is there already wins against its own copy, since a null is least.
        last = F.max(F.struct("landed_at", "export_file", "load")).alias("last")
        counts = found.groupBy(export_name().alias("export")).agg(last).select("export", "last.*")
        new = counts.where("load is null").select("landed_at", "export_file")
        self._matching(lines, new, "left_semi").write.parquet(f"{self.lines}/load={load}")
        self.files.write(counts.withColumn("load", F.coalesce("load", F.lit(load))))

    def _matching(self, lines: DataFrame, files: DataFrame, how: str) -> DataFrame:
        same = [F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")) for c in files.columns]
        return lines.alias("l").join(files.alias("f"), same, how).select("l.*")

    def read(self) -> DataFrame:
        """The ledger columns of all lines that count, with export_file and landed_at."""
        files = self.files.read().select("landed_at", "export_file", "load")
        return self._matching(self.spark.read.parquet(self.lines), files, "left_semi").select(*LEDGER_COLUMNS, "export_file", "landed_at")
