"""What has been landed into a folder of tables, run by run.

Each run appends its rows to the tables as a partition of its own, ``landing=<run>``, and is noted here last.
Readers take the partitions of noted runs, so a run that stops half-way shows nothing and is simply done again.
A file that lands anew hides the rows of its earlier version; nothing is rewritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.sources.store import list_dirs, path_exists

FILES = "path string, modified timestamp, length long, landing string"
HIDDEN = "table string, landed_from string, landing string, hidden_by string"
RUNS = "landing string, table string"


class Ledger:
    """The landings under a folder of tables, in its sub-folder ``_landed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_landed"

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.path}/{name}")

    def landings(self, table: str | None = None) -> list[str]:
        """The noted runs, or those that wrote `table`, in order."""
        if not path_exists(self.spark, f"{self.path}/runs"):
            return []
        runs = self._read("runs", RUNS)
        return sorted(r.landing for r in (runs.filter(F.col("table") == table) if table else runs).select("landing").distinct().collect())

    def files(self) -> DataFrame:
        """Every version of every file that a noted run has read: path, modified, length and landing."""
        return self._read("files", FILES).filter(F.col("landing").isin(self.landings()))

    def next_landing(self) -> str:
        """A name for the next run that no stopped run has used."""
        return f"{len(self.landings()) + 1:06d}-{uuid.uuid4().hex[:8]}"

    def append_rows(self, path: str, rows: DataFrame, landing: str) -> None:
        """Add `rows`, with the file of each in `landed_from`, to the table at `path`."""
        if path_exists(self.spark, path) and not any(d.startswith("landing=") for d in list_dirs(self.spark, path)):
            raise FileExistsError(f"{path} holds a table that was not landed")
        rows.withColumn("landing", F.lit(landing)).write.mode("append").partitionBy("landing").parquet(path)

    def note(self, landing: str, tables: list[str], files: DataFrame, hidden: DataFrame) -> None:
        """Make a run's rows visible. hidden: table, landed_from and landing of the rows that it replaces."""
        self._append("hidden", hidden.withColumn("hidden_by", F.lit(landing)))
        self._append("files", files.withColumn("landing", F.lit(landing)))
        self._append("runs", self.spark.createDataFrame([(landing, t) for t in [*tables, None]], RUNS).coalesce(1))

    def visible_rows(self, table: str, path: str, schema: T.StructType) -> DataFrame | None:
        """The current rows of a landed table; None if `table` was not landed."""
        landings = self.landings(table)
        if not landings:
            return None
        stored = T.StructType([*schema.fields, T.StructField("landed_from", T.StringType()), T.StructField("landing", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(path).filter(F.col("landing").isin(landings))
        hidden = self._read("hidden", HIDDEN).filter((F.col("table") == table) & F.col("hidden_by").isin(landings))
        return rows.join(hidden.select("landed_from", "landing"), ["landed_from", "landing"], "left_anti").select(*schema.fieldNames())
