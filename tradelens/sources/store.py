"""Tables the jobs write and read back: versions, partition overwrites, upserts.

There is no table format with transactions here, so a replaced table is
written as a new version folder next to the old ones; readers take the newest
version whose write committed (Spark leaves ``_SUCCESS`` after the commit).
No version is ever deleted: a failed or half-written version is never read, and
the old versions stay for whoever sets a retention policy on the folder.

File-system calls go through Hadoop's FileSystem API, so the same code works
on HDFS, object stores and local disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def free_path(spark: SparkSession, path: str) -> str:
    """`path`, or with a number after it where earlier runs have written: path-2, path-3..."""
    n = 1
    while path_exists(spark, path if n == 1 else f"{path}-{n}"):
        n += 1
    return path if n == 1 else f"{path}-{n}"


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


class VersionedTable:
    """A table replaced as a whole by writing a new version, then switching to it.

    With `keep`, of the versions that this object writes only the last ones stay; those of others always do.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self.written: list[str] = []

    def committed_versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
                if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def current_path(self) -> str | None:
        versions = self.committed_versions()
        return f"{self.path}/{VERSION_PREFIX}{versions[-1]:06d}" if versions else None

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """The current version, or None when nothing has been committed yet."""
        current = self.current_path()
        if current is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(current)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` as the next version; it becomes current once its commit lands."""
        versions = self.committed_versions()
        taken = {int(n[len(VERSION_PREFIX):]) for n in list_dirs(self.spark, self.path)
                 if n.startswith(VERSION_PREFIX) and n[len(VERSION_PREFIX):].isdigit()}
        nxt = max([*versions, *taken, 0]) + 1
        target = f"{self.path}/{VERSION_PREFIX}{nxt:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self.written.append(target)
        while self.keep and len(self.written) > self.keep:
            remove_written(self.spark, self.written.pop(0))
        return target


class PartedTable:
    """A table in parts, of which a write replaces only those that it names.

    Each write puts the new rows of its parts into folders of their own, then switches to them all at once by a
    small table that names the current folder of every part. A stopped write changes nothing. Folders that this
    object wrote itself are removed once they are two writes old; those of others stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.rows = f"{path.rstrip('/')}/rows"
        self.schema = schema
        self.current = VersionedTable(spark, f"{path.rstrip('/')}/current", keep=2)
        self.old: list[list[str]] = []
        self._writes: set[str] = set()

    def parts(self) -> dict[str, str]:
        """The current folder of each part that has rows."""
        table = self.current.read()
        return {} if table is None else {r.part: r.folder for r in table.collect()}

    def read(self, parts: Sequence | None = None) -> DataFrame:
        """The current rows, or those of some parts alone."""
        known = self.parts()
        folders = [known[p] for p in (known if parts is None else map(str, parts)) if p in known]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.rows}/{f}" for f in folders])

    def replace(self, df: DataFrame, part: Column, parts: Sequence) -> None:
        """Let `df`, dealt by the expression `part`, be all rows of `parts`; the others stay as they are."""
        write = uuid.uuid4().hex[:12]
        target = df.select(*self.schema.fieldNames(), F.lit(write).alias("write"), part.cast("string").alias("part"))
        target.write.mode("append").partitionBy("write", "part").parquet(self.rows)
        new = {name.partition("=")[2]: f"write={write}/{name}" for name in list_dirs(self.spark, f"{self.rows}/write={write}")}
        if not set(new) <= set(map(str, parts)):
            raise ValueError(f"rows outside the replaced parts: {sorted(set(new) - set(map(str, parts)))[:5]}")
        before = self.parts()
        after = {p: f for p, f in before.items() if p not in set(map(str, parts))} | new
        self.current.write(self.spark.createDataFrame(sorted(after.items()), "part string, folder string").coalesce(1))
        while len(self.old) > 1:
            for folder in self.old.pop(0):
                remove_written(self.spark, f"{self.rows}/{folder}")
        mine = {f for f in before.values() if f.partition("/")[0] in self._writes} - set(after.values())
        self.old.append(sorted(mine))
        self._writes.add(f"write={write}")


def upsert_parts(table: PartedTable, updates: DataFrame, key: Sequence[str], buckets: int = 64) -> None:
    """Insert or update whole rows by key in a table hashed by it, rewriting only the buckets that `updates` touches.

    `updates` holds each key once at most and has the table's columns.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))
    touched = [r.b for r in updates.select(bucket.alias("b")).distinct().collect()]
    kept = table.read(touched).join(updates.select(*key), list(key), "left_anti")
    table.replace(kept.unionByName(updates.select(*table.schema.fieldNames())), bucket, touched)


def validate_schema(df: DataFrame, expected: T.StructType, by_name: bool = False) -> None:
    """Raise unless `df` has the expected column names and types.

    In order, or with `by_name` as a set (extra columns allowed), which suits
    dumps whose column order is not fixed.
    """
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if by_name:
        have = dict(got)
        bad = [(n, t, have.get(n)) for n, t in want if have.get(n) != t]
        if bad:
            raise ValueError(f"schema mismatch (column, expected, found): {bad}")
    elif got != want:
        raise ValueError(f"schema mismatch: expected {want}, got {got}")


def validate_file_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Check the types written in a Parquet dump's footers before it is read with `expected`."""
    validate_schema(spark.read.parquet(path), expected, by_name=True)


def replace_table(table: VersionedTable, df: DataFrame, expected: T.StructType,
                  partition_by: Sequence[str] = ()) -> str:
    """Validate column types, then replace the stored table as a whole.

    On a failed validation nothing is written and the old version stays current.
    """
    validate_schema(df, expected)
    return table.write(df, partition_by)


def upsert(table: VersionedTable, updates: DataFrame, key: Sequence[str],
           partition_by: Sequence[str] = ()) -> str:
    """Insert or update rows by key; stored columns the update lacks keep their values.

    The merged table is written as a new version. Rows are matched with a full
    outer join on the key, which Spark shuffles on the key alone.
    """
    key = list(key)
    current = table.read()
    if current is None:
        return table.write(updates, partition_by)
    marker = "__tradelens_updated"
    upd = updates.withColumn(marker, F.lit(True))
    joined = current.alias("old").join(upd.alias("new"), key, "full")
    old_cols = [c for c in current.columns if c not in key]
    new_cols = [c for c in updates.columns if c not in key]
    matched = F.col(f"new.{marker}").isNotNull()
    cols = [F.col(k) for k in key]
    for c in old_cols:
        if c in new_cols:
            cols.append(F.when(matched, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c))
        else:
            cols.append(F.col(f"old.{c}").alias(c))
    cols += [F.col(f"new.{c}").alias(c) for c in new_cols if c not in old_cols]
    return table.write(joined.select(*cols), partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in `df`; the others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a partitioned folder with a full schema (partition columns included)."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def append_freshness(spark: SparkSession, path: str, dataset: str, refreshed_at, expires_at) -> None:
    """Record that `dataset` was refreshed, and until when it counts as fresh."""
    row = spark.createDataFrame(
        [(dataset, refreshed_at, expires_at)],
        "dataset string, refreshed_at timestamp, expires_at timestamp")
    row.write.mode("append").parquet(path)
