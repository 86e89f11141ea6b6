"""File sources and sinks: candidate paths, declared schemas, whole-table replacement."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlake.sources.tables import conform


def read_existing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Read a table, or return None if its path is missing or holds no files; other failures raise."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _try_read(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None,
              options: dict | None) -> DataFrame | None:
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema  # resolves the path now, so a missing one raises here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return conform(df, schema) if schema is not None else df


def read_available(spark: SparkSession, candidates: Sequence[str], schema: T.StructType | None = None,
                   fmt: str = "parquet", stack: bool = False, options: dict | None = None) -> DataFrame:
    """Read the first existing candidate path, or with ``stack`` all existing ones
    stacked by column name.  Columns are conformed to ``schema`` when given.
    Raises FileNotFoundError when no candidate exists."""
    found = []
    for path in candidates:
        df = _try_read(spark, path, fmt, schema, options)
        if df is not None:
            found.append(df)
            if not stack:
                break
    if not found:
        raise FileNotFoundError("none of the candidate paths exists: " + ", ".join(candidates))
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def replace_table(df: DataFrame, target: str, fmt: str = "parquet") -> int:
    """Replace the table at ``target`` whole with ``df`` and return the rows written.

    Each call writes a version of its own under ``target``, and ``current_table`` reads the
    newest one.  A version appears when its write job commits, so a failed write leaves the
    table as it was, and so does an empty result, which raises.  Older versions stay until
    whoever owns the table removes them.
    """
    path = f"{target.rstrip('/')}/version={time.time_ns()}"
    df.write.format(fmt).save(path)
    rows = df.sparkSession.read.format(fmt).load(path).count()
    if rows == 0:
        raise ValueError("refusing to replace " + target + " with no rows")
    return rows


def current_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The newest version of a table that ``replace_table`` wrote."""
    versions = spark.read.format(fmt).load(target)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")


class Releases:
    """Releases of a table under ``target``: each is written whole and then named in a manifest.

    Readers open the files that the manifest names, so a release that failed halfway is never
    seen, and files that it doesn't name can be removed at any time.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")

    def folders(self) -> dict[str, str]:
        """The folder of each release by its name, in order of names."""
        manifest = read_existing(self.spark, self.target + "/manifest")
        return {} if manifest is None else {r.name: r.folder for r in manifest.orderBy("name").collect()}

    def publish(self, name: str, df: DataFrame) -> bool:
        """Add a release; one that was published before stays as it is.  Returns whether it was added."""
        if name in self.folders():
            return False
        folder = f"{self.target}/{name}-{time.time_ns()}"
        df.write.parquet(folder)
        if self.spark.read.parquet(folder).isEmpty():
            raise ValueError(f"refusing to publish release {name} with no rows")
        entry = self.spark.createDataFrame([(name, folder)], "name string, folder string")
        entry.coalesce(1).write.mode("append").parquet(self.target + "/manifest")
        return True

    def read(self, name: str | None = None) -> DataFrame:
        """One release, the latest by name if none is given."""
        folders = self.folders()
        return self.spark.read.parquet(folders[name or max(folders)])


def append_once(df: DataFrame, target: str, fmt: str = "parquet", partitions: Sequence[str] = ()) -> int:
    """Write ``df`` to ``target``, in folders by ``partitions``, only when the target holds no rows yet.

    A load that finds rows already there raises instead of appending a second
    copy; returns the rows written.
    """
    existing = read_existing(df.sparkSession, target, fmt)
    if existing is not None and not existing.isEmpty():
        raise RuntimeError(target + " already has rows; refusing to load again")
    rows = df.count()
    df.write.mode("overwrite").format(fmt).partitionBy(*partitions).save(target)
    return rows


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV with a declared schema (dates parsed by type).  A
    missing path is an error."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def write_csv(df: DataFrame, path: str, row_labels: str | None = None) -> None:
    """Replace the CSV folder at ``path`` with ``df`` and a header row.

    ``row_labels`` names a column to put first (as a matrix's row labels)."""
    out = df.select(row_labels, *[c for c in df.columns if c != row_labels]) if row_labels else df
    out.write.mode("overwrite").option("header", True).csv(path)
