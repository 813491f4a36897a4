"""Fact-table snapshots with an all-or-nothing current pointer.

Each load writes a complete new Parquet snapshot into its own folder.  Only after
the write has succeeded does it create a commit marker, an empty file whose name
sorts after every earlier marker; the current snapshot is the one named by the
last marker.  Creating one file is atomic on HDFS and object stores alike, so
readers see either the old snapshot or the complete new one, and a failed write
leaves the old snapshot current.  One writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adyield.schema import FACT_COLUMNS, FACT_SCHEMA


class SnapshotError(RuntimeError):
    """A table has no committed snapshot, or a write failed."""


class FactStore:
    """A table folder holding snapshots/<name>/ and _commits/<seq>-<name>-<rows>."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def commits_dir(self) -> str:
        return f"{self.root}/_commits"

    @property
    def snapshots_dir(self) -> str:
        return f"{self.root}/snapshots"

    def snapshot_path(self, name: str) -> str:
        return f"{self.snapshots_dir}/snapshot={name}"

    def commits(self) -> list[str]:
        """Commit marker names, oldest first."""
        path = self._Path(self.commits_dir)
        if not self._fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path))

    def current(self) -> tuple[str, int] | None:
        """(snapshot name, row count) of the current snapshot, or None."""
        names = self.commits()
        if not names:
            return None
        _, name, rows = names[-1].split("~")
        return name, int(rows)

    def committed(self) -> set[str]:
        """The names of all committed snapshots, without the ending -a<attempt>."""
        return {c.split("~")[1].rsplit("-a", 1)[0] for c in self.commits()}

    def write(self, df: DataFrame, name: str | None = None) -> tuple[str, int]:
        """Write df as a new snapshot and make it current; returns (name, rows written)."""
        name, rows = self.stage(df, name)
        self.commit(name, rows)
        return name, rows

    def stage(self, df: DataFrame, name: str | None = None) -> tuple[str, int]:
        """Write df as a new snapshot that is not current yet; returns (name, rows written).

        When the write fails, the partial folder written by this call is removed.
        """
        name = name or f"s{uuid.uuid4().hex[:16]}"
        if "~" in name:
            raise ValueError("snapshot names may not contain '~'")
        target = self.snapshot_path(name)
        if self._fs.exists(self._Path(target)):
            raise SnapshotError(f"snapshot folder already exists: {target}")
        seen = Observation(f"rows_{name}")
        if "event_date" in df.columns:
            # Sorting each file by date keeps row-group statistics narrow, so date
            # scopes skip row groups on read; it adds no shuffle.
            df = df.sortWithinPartitions("event_date")
        try:
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
        except Exception:
            if self._fs.exists(self._Path(target)):
                self._fs.delete(self._Path(target), True)
            raise
        return name, int(seen.get["rows"])

    def commit(self, name: str, rows: int) -> None:
        """Make the fully written snapshot `name` current."""
        seq = f"{time.time_ns():020d}"
        marker = self._Path(f"{self.commits_dir}/{seq}~{name}~{rows}")
        self._fs.create(marker, False).close()

    def write_many(self, df: DataFrame, names: list[str]) -> dict[str, int]:
        """Write several snapshots in one job, keyed by df's 'snapshot' column, then commit them in order.

        Names must be new (for example carry an attempt id): the write only adds
        folders, and a folder left by a failed attempt is never committed or read.
        df is read twice, to count its rows and to write them.
        """
        # A snapshot without rows has no folder.
        counts = dict.fromkeys(names, 0) | {r["snapshot"]: r["count"] for r in df.groupBy("snapshot").count().collect()}
        # Gathered by snapshot, or else every task would write a file for each snapshot.
        df.hint("rebalance", "snapshot").write.mode("append").partitionBy("snapshot").parquet(self.snapshots_dir)
        for name in names:
            self.commit(name, counts[name])
        return counts

    def read_current(self) -> DataFrame:
        """The current snapshot, every row unchanged."""
        cur = self.current()
        if cur is None:
            raise SnapshotError(f"no committed snapshot under {self.root}")
        path = self.snapshot_path(cur[0])
        if cur[1] == 0 and not self._fs.exists(self._Path(path)):
            # A load whose upload kept no lines commits an empty table.
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return self.spark.read.parquet(path)


def create_table(spark: SparkSession, root: str, replace: bool = False) -> FactStore:
    """Create the fact table at root as an empty snapshot if it has none (or always, with replace).

    Replacing commits a new empty snapshot; earlier snapshots stay on storage.
    """
    store = FactStore(spark, root)
    if replace or store.current() is None:
        store.write(spark.createDataFrame([], FACT_SCHEMA))
    return store


def replace_table(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Replace the fact table at root with rows as a new full snapshot; one row: rows_written."""
    _, n = FactStore(spark, root).write(rows.select(*[c for c in FACT_COLUMNS if c in rows.columns]))
    return spark.range(1).select(F.lit(n).cast("bigint").alias("rows_written"))


def read_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the fact table's current snapshot."""
    return FactStore(spark, root).read_current()
