"""The churn store: versioned Parquet tables with an append-only commit log.

Every update writes what it changes to a new version folder and then appends
its rows to ``_log``.  Readers resolve each table through the log, so they see
either the whole update or none of it, and nothing is overwritten while it is
being read.  The log also records which labelled update (e.g. a week)
produced each version, so an update is applied once.

Large tables are kept as partitions (e.g. one per check-in month): the log
maps each partition to the version folder holding it, so an update rewrites
only the partitions it touches and retention drops whole old partitions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = (
    "version int, label string, table_name string, data_version int, "
    "deleted_rows bigint, added_rows bigint, remaining_rows bigint, data_path string"
)
DROPPED = -1  # data_version of a dropped partition
FILES_PER_PARTITION = 4
LOAD = "load:"  # labels of updates that replace all contents start with this


def _absent(error: AnalysisException, *conditions: str) -> bool:
    return error.getCondition() in conditions


@dataclass(frozen=True)
class CleanUp:
    """Files and bytes that a clean-up removed, and the unused folders of other runs that it left alone."""

    files: int
    bytes: int
    left: list[str]


class Store:
    def __init__(self, spark: SparkSession, root: str, until: int | None = None):
        """The store at ``root``; with ``until``, as it stood after that version."""
        self.spark = spark
        self.until = until
        self.root = root.rstrip("/")
        self._snapshot: dict[str, tuple[int, int, str]] | None = None
        # Each writer attempt stages into folders of its own: a restart never deletes
        # what a stopped attempt left, and only committed paths are ever read.
        self.attempt = uuid.uuid4().hex[:10]
        self._made: set[str] = set()  # folders staged through this object

    def _log(self) -> DataFrame | None:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
            return log if self.until is None else log.where(F.col("version") <= self.until)
        except AnalysisException as error:
            if _absent(error, "PATH_NOT_FOUND"):
                return None
            raise

    def version(self, labels: str = "") -> int:
        """The latest version, or the latest whose label starts with ``labels``; 0 if there is none."""
        log = self._log()
        if log is None:
            return 0
        return log.where(F.col("label").startswith(labels)).select(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def begin_update(self) -> int:
        """Start an update attempt: a fresh staging id, and the version number it will commit as."""
        self.attempt = uuid.uuid4().hex[:10]
        self._snapshot = None
        return self.version() + 1

    def staging_path(self, table: str, version: int) -> str:
        """Staging folder of a table for this attempt at a pending version."""
        return f"{self.root}/{table}/v{version:06d}-{self.attempt}"

    def _latest(self) -> dict[str, tuple[int, int]]:
        """(data version, rows) of every table and partition at the latest commit.

        The log holds a few rows per table and partition and update, so it is
        small enough to read on the driver.  The result is kept until this
        store object commits; one writer updates a store at a time.
        """
        if self._snapshot is not None:
            return self._snapshot
        log = self._log()
        if log is None:
            return {}
        rows = (
            log.where(F.col("data_version").isNotNull())
            .groupBy("table_name")
            .agg(F.max_by(F.struct("data_version", "remaining_rows", "data_path"), "version").alias("v"))
            .collect()
        )
        self._snapshot = {
            r["table_name"]: (r["v"]["data_version"], r["v"]["remaining_rows"], r["v"]["data_path"]) for r in rows
        }
        return self._snapshot

    def locations(self) -> dict[str, str]:
        """Committed data path of every live table and partition."""
        return {name: path for name, (dv, _, path) in self._latest().items() if dv != DROPPED}

    def partitions(self, table: str) -> dict[str, tuple[str, int]]:
        """Live partitions of a partitioned table: 'column=value' -> (data path, rows)."""
        prefix = f"{table}@"
        return {n[len(prefix):]: (v[2], v[1]) for n, v in self._latest().items() if n.startswith(prefix) and v[0] != DROPPED}

    def rows(self, table: str) -> int:
        parts = self.partitions(table)
        if parts:
            return sum(n or 0 for _, n in parts.values())
        return self._latest().get(table, (0, 0, None))[1] or 0

    def read(self, table: str, schema: T.StructType | None = None, only: set[str] | None = None) -> DataFrame:
        """A table as of the latest commit; for a partitioned table, optionally only some partitions."""
        parts = self.partitions(table)
        if parts or only is not None:
            paths = [path for p, (path, _) in sorted(parts.items()) if only is None or p in only]
            if not paths:
                if schema is None:
                    raise KeyError(f"store table {table} has no partitions in {self.root}")
                return self.spark.createDataFrame([], schema)
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(*paths)
        where = self.locations()
        if table not in where:
            raise KeyError(f"store table {table} does not exist in {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(where[table])

    def has(self, table: str) -> bool:
        return table in self.locations() or bool(self.partitions(table))

    def applied(self, label: str) -> DataFrame | None:
        """The log rows of an update with this label committed since the latest load, if any."""
        log = self._log()
        if log is None:
            return None
        loaded = log.where(F.col("label").startswith(LOAD)).select(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        rows = log.where((F.col("label") == label) & (F.col("version") >= loaded))
        return rows if not rows.isEmpty() else None

    def stage(self, table: str, df: DataFrame, version: int) -> int:
        """Write one whole table of a pending version into this attempt's folder; return its rows."""
        path = self.staging_path(table, version)
        self._made.add(path)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path).count()

    def stage_partitions(self, table: str, df: DataFrame, version: int, column: str) -> dict[str, int]:
        """Write the partitions present in ``df`` by ``column``; return 'column=value' -> rows."""
        path = self.staging_path(table, version)
        self._made.add(path)
        # A partition's rows meet in a few tasks, so each writes few files instead of one per partition.
        spread = F.pmod(F.xxhash64(df.columns[0]), F.lit(FILES_PER_PARTITION))
        df.repartition(F.col(column), spread).write.mode("errorifexists").partitionBy(column).parquet(path)
        try:
            written = self.spark.read.parquet(path)
        except AnalysisException as error:
            if _absent(error, "UNABLE_TO_INFER_SCHEMA"):  # nothing was written
                return {}
            raise
        if column not in written.columns:
            return {}
        # One row per partition written.
        counts = written.groupBy(column).agg(F.count(F.lit(1)).alias("n")).collect()
        return {f"{column}={r[column]}": r["n"] for r in counts}

    def commit(
        self,
        version: int,
        label: str,
        report: list[tuple[str, int, int, int]],
        tables: set[str],
        partitions: dict[str, dict[str, int | None]] | None = None,
        paths: dict[str, str] | None = None,
    ) -> None:
        """Make a staged version visible with one log append (atomic at the job commit).

        ``tables``: whole tables staged in this version.  ``partitions``: per
        partitioned table, the partitions staged here ('column=value' -> rows) or
        dropped (-> None).  ``paths``: other entries staged at explicit paths.
        ``report`` rows carry per-table counts for readers of the update's
        report; they do not move any table.
        """
        where = self._latest()
        rows = []
        for name, deleted, added, remaining in report:
            if name in tables:
                rows.append((version, label, name, version, deleted, added, remaining, self.staging_path(name, version)))
            elif name in where:
                dv, _, path = where[name]
                rows.append((version, label, name, dv, deleted, added, remaining, path))
            else:
                rows.append((version, label, name, None, deleted, added, remaining, None))
        reported = {r[0] for r in report}
        for name in sorted(set(tables) - reported):
            rows.append((version, label, name, version, 0, 0, 0, self.staging_path(name, version)))
        for name, path in sorted((paths or {}).items()):
            rows.append((version, label, name, version, 0, 0, 0, path))
        for table, parts in (partitions or {}).items():
            for part, n in parts.items():
                if n is None:
                    rows.append((version, label, f"{table}@{part}", DROPPED, 0, 0, None, None))
                else:
                    rows.append((version, label, f"{table}@{part}", version, 0, 0, n, f"{self.staging_path(table, version)}/{part}"))
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self._snapshot = None

    def states(self) -> list[int]:
        """Committed versions, oldest first."""
        log = self._log()
        return [] if log is None else sorted(r.version for r in log.select("version").distinct().collect())

    def clean_up(self, keep: int = 2) -> CleanUp:
        """Remove the files that none of the latest ``keep`` states needs; call it between updates.

        States before those can no longer be read.  Only folders staged through this object
        are removed, those of its stopped attempts included.  Unused folders of other runs
        may belong to a writer still at work: they are listed for the store's owner instead.
        """
        if keep < 1:
            raise ValueError("a store keeps at least its current state")
        needed = {path for v in self.states()[-keep:] for path in Store(self.spark, self.root, until=v).locations().values()}
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        system = hadoop(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files = size = 0
        for folder in sorted(self._made - needed):
            path = hadoop(folder)
            # Partitions are replaced one by one, so part of a folder may still be in use.
            used = {p[len(folder) + 1 :] for p in needed if p.startswith(f"{folder}/")}
            unused = [path] if system.exists(path) else []
            if used:
                unused = [f.getPath() for f in system.listStatus(path) if f.isDirectory() and f.getPath().getName() not in used]
            for gone in unused:
                summary = system.getContentSummary(gone)
                files, size = files + summary.getFileCount(), size + summary.getLength()
                system.delete(gone, True)
            if not used:
                self._made.remove(folder)
        left = []
        for table in system.listStatus(hadoop(self.root)) if system.exists(hadoop(self.root)) else []:
            if table.isDirectory() and table.getPath().getName() != "_log":
                folders = [f"{self.root}/{table.getPath().getName()}/{f.getPath().getName()}" for f in system.listStatus(table.getPath())]
                left += [f for f in folders if f not in self._made and not any(f"{p}/".startswith(f"{f}/") for p in needed)]
        return CleanUp(files, size, sorted(left))

    def report(self, label: str) -> DataFrame:
        return self.applied(label).where(~F.col("table_name").contains("@")).select(
            "table_name", "deleted_rows", "added_rows", "remaining_rows"
        )
