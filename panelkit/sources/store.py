"""Snapshots: stored tables keyed by the arguments that produced them.

A snapshot lives under ``<root>/<name>/<key>/<attempt>/``. ``key`` is a digest
of the arguments and of ``RULES_VERSION``. Arguments name each source with the
state of its files, so new deliveries at the same path give new snapshots. Every
build writes a new attempt folder; an attempt counts only once Spark's commit
has written its ``_SUCCESS`` marker, so a stopped run leaves nothing that later
looks complete. Nothing is ever deleted: readers pick the first complete
attempt, and identical attempts from concurrent runs are interchangeable.

The root is read from the session's ``spark.checkpoint.dir``, the shared folder
a cluster names for lineage cuts.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Raise this when a change alters what stored tables hold; older snapshots are then built anew.
RULES_VERSION = 2

#: Codec of stored tables, which are written once and hold many prices that lighter codecs leave as they are.
COMPRESSION = "zstd"

#: Run id of versions that hold the merged rows of all versions before them.
MERGED = "merged"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


class FileSystem:
    """Minimal existence and listing checks through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def files(self, path: str) -> list[tuple[str, int, int]]:
        """Name, size and modification time of every file at or below ``path``."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        found, each = [], fs.listFiles(p, True)
        while each.hasNext():
            status = each.next()
            found.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
        return sorted(found)

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(
            str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()
        )


def source_state(spark: SparkSession, path: str) -> str:
    """The path with a digest of its files' names, sizes and modification times."""
    files = FileSystem(spark).files(path)
    return f"{path}#{hashlib.sha1(json.dumps(files).encode()).hexdigest()[:16]}"


def new_attempt_id() -> str:
    """Attempt folder names sort by creation time."""
    return f"a{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def args_key(args: dict) -> str:
    payload = json.dumps({"args": args, "rules": RULES_VERSION}, sort_keys=True, default=str)
    return hashlib.sha1(payload.encode()).hexdigest()[:16]


class Store:
    """Keyed, append-only snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    @classmethod
    def from_session(cls, spark: SparkSession, namespace: str = "panelkit") -> Store:
        return cls(spark, f"{checkpoint_root(spark)}/{namespace}")

    def folder(self, name: str, args: dict) -> str:
        return f"{self.root}/{name}/{args_key(args)}"

    def complete_attempt(self, folder: str) -> str | None:
        """Path of the first complete attempt in ``folder``, or None."""
        for attempt in self.fs.list_dirs(folder):
            path = f"{folder}/{attempt}"
            if self.fs.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def is_complete(self, name: str, args: dict) -> bool:
        return self.complete_attempt(self.folder(name, args)) is not None

    def snapshot(
        self,
        name: str,
        args: dict,
        build: Callable[[], DataFrame],
        partition_by: Iterable[str] = (),
    ) -> DataFrame:
        """Read the complete snapshot for ``args``, building it first if missing."""
        folder = self.folder(name, args)
        path = self.complete_attempt(folder)
        if path is None:
            path = f"{folder}/{new_attempt_id()}"
            writer = build().write.mode("errorifexists")
            cols = list(partition_by)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    def write_once(self, name: str, args: dict, df: DataFrame) -> str:
        """Store ``df`` unless a complete snapshot for ``args`` exists; return its path."""
        folder = self.folder(name, args)
        path = self.complete_attempt(folder)
        if path is None:
            path = f"{folder}/{new_attempt_id()}"
            df.write.mode("errorifexists").parquet(path)
        return path


class VersionedTable:
    """A stored table kept current by copy-on-write versions.

    Each applied run writes the whole new state to ``<root>/v<seq>-<run in hex>-<attempt>/``;
    a version counts once its ``_SUCCESS`` marker exists, and the highest
    complete version is current. The run ids of complete versions are the
    applied-runs record, so re-applying a run is detected and skipped, and a
    restart resumes after the last complete version. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def versions(self) -> list[tuple[int, str, str]]:
        """Complete versions as ``(seq, run_id, path)`` in order."""
        out = []
        for name in self.fs.list_dirs(self.root):
            parts = name[1:].split("-")
            if not name.startswith("v") or len(parts) != 3:
                continue
            seq, run_id, _ = parts
            path = f"{self.root}/{name}"
            if seq.isdigit() and self.fs.exists(f"{path}/_SUCCESS"):
                out.append((int(seq), bytes.fromhex(run_id).decode(), path))
        return sorted(out)

    def applied(self) -> set[str]:
        return {run_id for _, run_id, _ in self.versions()}

    def current(self) -> DataFrame | None:
        versions = self.versions()
        return self.spark.read.parquet(versions[-1][2]) if versions else None

    def latest_run(self) -> str | None:
        versions = self.versions()
        return versions[-1][1] if versions else None

    def of_run(self, run_id: str) -> DataFrame | None:
        """The latest complete version written for ``run_id``."""
        paths = [path for _, rid, path in self.versions() if rid == run_id]
        return self.spark.read.parquet(paths[-1]) if paths else None

    def _new_path(self, seq: int, run_id: str) -> str:
        return f"{self.root}/v{seq:08d}-{run_id.encode().hex()}-{uuid.uuid4().hex[:8]}"

    def commit(self, df: DataFrame, run_id: str) -> str:
        versions = self.versions()
        seq = versions[-1][0] + 1 if versions else 1
        path = self._new_path(seq, run_id)
        df.write.mode("errorifexists").parquet(path)
        return path


class ChangeTable(VersionedTable):
    """A stored table to which each run adds only the rows that it changes.

    Of the rows with equal keys the latest counts: by default that of the last run, or the highest by ``order``;
    the columns in ``sums`` are added up instead. Once ``merge_after`` runs have piled up, one more version
    holds the merged rows and takes the place of all before it.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Iterable[str], order: Column | None = None,
        sums: Iterable[str] = (), partition_by: Iterable[str] = (), merge_after: int = 32,
    ):
        super().__init__(spark, root)
        self.keys, self.sums, self.partition_by = list(keys), list(sums), list(partition_by)
        self.order = F.col("version") if order is None else order
        self.merge_after = merge_after

    def _live(self) -> list[tuple[int, str, str]]:
        versions = self.versions()
        merged = max((i for i, (_, run_id, _) in enumerate(versions) if run_id == MERGED), default=0)
        return versions[merged:]

    def current(self) -> DataFrame | None:
        paths = [path for _, _, path in self._live()]
        if not paths:
            return None
        if len(paths) == 1:
            return self.spark.read.parquet(*paths).drop("version")
        if self.partition_by:  # partitions are found below one folder at a time
            rows = reduce(DataFrame.unionByName, [self.spark.read.parquet(path) for path in paths])
        else:
            rows = self.spark.read.parquet(*paths)
        values = [c for c in rows.columns if c not in (*self.keys, *self.sums, "version")]
        last = F.max_by(F.struct(*values), self.order).alias("last")
        return rows.groupBy(*self.keys).agg(last, *[F.sum(c).alias(c) for c in self.sums]).select(*self.keys, "last.*", *self.sums)

    def _write(self, df: DataFrame, run_id: str) -> str:
        seq = max((seq for seq, _, _ in self.versions()), default=0) + 1
        path = self._new_path(seq, run_id)
        rows = df.withColumn("version", F.lit(seq))
        rows.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(path, compression=COMPRESSION)
        return path

    def commit(self, df: DataFrame, run_id: str) -> str:
        """Add changed rows, at most one per key."""
        path = self._write(df, run_id)
        if len(self._live()) > self.merge_after:
            self._write(self.current(), MERGED)
        return path
