"""Storage helpers: any Hadoop-compatible file system, through Spark's own client.

``SnapshotStore`` keeps a table as numbered complete snapshots. A new version
is written to a fresh ``v=<n>`` folder; Spark writes ``_SUCCESS`` only when
the whole job has committed, so readers that take the newest folder holding
``_SUCCESS`` see either the previous table or the new one, never a mix. A
stopped write leaves an incomplete folder that readers skip; the next write
takes a higher number, so no file of an earlier run is ever touched.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), as Spark reports file paths."""
    fs, p = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it is missing)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is shared by all executors,
    unlike a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/strata/{purpose}-{uuid.uuid4().hex[:12]}"


class SnapshotStore:
    """A table kept as complete, numbered snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            m = _VERSION_DIR.match(name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def latest_version(self) -> int | None:
        """Newest snapshot whose write completed, or None when there is none."""
        for v in reversed(self._versions()):
            if exists(self.spark, f"{self.path(v)}/_SUCCESS"):
                return v
        return None

    def read(self) -> DataFrame | None:
        v = self.latest_version()
        return None if v is None else self.spark.read.parquet(self.path(v))

    def commit(self, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as the next snapshot (or as ``version``); readers switch when it completes."""
        versions = self._versions()
        target = self.path(version if version is not None else (versions[-1] + 1) if versions else 1)
        df.write.mode("errorifexists").parquet(target)
        return target


class UpsertLog:
    """A keyed table kept as an append-only log of upserts, read as the newest row per key.

    Each batch appends its changed rows under ``log/_batch=<id>``, so a batch
    costs what it changed, not the table's size. Every ``compact_every``
    batches the newest rows are also written as a complete base snapshot
    whose version is the last batch it covers plus one; reads take the newest
    base and only the log batches after it (the others are pruned by folder).
    Per key (NULL equal to NULL) the row of the highest batch wins, combined
    map-side. Replaying a batch appends the same rows again, which reads the
    same; nothing is ever deleted. ``pick``, a function from all rows to one
    row per key, replaces the order of batches where the rows themselves say
    which is newest.
    """

    def __init__(self, spark: SparkSession, root: str, keys, compact_every: int = 50, pick=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.pick = pick
        self.base = SnapshotStore(spark, f"{self.root}/base")
        self.log = f"{self.root}/log"

    def next_batch(self) -> int:
        """A batch number that no batch has had, not even one that was stopped."""
        taken = [int(d.split("=")[1]) for d in list_dirs(self.spark, self.log) if d.startswith("_batch=")]
        return max(taken, default=-1) + 1

    def append(self, updates: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        updates.withColumn("_batch", F.lit(int(batch_id))).write.mode("append").partitionBy("_batch").parquet(self.log)
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            self.compact(int(batch_id))

    def compact(self, upto: int) -> None:
        """Write the newest rows of batches up to ``upto`` as a base snapshot (kept if it exists)."""
        if exists(self.spark, self.base.path(upto + 1)):
            return
        self.base.commit(self.read(upto), version=upto + 1)

    def read(self, upto: int | None = None) -> DataFrame | None:
        from pyspark.sql import functions as F

        version = self.base.latest_version()
        if upto is not None and version is not None and version - 1 > upto:
            version = None
        parts = []
        covered = -1
        if version is not None:
            covered = version - 1
            parts.append(self.base.read().withColumn("_batch", F.lit(covered)))
        if exists(self.spark, self.log):
            log = self.spark.read.parquet(self.log).filter(F.col("_batch") > F.lit(covered))
            if upto is not None:
                log = log.filter(F.col("_batch") <= F.lit(upto))
            parts.append(log)
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if self.pick is not None:
            return self.pick(rows.drop("_batch"))
        cols = [c for c in rows.columns if c != "_batch"]
        rest = [c for c in cols if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max(F.struct("_batch", *rest)).alias("_n"))
        return newest.select(*[F.col(k) for k in self.keys], *[F.col("_n")[c].alias(c) for c in rest]).select(*cols)
