"""The stored type-2 history: current versions are replaced, closed ones are written once.

Each refresh writes one new folder with all current versions and the versions
it has closed itself. The closed versions of earlier refreshes stay in their
folders, so a refresh costs what is current, however long the history grows.

A folder is named after its version and the one it follows: ``v=00000003.00000002``.
Spark puts ``_SUCCESS`` into it when both parts are complete. Readers start at
the newest complete folder, take its current versions, and follow the names
back for the closed ones. What a stopped refresh left is on no such path, even
if it completes later.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from strata.schema import HISTORY_SCHEMA
from strata.sources.storage import exists, list_dirs

_FOLDER = re.compile(r"^v=(\d+)\.(\d+)$")
CLOSED_IN = "closed_in"


class HistoryStore:
    """A history with the columns of ``schema`` under one root folder.

    ``schema`` may have gained columns since earlier versions were written;
    they read NULL there.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType = HISTORY_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        stored = [f for f in schema.fields if f.name != "is_current"] + [StructField(CLOSED_IN, LongType())]
        self._stored = StructType([*stored, StructField("v", StringType()), StructField("is_current", BooleanType())])

    def _folders(self) -> dict[int, str]:
        found = (_FOLDER.match(name) for name in list_dirs(self.spark, self.root))
        return {int(m.group(1)): m.group(0)[2:] for m in found if m}

    def chain(self) -> list[str]:
        """Names of the versions that make up the newest complete history, newest first."""
        folders = self._folders()
        for version in sorted(folders, reverse=True):
            if exists(self.spark, f"{self.root}/v={folders[version]}/_SUCCESS"):
                names = []
                while version:
                    names.append(folders[version])
                    version = int(folders[version].split(".")[1])
                return names
        return []

    def latest_version(self) -> int | None:
        """Number of the newest complete version, or None when there is none."""
        names = self.chain()
        return int(names[0].split(".")[0]) if names else None

    def read(self, closed_in: bool = False) -> DataFrame | None:
        """The newest complete history, or None.

        With ``closed_in`` also the version whose refresh closed each row: 0 if
        it was closed when the history was first stored, NULL while current.
        Filters on ``is_current`` skip the other part's files.
        """
        names = self.chain()
        if not names:
            return None
        reader = self.spark.read.schema(self._stored).option("basePath", self.root)
        rows = reader.parquet(*[f"{self.root}/v={name}" for name in names])
        rows = rows.where(~F.coalesce("is_current", F.lit(False)) | (F.col("v") == names[0]))
        return rows.select(*self.schema.fieldNames(), *[CLOSED_IN] * closed_in)

    def commit(self, history: DataFrame, closed_now: DataFrame | None = None) -> str:
        """Store a whole history, which replaces any earlier one; ``closed_now`` are rows this refresh has closed."""
        history = history.withColumn(CLOSED_IN, F.when(~F.coalesce("is_current", F.lit(False)), F.lit(0)))
        return self._write(history, closed_now, 0)

    def append(self, changed: DataFrame) -> str:
        """Store a refresh: all rows that were current before it or are now. Other closed rows stay as they are."""
        return self._write(None, changed, self.latest_version() or 0)

    def _write(self, whole: DataFrame | None, changed: DataFrame | None, after: int) -> str:
        version = max(self._folders(), default=0) + 1
        if changed is not None:
            changed = changed.withColumn(CLOSED_IN, F.when(~F.col("is_current"), F.lit(version)))
            whole = changed if whole is None else whole.unionByName(changed)
        path = f"{self.root}/v={version:08d}.{after:08d}"
        columns = [f.name for f in self._stored.fields if f.name != "v"]
        whole.withColumn(CLOSED_IN, F.col(CLOSED_IN).cast("long")).select(*columns).write.partitionBy("is_current").parquet(path)
        return path
