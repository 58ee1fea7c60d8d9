"""Incremental merge of newer readings into a persisted, versioned table.

A run takes only incoming rows newer than the target's greatest timestamp
(an empty target takes all), unions them with the target and keeps the
latest row per key.  Each run writes a *new* version folder, so the version
being read is never overwritten and a crashed run leaves the previous
version current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key

def merge_newer(
    target: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """New table state after merging readings newer than the target's maximum."""
    if target is None:
        newer = incoming
        combined = newer
    else:
        # one scalar, the high-water mark, is all that reaches the driver
        mark = target.agg(F.max(ts)).first()[0]
        newer = incoming if mark is None else incoming.filter(F.col(ts) > F.lit(mark))
        combined = target.unionByName(newer.select(*target.columns))
    return latest_per_key(combined, keys, [ts, *tie_break])


class VersionedTable:
    """A Parquet table stored as immutable version folders ``v=000001``, ...

    The current version is the highest one whose write committed (Spark's
    ``_SUCCESS`` marker), so a crashed writer never exposes a partial
    version and readers never see a folder being overwritten.  Listing goes
    through the Hadoop file system, so the root may be any shared store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[str]:
        fs, jvm = self._fs()
        statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(self.root + "/v=*/_SUCCESS"))
        return sorted(st.getPath().getParent().getName() for st in statuses or [])

    def _next_version(self) -> str:
        """The name after the last one taken, be it by a write that never committed."""
        fs, jvm = self._fs()
        taken = [st.getPath().getName() for st in fs.globStatus(jvm.org.apache.hadoop.fs.Path(self.root + "/v=*")) or []]
        return f"v={max((int(name.split('=')[1]) for name in taken), default=0) + 1:06d}"

    def current_version(self) -> str | None:
        found = self.versions()
        return found[-1] if found else None

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{version}")

    def publish(self, df: DataFrame, sort_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the next version; it becomes current when the write commits."""
        version = self._next_version()
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(f"{self.root}/{version}")
        return version


def incremental_run(
    table: VersionedTable,
    incoming: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Merge ``incoming`` into the persisted table and publish a new version."""
    merged = merge_newer(table.read(), incoming, keys, ts, tie_break)
    table.publish(merged)
    return table.read()
