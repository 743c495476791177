"""Append-only state for streaming jobs: one folder per micro-batch, committed by a marker.

Each micro-batch writes its rows to ``<home>/data/batch=N/attempt=A`` and then
a one-row marker to ``<home>/commits/batch=N/attempt=A``. Readers only see
attempts with a marker, and only the first committed attempt of a batch, so a
batch replayed after a failure neither duplicates nor loses rows, and nothing
is ever deleted or overwritten.

The home is the log's own folder at first. After ``SNAPSHOT_AFTER`` batches the
owner of a log writes the rows that still count to a snapshot, which becomes the
home of later batches. Readers then meet one snapshot and few batches, however
many came before. A snapshot counts once its ``ready`` file exists; a run that
stops earlier leaves the old home in force. One run at a time may write a log.

Snapshots are laid out by account in ``SHARES`` folders, so that a batch reads
the folders of its own accounts only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kakeibo.sources.tables import checkpoint_dir

SNAPSHOT_AFTER = 20  # batches
SHARES = 256
MARKER = T.StructType([T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])


def _locate(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _locate(spark, path)
    return bool(fs.exists(p))


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _locate(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(p)) if fs.exists(p) else []


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).filter("false")


def _share() -> Column:
    return F.pmod(F.hash("account_id"), F.lit(SHARES))


def shares_of(rows: DataFrame) -> list[int]:
    """The snapshot folders that hold the accounts of ``rows``: at most ``SHARES`` numbers."""
    return [r[0] for r in rows.select(_share()).distinct().collect()]


class BatchLog:
    """One named, append-only table of per-batch rows."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        checkpoint_dir(spark)
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}"
        self.schema = schema

    def _home(self) -> str:
        """The newest complete snapshot, or the log's own folder."""
        for name in reversed(_names(self.spark, f"{self.folder}/snapshots")):
            if _exists(self.spark, f"{self.folder}/snapshots/{name}/ready"):
                return f"{self.folder}/snapshots/{name}"
        return self.folder

    def _markers(self, home: str) -> DataFrame:
        """(batch, attempt) of the first committed attempt of every batch since the snapshot."""
        if not _exists(self.spark, f"{home}/commits"):
            return _no_rows(self.spark, MARKER)
        m = self.spark.read.schema(MARKER).parquet(f"{home}/commits")
        return m.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def committed(self) -> DataFrame:
        """The numbers of all committed batches."""
        home = self._home()
        since = self._markers(home).select("batch")
        return since if home == self.folder else since.unionByName(self.spark.read.schema("batch long").parquet(f"{home}/batches"))

    def has_batch(self, batch_id: int) -> bool:
        """Whether a complete marker exists; a stopped run can leave the folder of one without its row."""
        return not self.committed().filter(F.col("batch") == int(batch_id)).isEmpty()

    def next_batch(self) -> int:
        """The number after the last committed batch."""
        return self.committed().agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch's rows, then its commit marker; a committed batch is skipped."""
        if self.has_batch(batch_id):
            return
        home = self._home()
        attempt = "a" + uuid.uuid4().hex
        sub = f"batch={int(batch_id):012d}/attempt={attempt}"
        rows.select(*[f.name for f in self.schema.fields]).write.parquet(f"{home}/data/{sub}")
        # One task writes the marker, without Python workers, as every batch writes several.
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(int(batch_id)).cast("long").alias("batch"), F.lit(attempt).alias("attempt"))
        marker.write.parquet(f"{home}/commits/{sub}")

    def read(self, shares: list[int] | None = None) -> DataFrame:
        """Committed rows of all batches, with their ``batch`` number.

        With ``shares`` (see ``shares_of``), only rows of accounts in those folders.
        """
        home = self._home()
        full = T.StructType([*self.schema.fields, *MARKER.fields])
        if _exists(self.spark, f"{home}/data"):
            rows = self.spark.read.schema(full).option("basePath", f"{home}/data").parquet(f"{home}/data")
            rows = rows.join(self._markers(home), ["batch", "attempt"], "left_semi").drop("attempt")
        else:
            rows = _no_rows(self.spark, full).drop("attempt")
        if shares is not None:
            rows = rows.filter(_share().isin(shares))
        if home == self.folder:
            return rows
        kept = T.StructType([*self.schema.fields, MARKER["batch"], T.StructField("share", T.IntegerType())])
        snapshot = self.spark.read.schema(kept).parquet(f"{home}/rows")
        if shares is not None:
            snapshot = snapshot.filter(F.col("share").isin(shares))
        return rows.unionByName(snapshot.drop("share"))

    def snapshot_due(self) -> bool:
        return len(_names(self.spark, f"{self._home()}/commits")) >= SNAPSHOT_AFTER

    def snapshot(self, live: DataFrame) -> None:
        """From now on read only ``live``, which are rows of ``read()``, and the batches to come."""
        home = self._home()
        number = 0 if home == self.folder else int(home.rsplit("/", 1)[1].split("-")[0]) + 1
        target = f"{self.folder}/snapshots/{number:09d}-{uuid.uuid4().hex}"
        columns = [*[f.name for f in self.schema.fields], "batch"]
        # Rebalancing gathers each share in few files and splits one that holds a very large account.
        by_share = live.select(*columns, _share().alias("share")).hint("rebalance", F.col("share"))
        by_share.write.partitionBy("share").parquet(f"{target}/rows")
        self.committed().coalesce(1).write.parquet(f"{target}/batches")
        fs, ready = _locate(self.spark, f"{target}/ready")
        fs.createNewFile(ready)


def newest_batches(rows: DataFrame, touched: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest batch that touched each key.

    ``touched`` lists (key, batch) for every key a batch recomputed, even when
    the recomputation produced no rows, so emptied keys disappear.
    """
    newest = touched.groupBy(*key).agg(F.max("batch").alias("batch"))
    return rows.join(newest, [*key, "batch"], "left_semi")


def latest_by_key(log: BatchLog, touched_log: BatchLog, key: list[str], shares: list[int] | None = None) -> DataFrame:
    """What the newest batch stored for each key, without batch numbers."""
    return newest_batches(log.read(shares), touched_log.read(shares), key).drop("batch")


def snapshot_latest(log: BatchLog, touched_log: BatchLog, key: list[str]) -> None:
    """When due, write snapshots of what ``latest_by_key`` reads from the two logs."""
    if log.snapshot_due():
        log.snapshot(newest_batches(log.read(), touched_log.read(), key))
    if touched_log.snapshot_due():
        touched_log.snapshot(touched_log.read().groupBy(*key).agg(F.max("batch").alias("batch")))
