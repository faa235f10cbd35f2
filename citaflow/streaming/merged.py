"""A stored table that is merged batch by batch, rewriting only the partitions a batch touches.

The table is a Parquet folder partitioned by a hash of its key.  A batch's new
partitions are first stored apart, then replace the old ones by Spark's dynamic
overwrite.  If that stops midway, the next run finishes it from the stored rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACE = "key_part"
_LOG = "batch long, parts int, folder string, finished boolean"
#: Rows that a partition holds on average, at most; one task rewrites it.
ROWS_PER_PARTITION = 1_000_000


class MergedTable:
    """The table under ``root``, with columns ``schema``, one of them the key."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, rows_per_partition: int = ROWS_PER_PARTITION):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema
        self.rows_per_partition = rows_per_partition

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read(self, name: str, schema: str) -> DataFrame:
        path, files = self._path(name)
        reader = self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{name}") if files.exists(path) else self.spark.createDataFrame([], schema)

    def _newest(self, condition: str = "true"):
        return self._read("applied", _LOG).where(condition).orderBy(F.desc("batch"), F.desc("finished")).first()

    def _record(self, *entry) -> None:
        self.spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/applied")

    def last_applied(self) -> int | None:
        """Id of the newest batch in the table."""
        newest = self._newest("finished")
        return newest and newest["batch"]

    def partitioned_rows(self) -> DataFrame:
        """All current rows with ``key_part``, the partition that holds them."""
        # A row without key only makes sure that an emptied partition is replaced too.
        return self._read("rows", f"{self.schema}, {_PLACE} int").where(F.col(self.key).isNotNull())

    def rows(self) -> DataFrame:
        """All current rows.  Open them again after the next merge, which replaces files."""
        return self.partitioned_rows().drop(_PLACE)

    def _place(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int")

    def merge(self, batch_id: int, changed: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the partitions that hold keys of ``changed``.

        ``merged`` gets the stored rows of those partitions and returns their new rows.
        As the table grows, it is dealt out anew over twice as many partitions.
        """
        newest = self._newest()
        if newest and not newest["finished"]:
            self._replace(newest["batch"], newest["parts"], newest["folder"])
            if newest["batch"] >= batch_id:
                return
        stored = self.partitioned_rows()
        parts = newest["parts"] if newest else 1
        # One pass over the batch tells its size and the partitions that it touches.
        arriving = dict(changed.groupBy(self._place(parts)).count().collect())
        needed = 2 ** math.ceil(math.log2(max(1, (stored.count() + sum(arriving.values())) / self.rows_per_partition)))
        everything = newest is None or needed > parts
        parts = max(parts, needed)
        touched = list(range(parts)) if everything else list(arriving)
        if not everything:
            stored = stored.where(F.col(_PLACE).isin(touched))
        marks = self.spark.createDataFrame([(part,) for part in touched], f"{_PLACE} int")
        rows = merged(stored.drop(_PLACE)).withColumn(_PLACE, self._place(parts)).unionByName(marks, allowMissingColumns=True)
        folder = f"batches/{batch_id}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        self._record(batch_id, parts, folder, False)
        self._replace(batch_id, parts, folder)
        path, files = self._path(folder)
        files.delete(path, True)

    def _replace(self, batch_id: int, parts: int, folder: str) -> None:
        rows = self._read(folder, f"{self.schema}, {_PLACE} int").repartition(_PLACE)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_PLACE).parquet(f"{self.root}/rows")
        self._record(batch_id, parts, folder, True)
