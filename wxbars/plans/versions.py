"""A stored Parquet table whose parts are replaced as a whole, all or none.

Rows lie in hash buckets of a key.  A merge writes the buckets that it changes
beside the old ones and then a small manifest that names the valid version of
every bucket.  A reader follows the newest complete manifest, so a stop at any
moment leaves the old state or the new one.  One writer at a time is expected.
Old versions stay until someone deletes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = "bucket int, version string"


def _names(spark: SparkSession, path: str, marker: str = "") -> list[str]:
    """Sorted names of the folders in `path` that hold the file `marker`."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [status.getPath() for status in fs.listStatus(folder)]
    return sorted(p.getName() for p in found
                  if not marker or fs.exists(hadoop.Path(p, marker)))


@dataclass
class StoredTable:
    """The table at `path`, in `buckets` hash buckets of the column `key`."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    buckets: int = 64

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Buckets that the rows fall into; there are `buckets` at most."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def _manifest(self) -> tuple[int, dict[int, str]]:
        complete = _names(self.spark, f"{self.path}/manifest", "_SUCCESS")
        if not complete:
            return 0, {}
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.path}/manifest/{complete[-1]}").collect()
        return int(complete[-1].split("-")[0]), {r.bucket: r.version for r in rows}

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The valid rows, or those of some buckets; other buckets are not opened."""
        _, valid = self._manifest()
        found = [f"{self.path}/rows/{version}/bucket={b}" for b, version in valid.items()
                 if only is None or b in only]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*found)

    def replace(self, rows: DataFrame, buckets: list[int]) -> None:
        """Make `rows` the whole content of the listed buckets."""
        number, valid = self._manifest()
        version = f"{number + 1:08d}-{uuid.uuid4().hex}"
        (rows.select(*self.schema.fieldNames()).withColumn("bucket", self.bucket())
         .repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/rows/{version}"))
        written = {int(name.partition("=")[2]) for name in
                   _names(self.spark, f"{self.path}/rows/{version}") if name.startswith("bucket=")}
        valid = {b: v for b, v in valid.items() if b not in buckets} | dict.fromkeys(written, version)
        self.spark.createDataFrame(list(valid.items()), MANIFEST_SCHEMA).coalesce(1) \
            .write.parquet(f"{self.path}/manifest/{version}")
