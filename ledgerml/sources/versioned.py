"""A keyed table kept as numbered versions, each holding only the buckets of keys that changed.

Version ``k`` lives in ``<root>/version=<k>``: its changed buckets under ``data``, and under
``buckets`` a list that says which version holds each bucket of the table. The list is written
last, so a version counts once that list is complete. Readers take the highest such version. A
writer derives version ``k`` only from versions below ``k`` and overwrites ``k`` if it exists,
so re-running a write (a replayed streaming epoch, a retried job) produces the same table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PREFIX = "version="

# Column that a row's bucket is written by; the files themselves don't hold it.
BUCKET = "__bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "buckets/_SUCCESS")):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:012d}"


def latest_version(spark: SparkSession, root: str) -> int:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else -1


def bucket_versions(spark: SparkSession, root: str, before: int | None = None) -> tuple[dict[int, int], int | None]:
    """The version that holds each bucket, and the table's number of buckets (None for a new table)."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return {}, None
    rows = spark.read.parquet(f"{version_path(root, versions[-1])}/buckets").collect()
    return {r["bucket"]: r["version"] for r in rows if r["bucket"] >= 0}, rows[0]["buckets"]


def read_buckets(spark: SparkSession, root: str, schema: StructType, held: dict[int, int], wanted: Iterable[int]) -> DataFrame:
    """Rows of the wanted buckets; empty with ``schema`` if the table has none of them."""
    paths = [f"{version_path(root, held[b])}/data/{BUCKET}={b}" for b in sorted(wanted) if b in held]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The whole table as of its latest version."""
    held, _ = bucket_versions(spark, root)
    return read_buckets(spark, root, schema, held, held)


def write_version(changed: DataFrame, root: str, version: int, held: dict[int, int], touched: Iterable[int], buckets: int) -> None:
    """Write the ``touched`` buckets, whose rows ``changed`` holds with their ``BUCKET``; ``held`` says where the others are."""
    path = version_path(root, version)
    # One bucket goes to few files, unless it is too large for one task.
    changed.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/data")
    now = held | dict.fromkeys(touched, version)
    # The entry for bucket -1 keeps the number of buckets of a table that has no rows yet.
    rows = [(b, v, buckets) for b, v in sorted(now.items())] + [(-1, version, buckets)]
    changed.sparkSession.createDataFrame(rows, "bucket int, version long, buckets int").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/buckets")
