"""Table access with declared schemas, append and atomic-overwrite sinks.

Every read names its schema, so no job pays for schema inference and a
drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursefold.schemas import TABLE_SCHEMAS


class TableSet:
    """The stored tables of one deployment: ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name], self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def read_table(spark: SparkSession, location: str, schema, fmt: str = "parquet",
               **options) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.format(fmt).schema(schema).options(**options).load(location)


def append_table(df: DataFrame, location: str, fmt: str = "parquet", **options) -> None:
    """Append rows to a table, with no duplicate check.

    A failing write raises: the caller's job fails instead of reporting success
    with records missing.
    """
    df.write.format(fmt).mode("append").options(**options).save(location)


def _jvm_fs(spark: SparkSession, location: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return jvm, fs, path


POINTER_PREFIX = "_SNAPSHOT_"


def publish_snapshot(df: DataFrame, location: str, fmt: str = "parquet", **options) -> str:
    """Replace the table at ``location`` so that readers never see a half-written table.

    Each write lands in a new ``snapshot-<uuid>`` folder, which
    :func:`make_current` then puts in place, so a failed write leaves the
    previous snapshot current. Returns the new snapshot's path.
    """
    snap = new_snapshot(location)
    df.write.format(fmt).options(**options).mode("errorifexists").save(snap)
    make_current(df.sparkSession, snap)
    return snap


def new_snapshot(location: str) -> str:
    """A fresh folder below ``location`` for one table, or for several that change together."""
    return f"{location.rstrip('/')}/snapshot-{uuid.uuid4().hex}"


def make_current(spark: SparkSession, snapshot: str) -> None:
    """Let readers of the snapshot's location follow to it from now on.

    A pointer file ``_SNAPSHOT_<time>_<uuid>`` naming the snapshot is put in
    place by renaming a finished temporary file (atomic on HDFS and local
    disks). Readers follow the newest pointer; nothing is overwritten or deleted.
    """
    location, name = snapshot.rsplit("/", 1)
    tag = uuid.uuid4().hex
    jvm, fs, base = _jvm_fs(spark, location)
    tmp = jvm.org.apache.hadoop.fs.Path(base, f"_tmp_pointer_{tag}")
    out = fs.create(tmp, False)
    out.write(bytearray(name.encode("utf-8")))
    out.close()
    stamp = f"{time.time_ns() // 1000:020d}"
    pointer = jvm.org.apache.hadoop.fs.Path(base, f"{POINTER_PREFIX}{stamp}_{tag}")
    if not fs.rename(tmp, pointer):
        raise IOError(f"could not publish snapshot {snapshot}")


def current_snapshot(spark: SparkSession, location: str) -> str | None:
    """Path of the snapshot named by the newest pointer file, or None."""
    jvm, fs, base = _jvm_fs(spark, location)
    if not fs.exists(base):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(base)]
    pointers = sorted(n for n in names if n.startswith(POINTER_PREFIX))
    if not pointers:
        return None
    current = jvm.org.apache.hadoop.fs.Path(base, pointers[-1])
    stream = fs.open(current)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    name = reader.readLine()
    reader.close()
    return f"{location.rstrip('/')}/{name.strip()}"


def read_snapshot(spark: SparkSession, location: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read the current snapshot of a table written by :func:`publish_snapshot`."""
    snap = current_snapshot(spark, location)
    if snap is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, snap, schema, fmt)


def replace_groups(df: DataFrame, location: str, key: str, replaced: DataFrame) -> None:
    """Replace the rows of some values of ``key`` in the table at ``location``, all at once.

    ``replaced`` holds the values, in a string column named ``key``, whose stored
    rows go; ``df`` holds their new rows and may have none for some of them. Rows
    of other values stay in the files they are in, which are neither read nor
    written. A small table of the version that holds each value is published
    last, so readers see all of the change or nothing, and a failed write
    changes nothing. A null value is in no group and can't be read back.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    replaced = replaced.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(
        "version", F.lit(version))
    df.write.mode("errorifexists").parquet(f"{location.rstrip('/')}/rows/version={version}", compression="zstd")
    others = _group_versions(spark, location, key).join(replaced.select(key), key, "left_anti")
    publish_snapshot(others.unionByName(replaced), f"{location.rstrip('/')}/groups")


def read_groups(spark: SparkSession, location: str, schema: str, key: str) -> DataFrame:
    """Read the current rows of a table written by :func:`replace_groups`.

    Only versions that still hold some value are opened, at most one for each value.
    """
    current = _group_versions(spark, location, key)
    rows = f"{location.rstrip('/')}/rows"
    folders = [f"{rows}/version={r.version}" for r in current.select("version").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, version string").option("basePath", rows).parquet(*folders)
    return stored.join(current, [key, "version"], "left_semi").select(stored.columns[:-1])


def _group_versions(spark: SparkSession, location: str, key: str) -> DataFrame:
    return read_snapshot(spark, f"{location.rstrip('/')}/groups", f"`{key}` string, version string")
