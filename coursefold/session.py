"""Session settings and the shared work folder.

The library never builds a session for the caller; these helpers give the
settings the jobs are tuned for and a place for intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: adaptive execution (runtime broadcast decisions
# checked against real sizes, partition coalescing, skew-join splitting) and
# UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder of its own; a cluster session
    without it is an error, since a machine-local folder is invisible to
    other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coursefold-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used inside iterative jobs so that the plan does not grow with every
    round, and so that lost executors recompute from the checkpoint rather
    than from the first round.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` written as a new table under the work folder and read back.

    Columnar and compressed, so wide rows take a fraction of a checkpoint's room.
    """
    location = scratch_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(location)
    return df.sparkSession.read.parquet(location)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, module) -> None:
    """Make a Python package importable in the executors' Python workers.

    The package folder of ``module`` is zipped once per application and
    added with ``addPyFile``; Spark copies it to every executor. Needed by
    the operators that run Python per task (the similarity kernel and the
    feed fetchers), which unpickle functions defined in the package.
    """
    import pathlib
    import zipfile

    root = pathlib.Path(module.__file__).resolve().parent
    while (root.parent / "__init__.py").exists():
        root = root.parent
    key = (spark.sparkContext.applicationId, str(root))
    if key in _SHIPPED:
        return
    archive = pathlib.Path(tempfile.mkdtemp(prefix="pyfiles-")) / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*.py")):
            zf.write(path, str(path.relative_to(root.parent)))
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(key)
