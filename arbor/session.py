"""Session helpers: table loading, the shared checkpoint folder and job output folders.

Every job in this package reads its inputs through `read_table`, so a table
is always scanned as parquet with column pruning and filter pushdown left to
Catalyst.  Intermediate results that must not be recomputed (row numbering,
training state) are cut from their lineage with a reliable checkpoint in the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext).  Only a local session without one gets a fresh folder of
    its own; a cluster session without a shared folder is a configuration
    error, because a machine-local folder does not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="arbor-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def executor_cores(spark: SparkSession) -> int:
    """Cores of one executor, or those of a local session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.executor.cores", None)
    if configured and not sc.master.startswith("local["):
        return int(configured)
    executors = sc._jsc.sc().getExecutorMemoryStatus().size() - 1  # without the driver
    return max(1, sc.defaultParallelism // max(1, executors))


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/jobs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for a remote one."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Jobs that run Python inside tasks (Arrow kernels, grouped pandas
    functions) need the package on the executors.  When it is not installed
    there, the driver zips its copy once per SparkContext and adds it with
    ``addPyFile`` -- what ``--py-files`` does at submit time.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    import zipfile

    import arbor

    package_dir = os.path.dirname(os.path.abspath(arbor.__file__))
    if not os.path.isdir(package_dir):
        return
    folder = tempfile.mkdtemp(prefix="arbor-pyfiles-")
    archive = os.path.join(folder, "arbor.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for here, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(here, name)
                    z.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)


def list_written(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Tables under ``folder`` whose names start with ``prefix`` and that Spark has written to the end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path)]
    return sorted(p.toString() for p in found
                  if p.getName().startswith(prefix) and fs.exists(hadoop.Path(p, "_SUCCESS")))


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """The folder one run of ``job`` writes to.

    Without ``out_dir`` it is a fresh folder under the checkpoint folder.  A
    given ``out_dir`` must not hold anything yet: a job only ever replaces
    what it wrote itself in the same run, never data already at a path it
    was handed.
    """
    if out_dir is None:
        return job_dir(spark, job)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and (not fs.getFileStatus(path).isDirectory() or len(fs.listStatus(path)) > 0):
        raise FileExistsError(f"output folder {out_dir} is not empty; give a new folder")
    return out_dir
