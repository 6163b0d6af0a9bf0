"""Session helpers: shared working folder and a local session for development."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and models below it.
    On a cluster the setting must be present. Only a local-mode session without
    the setting gets a fresh folder of its own, since there every task runs on
    the same machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for checkpoints"
        )
    root = tempfile.mkdtemp(prefix="vocalyst-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df):
    """Write ``df`` once to the checkpoint folder and return it read from there.

    Used where a result feeds more than one branch of a plan (a count and the
    rows it counts, a maximum and the rows it scales), so the input is scanned
    and shuffled once, and where lineage should be cut so a lost executor does
    not recompute the whole job.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                 "FlatMapCoGroupsInPandas", "PythonUDF")


def materialize_if_computed(df):
    """:func:`materialize` ``df`` when its plan runs Python (a model, an embedder), else return it.

    For inputs read several times (counted, sampled, joined): a stored table is
    read in place, while Python work upstream runs only once.
    """
    if any(node in df._jdf.queryExecution().sparkPlan().toString() for node in _PYTHON_NODES):
        return materialize(df)
    return df


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """The folder below the checkpoint root that holds an output of the jobs over ``tables_dir``.

    Unlike :func:`work_dir` it is the same for every run in a session, so a run replaces, or adds to, what the one before left.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir).hex[:12]}"


def local_session(app: str = "vocalyst", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("VOCALYST_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


_SHIPPED_ATTR = "_vocalyst_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers (once per context).

    Operators that run Python on executors (pandas UDFs, ``mapInPandas``) call
    this before building their plan. The package is zipped on the driver and
    distributed with ``addPyFile``.
    """
    import shutil

    import vocalyst

    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(vocalyst.__file__))
    staging = tempfile.mkdtemp(prefix="vocalyst-pylib-")
    archive = shutil.make_archive(
        os.path.join(staging, "vocalyst"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="vocalyst"
    )
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)


def spread(df):
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    For CPU-heavy Python steps (HTML parsing, model calls, vector scoring) on an
    input read as a few large splits. A large input already has enough
    partitions and is left as it is, so no shuffle is added at scale. Streams
    keep their micro-batch partitioning.
    """
    if df.isStreaming:
        return df
    # After a shuffle the partition count is the shuffle's own; and asking an
    # adaptive plan for its partitions would run the stages before it.
    if "Exchange" in df._jdf.queryExecution().sparkPlan().toString():
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
