"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (bucket edges are UTC) and
# adaptive execution for runtime coalescing and skew-join splitting. Parquet columns of
# arrays are read row by row: the vectorised reader holds up to 4096 rows at a time,
# which for the weights of stored models would be gigabytes. Rows go to Python in batches of a
# few megabytes, as each batch is held several times: by the executor, the worker and as objects.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str = "local[*]", app: str = "capsight",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # One BLAS thread per Python worker: grouped model fits already run one per task.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
    )
    for k, v in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the session settings the operators depend on (idempotent)."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job stores.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without that setting gets a fresh temporary folder, because
    there the driver and all executors share one machine; a cluster session without
    it is an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="capsight-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/capsight/{name}-{uuid.uuid4().hex[:12]}"
