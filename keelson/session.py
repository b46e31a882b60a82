"""Session-level helpers: where jobs may write, and fresh output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes.

    The cluster names it in ``spark.checkpoint.dir``. Without that setting nothing is written, since
    a folder of one machine would be missing on the others.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there, whoever reads it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


#: Session setting: how many bytes of rows Spark hands to Python at once.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of about 8 MB at most, unless it has a limit of its own.

    Without it only rows are counted, and thousands of long texts at once take much memory on both sides.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def fresh_folder(root: str, label: str) -> str:
    """A new, unused folder path under ``root`` for one run of a job."""
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str, kind: str = "parquet") -> str:
    """Path of the file of table ``name`` in an input folder."""
    return f"{folder.rstrip('/')}/{name}.{kind}"


def run_together(tasks: dict, workers: int = 4) -> dict:
    """Run independent Spark actions from a few driver threads so their jobs overlap.

    ``tasks`` maps a name to a function of no arguments; returns the results by name. Spark
    schedules the concurrent jobs on the same executors; an error in any task is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
