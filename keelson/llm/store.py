"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson.session import fresh_folder, storage_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: executors lost later do not bring back the work done so far.
    """
    path = fresh_folder(storage_root(df.sparkSession), label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
