"""Cutting long plans: intermediate tables in the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercato.session import new_output_dir


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back, so that later steps, and tasks that run again
    after an executor is lost, start from the files."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
