"""Keeping intermediate results in the shared folder between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from termstats.session import work_dir

#: Spark setting: drop an execution's shuffle files as soon as it has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return work_dir(spark, "steps", f"{name}-{uuid.uuid4().hex}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on earlier steps, so a lost executor costs one file read,
    not a recomputation; the shuffle files that made it are released at once.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
