"""Helpers shared by the jobs: output locations keyed by the input folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from termstats.session import work_dir


def input_key(base_dir: str) -> str:
    """A short stable key for an input folder, so runs over different inputs never share outputs."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_dir(spark: SparkSession, job: str, base_dir: str, *parts: str) -> str:
    return work_dir(spark, "outputs", job, input_key(base_dir), *parts)
